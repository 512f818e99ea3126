"""End-to-end state and county pipelines, from raw inputs to backtests. Both can resume after an interruption."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from yieldframe.catalog import COUNTY, STATE, Catalog, RawFiles
from yieldframe.jobs import state_tables
from yieldframe.jobs.ingest import read_parsed_pages
from yieldframe.jobs.stages import Stage, run_stages
from yieldframe.jobs.state_models import write_model_report
from yieldframe.operators.validation import forecast_year
from yieldframe.plans.attribution import national_attribution, state_effects
from yieldframe.plans.climate import SEASON_COLUMNS, state_monthly
from yieldframe.plans.forecasts import compare_state_models
from yieldframe.plans.harvest import YIELD, aggregate_published_harvest
from yieldframe.plans.models import AUGMENTED, BASELINE, alias_outcome_columns
from yieldframe.plans.panels import (
    COUNTY_PANEL_SCHEMA,
    build_county_panel,
    feature_panel,
)
from yieldframe.session import run_concurrently
from yieldframe.settings import (
    DEFAULT_SOURCE_OPTIONS,
    NATION,
    PANEL_YEARS,
    RATING_YEARS,
    STATES,
    TARGET_YEAR,
    TRAINING_YEARS,
    SourceOptions,
    Years,
)
from yieldframe.sources.sinks import write_parquet
from yieldframe.storage import materialize, get_path_signature

# Output path for the state study's state and national forecasts, relative to its output folder.
BACKTESTS_PATH = "results/backtests"


def _get_input_signatures(data: Catalog, *tables: str) -> dict[str, list[int]]:
    paths = [
        path
        for name in tables
        for path in data.files.paths(name) or [data.location(name)]
    ]
    return {path: get_path_signature(data.spark, path) for path in paths if path}


def run_state_study(
    spark: SparkSession,
    input_folder: str | None,
    output_folder: str,
    years: Years = PANEL_YEARS,
    states: Sequence[str] = STATES,
    target_year: int = TARGET_YEAR,
    training: Years = TRAINING_YEARS,
    rating_years: Years = RATING_YEARS,
    options: SourceOptions = DEFAULT_SOURCE_OPTIONS,
    strict: bool = False,
    files: RawFiles = RawFiles(),
) -> DataFrame:
    """Build the state panel and condition features, then fit all models and report the results.

    Inputs are tables or raw files, resolved by ``Catalog``. Outputs are written to ``raw``, ``processed`` and
    ``results`` under ``output_folder``. A missing 'US' target row or insufficient training data logs a warning,
    or raises if ``strict``. Returns each state's baseline and augmented backtest, read from the stored results.
    """
    data = Catalog(spark, input_folder, years, files)
    pages = data.pages
    features_path = f"{output_folder}/processed/condition_features.parquet"
    quarantine_path = f"{output_folder}/raw/ratings_without_week"
    results_path = f"{output_folder}/results/yield_models"
    backtests_path = f"{output_folder}/{BACKTESTS_PATH}"

    def build_panel() -> None:
        panel_options = {"options": options, "keep_all_records": True}
        lines = data.table("climate_lines")
        state_codes = data.table("state_codes")
        state_tables.build_feature_panel(
            lines, pages, state_codes, output_folder, years, states, **panel_options
        )

    def build_conditions() -> None:
        records = read_parsed_pages(
            spark, f"{output_folder}/{state_tables.RECORDS_PATH}"
        ).records
        state_tables.build_condition_features(
            pages,
            rating_years,
            states,
            features_path,
            quarantine_path,
            records,
            options,
        )

    def fit_models() -> DataFrame:
        panel_path = f"{output_folder}/{state_tables.STATE_PANEL_PATH}"
        features = spark.read.parquet(features_path)
        return write_model_report(
            panel_path,
            features,
            results_path,
            states,
            target_year,
            strict,
            training,
            backtests_path,
        )

    input_signatures = _get_input_signatures(
        data, "climate_lines", "survey_pages", "state_codes"
    )
    year_settings = {
        "years": years,
        "rating_years": rating_years,
        "training": training,
        "target": target_year,
    }
    stage_results = run_stages(
        spark,
        output_folder,
        {
            "folder": input_folder,
            "inputs": input_signatures,
            "states": list(states),
            "options": options,
            **year_settings,
        },
        [
            Stage(
                "panel",
                [f"{output_folder}/{name}" for name in state_tables.PANEL_OUTPUT_PATHS],
                build_panel,
            ),
            Stage("conditions", [features_path, quarantine_path], build_conditions),
            Stage("models", [results_path, backtests_path], fit_models),
        ],
    )
    return compare_state_models(stage_results["models"], target_year)


def run_yield_attribution(
    data: Catalog,
    path: str,
    unit: str = YIELD.unit,
    states: Sequence[str] = STATES,
    training: Years = TRAINING_YEARS,
    target_year: int = TARGET_YEAR,
) -> DataFrame:
    """Decompose each year's published national yield by state and cause, and overwrite the table at ``path``.

    ``data`` may be backed by tables, or by two climate files and a folder of survey responses. Each input is
    parsed once. ``unit`` selects the published national records. Returns the stored table.
    """
    lines = data.table("climate_lines")
    state_codes = data.table("state_codes")
    records = data.records_with_unit(unit)
    monthly_climate, published_harvest = run_concurrently(
        data.spark,
        lambda: materialize(
            state_monthly(lines, state_codes, states, data.years).select(
                *STATE, *SEASON_COLUMNS
            )
        ),
        lambda: materialize(
            aggregate_published_harvest(records, states, data.years, unit)
        ),
    )
    is_national = f"state = '{NATION}'"
    panel = materialize(
        feature_panel(
            monthly_climate.filter(f"NOT {is_national}"), published_harvest, STATE
        )
    )
    effects = state_effects(panel, replace(BASELINE, years=training), target_year)
    return write_parquet(
        national_attribution(effects, published_harvest.filter(is_national)), path
    )


def write_county_panel(data: Catalog, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with the feature panel for all counties, partitioned by year, and return it."""
    panel = build_county_panel(
        data.county_monthly, data.county_harvest, data.counties, data.years
    )
    return write_parquet(panel, path, partition_by=["year"])


def run_county_study(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    training: Years = TRAINING_YEARS,
    target_year: int = TARGET_YEAR,
    years: Years = PANEL_YEARS,
) -> DataFrame:
    """Build the county panel and condition features, then fit and backtest both models for every county.

    Outputs are written to ``processed``, ``models`` and ``results`` under ``output_folder``. Returns the stored backtests.
    """
    data = Catalog(spark, input_folder, years)
    panel_path = f"{output_folder}/processed/county_panel"
    features_path = f"{output_folder}/processed/county_conditions"
    models_path = f"{output_folder}/models/county_models"
    results_path = f"{output_folder}/results/county_backtests"

    def fit_models() -> None:
        panel = spark.read.schema(COUNTY_PANEL_SCHEMA).parquet(panel_path)
        model_frame = panel.join(
            spark.read.parquet(features_path), [*COUNTY, "year"], "left"
        )
        models = [replace(model, years=training) for model in (BASELINE, AUGMENTED)]
        write_parquet(
            forecast_year(model_frame, COUNTY, models, target_year), models_path
        )

    def write_backtests() -> DataFrame:
        columns = [
            *COUNTY,
            "model",
            "n_obs",
            "r2",
            "rmse",
            *alias_outcome_columns(target_year),
        ]
        return write_parquet(
            spark.read.parquet(models_path).filter("scorable").selectExpr(*columns),
            results_path,
        )

    input_signatures = _get_input_signatures(
        data, "climate_lines", "survey_records", "counties"
    )
    stage_results = run_stages(
        spark,
        output_folder,
        {
            "folder": input_folder,
            "inputs": input_signatures,
            "years": years,
            "training": training,
            "target": target_year,
        },
        [
            Stage("panel", [panel_path], lambda: write_county_panel(data, panel_path)),
            Stage(
                "conditions",
                [features_path],
                lambda: write_parquet(data.county_features, features_path),
            ),
            Stage("models", [models_path], fit_models),
            Stage("results", [results_path], write_backtests),
        ],
    )
    return stage_results["results"]
