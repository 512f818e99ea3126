"""Jobs that build the two state-level training tables: the feature panel and the condition features."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from yieldframe.jobs.ingest import write_parsed_pages
from yieldframe.operators.checks import drop_null_rows
from yieldframe.plans import climate, conditions, harvest, panels
from yieldframe.session import run_concurrently
from yieldframe.settings import (
    DEFAULT_SOURCE_OPTIONS,
    PANEL_YEARS,
    RATING_YEARS,
    STATES,
    SourceOptions,
    Years,
)
from yieldframe.sources.panel_csv import write_state_panel
from yieldframe.sources.sinks import (
    save_by_suffix,
    write_csv,
    write_parquet,
    write_report,
)
from yieldframe.sources.survey_json import page_records, validate_required_fields
from yieldframe.storage import materialize

# Output paths of build_feature_panel, relative to its output folder.
RECORDS_PATH = "raw/survey_records"
UNUSABLE_PAGES_PATH = "raw/unusable_pages"
TEMPERATURE_PATH = "raw/temperature"
PRECIPITATION_PATH = "raw/precipitation"
STATE_YIELD_PATH = "raw/state_yield"
STATE_AREA_PATH = "raw/state_area"
STATE_PANEL_PATH = "processed/state_panel"
PANEL_OUTPUT_PATHS = (
    RECORDS_PATH,
    UNUSABLE_PAGES_PATH,
    TEMPERATURE_PATH,
    PRECIPITATION_PATH,
    STATE_YIELD_PATH,
    STATE_AREA_PATH,
    STATE_PANEL_PATH,
)

_KEYS = ("state", "year")


def _build_climate_writers(monthly_climate: DataFrame, folder: str) -> list[partial]:
    return [
        partial(
            write_report,
            monthly_climate.filter(f"has_{element}").selectExpr(
                *_KEYS, *climate.MONTH_COLUMNS[element]
            ),
            f"{folder}/{relative_path}",
            _KEYS,
        )
        for element, relative_path in (
            ("temperature", TEMPERATURE_PATH),
            ("precipitation", PRECIPITATION_PATH),
        )
    ]


def build_climate_tables(
    lines: DataFrame,
    state_codes: DataFrame,
    folder: str,
    years: Years = PANEL_YEARS,
    states: Sequence[str] = STATES,
) -> DataFrame:
    """Write monthly state temperature and precipitation to one CSV each and return them as a single DataFrame."""
    monthly_climate = materialize(
        climate.state_monthly(lines, state_codes, states, years)
    )
    run_concurrently(
        lines.sparkSession, *_build_climate_writers(monthly_climate, folder)
    )
    return monthly_climate


def build_feature_panel(
    lines: DataFrame,
    pages: DataFrame,
    state_codes: DataFrame,
    folder: str,
    years: Years = PANEL_YEARS,
    states: Sequence[str] = STATES,
    weight: str = panels.WEIGHT_COLUMN,
    options: SourceOptions = DEFAULT_SOURCE_OPTIONS,
    keep_all_records: bool = False,
) -> DataFrame:
    """Build and write the state panel from raw climate lines and survey responses, with a weighted 'US' row per year.

    Intermediate tables and the list of unusable pages are written to ``raw`` under ``folder``.
    Only yield and area survey records are stored, unless ``keep_all_records`` is set for a downstream job.
    Malformed climate lines are dropped. Returns the stored panel.
    """
    spark = lines.sparkSession

    def ingest_surveys() -> tuple[DataFrame, DataFrame]:
        predicate = (
            "true"
            if keep_all_records
            else f"{harvest.YIELD.condition} OR {harvest.AREA.condition}"
        )
        ingested = write_parsed_pages(pages, f"{folder}/{RECORDS_PATH}", predicate)
        harvests = harvest.aggregate_state_harvest(
            ingested.records, states, years, period=options.period, areas=options.areas
        )
        return materialize(harvests), ingested.unusable

    def read_climate() -> DataFrame:
        return materialize(
            climate.state_monthly(
                lines, state_codes, states, years, options.skip_placeholders
            )
        )

    monthly_climate, (harvests, unusable_pages) = run_concurrently(
        spark, read_climate, ingest_surveys
    )
    panel = panels.with_national_rows(
        panels.feature_panel(monthly_climate, harvests, ["state"]), weight
    )
    areas = harvests.filter("acres_harvested IS NOT NULL").drop("yield_bu_acre")
    stored_panel, *_ = run_concurrently(
        spark,
        partial(write_state_panel, panel, f"{folder}/{STATE_PANEL_PATH}"),
        partial(
            write_report,
            harvests.select(*_KEYS, "yield_bu_acre"),
            f"{folder}/{STATE_YIELD_PATH}",
            _KEYS,
        ),
        partial(write_report, areas, f"{folder}/{STATE_AREA_PATH}", _KEYS),
        partial(write_csv, unusable_pages, f"{folder}/{UNUSABLE_PAGES_PATH}"),
        *_build_climate_writers(monthly_climate, folder),
    )
    return stored_panel


class ConditionTables(NamedTuple):
    """Weekly ratings, season features, and the ratings quarantined for a missing week number."""

    weekly: DataFrame
    annual: DataFrame
    set_aside: DataFrame


def build_condition_features(
    pages: DataFrame,
    years: Years = RATING_YEARS,
    states: Sequence[str] = STATES,
    save_path: str | None = None,
    set_aside_path: str | None = None,
    records: DataFrame | None = None,
    options: SourceOptions = DEFAULT_SOURCE_OPTIONS,
) -> ConditionTables:
    """Build weekly crop conditions and seven season features per state from survey responses.

    Args:
        pages: Raw survey responses. The job fails if a required field is missing from all their records.
        years: Crop years to include.
        states: States to include.
        save_path: Output path for the features. The file extension selects Parquet or CSV.
        set_aside_path: Quarantine path for ratings whose period has no week number.
        records: Flattened records of ``pages``, if they are already stored.
        options: Controls how the labels within a bucket are combined.
    """
    ratings = materialize(
        conditions.extract_state_ratings(
            page_records(pages) if records is None else records, states, years
        )
    )
    # A single complete rating proves that every required field is present, which avoids a second scan of the pages.
    if drop_null_rows(ratings).isEmpty():
        validate_required_fields(pages)
    weekly = conditions.aggregate_weekly_conditions(ratings, ["state"], options.labels)
    ratings_without_week = ratings.filter("week IS NULL").drop("week")
    annual, quarantined = run_concurrently(
        pages.sparkSession,
        lambda: save_by_suffix(
            conditions.compute_season_features(weekly, ["state"]), save_path
        ),
        lambda: (
            write_parquet(ratings_without_week, set_aside_path)
            if set_aside_path
            else ratings_without_week
        ),
    )
    return ConditionTables(weekly, annual, quarantined)
