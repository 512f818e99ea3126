"""Queries for the seven-state and national study."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yieldframe.catalog import STATE, Catalog
from yieldframe.jobs import state_models, state_tables, studies
from yieldframe.operators import inference
from yieldframe.plans import climate, forecasts, harvest, panels
from yieldframe.session import run_concurrently
from yieldframe.settings import FINAL_SOURCE_OPTIONS, NATION, Years
from yieldframe.sources.panel_csv import write_state_panel
from yieldframe.storage import materialize, new_output_path


def _build_panel_and_features(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Build the state panel and the condition features, parsing the survey responses only once."""
    catalog = Catalog(spark, data_dir)
    monthly, surveys = run_concurrently(
        spark,
        lambda: materialize(
            catalog.state_monthly.select("state", *climate.SEASON_COLUMNS)
        ),
        lambda: materialize(catalog.state_surveys),
    )
    return panels.feature_panel(
        monthly, surveys, STATE
    ), panels.extract_condition_features(surveys)


def _store_panel_and_get_features(
    spark: SparkSession, data_dir: str
) -> tuple[str, DataFrame]:
    """Write a new state panel and return the model job inputs: the panel's path and the condition features."""
    (panel, features), path = _build_panel_and_features(
        spark, data_dir
    ), new_output_path(spark, "state-panel")
    write_state_panel(panels.with_national_rows(panel), path)
    return path, features


def _build_panel_and_published_yield(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    catalog = Catalog(spark, data_dir)
    published = materialize(
        harvest.aggregate_published_harvest(catalog.harvest_records)
    )
    return panels.feature_panel(
        catalog.state_monthly, published, STATE
    ), published.filter(f"state = '{NATION}'")


def _load_national_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels.build_national_frame(Catalog(spark, data_dir).rated_states)


def state_climate_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly temperature and precipitation columns per state and year, and write them as two CSV tables."""
    catalog = Catalog(spark, data_dir)
    output_dir = new_output_path(spark, "state-climate")
    monthly = state_tables.build_climate_tables(
        catalog.table("climate_lines"), catalog.table("state_codes"), output_dir
    )
    return monthly.drop("has_temperature", "has_precipitation")


def state_season_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's June precipitation and July-August temperature and precipitation."""
    return climate.compute_season_weather(
        Catalog(spark, data_dir).state_monthly, ["state"]
    )


def state_yield_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate soybean yield and harvested area per state and year across all published estimates."""
    return harvest.aggregate_state_harvest(Catalog(spark, data_dir).harvest_records)


def state_estimate_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the panel's state yields and areas against the final estimates and county totals."""
    catalog = Catalog(spark, data_dir)
    return harvest.reconcile_states(
        catalog.harvest_records,
        harvest.county_harvest(catalog.extract),
        catalog.counties,
    )


def national_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published national soybean yield per year, in US and metric units."""
    return harvest.national_yield(Catalog(spark, data_dir).harvest_records)


def state_condition_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the five rating labels into three metrics per state and week."""
    return Catalog(spark, data_dir).state_weekly.drop("cond_index", "n_ratings")


def build_feature_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the state feature panel, with an area-weighted US row per year."""
    catalog = Catalog(spark, data_dir)
    inputs = map(catalog.table, ("climate_lines", "survey_pages", "state_codes"))
    return state_tables.build_feature_panel(
        *inputs, new_output_path(spark, "feature-panel")
    )


def build_condition_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the seven season features per state and year."""
    pages = Catalog(spark, data_dir).pages
    output_dir = new_output_path(spark, "conditions")
    paths = {
        "save_path": f"{output_dir}/features",
        "set_aside_path": f"{output_dir}/without_week",
    }
    return state_tables.build_condition_features(pages, **paths).annual


def national_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return annual national predictors, area-weighted and unweighted, with the published yield."""
    features = panels.build_national_features(
        *_build_panel_and_published_yield(spark, data_dir)
    )
    return features.drop("weight_column").withColumnRenamed(
        "weight_total", "harvest_total_ha"
    )


def published_yield_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the weather model to the published national yield under three weighting schemes and score every year."""
    panel, published = _build_panel_and_published_yield(spark, data_dir)
    panel = panel.selectExpr("*", panels.PRODUCTION_EXPR)
    features = panels.build_national_features(
        panel, published, ["weighted"], ["harvest_ha", "production_bu", "planted_ha"]
    )
    return forecasts.score_published_yield(materialize(features)).drop("method")


def model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training data: the stored state panel with condition features and recomputed US rows."""
    return state_models.load_model_frame(
        *_store_panel_and_get_features(spark, data_dir)
    )


def national_model_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accuracy metrics and 2020 forecasts for the three national models."""
    return state_models.compute_validated_national_forecasts(
        _load_national_frame(spark, data_dir)
    )


def national_model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the national models' coefficients with standard errors, significance and 95% confidence intervals."""
    return inference.term_inference(
        forecasts.fit_national_models(_load_national_frame(spark, data_dir)), ["model"]
    )


def national_model_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the national models' F-test, information criteria, conditioning and residual tests."""
    fits = forecasts.fit_national_models(_load_national_frame(spark, data_dir))
    diagnostics = inference.fit_diagnostics(inference.residual_tests(fits))
    return diagnostics.selectExpr(
        "model", "n_obs", *inference.DIAGNOSTICS, *inference.RESIDUAL_TESTS
    )


def national_scenario_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast national yield under average weather, by model term, and compare it with the published benchmark."""
    return forecasts.forecast_national_scenario(_load_national_frame(spark, data_dir))


def state_model_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each state's yield model with and without crop ratings, and backtest both on 2020."""
    return forecasts.backtest_states(Catalog(spark, data_dir).rated_states).selectExpr(
        "* EXCEPT (coef)", "coef.*"
    )


def state_rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest both state models on each year from 2010 to check whether ratings help in years other than 2020."""
    return forecasts.run_rolling_state_backtests(
        materialize(Catalog(spark, data_dir).rated_states)
    )


def yield_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit all national and state models from the stored panel and write one combined results table."""
    return state_models.write_model_report(
        *_store_panel_and_get_features(spark, data_dir),
        new_output_path(spark, "results"),
    )


def forecast_study_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the state study end to end and compare each state's two 2020 forecasts."""
    return studies.run_state_study(
        spark, data_dir, new_output_path(spark, "state-study")
    )


def raw_file_study_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the study on final estimates and observed months only, and backtest state and national models on 2015."""
    output_dir = new_output_path(spark, "final-figure-study")
    studies.run_state_study(
        spark,
        data_dir,
        output_dir,
        target_year=2015,
        training=Years(1988, 2014),
        options=FINAL_SOURCE_OPTIONS,
    )
    return spark.read.parquet(f"{output_dir}/{studies.BACKTESTS_PATH}")


def national_yield_attribution_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each year's published national yield into per-state trend, weather and residuals, and write it."""
    return studies.run_yield_attribution(
        Catalog(spark, data_dir), new_output_path(spark, "yield-attribution")
    )


def screening_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate condition features and yield across the rated states into one weighted national row per year."""
    return panels.build_screening_frame(*_build_panel_and_features(spark, data_dir))


def condition_screening_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the condition features by their univariate fit to national yield."""
    screening_df = state_models.load_screening_frame(
        *_store_panel_and_get_features(spark, data_dir)
    )
    return state_models.screen_condition_features(screening_df)


def screening_fit_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the plot data and return regression lines of national yield on each condition feature, raw and centred."""
    return state_models.write_plot_data(
        screening_frame(spark, data_dir), new_output_path(spark, "plots")
    ).lines


def screening_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the plot data and return the annual observations used to fit the screening lines, on the same axes."""
    return state_models.write_plot_data(
        screening_frame(spark, data_dir), new_output_path(spark, "plots")
    ).points
