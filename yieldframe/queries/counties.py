"""County-level queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yieldframe.catalog import COUNTY, Catalog
from yieldframe.jobs import county_trees, ingest, studies
from yieldframe.operators.components import with_pca_scores
from yieldframe.operators.lines import rank_features
from yieldframe.operators.segmentation import fit_segments
from yieldframe.plans import (
    climate,
    conditions,
    harvest,
    imputation,
    outlook,
    panels,
    rating_curves,
    weather_effects,
)
from yieldframe.plans.analogs import analog_outlook
from yieldframe.plans.trends import forecast_with_trend_breaks
from yieldframe.session import run_concurrently
from yieldframe.settings import MIN_SEASONS
from yieldframe.storage import materialize, new_output_path


def county_climate_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all climate releases and write the latest monthly values per county and year."""
    lines = Catalog(spark, data_dir).table("climate_lines")
    monthly = ingest.merge_climate_releases(
        lines, new_output_path(spark, "county-climate")
    )
    return monthly.drop("has_temperature", "has_precipitation")


def county_season_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return growing-season weather per county and year, tolerating a missing month."""
    return Catalog(spark, data_dir).county_weather


def county_june_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the June precipitation shortfall from normal for each county's driest 10% of years."""
    weather = climate.with_june_shortfall(
        Catalog(spark, data_dir).county_weather, COUNTY
    )
    return weather.drop("temp_ja", "prec_ja", "prec_ja_sq")


def climate_normal_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly climate anomalies relative to each county's long-term normal."""
    return climate.compute_climate_anomalies(Catalog(spark, data_dir).county_releases)


def analog_weather_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each county's three past seasons with weather most similar to 2020, with their yield deviations."""
    catalog = Catalog(spark, data_dir)
    deviations = catalog.county_detrended.selectExpr(
        "county_id", "year AS analog_year", "deviation"
    )
    analogs = climate.find_analog_years(catalog.county_weather, COUNTY).join(
        deviations, ["county_id", "analog_year"], "left"
    )
    return analogs.selectExpr(
        "county_id", "position", "analog_year", "distance", "deviation"
    )


def county_yield_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest revision of the final yield and harvested area per field crop, county and year."""
    return harvest.county_harvest(Catalog(spark, data_dir).extract)


def county_detrended_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each county's soybean yield into a long-term trend and an annual deviation."""
    return Catalog(spark, data_dir).county_detrended


def county_trend_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a piecewise linear trend to each county's soybean yields, with breakpoints at level or slope changes."""
    segments = fit_segments(
        Catalog(spark, data_dir).county_harvest, COUNTY, "yield_bu_acre"
    )
    return segments.withColumnRenamed("start_value", "start_yield")


def county_broken_trend_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each county's holdout yields from weather and its latest trend segment, with a no-break baseline."""
    catalog = Catalog(spark, data_dir)
    monthly = catalog.county_monthly.filter(catalog.years.condition)
    return forecast_with_trend_breaks(
        panels.feature_panel(monthly, catalog.county_harvest, COUNTY), COUNTY
    )


def yield_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up area-weighted county yields to district, state and national level for every field crop."""
    catalog = Catalog(spark, data_dir)
    return harvest.rollup_harvest(
        harvest.county_harvest(catalog.extract), catalog.counties
    )


def in_season_estimate_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the errors of the published in-season yield forecasts as a benchmark for the models."""
    catalog = Catalog(spark, data_dir)
    return harvest.compute_in_season_errors(catalog.extract, catalog.counties)


def county_condition_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all observers' ratings into three metrics and an index per county and week."""
    return Catalog(spark, data_dir).county_weekly


def county_condition_annual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven seasonal condition features per county and year."""
    return Catalog(spark, data_dir).county_features


def county_condition_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each county's condition features by their univariate fit to yield."""
    catalog = Catalog(spark, data_dir)
    joined = catalog.county_features.join(catalog.county_harvest, ["county_id", "year"])
    return rank_features(
        joined,
        COUNTY,
        list(conditions.CONDITION_FEATURES),
        "yield_bu_acre",
        MIN_SEASONS,
    )


def area_weighted_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up weekly county ratings to state and national level, weighted by the latest area known before the season."""
    catalog = Catalog(spark, data_dir)
    return conditions.aggregate_conditions_by_area(
        catalog.county_weekly, catalog.county_harvest, catalog.counties
    )


def condition_week_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each weekly rating with the previous week, the previous year and the five-year average."""
    return conditions.compare_to_prior_periods(
        Catalog(spark, data_dir).county_weekly, COUNTY
    )


def condition_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the missing weeks in each season's rating curve."""
    return conditions.fill_missing_weeks(Catalog(spark, data_dir).county_weekly, COUNTY)


def smoothed_condition_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute filtered (real-time) and smoothed (retrospective) estimates of each season's latent rating."""
    return rating_curves.smooth_ratings(Catalog(spark, data_dir).county_weekly, COUNTY)


def state_rating_variances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the weekly process variance and the observation variance of crop ratings per state."""
    catalog = Catalog(spark, data_dir)
    return rating_curves.group_seasons_by_state(
        catalog.county_weekly, catalog.counties
    ).variances()


def county_rating_shocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each weekly rating for a level shift and for an isolated outlier."""
    catalog = Catalog(spark, data_dir)
    return rating_curves.detect_rating_shocks(
        rating_curves.group_seasons_by_state(catalog.county_weekly, catalog.counties)
    )


def similar_rating_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each rated season to the district's three past seasons with the most similar curves, with their yields."""
    catalog = Catalog(spark, data_dir)
    return rating_curves.find_similar_seasons(
        catalog.county_weekly, catalog.counties, catalog.county_detrended
    )


def analog_yield_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each rated season's yield as of July and August from the most similar past seasons."""
    catalog = Catalog(spark, data_dir)
    return analog_outlook(
        catalog.county_weekly, catalog.counties, catalog.county_harvest
    )


def condition_features_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time condition features as of the first of August, September and October."""
    return conditions.compute_features_as_of(
        conditions.extract_county_ratings(Catalog(spark, data_dir).extract), COUNTY
    )


def weekly_rating_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure, per state, how early in the season ratings start to explain yield deviations."""
    catalog = Catalog(spark, data_dir)
    return conditions.compute_rating_skill(
        catalog.county_weekly, catalog.county_detrended, catalog.counties
    )


def condition_curve_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each midsummer rating curve onto the first two principal components."""
    curves = conditions.pivot_midsummer_curves(
        Catalog(spark, data_dir).county_weekly, COUNTY
    )
    return with_pca_scores(curves, conditions.CURVE_COLUMNS, 2).drop(
        *conditions.CURVE_COLUMNS
    )


def county_feature_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the feature panel for all counties, partitioned by year."""
    return studies.write_county_panel(
        Catalog(spark, data_dir), new_output_path(spark, "county-panel")
    )


def county_source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report source coverage per county and year to identify rows dropped by the panel's joins."""
    catalog = Catalog(spark, data_dir)
    return panels.compute_source_coverage(
        catalog.county_releases, catalog.county_harvest, catalog.county_features
    )


def county_forecast_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end study for every county and return the 2020 backtests."""
    return studies.run_county_study(
        spark, data_dir, new_output_path(spark, "county-study")
    )


def in_season_outlook_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast county, state and national yield and production after each month from May to August."""
    catalog = Catalog(spark, data_dir)
    summer_weather = catalog.county_monthly.filter(catalog.years.condition).select(
        *COUNTY, *climate.SEASON_COLUMNS
    )
    inputs = run_concurrently(
        spark,
        lambda: materialize(summer_weather),
        lambda: materialize(catalog.county_harvest),
    )
    return outlook.rollup_outlook(
        outlook.forecast_county_outlook(*inputs), catalog.counties
    )


def forward_month_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-select the four monthly weather features that best explain each state's yield deviations."""
    catalog = Catalog(spark, data_dir)
    return weather_effects.select_best_months(
        catalog.county_detrended, catalog.county_monthly, catalog.counties
    )


def sparse_monthly_weather_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a lasso across all counties to identify which of the 24 monthly weather features predict yield."""
    catalog = Catalog(spark, data_dir)
    return weather_effects.fit_sparse_month_effects(
        catalog.county_detrended, catalog.county_monthly
    )


def county_nonlinear_yield_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save boosted trees on monthly weather and ratings, and forecast county yields for the holdout years."""
    return county_trees.train_county_trees(
        Catalog(spark, data_dir), new_output_path(spark, "county-trees")
    ).forecasts


def county_weather_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the boosted-tree model's yield response to each summer month's temperature and precipitation."""
    return county_trees.explain_county_trees(Catalog(spark, data_dir))


def yield_loss_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that a county's yield is more than 10% below trend, given its summer weather."""
    catalog = Catalog(spark, data_dir)
    return weather_effects.predict_loss_risk(
        climate.with_june_shortfall(catalog.county_weather, COUNTY),
        catalog.county_detrended,
    )


def climate_zone_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the counties into eight climate zones."""
    return weather_effects.cluster_climate_zones(
        climate.compute_county_normals(Catalog(spark, data_dir).county_monthly)
    )


def withheld_yield_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return soybean yields for every county and year, imputing and flagging the unpublished values."""
    catalog = Catalog(spark, data_dir)
    weather = climate.with_june_shortfall(
        catalog.county_weather, COUNTY, skip_missing=True
    )
    inputs = imputation.build_imputation_inputs(
        weather, catalog.county_harvest, catalog.county_features, catalog.counties
    )
    return imputation.impute_yields(inputs)


def filled_yield_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up published and imputed soybean yields to state and national level, with the imputed share of area."""
    return imputation.rollup_imputed_yields(withheld_yield_estimates(spark, data_dir))
