"""Queries over the farm panel."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from yieldframe.catalog import Catalog
from yieldframe.jobs import farm_tables
from yieldframe.operators import (
    effects,
    inference,
    ordering,
    profile,
    scenarios,
    validation,
)
from yieldframe.operators.cluster_resampling import ClusteredFit
from yieldframe.operators.mixed import effect_tests
from yieldframe.operators.regression import fit_histories
from yieldframe.operators.resampling import bootstrap_years
from yieldframe.operators.robust import fit_huber
from yieldframe.operators.sandwich import clustered_inference
from yieldframe.plans import farms, hierarchy, pooled
from yieldframe.plans.conditions import CONDITION_FEATURES
from yieldframe.plans.farms import FARM_KEYS
from yieldframe.plans.models import (
    AUGMENTED,
    BASE,
    BASELINE,
    get_average_season_assumptions,
    alias_outcome_columns,
)
from yieldframe.settings import (
    MIN_PLANNING_SEASONS,
    MIN_SEASONS,
    ROLLING_YEARS,
    TARGET_YEAR,
)
from yieldframe.storage import new_output_path

# Trend and weather terms only, trained on the same rows as the per-farm models.
_POOLED_WEATHER_MODEL = replace(BASE, requires=("prec_ja_sq", "dummy_2003"))


def _seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return Catalog(spark, data_dir).farm_seasons


def _fit_detailed_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return fit_histories(
        _seasons(spark, data_dir).filter(BASELINE.years.condition),
        FARM_KEYS,
        [BASELINE],
        details=True,
    )


def panel_first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the panel by farm and year, keeping the first row in file order, and normalise the state."""
    return _seasons(spark, data_dir)


def panel_collapsed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicate farm-years by averaging the measures and taking the first non-null labels."""
    return farms.merge_duplicate_seasons(Catalog(spark, data_dir).table("farm_panel"))


def panel_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned panel's row count, column count and year range."""
    return profile.profile_table(_seasons(spark, data_dir))


def panel_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each measure per farm: coverage, year range, mean, first value and whether there is enough data to model."""
    seasons = _seasons(spark, data_dir)
    return profile.profile_columns(
        seasons, FARM_KEYS, farms.get_measure_columns(seasons), "row_id", MIN_SEASONS
    )


def panel_with_county_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the farm panel with an additional area-weighted row per county and year."""
    return farms.with_county_rows(_seasons(spark, data_dir))


def panel_centered_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centre the yield and weather features on both the overall mean and the per-farm mean."""
    features = ["yield_bu_acre", "jun_shortfall", "temp_ja", "prec_ja"]
    deviations = profile.center_features(_seasons(spark, data_dir), FARM_KEYS, features)
    return deviations.withColumnRenamed("group_deviation", "farm_deviation")


def panel_sorted_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cleaned panel as CSV sorted by state, farm and year, and read it back."""
    return farm_tables.export_sorted(
        _seasons(spark, data_dir), new_output_path(spark, "panel-export")
    )


def panel_head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the panel: its size and its first and last five rows, ordered by year and farm."""
    preview = _seasons(spark, data_dir).selectExpr(
        "year", "farm_id", "state", "yield_bu_acre"
    )
    return ordering.head_and_tail(preview, ["year", "farm_id"])


def panel_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and corrected seasons from the uploads into the stored panel."""
    catalog = Catalog(spark, data_dir)
    return farm_tables.merge_uploads(
        catalog.farm_seasons,
        catalog.table("panel_uploads"),
        new_output_path(spark, "farm-panel"),
    )


def panel_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of yield, trend, weather and condition features to detect collinearity."""
    variables = [
        "yield_bu_acre",
        "trend",
        "jun_shortfall",
        "temp_ja",
        "prec_ja",
        *CONDITION_FEATURES,
    ]
    return profile.pairwise_correlations(
        Catalog(spark, data_dir).rated_farms, variables
    )


def farm_model_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each farm can be fitted and scored for 2020, with a reason for each ineligible farm."""
    return farms.check_eligibility(Catalog(spark, data_dir).table("farm_panel"))


def farm_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save each farm's trend-and-weather model, and return its coefficients and fit metrics."""
    fits = farm_tables.fit_and_write_models(
        _seasons(spark, data_dir), new_output_path(spark, "farm-models")
    )
    return fits.selectExpr(
        "farm_id", "n_obs", "model_rank", "coef.*", "r2", "r2_adj", "rmse"
    )


def farm_model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the saved models from the uploads, refitting only farms whose training rows changed."""
    catalog = Catalog(spark, data_dir)
    return farm_tables.refresh_models(
        catalog.farm_seasons,
        catalog.table("panel_uploads"),
        new_output_path(spark, "farm-refresh"),
    )


def farm_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each farm's 2020 yield from its observed weather and compute the error."""
    fits = validation.backtest(
        _seasons(spark, data_dir), FARM_KEYS, [BASELINE], TARGET_YEAR
    )
    return fits.selectExpr(
        "farm_id", "n_obs", "r2", *alias_outcome_columns(TARGET_YEAR)
    )


def farm_backtest_augmented(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 2020 backtest with the county's minimum midsummer rating as an additional feature."""
    rated_farms = Catalog(spark, data_dir).rated_farms.filter("gex_ja_min IS NOT NULL")
    fits = validation.backtest(rated_farms, FARM_KEYS, [AUGMENTED], TARGET_YEAR)
    return fits.selectExpr(
        "farm_id",
        "n_obs",
        "r2",
        "r2_adj",
        "rmse",
        *alias_outcome_columns(TARGET_YEAR),
        "coef.*",
    )


def farm_batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the farm models, then batch-score every farm season and write the predictions."""
    seasons = _seasons(spark, data_dir)
    output_dir = new_output_path(spark, "farm-scoring")
    farm_tables.fit_and_write_models(seasons, f"{output_dir}/models")
    return farm_tables.write_predictions(
        seasons, f"{output_dir}/models", f"{output_dir}/predictions"
    )


def farm_term_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute standard errors, significance and 95% confidence intervals for each term of each farm model."""
    return inference.term_inference(_fit_detailed_models(spark, data_dir), FARM_KEYS)


def farm_fit_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each farm model's F-test, likelihood, information criteria and condition number."""
    fits = _fit_detailed_models(spark, data_dir)
    return inference.fit_diagnostics(fits).selectExpr("farm_id", *inference.DIAGNOSTICS)


def farm_residual_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each farm model's residuals for serial correlation and normality."""
    fits = _fit_detailed_models(spark, data_dir)
    return inference.residual_tests(fits).selectExpr(
        "farm_id", "n_obs", *inference.RESIDUAL_TESTS
    )


def farm_prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% prediction intervals for each farm's holdout years and check whether they cover the actual yield."""
    return inference.prediction_intervals(
        _seasons(spark, data_dir), FARM_KEYS, BASELINE
    )


def farm_scenario_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each farm's pre-season forecast under its average weather into per-term contributions."""
    average_scenario = scenarios.fit_scenario(
        _seasons(spark, data_dir), FARM_KEYS, BASELINE, get_average_season_assumptions()
    )
    return scenarios.scenario_breakdown(average_scenario, FARM_KEYS)


def farm_rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a walk-forward backtest per farm for 2010 to 2024, training on earlier seasons only."""
    return validation.rolling_backtest(
        _seasons(spark, data_dir),
        FARM_KEYS,
        BASELINE,
        ROLLING_YEARS,
        MIN_PLANNING_SEASONS,
    )


def farm_leave_one_year_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run leave-one-year-out cross-validation over the training years for each farm model."""
    return validation.leave_one_year_out(
        _seasons(spark, data_dir), FARM_KEYS, BASELINE, MIN_PLANNING_SEASONS
    )


def term_set_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the four term sets on identical rows per farm to assess the dummy variable and the rating features."""
    return farms.compare_term_sets(Catalog(spark, data_dir).rated_farms)


def farm_weather_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each farm's yield over a grid of summer temperature and precipitation scenarios."""
    return farms.simulate_weather_scenarios(_seasons(spark, data_dir))


def farm_weather_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each farm's range of 2020 yields by simulating each of its historical summers."""
    return farms.estimate_weather_risk(_seasons(spark, data_dir))


def bottom_up_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate farm forecasts into county, state and national 2020 yield and production."""
    catalog = Catalog(spark, data_dir)
    return farms.bottom_up_forecast(catalog.farm_seasons, catalog.counties)


def reconciled_yield_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the 2020 farm, county, state and national base forecasts so that production sums across levels."""
    catalog = Catalog(spark, data_dir)
    return hierarchy.reconcile_forecasts(
        hierarchy.compute_base_forecasts(catalog.farm_seasons, catalog.counties)
    )


def correlated_yield_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the 2020 forecasts across all levels using the covariance of historical residuals."""
    catalog = Catalog(spark, data_dir)
    return hierarchy.reconcile_with_covariance(
        hierarchy.compute_base_forecasts(
            catalog.farm_seasons, catalog.counties, residuals=True
        )
    )


def reconciliation_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the errors of the base, bottom-up and reconciled 2020 forecasts at each level."""
    catalog = Catalog(spark, data_dir)
    return hierarchy.reconciliation_skill(
        hierarchy.compute_base_forecasts(
            catalog.farm_seasons, catalog.counties, residuals=True
        )
    )


def farm_mixed_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a mixed model with partially pooled per-farm intercepts, trends and weather slopes, and forecast 2020."""
    seasons = _seasons(spark, data_dir)
    return hierarchy.compute_mixed_forecasts(
        hierarchy.fit_farm_effects(seasons), seasons
    )


def farm_mixed_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mixed model's 95% prediction intervals for holdout years, including farms with little or no history."""
    seasons = _seasons(spark, data_dir)
    return hierarchy.compute_prediction_intervals(
        hierarchy.fit_farm_effects(seasons), seasons
    )


def farm_effect_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the significance of the per-farm random effects for intercept, trend, temperature and precipitation."""
    return effect_tests(
        _seasons(spark, data_dir), "farm_id", BASELINE, hierarchy.FARM_SLOPES
    )


def clustered_weather_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the pooled weather effects with standard errors clustered by county, by year and two-way."""
    clusters = {"county": "county_id", "year": "year"}
    return clustered_inference(
        _seasons(spark, data_dir), _POOLED_WEATHER_MODEL, clusters, joint="two_way"
    )


def influential_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute leave-one-year-out estimates of the pooled weather effects to identify influential years."""
    return ClusteredFit.of(
        _seasons(spark, data_dir), _POOLED_WEATHER_MODEL, "year"
    ).influence()


def resampled_weather_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the pooled weather effects with the jackknife and wild bootstrap, which suit the small number of years."""
    return ClusteredFit.of(
        _seasons(spark, data_dir), _POOLED_WEATHER_MODEL, "year"
    ).tests()


def state_fixed_effects_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit trend and weather effects per state with farm fixed effects."""
    fits = effects.fit_within(
        _seasons(spark, data_dir).filter("state IS NOT NULL"),
        ["state"],
        "farm_id",
        BASELINE,
    )
    coef_columns = [f"coef.{name}" for name in BASELINE.terms]
    return fits.selectExpr(
        "state", "n_units AS n_farms", "n_obs", *coef_columns, "r2 AS r2_within"
    )


def robust_state_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each state's pooled weather effects with Huber regression to limit the influence of hail losses."""
    fits = fit_huber(
        _seasons(spark, data_dir),
        ["state"],
        _POOLED_WEATHER_MODEL,
        threshold=5.0,
        min_obs=30,
    )
    return fits.selectExpr("state", "n_obs", "coef.*", "mean_loss")


def bootstrap_weather_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the pooled weather effects with standard errors from a cluster bootstrap by year."""
    return bootstrap_years(_seasons(spark, data_dir), [], _POOLED_WEATHER_MODEL)


def farm_year_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each yield into farm and year fixed effects."""
    decomposition = effects.unit_and_year_effects(
        _seasons(spark, data_dir), "farm_id", "yield_bu_acre"
    )
    return decomposition.withColumnRenamed("unit_effect", "farm_effect")


def pooled_yield_learner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a pooled model across all farms, and forecast the holdout years with a per-farm trend baseline."""
    inputs = pooled.prepare_farm_inputs(Catalog(spark, data_dir).rated_farms)
    model = pooled.PooledModel.train(inputs, "farm_id", pooled.FARM_MODEL).save(
        new_output_path(spark, "pooled-model")
    )
    return pooled.forecast_holdout_seasons(model, inputs)
