"""Farm forecasts that share information across farms, using mixed-effects models or hierarchical reconciliation."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame

from yieldframe.functions.expressions import (
    with_columns,
    sql_column_list,
    to_aliased_columns,
    quoted,
)
from yieldframe.operators.joins import salted_join
from yieldframe.operators.minimum_trace import reconcile_correlated
from yieldframe.operators.mixed import LEVEL, MixedModel
from yieldframe.operators.reconciliation import reconcile
from yieldframe.operators.regression import Model, prediction_sql
from yieldframe.operators.rollup import rollup_levels
from yieldframe.operators.validation import backtest
from yieldframe.plans.farms import FARM_KEYS
from yieldframe.plans.models import BASELINE
from yieldframe.settings import (
    MIN_PLANNING_SEASONS,
    NATION,
    TARGET_YEAR,
    TRAINING_YEARS,
    Years,
)
from yieldframe.storage import materialize

# In addition to a random intercept, each farm has random slopes for trend, temperature and precipitation.
FARM_SLOPES = {"trend": "trend", "temp": "temp_ja", "prec": "prec_ja"}
REGION_KEYS = {"county": ["state", "county_id"], "state": ["state"], "nation": []}
LEVEL_KEYS = {"farm": ["state", "county_id", "farm_id"], **REGION_KEYS}


def fit_farm_effects(panel: DataFrame, model: Model = BASELINE) -> MixedModel:
    """Fit a mixed model to a cleaned farm panel, with a random intercept and :data:`FARM_SLOPES` per farm."""
    return MixedModel.fit(panel, "farm_id", model, FARM_SLOPES)


def compute_mixed_forecasts(
    mixed_model: MixedModel, panel: DataFrame, year: int = TARGET_YEAR
) -> DataFrame:
    """Return each trained unit's random effects, the variance components, and its ``year`` forecast if available."""
    if year in mixed_model.model.years:
        raise ValueError(
            f"{year} is a training year, so its forecast would already know the outcome"
        )
    scored = mixed_model.predict(
        mixed_model.units.join(
            panel.filter(f"year = {year:d}"), mixed_model.unit, "left"
        )
    )
    effects = [LEVEL, *mixed_model.slopes]
    return scored.withColumn(
        "variance", mixed_model.shared.select("variance").scalar()
    ).selectExpr(
        quoted(mixed_model.unit),
        "n_obs",
        *(f"effect.{name} AS {name}_effect" for name in effects),
        *(f"variance.{name} AS var_{name}" for name in (*effects, "noise")),
        f"predicted AS y{year:d}_forecast",
    )


def compute_prediction_intervals(
    mixed_model: MixedModel, panel: DataFrame, confidence_level: float = 0.95
) -> DataFrame:
    """Return the forecast and prediction interval for each post-training season with non-null model terms.

    ``covered`` indicates whether the interval contains the actual yield. A unit first seen after training has an
    ``n_obs`` of 0, the fixed-effects forecast, and a wider interval.
    """
    intervals = mixed_model.intervals(
        panel.filter(f"year > {mixed_model.model.years.last:d}"), confidence_level
    )
    return intervals.filter("predicted IS NOT NULL").selectExpr(
        quoted(mixed_model.unit),
        "year",
        "coalesce(n_obs, 0L) AS n_obs",
        "predicted",
        f"{quoted(mixed_model.model.target)} AS actual",
        "std_error",
        "lower",
        "upper",
        f"{quoted(mixed_model.model.target)} BETWEEN lower AND upper AS covered",
    )


def _aggregate_region_series(farms: DataFrame, measures: list[str]) -> DataFrame:
    """Average the measures per region and year over the farms present, weighted by their target-year acres."""
    farm_years = farms.selectExpr(
        *REGION_KEYS["county"], "acres_harvested AS _acres", "inline(seasons)"
    )
    weighted_means = {
        name: f"sum({quoted(name)} * _acres) / sum(_acres)" for name in measures
    }
    return rollup_levels(
        farm_years,
        ["year"],
        REGION_KEYS,
        acres_harvested="sum(_acres)",
        **weighted_means,
    )


def compute_base_forecasts(
    panel: DataFrame,
    counties: DataFrame,
    model: Model = BASELINE,
    year: int = TARGET_YEAR,
    min_obs: int = MIN_PLANNING_SEASONS,
    residuals: bool = False,
) -> DataFrame:
    """Forecast ``year`` for every farm, county and state and for the nation, fitting each independently.

    A farm is included if it has ``min_obs`` training rows and, in that year, a forecast, a yield, positive acres and
    a county in ``counties``. Regions are fitted to the mean series of those farms, with derived terms computed from
    the means. ``residuals`` adds a column of that name, mapping each training year to actual minus fitted yield.
    """
    measures = [
        model.target,
        *(name for name, sql in model.terms.items() if name == sql),
    ]
    year_filter = f"year = {year:d}"
    target_year_aggs = {
        name: f"max({name}) FILTER (WHERE {year_filter})"
        for name in ("county_id", "acres_harvested")
    }
    history_agg = f"collect_list(struct(year, {sql_column_list(measures)})) FILTER (WHERE {model.in_training} OR {year_filter})"
    output_exprs = [
        "acres_harvested",
        "actual AS actual_yield",
        "forecast AS base_forecast",
        "rmse AS base_rmse",
    ]
    if residuals:
        residual_expr = (
            f"past.{quoted(model.target)} - {prediction_sql(model.terms, 'past')}"
        )
        output_exprs.append(
            f"map_from_arrays(_trained.year, transform(_trained, past -> {residual_expr})) AS residuals"
        )

    def build_training_aggs(model_spec: Model) -> dict[str, str]:
        row_expr = (
            f"struct(year, {sql_column_list([model_spec.target, *model_spec.terms])})"
        )
        return (
            {
                "_trained": f"collect_list({row_expr}) FILTER (WHERE {model_spec.in_training})"
            }
            if residuals
            else {}
        )

    backtests = backtest(
        panel,
        FARM_KEYS,
        [model],
        year,
        min_obs,
        target_year_aggs | build_training_aggs(model) | {"seasons": history_agg},
    )
    eligible = backtests.filter("error IS NOT NULL AND acres_harvested > 0")
    with_state = salted_join(
        eligible,
        counties.select(*REGION_KEYS["county"]),
        ["county_id"],
        spread_by="farm_id",
        how="inner",
    )
    farms = materialize(
        with_state.selectExpr(
            "'farm' AS level", *LEVEL_KEYS["farm"], *output_exprs, "seasons"
        )
    )

    region_keys = ["level", *REGION_KEYS["county"]]
    region_model = replace(model, requires=())
    extra_aggs = {
        "acres_harvested": target_year_aggs["acres_harvested"],
        **build_training_aggs(region_model),
    }
    regions = backtest(
        _aggregate_region_series(farms, measures),
        region_keys,
        [region_model],
        year,
        carry=extra_aggs,
    )
    return farms.drop("seasons").unionByName(
        regions.selectExpr(*region_keys, *output_exprs), allowMissingColumns=True
    )


def _with_production(reconciled: DataFrame) -> DataFrame:
    state_expr = f"if(level = 'nation', '{NATION}', state)"
    return with_columns(
        reconciled,
        state=state_expr,
        production_bu="reconciled_forecast * acres_harvested",
    )


def reconcile_forecasts(base_forecasts: DataFrame) -> DataFrame:
    """Adjust :func:`compute_base_forecasts` output by reliability so every level sums to the same ``production_bu``."""
    return _with_production(
        reconcile(base_forecasts, LEVEL_KEYS, weight="acres_harvested")
    )


def reconcile_with_covariance(
    base_forecasts: DataFrame, training_years: Years = TRAINING_YEARS
) -> DataFrame:
    """Reconcile like :func:`reconcile_forecasts`, accounting for the error covariance estimated from ``residuals``."""
    return _with_production(
        reconcile_correlated(
            base_forecasts, LEVEL_KEYS, "acres_harvested", training_years
        )
    ).drop("residuals")


def reconciliation_skill(
    base_forecasts: DataFrame, training_years: Years = TRAINING_YEARS
) -> DataFrame:
    """Compute the area-weighted forecast ``bias``, ``mae`` and ``rmse`` per level and method.

    ``base_forecasts`` must include residuals. The methods are ``separate`` (unreconciled forecasts), ``bottom_up``
    (aggregated farm forecasts), and reconciliation assuming ``independent`` or ``correlated`` errors.
    ``rmse_ratio`` is below 1 where a method outperforms the unreconciled forecasts.
    """
    base_forecasts = materialize(base_forecasts)
    unreconciled = base_forecasts.drop("residuals")
    farms_only = with_columns(
        unreconciled, base_forecast="CASE WHEN level = 'farm' THEN base_forecast END"
    )
    inputs = with_columns(unreconciled, method="'independent'").unionByName(
        with_columns(farms_only, method="'bottom_up'")
    )
    reconciled = reconcile(
        inputs,
        {level: [*keys, "method"] for level, keys in LEVEL_KEYS.items()},
        "acres_harvested",
    )
    forecasts = (
        with_columns(
            unreconciled, method="'separate'", reconciled_forecast="base_forecast"
        ),
        reconciled,
        with_columns(
            reconcile_with_covariance(base_forecasts, training_years),
            method="'correlated'",
        ),
    )
    columns = (
        "level",
        "method",
        "acres_harvested AS acres",
        "reconciled_forecast - actual_yield AS error",
    )
    errors = reduce(DataFrame.union, (df.selectExpr(*columns) for df in forecasts))
    metric_aggs = to_aliased_columns(
        n_places="count(*)",
        bias="sum(error * acres) / sum(acres)",
        mae="sum(abs(error) * acres) / sum(acres)",
        rmse="sqrt(sum(error * error * acres) / sum(acres))",
    )
    benchmark_rmse = (
        "max(CASE WHEN method = 'separate' THEN rmse END) OVER (PARTITION BY level)"
    )
    metrics = errors.groupBy("level", "method").agg(*metric_aggs)
    return metrics.selectExpr("*", f"try_divide(rmse, {benchmark_rmse}) AS rmse_ratio")
