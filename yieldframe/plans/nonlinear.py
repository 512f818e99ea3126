"""Tree-based models of county yield deviations, trained directly on monthly weather and seasonal ratings."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from yieldframe.functions.expressions import (
    with_columns,
    exact,
    sql_generate_rows,
    literal,
    to_aliased_columns,
)
from yieldframe.operators.trees import TreeModel
from yieldframe.plans.climate import ALL_MONTH_COLUMNS
from yieldframe.plans.conditions import CONDITION_FEATURES
from yieldframe.settings import TRAINING_YEARS, Years

COUNTY_YEAR_KEYS = ("county_id", "year")
INPUT_COLUMNS = (*ALL_MONTH_COLUMNS, *CONDITION_FEATURES)
# Maps each feature to its input column. Crops respond to absolute thresholds, but deviations from the county
# trend mostly follow local anomalies, so the model gets both the raw value and the anomaly.
FEATURE_TO_INPUT = {
    f"{name}{suffix}": name for name in INPUT_COLUMNS for suffix in ("", "_anomaly")
}
SUMMER_INPUTS = ("t_jun", "t_jul", "t_aug", "p_jun", "p_jul", "p_aug")
# Offsets from the county normal, in standard deviations.
STDDEV_STEPS = (-2.0, -1.5, -1.0, -0.5, 0.0, 0.5, 1.0, 1.5, 2.0)


def build_county_examples(
    detrended: DataFrame,
    monthly_weather: DataFrame,
    ratings: DataFrame,
    normal_years: Years = TRAINING_YEARS,
) -> DataFrame:
    """Inner-join detrended yields to weather, adding ``has_ratings`` and the features in :data:`FEATURE_TO_INPUT`.

    An anomaly is an input minus its county mean over ``normal_years``. Missing inputs are imputed with that mean,
    and stay null only if the mean is also null.
    """
    with_ratings = monthly_weather.join(
        with_columns(ratings, has_ratings="true"), list(COUNTY_YEAR_KEYS), "left"
    )
    county_window = "OVER (PARTITION BY county_id)"
    normals = {
        f"{name}_normal": f"avg(CASE WHEN {normal_years.condition} THEN {name} END) {county_window}"
        for name in INPUT_COLUMNS
    }
    return with_columns(
        detrended.join(with_ratings, list(COUNTY_YEAR_KEYS)), **normals
    ).selectExpr(
        *COUNTY_YEAR_KEYS,
        "has_ratings IS NOT NULL AS has_ratings",
        "yield_bu_acre AS actual",
        "trend_yield",
        "deviation",
        *(f"coalesce({name}, {name}_normal) AS {name}" for name in INPUT_COLUMNS),
        *(
            f"coalesce({name} - {name}_normal, 0D) AS {name}_anomaly"
            for name in INPUT_COLUMNS
        ),
    )


def compute_tree_forecasts(model: TreeModel | None, examples: DataFrame) -> DataFrame:
    """Return each example's actual yield and its forecast (trend plus predicted deviation), or no rows without a model."""
    scored = (
        model.score(examples)
        if model
        else with_columns(examples.limit(0), predicted="0D")
    )
    predicted_expr = "trend_yield + predicted AS predicted"
    return scored.selectExpr(
        *COUNTY_YEAR_KEYS, "has_ratings", "actual", "trend_yield", predicted_expr
    )


def compute_feature_importance(
    spark: SparkSession, model: TreeModel | None
) -> DataFrame:
    """Sum feature importances per ``input`` and rank them in ``position``, highest first, breaking ties by name."""
    importances = Counter()
    for feature, importance in model.importance().items() if model else ():
        importances[FEATURE_TO_INPUT[feature]] += importance
    ranked = enumerate(
        sorted(importances, key=lambda name: (-importances[name], name)), start=1
    )
    rows = [
        (
            rank,
            name,
            "rating" if name in CONDITION_FEATURES else "weather",
            importances[name],
        )
        for rank, name in ranked
    ]
    return spark.createDataFrame(
        rows, "position INT, input STRING, kind STRING, importance DOUBLE"
    )


def compute_partial_dependence(
    model: TreeModel | None,
    examples: DataFrame,
    inputs: Sequence[str] = SUMMER_INPUTS,
    steps: Sequence[float] = STDDEV_STEPS,
) -> DataFrame:
    """Compute partial dependence by setting one ``input`` to ``step`` standard deviations from normal in all ``examples``.

    ``anomaly`` is that offset in the input's units. ``mean_deviation`` gives the response curve and its thresholds,
    and the ``least`` and ``greatest`` deviations show the influence of the other inputs. Those keep their observed
    values, so damage already reflected in the ratings is not double-counted. The result is empty without a model or
    examples.

    ``examples`` is scanned twice. The perturbed rows are scored and pre-aggregated within each task, never shuffled.
    """
    if not inputs or not steps or not set(inputs) <= set(INPUT_COLUMNS):
        raise ValueError(
            f"Give at least one step, and inputs from among {', '.join(INPUT_COLUMNS)}"
        )
    stddevs = examples.select(
        *to_aliased_columns(
            **{name: f"coalesce(stddev_pop({name}_anomaly), 0D)" for name in inputs}
        )
    ).first()
    grid_points, overrides = [], {}
    for name, stddev in stddevs.asDict().items():
        grid_points += [
            (literal(name), exact(step), exact(step * stddev))
            for step in dict.fromkeys(steps)
        ]
        overrides[name] = (
            f"if(input = {literal(name)}, {name} - {name}_anomaly + anomaly, {name})"
        )
        overrides[f"{name}_anomaly"] = (
            f"if(input = {literal(name)}, anomaly, {name}_anomaly)"
        )
    perturbed = with_columns(
        examples.selectExpr(
            *FEATURE_TO_INPUT,
            sql_generate_rows(("input", "step", "anomaly"), grid_points),
        ),
        **overrides,
    )
    scored = (
        model.score(perturbed)
        if model
        else with_columns(perturbed.limit(0), predicted="0D")
    )
    return scored.groupBy("input", "step", "anomaly").agg(
        *to_aliased_columns(
            n_obs="count(*)",
            mean_deviation="avg(predicted)",
            least="min(predicted)",
            greatest="max(predicted)",
        )
    )
