"""Yield forecasts that extrapolate the latest segment of a piecewise linear trend."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from yieldframe.functions.expressions import (
    sql_all_not_null,
    with_columns,
    sql_column_list,
    quoted,
)
from yieldframe.operators.broken_trends import fit_broken_trends
from yieldframe.operators.regression import Model, prediction_sql
from yieldframe.plans.models import BASE


def forecast_with_trend_breaks(
    panel: DataFrame,
    keys: Sequence[str],
    model: Model = BASE,
    min_rows: int = 8,
    penalty: float = 3.0,
) -> DataFrame:
    """Forecast each group's holdout seasons with and without trend breaks, skipping rows with null predictors.

    Breaks are detected in the training years only, controlling for weather. ``trend_since`` is the year of the last
    break (null if there is none) and ``slope`` is the annual trend from then on. Errors are forecast minus actual.
    """
    holdout_filter = f"year > {model.years.last:d} AND {sql_all_not_null(model.terms)}"
    holdout_agg = f"collect_list(struct(year, {sql_column_list([model.target, *model.terms])})) FILTER (WHERE {holdout_filter})"
    fits = fit_broken_trends(
        panel,
        keys,
        model,
        min_rows=min_rows,
        penalty=penalty,
        carry={"_rows": holdout_agg},
    )
    prediction_expr = prediction_sql(model.terms, "_row")
    piecewise_forecasts = with_columns(
        fits.selectExpr("*", "explode(_rows) AS _row"), forecast=prediction_expr
    )
    return with_columns(
        piecewise_forecasts, slope="coef.trend", coef="straight_coef"
    ).selectExpr(
        *map(quoted, keys),
        "_row.year",
        "n_obs",
        "size(break_years) AS n_breaks",
        "array_max(break_years) AS trend_since",
        "slope",
        f"_row.{quoted(model.target)} AS actual",
        "forecast",
        "forecast - actual AS error",
        f"{prediction_expr} AS straight_forecast",
        "straight_forecast - actual AS straight_error",
    )
