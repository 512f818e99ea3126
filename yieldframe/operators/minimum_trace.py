"""Minimum trace (MinT) reconciliation of hierarchical forecasts with correlated errors.

Neighbouring nodes share the same shocks, and a parent's error largely consists of its children's errors. MinT
(Wickramasuriya, Athanasopoulos and Hyndman, JASA 2019) accounts for this using the correlations of past residuals,
shrunk towards zero. The node-by-node correlation matrix is never materialized, because it is a diagonal plus one
outer product per past year. Instead, the forecasts and each year's residuals go through the two passes of
:func:`reconcile` together, which leaves a ridge regression with one coefficient per year.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame

from yieldframe.functions.expressions import (
    sql_array,
    with_columns,
    exact,
    sql_column_list,
    to_aliased_columns,
    quoted,
)
from yieldframe.operators.moments import group_moments
from yieldframe.operators.reconciliation import reconcile
from yieldframe.settings import Years
from yieldframe.storage import materialize

# With more nodes than years, the correlation matrix is singular without shrinkage.
MIN_SHRINKAGE = 1e-4


def _array_sum_sql(array_sql: str, term_sql: str = "x") -> str:
    return f"aggregate({array_sql}, 0D, (total, x) -> total + {term_sql})"


def _sum_outer_products(df: DataFrame, array_sql: str, width: int) -> np.ndarray:
    """Return the outer product of an array column with itself, summed over all rows."""
    columns = {f"_{i}": f"_values[{i}]" for i in range(width)}
    wide_df = df.selectExpr(f"{array_sql} AS _values").select(
        *to_aliased_columns(**columns)
    )
    gram = np.zeros((width, width))
    for moments in (
        group_moments(wide_df, [], list(columns)).filter("n_obs > 0").collect()
    ):
        second_moments = np.reshape(moments.covariance, gram.shape) + np.outer(
            moments.mean, moments.mean
        )
        gram += moments.n_obs * second_moments
    return gram


def _estimate_shrinkage(nodes_df: DataFrame, n_years: int) -> float:
    """Estimate the shrinkage intensity (Schaefer and Strimmer, 2005).

    This is the total sampling variance of the correlations divided by their sum of squares. Both totals
    run over all pairs of nodes, but can be derived from sums over the nodes for each pair of years.
    """
    gram = _sum_outer_products(nodes_df, "_pattern", n_years)
    diagonal_aggs = to_aliased_columns(
        squares=f"coalesce(sum(pow({_array_sum_sql('_pattern', 'x * x')}, 2)), 0D)",
        fourth_powers=f"coalesce(sum({_array_sum_sql('_pattern', 'pow(x, 4)')}), 0D)",
    )
    diagonal_sums = nodes_df.agg(*diagonal_aggs).first()
    off_diagonal_squares = (gram**2).sum() - diagonal_sums.squares
    if n_years < 2 or off_diagonal_squares <= 1e-12 * diagonal_sums.squares:
        return 1.0
    variance = (
        n_years * ((gram.diagonal() ** 2).sum() - diagonal_sums.fourth_powers)
        - off_diagonal_squares
    ) / (n_years - 1)
    return float(np.clip(variance / off_diagonal_squares, MIN_SHRINKAGE, 1))


def reconcile_correlated(
    nodes_df: DataFrame,
    levels: Mapping[str, Sequence[str]],
    weight_col: str,
    years: Years,
    shrinkage: float | None = None,
    min_error: float = 0.01,
) -> DataFrame:
    """Add ``reconciled_forecast``, in which each parent is the weighted mean of its leaves, and the ``shrinkage`` used.

    The cost scales with nodes times years, and only matrices with one row per year are collected to the driver.

    Args:
        nodes_df: Same as for :func:`reconcile`, with ``base_forecast``, ``base_rmse`` and ``residuals``, a map from
            year to past error. Missing years count as 0. A parent with a null forecast or RMSE is derived from its
            children, and its residuals are ignored.
        levels: Key columns of each level, from the leaves up. Each level includes the keys of all higher levels.
        years: The years of residuals to use.
        shrinkage: How strongly correlations are shrunk towards 0; 1 gives the same result as :func:`reconcile`.
            By default it is estimated from how much they vary between years.
    """
    if shrinkage is not None and not MIN_SHRINKAGE <= shrinkage <= 1:
        raise ValueError(f"The shrinkage must lie between {MIN_SHRINKAGE} and 1")
    n_years = years.last - years.first + 1
    keys = next(iter(levels.values()))
    is_valid_sql = "base_forecast + base_rmse IS NOT NULL"
    residual_sql = (
        f"if({is_valid_sql}, coalesce(try_element_at(residuals, past), 0D), 0D)"
    )
    filled_df = with_columns(
        nodes_df,
        _past=f"transform(sequence({years.first:d}, {years.last:d}), past -> {residual_sql})",
    )
    norm_sql = f"greatest(sqrt({_array_sum_sql('_past', 'x * x')}), {exact(min_error)})"
    scaled_df = filled_df.selectExpr(
        f"struct({sql_column_list(nodes_df.columns)}) AS _row",
        f"zip_with(_past, array_repeat({norm_sql}, {n_years:d}), (x, size) -> x / size) AS _pattern",
        f"CASE WHEN {is_valid_sql} THEN greatest(base_rmse, {exact(min_error)}) END AS _error",
    )
    scaled_df = materialize(scaled_df)
    shrinkage = shrinkage or _estimate_shrinkage(scaled_df, n_years)

    # Series 0 holds the forecasts and the original input row; each remaining series holds one year's residuals.
    series_df = scaled_df.selectExpr(
        *(f"_row.{quoted(name)}" for name in ("level", *keys, weight_col)),
        "_row",
        "_error",
        "posexplode(array_prepend(transform(_pattern, x -> x * _error), _row.base_forecast)) AS (_series, _value)",
    )
    series_df = with_columns(series_df, _row="CASE WHEN _series = 0 THEN _row END")
    series_levels = {
        level: [*level_keys, "_series"] for level, level_keys in levels.items()
    }
    reconciled_df = reconcile(
        series_df, series_levels, weight_col, "_value", "_error", min_error
    )
    adjustment_sql = "coalesce((_value - reconciled_forecast) / _error, 0D) AS change"
    results_sql = f"sort_array(collect_list(struct(_series, reconciled_forecast AS value, {adjustment_sql})))"
    packed_df = materialize(
        reconciled_df.groupBy("level", *keys).agg(
            *to_aliased_columns(_row="any_value(_row, true)", _swept=results_sql)
        )
    )

    gram = _sum_outer_products(packed_df, "_swept.change", n_years + 1)
    ridge_matrix = (1 - shrinkage) * gram[1:, 1:] + shrinkage * np.eye(n_years)
    coefs_sql = sql_array(
        map(exact, [1, *-np.linalg.solve(ridge_matrix, (1 - shrinkage) * gram[1:, 0])])
    )
    forecast_sql = _array_sum_sql(
        f"zip_with(_swept.value, {coefs_sql}, (value, factor) -> value * factor)"
    )
    return packed_df.selectExpr(
        "_row.*",
        f"{forecast_sql} AS reconciled_forecast",
        f"{exact(shrinkage)} AS shrinkage",
    )
