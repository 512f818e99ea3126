"""Simple linear regression of a target on one feature at a time, using only built-in aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode

from yieldframe.functions.expressions import with_columns, to_aliased_columns, quoted
from yieldframe.operators.reshape import to_long


def has_variance_sql(expr: str) -> str:
    """Return a SQL aggregate that tests whether a group's values differ by more than floating-point noise."""
    return f"(max({expr}) - min({expr}) > 1e-13 * abs(max({expr})))"


def _line_moments_sql(x: str, y: str) -> str:
    """Return a SQL aggregate for a struct of regression statistics over the rows where both values are non-null."""
    x, y = (
        f"CASE WHEN {other} IS NOT NULL THEN double({value}) END"
        for value, other in ((x, y), (y, x))
    )
    return f"""struct(
        count({x}) AS n_obs, count(*) AS n_rows, avg({x}) AS mean_x, avg({y}) AS mean_y,
        min({x}) AS least_x, max({x}) AS greatest_x, {has_variance_sql(y)} AS y_varies,
        CASE WHEN {has_variance_sql(x)} THEN try_divide(covar_pop({x}, {y}), var_pop({x})) END AS slope,
        CASE WHEN {has_variance_sql(x)} AND {has_variance_sql(y)}
             THEN least(try_divide(pow(covar_pop({x}, {y}), 2), var_pop({x}) * var_pop({y})), 1D) END AS r2)"""


def fit_lines(df: DataFrame, keys: Sequence[str], x: str, y: str) -> DataFrame:
    """Regress column ``y`` on column ``x`` per group by least squares, returning ``slope``, ``intercept`` and ``r2``.

    All three are null if x is constant, and ``r2`` is also null if y is. Both means and the range of x are included.
    """
    moments_df = (
        df.groupBy(*keys)
        .agg(*to_aliased_columns(line=_line_moments_sql(quoted(x), quoted(y))))
        .select(*keys, "line.*")
    )
    return with_columns(moments_df, intercept="mean_y - slope * mean_x")


def _unpivot_features(
    df: DataFrame, id_cols: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Unpivot the features into ``feature`` and ``x`` columns, skipping any that are missing from the schema."""
    available_features = [name for name in features if name in df.columns]
    if not available_features:
        raise ValueError(f"The table has none of the features {', '.join(features)}")
    return to_long(df, id_cols, available_features, "feature", "x")


def rank_features(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    target: str,
    min_obs: int,
) -> DataFrame:
    """Rank the features in each group by their univariate R-squared against the target.

    Features with fewer than ``min_obs`` non-null pairs are omitted. A constant feature gets the minimum-norm
    solution and explains no variance. Ties at nine decimal places are broken by feature name.
    """
    lines_df = fit_lines(
        _unpivot_features(df, [*keys, target], features),
        [*keys, "feature"],
        "x",
        target,
    )
    filled_df = with_columns(
        lines_df.filter(f"n_obs >= {min_obs:d}"),
        coef="coalesce(slope, mean_y * mean_x / (mean_x * mean_x + 1))",
        intercept="coalesce(intercept, mean_y / (mean_x * mean_x + 1))",
        r2="CASE WHEN y_varies THEN coalesce(r2, 0D) END",
    )
    entry_sql = "struct(coalesce(-round(r2, 9), 1D) AS place, feature, n_obs, coef, intercept, r2)"
    ranked_df = filled_df.groupBy(*keys).agg(
        *to_aliased_columns(ranking=f"sort_array(collect_list({entry_sql}))")
    )
    return ranked_df.select(*keys, posexplode("ranking")).selectExpr(
        *map(quoted, keys),
        "col.feature",
        "pos + 1 AS position",
        "col.n_obs",
        "col.coef",
        "col.intercept",
        "col.r2",
    )


def _plotted_lines(
    long_df: DataFrame, keys: Sequence[str], target: str, min_obs: int
) -> DataFrame:
    """Fit each feature that has no missing values, returning one row per variant with its x-axis offset ``shift``."""
    lines_df = fit_lines(long_df, [*keys, "feature"], "x", target).filter(
        f"n_obs = n_rows AND n_obs >= {min_obs:d}"
    )
    return lines_df.selectExpr(
        "*", "stack(2, 'raw', 0D, 'centered', mean_x) AS (variant, shift)"
    )


def line_points(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    target: str,
    min_obs: int,
    steps: int = 100,
) -> DataFrame:
    """Evaluate each feature's fitted line at ``steps`` evenly spaced points across its range, raw and mean-centred."""
    lines_df = _plotted_lines(
        _unpivot_features(df, [*keys, target], features), keys, target, min_obs
    )
    grid_df = lines_df.selectExpr("*", f"explode(sequence(0, {steps - 1:d})) AS step")
    raw_x = f"(least_x + step * (greatest_x - least_x) / {steps - 1:d})"
    return grid_df.select(
        *keys,
        "feature",
        "variant",
        "step",
        *to_aliased_columns(
            x=f"{raw_x} - shift",
            fitted=f"mean_y + coalesce(slope, 0D) * ({raw_x} - mean_x)",
        ),
    )


def observed_points(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    target: str,
    min_obs: int,
) -> DataFrame:
    """Return the yearly observations used by :func:`line_points`, on the same axes, with their fitted values."""
    long_df = _unpivot_features(df, [*keys, "year", target], features)
    joined_df = long_df.join(
        _plotted_lines(long_df, keys, target, min_obs), [*keys, "feature"]
    )
    return joined_df.select(
        *keys,
        "feature",
        "variant",
        "year",
        *to_aliased_columns(
            x="x - shift",
            observed=quoted(target),
            fitted="mean_y + coalesce(slope, 0D) * (x - mean_x)",
        ),
    )
