"""Weighted rollups. All are built from sums, so Spark partially aggregates groups of any size before the shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from yieldframe.functions.expressions import (
    Expression,
    with_columns,
    literal,
    to_aliased_columns,
    quoted,
)
from yieldframe.operators.checks import drop_null_rows, numeric_columns, require_columns


def weighted_mean_sql(value_sql: str, weight_sql: str) -> str:
    """Build a SQL aggregate for the weighted mean of a group.

    The result is null if any value or weight is null, even a value with weight 0, because a mean over part
    of the group could be mistaken for the mean over all of it. It is also null if the weights sum to 0.
    """
    product = f"({value_sql}) * ({weight_sql})"
    return f"CASE WHEN count({product}) = count(*) THEN try_divide(sum({product}), sum({weight_sql})) END"


def weighted_rollup(
    df: DataFrame,
    by: Sequence[str],
    weight_col: str,
    totals: Sequence[str] = (),
    ignore: Sequence[str] = (),
) -> DataFrame:
    """Aggregate to one row per group, applying :func:`weighted_mean_sql` to every numeric column in the schema.

    ``weight_col`` and the columns in ``totals`` are summed instead, with nulls treated as 0. Means are null
    unless the total weight is positive. ``ignore`` lists numeric columns that are not measures, such as IDs.
    """
    require_columns(df, [weight_col, *by], "The table to roll up")
    weight_sql = f"coalesce(double({quoted(weight_col)}), 0D)"

    def build_aggregate(name: str) -> str:
        if name in (weight_col, *totals):
            return f"coalesce(sum(double({quoted(name)})), 0D)"
        return f"CASE WHEN sum({weight_sql}) > 0 THEN {weighted_mean_sql(quoted(name), weight_sql)} END"

    aggregates = {
        name: build_aggregate(name)
        for name in numeric_columns(df, excluding=[*by, *ignore])
    }
    return drop_null_rows(df, by).groupBy(*by).agg(*to_aliased_columns(**aggregates))


def append_rollup(
    df: DataFrame,
    by: Sequence[str],
    weight_col: str,
    labels: Mapping[str, str],
    totals: Sequence[str] = (),
    ignore: Sequence[str] = (),
) -> DataFrame:
    """Union ``df`` with its :func:`weighted_rollup`, setting the ``labels`` columns on the rollup rows."""
    rollup_df = weighted_rollup(df, by, weight_col, totals, ignore)
    labelled_df = with_columns(
        rollup_df, **{name: literal(label) for name, label in labels.items()}
    )
    return df.unionByName(labelled_df, allowMissingColumns=True)


def rollup_levels(
    df: DataFrame,
    by: Sequence[str],
    levels: Mapping[str, Sequence[str]],
    /,
    **aggregates: Expression,
) -> DataFrame:
    """Aggregate to several levels of a hierarchy in one pass, using grouping sets.

    ``levels`` maps each value of the output ``level`` column to its key columns; ``by`` applies to every level.
    Keys that a level does not use are null in its rows. Null keys in the input form their own
    group, and an empty input returns no rows.
    """
    keys = list(
        dict.fromkeys(key for level_keys in levels.values() for key in level_keys)
    )
    when_clauses = " ".join(
        f"WHEN {sum(1 << bit for bit, key in enumerate(reversed(keys)) if key not in level_keys)} THEN {literal(name)}"
        for name, level_keys in levels.items()
    )
    grouped = df.groupingSets(
        [[*by, *level_keys] for level_keys in levels.values()], *by, *keys
    )
    return grouped.agg(
        *to_aliased_columns(
            level=f"CASE grouping_id() {when_clauses} END", **aggregates
        )
    )
