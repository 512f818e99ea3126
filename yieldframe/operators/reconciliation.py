"""Hierarchical forecast reconciliation: make forecasts add up across levels, adjusting the least reliable most.

This is the weighted least-squares reconciliation of Hyndman, Lee and Wang (CSDA 2016). The standard formula
inverts a matrix with one row per leaf. On a tree, two passes give the same result. The bottom-up pass combines
each node's forecast with the sum of its children's. The top-down pass distributes each node's final adjustment
among its children in proportion to their variances. Both need only aggregations and joins on the parent key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from yieldframe.functions.expressions import (
    with_columns,
    exact,
    literal,
    sql_all_equal,
    to_aliased_columns,
    quoted,
)
from yieldframe.operators.joins import salted_join
from yieldframe.storage import materialize


def _node_key_sql(
    keys_by_level: Mapping[str, Sequence[str]], keys: Sequence[str]
) -> str:
    """Build SQL for a struct of ``keys``, with null for any key that the row's ``level`` does not use."""
    fields = []
    for key in keys:
        levels_sql = (
            ", ".join(
                literal(level)
                for level, level_keys in keys_by_level.items()
                if key in level_keys
            )
            or "NULL"
        )
        fields.append(
            f"CASE WHEN level IN ({levels_sql}) THEN {quoted(key)} END AS {quoted(key)}"
        )
    return f"struct({', '.join(fields)})"


def _combine_subtree_estimates(parents: DataFrame, children: DataFrame) -> DataFrame:
    """Update each parent's ``_total`` and ``_variance`` to the best estimate given its whole subtree."""
    child_sums = to_aliased_columns(
        _below="sum(_total)", _below_variance="sum(_variance)"
    )
    joined_df = parents.join(
        children.groupBy(*to_aliased_columns(_node="_parent")).agg(*child_sums), "_node"
    )
    # A parent without a usable forecast falls back to the sum of its children.
    parent_weight = "_below_variance / (_below_variance + _variance)"
    return with_columns(
        joined_df,
        _total=f"_below + coalesce({parent_weight} * (_total - _below), 0D)",
        _variance=f"nvl2(_total + _variance, {parent_weight} * _variance, _below_variance)",
    )


def reconcile(
    nodes: DataFrame,
    levels: Mapping[str, Sequence[str]],
    weight: str,
    forecast: str = "base_forecast",
    error: str = "base_rmse",
    min_error: float = 0.01,
) -> DataFrame:
    """Add ``reconciled_forecast``: the values closest to the forecasts such that each parent is its leaves' weighted mean.

    Adjustments are measured in units of the row's ``error``, floored at ``min_error``. Results are not clipped,
    and forecasts that already add up are unchanged.

    Args:
        nodes: One row per node of every ``level``. Weights must be positive, and a parent's must equal the sum of its
            children's. Leaves need a forecast and an error; a parent missing either is derived from its children.
        levels: The key columns of each level, ordered from the leaves up. Each includes the keys of all higher levels.
    """
    level_names = list(levels)
    keys = next(iter(levels.values()))
    floored_error = (
        f"if({quoted(error)} < {exact(min_error)}, {exact(min_error)}, {quoted(error)})"
    )
    totals = with_columns(
        nodes,
        _node=_node_key_sql(levels, keys),
        _parent=_node_key_sql(dict(zip(level_names, list(levels.values())[1:])), keys),
        _total=f"{quoted(forecast)} * {quoted(weight)}",
        _variance=f"pow({floored_error} * {quoted(weight)}, 2)",
    )
    totals = materialize(totals)
    level_dfs = [totals.filter(sql_all_equal(level=level_names[0]))]
    for level_name in level_names[1:]:
        level_dfs.append(
            materialize(
                _combine_subtree_estimates(
                    totals.filter(sql_all_equal(level=level_name)), level_dfs[-1]
                )
            )
        )

    reconciled_dfs = [level_dfs.pop()]
    for level_df in reversed(level_dfs):
        adjustment_rates = reconciled_dfs[-1].selectExpr(
            "_node AS _parent", "(_total - _below) / _below_variance AS _rate"
        )
        joined_df = salted_join(
            level_df, adjustment_rates, ["_parent"], spread_by="_node"
        )
        reconciled_dfs.append(
            with_columns(joined_df, _total="_total + _variance * coalesce(_rate, 0D)")
        )
    output_exprs = [
        *map(quoted, nodes.columns),
        f"_total / {quoted(weight)} AS reconciled_forecast",
    ]
    return reduce(
        DataFrame.union,
        (level_df.selectExpr(*output_exprs) for level_df in reconciled_dfs),
    )
