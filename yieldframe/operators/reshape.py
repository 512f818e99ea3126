"""Unpivot and union helpers for DataFrames."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from yieldframe.functions.expressions import with_columns, quoted


def to_long(
    df: DataFrame,
    id_cols: Sequence[str],
    measure_cols: Sequence[str],
    name_col: str,
    value_col: str,
) -> DataFrame:
    """Unpivot ``measure_cols`` into ``name_col`` and ``value_col``, keeping nulls and casting values to double."""
    return with_columns(
        df.unpivot(list(id_cols), list(measure_cols), name_col, value_col),
        **{value_col: f"double({quoted(value_col)})"},
    )


def union_tables(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
