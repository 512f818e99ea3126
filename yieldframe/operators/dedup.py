"""Deduplicate repeated and revised records to one row per key.

Every operator here reduces each task's rows to one per key before the shuffle, so even a heavily
skewed key shuffles at most one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import desc, row_number

from yieldframe.functions.expressions import to_aliased_columns, quoted
from yieldframe.operators.checks import numeric_columns


def get_first_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the first row per key, with all columns. Spark plans this as a group limit before and after the shuffle."""
    row_num = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_num).filter("_place = 1").drop("_place")


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the highest version per key, comparing ``version_cols`` in order."""
    return get_first_rows(df, keys, [desc(name) for name in version_cols])


def merge_duplicate_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    measures: Sequence[str] | None = None,
    labels: Sequence[str] | None = None,
) -> DataFrame:
    """Merge the rows of each key, taking the mean of each measure and the first non-null value of each label.

    ``n_rows`` counts the merged rows. By default, numeric columns are measures and the rest are labels.
    """
    if measures is None:
        measures = numeric_columns(df, excluding=[*keys, order_by, *(labels or ())])
    if labels is None:
        labels = [
            name for name in df.columns if name not in {*keys, order_by, *measures}
        ]
    first_non_null_sql = "min_by({0}, {1}) FILTER (WHERE {0} IS NOT NULL)"
    return df.groupBy(*keys).agg(
        *to_aliased_columns(
            n_rows="count(*)",
            **{
                name: first_non_null_sql.format(quoted(name), quoted(order_by))
                for name in labels
            },
            **{name: f"avg({quoted(name)})" for name in measures},
        )
    )
