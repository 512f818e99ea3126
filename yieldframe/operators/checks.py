"""DataFrame validation helpers: fail-fast checks for required columns, null filtering and schema inspection."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from yieldframe.functions.expressions import sql_all_not_null


def require_columns(
    df: DataFrame, columns: Iterable[str], table_label: str = "The table"
) -> DataFrame:
    """Return ``df``, or raise ``ValueError`` listing the missing columns. Matching is case-insensitive, as in Spark."""
    available = {name.lower() for name in df.columns}
    missing = [name for name in columns if name.lower() not in available]
    if missing:
        raise ValueError(f"{table_label} lacks required columns: {', '.join(missing)}")
    return df


def drop_null_rows(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Drop rows with a null in any of ``columns`` (all columns by default).

    ``dropna`` is avoided because its single predicate is not pushed down to the scan, and doubles the
    optimizer's work for every column that is renamed downstream.
    """
    return df.filter(sql_all_not_null(df.columns if columns is None else columns))


def numeric_columns(df: DataFrame, excluding: Iterable[str] = ()) -> list[str]:
    """Return the names of the numeric columns, in schema order."""
    excluded = set(excluding)
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType) and field.name not in excluded
    ]
