"""Helpers for building columns from Spark SQL expression strings.

This project's tables are wide and their expressions are long. A SQL string reaches the JVM in one
call instead of one per operator, which keeps query plan construction fast.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, inline, struct

Expression = str | Column


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def exact(number: float) -> str:
    """Format a number as a full-precision DOUBLE literal. Without the suffix, Spark would parse 1.5 as DECIMAL."""
    return f"{float(number)!r}D"


def sql_column_list(names: Iterable[str]) -> str:
    """Format column names as a comma-separated list of quoted identifiers."""
    return ", ".join(map(quoted, names))


def sql_array(expressions: Iterable[str]) -> str:
    """Build a SQL array from the expressions."""
    return f"array({', '.join(expressions)})"


def sql_generate_rows(names: Sequence[str], rows: Iterable[Sequence[str]]) -> str:
    """Build a ``stack`` generator that expands each input row into ``rows``, with output columns ``names``."""
    values = [", ".join(row) for row in rows]
    return f"stack({len(values)}, {', '.join(values)}) AS ({sql_column_list(names)})"


def sql_in(expression: str, values: Iterable[str]) -> str:
    """Build an ``IN`` predicate over string values, or ``false`` if ``values`` is empty."""
    in_list = ", ".join(map(literal, values))
    return f"{expression} IN ({in_list})" if in_list else "false"


def sql_all_equal(**values: str) -> str:
    """Build a predicate that checks each named column exactly equals the given string."""
    return (
        "("
        + " AND ".join(
            f"{quoted(name)} = {literal(value)}" for name, value in values.items()
        )
        + ")"
    )


def sql_all_not_null(names: Iterable[str], struct_col: str | None = None) -> str:
    """Build a predicate that checks all named columns, or fields of ``struct_col``, are non-null."""
    prefix = f"{struct_col}." if struct_col else ""
    return (
        "("
        + (
            " AND ".join(f"{prefix}{quoted(name)} IS NOT NULL" for name in names)
            or "true"
        )
        + ")"
    )


def to_aliased_columns(**expressions: Expression) -> list[Column]:
    """Convert SQL strings or columns to aliased columns for ``select`` and ``agg``."""
    return [
        (
            expr(f"{value} AS {quoted(name)}")
            if isinstance(value, str)
            else value.alias(name)
        )
        for name, value in expressions.items()
    ]


def with_columns(df: DataFrame, /, **expressions: Expression) -> DataFrame:
    """Add or replace columns, given as SQL strings or columns."""
    return df.withColumns(
        {
            name: expr(value) if isinstance(value, str) else value
            for name, value in expressions.items()
        }
    )


def with_columns_no_pushdown(df: DataFrame, /, **expressions: Expression) -> DataFrame:
    """Add expensive columns, such as parsed text, and block predicate pushdown on them.

    Spark pushes a filter below a projection by inlining the projected expression, so the text
    would be parsed once per reference. Wrapping the columns in a generator prevents this, while
    filters on the other columns are still pushed down to the scan.
    """
    return df.select("*", inline(array(struct(*to_aliased_columns(**expressions)))))
