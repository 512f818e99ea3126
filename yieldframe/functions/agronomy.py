"""Unit conversions, year-based regression terms and crop rating scales.

Each function takes column names or SQL expressions and returns a column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from yieldframe.functions.expressions import sql_in
from yieldframe.functions.text import remove_marker
from yieldframe.settings import EVENT_YEAR, TREND_BASE_YEAR

# Unit conversion factors, assuming the 60-pound soybean bushel.
HECTARES_PER_ACRE = 0.40468564224
TONNES_PER_BUSHEL = 0.0272155422

# The five published rating labels by bucket, and each bucket's weight in the condition index.
RATING_BUCKETS = {
    "ge": ("EXCELLENT", "GOOD"),
    "fair": ("FAIR",),
    "pvp": ("POOR", "VERY POOR"),
}
INDEX_WEIGHTS = {"ge": 5, "fair": 3, "pvp": 1}
RATING_LABELS = tuple(label for labels in RATING_BUCKETS.values() for label in labels)


def acres_to_hectares(acres: str) -> Column:
    """Convert acres to hectares."""
    return expr(f"({acres}) * {HECTARES_PER_ACRE}D")


def to_tonnes_per_hectare(bushels_per_acre: str) -> Column:
    """Convert a soybean yield from bushels per acre to tonnes per hectare."""
    return expr(f"({bushels_per_acre}) * {TONNES_PER_BUSHEL}D / {HECTARES_PER_ACRE}D")


def trend_index(year: str = "year", base_year: int = TREND_BASE_YEAR) -> Column:
    """Return the years since ``base_year``, a proxy for improvements in seed and farming practices."""
    return expr(f"({year}) - {base_year:d}")


def event_dummy(year: str = "year", event_year: int = EVENT_YEAR) -> Column:
    """Return a dummy variable for a one-off event: 1 in ``event_year``, otherwise 0."""
    return expr(f"if(({year}) = {event_year:d}, 1, 0)")


def mean_ignore_nulls(*columns: str) -> Column:
    """Return the row-wise mean of the columns, ignoring nulls, or null if all values are null."""
    sum_expr = " + ".join(f"coalesce({column}, 0D)" for column in columns)
    count_expr = " + ".join(f"int({column} IS NOT NULL)" for column in columns)
    return expr(f"try_divide({sum_expr}, {count_expr})")


def rating_label(unit: str) -> Column:
    """Extract the label from a rating unit, preserving case: 'PCT VERY POOR' becomes 'VERY POOR'."""
    return remove_marker(unit, "PCT ", usual=RATING_LABELS)


def rating_bucket(label: str) -> Column:
    """Map a label to 'ge' (good or excellent), 'fair' or 'pvp' (poor or very poor), or null if unrecognized."""
    when_clauses = " ".join(
        f"WHEN {sql_in(label, labels)} THEN '{bucket}'"
        for bucket, labels in RATING_BUCKETS.items()
    )
    return expr(f"CASE {when_clauses} END")


def condition_index() -> Column:
    """Compute a weighted score from the ``ge``, ``fair`` and ``pvp`` columns; higher is better."""
    return expr(
        "("
        + " + ".join(f"{weight} * {bucket}" for bucket, weight in INDEX_WEIGHTS.items())
        + ") / 100"
    )
