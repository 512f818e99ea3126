"""Join helpers: salted joins for skewed keys, conditional broadcasts and as-of joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, lead

from yieldframe.functions.expressions import quoted

NUM_SALTS = 8
# A narrow table with this many rows takes a few tens of megabytes.
BROADCAST_ROWS = 200_000


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "left",
    num_salts: int = NUM_SALTS,
) -> DataFrame:
    """Join ``rows`` to a lookup table with one row per key, salting the join key to handle skew.

    Each key is split into ``num_salts`` buckets by a hash of the ``spread_by`` column. Salting also forces
    a plain shuffle on both sides, which adaptive query execution needs to split a bucket further: it skips
    skew-join optimisation if one side comes directly from an aggregation on the join keys.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A salted join is 'inner' or 'left', not {how!r}")
    salted_df = rows.selectExpr(
        "*", f"pmod(hash({quoted(spread_by)}), {num_salts:d}) AS _salt"
    )
    replicated_df = lookup_df.selectExpr(
        "*", f"explode(sequence(0, {num_salts - 1:d})) AS _salt"
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint if the row count ``n_rows`` is at most ``BROADCAST_ROWS``; otherwise return ``df`` as is."""
    return broadcast(df) if n_rows <= BROADCAST_ROWS else df


def asof_join(
    rows: DataFrame, history_df: DataFrame, keys: Sequence[str], last_year: int
) -> DataFrame:
    """Join each row to its key's latest ``history_df`` record from an earlier year, dropping unmatched rows.

    ``history_df`` has one row per key and year, none after ``last_year``. Each record is exploded across
    the years in which it is the latest available, which turns the as-of join into an equi-join.
    """
    next_year = lead("year", default=last_year + 1).over(
        Window.partitionBy(*keys).orderBy("year")
    )
    intervals_df = history_df.withColumn("_until", next_year)
    exploded_df = intervals_df.selectExpr(
        "*", "explode(sequence(year + 1, _until)) AS _season"
    ).drop("year", "_until")
    keyed_df = rows.selectExpr(
        "*", f"if(year > {last_year:d}, {last_year + 1:d}, year) AS _season"
    )
    return keyed_df.join(exploded_df, [*keys, "_season"]).drop("_season")
