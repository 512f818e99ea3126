"""SQL expressions for exact distinct counts of integer IDs using bitmaps.

Each bucket is a 64-bit bitmap covering 64 consecutive IDs. Grouping by bucket with a bitwise OR
deduplicates exactly like grouping by ID, but dense IDs produce up to 64 times fewer rows to
shuffle or keep in state. Sparse IDs produce no more rows than grouping by ID would.
"""

from __future__ import annotations


def bitmap_bucket(id_col: str) -> str:
    """Return the bitmap bucket of an ID, for use as a grouping key."""
    return f"shiftright({id_col}, 6)"


def bitmap_agg(id_col: str, condition: str = "true") -> str:
    """Aggregate the IDs of rows matching ``condition`` into a bitmap, within one bucket."""
    return f"bit_or(if({condition}, shiftleft(1L, int({id_col} & 63)), 0L))"


def bitmap_cardinality(bitmap_col: str) -> str:
    """Count distinct IDs by summing the set bits across buckets."""
    return f"sum(bit_count({bitmap_col}))"
