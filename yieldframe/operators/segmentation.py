"""Cut yearly histories into straight stretches, where a break gains more than it costs.

The best cuts are found exactly, by dynamic programming over the number of segments (Bai and Perron, 2003),
for a whole batch of histories at once. The lines themselves are then ordinary aggregates.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from yieldframe.functions.expressions import sql_column_list, to_aliased_columns, quoted
from yieldframe.functions.linalg import (
    batch_udf,
    safe_divide,
    to_list_array,
    to_matrix_stack,
)
from yieldframe.operators.checks import drop_null_rows

# Splits whose costs differ by no more than this are equally good.
TIE_TOLERANCE = 1e-7
# Histories are searched so many at a time that their tables of stretches have about this many entries.
_MAX_COST_TABLE_ENTRIES = 1 << 20


def _segment_costs(
    present: np.ndarray, years: np.ndarray, values: np.ndarray, min_rows: int
) -> np.ndarray:
    """``[history, start, end]``: the squares about the line through those rows; infinite for no valid segment."""

    def over_stretches(column: np.ndarray) -> np.ndarray:
        running = np.pad((column * present).cumsum(axis=1), ((0, 0), (1, 0)))
        return running[:, None, :] - running[:, :, None]

    x = years - years[:, :1]
    y = values - values[:, :1]
    n = over_stretches(present)
    sum_x = over_stretches(x)
    sum_y = over_stretches(y)
    valid = (n >= min_rows) & np.pad(present > 0, ((0, 0), (1, 0)))[:, None, :]
    xx, xy, yy = (
        over_stretches(a * b) - safe_divide(sum_a * sum_b, n, valid)
        for a, b, sum_a, sum_b in (
            (x, x, sum_x, sum_x),
            (x, y, sum_x, sum_y),
            (y, y, sum_y, sum_y),
        )
    )
    return np.where(valid, np.maximum(yy - safe_divide(xy * xy, xx, valid), 0), np.inf)


def iter_batch_slices(stack: np.ndarray) -> Iterator[slice]:
    """Runs of histories that are few enough to be searched at once."""
    step = _MAX_COST_TABLE_ENTRIES // stack.shape[1] ** 2 + 1
    return (slice(at, at + step) for at in range(0, len(stack), step))


def assign_segments(
    stack: np.ndarray, min_rows: int, penalty: float, variance: np.ndarray | None = None
) -> np.ndarray:
    """From histories of rows ``[1, year, value]`` in year order, the number of each row's segment.

    The penalty is scaled by each history's ``variance``, by default that about its unbroken line.
    """
    present, years, values = stack.transpose(2, 0, 1)
    if (np.diff(years, axis=1)[present[:, 1:] > 0] == 0).any():
        raise ValueError("A group has several rows for one year")
    sizes = present.sum(axis=1).astype(np.int64)
    each = np.arange(len(stack))
    errors = _segment_costs(present, years, values, min_rows)
    # ``rest[k][history, start]`` is the least error of the rows from ``start`` on, in exactly k segments.
    rest = [np.where(np.arange(errors.shape[1]) == sizes[:, None], 0.0, np.inf)]
    for _ in range(sizes.max() // min_rows):
        rest.append((errors + rest[-1][:, None, :]).min(axis=2))
    rest = np.array(rest)
    per_break = (
        penalty
        * np.log(sizes)
        * (rest[1, :, 0] / (sizes - 2) if variance is None else variance)
    )
    costs = rest[:, :, 0] + per_break * (np.arange(len(rest))[:, None] - 1)
    limit = costs.min(axis=0) + TIE_TOLERANCE
    remaining = (costs <= limit).argmax(axis=0)

    # Each break is the earliest one after which the rest can still stay within the limit.
    allowance = limit - per_break * (remaining - 1)
    starts = np.zeros_like(sizes)
    numbers = np.zeros(present.shape, np.int32)
    while (open_ := each[remaining > 0]).size:
        numbers[open_] += np.arange(present.shape[1]) >= starts[open_, None]
        remaining[open_] -= 1
        first = errors[open_, starts[open_]]
        totals = first + rest[remaining[open_], open_]
        starts[open_] = (
            totals <= np.maximum(allowance[open_], totals.min(axis=1))[:, None]
        ).argmax(axis=1)
        allowance[open_] -= first[np.arange(len(open_)), starts[open_]]
    return numbers


def label_segments(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    min_rows: int = 5,
    penalty: float = 2.0,
) -> DataFrame:
    """The keys, ``year`` and ``value`` of every known row with its ``segment``, numbered from 1 in year order.

    ``rows`` has one row per group and year; years may be missing. Of all splits into segments of ``min_rows`` rows
    or more, that one is taken whose lines leave the least squared error, plus ``penalty * ln(n)`` times the residual
    variance of the unbroken line for each break. Among splits that tie, the fewest segments win and then the
    earliest breaks. A group with fewer than ``min_rows`` rows gives none.
    """
    if min_rows < 3 or penalty < 0:
        raise ValueError(
            "A segment needs at least 3 rows, and the penalty cannot be negative"
        )

    def number(histories: pa.Array) -> pa.Array:
        stack = to_matrix_stack(histories, 3)
        parts = [
            assign_segments(stack[at], min_rows, penalty)
            for at in iter_batch_slices(stack)
        ]
        return to_list_array(np.concatenate(parts), keep=stack[:, :, 0] > 0)

    history = (
        f"sort_array(collect_list(array(1D, double(year), double({quoted(value)}))))"
    )
    packed = (
        drop_null_rows(rows, ["year", value])
        .groupBy(*keys)
        .agg(*to_aliased_columns(_rows=history))
    )
    numbered = packed.filter(f"size(_rows) >= {min_rows:d}").selectExpr(
        "*", "flatten(_rows) AS _history"
    )
    numbered = numbered.withColumn(
        "_numbers", batch_udf(number, "ARRAY<INT>")("_history")
    )
    per_year = numbered.selectExpr(
        "*", "inline(arrays_zip(_rows, _numbers)) AS (_row, segment)"
    )
    return per_year.selectExpr(
        *map(quoted, keys),
        "int(_row[1]) AS year",
        f"_row[2] AS {quoted(value)}",
        "segment",
    )


def fit_segments(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    min_rows: int = 5,
    penalty: float = 2.0,
) -> DataFrame:
    """One row per segment of :func:`label_segments`, with its span and its own line, all in one shuffle.

    ``start_value`` is the line at ``first_year``, and ``jump`` how far that lies above the previous segment's line
    in the same year; it is null in the first segment.
    """
    pair = f"({quoted(value)}, year)"
    lines = to_aliased_columns(
        first_year="min(year)",
        last_year="max(year)",
        n_obs="count(*)",
        slope=f"regr_slope{pair}",
        sse=f"greatest(regr_syy{pair} - regr_slope{pair} * regr_sxy{pair}, 0D)",
        start_value=f"regr_avgy{pair} + regr_slope{pair} * (min(year) - regr_avgx{pair})",
    )
    segments = (
        label_segments(rows, keys, value, min_rows, penalty)
        .groupBy(*keys, "segment")
        .agg(*lines)
    )
    previous = f"lag(struct(first_year, slope, start_value)) OVER (PARTITION BY {sql_column_list(keys)} ORDER BY segment)"
    jump = "start_value - (_previous.start_value + _previous.slope * (first_year - _previous.first_year)) AS jump"
    return segments.selectExpr("*", f"{previous} AS _previous").selectExpr(
        "* EXCEPT (_previous)", jump
    )
