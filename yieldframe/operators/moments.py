"""Per-group means and covariances: fixed-size summaries for fitting groups of any size.

A summary has ``n_obs``, the array ``mean`` and the row-major population ``covariance``. Built-in
aggregates would need one ``covar_pop`` per matrix entry, which for a dozen columns generates more
code than the JVM will compile. Instead, tasks reduce their Arrow batches with segmented sums and
only the summaries are shuffled, so skew in the group sizes does not matter.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructType

from yieldframe.functions.expressions import quoted
from yieldframe.functions.linalg import (
    register_pickle_by_value,
    to_list_array,
    to_vectors,
)
from yieldframe.operators.checks import drop_null_rows

# A task flushes its summaries once it has buffered more than this many.
MAX_BUFFERED_GROUPS = 10_000
# Rows to summarise at a time: enough to keep the per-group overhead small relative to the per-row work.
POOL_BATCH_ROWS = 10 * MAX_BUFFERED_GROUPS


def _group_rows_by_label(labels: pa.Table, n_rows: int) -> pa.Table:
    """Return the distinct labels with their row indices in ``_row_list``. The last row's label comes last."""
    if not labels.column_names:
        return pa.table({"_row_list": [np.arange(n_rows)]})
    indexed = labels.append_column("_row", pa.array(np.arange(n_rows)))
    groups = indexed.group_by(labels.column_names, use_threads=False)
    return groups.aggregate([("_row", "list"), ("_row", "max")]).sort_by("_row_max")


def _pool_moments(
    labels: pa.Table,
    counts: np.ndarray,
    means: np.ndarray,
    covariances: np.ndarray | None,
) -> pa.Table:
    """Aggregate partial summaries, or single rows if ``covariances`` is None, into one summary per distinct label."""
    groups = _group_rows_by_label(labels, len(counts))
    row_indices = groups["_row_list"].combine_chunks()
    order = row_indices.flatten().to_numpy()
    sizes = row_indices.value_lengths().to_numpy()
    starts = sizes.cumsum() - sizes

    def sum_by_group(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, starts, axis=-1)

    n_obs = sum_by_group(counts[order])
    weights = counts[order] / n_obs.repeat(sizes)
    values = np.ascontiguousarray(means[order].T)
    # Shift by each group's first value so that constant columns are exactly 0 and large means lose no precision.
    origin = values[:, starts]
    offsets = values - origin.repeat(sizes, axis=1)
    mean_offset = sum_by_group(weights * offsets)
    offsets -= mean_offset.repeat(sizes, axis=1)
    width = len(offsets)
    covariance = np.empty((width, width, len(sizes)))
    for i, weighted in enumerate(weights * offsets):
        products = weighted * offsets[i:]
        if covariances is not None:
            products += weights * covariances[order, i * width + i : (i + 1) * width].T
        covariance[i, i:] = covariance[i:, i] = sum_by_group(products)
    moments = {
        "mean": to_list_array((origin + mean_offset).T),
        "covariance": to_list_array(covariance.transpose(2, 0, 1)),
    }
    return pa.table(
        {
            **{name: groups[name] for name in labels.column_names},
            "n_obs": n_obs,
            **moments,
        }
    )


def _merge(summaries: list[pa.Table], keys: list[str]) -> pa.Table:
    combined = pa.concat_tables(summaries, promote_options="default")
    n_obs, mean, covariance = (
        combined[name].combine_chunks() for name in ("n_obs", "mean", "covariance")
    )
    return _pool_moments(
        combined.select(keys),
        n_obs.to_numpy(),
        to_vectors(mean),
        to_vectors(covariance),
    )


def _merge_summary_stream(
    summaries: Iterable[pa.Table], keys: list[str]
) -> Iterator[pa.RecordBatch]:
    """Merge a stream of summaries by key in bounded memory. If the input is sorted by key, each key is emitted once."""
    buffer = []
    for table in summaries:
        merged = _merge([*buffer, table], keys)
        if len(merged) > MAX_BUFFERED_GROUPS:
            yield from merged[:-1].to_batches()
            merged = merged[-1:]
        buffer = [merged]
    for table in buffer:
        yield from table.to_batches()


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine record batches into tables of about ``POOL_BATCH_ROWS`` rows."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= POOL_BATCH_ROWS:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _summary_schema(df: DataFrame, keys: Sequence[str]) -> StructType:
    double_array = ArrayType(DoubleType())
    key_fields = StructType([df.schema[key] for key in keys]).toNullable()
    return (
        key_fields.add("n_obs", LongType())
        .add("mean", double_array)
        .add("covariance", double_array)
    )


def partial_moments(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Aggregate rows with no nulls in ``columns`` into about one summary per partition and group, without a shuffle."""
    keys, columns = list(keys), list(columns)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for table in _coalesce_batches(batches):
            matrix = np.column_stack(table.select(columns).columns)
            yield _pool_moments(
                table.select(keys), np.ones(len(matrix), dtype=np.int64), matrix, None
            )

    register_pickle_by_value()
    cast_exprs = (f"double({quoted(name)}) AS {quoted(name)}" for name in columns)
    values_df = drop_null_rows(df, columns).selectExpr(*map(quoted, keys), *cast_exprs)
    return values_df.mapInArrow(
        lambda batches: _merge_summary_stream(summarise(batches), keys),
        _summary_schema(values_df, keys),
    )


def merge_within_partitions(
    summaries: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Merge summaries into about one per partition and key, without a shuffle."""
    keys = list(keys)
    register_pickle_by_value()
    return summaries.mapInArrow(
        lambda batches: _merge_summary_stream(map(pa.table, batches), keys),
        _summary_schema(summaries, keys),
    )


def merge_moments(summaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge summaries into one per key. A key's summaries are streamed rather than held in memory all at once."""
    repartitioned = (
        summaries.repartition(*keys).sortWithinPartitions(*keys)
        if keys
        else summaries.repartition(1)
    )
    return merge_within_partitions(repartitioned, keys)


def group_moments(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Summarise ``columns`` for each group that has a complete row, or for the whole table if ``keys`` is empty."""
    return merge_moments(partial_moments(df, keys, columns), keys)
