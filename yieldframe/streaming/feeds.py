"""Helpers for starting and awaiting streaming queries that write to tables.

These streams do not use watermarks. Revisions and late records can arrive years after their season and
must still be processed, so state is retained indefinitely on disk, in RocksDB or in a table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from yieldframe.sources.keyed_table import KeyedTable
from yieldframe.sources.sinks import write_parquet
from yieldframe.storage import is_write_complete, list_names

STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = Lock()


@dataclass(frozen=True)
class StreamingJob:
    """The running queries of a streaming job and a reader for their output table."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]

    def stop(self) -> None:
        """Stop all queries. Restarting the job with the same folder resumes from their checkpoints."""
        for query in self.queries:
            query.stop()

    def wait(self) -> DataFrame:
        """Block until all queries terminate, then return the output table. If one fails, the others are stopped."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                pass
        finally:
            self.stop()
        return self.read()


@dataclass(frozen=True)
class BatchLog:
    """A Parquet table with one folder per micro-batch. A replayed batch overwrites its own folder."""

    spark: SparkSession
    path: str

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch and return a DataFrame backed by the written files."""
        return write_parquet(df, f"{self.path}/batch={batch_id}")

    def read(self) -> DataFrame:
        """Read all completed batches. Only the latest batch can be incomplete."""
        batch_ids = sorted(
            int(name.removeprefix("batch="))
            for name in list_names(self.spark, self.path)
        )
        batch_paths = [f"{self.path}/batch={batch_id}" for batch_id in batch_ids]
        if batch_paths and not is_write_complete(self.spark, batch_paths[-1]):
            batch_paths.pop()
        if not batch_paths:
            raise FileNotFoundError(f"No finished batch at {self.path}")
        return self.spark.read.parquet(*batch_paths)


@contextmanager
def _apply_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs. A query copies the session config when it starts."""
    with _QUERY_START_LOCK:
        unset_keys = [
            key for key in STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, STATE_STORE_DEFAULTS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def _build_stream_writer(
    stream_df: DataFrame, checkpoint_path: str, trigger_interval: str | None
) -> DataStreamWriter:
    writer = stream_df.writeStream.option("checkpointLocation", checkpoint_path)
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_path: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that passes each batch's new or updated rows to ``process_batch``, which must be idempotent.

    ``trigger_interval`` is a duration such as '10 minutes'. If None, the query processes the available data and stops.
    """
    with _apply_state_store_defaults(stream_df.sparkSession):
        return (
            _build_stream_writer(stream_df, checkpoint_path, trigger_interval)
            .outputMode("update")
            .foreachBatch(process_batch)
            .start()
        )


def start_upserts(
    stream_df: DataFrame,
    table: KeyedTable,
    checkpoint_path: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that upserts each batch's changed rows into ``table``. Replaying a batch is idempotent."""
    return start_foreach_batch(
        stream_df,
        lambda batch_df, _: table.upsert(batch_df),
        checkpoint_path,
        trigger_interval,
    )


def start_appends(
    stream_df: DataFrame, path: str, checkpoint_path: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start a query that appends to a Parquet table with exactly-once semantics."""
    return (
        _build_stream_writer(stream_df, checkpoint_path, trigger_interval)
        .format("parquet")
        .start(path)
    )
