"""A shuffle for very large numbers of small rows, which are packed into compressed blocks for Spark.

A task never splits a table into more than ``fan_out`` blocks. If there are more buckets than that, blocks
pass through intermediate shuffle stages, each of which resolves one more base-``fan_out`` digit of the
bucket id. Block size therefore stays constant and block count grows linearly with the data, regardless of
the number of buckets.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData

from yieldframe.functions.linalg import register_pickle_by_value
from yieldframe.llm.arrays import mix64, release_memory, find_runs

BLOCK_SCHEMA = "address int, payload binary"
_MAX_TASKS = 1 << 18


def _serialize_rows(rows: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write_table(rows)
    return sink.getvalue().to_pybytes()


def _deserialize_blocks(blocks: pa.Table) -> pa.Table:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    tables = [
        pa.ipc.open_stream(payload.as_buffer(), options=options).read_all()
        for payload in blocks["payload"]
    ]
    return pa.concat_tables(tables).combine_chunks()


@dataclass(frozen=True)
class Exchange:
    """Shuffles the rows of Arrow tables by ``bucket``, an integer below ``n_buckets``."""

    n_buckets: int
    fan_out: int = 512

    def buckets(self, keys: np.ndarray) -> np.ndarray:
        """Hash each 64-bit key to a bucket id."""
        return (mix64(keys) % np.uint64(self.n_buckets)).astype(
            np.min_scalar_type(self.n_buckets)
        )

    def deal(self, rows: pa.Table) -> pa.RecordBatch:
        """Partition a task's rows into ``BLOCK_SCHEMA`` blocks. Routing is deterministic across task retries."""
        return self._blocks(rows, self.fan_out, TaskContext.get().partitionId())

    def deliver(
        self, blocks: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Shuffle the blocks and apply ``func`` to the rows of each non-empty bucket."""

        def process_bucket(bucket_blocks: pa.Table) -> pa.Table:
            result = func(_deserialize_blocks(bucket_blocks))
            release_memory()
            return result

        register_pickle_by_value()
        modulus = self.fan_out
        while modulus < self.n_buckets:
            modulus *= self.fan_out
            blocks = self._relay(blocks, modulus)
        return self._by_address(blocks).applyInArrow(process_bucket, schema)

    def _blocks(self, rows: pa.Table, modulus: int, sender_id: int) -> pa.RecordBatch:
        """Split rows into blocks whose address equals the bucket modulo ``modulus``; ``sender_id`` sets the higher digits."""
        residues = rows["bucket"].to_numpy() % min(modulus, self.n_buckets)
        order = np.argsort(residues, kind="stable")
        starts, lengths = find_runs(residues[order])
        addresses = residues[order[starts]].astype(np.int64) + modulus * (
            sender_id % -(-self.n_buckets // modulus)
        )
        payloads = [
            _serialize_rows(rows.take(order[start : start + n]))
            for start, n in zip(starts, lengths)
        ]
        return pa.record_batch(
            {
                "address": addresses.astype(np.int32),
                "payload": pa.array(payloads, pa.binary()),
            }
        )

    def _relay(self, blocks: DataFrame, modulus: int) -> DataFrame:
        def repartition_blocks(input_blocks: pa.Table) -> pa.Table:
            return pa.table(
                self._blocks(
                    _deserialize_blocks(input_blocks),
                    modulus,
                    input_blocks["address"][0].as_py() // modulus,
                )
            )

        return self._by_address(blocks).applyInArrow(repartition_blocks, BLOCK_SCHEMA)

    def _by_address(self, blocks: DataFrame) -> GroupedData:
        """Group blocks by address, assigning addresses to tasks round-robin.

        Addresses hold equal amounts of data, so hash partitioning would cause skew by giving some tasks several.
        """
        return blocks.repartitionById(
            min(self.n_buckets, _MAX_TASKS), "address"
        ).groupBy("address")
