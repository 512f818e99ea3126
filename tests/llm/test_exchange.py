"""Test that the block shuffle routes every row to its bucket, regardless of the number of shuffle stages."""

import numpy as np
import pyarrow as pa
import pytest

from yieldframe.functions.linalg import register_pickle_by_value
from yieldframe.llm.exchange import BLOCK_SCHEMA, Exchange


def create_shuffle_blocks(spark, exchange):
    def partition_batches(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            yield exchange.deal(pa.table({"bucket": exchange.buckets(ids), "id": ids}))

    register_pickle_by_value()
    return spark.range(0, 5000, 1, 6).mapInArrow(partition_batches, BLOCK_SCHEMA)


@pytest.mark.parametrize("n_buckets, fan_out", [(1, 4), (4, 4), (11, 3)])
def test_delivers_each_complete_bucket_exactly_once(spark, n_buckets, fan_out):
    def sum_ids_by_bucket(table):
        return (
            table.group_by("bucket")
            .aggregate([("id", "sum")])
            .cast(pa.schema({"bucket": "i8", "id_sum": "i8"}))
        )

    exchange = Exchange(n_buckets, fan_out)
    ids = np.arange(5000)
    bucket_sums = exchange.deliver(
        create_shuffle_blocks(spark, exchange),
        sum_ids_by_bucket,
        "bucket long, id_sum long",
    ).collect()
    assert sorted(bucket_sums) == list(
        enumerate(np.bincount(exchange.buckets(ids), ids))
    )


def test_block_count_does_not_grow_with_bucket_count(spark):
    assert [
        create_shuffle_blocks(spark, Exchange(n_buckets, fan_out=8)).count()
        for n_buckets in (8, 255, 256, 100_000)
    ] == [48] * 4
