"""Reduce a corpus to the shingle sets that are near-duplicate candidates.

Most shingles occur in only one document. They count towards its set size but never towards an overlap, so
a single shuffle of all postings finds and drops them, along with every document that has too many of
them. The remaining shingles are encoded as integer *tokens*, which sort rare shingles first.

Postings are shuffled in compressed blocks, each posting costing little more than its eight-byte hash.
Texts are scanned twice and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline

from yieldframe.functions.linalg import register_pickle_by_value, to_struct_array
from yieldframe.llm.arrays import (
    is_run_start,
    find,
    make_list_array,
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    release_memory,
    find_runs,
)
from yieldframe.llm.exchange import BLOCK_SCHEMA, Exchange
from yieldframe.llm.frames import iter_chunks, skew_join, stored
from yieldframe.llm.text import TokenHashes, words
from yieldframe.storage import materialize

# Token layout, from high to low bits: bit length of the shingle's frequency, bucket, index within the bucket.
FREQUENCY_SHIFT = 57
_BUCKET_SHIFT = 30
# A hot shingle must account for over 1 / MAX_HOT_SHINGLES of all postings, which caps the number of hot shingles.
MAX_HOT_SHINGLES = 1 << 20
_CHUNK_BYTES = 6 << 20
_CHUNK_STATS_SCHEMA = (
    "documents array<struct<doc_id: long, size: long, digest_a: long, digest_b: long>>,"
    "repeated array<struct<shingle: long, frequency: long>>"
)


def _shingle_chunks(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """For each chunk, yield every document's set size and digest, plus the postings of the deduplicated sets."""
    for batch in batches:
        for rows in iter_chunks(batch["text"], _CHUNK_BYTES, len(batch)):
            ids = batch["doc_id"][rows].to_numpy()
            sets = words(pc.ascii_lower(batch["text"][rows])).shingles(width).distinct()
            digest_a = _sum_set_hashes(sets)
            digest_b = _sum_set_hashes(TokenHashes(mix64(sets.values), sets.counts))
            order = np.lexsort((ids, digest_b, digest_a))
            unique_rows = order[is_run_start(digest_a[order], digest_b[order])]
            unique_rows = unique_rows[np.argsort(ids[unique_rows])]
            shingles = sets.values[
                concat_ranges(
                    lengths_to_offsets(sets.counts)[unique_rows],
                    sets.counts[unique_rows],
                )
            ].view(np.int64)
            documents = to_struct_array(
                doc_id=ids, size=sets.counts, digest_a=digest_a, digest_b=digest_b
            )
            yield documents, np.repeat(
                ids[unique_rows], sets.counts[unique_rows]
            ), shingles
        release_memory()


def _sum_set_hashes(sets: TokenHashes) -> np.ndarray:
    return np.diff(
        lengths_to_offsets(sets.values.view(np.int64))[lengths_to_offsets(sets.counts)]
    )


def _partition_postings(
    exchange: Exchange, keys: np.ndarray, ids: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    """Pack postings into shuffle blocks, bucketed by ``keys``."""
    return exchange.deal(
        pa.table({"bucket": exchange.buckets(keys), "doc_id": ids, "value": values})
    )


def _encode_tokens(frequencies: np.ndarray, bucket: int) -> np.ndarray:
    bit_lengths = np.frexp(frequencies)[1].astype(np.int64)
    return (
        bit_lengths << FREQUENCY_SHIFT
        | bucket << _BUCKET_SHIFT
        | np.arange(len(frequencies))
    )


def _compute_chunk_stats(texts: DataFrame, width: int) -> DataFrame:
    """Return one row per chunk, with its documents and the shingles that occur in it at least three times."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for documents, _, shingles in _shingle_chunks(batches, width):
            shingles, counts = np.unique(shingles, return_counts=True)
            repeated = to_struct_array(
                shingle=shingles[counts > 2], frequency=counts[counts > 2]
            )
            columns = {"documents": documents, "repeated": repeated}
            yield pa.record_batch(
                {
                    name: make_list_array([len(rows)], rows)
                    for name, rows in columns.items()
                }
            )

    return stored(
        texts.mapInArrow(count_shingles, _CHUNK_STATS_SCHEMA), "shingle-census"
    )


def _shared_postings(
    texts: DataFrame, width: int, hot_table: pa.Table, exchange: Exchange
) -> DataFrame:
    """Return the tokens of all shingles that occur more than once, as blocks bucketed by document.

    Each shingle's postings are shuffled to one bucket and counted there. Hot shingles need no counting,
    so their postings are salted across all buckets to avoid skew.
    """
    hot_table = hot_table.sort_by("shingle")
    hot_shingles = hot_table["shingle"].to_numpy()
    hot_tokens = _encode_tokens(hot_table["frequency"].to_numpy(), exchange.n_buckets)

    def partition_by_shingle(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, ids, shingles in _shingle_chunks(batches, width):
            yield _partition_postings(
                exchange,
                shingles + ids * find(hot_shingles, shingles)[1],
                ids,
                shingles,
            )

    def encode_shared_shingles(postings: pa.Table) -> pa.Table:
        shingles = postings["value"].to_numpy()
        order = np.argsort(shingles)
        starts, frequencies = find_runs(shingles[order])
        hot_indices, is_hot = find(hot_shingles, shingles[order[starts]])
        is_shared = is_hot | (frequencies > 1)
        tokens = _encode_tokens(frequencies[is_shared], postings["bucket"][0].as_py())
        tokens[is_hot[is_shared]] = hot_tokens[hot_indices[is_hot]]
        ids = postings["doc_id"].to_numpy()[order[np.repeat(is_shared, frequencies)]]
        return pa.table(
            _partition_postings(
                exchange, ids, ids, np.repeat(tokens, frequencies[is_shared])
            )
        )

    blocks = texts.mapInArrow(partition_by_shingle, BLOCK_SCHEMA)
    return stored(
        exchange.deliver(blocks, encode_shared_shingles, BLOCK_SCHEMA),
        "shared-shingles",
    )


def _centrality_rank(
    ids: np.ndarray, sizes: np.ndarray, sets: TokenHashes, threshold: Fraction
) -> np.ndarray:
    """Compute a rank that is highest for the original document in a near-duplicate group.

    The rank is the size of the largest set that a set could match using only its common tokens, with
    ties broken by a hash. A token is common if its frequency class is at least that of the first token
    in the set's suffix of length ``ceil(size * threshold)``, the minimum overlap for a match.
    """
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    freq_classes = sets.values >> FREQUENCY_SHIFT
    n_common = sets.tally(
        freq_classes
        >= np.repeat(
            freq_classes[lengths_to_offsets(sets.counts)[1:] - min_overlap], sets.counts
        )
    )
    max_match_size = (
        n_common * (threshold.numerator + threshold.denominator) // threshold.numerator
        - sizes
    )
    return max_match_size << 28 | (mix64(ids) >> np.uint64(36)).astype(np.int64)


def _collect_token_sets(
    postings: DataFrame,
    representatives: DataFrame,
    exchange: Exchange,
    threshold: Fraction,
) -> DataFrame:
    """Collect each representative's tokens. Its set size is shuffled with them, negated so that it sorts first."""

    def partition_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["representative_id"].to_numpy()
            yield _partition_postings(exchange, ids, ids, -batch["size"].to_numpy())

    def collect_sets(bucket_rows: pa.Table) -> pa.Table:
        ids = bucket_rows["doc_id"].to_numpy()
        tokens = bucket_rows["value"].to_numpy()
        order = np.lexsort((tokens, ids))
        ids, tokens = ids[order], tokens[order]
        starts, lengths = find_runs(ids)
        sizes, n_shared = -tokens[starts], lengths - 1
        is_candidate = (sizes > 0) & (
            n_shared * threshold.denominator >= sizes * threshold.numerator
        )
        sets = TokenHashes(
            tokens[is_candidate[lengths_to_parent_indices(lengths)] & (tokens > 0)],
            n_shared[is_candidate],
        )
        ids = ids[starts[is_candidate]]
        sizes = sizes[is_candidate]
        columns = {
            "doc_id": ids,
            "size": sizes,
            "centrality": _centrality_rank(ids, sizes, sets, threshold),
        }
        return pa.table(columns | {"tokens": make_list_array(sets.counts, sets.values)})

    size_blocks = representatives.select("representative_id", "size").mapInArrow(
        partition_sizes, BLOCK_SCHEMA
    )
    schema = "doc_id long, size long, centrality long, tokens array<long>"
    return stored(
        exchange.deliver(postings.unionByName(size_blocks), collect_sets, schema),
        "shingle-sets",
    )


def index_corpus(
    texts: DataFrame, width: int, threshold: Fraction, postings_per_bucket: int
) -> tuple[DataFrame, DataFrame]:
    """Build the shingle index from ``doc_id`` (unique) and ``text`` (not null), returning two DataFrames.

    - Members: ``doc_id, n_shingles, representative_id``. The representative is the smallest id with the
      same non-empty shingle set.
    - Sets: ``doc_id, size, centrality, tokens`` for representatives that share at least a ``threshold``
      fraction of their shingles with other documents. ``tokens`` holds the shared shingles in ascending order.
    """
    register_pickle_by_value()
    chunk_stats = _compute_chunk_stats(texts, width)
    documents = chunk_stats.select(inline("documents"))
    digest_cols = ["size", "digest_a", "digest_b"]
    by_digest = documents.filter("size > 0").groupBy(*digest_cols)
    representatives = materialize(
        by_digest.agg(F.min("doc_id").alias("representative_id"))
    )
    members = skew_join(documents, representatives, digest_cols, "doc_id").selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(representative_id, doc_id) AS representative_id",
    )

    n_postings = documents.agg(F.sum("size")).first()[0] or 0
    exchange = Exchange(
        max(
            n_postings // postings_per_bucket + 1,
            texts.sparkSession.sparkContext.defaultParallelism,
        )
    )
    frequencies = (
        chunk_stats.select(inline("repeated"))
        .groupBy("shingle")
        .agg(F.sum("frequency").alias("frequency"))
    )
    hot_shingles = frequencies.filter(
        col("frequency")
        > max(n_postings // MAX_HOT_SHINGLES, postings_per_bucket // 1000)
    )
    postings = _shared_postings(texts, width, hot_shingles.toArrow(), exchange)
    return members, _collect_token_sets(postings, representatives, exchange, threshold)
