"""Find benchmark items inside documents by size-partitioned MinHash containment search.

An item inside a long document has a tiny Jaccard similarity with it, so plain MinHash misses it. As in
LSH Ensemble (Zhu et al., VLDB 2016), sets are therefore partitioned by size, and the containment
threshold becomes one Jaccard bound per partition. Items are partitioned by powers of two, and for each
partition a document is MinHashed in blocks of that size. Items shorter than a full shingle get one
partition per length, for which documents are shingled at that length too.

A shared shingle is the minimum of both its item (n shingles) and its block (u shingles) with probability
at least 1 / (n + u - 1). With c shared shingles anywhere in the document, a permutation therefore
collides with probability at least c / (n + u - 1). Each partition uses enough permutations to bring the
probability of fewer than two collisions below ``miss_rate``. Common shingles, which many items share, are
excluded from item signatures, since any text containing one would otherwise collide with all of those items.
The affected items get more permutations instead.

Document signatures are computed once and joined with the item signatures, so the benchmark can be any size.
A Bloom filter drops shingles that occur in no item before the shuffle. Candidates are then verified by their
exact containment in the whole document, so there are no false positives.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
)

from yieldframe.functions.linalg import to_struct_array
from yieldframe.llm.arrays import (
    is_run_start,
    make_list_array,
    mix64,
    lengths_to_offsets,
)
from yieldframe.llm.frames import (
    chunked_udf,
    skew_join,
    stored,
    text_digest,
    temp_column_name,
    sanitize_text,
    with_lookup_value,
)
from yieldframe.llm.sieve import BloomFilter
from yieldframe.llm.text import TokenHashes, hash_normalised_words
from yieldframe.storage import materialize

_SIGNATURE_SCHEMA = "shingles array<long>, signature array<long>"
_MIN_COLLISIONS = 2
_FILTER_BITS_PER_SHINGLE = 256
# A shingle is common if it occurs in more than _STOCK_ITEMS items. The common shingles excluded from a
# signature are capped at _STOCK_SHARE of the overlap required for a match.
_STOCK_ITEMS, _STOCK_SHARE = 8, 0.8


@dataclass(frozen=True)
class _ItemPartition:
    """Items with ``width``-word shingles whose signatures cover more than ``block / 2`` and at most ``block`` shingles."""

    width: int
    block: int
    n_permutations: int

    def factors(self) -> np.ndarray:
        """Return the odd multipliers used as MinHash permutations. Items that need fewer use a prefix of them."""
        return mix64(np.arange(self.n_permutations) + (self.block << 32)) | np.uint64(1)

    def places(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return one row of shingle indices per block, padding partial blocks with their last index."""
        return np.minimum(starts[:, None] + np.arange(self.block), ends[:, None] - 1)


def _required_permutations(collision_probs: np.ndarray, miss_rate: float) -> np.ndarray:
    """For each collision probability, return the fewest permutations with P(under two collisions) <= ``miss_rate``."""
    unique_probs, inverse = np.unique(collision_probs, return_inverse=True)

    def min_permutations(prob: float) -> int:
        return next(
            n
            for n in count(_MIN_COLLISIONS)
            if (1 - prob) ** (n - 1) * (1 + (n - 1) * prob) <= miss_rate
        )

    return np.fromiter(map(min_permutations, unique_probs.tolist()), np.int64)[inverse]


def _group_hashes_by_text(
    indexed_hashes: list[tuple[np.ndarray, np.ndarray]], n_texts: int
) -> pa.ListArray:
    """Group (text indices, hashes) array pairs into a sorted list of distinct hashes per text."""
    text_indices, hashes = map(
        np.concatenate,
        zip((np.zeros(0, np.int64), np.zeros(0, np.uint64)), *indexed_hashes),
    )
    order = np.lexsort((hashes, text_indices))
    order = order[is_run_start(text_indices[order], hashes[order])]
    return make_list_array(
        np.bincount(text_indices[order], minlength=n_texts),
        hashes[order].view(np.int64),
    )


def _build_common_shingle_filter(items: DataFrame, width: int) -> BloomFilter:
    def extract_shingles(texts: pa.Array) -> pa.Array:
        shingle_sets = hash_normalised_words(texts).shingles(width).distinct()
        return make_list_array(shingle_sets.counts, shingle_sets.values.view(np.int64))

    shingles = items.select(
        chunked_udf(extract_shingles, "array<long>", col("text")).alias("keys")
    )
    common_shingles = (
        shingles.selectExpr("explode(keys) AS key")
        .groupBy("key")
        .count()
        .filter(col("count") > _STOCK_ITEMS)
    )
    common_shingles = materialize(common_shingles)
    return BloomFilter.of(
        common_shingles, common_shingles.count(), _FILTER_BITS_PER_SHINGLE
    )


def _compute_item_signatures(
    benchmark: DataFrame, width: int, threshold: float, miss_rate: float
) -> DataFrame:
    """Return the surrogate key ``item``, partition, ``shingles`` and ``signature`` of each distinct item with words."""
    items = benchmark.select(
        col("item_id").cast("long"), sanitize_text("text").alias("text")
    ).distinct()
    common_filter = _build_common_shingle_filter(items, width)

    def compute_signatures(texts: pa.Array) -> pa.Array:
        words = hash_normalised_words(texts)
        shingle_sets = words.shingles(width).distinct()
        min_overlap = np.maximum(
            np.ceil(np.round(threshold * shingle_sets.counts, 9)), 1
        )
        is_common = common_filter.passes(shingle_sets.values)
        running_common_count = (
            is_common.cumsum()
            - lengths_to_offsets(shingle_sets.tally(is_common))[shingle_sets.owners()]
        )
        keep_mask = ~is_common | (
            running_common_count > _STOCK_SHARE * min_overlap[shingle_sets.owners()]
        )
        values = shingle_sets.values[keep_mask]
        sizes = shingle_sets.tally(keep_mask)
        minhashes = []
        offsets = lengths_to_offsets(sizes)
        block_sizes = np.where(sizes > 0, 1 << np.frexp(sizes - 1)[1], 0)
        collision_probs = (min_overlap - (shingle_sets.counts - sizes)) / np.maximum(
            sizes + block_sizes - 1, 1
        )
        permutation_counts = _required_permutations(collision_probs, miss_rate)
        for block_size, n_permutations in set(
            zip(
                block_sizes[block_sizes > 0].tolist(),
                permutation_counts[block_sizes > 0].tolist(),
            )
        ):
            partition = _ItemPartition(width, block_size, n_permutations)
            item_indices = np.flatnonzero(
                (block_sizes == block_size) & (permutation_counts == n_permutations)
            )
            shingles = values[
                partition.places(offsets[item_indices], offsets[item_indices + 1])
            ]
            minhashes += [
                (item_indices, (shingles * multiplier).min(axis=1))
                for multiplier in partition.factors()
            ]
        return to_struct_array(
            width=np.minimum(words.counts, width),
            block=block_sizes.astype(np.int64),
            n_permutations=permutation_counts,
            shingles=make_list_array(
                shingle_sets.counts, shingle_sets.values.view(np.int64)
            ),
            signature=_group_hashes_by_text(minhashes, len(texts)),
        )

    signature_col = chunked_udf(
        compute_signatures,
        f"width long, block long, n_permutations long, {_SIGNATURE_SCHEMA}",
        col("text"),
    )
    indexed_items = items.withColumns(
        {"signed": signature_col, "item": monotonically_increasing_id()}
    )
    return stored(
        indexed_items.select("item", "item_id", "signed.*").filter("block > 0"),
        "benchmark-signatures",
    )


def _compute_block_minhashes(
    shingles: TokenHashes, is_hit: np.ndarray, partition: _ItemPartition
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per permutation, return the text indices and MinHash values of blocks whose minimum shingle is a Bloom filter hit."""
    offsets = lengths_to_offsets(shingles.counts)
    hit_indices = np.flatnonzero(is_hit)
    text_indices = np.searchsorted(offsets, hit_indices, "right") - 1
    starts = hit_indices - (hit_indices - offsets[text_indices]) % partition.block
    text_indices = text_indices[is_run_start(starts)]
    starts = starts[is_run_start(starts)]
    positions = partition.places(starts, offsets[text_indices + 1])
    # Deduplicate blocks, since a repetitive text can contain the same block many times.
    unique_blocks = np.unique(
        shingles.values[positions].sum(axis=1) + mix64(text_indices), return_index=True
    )[1]
    text_indices = text_indices[unique_blocks]
    values = shingles.values[positions[unique_blocks]]
    is_hit = is_hit[positions[unique_blocks]]
    minhashes = []
    block_indices = np.arange(len(text_indices))
    for multiplier in partition.factors() if len(text_indices) else ():
        min_index = block_indices, (values * multiplier).argmin(axis=1)
        minhashes.append(
            (
                text_indices[is_hit[min_index]],
                values[min_index][is_hit[min_index]] * multiplier,
            )
        )
    return minhashes


def _compute_document_signatures(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Return ``digest``, ``signature`` and the Bloom-filtered ``shingles`` of texts that may collide with an item.

    ``probe`` is a digest of that shingle set. Texts with the same ``probe``, such as all those quoting one passage,
    contain the same items, so they share a single search.
    """
    partition_stats = (
        items.groupBy("width", "block")
        .agg(F.max("n_permutations"), F.sum(size("shingles")))
        .collect()
    )
    keys = items.select(explode("shingles").alias("key"))
    bloom_filter = BloomFilter.of(
        keys, sum(n for *_, n in partition_stats), _FILTER_BITS_PER_SHINGLE
    )
    partitions = [_ItemPartition(*row[:-1]) for row in partition_stats]

    def compute_signatures(texts: pa.Array) -> pa.Array:
        words = hash_normalised_words(texts)
        hits = []
        minhashes = []
        for width in {partition.width for partition in partitions}:
            shingles = words.windows(width)
            is_hit = bloom_filter.passes(shingles.values)
            hits.append((shingles.owners()[is_hit], shingles.values[is_hit]))
            for partition in (
                partition for partition in partitions if partition.width == width
            ):
                minhashes += _compute_block_minhashes(shingles, is_hit, partition)
        return to_struct_array(
            shingles=_group_hashes_by_text(hits, len(texts)),
            signature=_group_hashes_by_text(minhashes, len(texts)),
        )

    signature_col = chunked_udf(
        compute_signatures, _SIGNATURE_SCHEMA, sanitize_text("text")
    )
    candidate_docs = docs.select("text", signature_col.alias("signed")).filter(
        size("signed.signature") >= _MIN_COLLISIONS
    )
    probe_key = text_digest(col("signed.shingles").cast("string"))
    return stored(
        candidate_docs.select(
            text_digest("text").alias("digest"), probe_key.alias("probe"), "signed.*"
        ),
        "signatures",
    )


def _candidates(doc_signatures: DataFrame, items: DataFrame) -> DataFrame:
    """Return the ``probe, item`` pairs with at least ``_MIN_COLLISIONS`` MinHash collisions."""
    doc_minhashes = doc_signatures.select(
        "probe", explode("signature").alias("minimum")
    ).distinct()
    item_minhashes = items.select("item", explode("signature").alias("minimum"))
    item_minhashes = item_minhashes.join(
        doc_minhashes.select("minimum").distinct().hint("merge"), "minimum"
    )
    collisions = (
        skew_join(doc_minhashes, item_minhashes, ["minimum"], "probe", "inner")
        .groupBy("probe", "item")
        .count()
    )
    return collisions.filter(col("count") >= _MIN_COLLISIONS).drop("count")


def _verify_candidates(
    candidates: DataFrame, doc_signatures: DataFrame, items: DataFrame, threshold: float
) -> DataFrame:
    """Verify candidates by exact containment and return the ``matches`` for each ``probe``."""
    pairs = skew_join(
        candidates,
        items.select("item", "item_id", "shingles"),
        ["item"],
        "probe",
        "inner",
    )
    item_shingles = pairs.selectExpr(
        "probe",
        "item",
        "item_id",
        "size(shingles) AS size",
        "explode(shingles) AS shingle",
    )
    doc_shingles = doc_signatures.select(
        "probe", explode("shingles").alias("shingle")
    ).distinct()
    overlaps = (
        item_shingles.join(doc_shingles.hint("merge"), ["probe", "shingle"])
        .groupBy("probe", "item", "item_id", "size")
        .count()
    )
    match = struct(
        "item_id", col("count").alias("n_shared"), expr("count / size AS containment")
    )
    verified = overlaps.filter(col("count") >= F.round(threshold * col("size"), 9))
    return verified.groupBy("probe").agg(
        sort_array(collect_list(match)).alias("matches")
    )


def with_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 5,
    threshold: float = 0.5,
    miss_rate: float = 1e-6,
    output: str = "benchmark_matches",
) -> DataFrame:
    """Add a column of the ``benchmark`` items (``item_id, text``) with at least ``threshold`` containment in ``text``.

    Containment is the fraction of an item's shingles found in the text. ``output`` lists
    ``item_id, n_shared, containment`` sorted by item id, and replaces any existing column of that name.
    Case and punctuation are ignored. An item of fewer than ``width`` words matches wherever it appears in full,
    so a benchmark should not have bare answers such as "yes" as items. An item exactly at the threshold is missed
    with probability at most ``miss_rate``, and a fully contained one with about the square of that.

    Texts are searched without truncation. Texts and items that are null or have no words match nothing, as does an
    empty benchmark; empty input returns an empty DataFrame. Every row is preserved and matched on its text,
    regardless of ``doc_id``, and duplicate items count once.

    No text is persisted, and no item is collected to the driver. The rows are shuffled only if there are too many
    matches to broadcast.
    """
    if width < 1 or not 0 < threshold <= 1 or not 0 < miss_rate < 1:
        raise ValueError(
            "width must be positive, and threshold and miss_rate between 0 and 1"
        )
    items = _compute_item_signatures(benchmark, width, threshold, miss_rate)
    doc_signatures = _compute_document_signatures(docs, items)
    matches_by_probe = _verify_candidates(
        _candidates(doc_signatures, items), doc_signatures, items, threshold
    )
    matches_by_text = skew_join(
        doc_signatures.select("digest", "probe").distinct(),
        matches_by_probe,
        ["probe"],
        "digest",
        "inner",
    )
    match_lookup = stored(
        matches_by_text.select("digest", "matches"), "benchmark-matches"
    )
    n_matches = match_lookup.agg(F.sum(size("matches"))).first()[0] or 0
    joined = with_lookup_value(
        docs, text_digest("text"), match_lookup, output, col("doc_id"), n_matches
    )
    return joined.withColumn(output, coalesce(output, array()))


def decontaminate(docs: DataFrame, benchmark: DataFrame, **options: float) -> DataFrame:
    """Drop the rows of ``docs`` that contain a benchmark item. ``options`` are passed to ``with_benchmark_matches``."""
    matches_col = temp_column_name()
    return (
        with_benchmark_matches(docs, benchmark, output=matches_col, **options)
        .filter(size(matches_col) == 0)
        .drop(matches_col)
    )
