"""Exact Jaccard similarity self-join on word shingles, using T-occurrence search.

1. ``shingle_index`` deduplicates identical sets and keeps those with enough shared tokens to have a match.
2. Prefix filtering: two matching sets share one of their rarest tokens. Each prefix token selects its most
   central set as the pivot (the ``host`` column) and assigns its other sets to that pivot's group as
   candidates. Every matching pair therefore falls within some group, and a set joins only a few groups
   regardless of its token count. Candidate pairs are never enumerated.
3. Each group is partitioned into blocks of bounded size, with the pivot replicated to each. Within a block,
   ``divide_skip`` finds the sets with the minimum overlap required by the threshold. Two candidates may
   share several groups, but are compared only in the group of their first common token.
4. Candidates then query the other blocks of their group. When only components are needed, candidates already
   connected to the pivot skip this step, which keeps the cost linear for a large cluster of near-duplicates.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, expr, max_by, struct

from yieldframe.llm.divide_skip import InvertedIndex
from yieldframe.llm.frames import skew_join, stored, sanitize_text
from yieldframe.llm.graph import connected_components
from yieldframe.llm.shingle_index import FREQUENCY_SHIFT, index_corpus
from yieldframe.llm.text import TokenHashes
from yieldframe.operators.joins import broadcast_if_small
from yieldframe.storage import materialize

BLOCK_TOKENS = 1 << 20
# Each token's postings are joined in slices of about 2 ** _SLICE_BITS rows.
_SLICE_BITS = 10
_LINKS_SCHEMA = "host long, left_id long, right_id long, overlap long, jaccard double, reaches_host boolean"


def _search_block(block: pa.Table, threshold: Fraction, spanning: bool) -> pa.Table:
    """Match each query against the block's target sets. With ``spanning``, skip pairs that are already connected."""
    block = block.sort_by(
        [("reaches_host", "descending"), ("doc_id", "ascending")]
    ).combine_chunks()
    ids, sizes, is_query, queries_all, is_target, reaches_pivot = (
        block[name].to_numpy()
        for name in ("doc_id", "size", "asks", "asks_all", "resident", "reaches_host")
    )
    pivot_id = block["host"][0].as_py()
    tokens = block["tokens"].chunk(0)
    n_tokens = tokens.value_lengths().to_numpy()
    index = InvertedIndex(TokenHashes(tokens.flatten().to_numpy(), n_tokens))
    # Label 0 identifies the pivot's component.
    labels = np.where(reaches_pivot, 0, np.arange(len(ids)) + 1)
    is_pending = is_target.copy()
    edges = []
    for query in np.flatnonzero(is_query):
        if spanning and labels[query] == 0 and ids[query] != pivot_id:
            continue
        is_pending[query] = False
        min_overlap = -(
            -(sizes + sizes[query])
            * threshold.numerator
            // (threshold.numerator + threshold.denominator)
        )
        candidates = np.flatnonzero(
            is_pending
            & (labels != labels[query])
            & (queries_all[query] | reaches_pivot)
        )
        candidates = candidates[
            index.overlap_bounds(query, candidates) >= min_overlap[candidates]
        ]
        if len(candidates) and ids[query] != pivot_id:
            prefix_positions = block["places"][query].values.to_numpy()
            first_common = index.first_common(
                query, candidates, prefix_positions.max() + 1
            )
            candidates = candidates[
                np.isin(first_common, prefix_positions)
                & (n_tokens[query] - first_common >= min_overlap[candidates])
            ]
        if not len(candidates):
            continue
        candidate_mask = bytearray(len(ids))
        np.frombuffer(candidate_mask, bool)[candidates] = True
        for match, overlap in index.divide_skip(query, min_overlap, candidate_mask):
            edges.append((query, match, overlap))
            if spanning:
                merged_mask = (labels == labels[query]) | (labels == labels[match])
                labels[merged_mask] = min(labels[query], labels[match])
                np.frombuffer(candidate_mask, bool)[merged_mask] = False
    query, match, overlap = np.array(edges, np.int64).reshape(-1, 3).T
    return pa.table(
        {
            "host": np.full(len(edges), pivot_id),
            "left_id": np.minimum(ids[query], ids[match]),
            "right_id": np.maximum(ids[query], ids[match]),
            "overlap": overlap,
            "jaccard": overlap / (sizes[query] + sizes[match] - overlap),
            "reaches_host": (labels[query] == 0) & spanning,
        }
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep one row per ``doc_id``, choosing the text that sorts last. All rows with a null id are kept.

    Ids are usually unique, which is checked by scanning only that column. Texts are shuffled only if ids repeat.
    """
    by_id = docs.filter("doc_id IS NOT NULL").groupBy("doc_id")
    if by_id.count().filter("count > 1").isEmpty():
        return docs
    deduplicated = by_id.agg(
        max_by(struct("*"), sanitize_text("text")).alias("row")
    ).select("row.*")
    return deduplicated.union(docs.filter("doc_id IS NULL"))


class JaccardJoin:
    """Match documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``width`` words is a single
    shingle. A null or blank text has no shingles and matches nothing. Rows with the same ``doc_id`` count as
    one document (see ``deduplicate_by_id``), and rows with a null id are excluded from matching. Other columns
    are not read, and empty input gives empty results. The threshold is inclusive.
    Very long texts are shingled in full, using tens of bytes of working memory per word.

    ``block_sets`` and ``bucket_postings`` limit memory use per task; they do not affect results.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        threshold: float = 0.75,
        block_sets: int = 512,
        bucket_postings: int = 1_500_000,
    ) -> None:
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "width must be positive, and threshold above 0 and at most 1"
            )
        self._docs = deduplicate_by_id(docs)
        self._block_sets = block_sets
        self._threshold = Fraction(threshold).limit_denominator(10_000)
        texts = self._docs.select(
            col("doc_id").cast("long"), sanitize_text("text").alias("text")
        ).dropna()
        self._members, self._sets = index_corpus(
            texts, width, self._threshold, bucket_postings
        )

    def members(self) -> DataFrame:
        """Return each document's ``doc_id, n_shingles, representative_id`` (the smallest id with the same set)."""
        return self._members

    def pairs(self) -> DataFrame:
        """Return all matching pairs of representatives as ``left_id < right_id``, ``overlap`` and ``jaccard``."""
        return (
            self._links(spanning=False)
            .select("left_id", "right_id", "overlap", "jaccard")
            .distinct()
        )

    def components(self) -> DataFrame:
        """Return ``members`` with ``component_id``, the smallest id in the document's connected component."""
        components = connected_components(
            self._links(spanning=True), "left_id", "right_id"
        )
        components = components.withColumnRenamed("node", "representative_id")
        return skew_join(
            self._members, components, ["representative_id"], "doc_id"
        ).selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(component, representative_id) AS component_id",
            "representative_id",
        )

    def deduplicated(self) -> DataFrame:
        """Return the input without near-duplicates, keeping the smallest id in each connected component."""
        duplicates = stored(
            self.components().filter("doc_id != component_id").select("doc_id"),
            "near-copies",
        )
        join_condition = self._docs["doc_id"] == duplicates["doc_id"]
        return self._docs.join(
            broadcast_if_small(duplicates, duplicates.count()),
            join_condition,
            "left_anti",
        )

    def _guests(self) -> DataFrame:
        """Assign candidates to pivot groups, returning ``host, doc_id, n_tokens, places``.

        ``places`` holds the positions of the prefix tokens that assign the set to that group. A token's ``reach``
        in a set is the maximum size of a matching set for which it can be the first common token. If no other
        set containing the token satisfies this length filter, the token produces no assignment for the set.
        """
        numerator, denominator = self._threshold.as_integer_ratio()
        prefix_length = f"CAST(size(tokens) - (size * {numerator} + {denominator - 1}) DIV {denominator} + 1 AS INT)"
        n_slices = f"shiftleft(1L, greatest(CAST(shiftright(token, {FREQUENCY_SHIFT}) AS INT) - {_SLICE_BITS}, 0))"
        prefix_expr = f"posexplode(slice(tokens, 1, {prefix_length})) AS (place, token)"
        postings = (
            self._sets.selectExpr("*", "size(tokens) AS n_tokens")
            .selectExpr("*", prefix_expr)
            .drop("tokens")
        )
        postings = postings.withColumns(
            {
                "reach": expr(
                    f"(n_tokens - place) * {numerator + denominator}L DIV {numerator} - size"
                ),
                "slice": expr(f"pmod(xxhash64(doc_id), {n_slices})"),
            }
        )
        token_stats = postings.groupBy("token").agg(
            count("*").alias("n_sets"),
            F.min("size").alias("least_size"),
            F.max("reach").alias("most_reach"),
            max_by("doc_id", "centrality").alias("host"),
        )
        token_stats = token_stats.filter("n_sets > 1 AND least_size <= most_reach")
        token_stats = token_stats.selectExpr(
            "*", f"explode(sequence(0L, {n_slices} - 1)) AS slice"
        )
        candidates = postings.join(token_stats.hint("merge"), ["token", "slice"])
        candidates = candidates.filter(
            "least_size <= reach AND size <= most_reach AND doc_id != host"
        )
        return candidates.groupBy("host", "doc_id", "n_tokens").agg(
            collect_list("place").alias("places")
        )

    def _count_parts(self, candidates: DataFrame, output_col: str) -> DataFrame:
        """Return the number of block-sized partitions needed for each pivot's candidates."""
        count_expr = f"ceil(greatest(count(*) / {self._block_sets:d}, sum(n_tokens) / {BLOCK_TOKENS}))"
        return candidates.groupBy("host").agg(expr(count_expr).alias(output_col))

    def _search(
        self, assignments: DataFrame, block_keys: list[str], spanning: bool
    ) -> DataFrame:
        threshold = self._threshold

        def search_block(table: pa.Table) -> pa.Table:
            return _search_block(table, threshold, spanning)

        with_tokens = assignments.join(
            self._sets.select("doc_id", "size", "tokens").hint("merge"), "doc_id"
        )
        return materialize(
            with_tokens.groupBy(*block_keys).applyInArrow(search_block, _LINKS_SCHEMA)
        )

    def _links(self, spanning: bool) -> DataFrame:
        """Return edges between matching representatives, possibly with duplicates.

        With ``spanning``, return only enough edges to connect each component.
        """
        candidates = materialize(self._guests())
        block_counts = self._count_parts(candidates, "n_blocks")
        candidates = skew_join(candidates, block_counts, ["host"], "doc_id")
        candidates = materialize(
            candidates.withColumn("block", expr("pmod(xxhash64(doc_id), n_blocks)"))
        )
        pivots = candidates.selectExpr("host", "block", "host AS doc_id").distinct()
        assignments = candidates.select(*pivots.columns, "places").unionByName(
            pivots, allowMissingColumns=True
        )
        flag_exprs = (
            "true AS asks",
            "true AS asks_all",
            "true AS resident",
            "doc_id = host AS reaches_host",
        )
        block_edges = self._search(
            assignments.selectExpr("*", *flag_exprs), ["host", "block"], spanning
        )
        multi_block = candidates.filter("n_blocks > 1")
        return (
            block_edges
            if multi_block.isEmpty()
            else block_edges.union(
                self._links_across(multi_block, block_edges, spanning)
            )
        )

    def _links_across(
        self, candidates: DataFrame, block_edges: DataFrame, spanning: bool
    ) -> DataFrame:
        """Search each group's other blocks, in batches, for candidates not known to be connected to the pivot."""
        endpoints_expr = "explode(array(left_id, right_id)) AS doc_id"
        connected = (
            block_edges.filter("reaches_host")
            .selectExpr("host", "reaches_host", endpoints_expr)
            .distinct()
        )
        candidates = candidates.join(
            connected.hint("merge"), ["host", "doc_id"], "left"
        )
        candidates = materialize(candidates.fillna(False, "reaches_host"))
        batch_counts = self._count_parts(
            candidates.filter("NOT reaches_host"), "n_parties"
        )
        candidates = skew_join(candidates, batch_counts, ["host"], "doc_id", "inner")
        targets = candidates.selectExpr(
            "*", "explode(sequence(0, n_parties - 1)) AS party", "block AS visited"
        )
        queries = candidates.filter("NOT reaches_host").selectExpr(
            "*",
            "pmod(hash(doc_id), n_parties) AS party",
            "explode(sequence(0, n_blocks - 1)) AS visited",
        )
        assignments = targets.unionByName(queries.filter("visited != block"))
        # When two candidates query each other's blocks, only the one from the later block runs the comparison.
        flag_exprs = (
            "visited != block AS asks",
            "visited < block AS asks_all",
            "NOT asks AS resident",
        )
        assignments = assignments.selectExpr(
            "host", "visited", "party", "doc_id", "places", "reaches_host", *flag_exprs
        )
        return self._search(assignments, ["host", "visited", "party"], spanning)
