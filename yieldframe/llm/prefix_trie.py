"""A prefix trie over conversation turns, to find shared prefixes and the bytes saved by deduplicating them.

When conversations are sorted by their turns, those with a given prefix form a contiguous range. Each prefix's
range is found independently, by binary search in a sparse table over the longest common prefixes (LCPs) of
adjacent rows. All node statistics are then range minima or differences of cumulative sums, so no stack or
tree traversal is needed.

The sorted rows are range-partitioned into blocks of bounded size, however many conversations share a prefix.
Only prefixes of a block's first and last conversation can span blocks, and their partial aggregates are merged
afterwards. Turns are represented by 128-bit digests, so no text is shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    struct,
    unhex,
)

from yieldframe.functions.expressions import to_aliased_columns
from yieldframe.functions.linalg import register_pickle_by_value
from yieldframe.llm.arrays import (
    byte_view,
    make_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from yieldframe.llm.frames import stored, sanitize_text
from yieldframe.llm.range_minimum import SparseTable

_DIGEST_BYTES = 16
# Values of ``side``: the previous block's last row, one of this block's own rows, or the next block's first row.
_BEFORE, _OWN, _AFTER = -1, 0, 1
_SUM_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_bytes")
_PARTIAL_NODES_SCHEMA = (
    "block int, prefix binary, parent_prefix binary, depth long, conv_id long, parent_conv_id long, n_bytes long,"
    "n_convs long, n_children long, n_leaves long, saved_bytes long, ending array<long>"
)
_DIGESTS_PER_BATCH = 10_000


def _common_prefix_lengths(paths: pa.Array) -> np.ndarray:
    """Return the number of leading turns that each path shares with the next."""
    data, offsets = byte_view(paths)
    turns = data.view(f"V{_DIGEST_BYTES}")
    offsets = offsets // _DIGEST_BYTES
    lcp = np.minimum(np.diff(offsets)[:-1], np.diff(offsets)[1:])
    pairs = lengths_to_parent_indices(lcp)
    depths = concat_ranges(0, lcp)
    is_mismatch = turns[offsets[pairs] + depths] != turns[offsets[pairs + 1] + depths]
    np.minimum.at(lcp, pairs[is_mismatch], depths[is_mismatch])
    return lcp


def _prefix_digests(path: bytes, max_depth: int) -> list[bytes]:
    """Return a digest for each prefix of a path, from the empty prefix up to ``max_depth`` turns."""
    hasher, digests = hashlib.sha256(), []
    for depth in range(max_depth + 1):
        digests.append(hasher.digest()[:_DIGEST_BYTES])
        hasher.update(path[depth * _DIGEST_BYTES : (depth + 1) * _DIGEST_BYTES])
    return digests


def _build_partial_nodes(block: pa.Table) -> pa.Table:
    """Return one row per node with members in this block. ``prefix`` is set only for nodes that span blocks."""
    block = block.sort_by(
        [(name, "ascending") for name in ("side", "path", "conv_id")]
    ).combine_chunks()
    sides = block["side"].to_numpy()
    # ``lcp[i]`` is the LCP length of rows i - 1 and i. It is -1 at both ends of the global sort order.
    pad_width = (int(sides[0] == _OWN), int(sides[-1] == _OWN))
    lcp = np.pad(
        _common_prefix_lengths(block["path"].chunk(0)), pad_width, constant_values=-1
    )
    block = block.filter(sides == _OWN)
    ids = block["conv_id"].to_numpy()
    sizes = block["sizes"].combine_chunks()
    lengths = sizes.value_lengths().to_numpy()
    cum_bytes = lengths_to_offsets(sizes.flatten().to_numpy())
    turn_offsets = lengths_to_offsets(lengths)[:-1]
    lcp_table = SparseTable(lcp[1:-1])

    def find_member_ranges(
        rows: np.ndarray, depths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return (
            lcp_table.reach_left(rows, depths),
            lcp_table.reach_right(rows, depths) + 1,
        )

    def count_prefix_bytes(rows: np.ndarray | slice, depths: np.ndarray) -> np.ndarray:
        return (
            cum_bytes[turn_offsets[rows] + np.maximum(depths, 0)]
            - cum_bytes[turn_offsets[rows]]
        )

    # Each row adds a node for every prefix it does not share with the previous row; the first row adds all of its own.
    first_depths = np.append(0, lcp[1:-1] + 1)
    n_new_nodes = lengths + 1 - first_depths
    rows = lengths_to_parent_indices(n_new_nodes)
    depths = concat_ranges(first_depths, n_new_nodes)
    node_offsets = lengths_to_offsets(n_new_nodes)[:-1] - first_depths

    def find_node_indices(rows: np.ndarray, depths: np.ndarray) -> np.ndarray:
        return node_offsets[lcp_table.reach_left(rows, depths)] + depths

    (starts, ends), parents = find_member_ranges(rows, depths), find_node_indices(
        rows, np.maximum(depths - 1, 0)
    )
    conv_ids = SparseTable(ids).minimum(starts, ends)
    starts_in_block = lcp[starts] < depths
    prefix_keys = np.full(len(rows), None, object)
    for row, shared_depth in ((0, lcp[0]), (len(ids) - 1, lcp[-1])):
        boundary_nodes = find_node_indices(
            np.full(shared_depth + 1, row), np.arange(shared_depth + 1)
        )
        prefix_keys[boundary_nodes] = np.array(
            _prefix_digests(block["path"][row].as_py(), shared_depth), object
        )

    # Each member after the first saves the bytes it shares with the previous row, from the node's own turn onwards.
    duplicate_starts = starts + starts_in_block
    ancestor_bytes = count_prefix_bytes(rows, depths - 1)
    cum_saved = lengths_to_offsets(count_prefix_bytes(slice(None), lcp[:-1]))
    cum_leaves = lengths_to_offsets(lcp[1:] < lengths)
    # Members that end at a node sort first in its range.
    n_ending = (
        np.minimum(SparseTable(-lengths).reach_right(starts, -depths), ends) - starts
    )
    return pa.table(
        {
            "block": np.full(len(rows), block["block"][0].as_py(), np.int32),
            "prefix": pa.array(prefix_keys, pa.binary()),
            "parent_prefix": pa.array(
                prefix_keys[parents], pa.binary(), mask=depths == 0
            ),
            "depth": depths,
            "conv_id": conv_ids,
            "parent_conv_id": pa.array(conv_ids[parents], mask=depths == 0),
            "n_bytes": count_prefix_bytes(rows, depths) - ancestor_bytes,
            "n_convs": ends - starts,
            "n_children": np.bincount(
                parents[starts_in_block & (depths > 0)], minlength=len(rows)
            ),
            "n_leaves": cum_leaves[ends] - cum_leaves[starts],
            "saved_bytes": cum_saved[ends]
            - cum_saved[duplicate_starts]
            - (ends - duplicate_starts) * ancestor_bytes,
            "ending": make_list_array(n_ending, ids[concat_ranges(starts, n_ending)]),
        }
    )


def _build_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Return one row per conversation, with its concatenated turn digests and the byte size of each turn's text."""
    role = sanitize_text("role")
    text = sanitize_text("text")
    digest = unhex(sha2(concat_ws(":", octet_length(role), role, text), 256)).substr(
        1, _DIGEST_BYTES
    )
    step = struct("turn", digest.alias("digest"), octet_length(text).alias("n_bytes"))
    steps = turns.select(col("conv_id").cast("long"), step.alias("step"))
    if conversations is not None:
        steps = steps.unionByName(
            conversations.select(col("conv_id").cast("long")), allowMissingColumns=True
        )
    by_conversation = steps.filter("conv_id IS NOT NULL").groupBy("conv_id")
    sorted_steps = by_conversation.agg(sort_array(collect_list("step")).alias("steps"))
    path_expr = "unhex(array_join(transform(steps.digest, digest -> hex(digest)), ''))"
    return sorted_steps.selectExpr(
        "conv_id", f"{path_expr} AS path", "steps.n_bytes AS sizes"
    )


def _with_boundary_paths(paths: DataFrame) -> DataFrame:
    """Add the previous block's last path and the next block's first path to each block."""
    block_bounds = paths.groupBy("block").agg(
        F.min("path").alias("first"), F.max("path").alias("last")
    )
    # Blocks can be empty, so find neighbours with lag/lead. The unpartitioned window holds only the block ids.
    neighbour_exprs = (
        "lag(block) OVER (ORDER BY block) AS lower",
        "lead(block) OVER (ORDER BY block) AS upper",
    )
    neighbours = paths.select("block").distinct().selectExpr("block", *neighbour_exprs)
    stack_expr = f"stack(2, upper, {_BEFORE}, last, lower, {_AFTER}, first) AS (block, side, path)"
    boundary_paths = block_bounds.join(neighbours, "block").selectExpr(stack_expr)
    return paths.withColumn("side", lit(_OWN)).unionByName(
        boundary_paths.dropna(), allowMissingColumns=True
    )


class PrefixTrie:
    """A prefix trie of the conversations in ``turns`` (``conv_id, turn, role, text``).

    A node is a distinct sequence of leading turns, compared by role and full text, and its members are the
    conversations that start with it. It is keyed by ``depth`` and ``conv_id``, the smallest id among its members.
    The root has depth 0 and no text. ``conversations`` may list additional ids, which count even without turns.

    Turns are ordered by ``turn``, nulls first, with ties broken by digest, so input row order never matters.
    A duplicate row counts as an extra turn. A null role or text is treated as empty, rows with a null ``conv_id``
    are dropped, and no other column is read. With no conversations there are no nodes, not even a root. Texts
    may have any length; each conversation is held as a single value of 20 bytes per turn.

    ``block_turns`` is the approximate number of turns a task holds in memory at once; it does not affect results.
    """

    def __init__(
        self,
        turns: DataFrame,
        conversations: DataFrame | None = None,
        block_turns: int = 500_000,
    ) -> None:
        register_pickle_by_value()
        paths = stored(_build_paths(turns, conversations), "conversation-paths")
        n_blocks = (
            paths.agg(F.sum(size("sizes") + 1)).first()[0] or 0
        ) // block_turns + 1
        n_blocks = max(n_blocks, turns.sparkSession.sparkContext.defaultParallelism)
        # Range boundaries come from sampling, so materialize the partitioning before anything depends on it.
        partitioned = paths.repartitionByRange(n_blocks, "path", "conv_id").withColumn(
            "block", spark_partition_id()
        )
        blocks = _with_boundary_paths(
            stored(partitioned, "sorted-paths")
        ).repartitionById(n_blocks, "block")
        self._pieces = stored(
            blocks.groupBy("block").applyInArrow(
                _build_partial_nodes, _PARTIAL_NODES_SCHEMA
            ),
            "trie-pieces",
        )

    def _spanning(self) -> DataFrame:
        """Return the partial rows of nodes that span blocks, at most one per block, each with its node's totals."""
        node_window = Window.partitionBy("prefix")
        totals = {name: F.sum(name).over(node_window) for name in _SUM_COLUMNS} | {
            "conv_id": F.min("conv_id").over(node_window)
        }
        is_first_block = col("block") == F.min("block").over(node_window)
        return self._pieces.filter("prefix IS NOT NULL").withColumns(
            totals | {"leads": is_first_block}
        )

    def nodes(self) -> DataFrame:
        """Return one row per node.

        Columns are ``conv_id, depth, parent_conv_id`` (null for the root), the member count ``n_convs``,
        ``n_children``, and ``n_bytes``, the UTF-8 size of the node's last text. ``n_leaves`` counts the leaves of its
        subtree, and ``saved_bytes`` sums (``n_convs`` - 1) * ``n_bytes`` over it; a subtree includes the node itself.
        """
        spanning_nodes = self._spanning()
        local_nodes = self._pieces.filter("prefix IS NULL")
        nodes = local_nodes.unionByName(spanning_nodes.filter("leads").drop("leads"))
        # Including the block in the join key avoids skew from the root's many children.
        parents = spanning_nodes.selectExpr(
            "block", "prefix AS parent_prefix", "conv_id AS spanning_parent"
        )
        return nodes.join(parents, ["block", "parent_prefix"], "left").selectExpr(
            "conv_id",
            "depth",
            "coalesce(spanning_parent, parent_conv_id) AS parent_conv_id",
            *_SUM_COLUMNS,
            "n_bytes",
        )

    def endings(self) -> DataFrame:
        """Return each node's ``conv_id, depth`` with ``members``, the ascending ids of conversations that end there.

        These conversations are exact duplicates. Large groups are split across rows with non-overlapping id ranges.
        """
        partial_nodes = self._pieces.filter("prefix IS NULL").unionByName(
            self._spanning().drop("leads")
        )
        return partial_nodes.filter("size(ending) > 0").selectExpr(
            "conv_id", "depth", "ending AS members"
        )


def _hash_id_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[dict]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for (conv_id, depth), runs in groupby(rows, lambda row: row[:2]):
            hasher = hashlib.sha256()
            for i, (*_, ids) in enumerate(runs):
                hasher.update(b"," + ids if i else ids)
            yield {
                "conv_id": conv_id,
                "depth": depth,
                "ends_sha256": hasher.hexdigest(),
            }

    digests = iter_digests()
    while rows := list(islice(digests, _DIGESTS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(rows)


def with_ending_digests(nodes: DataFrame, endings: DataFrame) -> DataFrame:
    """Add ``ends_sha256``, the digest of the ascending, comma-separated ids of conversations that end at each node.

    Partial digests cannot be merged, so each node's id runs are streamed through one hasher, never all held in memory.
    """
    register_pickle_by_value()
    key_cols = ["conv_id", "depth"]
    runs = endings.repartition(*key_cols).sortWithinPartitions(
        *key_cols, col("members")[0]
    )
    serialized_runs = runs.select(
        *key_cols, *to_aliased_columns(ids="binary(array_join(members, ','))")
    )
    digests = serialized_runs.mapInArrow(
        _hash_id_runs, "conv_id long, depth long, ends_sha256 string"
    )
    return nodes.join(digests.hint("merge"), key_cols, "left").fillna(
        hashlib.sha256().hexdigest(), "ends_sha256"
    )
