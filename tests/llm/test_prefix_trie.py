"""Test the conversation trie against a brute-force trie built from every prefix. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size

from tests.support.tables import collect_sorted_rows
from yieldframe.llm.prefix_trie import PrefixTrie, with_ending_digests
from yieldframe.llm.range_minimum import SparseTable

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
COLUMNS = "conv_id depth parent_conv_id n_convs n_children n_leaves saved_bytes n_bytes ends_sha256".split()


@given(st.lists(st.integers(-1, 4), max_size=20), st.integers(-1, 5))
def test_sparse_table_matches_linear_scan(values, threshold):
    table = SparseTable(np.array(values, np.int64))
    positions = np.arange(len(values) + 1)
    boundaries = [
        -1,
        *(i for i, value in enumerate(values) if value < threshold),
        len(values),
    ]
    assert table.reach_right(positions, threshold).tolist() == [
        min(i for i in boundaries if i >= position) for position in positions
    ]
    assert table.reach_left(positions, threshold).tolist() == [
        max(i for i in boundaries if i < position) + 1 for position in positions
    ]
    starts, ends = np.triu_indices(len(values) + 1, 1)
    assert table.minimum(starts, ends).tolist() == [
        min(values[start:end]) for start, end in zip(starts, ends)
    ]


def brute_force_trie_nodes(conversations):
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[
                tuple((role or "", text or "") for role, text in turns[:depth])
            ].append(conv_id)
    byte_sizes = {
        node: len(node[-1][1].encode()) if node else 0 for node in ids_by_prefix
    }
    child_counts = {
        node: sum(other[:-1] == node for other in ids_by_prefix if other)
        for node in ids_by_prefix
    }
    rows = []
    for node, ids in ids_by_prefix.items():
        subtree = [other for other in ids_by_prefix if other[: len(node)] == node]
        terminal_ids = ",".join(
            str(conv_id) for conv_id in ids if len(conversations[conv_id]) == len(node)
        )
        node_fields = (
            ids[0],
            len(node),
            ids_by_prefix[node[:-1]][0] if node else None,
            len(ids),
            child_counts[node],
        )
        subtree_totals = (
            sum(not child_counts[n] for n in subtree),
            sum((len(ids_by_prefix[n]) - 1) * byte_sizes[n] for n in subtree),
        )
        rows.append(
            (
                *node_fields,
                *subtree_totals,
                byte_sizes[node],
                hashlib.sha256(terminal_ids.encode()).hexdigest(),
            )
        )
    return sorted(rows)


def build_trie(spark, conversations, **options):
    rows = [
        (i, 3 * n or None, *turn)
        for i, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    random.Random(0).shuffle(rows)
    turns_df = spark.createDataFrame([*rows, (None, 1, "user", "no id")], TURNS_SCHEMA)
    conflicting_cols = dict.fromkeys(("path", "BLOCK", "step", "depth"), lit("mine"))
    ids_df = spark.createDataFrame(
        [(conv_id,) for conv_id in conversations], "conv_id long"
    )
    return PrefixTrie(turns_df.withColumns(conflicting_cols), ids_df, **options)


def collect_trie_nodes(trie):
    return collect_sorted_rows(
        with_ending_digests(trie.nodes(), trie.endings()).select(*COLUMNS)
    )


@pytest.mark.parametrize("block_turns", [500_000, 60])
def test_shared_prefixes_and_duplicates_match_brute_force_for_any_block_size(
    spark, block_turns
):
    rng = random.Random(block_turns)
    choices = [
        ("user", "hi"),
        ("bot", "hi"),
        ("use", "rhi"),
        (None, "é\U0001f331"),
        ("", None),
        ("bot", "x" * 100_000),
    ]
    conversations = {
        conv_id: (
            rng.choices(choices, [12, 4, 1, 1, 1, 0.2], k=rng.randrange(7))
            if conv_id % 3
            else choices[:3]
        )
        for conv_id in rng.sample(range(-500, 5000), 300)
    }
    assert collect_trie_nodes(
        build_trie(spark, conversations, block_turns=block_turns)
    ) == brute_force_trie_nodes(conversations)


@pytest.mark.parametrize(
    "conversations", [{}, {7: []}, {2: [("user", "a")] * 2, 10: [("user", "a")]}]
)
def test_empty_and_minimal_inputs_match_brute_force(spark, conversations):
    assert collect_trie_nodes(
        build_trie(spark, conversations)
    ) == brute_force_trie_nodes(conversations)


def test_tied_and_duplicate_turns_are_independent_of_row_order(spark):
    tied_turns = [(0, "user", "b"), (0, "user", "a"), (0, "user", "a")]
    turns_df = spark.createDataFrame(
        [(1, *turn) for turn in tied_turns]
        + [(2, *turn) for turn in reversed(tied_turns)],
        TURNS_SCHEMA,
    )
    assert collect_sorted_rows(
        PrefixTrie(turns_df).nodes().select("depth", "n_convs")
    ) == [(depth, 2) for depth in range(4)]


def test_skewed_duplicates_are_split_across_blocks_and_long_conversations_scale_linearly(
    spark,
):
    duplicates_df = spark.range(2, 20_002).selectExpr(
        "id AS conv_id", "0 AS turn", "'user' AS role", "'hello' AS text"
    )
    long_conversations_df = spark.range(60_000).selectExpr(
        "id % 2", "id DIV 2", "'user'", "'more'"
    )
    trie = PrefixTrie(duplicates_df.union(long_conversations_df))
    assert trie.endings().agg(F.max(size("members"))).first()[0] < 10_000
    top_level_df = (
        trie.nodes()
        .filter("depth = 1")
        .select("conv_id", "n_convs", "n_leaves", "saved_bytes")
    )
    assert collect_sorted_rows(top_level_df) == [
        (0, 2, 1, 4 * 30_000),
        (2, 20_000, 1, 5 * 19_999),
    ]
    assert trie.nodes().count() == 30_002
