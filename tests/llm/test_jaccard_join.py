"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    create_documents_df,
    replace_random_words,
    prose,
    stated,
    words,
)
from tests.support.tables import assert_tables_equal, collect_sorted_rows
from yieldframe.llm import queries, sql
from yieldframe.llm.divide_skip import InvertedIndex
from yieldframe.llm.graph import connected_components
from yieldframe.llm.jaccard_join import JaccardJoin
from yieldframe.llm.text import TokenHashes


def shingle_set(text, width=5):
    tokens = (text or "").encode().lower().split()
    return frozenset(
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    )


def brute_force_similar_pairs(sets, threshold):
    pairs = combinations(enumerate(sets), 2)
    return [
        (i, j, len(a & b))
        for (i, a), (j, b) in pairs
        if a and len(a & b) >= threshold * len(a | b)
    ]


def reference_component_labels(n_nodes, edges):
    labels = list(range(n_nodes))
    for i, j, *_ in edges:
        low, high = sorted((labels[i], labels[j]))
        labels = [low if label == high else label for label in labels]
    return labels


@pytest.fixture(scope="module")
def tangle():
    """Shuffled texts that cover several kinds of overlap.

    Includes two near-duplicate clusters with increasing edit counts, a chain of sliding windows,
    texts that share a passage, exact duplicates and edge cases.
    """
    long_text, passage = words(3, 200), prose(4, 60)
    texts = [
        replace_random_words(prose(seed, 120), n % 7, n)
        for seed in (1, 2)
        for n in range(seed - 1, 60)
        if seed == 1 or n % 7
    ]
    texts += [" ".join(long_text[start : start + 70]) for start in range(0, 130, 8)]
    texts += [f"{prose(100 + n, n)} {passage}" for n in range(25)]
    texts += [
        prose(5).upper(),
        prose(5).replace(" ", "\n\t"),
        "A b",
        "a B",
        "b a",
        "É",
        "é",
        *EDGE_CASE_TEXTS * 2,
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"block_sets": 7, "bucket_postings": 3000},
        {"width": 2, "threshold": 0.6, "block_sets": 20},
    ],
    ids=["defaults", "small blocks and hot shingles", "other similarity"],
)
def test_pairs_and_components_match_brute_force(spark, tangle, options):
    sets = [shingle_set(text, options.get("width", 5)) for text in tangle]
    edges = brute_force_similar_pairs(
        sets, Fraction(str(options.get("threshold", 0.75)))
    )
    representatives = [
        sets.index(shingles) if shingles else i for i, shingles in enumerate(sets)
    ]
    join = JaccardJoin(create_documents_df(spark, tangle), **options)
    expected = zip(
        range(len(sets)),
        map(len, sets),
        reference_component_labels(len(sets), edges),
        representatives,
    )
    assert collect_sorted_rows(join.components()) == list(expected)
    representative_edges = [
        edge for edge in edges if {*edge[:2]} <= set(representatives)
    ]
    assert collect_sorted_rows(join.pairs().drop("jaccard")) == representative_edges


def test_templated_texts_yield_all_pairs_without_duplicate_non_host_pairs(spark):
    rng, template = random.Random(0), words(7, 200)
    texts = [
        " ".join(w + rng.choice("abc") * (i % 12 == 6) for i, w in enumerate(template))
        for _ in range(400)
    ]
    edges = brute_force_similar_pairs(list(map(shingle_set, texts)), Fraction(3, 4))
    join = JaccardJoin(create_documents_df(spark, texts), block_sets=150)
    edge_rows = join._links(spanning=False).collect()
    assert len(edges) > 100 and sorted({row[1:4] for row in edge_rows}) == edges
    non_host_pairs = [row[1:3] for row in edge_rows if row.host not in row[1:3]]
    assert len(non_host_pairs) == len(set(non_host_pairs))
    assert column(join.components(), "component_id") == reference_component_labels(
        len(texts), edges
    )


def test_similarity_threshold_is_inclusive(spark):
    at_threshold = words(1, 104)
    below_threshold = words(2, 105)
    texts = [
        " ".join(tokens)
        for tokens in (
            at_threshold,
            at_threshold[:79],
            below_threshold,
            below_threshold[:79],
        )
    ]
    assert column(
        JaccardJoin(create_documents_df(spark, texts)).components(), "component_id"
    ) == [0, 0, 2, 3]


def test_deduplication_handles_extreme_duplicate_and_null_ids(spark):
    first, second = sorted([prose(1), prose(2)])
    rows = [
        (2**63 - 1, first),
        (-(2**63), first),
        (-(2**63), first),
        (7, first),
        (7, second),
        (None, first),
    ]
    docs = spark.createDataFrame(
        [(*row, "mine") for row in rows],
        "doc_id long, text string, component_id string",
    )
    expected = [(-(2**63), first, "mine"), (7, second, "mine"), (None, first, "mine")]
    assert collect_sorted_rows(JaccardJoin(docs).deduplicated()) == expected


def test_query_matches_reference_sql(sample):
    expected = stated(sample.folder, sql.NEAR_DUPLICATE_GROUPS)
    assert (expected.doc_id != expected.component_id).sum() > 20
    assert_tables_equal(
        queries.near_duplicate_groups(sample.spark, sample.folder), expected
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 40), min_size=1), st.booleans()), min_size=2
    ),
    st.integers(1, 9),
)
def test_divide_skip_matches_brute_force(rows, min_overlap):
    sets = [tokens for tokens, _ in rows]
    candidate_mask = bytearray([0, *(flag for _, flag in rows[1:])])
    index = InvertedIndex(
        TokenHashes(
            np.array([token for tokens in sets for token in tokens]),
            np.array(list(map(len, sets))),
        )
    )
    overlaps = [
        (i, len(sets[0] & tokens)) for i, tokens in enumerate(sets) if candidate_mask[i]
    ]
    assert all(
        index.overlap_bounds(0, np.array([i])) >= overlap for i, overlap in overlaps
    )
    actual = index.divide_skip(0, np.full(len(sets), min_overlap), candidate_mask)
    assert list(actual) == [
        (i, overlap) for i, overlap in overlaps if overlap >= min_overlap
    ]


def test_divide_skip_with_many_long_posting_lists_and_high_threshold():
    has_token = np.random.default_rng(0).random((400, 300)) < np.linspace(
        0.02, 0.9, 300
    )
    index = InvertedIndex(TokenHashes(has_token.nonzero()[1], has_token.sum(axis=1)))
    overlaps = (has_token & has_token[0]).sum(axis=1)
    min_overlap = int(np.quantile(overlaps, 0.9))
    actual = index.divide_skip(0, np.full(400, min_overlap), bytearray([0] + [1] * 399))
    assert list(actual) == [
        (i, overlaps[i]) for i in range(1, 400) if overlaps[i] >= min_overlap
    ]


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *((1000, leaf) for leaf in range(400, 1001))]
    components_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), "a", "b"
    )
    assert collect_sorted_rows(components_df) == [
        (node, 0) for node in range(1, 300)
    ] + [(node, 400) for node in range(401, 1001)]
