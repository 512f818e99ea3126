"""Test the containment search against a brute-force comparison of every benchmark item with every document."""

import random
from functools import cache

import pytest
import regex

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    create_documents_df,
    replace_random_words,
    prose,
    stated,
)
from tests.support.tables import assert_tables_equal
from yieldframe.llm import queries, sieve, sql
from yieldframe.llm.decontamination import decontaminate, with_benchmark_matches

BENCHMARK_TEXTS = [
    prose(seed, n_words)
    for seed, n_words in enumerate((3, 5, 6, 8, 13, 14, 21, 40, 70, 300))
] + [None, "?!"]


def create_benchmark_df(spark, texts=BENCHMARK_TEXTS):
    return spark.createDataFrame(
        list(enumerate(texts)) * 2, "item_id long, text string"
    )


def tokenize_words(text):
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())


@cache
def shingle_set(text, width):
    tokens = tokenize_words(text)
    return {tuple(tokens[i : i + width]) for i in range(len(tokens) - width + 1)}


def brute_force_matches(text, items, threshold=0.5):
    item_shingles = [
        (i, shingle_set(item, width), width)
        for i, item in enumerate(items)
        if (width := len(tokenize_words(item)[:5]))
    ]
    overlaps = [
        (i, len(shingles & shingle_set(text, width)), len(shingles))
        for i, shingles, width in item_shingles
    ]
    return [(i, n, n / size) for i, n, size in overlaps if n / size >= threshold]


@pytest.mark.parametrize(
    "threshold, sieve_words",
    [(0.5, sieve.MAX_WORDS), (0.8, 1)],
    ids=["defaults", "full sieve"],
)
def test_benchmark_matches_equal_brute_force(
    spark, monkeypatch, threshold, sieve_words
):
    monkeypatch.setattr(sieve, "MAX_WORDS", sieve_words)
    rng, texts = random.Random(0), [
        *EDGE_CASE_TEXTS,
        BENCHMARK_TEXTS[0].upper(),
        " ".join(BENCHMARK_TEXTS[1:5]),
    ]
    for seed, item in enumerate(BENCHMARK_TEXTS[:10] * 4, start=100):
        tokens = item.split()
        half = len(tokens) // 2
        variants = [
            item,
            "—".join(tokens).title(),
            replace_random_words(item, 1, seed),
            " ".join(tokens[: half + 3]),
        ]
        variants += [
            " ".join([*tokens[half:], prose(seed, 500), *tokens[:half]]),
            " ".join(tokens[: half + 1]),
        ]
        texts += [
            f"{prose(seed, rng.choice((1, 37, 5000)))}\n{variant} {prose(-seed, 9)}"
            for variant in variants
        ]
    expected = [brute_force_matches(text, BENCHMARK_TEXTS, threshold) for text in texts]
    matched_df = with_benchmark_matches(
        create_documents_df(spark, texts),
        create_benchmark_df(spark),
        threshold=threshold,
    )
    actual = column(matched_df, "benchmark_matches")
    assert 50 < sum(map(bool, expected)) < len(texts) - 50
    assert [list(map(tuple, matches)) for matches in actual] == expected


def test_finds_items_shorter_than_shingle_width_in_long_texts(spark):
    items = [
        "Zugzwang",
        "Boiling point?",
        "Name three primes.",
        "Who painted Guernica originally?",
    ]
    texts = [
        f"{prose(1, 3000)} {quote} {prose(2, 3000)}"
        for quote in (*items, "Who painted Guernica?")
    ]
    actual = column(
        with_benchmark_matches(
            create_documents_df(spark, texts), create_benchmark_df(spark, items)
        ),
        "benchmark_matches",
    )
    assert actual == [[(0, 1, 1)], [(1, 1, 1)], [(2, 1, 1)], [(3, 1, 1)], []]


def test_large_benchmark_hashes_texts_once_without_materializing_them(spark, plans):
    def build_question_expr(id_expr, n_words):
        words_expr = f"array_join(transform(sequence(1, {n_words}), i -> concat('w', abs(hash({id_expr}, i)))), ' ')"
        return f"'which of the following is ' || {words_expr} AS text"

    benchmark_df = spark.range(100_000).selectExpr(
        "id AS item_id", build_question_expr("id", 11)
    )
    docs = spark.range(400).selectExpr(
        "id AS doc_id", build_question_expr("id * 250", "6 + int(id % 2)")
    )
    actual = column(with_benchmark_matches(docs, benchmark_df), "benchmark_matches")
    assert actual == [[(250 * i, 7 + i % 2, (7 + i % 2) / 12)] for i in range(400)]
    document_scan_plans = [plan for plan in plans if "Range (0, 400," in plan]
    assert ["ArrowEvalPython" in plan for plan in document_scan_plans] == [True, False]


def test_drops_only_contaminated_rows(spark):
    docs = create_documents_df(
        spark, [prose(50), f"{prose(51, 20_000)} {BENCHMARK_TEXTS[5]}", None]
    )
    docs = docs.selectExpr("*", "1 AS benchmark_matches")
    assert_tables_equal(
        decontaminate(docs, create_benchmark_df(spark)), docs.filter("doc_id != 1")
    )
    assert decontaminate(docs, create_benchmark_df(spark, [])).count() == 3


def test_query_matches_reference_sql(sample):
    expected = stated(sample.folder, sql.BENCHMARK_CONTAMINATION)
    assert expected.contaminated.any()
    assert_tables_equal(
        queries.benchmark_contamination(sample.spark, sample.folder), expected
    )
