"""Test collocation extraction against brute-force counting and the reference SQL."""

import random
import re
import string
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import inline, lit

from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, stated
from tests.support.tables import assert_tables_equal, collect_sorted_rows
from yieldframe.llm import exchange, queries, sieve, sql, stripes
from yieldframe.llm.collocations import find_collocations, score_phrases

COLUMNS = (
    "lang",
    "rank",
    "phrase",
    "frequency",
    "left_frequency",
    "right_frequency",
    "n_words",
    "score",
)
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def extract_ngrams(words, max_words):
    return [
        tuple(words[i : i + n])
        for n in range(1, max_words + 1)
        for i in range(len(words) - n + 1)
    ]


def brute_force_collocations(texts, langs, top=2000, max_words=4, min_count=30):
    counts_by_lang, rows = defaultdict(Counter), []
    for text, lang in zip(texts, langs):
        for segment in re.split("[.,;:!?\n-\r]", (text or "").translate(ASCII_LOWER)):
            counts_by_lang["und" if lang is None else lang].update(
                extract_ngrams(re.findall("[^ \t]+", segment), max_words)
            )
    for lang, counts in counts_by_lang.items():
        frequent = {
            phrase for phrase, n in counts.items() if len(phrase) > 1 and n >= min_count
        }
        subsumed = {
            part
            for p in frequent
            for part in extract_ngrams(p, len(p) - 1)
            if 100 * counts[p] >= 80 * counts[part]
        }
        n_words, scored = sum(n for phrase, n in counts.items() if len(phrase) == 1), []
        for p in frequent - subsumed:
            score, k = min(
                (2_000_000 * counts[p] // (counts[p[:k]] + counts[p[k:]]), k)
                for k in range(1, len(p))
            )
            scored.append(
                (" ".join(p), counts[p], counts[p[:k]], counts[p[k:]], n_words, score)
            )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        rows += [(lang, rank, *row) for rank, row in enumerate(scored[:top], start=1)]
    return sorted(rows)


def chatter(seed):
    rng = random.Random(seed)
    vocabulary = [
        "the",
        "The",
        "of the",
        "new york",
        "New York city hall now",
        "é",
        "É",
        "￿",
        "\U0001f331",
        "\x00",
    ]
    vocabulary += [f"w{i}" for i in range(40)]
    separators = [" "] * 12 + ["\t", "  ", ". ", ",", "\n", "\x0b", "?!", "\xa0"]
    words = rng.choices(
        vocabulary, [1 / rank for rank in range(1, 51)], k=rng.randrange(120)
    )
    return "".join(word + rng.choice(separators) for word in words)


@pytest.mark.parametrize(
    "options, bucket_bytes, sieve_words",
    [
        ({"min_count": 3, "top": 40}, 8 << 20, 1),
        ({"min_count": 2, "max_words": 5}, 40_000, sieve.MAX_WORDS),
    ],
)
def test_edge_cases_match_brute_force_with_saturated_filter_or_skewed_prefixes(
    spark, monkeypatch, options, bucket_bytes, sieve_words
):
    monkeypatch.setattr(sieve, "MAX_WORDS", sieve_words)
    texts = [*map(chatter, range(300)), *EDGE_CASE_TEXTS, *[chatter(0)] * 5]
    langs = [("en", "de", None, "und", "")[i % 5] for i in range(len(texts))]
    conflicting_columns = dict.fromkeys(
        ("PREFIX", "phrase", "bucket", "rank", "n", "doc_id"), lit(None)
    )
    docs = create_documents_df(spark, texts, langs).withColumns(conflicting_columns)
    result_df = find_collocations(docs, bucket_bytes=bucket_bytes, **options)
    assert collect_sorted_rows(result_df.select(*COLUMNS)) == brute_force_collocations(
        texts, langs, **options
    )


def test_counts_phrases_across_chunk_boundaries_in_long_text(spark):
    result_df = find_collocations(
        create_documents_df(spark, ["a " * 2_200_000])
    ).select(*COLUMNS)
    assert collect_sorted_rows(result_df) == [
        ("en", 1, "a a a a", 2_199_997, 2_200_000, 2_199_998, 2_200_000, 999_999)
    ]


@pytest.mark.parametrize("texts", [[], [None, "", "too rare"]])
def test_returns_empty_result_without_frequent_phrases(spark, texts):
    assert (
        find_collocations(create_documents_df(spark, texts), max_words=2)
        .select(*COLUMNS)
        .collect()
        == []
    )


def test_skewed_prefix_is_split_into_partial_aggregates_that_sum_to_total(spark):
    texts_df = create_documents_df(
        spark, [" ".join(f"the w{i % 50}" for i in range(500)) + " the"] * 4
    ).select("lang", "text")
    partials = (
        stripes.count_stripes(texts_df, 2, 30, bucket_bytes=6400)
        .filter("prefix = 'the'")
        .collect()
    )
    assert len(partials) == 4
    assert sum(row.total for row in partials) == 2004
    assert sorted(entry[:2] for row in partials for entry in row.extensions) == sorted(
        (f"w{i}", 40) for i in range(50)
    )


def test_prefix_without_extensions_is_shuffled_once_across_tasks(spark, monkeypatch):
    shuffled_prefix_counts = []
    original_deliver = exchange.Exchange.deliver

    def spy_deliver(self, blocks, *args):
        shuffled_prefix_counts.append(
            Counter(
                exchange._deserialize_blocks(blocks.toArrow())["prefix"].to_pylist()
            )
        )
        return original_deliver(self, blocks, *args)

    monkeypatch.setattr(exchange.Exchange, "deliver", spy_deliver)
    texts_df = spark.range(40, numPartitions=8).selectExpr(
        "'en' AS lang", "concat('new york rare', id) AS text"
    )
    totals_df = (
        stripes.count_stripes(texts_df, 3, 30, bucket_bytes=8 << 20)
        .groupBy("prefix")
        .sum("total")
    )
    assert collect_sorted_rows(totals_df) == [
        ("", 120),
        ("new", 40),
        ("new york", 40),
        ("york", 40),
    ]
    assert (
        shuffled_prefix_counts[1]["york"],
        shuffled_prefix_counts[2]["new york"],
    ) == (1, 1)


def test_task_coalesces_small_chunks_into_one_block_per_bucket(spark, monkeypatch):
    block_counts = []
    original_deliver = exchange.Exchange.deliver

    def spy_deliver(self, blocks, *args):
        block_counts.append((blocks.count(), self.n_buckets))
        return original_deliver(self, blocks, *args)

    monkeypatch.setattr(exchange.Exchange, "deliver", spy_deliver)
    # The task receives three Arrow batches of 10,000 rows; the middle batch contains no words.
    texts_df = spark.range(30_000, numPartitions=1).selectExpr(
        "'en' AS lang", "if(id DIV 10000 = 1, '', concat('w', id % 100)) AS text"
    )
    words_df = stripes.count_stripes(texts_df, 1, 30, bucket_bytes=8 << 20).select(
        inline("extensions")
    )
    assert collect_sorted_rows(words_df.select("word", "n")) == sorted(
        (f"w{i}", 200) for i in range(100)
    )
    assert block_counts == [(4, 4)]


def test_stripe_extensions_are_serialized_as_single_string():
    chunk = stripes._EncodedChunk(
        pa.array(["en", "en"]), pa.array(["b\ta\xa0c, B", ""])
    )
    (stripe,) = chunk.stripes(
        np.arange(3), stripes._FrequentPrefixes.empty(), exchange.Exchange(1)
    ).to_pylist()
    assert (stripe["words"], stripe["counts"], stripe["total"]) == (
        "b a\xa0c",
        [2, 1],
        3,
    )


def test_scores_and_subsumption_are_exact_beyond_64_bits(spark):
    scale = 10**18
    rows = [
        ("a", 9 * scale, [("b", 5 * scale)]),
        ("b", 6 * scale + 1, [("c", 5 * scale - 2)]),
        ("c", 5 * scale, []),
    ]
    rows += [("a b", 5 * scale, [("c", 4 * scale - 1)]), ("b c", 5 * scale - 2, [])]
    stripes_df = spark.createDataFrame(
        rows,
        "prefix string, total long, extensions array<struct<word: string, n: long>>",
    )
    scored_df = score_phrases(stripes_df.withColumn("lang", lit("en"))).select(
        "phrase", "score", "cut"
    )
    assert collect_sorted_rows(scored_df) == [
        ("a b", 666_666, 1),
        ("a b c", 571_428, 1),
    ]


def test_query_matches_reference_sql(sample):
    result_df = queries.phrase_collocations(sample.spark, sample.folder)
    assert result_df.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert_tables_equal(result_df, stated(sample.folder, sql.PHRASE_COLLOCATIONS))
