"""Test I-Match fingerprints against a pure Python reference and check their robustness to edits."""

import random
from collections import Counter
from functools import reduce

import pytest
import regex
from pyspark.sql.functions import avg, create_map, lit
from xxhash import xxh64_intdigest

from tests.llm.corpus import EDGE_CASE_TEXTS, column, create_documents_df
from tests.support.plans import get_physical_plan
from yieldframe.llm.fingerprints import (
    SUBSET_FRACTIONS,
    Lexicon,
    build_lexicon,
    fingerprint_similarity,
    with_fingerprints,
)


def article(seed):
    rng = random.Random(seed)
    return " ".join(f"the Term{rng.randrange(1500)}," for _ in range(60))


TEXTS = [
    *map(article, range(200)),
    article(0),
    "!!!",
    "???",
    "Straße café",
    *EDGE_CASE_TEXTS,
]


def extract_terms(text):
    return set(regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower()))


def chain_hashes(*values):
    return reduce(
        lambda seed, value: xxh64_intdigest(value.to_bytes(8, "little"), seed),
        values[1:],
        values[0],
    )


def reference_fingerprint(text, lexicon):
    lexicon_terms = extract_terms(text) & lexicon
    selected_terms = (
        lexicon_terms
        if len(lexicon_terms) >= 5
        else extract_terms(text) or {text or ""}
    )
    digests = [
        xxh64_intdigest(term, 42) for term in sorted(map(str.encode, selected_terms))
    ]
    signatures = []
    for subset_index, fraction in enumerate((1, *SUBSET_FRACTIONS)):
        salt = subset_index.to_bytes(4, "little")
        subset = [
            digest
            for digest in digests
            if xxh64_intdigest(salt, chain_hashes(42, digest)) ^ 2**63
            < fraction * 2**64
        ]
        signatures.append(
            f"{chain_hashes(xxh64_intdigest(salt, 42), *(subset or digests)):016x}"
        )
    return "-".join(signatures)


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_lexicon(create_documents_df(spark, TEXTS))


def test_lexicon_keeps_terms_within_document_frequency_bounds(spark, lexicon):
    counts = Counter(term for text in TEXTS for term in extract_terms(text))
    expected = {term: n for term, n in counts.items() if 2 <= n <= len(TEXTS) / 5}
    assert {row.term: row.n_documents for row in lexicon.terms.collect()} == expected
    boundary_df = create_documents_df(
        spark, ["two three", "two three", "three one", *[None] * 7]
    )
    assert [row.term for row in build_lexicon(boundary_df).terms.collect()] == ["two"]


@pytest.mark.parametrize("max_table_bytes", [1 << 20, 0])
def test_fingerprints_match_reference_with_lookup_table_or_join(
    spark, lexicon, max_table_bytes
):
    conflicting_columns = dict.fromkeys(
        ("term", "ROW", "fingerprint", "_salt", "a.b"), create_map(lit(1), lit(2))
    )
    docs = create_documents_df(spark, TEXTS).withColumns(conflicting_columns)
    fingerprinted_df = with_fingerprints(
        docs, Lexicon.of(lexicon.terms, max_table_bytes)
    )
    terms = {row.term for row in lexicon.terms.collect()}
    assert sorted(fingerprinted_df.columns) == sorted(docs.columns)
    assert column(fingerprinted_df, "fingerprint") == [
        reference_fingerprint(text, terms) for text in TEXTS
    ]


def test_similarity_decreases_with_edit_size(spark, lexicon):
    def build_variant_pairs(seed):
        words = article(seed).split()
        other_words = article(seed + 100).split()
        noisy_text = " ".join(["THE", "tpyo", *reversed(words), *words[:9]]).upper()
        return [
            (article(seed), kind, text)
            for kind, text in enumerate(
                [noisy_text, *map(" ".join, apply_edits(words, other_words))]
            )
        ]

    def apply_edits(words, other_words):
        return words[:-2], words[:60] + other_words[60:], other_words

    pairs_df = spark.createDataFrame(
        [row for seed in range(100) for row in build_variant_pairs(seed)],
        ["text", "kind", "copy"],
    )
    fingerprinted_df = with_fingerprints(
        with_fingerprints(pairs_df, lexicon), lexicon, "copy", "copy_print"
    )
    mean_similarity = dict(
        fingerprinted_df.groupBy("kind")
        .agg(avg(fingerprint_similarity("fingerprint", "copy_print")))
        .collect()
    )
    assert mean_similarity[0] == 1
    assert 0.4 < mean_similarity[1] < 0.9
    assert mean_similarity[3] < 0.002 < 0.02 < mean_similarity[2] < 0.2


def test_long_text_is_not_truncated(spark, lexicon):
    body = article(1) * 2000
    assert (
        len(
            set(
                column(
                    with_fingerprints(
                        create_documents_df(spark, [body, body + article(2)]), lexicon
                    ),
                    "fingerprint",
                )
            )
        )
        == 2
    )


def test_plan_has_no_python_udfs_or_text_shuffle(spark, plans):
    docs = spark.range(50).selectExpr("id AS doc_id", "concat('w', id % 20) AS text")
    plan = get_physical_plan(with_fingerprints(docs, build_lexicon(docs)))
    assert "Exchange" not in plan
    assert not any(
        keyword in plan_text
        for plan_text in [plan, *plans]
        for keyword in ("Python", "Arrow", "Pandas")
    )
