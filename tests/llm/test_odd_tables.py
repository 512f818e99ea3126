"""Test that every operator handles nulls, duplicate rows, conflicting column names and empty tables."""

import uuid

import pytest
from pyspark.sql.functions import expr, lit

from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, prose
from yieldframe.llm.co_training import co_train, build_document_views, score_quality
from yieldframe.llm.decontamination import with_benchmark_matches
from yieldframe.llm.fingerprints import build_lexicon, with_fingerprints
from yieldframe.llm.jaccard_join import JaccardJoin
from yieldframe.llm.language_id import fit_language_model, with_language
from yieldframe.llm.licenses import with_licenses
from yieldframe.llm.main_text import with_main_text
from yieldframe.llm.pii import with_pii_spans
from yieldframe.llm.queries import COUNTING_TOKENIZER, PIECE_MODEL, tokenizer_path
from yieldframe.llm.rule_ledger import apply_policy, write_ledger
from yieldframe.llm.sentence_pieces import PieceModel, with_round_trip
from yieldframe.llm.token_counts import with_token_counts


def quality(docs, _):
    views = build_document_views(docs)
    return score_quality(
        views,
        co_train(views, docs.selectExpr("doc_id", "doc_id % 2 AS quality"), n_rounds=1),
    )


def contamination(docs, _):
    benchmark_df = docs.sparkSession.createDataFrame(
        [(None, prose(1))], "item_id long, text string"
    )
    return with_benchmark_matches(docs, benchmark_df)


# Operator name -> (function taking a DataFrame and an unused directory path, output column to check).
OPERATORS = {
    "main text": (
        lambda docs, _: with_main_text(
            docs.withColumn("html", expr("'<main>' || text"))
        ),
        "n_chars",
    ),
    "personal data": (lambda docs, _: with_pii_spans(docs), "pii_spans"),
    "similarity": (lambda docs, _: JaccardJoin(docs).components(), "component_id"),
    "quality": (quality, "kept"),
    "licences": (lambda docs, _: with_licenses(docs), "license"),
    "token counts": (
        lambda docs, path: with_token_counts(
            docs, tokenizer_path(COUNTING_TOKENIZER), path
        ),
        "n_tokens",
    ),
    "language": (
        lambda docs, _: with_language(docs, fit_language_model(docs)),
        "lang_pred",
    ),
    "rules": (
        lambda docs, path: apply_policy(write_ledger(docs, path)),
        "failure_bits",
    ),
    "contamination": (contamination, "benchmark_matches"),
    "pieces": (
        lambda docs, _: with_round_trip(docs, PieceModel(tokenizer_path(PIECE_MODEL))),
        "n_tokens",
    ),
    "fingerprints": (
        lambda docs, _: with_fingerprints(docs, build_lexicon(docs)),
        "fingerprint",
    ),
}
INTERNAL_COLUMNS = "_0 _salt bigram bucket col content content_digest count draw label lot n_words row score size".split()
CONFLICTING_COLUMNS = {
    name.upper()
    for name in (
        *INTERNAL_COLUMNS,
        *(output_col for _, output_col in OPERATORS.values()),
    )
}


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, text, "en", "web", 0) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(20, prose(1), "de", None, None)] * 2 + [
        (None, prose(1), None, "web", 1),
        (None,) * 5,
    ]
    # The last text is deliberately invalid UTF-8.
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA).union(
        spark.sql("SELECT 21, string(X'61FF62'), 'en', 'web', 3")
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_edge_case_results_are_unaffected_by_conflicting_columns(odd, tmp_path, name):
    operator, output_col = OPERATORS[name]
    baseline_rows, rows_with_conflicts = (
        sorted(
            map(
                tuple,
                operator(docs, f"{tmp_path}/{uuid.uuid4()}")
                .select("doc_id", output_col)
                .collect(),
            ),
            key=str,
        )
        for docs in (
            odd,
            odd.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("mine"))),
        )
    )
    assert baseline_rows == rows_with_conflicts
    assert len(baseline_rows) == (
        len(EDGE_CASE_TEXTS) + 2 if name == "similarity" else odd.count()
    )
    assert len({str(value) for doc_id, value in baseline_rows if doc_id == 20}) == 1


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_result(spark, tmp_path, name):
    operator, output_col = OPERATORS[name]
    assert (
        operator(spark.createDataFrame([], DOCUMENTS_SCHEMA), f"{tmp_path}/out")
        .select(output_col)
        .collect()
        == []
    )
