"""The pipeline on planted cases. The personal data is made up for the tests."""

from collections import Counter
from pathlib import Path

import pytest
import sentencepiece

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    column,
    create_documents_df,
    replace_random_words,
    prose,
)
from yieldframe.llm.frames import stored
from yieldframe.llm.queries import PIECE_MODEL, tokenizer_path

BENCHMARK_ITEM = prose(500, 20)
CLEAN_DOCS = {
    i: (prose(i, 120, lang), lang) for i, lang in enumerate(list(SYLLABLES) * 15)
}
INJECTED_DOCS = {
    100: (None, "en"),
    101: ("1234 5678", "en"),
    102: CLEAN_DOCS[0],
    103: (replace_random_words(CLEAN_DOCS[1][0], 1, 0), "de"),
    104: (f"{prose(501, 3000)} {BENCHMARK_ITEM}", "en"),
    105: (f"{prose(502)} ada@example.org", "en"),
    106: (prose(503, 30_000), None),
    None: (prose(504), "en"),
}


@pytest.fixture
def folder(spark, tmp_path):
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_affects_only_its_target_documents(spark, folder):
    rows = [
        (i, text, lang, None, text and len(text))
        for i, (text, lang) in (CLEAN_DOCS | INJECTED_DOCS).items()
    ]
    docs = spark.createDataFrame(rows + rows[2:3], DOCUMENTS_SCHEMA).selectExpr(
        "*", "1 AS score", "2 AS component_id"
    )
    dropped_ids, input_dtypes = {}, docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        input_df, docs = docs, stored(stage(spark, docs, folder), name)
        dropped_ids[name] = sorted(
            row.doc_id
            for row in input_df.select("doc_id")
            .exceptAll(docs.select("doc_id"))
            .collect()
        )
    assert list(dropped_ids.values()) == [[100, 101], [2, 102, 103], [104], [], []]

    decode = sentencepiece.SentencePieceProcessor(
        model_file=tokenizer_path(PIECE_MODEL)
    ).decode
    for row in docs.collect():
        text = (CLEAN_DOCS | INJECTED_DOCS)[row.doc_id][0].replace(
            "ada@example.org", "[EMAIL]"
        )
        assert (decode(row.token_ids), row.n_chars, row.lossless) == (
            text,
            len(text),
            True,
        )
        assert (row.n_tokens, row.score, row.component_id) == (len(row.token_ids), 1, 2)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_nulls_duplicates_and_conflicting_columns(
    spark, folder, name
):
    expected_dropped_ids = {"language_id": [0, 1, 2, 4], "near_duplicates": [20]}.get(
        name, []
    )
    rows = [(i, text, None, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)] + [
        (20, prose(1), None, "web", 1)
    ] * 2
    docs = spark.createDataFrame(
        [*rows, (None, prose(2), None, None, None)], DOCUMENTS_SCHEMA
    )
    conflicting_cols = ("decoded", "digest", "matches", "_salt", "lot")
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark,
        docs.selectExpr("*", *(f"7 AS {col_name}" for col_name in conflicting_cols)),
        folder,
    )
    output_rows = result_df.select("doc_id", *conflicting_cols).collect()
    assert Counter(row.doc_id for row in output_rows) + Counter(
        expected_dropped_ids
    ) == Counter(row.doc_id for row in docs.collect())
    assert {row[1:] for row in output_rows} == {(7,) * len(conflicting_cols)}


def test_interrupted_job_resumes_unless_input_changed(spark, folder, monkeypatch):
    calls = []

    def make_stub_stage(name):
        def stage(spark, docs, sf_dir):
            calls.append(name)
            return docs.selectExpr("doc_id", f"text || ' {name}' AS text")

        return name, stage

    def run_pipeline():
        return corpus_pipeline.prepare_corpus(spark, folder, f"{folder}/out")["second"]

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_stub_stage("first"), make_stub_stage("second")]
    )
    create_documents_df(spark, ["old"]).write.parquet(f"{folder}/documents.parquet")
    incomplete_path = run_pipeline()
    Path(incomplete_path, "_SUCCESS").unlink()
    resumed_path = run_pipeline()
    assert incomplete_path != resumed_path == run_pipeline()
    assert calls == ["first", "second", "second"]

    create_documents_df(spark, ["newer"]).write.parquet(
        f"{folder}/documents.parquet", mode="overwrite"
    )
    assert column(spark.read.parquet(run_pipeline()), "text") == ["newer first second"]
    assert column(spark.read.parquet(resumed_path), "text") == ["old first second"]


def test_empty_input_returns_empty_result(spark, folder):
    spark.createDataFrame([], DOCUMENTS_SCHEMA).write.parquet(
        f"{folder}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, folder).select("token_ids").collect() == []
