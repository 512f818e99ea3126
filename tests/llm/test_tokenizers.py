"""Tests for token counts and SentencePiece ids against the reference tokenizer libraries."""

import hashlib
import struct

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    create_documents_df,
    prose,
    read_sample_texts,
)
from tests.support.plans import get_physical_plan
from tests.support.tables import collect_sorted_rows
from yieldframe.llm import queries, token_counts
from yieldframe.llm.queries import COUNTING_TOKENIZER, PIECE_MODEL, tokenizer_path
from yieldframe.llm.sentence_pieces import PieceModel, decode_pieces, encode_pieces
from yieldframe.llm.token_counts import TokenCounter, with_token_counts
from yieldframe.operators import joins

FRAGMENTS = [
    " ",
    " " * 19,
    "▁",
    "a",
    "th",
    "e",
    "=",
    "\n",
    "'s",
    "Σ",
    "́",
    "\x1c",
    "\x85",
    "<s>",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.one_of(
        st.text(), st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)
    ),
    min_size=1,
)


@pytest.fixture(scope="module")
def model():
    return PieceModel(tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=tokenizer_path(PIECE_MODEL), add_bos=True, add_eos=True
    )


def make_reference_token_counter(name):
    if name.endswith(".model"):
        processor = sentencepiece.SentencePieceProcessor(
            model_file=tokenizer_path(name)
        )
        return lambda text: len(processor.encode(text or ""))
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path(name))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def counters():
    return TokenCounter(
        tokenizer_path(COUNTING_TOKENIZER)
    ), make_reference_token_counter(COUNTING_TOKENIZER)


@settings(max_examples=150, deadline=None)
@given(TEXTS)
def test_encode_matches_sentencepiece(model, library, texts):
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(
        texts, num_threads=1
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.one_of(st.integers(0, 3), st.integers(120, 265), st.integers(0, 31_999)),
        min_size=1,
    )
)
def test_decode_matches_sentencepiece(model, library, ids):
    assert (
        model.decode(pa.array([ids, ids], pa.list_(pa.int32()))).to_pylist()
        == [library.decode(ids)] * 2
    )


def test_edge_case_texts_and_long_words_round_trip(spark, model, library):
    texts = [
        *EDGE_CASE_TEXTS,
        " " * 30_000,
        prose(1, 3000).replace(" ", ""),
        *("ab" * n for n in range(126, 131)),
    ]
    encoded_df = create_documents_df(spark, texts).withColumn(
        "ids", encode_pieces("text", model)
    )
    assert column(encoded_df, "ids") == library.encode([text or "" for text in texts])
    decoded_texts = column(
        encoded_df.withColumn("decoded", decode_pieces("ids", model)), "decoded"
    )
    assert decoded_texts == [(text or "").replace("▁", " ") for text in texts]


def test_text_without_spaces_is_encoded_without_heap_merge(model, library, monkeypatch):
    monkeypatch.delattr(PieceModel, "_merge_from_heap")
    sentences = [
        "河水在夜里上涨了，农民把牲畜转移到山上。",
        "夜の間に川が増水しました。",
        "น้ำในแม่น้ำขึ้นในตอนกลางคืน",
        '{"a":[1,22]},',
    ]
    texts = [sentence * 500 for sentence in sentences]
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_null_and_out_of_vocabulary_ids_decode_to_null(spark, model):
    sequences = [None, [272, None], [32_000], [-1], [], [272]]
    ids_df = spark.createDataFrame(enumerate(sequences), "doc_id long, ids array<int>")
    assert column(ids_df.withColumn("text", decode_pieces("ids", model)), "text") == [
        None
    ] * 4 + ["", "the"]


def test_round_trip_query_digests_match_sentencepiece(sample, library):
    expected = [
        (
            i,
            len(ids),
            *(
                hashlib.sha256(data).hexdigest()
                for data in (packed, library.decode(ids).encode())
            ),
        )
        for i, ids in enumerate(library.encode(read_sample_texts(sample)))
        for packed in [struct.pack(f"<{len(ids)}I", *ids)]
    ]
    assert (
        collect_sorted_rows(queries.piece_round_trip(sample.spark, sample.folder))
        == expected
    )


@settings(max_examples=200, deadline=None)
@given(TEXTS)
def test_per_word_token_count_matches_full_text_count(counters, texts):
    counter, reference_count = counters
    assert counter.count(pa.array(texts)).to_pylist() == list(
        map(reference_count, texts)
    )


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, "byte_bpe_50k.json", PIECE_MODEL])
def test_token_counts_match_reference_tokenizer(spark, tmp_path, name):
    texts = [*EDGE_CASE_TEXTS, "a b", "a  b", " a\nb ", "<|ENDOFTEXT|>", "a b"]
    counts_df = with_token_counts(
        create_documents_df(spark, texts), tokenizer_path(name), str(tmp_path)
    )
    assert column(counts_df, "n_tokens") == list(
        map(make_reference_token_counter(name), texts)
    )
    assert column(counts_df, "n_bytes") == [
        len((text or "").encode()) for text in texts
    ]


@pytest.mark.parametrize("broadcast_rows", [token_counts.BROADCAST_ROWS, 0])
def test_only_distinct_cache_misses_are_encoded_and_appended(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    for module in (token_counts, joins):
        monkeypatch.setattr(module, "BROADCAST_ROWS", broadcast_rows)

    def run_and_get_cache_size(texts, name=COUNTING_TOKENIZER):
        counts_df = with_token_counts(
            create_documents_df(spark, texts), tokenizer_path(name), str(tmp_path)
        )
        assert column(counts_df, "n_tokens") == list(
            map(make_reference_token_counter(name), texts)
        )
        return spark.read.parquet(f"{tmp_path}/*/*").count()

    assert run_and_get_cache_size(["one two", "one\n two", "one two", "three"]) == 2
    assert run_and_get_cache_size(["three", "one two"]) == 2
    assert run_and_get_cache_size(["three", "four"]) == 3
    assert run_and_get_cache_size(["three"], PIECE_MODEL) == 4


def test_duplicate_texts_are_counted_without_replicating_cache_rows(spark, tmp_path):
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'one two', repeat('x ', id % 7)) AS text"
    )
    counts_df = with_token_counts(
        docs_df, tokenizer_path(COUNTING_TOKENIZER), str(tmp_path)
    )
    assert column(counts_df, "n_tokens") == [
        2 if i % 3 == 0 else i % 7 for i in range(30_000)
    ]
    assert "Generate" not in get_physical_plan(counts_df)
    assert spark.read.parquet(f"{tmp_path}/*/*").count() == 8


def test_cache_is_scanned_once(spark, tmp_path, plans):
    args = tokenizer_path(COUNTING_TOKENIZER), str(tmp_path)
    with_token_counts(create_documents_df(spark, ["one two", "three"]), *args)
    plans.clear()
    assert column(
        with_token_counts(create_documents_df(spark, ["three", "one two"]), *args),
        "n_tokens",
    ) == [1, 2]
    assert sum("tokenizer_digest" in plan for plan in plans) == 1


def test_cache_append_without_success_marker_is_ignored(spark, tmp_path):
    args = (
        create_documents_df(spark, ["one two"]),
        tokenizer_path(COUNTING_TOKENIZER),
        str(tmp_path),
    )
    with_token_counts(*args)
    next(tmp_path.rglob("_SUCCESS")).unlink()
    assert column(with_token_counts(*args), "n_tokens") == [2]
    assert len(list(tmp_path.glob("*/*"))) == 2


def test_token_count_query_flags_documents_over_token_limit(sample):
    reference_count = make_reference_token_counter(COUNTING_TOKENIZER)
    expected = [
        (i, len(text.encode()), n := reference_count(text), n > 2048)
        for i, text in enumerate(read_sample_texts(sample))
    ]
    assert (
        collect_sorted_rows(queries.token_counts(sample.spark, sample.folder))
        == expected
    )
