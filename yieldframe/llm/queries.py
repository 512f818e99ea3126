"""Predefined corpus queries. Each takes a SparkSession and a folder of input tables and returns a DataFrame.

The tables are ``documents`` (``doc_id, text, lang, source``), ``pages`` (``page_id, url, html``), ``labels``
(``doc_id, quality``) and ``benchmark`` (``item_id, text``). Tokenizer files are loaded from the folder
set in the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from yieldframe.llm.co_training import co_train, build_document_views, score_quality
from yieldframe.llm.collocations import find_collocations
from yieldframe.llm.decontamination import with_benchmark_matches
from yieldframe.llm.frames import read_corpus_table
from yieldframe.llm.jaccard_join import JaccardJoin
from yieldframe.llm.language_id import fit_language_model, with_language
from yieldframe.llm.licenses import with_licenses
from yieldframe.llm.main_text import with_main_text
from yieldframe.llm.pii import with_pii_spans
from yieldframe.llm.pii_patterns import BASE_KINDS
from yieldframe.llm.rule_ledger import BASE, ablate_rules, apply_policy, write_ledger
from yieldframe.llm.sentence_pieces import PieceModel, with_round_trip
from yieldframe.llm.token_counts import with_token_counts
from yieldframe.storage import new_output_path

COUNTING_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 2048


def tokenizer_path(name: str) -> str:
    """Return the path of a file under ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_corpus_table(spark, folder, "documents")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main content as plain text, without menus, ads, comments and other boilerplate."""
    return with_main_text(read_corpus_table(spark, folder, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how much personal data of each fixed form it has, a digest of those spans, and all its spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return with_pii_spans(_read_documents(spark, folder)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("pii_spans")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's distinct shingle count and the smallest id in its group of exact and near duplicates."""
    return (
        JaccardJoin(_read_documents(spark, folder))
        .components()
        .select("doc_id", "n_shingles", "component_id")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality by content, metadata and both, and whether to keep it."""
    views = build_document_views(_read_documents(spark, folder))
    return score_quality(
        views, co_train(views, spark.read.parquet(f"{folder}/labels.parquet"))
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licences detected in each document and its similarity to the licence text."""
    return with_licenses(_read_documents(spark, folder)).select(
        "doc_id", "license", "dice", "licenses"
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes and tokens and flag those over the context limit. Each call uses a new cache."""
    cache_path = new_output_path(spark, "token-counts")
    counts = with_token_counts(
        _read_documents(spark, folder), tokenizer_path(COUNTING_TOKENIZER), cache_path
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. The quarter of documents marked ``held_out`` is excluded from training."""
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = _read_documents(spark, folder).withColumn("held_out", held_out)
    model = fit_language_model(docs.filter("NOT held_out"))
    return with_language(docs, model).select("doc_id", "held_out", "lang_pred", "score")


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's basic metrics and its pass/fail results under the base and standard policies."""
    ledger = write_ledger(
        _read_documents(spark, folder), new_output_path(spark, "rule-ledger")
    )
    results = apply_policy(ledger).withColumn("base_failed", BASE.failures() != 0)
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return results.select(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        "policy",
        "failure_bits",
        "failed_rules",
    )


def quality_rule_ablation(spark: SparkSession, folder: str) -> DataFrame:
    """Count, per source, policy and rule, the documents that fail the rule and those recovered by disabling it."""
    ledger = write_ledger(
        _read_documents(spark, folder),
        new_output_path(spark, "rule-ledger"),
        carry=("doc_id", "source"),
    )
    return ablate_rules(ledger, by=["source"])


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, and list the matched items."""
    matched = with_benchmark_matches(
        _read_documents(spark, folder),
        spark.read.parquet(f"{folder}/benchmark.parquet"),
    )
    return matched.selectExpr(
        "doc_id",
        "size(benchmark_matches) > 0 AS contaminated",
        "CAST(size(benchmark_matches) AS LONG) AS n_items",
        "coalesce(array_max(benchmark_matches.containment), 0D) AS max_containment",
        "concat_ws(',', CAST(benchmark_matches.item_id AS ARRAY<STRING>)) AS items",
    )


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece token count, and digests of its token ids and decoded text."""
    encoded = with_round_trip(
        _read_documents(spark, folder),
        PieceModel(tokenizer_path(PIECE_MODEL)),
        packed=True,
    )
    return encoded.selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 2,000 collocations per language, with counts of the phrase, its two parts and all words."""
    count_exprs = (
        "frequency AS a",
        "left_frequency AS l",
        "right_frequency AS r",
        "n_words AS n",
    )
    return find_collocations(_read_documents(spark, folder)).selectExpr(
        "lang", "rank", "phrase", *count_exprs, "score"
    )
