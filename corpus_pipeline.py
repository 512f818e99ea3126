"""Corpus preparation pipeline: language filtering, deduplication, decontamination, PII redaction and tokenization.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All stages
except tokenization preserve the input columns, including any extra ones. Empty input produces empty output
at every stage, and texts are never truncated. Only deduplication compares rows with each other; the other
stages process duplicate rows like any other row.
"""

from __future__ import annotations

import argparse
import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, length, struct

from yieldframe.llm.decontamination import decontaminate
from yieldframe.llm.frames import (
    read_corpus_table,
    stored,
    temp_column_name,
    with_struct_fields,
)
from yieldframe.llm.jaccard_join import JaccardJoin
from yieldframe.llm.language_id import fit_language_model, filter_identified_languages
from yieldframe.llm.pii import redact_pii
from yieldframe.llm.queries import PIECE_MODEL, tokenizer_path
from yieldframe.llm.sentence_pieces import PieceModel, with_round_trip
from yieldframe.session import get_session
from yieldframe.storage import is_write_complete, list_names, get_path_signature


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled documents and drop documents that match no known language.

    A document is dropped if the prediction has low confidence or its n-gram coverage for the predicted language
    is too low. Null texts and texts without letters are also dropped. Documents with a null ``lang`` are
    classified like any other. If the table has no labels, every text that contains a letter is kept.
    """
    return filter_identified_languages(docs, fit_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate exact and near duplicates, keeping one row with the smallest id per group.

    Rows with a null id or no words are kept.
    """
    return JaccardJoin(docs).deduplicated()


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of any ``benchmark`` item. Rows with null text are kept."""
    return decontaminate(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace personal data by placeholders, and set ``n_chars`` to the new length. Null texts stay null."""
    return redact_pii(docs).withColumn("n_chars", length("text").cast("long"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, replacing ``text`` with ``token_ids``, ``n_tokens`` and ``lossless``.

    Null text is treated as empty. ``lossless`` is true if the token ids decode to exactly the original text.
    Existing columns with these three names are overwritten.
    """
    struct_col = temp_column_name()
    encoded_df = with_round_trip(
        docs.select("text", struct("*").alias(struct_col)),
        PieceModel(tokenizer_path(PIECE_MODEL)),
    )
    token_fields = struct(
        "token_ids", "n_tokens", expr("decoded = coalesce(text, '') AS lossless")
    )
    return with_struct_fields(
        encoded_df.select(f"{struct_col}.*", token_fields.alias(struct_col)),
        col(struct_col),
    ).drop("text", struct_col)


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pii", redact_personal_data),
    ("sentence_pieces", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def prepare_corpus(
    spark: SparkSession, input_folder: str, output_folder: str
) -> dict[str, str]:
    """Run the pipeline like ``run``, writing to ``output_folder``, and return the output paths by stage name.

    Stages already completed for the same input tables are skipped, so an interrupted job can resume.
    Nothing is overwritten: each input version and each stage attempt gets its own directory.
    """
    input_paths = [
        f"{input_folder}/{table}.parquet" for table in ("documents", "benchmark")
    ]
    version = hashlib.sha256(
        repr([(path, get_path_signature(spark, path)) for path in input_paths]).encode()
    ).hexdigest()[:16]
    docs = read_corpus_table(spark, input_folder, "documents")
    output_paths = {}
    for name, stage in STAGES:
        stage_dir = f"{output_folder}/{version}/{name}"
        attempt_paths = [
            f"{stage_dir}/{attempt}" for attempt in list_names(spark, stage_dir)
        ]
        output_paths[name] = next(
            (path for path in attempt_paths if is_write_complete(spark, path)), None
        )
        if not output_paths[name]:
            output_paths[name] = f"{stage_dir}/attempt{temp_column_name()}"
            stage(spark, docs, input_folder).write.parquet(output_paths[name])
        docs = spark.read.parquet(output_paths[name])
    return output_paths


def main(argv: Sequence[str] | None = None) -> None:
    """Prepare a corpus, and print how many documents each stage kept and where they are."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--input",
        required=True,
        help="folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="folder for the stages' tables; a stopped job resumes there",
    )
    parser.add_argument(
        "--cores", type=int, help="run on this many local cores instead of a cluster"
    )
    args = parser.parse_args(argv)
    spark = get_session(args.cores)
    for name, path in prepare_corpus(spark, args.input, args.output).items():
        print(f"{name:16} {spark.read.parquet(path).count():>14,} {path}")


if __name__ == "__main__":
    main()
