"""Streaming job that scores farm panel uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame

from yieldframe.plans.farms import score_uploads
from yieldframe.session import run_concurrently
from yieldframe.sources.panel_csv import get_rejected_uploads, parse_upload_rows
from yieldframe.streaming.feeds import BatchLog, StreamingJob, start_foreach_batch


def start_upload_scoring(
    uploads: DataFrame, models_path: str, folder: str, every: str | None = None
) -> StreamingJob:
    """Append a score for each uploaded record to ``scores``, and files with missing columns to ``quarantine``.

    Each batch first filters the models to its own farms with a semi join. A plain stream-static join
    would shuffle the entire model table for every batch, however small the batch is.
    """
    spark = uploads.sparkSession
    models_df = spark.read.parquet(models_path)
    scores_log = BatchLog(spark, f"{folder}/scores")
    quarantine_log = BatchLog(spark, f"{folder}/quarantine")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_models_df = models_df.join(
            batch_df.select("farm_id").distinct(), "farm_id", "left_semi"
        )
        run_concurrently(
            spark,
            lambda: scores_log.append(
                score_uploads(parse_upload_rows(batch_df), batch_models_df), batch_id
            ),
            lambda: quarantine_log.append(get_rejected_uploads(batch_df), batch_id),
        )

    return StreamingJob(
        [start_foreach_batch(uploads, process_batch, f"{folder}/checkpoint", every)],
        scores_log.read,
    )
