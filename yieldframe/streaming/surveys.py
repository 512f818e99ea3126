"""Streaming jobs for survey responses and bulk survey records.

Each job stores its tables and checkpoint in ``folder``. ``every`` is the trigger interval;
if it is omitted, the job processes the available data and stops.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame

from yieldframe.functions.expressions import with_columns, to_aliased_columns
from yieldframe.plans import conditions, series
from yieldframe.sources.keyed_table import KeyedTable, id_range_partition_sql
from yieldframe.sources.survey_json import flatten_records, parse_pages
from yieldframe.storage import materialize
from yieldframe.streaming.feeds import (
    BatchLog,
    StreamingJob,
    start_foreach_batch,
    start_upserts,
)


def ingest_pages(
    pages: DataFrame, folder: str, every: str | None = None
) -> StreamingJob:
    """Ingest survey pages into a table of records, deduplicating pages that were fetched more than once.

    A batch's records are written before ``current_pages`` is updated to point to the latest valid fetch
    of each page, so readers never see a partial batch. Invalid pages are written to ``quarantine``.
    """
    spark = pages.sparkSession
    page_columns = [*pages.columns, "failure"]
    records_log = BatchLog(spark, f"{folder}/records")
    quarantine_log = BatchLog(spark, f"{folder}/quarantine")
    current_pages_table = KeyedTable(
        spark,
        f"{folder}/current_pages",
        ["request_id", "page_no"],
        id_range_partition_sql("request_id", 1 << 16),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = with_columns(
            parse_pages(batch_df),
            body="CASE WHEN failure IS NOT NULL THEN body END",
            arrival=f"{batch_id}L",
        )
        written_df = records_log.append(
            flatten_records(parsed_df, [*page_columns, "arrival"], every_page=True),
            batch_id,
        )
        quarantine_log.append(
            written_df.filter("failure IS NOT NULL").selectExpr(*page_columns), batch_id
        )
        valid_pages_df = written_df.filter(
            "failure IS NULL AND (position IS NULL OR position = 1)"
        )
        current_pages_table.merge(
            valid_pages_df.selectExpr(
                *current_pages_table.keys, "fetched_at", "page_id", "arrival"
            ),
            ["fetched_at", "page_id"],
        )

    def read_current_records() -> DataFrame:
        current_pages_df = current_pages_table.read()
        current_records_df = (
            records_log.read()
            .filter("position IS NOT NULL")
            .join(current_pages_df, ["arrival", "page_id"], "left_semi")
        )
        return current_records_df.drop("arrival", "body", "failure")

    return StreamingJob(
        [start_foreach_batch(pages, process_batch, f"{folder}/checkpoint", every)],
        read_current_records,
    )


def _merge_batch_totals(
    batch_df: DataFrame,
    batch_id: int,
    totals_table: KeyedTable,
    aggregate_fn: Callable[[DataFrame], DataFrame],
    merge_aggregates: Mapping[str, str],
) -> DataFrame:
    """Deduplicate a batch against earlier ones, merge it into ``totals_table`` and return the changed totals.

    Lateness is unbounded, so every record ID must be retained. The IDs are stored in a side table because
    streaming state would take many times the space and time. Only the ID ranges present in the batch are read
    back. ``merge_aggregates`` maps each column to the aggregate function that merges its partial results.
    Rows in both tables are tagged with their batch ID, which makes replays idempotent.
    """
    seen_ids_table = KeyedTable(
        totals_table.spark,
        f"{totals_table.path}_records",
        ["record_id"],
        id_range_partition_sql("record_id", 1 << 24),
    )
    ids_df = batch_df.selectExpr("record_id", f"{batch_id}L AS batch").distinct()
    if seen_ids_table.exists():
        ids_df = materialize(ids_df)
        seen_ids_df = (
            seen_ids_table.read(among=ids_df.select("record_id"))
            .filter(f"batch < {batch_id}")
            .select("record_id")
        )
        ids_df, batch_df = (
            df.join(seen_ids_df, "record_id", "left_anti") for df in (ids_df, batch_df)
        )
    seen_ids_table.upsert(ids_df)
    updates_df = aggregate_fn(batch_df.distinct())
    if totals_table.exists():
        updates_df = materialize(updates_df)
        existing_df = materialize(
            totals_table.read(among=updates_df.select(*totals_table.keys))
        )
        pending_df = updates_df.join(
            existing_df.filter(f"batch = {batch_id}"),
            list(totals_table.keys),
            "left_anti",
        )
        merge_exprs = to_aliased_columns(
            **{
                name: f"{aggregate}({name})"
                for name, aggregate in merge_aggregates.items()
            }
        )
        updates_df = (
            existing_df.drop("batch")
            .unionByName(pending_df)
            .groupBy(*totals_table.keys)
            .agg(*merge_exprs)
        )
    return totals_table.upsert(with_columns(updates_df, batch=f"{batch_id}L"))


def track_condition_features(
    extract: DataFrame, folder: str, every: str | None = None
) -> StreamingJob:
    """Incrementally update each county's season features, handling late, revised and duplicate ratings.

    New ratings are merged into weekly sums and counts. A season's features are computed from those ten rows,
    regardless of how many observers the county has.
    """
    season_keys = ["county_id", "year"]
    totals_table = KeyedTable(
        extract.sparkSession,
        f"{folder}/weekly",
        [*season_keys, "week"],
        partition_by="year",
    )
    features_table = KeyedTable(
        extract.sparkSession, f"{folder}/current", season_keys, partition_by="year"
    )
    aggregate_fn = partial(conditions.weekly_totals, keys=["county_id"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        has_history = totals_table.exists()
        weekly_df = _merge_batch_totals(
            batch_df,
            batch_id,
            totals_table,
            aggregate_fn,
            dict.fromkeys(conditions.WEEKLY_TOTAL_AGGREGATES, "sum"),
        )
        if has_history:
            weekly_df = totals_table.read(among=weekly_df.select(*season_keys))
        features_table.upsert(
            conditions.compute_season_features(
                conditions.with_weekly_means(weekly_df), ["county_id"]
            )
        )

    ratings_df = (
        conditions.extract_county_ratings(extract)
        .filter(f"week IN {conditions.FEATURE_WEEKS}")
        .drop("load_time")
    )
    return StreamingJob(
        [start_foreach_batch(ratings_df, process_batch, f"{folder}/checkpoint", every)],
        features_table.read,
    )


def track_estimates(
    extract: DataFrame, folder: str, every: str | None = None
) -> StreamingJob:
    """Maintain the latest yield and area estimate for each county series, handling out-of-order revisions."""
    totals_table = KeyedTable(
        extract.sparkSession,
        f"{folder}/estimates",
        series.ESTIMATE_KEYS,
        partition_by="year",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _merge_batch_totals(
            batch_df,
            batch_id,
            totals_table,
            series.revision_ends,
            series.REVISION_AGGREGATES,
        )

    query = start_foreach_batch(
        series.extract_estimate_versions(extract),
        process_batch,
        f"{folder}/checkpoint",
        every,
    )
    return StreamingJob(
        [query], lambda: series.get_latest_estimates(totals_table.read())
    )


def track_rating_delays(
    extract: DataFrame, folder: str, every: str | None = None
) -> StreamingJob:
    """Maintain weekly counts of loaded and late-arriving ratings."""
    loads_table = KeyedTable(
        extract.sparkSession,
        f"{folder}/loaded",
        series.LOAD_KEYS,
        id_range_partition_sql("word", 1 << 18),
    )
    query = start_upserts(
        series.aggregate_rating_loads(extract),
        loads_table,
        f"{folder}/checkpoint",
        every,
    )
    return StreamingJob(
        [query], lambda: series.summarise_rating_delays(loads_table.read())
    )
