"""Test that streaming results match batch results regardless of arrival order, batch size, failures and restarts."""

import re
from itertools import count

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support.tables import assert_tables_equal
from yieldframe import Catalog
from yieldframe.jobs.farm_tables import fit_and_write_models
from yieldframe.plans.farms import score_uploads
from yieldframe.plans.series import (
    aggregate_rating_loads,
    summarise_rating_delays,
    summarise_records,
)
from yieldframe.sources.keyed_table import KeyedTable
from yieldframe.sources.panel_csv import parse_upload_rows
from yieldframe.streaming import feeds, surveys, uploads, weather


class LandingZone:
    """A streaming source directory that receives a table's rows in random order, split across three files."""

    def __init__(self, tables, name, folder):
        self.name = name
        self.catalog = Catalog(tables.spark, str(folder))
        self.target = folder / f"{name}.parquet"
        rows = pq.read_table(f"{tables.folder}/{name}.parquet")
        self.parts = [
            rows.take(indices)
            for indices in np.array_split(
                np.random.default_rng(0).permutation(len(rows)), 3
            )
        ]
        self.target.mkdir()

    def deliver(self, *part_indices):
        for index in part_indices:
            pq.write_table(self.parts[index], self.target / f"{index}.parquet")
        return self.catalog.stream(self.name, files_per_batch=1)


def delete_last_commits(folder):
    """Delete each checkpoint's latest commit to simulate a crash between writing a micro-batch and committing it."""
    for commits_dir in folder.rglob("commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for path in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            path.unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("table", "start", "result", "quarantined"),
    [
        (
            "survey_pages",
            surveys.ingest_pages,
            "stream_page_ingest",
            ("page_contents", "failure", "page_id"),
        ),
        (
            "survey_records",
            surveys.track_condition_features,
            "stream_condition_features",
            None,
        ),
        ("survey_records", surveys.track_estimates, "stream_survey_upsert", None),
        ("survey_records", surveys.track_rating_delays, "stream_late_ratings", None),
        (
            "climate_lines",
            weather.track_season_weather,
            "stream_season_weather",
            ("climate_tokens", "defect", "line_id"),
        ),
    ],
)
def test_feed_recovers_from_failure_and_batch_replay(
    awkward, tmp_path, monkeypatch, table, start, result, quarantined
):
    landing = LandingZone(awkward, table, tmp_path)
    folder = tmp_path / "feed"
    write_counter = count(1)
    original_upsert = KeyedTable.upsert

    def fail_on_second_write(self, rows):
        if next(write_counter) == 2:
            raise InterruptedError
        return original_upsert(self, rows)

    monkeypatch.setattr(KeyedTable, "upsert", fail_on_second_write)
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        start(landing.deliver(0, 1), str(folder)).wait()
    start(landing.deliver(), str(folder)).wait()
    delete_last_commits(folder)
    final_df = start(landing.deliver(2), str(folder)).wait()

    assert_tables_equal(
        summarise_records(final_df) if table == "survey_pages" else final_df,
        awkward.stated(result),
    )
    assert not awkward.spark.streams.active
    if quarantined:
        source_table, error_col, key_col = quarantined
        quarantine_df = awkward.spark.read.parquet(str(folder / "quarantine"))
        assert_tables_equal(
            quarantine_df.select(key_col),
            awkward.stated(source_table).dropna(subset=error_col)[[key_col]],
        )
        assert (
            quarantine_df.select(awkward.catalog.table(table).columns)
            .exceptAll(awkward.catalog.table(table))
            .isEmpty()
        )


def test_incremental_batch_does_not_shuffle_raw_ratings_by_county_and_year(
    awkward, tmp_path, plans
):
    landing = LandingZone(awkward, "survey_records", tmp_path)
    folder = str(tmp_path / "feed")
    surveys.track_condition_features(landing.deliver(0), folder).wait()
    plans.clear()
    surveys.track_condition_features(landing.deliver(1), folder).wait()
    rating_plans = "".join(plan for plan in plans if "pct#" in plan)
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((.*)", rating_plans)
    assert len(shuffle_keys) > 2 and all(
        re.search("record_id|week|_partition", keys) for keys in shuffle_keys
    )
    assert re.search(
        r"hashpartitioning\(county_id.*week.*\n.*partial_sum", rating_plans
    )
    assert "ReadSchema: struct<record_id:bigint,batch:bigint>" in rating_plans


def test_higher_record_ids_do_not_rewrite_earlier_delay_partitions(awkward, tmp_path):
    landing = LandingZone(awkward, "survey_records", tmp_path)
    folder = tmp_path / "feed"
    for index, part in enumerate(landing.parts):
        ids = pc.add(pc.bit_wise_and(part["record_id"], (1 << 20) - 1), index << 24)
        landing.parts[index] = part.set_column(
            part.column_names.index("record_id"), "record_id", ids
        )
    delays = surveys.track_rating_delays(landing.deliver(0, 1), str(folder)).wait()
    assert sorted(path.name for path in folder.glob("loaded/*/_partition=*")) == [
        "_partition=0",
        "_partition=1",
    ]
    assert_tables_equal(
        delays,
        summarise_rating_delays(
            aggregate_rating_loads(landing.catalog.table("survey_records"))
        ),
    )


def test_uploads_are_scored_exactly_once(awkward, tmp_path):
    landing = LandingZone(awkward, "panel_uploads", tmp_path)
    folder = tmp_path / "feed"
    models_path = str(tmp_path / "models")
    fits = fit_and_write_models(awkward.catalog.farm_seasons, models_path)
    uploads.start_upload_scoring(landing.deliver(0, 1), models_path, str(folder)).wait()
    delete_last_commits(folder)
    scores = uploads.start_upload_scoring(
        landing.deliver(2), models_path, str(folder)
    ).wait()
    assert_tables_equal(
        scores,
        score_uploads(parse_upload_rows(awkward.catalog.table("panel_uploads")), fits),
    )
    rejected = awkward.stated("panel_upload_audit").query(
        "status in ('empty', 'missing_columns')"
    )
    assert_tables_equal(
        awkward.spark.read.parquet(str(folder / "quarantine")).select("upload_id"),
        rejected[["upload_id"]],
    )


def test_feed_with_trigger_interval_stays_active_and_restores_session_config(
    awkward, tmp_path
):
    landing = LandingZone(awkward, "survey_records", tmp_path)
    feed = surveys.track_rating_delays(
        landing.deliver(0, 1, 2), str(tmp_path / "feed"), every="100 milliseconds"
    )
    try:
        feed.queries[0].processAllAvailable()
        assert feed.queries[0].isActive
        assert (
            "rocksdbGetCount"
            in feed.queries[0].recentProgress[0].stateOperators[0].customMetrics
        )
        assert_tables_equal(feed.read(), awkward.stated("stream_late_ratings"))
    finally:
        feed.stop()
    assert all(
        awkward.spark.conf.get(key, None) is None for key in feeds.STATE_STORE_DEFAULTS
    )
