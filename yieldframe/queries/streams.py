"""Queries that run a streaming job over all available input and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yieldframe.catalog import Catalog
from yieldframe.jobs.farm_tables import fit_and_write_models
from yieldframe.plans.series import summarise_records
from yieldframe.storage import new_output_path
from yieldframe.streaming import surveys, uploads, weather


def stream_page_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest survey responses, deduplicating refetched pages, and summarise the stored records."""
    pages = Catalog(spark, data_dir).stream("survey_pages")
    return summarise_records(
        surveys.ingest_pages(pages, new_output_path(spark, "page-feed")).wait()
    )


def stream_condition_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each county's season features, handling late, revised and duplicate ratings."""
    records = Catalog(spark, data_dir).stream("survey_records")
    return surveys.track_condition_features(
        records, new_output_path(spark, "condition-feed")
    ).wait()


def stream_survey_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest yield and area estimate for each series, handling out-of-order revisions."""
    records = Catalog(spark, data_dir).stream("survey_records")
    return surveys.track_estimates(
        records, new_output_path(spark, "estimate-feed")
    ).wait()


def stream_late_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loaded and late-arriving ratings per week."""
    records = Catalog(spark, data_dir).stream("survey_records")
    return surveys.track_rating_delays(
        records, new_output_path(spark, "delay-feed")
    ).wait()


def stream_season_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine incoming temperature and precipitation releases into each county's season weather."""
    lines = Catalog(spark, data_dir).stream("climate_lines")
    return weather.track_season_weather(
        lines, new_output_path(spark, "weather-feed")
    ).wait()


def stream_upload_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score uploaded seasons as they arrive, using each farm's stored model."""
    catalog = Catalog(spark, data_dir)
    output_dir = new_output_path(spark, "upload-feed")
    fit_and_write_models(catalog.farm_seasons, f"{output_dir}/models")
    return uploads.start_upload_scoring(
        catalog.stream("panel_uploads"), f"{output_dir}/models", output_dir
    ).wait()
