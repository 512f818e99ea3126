"""Ingestion jobs that parse raw inputs into reusable tables and quarantine invalid data."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from yieldframe.plans.climate import (
    RELEASE_KEYS,
    RELEASE_ORDER,
    county_monthly,
    county_releases,
)
from yieldframe.plans.conditions import extract_county_ratings, get_rejected_ratings
from yieldframe.sources.climate_text import get_rejected_lines
from yieldframe.sources.keyed_table import KeyedTable
from yieldframe.sources.panel_csv import get_rejected_uploads, parse_upload_rows
from yieldframe.sources.sinks import write_parquet
from yieldframe.sources.survey_json import flatten_records, parse_pages


class IngestedPages(NamedTuple):
    """Ingested survey responses: the typed ``records`` and the ``unusable`` pages with their failure reasons."""

    records: DataFrame
    unusable: DataFrame


def _split_pages(parsed_pages: DataFrame) -> IngestedPages:
    return IngestedPages(
        parsed_pages.filter("position IS NOT NULL").drop(
            "request_id", "page_no", "failure"
        ),
        parsed_pages.filter("failure IS NOT NULL").select(
            "page_id", "request_id", "page_no", "failure"
        ),
    )


def write_parsed_pages(
    pages: DataFrame, path: str, predicate: str = "true"
) -> IngestedPages:
    """Parse survey responses once and write the records matching the SQL ``predicate``, plus failed pages, to Parquet."""
    rows = flatten_records(
        parse_pages(pages),
        ["page_id", "request_id", "page_no", "failure"],
        every_page=True,
    )
    return _split_pages(
        write_parquet(rows.filter(f"failure IS NOT NULL OR ({predicate})"), path)
    )


def read_parsed_pages(spark: SparkSession, path: str) -> IngestedPages:
    """Read the table written by :func:`write_parsed_pages`."""
    return _split_pages(spark.read.parquet(path))


def quarantine_climate_lines(
    lines: DataFrame, state_codes: DataFrame, path: str
) -> DataFrame:
    """Write the raw climate lines excluded from every state table to ``path``, with their rejection reasons."""
    return write_parquet(get_rejected_lines(lines, state_codes), path)


def merge_climate_releases(lines: DataFrame, path: str) -> DataFrame:
    """Merge county climate lines into the table of latest releases at ``path`` and return its monthly values.

    The merge is idempotent and independent of release batching and order.
    """
    table = KeyedTable(lines.sparkSession, path, RELEASE_KEYS, partition_by="year")
    table.merge(county_releases(lines), RELEASE_ORDER)
    return county_monthly(table.read())


def validate_county_ratings(raw_ratings: DataFrame, quarantine_path: str) -> DataFrame:
    """Write ratings missing a county, year or week to ``quarantine_path`` and return the parsed county ratings."""
    ratings = extract_county_ratings(raw_ratings)
    write_parquet(get_rejected_ratings(raw_ratings), quarantine_path)
    return ratings


def validate_uploads(uploads: DataFrame, quarantine_path: str) -> DataFrame:
    """Write files missing a required column to ``quarantine_path`` and return the parsed upload records."""
    write_parquet(get_rejected_uploads(uploads), quarantine_path)
    return parse_upload_rows(uploads)
