"""Queries that parse and audit the raw inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yieldframe.catalog import Catalog
from yieldframe.jobs import ingest
from yieldframe.plans import climate, conditions, drift, series
from yieldframe.sources import climate_text, panel_csv, survey_json
from yieldframe.storage import new_output_path


def climate_monthly_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode valid climate lines into one row per month and look up the state."""
    catalog = Catalog(spark, data_dir)
    return climate_text.explode_monthly_values(
        catalog.table("climate_lines"), catalog.table("state_codes")
    )


def climate_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the climate lines that cannot be loaded into any state's table, with a rejection reason for each."""
    catalog = Catalog(spark, data_dir)
    quarantine_path = new_output_path(spark, "rejected-lines")
    rejected = ingest.quarantine_climate_lines(
        catalog.table("climate_lines"), catalog.table("state_codes"), quarantine_path
    )
    return rejected.select("line_id", "element", "reason")


def survey_page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the valid survey responses and write them as a typed table of estimates."""
    return ingest.write_parsed_pages(
        Catalog(spark, data_dir).pages, new_output_path(spark, "records")
    ).records


def survey_page_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit survey responses for failures, empty results and missing fields, and flag those to refetch."""
    return survey_json.audit_pages(Catalog(spark, data_dir).pages)


def survey_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily schema drift in survey records: fields added, removed or changed in type since the first download."""
    return drift.detect_schema_drift(Catalog(spark, data_dir).pages)


def panel_upload_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the farm CSV uploads into typed records using each file's header, and quarantine invalid files."""
    uploads = Catalog(spark, data_dir).table("panel_uploads")
    return ingest.validate_uploads(
        uploads, new_output_path(spark, "rejected-uploads")
    ).drop("received_at")


def panel_upload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each upload's status, shape and year range."""
    return panel_csv.audit_uploads(Catalog(spark, data_dir).table("panel_uploads"))


def state_condition_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return state soybean ratings with the parsed week, label and percentage, and the source page."""
    ratings = conditions.extract_state_ratings(Catalog(spark, data_dir).page_records)
    return ratings.filter("week IS NOT NULL").drop("reference_period_desc")


def county_condition_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return county soybean ratings with the parsed week, label and percentage, and quarantine invalid rows."""
    extract = Catalog(spark, data_dir).extract
    return ingest.validate_county_ratings(
        extract, new_output_path(spark, "unplaced-ratings")
    ).drop("load_time")


def survey_series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each series in the bulk extract: row counts, county coverage, year range and numeric values."""
    return series.profile_series(Catalog(spark, data_dir).extract)


def approx_reporting_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct counties reporting each statistic, per year and across all years."""
    return series.count_reporting_counties(Catalog(spark, data_dir).extract)


def approx_rain_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate low, median and high percentiles of monthly precipitation, per state and nationally."""
    catalog = Catalog(spark, data_dir)
    return climate.compute_rain_percentiles(
        catalog.table("climate_lines"), catalog.table("state_codes")
    )
