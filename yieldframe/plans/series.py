"""Profile the bulk survey extract: series, county coverage, estimate revisions and load delays."""

from __future__ import annotations

from pyspark.sql import DataFrame

from yieldframe.functions.expressions import (
    sql_all_not_null,
    with_columns,
    to_aliased_columns,
)
from yieldframe.functions.id_sets import bitmap_agg, bitmap_cardinality, bitmap_bucket
from yieldframe.functions.text import published_number
from yieldframe.operators.rollup import rollup_levels

SERIES_KEYS = (
    "source_desc",
    "commodity_desc",
    "statisticcat_desc",
    "agg_level_desc",
    "unit_desc",
)
ESTIMATE_KEYS = (
    "source_desc",
    "commodity_desc",
    "statisticcat_desc",
    "unit_desc",
    "county_id",
    "year",
    "reference_period_desc",
)
# Output columns of revision_ends, mapped to the aggregate functions that merge partial results.
REVISION_AGGREGATES = {"earliest": "min", "latest": "max", "n_versions": "sum"}
LOAD_KEYS = ("commodity", "load_week", "word")


def profile_series(extract: DataFrame) -> DataFrame:
    """Profile each series: row count, distinct records and counties, year range, and numeric value count and range.

    Series keys are not normalised. Both distinct counts are exact: a single scan groups each series
    by county and by record ID bitmap bucket.
    """
    parsed = with_columns(
        extract, amount=published_number("value"), word=bitmap_bucket("record_id")
    )
    partial_aggregates = rollup_levels(
        parsed,
        SERIES_KEYS,
        {"county": ["county_id"], "word": ["word"]},
        records=bitmap_agg("record_id"),
        n_rows="count(*)",
        n_numeric="count(amount)",
        first_year="min(year)",
        last_year="max(year)",
        min_amount="min(amount)",
        max_amount="max(amount)",
    )
    return partial_aggregates.groupBy(*SERIES_KEYS).agg(
        *to_aliased_columns(
            n_rows="sum(n_rows) FILTER (WHERE level = 'word')",
            n_records=f"{bitmap_cardinality('records')} FILTER (WHERE level = 'word')",
            n_counties="count(county_id)",
            n_numeric="sum(n_numeric) FILTER (WHERE level = 'word')",
            first_year="min(first_year)",
            last_year="max(last_year)",
            min_amount="min(min_amount)",
            max_amount="max(max_amount)",
        )
    )


def count_reporting_counties(extract: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate the number of distinct counties reporting each statistic, per year and across all years.

    Theta sketches are exact up to ``2 ** precision`` counties; beyond that, the standard error is 0.8% at
    precision 14. They retain the smallest hashes, so duplicates and row order do not affect the estimate.
    """
    group_keys = ["commodity_desc", "statisticcat_desc"]
    yearly_sketches = (
        extract.filter("county_id IS NOT NULL AND year IS NOT NULL")
        .groupBy(*group_keys, "year")
        .agg(
            *to_aliased_columns(
                n_rows="count(*)", sketch=f"theta_sketch_agg(county_id, {precision:d})"
            )
        )
    )
    county_counts = rollup_levels(
        yearly_sketches,
        group_keys,
        {"year": ["year"], "all": []},
        n_rows="sum(n_rows)",
        approx_counties=f"theta_sketch_estimate(theta_union_agg(sketch, {precision:d}))",
    )
    return county_counts.selectExpr(
        *group_keys, "level AS span", "year", "n_rows", "approx_counties"
    )


def extract_estimate_versions(extract: DataFrame) -> DataFrame:
    """Return all county yield and area estimate records, including duplicates, with the value parsed as a number."""
    estimates = extract.filter(
        f"statisticcat_desc != 'CONDITION' AND agg_level_desc = 'COUNTY' AND {sql_all_not_null(ESTIMATE_KEYS)}"
    )
    return estimates.select(
        *ESTIMATE_KEYS,
        "record_id",
        "load_time",
        *to_aliased_columns(amount=published_number("value")),
    )


def revision_ends(versions: DataFrame) -> DataFrame:
    """Return the earliest version, latest version and version count of each estimate.

    ``versions`` is the deduplicated output of :func:`extract_estimate_versions`.
    """
    version_struct = "struct(load_time, record_id, amount)"
    aggregates = to_aliased_columns(
        earliest=f"min({version_struct})",
        latest=f"max({version_struct})",
        n_versions="count(*)",
    )
    return versions.groupBy(*ESTIMATE_KEYS).agg(*aggregates)


def get_latest_estimates(revision_summary: DataFrame) -> DataFrame:
    """Select each estimate's latest value, first value and version count from the output of :func:`revision_ends`."""
    value_exprs = [
        "latest.record_id",
        "latest.amount",
        "earliest.amount AS first_amount",
        "n_versions",
    ]
    return revision_summary.selectExpr(*ESTIMATE_KEYS, *value_exprs)


def aggregate_rating_loads(
    extract: DataFrame, max_allowed_delay_days: int = 7
) -> DataFrame:
    """Build ID bitmaps of all, undated and late ratings per commodity, load week and bitmap bucket.

    Duplicate records do not change the result, so streaming input needs no separate deduplication.
    """
    ratings = extract.filter("statisticcat_desc = 'CONDITION'").selectExpr(
        "record_id",
        f"{bitmap_bucket('record_id')} AS word",
        "commodity_desc AS commodity",
        "next_day(date_sub(date(load_time), 7), 'Monday') AS load_week",
        "datediff(date(load_time), week_ending) AS delay",
    )
    return ratings.groupBy(*LOAD_KEYS).agg(
        *to_aliased_columns(
            records=bitmap_agg("record_id"),
            undated=bitmap_agg("record_id", "delay IS NULL"),
            late=bitmap_agg("record_id", f"delay > {max_allowed_delay_days:d}"),
            max_delay_days="max(delay)",
        )
    )


def summarise_rating_delays(rating_loads: DataFrame) -> DataFrame:
    """Roll up :func:`aggregate_rating_loads` to record counts and maximum delay per commodity and load week."""
    counts = {
        f"n_{name}": bitmap_cardinality(name) for name in ("records", "undated", "late")
    }
    return rating_loads.groupBy("commodity", "load_week").agg(
        *to_aliased_columns(**counts, max_delay_days="max(max_delay_days)")
    )


def summarise_records(records: DataFrame) -> DataFrame:
    """Compute the record count, distinct page count and mean amount per commodity, statistic, state and year."""
    return records.groupBy(
        "commodity_desc", "statisticcat_desc", "state_alpha", "year"
    ).agg(
        *to_aliased_columns(
            n_records="count(*)",
            n_pages="count(DISTINCT page_id)",
            mean_amount="avg(amount)",
        )
    )
