"""Detect schema drift in the survey service's records: fields that are added, removed or change type.

The parser uses a declared schema, so drift would otherwise only show up as an increase in nulls.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    broadcast,
    col,
    collect_list,
    explode,
    inline,
    lit,
)

from yieldframe.functions.expressions import to_aliased_columns
from yieldframe.operators.joins import salted_join
from yieldframe.sources.survey_json import record_shapes
from yieldframe.storage import materialize


def infer_expected_schema(schema_counts: DataFrame) -> DataFrame:
    """Return ``field, expected_type`` for fields that are non-null in more than half of the total ``n_records``.

    The expected type is the most frequent one, with ties broken alphabetically. The result has fewer rows than
    twice the average number of fields per record, regardless of the record count.
    """
    non_null_fields = schema_counts.select("n_records", inline("fields")).filter(
        "json_type != 'null'"
    )
    type_counts = non_null_fields.groupBy("field", "json_type").agg(
        *to_aliased_columns(n="sum(n_records)")
    )
    fields = type_counts.groupBy("field").agg(
        *to_aliased_columns(
            n="sum(n)", expected_type="min_by(json_type, struct(-n, json_type))"
        )
    )
    return fields.filter(
        2 * col("n") > schema_counts.agg(F.sum("n_records")).scalar()
    ).drop("n")


def detect_schema_drift(
    pages: DataFrame, baseline_day: date | None = None
) -> DataFrame:
    """Report the drift ``status`` and affected counts per ``fetch_day``, ``field`` and ``json_type`` of valid pages.

    The expected schema is inferred from ``baseline_day``, which defaults to the first day with a record. An expected
    field missing from a record is reported with the type 'absent'. The status is 'new' for an unexpected field, 'lost'
    for an absent or null one, 'retyped' for a type mismatch, and otherwise 'same'. ``share`` is the fraction of the
    day's records, including duplicates, and ``first_page_id`` identifies an example page for debugging.
    """
    dated_pages = pages.selectExpr("*", "date(fetched_at) AS fetch_day")
    # Nearly all records on a page share a schema, so this reduces to about one row per page.
    grouped_by_schema = record_shapes(dated_pages, ["fetch_day", "page_id"]).groupBy(
        "fetch_day", "page_id", "fields"
    )
    schema_counts = materialize(
        grouped_by_schema.agg(*to_aliased_columns(n_records="count(*)"))
    )
    baseline = (
        lit(baseline_day)
        if baseline_day
        else schema_counts.agg(F.min("fetch_day")).scalar()
    )
    expected_schema = materialize(
        infer_expected_schema(schema_counts.filter(col("fetch_day") == baseline))
    )

    missing_fields = array_except(
        expected_schema.agg(collect_list("field")).scalar(), "fields.field"
    )
    absent_rows = schema_counts.select("*", explode(missing_fields), lit("absent"))
    aggregates = to_aliased_columns(
        n_records="sum(n_records)",
        n_pages="count(DISTINCT page_id)",
        first_page_id="min(page_id)",
    )
    occurrences = schema_counts.select("*", inline("fields")).union(absent_rows)
    field_counts = occurrences.groupBy("fetch_day", "field", "json_type").agg(
        *aggregates
    )
    daily_totals = schema_counts.groupBy("fetch_day").agg(
        *to_aliased_columns(n_fetched="sum(n_records)")
    )
    status = """
        CASE WHEN expected_type IS NULL THEN 'new'
             WHEN json_type IN ('absent', 'null') THEN 'lost'
             WHEN json_type != expected_type THEN 'retyped'
             ELSE 'same'
        END AS status"""
    joined = salted_join(
        field_counts.join(broadcast(expected_schema), "field", "left"),
        daily_totals,
        ["fetch_day"],
        spread_by="field",
    )
    metrics = "n_records", "n_records / n_fetched AS share", "n_pages", "first_page_id"
    return joined.selectExpr(
        "fetch_day", "field", "json_type", "expected_type", status, *metrics
    )
