"""Tests for survey schema drift detection, compared with a Python ``json`` reference. The responses are synthetic."""

import json
from collections import Counter, defaultdict
from datetime import date, datetime

import pandas as pd

from tests.support.tables import assert_tables_equal, collect_sorted_rows
from yieldframe.plans.drift import detect_schema_drift
from yieldframe.sources.survey_json import page_records, record_shapes

PAGES_SCHEMA = "page_id long, fetched_at timestamp_ntz, http_status int, body string"
JSON_TYPES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    list: "array",
    dict: "object",
}


def reference_field_drift(pages):
    records = [
        (
            page.fetched_at.date(),
            page.page_id,
            {
                name: JSON_TYPES.get(type(value), "null")
                for name, value in record.items()
            },
        )
        for page in pages.join(page_records(pages), "page_id", "left_semi").collect()
        for record in json.loads(page.body)["data"]
    ]
    daily_counts = Counter(day for day, *_ in records)
    baseline_types = defaultdict(list)
    page_ids_by_key = defaultdict(list)
    for day, _, fields in records:
        for name, json_type in fields.items():
            if day == min(daily_counts) and json_type != "null":
                baseline_types[name].append(json_type)
    type_counts = {
        name: Counter(sorted(types))
        for name, types in baseline_types.items()
        if 2 * len(types) > daily_counts[min(daily_counts)]
    }
    expected_types = {
        name: counts.most_common(1)[0][0] for name, counts in type_counts.items()
    }
    for day, page_id, fields in records:
        for name, json_type in (
            dict.fromkeys(expected_types, "absent") | fields
        ).items():
            page_ids_by_key[day, name, json_type].append(page_id)
    for (day, name, json_type), page_ids in page_ids_by_key.items():
        change = (
            "lost"
            if json_type in ("absent", "null")
            else "same" if json_type == expected_types.get(name) else "retyped"
        )
        status = change if name in expected_types else "new"
        yield day, name, json_type, expected_types.get(name), status, len(
            page_ids
        ), len(page_ids) / daily_counts[day], len(set(page_ids)), min(page_ids)


def test_query_matches_reference_and_parser_record_counts(tables):
    pages = tables.catalog.pages
    result = tables.query("survey_field_drift")
    assert_tables_equal(
        result, pd.DataFrame(reference_field_drift(pages), columns=result.columns)
    )
    assert_tables_equal(
        *(
            parse(pages).groupBy("page_id").count()
            for parse in (record_shapes, page_records)
        )
    )


def test_handles_escapes_duplicate_keys_and_all_json_types(spark):
    bodies = [
        (1, '{"data": []}'),
        (
            2,
            '{"data": [{"a": 1, "half": 1, "b": "x"}, {"a": "1", "half": null, "b": "[1]"}]}',
        ),
        (
            3,
            r'{"data": [{"a": 1, "a": [{"k": 1, "k": 2}], "A": true, "b": {"data": 1}}, {}]}',
        ),
        (
            3,
            r'{"note": "\"", "data": [{"": "", "q\"\\": false, "a": -1e999, "b": null, "s": "null", "é": 1E2}]}',
        ),
        (3, json.dumps({"data": [{"a": 10**60, "b": '"\\' * 50_000}]})),
        (4, '{"sdata": [{"a": 1}], "ata": [{"a": 1}]}'),
        (4, '{"data": [{"a": 1}, 2]}'),
        (4, '{"data": [{"a": "cut}]}'),
    ]
    rows = [
        (i, datetime(2026, 1, day, 23, 59), 200, body)
        for i, (day, body) in enumerate(bodies)
    ]
    pages = spark.createDataFrame(rows, PAGES_SCHEMA)
    result = detect_schema_drift(pages)
    assert_tables_equal(
        result, pd.DataFrame(reference_field_drift(pages), columns=result.columns)
    )
    assert collect_sorted_rows(
        result.where("fetch_day = '2026-01-03' AND field = 'a'").select(
            "json_type", "status", "share"
        )
    ) == [
        ("absent", "lost", 0.25),
        ("array", "retyped", 0.25),
        ("number", "same", 0.5),
    ]
    later_baseline_result = detect_schema_drift(
        pages, baseline_day=date(2026, 1, 3)
    ).where("status != 'new'")
    assert collect_sorted_rows(
        later_baseline_result.select("field", "expected_type").distinct()
    ) == [("a", "number")]
