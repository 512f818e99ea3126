"""Parsing and validation of raw survey responses: JSON bodies of the form ``{"data": [record, ...]}``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from yieldframe.functions.expressions import (
    with_columns_no_pushdown,
    literal,
    to_aliased_columns,
)
from yieldframe.functions.text import published_number
from yieldframe.operators.checks import require_columns
from yieldframe.operators.joins import salted_join
from yieldframe.sources.tables import SERIES_FIELDS
from yieldframe.storage import materialize

# All record fields, and the subset that a page requires. The year may be a JSON number or string.
RECORD_FIELDS = (
    *SERIES_FIELDS,
    "state_alpha",
    "year",
    "reference_period_desc",
    "unit_desc",
    "Value",
)
REQUIRED_FIELDS = ("year", "reference_period_desc", "state_alpha", "unit_desc", "Value")

RECORDS_SCHEMA = (
    "ARRAY<STRUCT<" + ", ".join(f"{name}: STRING" for name in RECORD_FIELDS) + ">>"
)


def read_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of JSON files into the ``survey_pages`` schema, treating each file as a successful request."""
    return spark.read.text(folder, wholetext=True, recursiveFileLookup=True).select(
        *to_aliased_columns(
            page_id="xxhash64(_metadata.file_path)",
            request_id="xxhash64(_metadata.file_path)",
            page_no="1",
            fetched_at="to_timestamp_ntz(_metadata.file_modification_time)",
            http_status="200",
            body="value",
        )
    )


def filter_pages_by_keyword(pages: DataFrame, keyword: str) -> DataFrame:
    """Pre-filter to pages that may contain ``keyword`` (ASCII letters). Searching is much cheaper than parsing.

    JSON can encode any letter as a Unicode escape, so pages with escaped ASCII characters are also kept.
    """
    has_ascii_escape = r"contains(body, r'\u00') AND body RLIKE r'\\u00[2-7]'"
    return pages.filter(f"contains(body, {literal(keyword)}) OR ({has_ascii_escape})")


def _parse_json_sql(data_type: str, field_name: str = "data") -> str:
    """Build SQL that parses ``body`` in an array followed by a sentinel, reading ``field_name`` as ``data_type``.

    Spark stops after the first JSON value and would ignore trailing text. The sentinel (``seal``) is the second
    element only if the body is exactly one value. It holds the body's hash, so the body cannot forge it.
    """
    return f"""from_json(
        concat('[', body, ',{{"seal":"', xxhash64(body), '"}}]'), 'ARRAY<STRUCT<{field_name}: {data_type}, seal: STRING>>',
        map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'))"""


def _is_single_object_sql(parsed_array: str) -> str:
    return f"(get({parsed_array}, 0) IS NOT NULL AND get({parsed_array}, 1).seal = string(xxhash64(body)))"


def _null_signed_text_years_sql(records_expr: str) -> str:
    """Build SQL that blanks signed string years such as "-5" (not all digits) but keeps the JSON integer -5.

    Both parse to the same string, so the rare page with such a year is re-parsed to get its JSON types.
    """
    is_string = "schema_of_variant(variant_get(typed, '$.year')) = 'STRING'"
    field_exprs = {name: f"record.{name}" for name in RECORD_FIELDS}
    field_exprs["year"] = (
        f"if(startswith(record.year, '-') AND {is_string}, '', record.year)"
    )
    struct_args = ", ".join(f"'{name}', {expr}" for name, expr in field_exprs.items())
    variant_records = (
        "try_variant_get(try_parse_json(body), '$.data', 'ARRAY<VARIANT>')"
    )
    cleaned_records = f"zip_with({records_expr}, {variant_records}, (record, typed) -> named_struct({struct_args}))"
    return f"coalesce(if(exists({records_expr}, record -> startswith(record.year, '-')), {cleaned_records}, NULL), {records_expr})"


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse page bodies, adding a ``records`` array for valid pages and a ``failure`` reason for invalid ones.

    ``failure`` is 'http_error', 'malformed' (not a JSON object) or 'no_data' (no array of objects).
    """
    require_columns(pages, ["http_status", "body"], "survey pages")
    parsed_df = with_columns_no_pushdown(
        pages,
        _json=f"CASE WHEN http_status = 200 THEN {_parse_json_sql(RECORDS_SCHEMA)} END",
    )
    records_expr = "get(_json, 0).data"
    is_valid = f"{_is_single_object_sql('_json')} AND forall({records_expr}, record -> record IS NOT NULL)"
    # Only failed pages are re-parsed, at the top level only, to classify the failure.
    is_object = f"exists(array({_parse_json_sql('STRING')}), json -> {_is_single_object_sql('json')})"
    return parsed_df.select(
        *pages.columns,
        *to_aliased_columns(
            records=f"CASE WHEN {is_valid} THEN {_null_signed_text_years_sql(records_expr)} END",
            failure=f"""
                CASE WHEN {is_valid} THEN NULL
                     WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
                     WHEN {is_object} THEN 'no_data'
                     ELSE 'malformed'
                END""",
        ),
    )


def flatten_records(
    parsed_df: DataFrame, keep: Sequence[str] = ("page_id",), every_page: bool = False
) -> DataFrame:
    """Explode the output of :func:`parse_pages` into one typed row per record, with its ``position`` in the page.

    If ``every_page`` is set, a page with no records produces one row with a null position.
    """
    explode_fn = "posexplode_outer" if every_page else "posexplode"
    return parsed_df.selectExpr(*keep, f"{explode_fn}(records) AS (i, record)").select(
        *keep,
        *to_aliased_columns(
            position="i + 1",
            **{name: f"record.{name}" for name in (*SERIES_FIELDS, "state_alpha")},
            year=r"CASE WHEN record.year RLIKE r'^-?[0-9]+\z' THEN try_cast(record.year AS INT) END",
            reference_period_desc="record.reference_period_desc",
            unit_desc="record.unit_desc",
            amount=published_number("record.Value"),
        ),
    )


def page_records(pages: DataFrame) -> DataFrame:
    """Return one typed row per record of each valid page. Records and pages are not deduplicated."""
    return flatten_records(parse_pages(pages))


def record_shapes(pages: DataFrame, keep: Sequence[str] = ("page_id",)) -> DataFrame:
    """Return one row per record of each valid page, with each top-level ``field`` and its ``json_type`` in ``fields``.

    Unknown fields are included, and duplicate keys use the last occurrence. Spark's VARIANT type rejects duplicate
    keys at any depth, so records are parsed as string maps instead. Every JSON string is first prefixed with 's',
    so that a value's first character identifies its type and "12" can be distinguished from 12.
    """
    require_columns(pages, ["http_status", "body"], "survey pages")
    fetched_df = pages.filter("http_status = 200").selectExpr(*keep, "body AS _raw")
    prefixed_df = with_columns_no_pushdown(
        fetched_df, body=r"""regexp_replace(_raw, r'"((?:[^"\\]++|\\.)*+)"', '"s$1"')"""
    )
    parsed_df = with_columns_no_pushdown(
        prefixed_df, _json=_parse_json_sql("ARRAY<MAP<STRING, STRING>>", "sdata")
    )
    records_expr = "get(_json, 0).sdata"
    valid_df = parsed_df.filter(
        f"{_is_single_object_sql('_json')} AND forall({records_expr}, record -> record IS NOT NULL)"
    )
    json_type_expr = """
        CASE ifnull(left(entry.value, 1), '')
             WHEN 's' THEN 'string' WHEN '' THEN 'null' WHEN '[' THEN 'array' WHEN '{' THEN 'object'
             WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' ELSE 'number'
        END"""
    is_last_occurrence = (
        "NOT array_contains(slice(map_keys(record), i + 2, size(record)), entry.key)"
    )
    entries_expr = f"""if(size(array_distinct(map_keys(record))) = size(record),
                     map_entries(record), filter(map_entries(record), (entry, i) -> {is_last_occurrence}))"""
    fields_expr = f"transform({entries_expr}, entry -> struct(substr(entry.key, 2) AS field, {json_type_expr} AS json_type))"
    return valid_df.selectExpr(*keep, f"explode({records_expr}) AS record").selectExpr(
        *keep, f"{fields_expr} AS fields"
    )


def _has_field_sql(field_name: str) -> str:
    return f"exists(records, record -> record.{field_name} IS NOT NULL)"


def validate_required_fields(pages: DataFrame) -> None:
    """Raise ``ValueError`` if there are records and a required field is missing from all of them.

    An explicit schema reads missing fields as null, so this check has to scan the pages.
    """
    non_empty_df = parse_pages(pages).filter("size(records) > 0")
    has_field = non_empty_df.agg(
        *to_aliased_columns(
            **{name: f"bool_or({_has_field_sql(name)})" for name in REQUIRED_FIELDS}
        )
    ).first()
    missing_fields = [name for name in REQUIRED_FIELDS if has_field[name] is False]
    if missing_fields:
        raise ValueError(
            f"No survey record has the required fields: {', '.join(missing_fields)}"
        )


def compute_page_status(pages: DataFrame) -> DataFrame:
    """Return each page's ``status``: its failure reason, 'empty', 'missing_fields' or 'ok'."""
    missing_field_exprs = ", ".join(
        f"CASE WHEN NOT {_has_field_sql(name)} THEN '{name}' END"
        for name in REQUIRED_FIELDS
    )
    checked_df = parse_pages(pages).selectExpr(
        "*",
        f"CASE WHEN size(records) > 0 THEN nullif(concat_ws(',', {missing_field_exprs}), '') END AS missing_fields",
    )
    status_expr = """
        CASE WHEN failure IS NOT NULL THEN failure
             WHEN size(records) = 0 THEN 'empty'
             WHEN missing_fields IS NOT NULL THEN 'missing_fields'
             ELSE 'ok'
        END"""
    return checked_df.selectExpr(
        "page_id",
        "request_id",
        "page_no",
        f"{status_expr} AS status",
        "missing_fields",
        "bigint(array_size(records)) AS n_records",
    )


def audit_pages(pages: DataFrame) -> DataFrame:
    """Return :func:`compute_page_status` plus ``needs_refetch``, true if every fetch of a request's page failed."""
    status_df = materialize(compute_page_status(pages))
    page_keys = ["request_id", "page_no"]
    outcomes_df = status_df.groupBy(*page_keys).agg(
        *to_aliased_columns(lost="count(n_records) = 0")
    )
    flagged_df = salted_join(
        status_df, outcomes_df.filter("lost"), page_keys, spread_by="page_id"
    )
    return flagged_df.selectExpr(
        *status_df.columns, "lost IS NOT NULL AS needs_refetch"
    )
