"""CSV I/O for feature panels: the stored state panel and the small files that farms upload."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yieldframe.functions.expressions import (
    sql_array,
    with_columns_no_pushdown,
    literal,
    to_aliased_columns,
)
from yieldframe.functions.text import (
    NON_SPACE_PATTERN,
    parse_decimals,
    state_key,
    to_year_key,
)
from yieldframe.operators.checks import drop_null_rows, require_columns
from yieldframe.operators.dedup import get_first_rows
from yieldframe.sources.sinks import CSV_OPTIONS, write_report
from yieldframe.sources.tables import PANEL_MEASURES, to_ddl

# The header of a panel file. Tables use the same names in lower case.
PANEL_HEADER = (
    "state",
    "year",
    "yield_bu_acre",
    "trend",
    "jun_shortfall",
    "temp_JA",
    "prec_JA",
    "prec_JA_sq",
    "dummy_2003",
    "acres_harvested",
    "harvest_ha",
)

# Matches one field and its trailing comma. In a quoted field, commas are literal and quotes are escaped by doubling.
_FIELD_PATTERN = r'((?:"[^"]*+(?:""[^"]*+)*+")?+[^,]*+),'


def write_state_panel(panel: DataFrame, path: str) -> DataFrame:
    """Write a state panel as a single CSV file with a header and return the stored copy."""
    columns = [name.lower() for name in PANEL_HEADER]
    return write_report(
        panel.selectExpr(*columns).toDF(*PANEL_HEADER), path, ["state", "year"]
    ).toDF(*columns)


def read_state_panel(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored state panel into the declared schema, deduplicated by state and year.

    Columns are resolved by name, and a missing column fails the read. Keys are normalised (' ia' becomes 'IA'),
    and each key's first row in file order is kept. Fields are read as strings and then parsed strictly, because
    the CSV reader would accept '1d' as a number.
    """
    reader = spark.read.options(**CSV_OPTIONS, enforceSchema=False)
    header = require_columns(reader.csv(path), PANEL_HEADER, path).columns
    parsed = reader.csv(path, to_ddl(dict.fromkeys(header, "string"))).select(
        *to_aliased_columns(
            state=state_key("state"),
            numbers=parse_decimals(sql_array(PANEL_HEADER[1:])),
            file_order="struct(_metadata.file_path, _metadata.file_block_start, monotonically_increasing_id())",
        )
    )
    measures = {
        name: f"numbers[{index}]" for index, name in enumerate(PANEL_MEASURES, start=1)
    }
    typed = parsed.select(
        "state",
        *to_aliased_columns(year=to_year_key("numbers[0]"), **measures),
        "file_order",
    )
    return get_first_rows(
        drop_null_rows(typed, ["state", "year"]), ["state", "year"], ["file_order"]
    ).drop("file_order")


def read_upload_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read CSV files into the ``panel_uploads`` schema, from partition directories such as ``farm_id=17``."""
    files = spark.read.text(folder, wholetext=True)
    require_columns(files, ["farm_id"], folder)
    return files.select(
        *to_aliased_columns(
            upload_id="xxhash64(_metadata.file_path)",
            farm_id="bigint(farm_id)",
            received_at="to_timestamp_ntz(_metadata.file_modification_time)",
            body="value",
        )
    )


def _split_fields_sql(line_expr: str) -> str:
    """Return SQL that splits a CSV line into fields. ``from_csv`` would require all files to share one schema."""
    unquoted = r"""replace(regexp_replace(field, r'(?s)^"(.*)"', '$1'), '""', '"')"""
    return f"""
        CASE WHEN NOT contains({line_expr}, '"') THEN split({line_expr}, ',')
             ELSE transform(regexp_extract_all(concat({line_expr}, ','), r'{_FIELD_PATTERN}', 1),
                            field -> if(startswith(field, '"'), {unquoted}, field))
        END"""


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """Add each file's ``header``, data ``lines``, validation ``status`` and ``missing_columns``."""
    require_columns(uploads, ["upload_id", "farm_id", "body"], "panel uploads")
    with_lines = with_columns_no_pushdown(
        uploads,
        _lines=rf"filter(split(coalesce(body, ''), r'\r?\n'), line -> line RLIKE r'{NON_SPACE_PATTERN}')",
    )
    with_header = with_columns_no_pushdown(
        with_lines,
        header=f"coalesce({_split_fields_sql('get(_lines, 0)')}, array())",
        lines="slice(_lines, 2, size(_lines))",
    )
    missing_expr = (
        f"array_except({sql_array(map(literal, sorted(PANEL_HEADER)))}, header)"
    )
    return with_header.select(
        "*",
        *to_aliased_columns(
            status=f"""
                CASE WHEN size(header) = 0 THEN 'empty'
                     WHEN size({missing_expr}) > 0 THEN 'missing_columns'
                     WHEN size(lines) = 0 THEN 'no_rows'
                     ELSE 'ok'
                END""",
            missing_columns=f"CASE WHEN size(header) > 0 THEN nullif(array_join({missing_expr}, ','), '') END",
        ),
    ).drop("_lines")


def get_rejected_uploads(uploads: DataFrame) -> DataFrame:
    """Return the original uploads that are empty or lack a required column, with the rejection reason."""
    rejected = parse_uploads(uploads).filter("status IN ('empty', 'missing_columns')")
    return rejected.drop("header", "lines")


def _explode_records(parsed: DataFrame, passthrough_columns: list[str]) -> DataFrame:
    """Explode accepted files into one typed row per record. Any other file yields one row with a null ``row_no``."""
    column_indices = sql_array(
        f"int(array_position(header, '{name}')) - 1" for name in PANEL_HEADER
    )
    with_indices = parsed.selectExpr(
        *passthrough_columns,
        f"{column_indices} AS places",
        "CASE WHEN status = 'ok' THEN lines END AS lines",
    )
    exploded = with_indices.selectExpr(
        *passthrough_columns, "places", "posexplode_outer(lines) AS (i, line)"
    )
    with_fields = with_columns_no_pushdown(exploded, fields=_split_fields_sql("line"))
    with_numbers = with_columns_no_pushdown(
        with_fields,
        numbers=parse_decimals("transform(places, place -> get(fields, place))"),
    )
    measures = {
        name: f"numbers[{index}]" for index, name in enumerate(PANEL_MEASURES, start=2)
    }
    keys = {
        "row_no": "i + 1",
        "state": state_key("get(fields, places[0])"),
        "year": to_year_key("numbers[1]"),
    }
    return with_numbers.select(
        *passthrough_columns, *to_aliased_columns(**keys, **measures)
    )


def parse_upload_rows(uploads: DataFrame) -> DataFrame:
    """Return one typed row per record from files with all panel columns, resolving columns by each file's header."""
    records = _explode_records(
        parse_uploads(uploads), [name for name in uploads.columns if name != "body"]
    )
    return records.filter("row_no IS NOT NULL").selectExpr(
        "upload_id", "row_no", "* EXCEPT (upload_id, row_no)"
    )


def audit_uploads(uploads: DataFrame) -> DataFrame:
    """Return one row per file with its status, row and column counts and, if accepted, its year coverage."""
    group_columns = ["upload_id", "status", "missing_columns", "n_columns", "n_rows"]
    parsed = parse_uploads(uploads).selectExpr(
        "*", "size(header) AS n_columns", "bigint(size(lines)) AS n_rows"
    )
    return (
        _explode_records(parsed, group_columns)
        .groupBy(*group_columns)
        .agg(
            *to_aliased_columns(
                first_year="min(year)",
                last_year="max(year)",
                n_bad_years="CASE WHEN status = 'ok' THEN count_if(year IS NULL) END",
                n_repeated_years="CASE WHEN status = 'ok' THEN count(year) - count(DISTINCT year) END",
            )
        )
    )
