"""Reader and parser for monthly climate text files.

After trimming, characters 1-3 of a line are a region code, 4-6 are unused and 7-10 are the year.
Twelve whitespace-separated readings follow, starting with January; anything after them is ignored::

    0138021985  29.20  31.70  41.00 ...
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from yieldframe.functions.expressions import (
    sql_array,
    with_columns_no_pushdown,
    literal,
    to_aliased_columns,
)
from yieldframe.functions.text import (
    DECIMAL_PATTERN,
    NON_SPACE_PATTERN,
    SPACE_PATTERN,
    strip,
)
from yieldframe.operators.checks import require_columns
from yieldframe.settings import NATION

MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)
# Each element's column prefix, and the sentinel value that the files use for an unobserved month.
ELEMENT_PREFIXES = {"temperature": "t", "precipitation": "p"}
PLACEHOLDERS = {"temperature": -99.9, "precipitation": -9.99}
# Region codes up to 50 are states and 110 is the nation. The others are multi-state regions.
LAST_STATE_CODE = 50
NATION_CODE = 110
# States in region code order, starting at 1: the contiguous states sorted by name, then Hawaii and Alaska.
CODED_STATES = """
    AL AZ AR CA CO CT DE FL GA ID IL IN IA KS KY LA ME MD MA MI MN MS MO MT NE
    NV NH NJ NM NY NC ND OH OK OR PA RI SC SD TN TX UT VT VA WA WV WI WY HI AK
""".split()

_HEADER_PATTERN = "(?s)^[0-9]{3}.{3}[0-9]{4}"
_TWELVE_NUMBERS_PATTERN = rf"^{SPACE_PATTERN}*+({DECIMAL_PATTERN}(?:{SPACE_PATTERN}++{DECIMAL_PATTERN}){{11}})(?:{SPACE_PATTERN}|\z)"
_TWELVE_TOKENS_PATTERN = rf"^{SPACE_PATTERN}*+{NON_SPACE_PATTERN}++(?:{SPACE_PATTERN}++{NON_SPACE_PATTERN}++){{11}}"
# Fast path: nearly every line has twelve fixed-width, seven-character fields that can be parsed by position.
_FIELD_WIDTH = 7
_FIXED_WIDTH_LINE_PATTERN = (
    r"^[0-9]{10}(?: (?:  | [-0-9]|[-0-9][0-9])[0-9]\.[0-9][0-9]){12}\z"
)


def build_standard_state_codes(spark: SparkSession) -> DataFrame:
    """Build the default ``state_codes`` lookup table, for raw files that come without one."""
    states = spark.range(1).selectExpr(
        f"posexplode({sql_array(map(literal, [*CODED_STATES, NATION]))}) AS (i, state)"
    )
    return states.selectExpr(
        "state",
        f"bigint(if(i < {LAST_STATE_CODE}, i + 1, {NATION_CODE})) AS state_code",
    )


def read_line_files(
    spark: SparkSession, folder: str, element: str | None = None
) -> DataFrame:
    """Read a climate text file, or a directory of them, into the ``climate_lines`` schema.

    Partition directories such as ``element=temperature`` and ``county_id=1001`` supply those columns;
    ``element`` may be passed as an argument instead. A file's modification time is used as its release time.
    Lines are split on line feeds only: a carriage return is treated as whitespace, as it is in the table.
    """
    raw_df = spark.read.text(folder, lineSep="\n")
    if element is None:
        require_columns(raw_df, ["element"], folder)
    return raw_df.select(
        *to_aliased_columns(
            line_id="monotonically_increasing_id()",
            element="element" if element is None else literal(element),
            county_id=(
                "bigint(county_id)" if "county_id" in raw_df.columns else "bigint(NULL)"
            ),
            released_at="to_timestamp_ntz(_metadata.file_modification_time)",
            line="value",
        )
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``state_code``, ``year``, the ``readings`` array and ``defect``, which is null for a valid line."""
    require_columns(lines, ["line"], "climate lines")
    preprocessed = with_columns_no_pushdown(
        lines,
        _fixed=f"CASE WHEN line RLIKE r'{_FIXED_WIDTH_LINE_PATTERN}' THEN binary(line) END",
        _text=strip("line"),
    )
    tokens = f"regexp_extract_all(regexp_extract(substr(_text, 11), r'{_TWELVE_NUMBERS_PATTERN}', 1), r'{NON_SPACE_PATTERN}+', 0)"
    has_header = f"_fixed IS NOT NULL OR _text RLIKE r'{_HEADER_PATTERN}'"
    parsed = with_columns_no_pushdown(
        preprocessed,
        state_code=f"CASE WHEN {has_header} THEN int(substr(_text, 1, 3)) END",
        year=f"CASE WHEN {has_header} THEN int(substr(_text, 7, 4)) END",
        _numbers=f"CASE WHEN _fixed IS NULL THEN CAST({tokens} AS ARRAY<DOUBLE>) END",
    )
    fields = sql_array(
        f"substr(_fixed, {11 + i * _FIELD_WIDTH}, {_FIELD_WIDTH})"
        for i in range(len(MONTHS))
    )
    readings = (
        f"coalesce(_numbers, CAST(CAST({fields} AS ARRAY<STRING>) AS ARRAY<DOUBLE>))"
    )
    defect = f"""
        CASE WHEN state_code IS NULL THEN if(_text != '', 'bad_header', 'blank')
             WHEN state_code > {LAST_STATE_CODE} AND state_code != {NATION_CODE} THEN 'other_region'
             WHEN _fixed IS NOT NULL THEN NULL
             WHEN NOT substr(_text, 11) RLIKE r'{_TWELVE_TOKENS_PATTERN}' THEN 'too_few_values'
             WHEN size(_numbers) = 0 THEN 'bad_value'
             WHEN greatest(array_max(_numbers), -array_min(_numbers)) = double('inf') THEN 'bad_value'
        END"""
    return parsed.selectExpr(
        "* EXCEPT (_fixed, _text, _numbers)",
        f"{readings} AS readings",
        f"{defect} AS defect",
    )


def parse_valid_lines(lines: DataFrame) -> DataFrame:
    """Parse the lines and keep only the valid ones. One invalid reading drops the whole line."""
    return parse_lines(lines).filter("defect IS NULL")


def with_state(df: DataFrame, state_codes: DataFrame, how: str = "inner") -> DataFrame:
    """Add ``state`` with a broadcast join on ``state_code``. The lookup has at most one row per three-digit code."""
    valid_codes = state_codes.filter("state_code BETWEEN 0 AND 999")
    lookup = valid_codes.groupBy(*to_aliased_columns(state_code="int(state_code)")).agg(
        *to_aliased_columns(state="min(state)")
    )
    return df.join(broadcast(lookup), "state_code", how)


def explode_monthly_values(lines: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Explode each valid line into twelve monthly rows. Sentinel values are left unchanged."""
    exploded = with_state(parse_valid_lines(lines), state_codes, "left").selectExpr(
        "*", "posexplode(readings) AS (i, reading)"
    )
    return exploded.selectExpr(
        "line_id",
        "i + 1 AS month",
        "element",
        "county_id",
        "state_code",
        "state",
        "year",
        "reading",
    )


def get_rejected_lines(lines: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Return the original lines that are invalid or match no state, each with the first ``reason`` that applies."""
    rejected = with_state(parse_lines(lines), state_codes, "left").filter(
        "defect IS NOT NULL OR state IS NULL"
    )
    return rejected.select(
        *lines.columns, *to_aliased_columns(reason="coalesce(defect, 'unknown_code')")
    )
