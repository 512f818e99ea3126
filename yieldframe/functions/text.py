"""Parsers for text fields in published data. Malformed input returns null instead of failing the job.

Each function takes a column name or a SQL expression and returns a column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from yieldframe.functions.expressions import literal

# Characters with the Unicode White_Space property. By default, Spark's trim removes only ASCII spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
SPACE_PATTERN = r"\p{IsWhite_Space}"
NON_SPACE_PATTERN = r"\P{IsWhite_Space}"
# A decimal number with optional sign, fraction and exponent. A plain cast would also accept '1d' and 'nan'.
DECIMAL_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"


def _sql_strip(text: str) -> str:
    return f"btrim({text}, {literal(WHITE_SPACE)})"


def _sql_parse_decimal(text: str) -> str:
    number = rf"try_cast(regexp_extract({text}, r'^{SPACE_PATTERN}*+({DECIMAL_PATTERN}){SPACE_PATTERN}*+\z', 1) AS DOUBLE)"
    # x % inf is x for finite values and NaN on overflow. Unlike a comparison, this parses the text only once.
    return f"nanvl({number} % double('inf'), NULL)"


def strip(text: str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return expr(_sql_strip(text))


def finite_or_null(number: str) -> Column:
    """Replace NaN and infinite values with null so that aggregates ignore them."""
    return expr(f"CASE WHEN abs({number}) < double('inf') THEN {number} END")


def parse_decimals(array_col: str) -> Column:
    """Parse each string in an array as a finite decimal number, ignoring surrounding whitespace."""
    return expr(f"transform({array_col}, text -> {_sql_parse_decimal('text')})")


def published_number(text: str) -> Column:
    """Parse a survey value: '91,300' becomes 91300, and codes such as '(D)' become null.

    Most values are one- or two-digit percentages, which take a fast path that avoids the regex.
    The cast ignores control characters, so its result is used only if it round-trips to the same string.
    """
    int_expr = f"try_cast({text} AS INT)"
    fast_path = f"CASE WHEN octet_length({text}) IN (1, 2) AND string({int_expr}) = {text} THEN {int_expr} END"
    without_commas = f"replace({text}, ',')"
    return expr(f"coalesce({fast_path}, {_sql_parse_decimal(without_commas)})")


def to_year_key(number: str) -> Column:
    """Cast a whole number from 0 to 9999 to an integer year: 2020.0 becomes 2020, and 2020.5 becomes null."""
    return expr(
        f"CASE WHEN {number} BETWEEN 0 AND 9999 AND {number} % 1 = 0 THEN int({number}) END"
    )


def state_key(text: str) -> Column:
    """Trim and uppercase a postal abbreviation, returning null if the result is empty."""
    return expr(f"nullif(upper({_sql_strip(text)}), '')")


def week_number(period: str) -> Column:
    """The first run of digits in a period such as 'WEEK #031 (REV 2)', if it fits an integer.

    The usual spelling, 'WEEK #31', is read without a regular expression.
    """
    is_standard_format = (
        f"octet_length({period}) = 8 AND {period} >= 'WEEK #0' AND {period} < 'WEEK #9'"
    )
    first_digits = f"try_cast(regexp_extract({period}, '[0-9]+', 0) AS INT)"
    return expr(
        f"coalesce(CASE WHEN {is_standard_format} THEN try_cast(substr({period}, 7) AS INT) END, {first_digits})"
    )


def remove_marker(text: str, marker: str, usual: tuple[str, ...] = ()) -> Column:
    """Remove all occurrences of ``marker`` and trim whitespace.

    ``usual`` lists common results whose input is typically exactly ``marker + result``.
    These take a fast path that uses an equality check and avoids allocating new strings.
    """
    cleaned = _sql_strip(f"replace({text}, {literal(marker)})")
    when_clauses = " ".join(
        f"WHEN {literal(marker + result)} THEN {literal(result)}" for result in usual
    )
    return expr(f"CASE {text} {when_clauses} ELSE {cleaned} END" if usual else cleaned)
