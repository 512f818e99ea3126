"""Test that every query with an equivalent SQL statement returns the same result as that statement."""

from pathlib import Path

import pandas as pd
import pytest

from tests.support.tables import assert_tables_equal
from yieldframe.queries import get_all_queries, sql

RESULT_COLUMNS = dict(
    line.split(": ")
    for line in (Path(__file__).parent / "support/result_columns.txt")
    .read_text()
    .splitlines()
)


@pytest.mark.parametrize("name", RESULT_COLUMNS)
def test_query_has_expected_schema(tables, name):
    assert tables.columns(name) == RESULT_COLUMNS[name]


@pytest.mark.parametrize(
    "name", [name for name in get_all_queries() if sql.has_statement(name)]
)
def test_query_matches_reference_sql(tables, name):
    expected = tables.stated(name)
    assert not expected.empty
    assert_tables_equal(tables.query(name), expected, rtol=1e-9)


@pytest.mark.parametrize(
    "other",
    [
        [("a", 1.0)],
        [("a", 1.0), ("b", 0.0)],
        [("a", 1.001), ("b", None)],
        [("a", 1.0)] * 2,
    ],
)
def test_assert_tables_equal_detects_differences(other):
    with pytest.raises(AssertionError):
        assert_tables_equal(
            *(
                pd.DataFrame(rows, columns=["key", "x"])
                for rows in ([("a", 1.0), ("b", None)], other)
            )
        )
