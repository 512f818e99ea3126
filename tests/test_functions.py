"""Unit tests for column functions on hand-written inputs. The malformed strings are synthetic."""

import math
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import brute_force as brute
from yieldframe.functions import agronomy, distributions, text
from yieldframe.functions.expressions import literal, to_aliased_columns, sql_in
from yieldframe.functions.id_sets import bitmap_agg, bitmap_cardinality, bitmap_bucket
from yieldframe.functions.linalg import LeastSquares, rows_from_moments


def evaluate_column(spark, column, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(column).collect()]


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (text.strip, {"\xa0\t a b\r\n": "a b", "": "", None: None}),
        (text.state_key, {" ia\t": "IA", "\xa0": None, None: None}),
        (
            text.published_number,
            {
                "1,234": 1234.0,
                "7": 7.0,
                " -.5e1\xa0": -5.0,
                "5.": 5.0,
                "-3": -3.0,
                "1,": 1.0,
            },
        ),
        (
            text.published_number,
            dict.fromkeys(
                ["(D)", "", "1d", "nan", "inf", "1e999", "0x1p3", "1 2", ".", None]
            ),
        ),
        (
            lambda x: text.parse_decimals(f"array({x})")[0],
            {"1,234": None, "12.5\n": 12.5, "1e308": 1e308},
        ),
        (
            lambda x: text.to_year_key(f"double({x})"),
            {"2020.0": 2020, "0": 0, "2020.5": None, "10000": None, "-1": None},
        ),
        (
            text.week_number,
            {
                "WEEK #07": 7,
                "WEEK #031 (REV 2)": 31,
                "WEEK #3a": 3,
                "WEEK #-5": 5,
                "WEEK #95": 95,
            },
        ),
        (text.week_number, dict.fromkeys(["SEASON", "WEEK #99999999999", None])),
        (
            agronomy.rating_label,
            {
                "PCT GOOD": "GOOD",
                "\tPCT PCT FAIR\xa0": "FAIR",
                "PCT good": "good",
                None: None,
            },
        ),
        (
            agronomy.rating_bucket,
            {"EXCELLENT": "ge", "FAIR": "fair", "VERY POOR": "pvp", "good": None},
        ),
    ],
)
def test_text_functions(spark, function, cases):
    assert evaluate_column(spark, function("x"), cases) == list(cases.values())


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text("0123456789" * 2 + "+-.,eEdx \t\xa0", max_size=7),
        min_size=150,
        max_size=150,
    )
)
def test_published_number_matches_python_parsing(spark, texts):
    def parse(value):
        cleaned = value.replace(",", "").strip()
        is_decimal = re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", cleaned)
        return float(cleaned) if is_decimal and math.isfinite(float(cleaned)) else None

    assert evaluate_column(spark, text.published_number("x"), texts) == list(
        map(parse, texts)
    )


def test_finite_or_null(spark):
    assert evaluate_column(
        spark,
        text.finite_or_null("x"),
        [1.5, math.nan, math.inf, -math.inf, None],
        "double",
    ) == [1.5, *[None] * 4]


def test_unit_conversions_and_calendar_terms(spark):
    assert evaluate_column(
        spark, agronomy.acres_to_hectares("x"), [100.0], "double"
    ) == pytest.approx([40.468564224])
    assert evaluate_column(
        spark, agronomy.to_tonnes_per_hectare("x"), [50.0], "double"
    ) == pytest.approx([3.362553])
    assert evaluate_column(spark, agronomy.trend_index("x"), [1988, 2020], "int") == [
        1,
        33,
    ]
    assert evaluate_column(spark, agronomy.event_dummy("x"), [2003, 2004], "int") == [
        1,
        0,
    ]


def test_mean_ignore_nulls(spark):
    df = spark.createDataFrame(
        [(4.0, 2.0), (4.0, None), (None, None)], "a double, b double"
    )
    assert [
        row[0] for row in df.select(agronomy.mean_ignore_nulls("a", "b")).collect()
    ] == [3.0, 4.0, None]


def test_identifiers_and_string_literals_are_escaped(spark):
    special_chars = "it's a \\ `test`"
    row = (
        spark.range(1)
        .select(
            *to_aliased_columns(
                **{special_chars: literal(special_chars), "listed": sql_in("'a'", [])}
            )
        )
        .first()
    )
    assert row.asDict() == {special_chars: special_chars, "listed": False}


def test_bitmaps_count_distinct_ids_across_bigint_range(spark):
    ids = [0, 1, 63, 64, -1, -64, -65, 2**63 - 1, -(2**63), *range(1000, 1200)]
    df = spark.createDataFrame([(value,) for value in ids * 3], "id bigint")
    bitmaps = df.groupBy(*to_aliased_columns(word=bitmap_bucket("id"))).agg(
        *to_aliased_columns(every=bitmap_agg("id"), below=bitmap_agg("id", "id < 0"))
    )
    assert tuple(
        bitmaps.selectExpr(
            bitmap_cardinality("every"), bitmap_cardinality("below")
        ).first()
    ) == (len(ids), 4)


def test_f_tail_matches_commons_math(spark):
    cases = np.array(
        [
            (f, a, b)
            for f in (1e-3, 0.4, 1, 3, 40, 1e5)
            for a in (1, 2, 7)
            for b in (1, 2, 5, 26, 5000)
        ]
    )
    expected = [brute.Distributions(spark).f_tail(*case) for case in cases]
    np.testing.assert_allclose(
        distributions.f_tail_values(*cases.T), expected, rtol=1e-9, atol=1e-300
    )


def test_t_distribution_known_values_and_edge_cases(spark):
    critical_values = evaluate_column(
        spark, distributions.t_critical("x"), [1, 2, 10, 30, 0, None], "int"
    )
    assert critical_values == pytest.approx(
        [12.706204736, 4.302652730, 2.228138852, 2.042272456, None, None]
    )
    p_values = evaluate_column(
        spark,
        distributions.t_two_sided_p_value("x", "1"),
        [0.0, -1.0, math.inf, None],
        "double",
    )
    assert p_values == pytest.approx([1.0, 0.5, 0.0, None])


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(*[st.integers(0, 2)] * 3, st.integers(-9, 9)), min_size=2, max_size=9
    )
)
def test_least_squares_matches_pseudo_inverse_for_any_rank(rows):
    data = np.array([(1, *row) for row in rows], dtype=float)
    x, y = data[:, :-1], data[:, -1]
    padded_fit = LeastSquares(np.vstack([data, np.zeros((2, 5))])[None])
    moments = (
        np.array([len(data)]),
        data[None, :, 1:].mean(axis=1),
        np.cov(data[:, 1:].T, ddof=0)[None],
    )
    for fit in (padded_fit, LeastSquares(rows_from_moments(*moments), 1e-9)):
        assert fit.rank[0] == np.linalg.matrix_rank(x)
        np.testing.assert_allclose(
            fit.coefficients[0], brute.solve_least_squares(x, y), atol=1e-9
        )
    loo_errors = [
        x[i] @ brute.solve_least_squares(np.delete(x, i, axis=0), np.delete(y, i))
        - y[i]
        for i in range(len(y))
    ]
    np.testing.assert_allclose(
        padded_fit.held_out_errors()[0, : len(y)], loo_errors, atol=1e-8
    )
