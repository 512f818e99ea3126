"""Unit tests for the study's transformation rules and options, using small, hand-checkable inputs."""

import pytest

from tests.support.awkward import make_climate_line, make_survey_record
from tests.support.tables import collect_sorted_rows
from yieldframe import Years
from yieldframe.functions.agronomy import RATING_LABELS
from yieldframe.plans import climate, conditions, harvest, panels


def collect_june_shortfalls(spark, june_precip, **options):
    weather_df = spark.createDataFrame(
        [("a", *row) for row in enumerate(june_precip)],
        "place string, year int, prec_jun double",
    )
    return [
        row.jun_shortfall
        for row in climate.with_june_shortfall(weather_df, ["place"], **options)
        .sort("year")
        .collect()
    ]


def test_june_shortfall_applies_only_to_driest_decile(spark):
    june_precip = [float(inches) for inches in range(1, 12)]
    assert collect_june_shortfalls(spark, june_precip) == [5, 4, *[0] * 9]
    assert collect_june_shortfalls(spark, [*june_precip, None]) == [0] * 12
    assert collect_june_shortfalls(spark, [*june_precip, None], skip_missing=True) == [
        5,
        4,
        *[0] * 10,
    ]
    assert collect_june_shortfalls(
        spark, [*june_precip, None, 0.5], baseline=Years(0, 10)
    ) == [5, 4, *[0] * 10, 5.5]


def test_state_monthly_mean_includes_placeholders_unless_skipped(awkward):
    rows = [
        ("temperature", make_climate_line(13, 2001, [value] * 12))
        for value in (70.1, -99.9)
    ]
    lines_df = awkward.spark.createDataFrame(rows, "element string, line string")
    state_codes_df = awkward.catalog.table("state_codes")
    assert climate.state_monthly(
        lines_df, state_codes_df
    ).first().t_jul == pytest.approx(-14.9)
    cleaned_df = climate.state_monthly(lines_df, state_codes_df, skip_placeholders=True)
    assert (cleaned_df.first().t_jul, cleaned_df.first().p_jul) == (70.1, None)
    assert climate.compute_season_weather(cleaned_df, ["state"]).isEmpty()


def test_state_harvest_sums_area_over_all_periods_unless_one_is_specified(spark):
    estimates = [
        (2001, "YEAR", 90.0),
        (2001, "YEAR - AUG FORECAST", 100.0),
        (2002, "YEAR", None),
    ]
    records_df = spark.createDataFrame(
        [
            make_survey_record(
                "AREA HARVESTED",
                "ACRES",
                "STATE",
                year,
                period,
                state_alpha="IA",
                amount=amount,
            )
            for year, period, amount in estimates
        ]
    )
    columns = ["year", "yield_bu_acre", "acres_harvested"]
    assert collect_sorted_rows(
        harvest.aggregate_state_harvest(records_df).select(columns)
    ) == [(2001, None, 190.0), (2002, None, 0.0)]
    assert collect_sorted_rows(
        harvest.aggregate_state_harvest(records_df, period="YEAR").select(columns)
    )[0] == (2001, None, 90.0)


def test_condition_buckets_average_ratings_unless_sum_is_specified(spark):
    rows = [
        ("a", 2020, 27, label, pct)
        for label, pct in zip((*RATING_LABELS, "?"), (10.0, 50.0, 25.0, 10.0, 5.0, 9.0))
    ]
    ratings_df = spark.createDataFrame(
        rows, "place string, year int, week int, label string, pct double"
    )
    assert collect_sorted_rows(
        conditions.aggregate_weekly_conditions(ratings_df, ["place"])
    ) == [("a", 2020, 27, 30, 25, 7.5, 2.325, 5)]
    assert collect_sorted_rows(
        conditions.aggregate_weekly_conditions(ratings_df, ["place"], "sum")
    ) == [("a", 2020, 27, 60, 25, 15, 3.9, 5)]


@pytest.fixture
def weekly(spark):
    ge_by_year = {
        1: {24: 40, 27: 36, 31: 30, 35: 24},
        2: {27: 36, 35: 24},
        3: {24: 40},
        4: {20: 10, 30: 30},
    }
    rows = [
        ("a", year, week, float(ge), 0.0, 0.0, 0.0)
        for year, weeks in ge_by_year.items()
        for week, ge in weeks.items()
    ]
    return spark.createDataFrame(
        rows, ["place", "year", "week", "ge", "fair", "pvp", "cond_index"]
    )


def test_missing_weeks_default_to_zero_only_in_single_week_features(weekly):
    features_df = conditions.compute_season_features(weekly, ["place"])
    result_df = features_df.select(
        "year", "gex_ja_mean", "gex_ja_min", "gex_week31", "gex_trend"
    )
    assert collect_sorted_rows(result_df) == [
        (1, 30, 24, 30, -16),
        (2, 30, 24, 0, 24),
        (4, 30, 30, 0, 0),
    ]


def test_fill_missing_weeks_interpolates_gaps_and_fills_edges_with_nearest_value(
    weekly,
):
    filled = {
        (row.year, row.week): (row.ge, row.origin)
        for row in conditions.fill_missing_weeks(weekly, ["place"]).collect()
    }
    assert len(filled) == 36
    assert [filled[4, week] for week in (24, 30, 35)] == [
        (18, "interpolated"),
        (30, "reported"),
        (30, "carried"),
    ]
    assert filled[2, 24] == (36, "carried")


def test_national_features_square_mean_precipitation_but_panel_rows_average_squares(
    spark,
):
    panel_df = spark.sql(
        """SELECT *, 2001 AS year, 0D AS jun_shortfall, 70D AS temp_ja, prec_ja * prec_ja AS prec_ja_sq,
                  1D AS harvest_ha
           FROM VALUES ('IA', 2D, 100D), ('IL', 4D, 300D) AS states(state, prec_ja, acres_harvested)"""
    )
    national_rows_df = panels.with_national_rows(panel_df).filter("state = 'US'")
    assert collect_sorted_rows(
        national_rows_df.select("prec_ja_sq", "acres_harvested")
    ) == [(10, 200)]
    published_yields_df = spark.sql(
        "SELECT 2001 AS year, 40D AS yield_bu_acre, 2.7D AS yield_t_ha"
    )
    national_features_df = panels.build_national_features(
        panel_df, published_yields_df, ["weighted"]
    )
    assert collect_sorted_rows(
        national_features_df.select(
            "prec_ja_sq", "harvest_total_acres", "yield_bu_acre"
        )
    ) == [(9, 400, 40)]
