"""Tests for analog-season forecasts on a hand-computed example, including a check for look-ahead leakage."""

import pytest

from tests.support.tables import collect_sorted_rows
from yieldframe.plans.analogs import analog_outlook


def collect_analog_forecasts(spark, future_ratings=(), future_yields=(), weeks=(28,)):
    ratings = [(2005, 28, 10.0), (2004, 28, 40.0), (2006, 27, 11.0), *future_ratings]
    yields = [
        *((year, 40.0) for year in range(1999, 2005)),
        (2005, 33.0),
        *future_yields,
    ]
    ratings_df = spark.createDataFrame(
        [(1, *row) for row in ratings], "county_id long, year int, week int, ge double"
    )
    yields_df = spark.createDataFrame(
        [(1, *row) for row in yields], "county_id long, year int, yield_bu_acre double"
    )
    counties_df = spark.createDataFrame([(1, None)], "county_id long, district_id long")
    forecasts_df = analog_outlook(
        ratings_df, counties_df, yields_df, weeks, k=1
    ).filter("year <= 2006")
    return collect_sorted_rows(
        forecasts_df.select("year", "n_analogs", "trend_yield", "forecast", "spread")
    )


@pytest.mark.parametrize(
    "future",
    [(), ([(2006, 29, 99.0), (2007, 28, 11.0)], [(2006, 90.0), (2007, 1.0)])],
    ids=["in season", "a year on"],
)
def test_forecast_applies_nearest_analog_deviation_and_ignores_future_data(
    spark, future
):
    assert collect_analog_forecasts(spark, *future) == [
        pytest.approx((2005, 1, 40, 40, None)),
        pytest.approx((2006, 1, 36, 29, None)),
    ]


def test_rejects_week_outside_supported_range(spark):
    with pytest.raises(ValueError, match="weeks 27 to 35"):
        collect_analog_forecasts(spark, weeks=[20])
