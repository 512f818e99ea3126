"""In-season yield forecasts from analogs: past seasons with the most similar ratings up to the same week."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from yieldframe.functions.expressions import with_columns, to_aliased_columns
from yieldframe.operators.joins import salted_join
from yieldframe.plans.conditions import MIDSUMMER_WEEKS, fill_missing_weeks
from yieldframe.plans.rating_curves import find_district_neighbours
from yieldframe.settings import MIN_SEASONS
from yieldframe.storage import materialize

SEASON = ["county_id", "year"]
# Mid-July, early August and late August.
OUTLOOK_WEEKS = (28, 31, 35)


def _forecast_trend_yields(harvest_df: DataFrame, seasons_df: DataFrame) -> DataFrame:
    """Forecast ``trend_yield`` for each county-year in either input from a linear trend over all earlier years."""
    county_years_df = harvest_df.selectExpr(*SEASON, "yield_bu_acre AS actual").join(
        seasons_df, SEASON, "full"
    )
    window_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    over_prior_years = (
        f"(actual, year) OVER (PARTITION BY county_id ORDER BY year {window_frame})"
    )
    trend_sql = f"regr_avgy{over_prior_years} + regr_slope{over_prior_years} * (year - regr_avgx{over_prior_years})"
    trend_df = with_columns(
        county_years_df,
        trend_yield=f"CASE WHEN regr_count{over_prior_years} >= {MIN_SEASONS:d} THEN {trend_sql} END",
    )
    return trend_df.filter("trend_yield IS NOT NULL")


def analog_outlook(
    weekly_df: DataFrame,
    counties_df: DataFrame,
    harvest_df: DataFrame,
    weeks: Sequence[int] = OUTLOOK_WEEKS,
    k: int = 10,
) -> DataFrame:
    """Forecast yield as the season's trend plus its analogs' mean deviation from their own trends.

    Returns one row per ``as_of_week`` and rated season of a county in ``counties_df``. The analogs are the district's
    ``k`` most similar earlier seasons, filtered to those with a yield and a trend. Only ratings up to that week and
    yields of earlier years are used, so there is no look-ahead, although the inputs are the latest revisions.
    ``spread`` is the standard deviation of the analogs' deviations, and ``error`` is forecast minus actual.
    A season is omitted unless it has a midsummer rating by that week, five earlier yields and at least one analog.
    """
    if not weeks or not set(weeks) <= set(MIDSUMMER_WEEKS):
        raise ValueError(
            f"Outlooks are made in weeks {MIDSUMMER_WEEKS[0]} to {MIDSUMMER_WEEKS[-1]}"
        )
    weekly_df = materialize(
        weekly_df.select(*SEASON, "week", "ge").filter(f"week <= {max(weeks):d}")
    )
    trend_df = materialize(
        _forecast_trend_yields(harvest_df, weekly_df.select(*SEASON).distinct())
    )

    def find_matches_as_of(week: int) -> DataFrame:
        week_filter = f"week <= {week:d}"
        curves_df = fill_missing_weeks(
            weekly_df.filter(week_filter), ["county_id"]
        ).filter(week_filter)
        return with_columns(
            find_district_neighbours(curves_df, counties_df, k), as_of_week=f"{week:d}"
        )

    matches_df = reduce(DataFrame.union, map(find_matches_as_of, sorted(set(weeks))))
    gains_df = trend_df.selectExpr(
        "county_id AS match_county_id",
        "year AS match_year",
        "actual - trend_yield AS gain",
    )
    valid_gains_df = gains_df.filter("gain IS NOT NULL")
    analogs_df = salted_join(
        matches_df,
        valid_gains_df,
        ["match_county_id", "match_year"],
        spread_by="county_id",
        how="inner",
    )
    agg_exprs = to_aliased_columns(
        n_analogs="count(*)", gain="avg(gain)", spread="stddev_samp(gain)"
    )
    outlooks_df = (
        analogs_df.groupBy(*SEASON, "as_of_week").agg(*agg_exprs).join(trend_df, SEASON)
    )
    forecast_exprs = (
        "trend_yield + gain AS forecast",
        "spread",
        "actual",
        "forecast - actual AS error",
    )
    return outlooks_df.selectExpr(
        *SEASON, "as_of_week", "n_analogs", "trend_yield", *forecast_exprs
    )
