"""Smoothing, shock detection and similarity search for weekly good/excellent rating curves."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from yieldframe.functions.expressions import (
    with_columns,
    exact,
    sql_column_list,
    to_aliased_columns,
)
from yieldframe.operators.joins import salted_join
from yieldframe.operators.local_level import ReportedSeries
from yieldframe.operators.smoothing import smooth_levels
from yieldframe.operators.warping import nearest_earlier_curves
from yieldframe.plans.conditions import fill_missing_weeks

WEEKS_OF_YEAR = range(1, 54)


def smooth_ratings(
    weekly_ratings: DataFrame,
    keys: Sequence[str],
    process_variance: float = 4.0,
    noise_variance: float = 9.0,
) -> DataFrame:
    """Return weekly filtered and smoothed estimates of each season's latent ``ge``, with their uncertainty.

    The defaults assume that crop condition changes by about 2 points a week, with a measurement error of about 3.
    """
    return smooth_levels(
        weekly_ratings,
        [*keys, "year"],
        "week",
        "ge",
        WEEKS_OF_YEAR,
        process_variance,
        noise_variance,
    )


def group_seasons_by_state(
    weekly_ratings: DataFrame, counties: DataFrame
) -> ReportedSeries:
    """Build a ``ge`` series per county and year, grouped by state. Counties not in ``counties`` share a null state."""
    with_state = weekly_ratings.join(
        counties.select("county_id", "state"), "county_id", "left"
    )
    return ReportedSeries.of(
        with_state, ["county_id", "year"], "week", "ge", WEEKS_OF_YEAR, by=["state"]
    )


def detect_rating_shocks(series: ReportedSeries, threshold: float = 3.0) -> DataFrame:
    """Score each reported week using the variances estimated for its group, and classify it in ``verdict``.

    A week is flagged if its spike or shift score reaches ``threshold`` standard errors and neither adjacent report
    scores higher, since one event also affects those; ties go to the later week. A flagged week is a ``shift`` if the
    change persisted (e.g. hail), a ``spike`` if it reverted (e.g. a data entry error), or ``open`` if there is no
    later report to distinguish them yet. All other weeks are ``usual``, or null if they cannot be scored.
    """
    season_window = f"OVER (PARTITION BY {sql_column_list([*series.by, *series.keys])} ORDER BY {sql_column_list([series.period])})"
    scored = with_columns(
        series.scores(series.variances()),
        _z="round(greatest(abs(spike_z), abs(shift_z)), 6)",
    )
    verdict_expr = f"""CASE
        WHEN _z IS NULL THEN NULL
        WHEN _z < {exact(threshold)} OR _z < lag(_z) {season_window} OR _z <= lead(_z) {season_window} THEN 'usual'
        WHEN lead(_z) {season_window} IS NULL THEN 'open'
        WHEN abs(shift_z) > abs(spike_z) THEN 'shift'
        ELSE 'spike' END"""
    return with_columns(scored, verdict=verdict_expr).drop("_z")


def find_district_neighbours(
    filled_ratings: DataFrame, counties: DataFrame, k: int, max_shift_weeks: int = 2
) -> DataFrame:
    """Find each season's ``k`` nearest earlier seasons in its district. All must have ``ge`` for the same weeks."""
    curve_agg = to_aliased_columns(
        curve="sort_array(collect_list(struct(week, ge))).ge"
    )
    curves = (
        filled_ratings.groupBy("county_id", "year")
        .agg(*curve_agg)
        .join(counties, "county_id")
    )
    keyed_curves = with_columns(
        curves, lone_county="CASE WHEN district_id IS NULL THEN county_id END"
    )
    return nearest_earlier_curves(
        keyed_curves, ["district_id", "lone_county"], "county_id", k, max_shift_weeks
    )


def find_similar_seasons(
    weekly_ratings: DataFrame,
    counties: DataFrame,
    detrended: DataFrame,
    k: int = 3,
    max_shift_weeks: int = 2,
) -> DataFrame:
    """For each rated season in ``counties``, find the ``k`` earlier ones in its district with the closest summer ratings.

    Curves may be time-warped by up to ``max_shift_weeks``. A county without a district is matched only against its
    own history. ``deviation`` is the matched season's yield deviation from trend, or null if unavailable.
    """
    matches = find_district_neighbours(
        fill_missing_weeks(weekly_ratings, ["county_id"]), counties, k, max_shift_weeks
    )
    deviations = detrended.selectExpr(
        "county_id AS match_county_id", "year AS match_year", "deviation"
    )
    joined = salted_join(
        matches, deviations, ["match_county_id", "match_year"], spread_by="county_id"
    )
    return joined.select(*matches.columns, "deviation")
