"""Test local-level variance estimates and shock scores against the dense covariance of first differences."""

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PythonException

from tests.support.tables import assert_tables_equal, collect_sorted_rows
from yieldframe.operators.local_level import (
    MAX_VARIANCE_RATIO,
    SCORE_COLUMNS,
    ReportedSeries,
)
from yieldframe.plans.rating_curves import detect_rating_shocks


def difference_covariance(weeks, step_var, noise_var):
    diff_matrix = np.diff(np.eye(len(weeks)), axis=0)
    return step_var * np.diag(np.diff(weeks)) + noise_var * diff_matrix @ diff_matrix.T


def log_likelihood(seasons, step_var, noise_var):
    total = 0.0
    for weeks, values in seasons:
        covariance = difference_covariance(weeks, step_var, noise_var)
        diffs = np.diff(values)
        total -= np.linalg.slogdet(2 * np.pi * covariance)[1] + diffs @ np.linalg.solve(
            covariance, diffs
        )
    return total / 2


def estimate_effect(indicator, weeks, values, step_var, noise_var):
    regressor = np.diff(indicator.astype(float))
    if not regressor.any():
        return np.nan, np.nan
    weights = np.linalg.solve(
        difference_covariance(weeks, step_var, noise_var), regressor
    )
    return (
        weights @ np.diff(values) / (weights @ regressor),
        weights @ np.diff(values) / (weights @ regressor) ** 0.5,
    )


def iter_season_ratings(tables):
    state_by_county = dict(
        tables.duck.sql("SELECT county_id, state FROM counties").fetchall()
    )
    weekly = (
        tables.stated("county_condition_weekly")
        .query("1 <= week <= 53")
        .sort_values("week")
    )
    for (county_id, year), rows in weekly.groupby(["county_id", "year"]):
        yield state_by_county.get(
            county_id
        ), county_id, year, rows.week.to_numpy(), rows["ge"].to_numpy()


def fits_by_state(tables):
    fits = tables.query("state_rating_variances").itertuples()
    return {None if pd.isna(fit.state) else fit.state: fit for fit in fits}


def make_reported_series(spark, rows, by=("area",)):
    reports = spark.createDataFrame(rows, "area string, place int, week int, ge double")
    return ReportedSeries.of(reports, ["place"], "week", "ge", range(1, 54), by)


def generate_random_walks(area, n_series, step_var, noise_var):
    rng = np.random.default_rng(7)
    for series_id in range(n_series):
        values = rng.normal(0, step_var**0.5, 20).cumsum() + rng.normal(
            40, noise_var**0.5, 20
        )
        yield from (
            (area, series_id, week + 1, value)
            for week, value in enumerate(values.tolist())
            if (week + series_id) % 5
        )


def test_estimated_variances_maximise_likelihood(tables):
    fits = fits_by_state(tables)
    seasons = list(iter_season_ratings(tables))
    assert set(fits) == {state for state, *_, values in seasons if np.ptp(values)}
    for state, fit in fits.items():
        state_seasons = [
            (weeks, values)
            for season_state, _, _, weeks, values in seasons
            if season_state == state and len(weeks) > 1
        ]
        assert (fit.n_series, fit.n_steps) == (
            len(state_seasons),
            sum(len(weeks) - 1 for weeks, _ in state_seasons),
        )
        estimates = np.array([fit.step_variance, fit.noise_variance])
        assert fit.log_likelihood == pytest.approx(
            log_likelihood(state_seasons, *estimates), rel=1e-8
        )
        for step_var, noise_var in estimates * [
            (1.01, 1),
            (0.99, 1),
            (1, 1.01),
            (1, 0.99),
            (1.01, 1.01),
            (9, 0.2),
            (0.1, 2),
        ]:
            if 1 / MAX_VARIANCE_RATIO <= step_var / noise_var <= MAX_VARIANCE_RATIO:
                assert (
                    log_likelihood(state_seasons, step_var, noise_var)
                    <= fit.log_likelihood + 1e-6
                )


def test_spike_and_level_shift_scores_match_generalised_least_squares(tables):
    fits, expected = fits_by_state(tables), []
    for state, county_id, year, weeks, values in iter_season_ratings(tables):
        variances = (
            (fits[state].step_variance, fits[state].noise_variance)
            if state in fits
            else (np.nan, np.nan)
        )
        for n, (week, value) in enumerate(zip(weeks, values), start=1):
            innovation_z = estimate_effect(
                weeks[:n] == week, weeks[:n], values[:n], *variances
            )[1]
            spike, shift = (
                estimate_effect(indicator, weeks, values, *variances)
                for indicator in (weeks == week, weeks >= week)
            )
            expected.append(
                (state, county_id, year, week, value, innovation_z, *spike, *shift)
            )
    actual = tables.query("county_rating_shocks").drop(columns="verdict")
    assert_tables_equal(
        actual, pd.DataFrame(expected, columns=actual.columns), rtol=1e-4, atol=1e-4
    )


def test_recovers_simulated_variances_with_missing_weeks(spark):
    rows = [
        *generate_random_walks("calm", 600, 1, 9),
        *generate_random_walks(None, 600, 4, 2),
        ("flat", 1, 1, 5.0),
        ("flat", 1, 2, 5.0),
    ]
    fits = {
        row.area: (row.step_variance, row.noise_variance)
        for row in make_reported_series(spark, rows).variances().collect()
    }
    assert fits == {
        "calm": pytest.approx((1, 9), rel=0.12),
        None: pytest.approx((4, 2), rel=0.12),
    }


def test_distinguishes_level_shift_spike_and_end_of_series_shock(spark):
    shock_weeks = {-1: range(8, 16), -2: [8], -3: [15], -4: [1]}
    rows = [
        ("a", series_id, week, 40.0 - 25 * (week in weeks))
        for series_id, weeks in shock_weeks.items()
        for week in range(1, 16)
    ]
    edge_cases = [
        ("a", -5, 3, 40.0),
        ("a", -5, 4, None),
        ("a", -5, 99, 1.0),
        ("a", -5, None, 1.0),
    ]
    shocks = detect_rating_shocks(
        make_reported_series(
            spark, [*generate_random_walks("a", 200, 1, 1), *rows, *edge_cases], by=()
        )
    )
    anomalies = shocks.where("place < 0 AND verdict IS DISTINCT FROM 'usual'").select(
        "place", "week", "verdict"
    )
    assert collect_sorted_rows(anomalies) == [
        (-5, 3, None),
        (-4, 2, "shift"),
        (-3, 15, "open"),
        (-2, 8, "spike"),
        (-1, 8, "shift"),
    ]


def test_group_without_variances_gets_null_scores_and_duplicate_weeks_raise(spark):
    constant_series = make_reported_series(spark, [("a", 1, 1, 5.0), ("a", 1, 2, 5.0)])
    assert (
        collect_sorted_rows(
            constant_series.scores(constant_series.variances()).select(*SCORE_COLUMNS)
        )
        == [(None,) * len(SCORE_COLUMNS)] * 2
    )
    with pytest.raises(PythonException, match="several rows for one period"):
        make_reported_series(
            spark, [("a", 1, 1, 5.0), ("a", 1, 1, 6.0)]
        ).variances().collect()
