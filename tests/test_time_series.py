"""Test segmentation, smoothing and dynamic time warping (DTW) against exhaustive search and dense linear algebra."""

from functools import cache

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from tests.support.tables import assert_tables_equal, collect_sorted_rows
from yieldframe.operators.segmentation import fit_segments
from yieldframe.operators.smoothing import smooth_levels
from yieldframe.operators.warping import (
    envelope_lower_bounds,
    nearest_earlier_curves,
    select_candidate_pairs,
    dtw_distances,
)


def enumerate_segmentations(start, end, min_rows):
    if start == end:
        yield (end,)
    for boundary in range(start + min_rows, end + 1):
        yield from (
            (start, *rest) for rest in enumerate_segmentations(boundary, end, min_rows)
        )


def find_best_segmentation(years, values, min_rows, penalty):
    @cache
    def sse(start, end):
        x = years[start:end] - years[start]
        y = values[start:end]
        return ((np.polyval(np.polyfit(x, y, 1), x) - y) ** 2).sum()

    n = len(years)
    break_penalty = penalty * np.log(n) * sse(0, n) / (n - 2)
    costs = {
        bounds: sum(map(sse, bounds, bounds[1:])) + break_penalty * (len(bounds) - 2)
        for bounds in enumerate_segmentations(0, n, min_rows)
    }
    tie_threshold = min(costs.values()) + 1e-7
    return min(
        (len(bounds), bounds) for bounds, cost in costs.items() if cost <= tie_threshold
    )[1]


@pytest.mark.parametrize("min_rows, penalty", [(5, 2.0), (3, 0.0)])
def test_segments_match_exhaustive_search_including_ties(spark, min_rows, penalty):
    rng, rows, expected = (
        np.random.default_rng(5),
        [(99, 2000, None), (99, None, 1.0)],
        [],
    )
    for place in range(90):
        years = np.sort(
            rng.choice(np.arange(1988, 2012), place % 22 + 1, replace=False)
        )
        # Where two noise-free segments intersect, the breakpoint year fits either one, so the segmentations tie.
        shapes = [
            np.abs(years - 2000.0),
            40 + 9.0 * ((years - 1988) % 8),
            years * 0 + 41.3,
        ]
        values = shapes[place % 3] + (place % 2) * rng.normal(0, 2, len(years))
        rows += [(place, int(year), float(value)) for year, value in zip(years, values)]
        bounds = (
            find_best_segmentation(years, values, min_rows, penalty)
            if len(years) >= min_rows
            else ()
        )
        expected += [
            (place, i + 1, years[a], years[b - 1], b - a)
            for i, (a, b) in enumerate(zip(bounds, bounds[1:]))
        ]
    df = spark.createDataFrame(rows[::-1], "place int, year int, y double")
    actual = fit_segments(df, ["place"], "y", min_rows, penalty)
    assert max(row[1] for row in expected) > 2
    assert (
        collect_sorted_rows(
            actual.select("place", "segment", "first_year", "last_year", "n_obs")
        )
        == expected
    )


def test_jump_is_relative_to_extrapolated_previous_segment(spark):
    rows = [
        (1, year, float(year if year < 10 else 100 - 2 * year))
        for year in [*range(8), *range(12, 20)]
    ]
    actual = fit_segments(
        spark.createDataFrame(rows, "place int, year int, y double"), ["place"], "y"
    )
    expected = {
        "slope": [1.0, -2.0],
        "sse": [0.0, 0.0],
        "start_value": [0.0, 76.0],
        "jump": [None, 64.0],
    }
    assert_tables_equal(actual.select(*expected), pd.DataFrame(expected))


def dense_posterior(observations: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    diff_matrix = np.diff(np.eye(len(observations)), axis=0)
    covariance = np.linalg.inv(
        diff_matrix.T @ diff_matrix / 4 + np.diag(~np.isnan(observations)) / 9
    )
    return covariance @ np.nan_to_num(observations) / 9, np.sqrt(
        np.diagonal(covariance)
    )


def test_smoothed_ratings_match_dense_gaussian_posterior(tables):
    expected = []
    weekly = tables.stated("county_condition_weekly")
    for season_key, rows in weekly.query("1 <= week <= 53").groupby(
        ["county_id", "year"]
    ):
        observations = rows.set_index("week")["ge"].reindex(
            range(rows.week.min(), rows.week.max() + 1)
        )
        smoothed = np.transpose(dense_posterior(observations.to_numpy()))
        for i, (week, ge) in enumerate(observations.items()):
            filtered = np.transpose(dense_posterior(observations.to_numpy()[: i + 1]))
            expected.append((*season_key, week, ge, *filtered[-1], *smoothed[i]))
    actual = tables.query("smoothed_condition_curves")
    assert actual["ge"].isna().any()
    assert_tables_equal(
        actual, pd.DataFrame(expected, columns=actual.columns), rtol=1e-10
    )


def test_rejects_duplicate_periods(spark):
    df = spark.createDataFrame(
        [(1, year, 1.0) for year in (1, 2, 3, 4, 4)], "place int, year int, y double"
    )
    for result in (
        fit_segments(df, ["place"], "y"),
        smooth_levels(df, ["place"], "year", "y", range(9), 1, 1),
    ):
        with pytest.raises(PythonException, match="several rows for one year"):
            result.collect()


def reference_dtw_distance(left, right, band):
    @cache
    def cost(i, j):
        if min(i, j) < 0 or abs(i - j) > band:
            return 0.0 if i == j else np.inf
        return (left[i] - right[j]) ** 2 + min(
            cost(i - 1, j), cost(i, j - 1), cost(i - 1, j - 1)
        )

    return cost(len(left) - 1, len(right) - 1) ** 0.5


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.floats(0, 50), st.floats(0, 50)), min_size=1, max_size=12),
    st.integers(0, 4),
)
def test_dtw_distance_matches_recursive_reference_and_is_within_bounds(pairs, band):
    left, right = np.array(pairs).T[:, None]
    distance = dtw_distances(left, right, band).item()
    assert distance == pytest.approx(reference_dtw_distance(left[0], right[0], band))
    assert (
        envelope_lower_bounds(left, right, band).item() - 1e-9
        <= distance
        <= envelope_lower_bounds(left, right, 0).item() + 1e-9
    )


def test_candidate_selection_prunes_most_pairs():
    rng = np.random.default_rng(0)
    curves = rng.normal(30, 8, (300, 1)) + rng.normal(0, 2, (300, 12)).cumsum(axis=1)
    assert (
        len(select_candidate_pairs(curves, curves, ~np.eye(300, dtype=bool), 3, 2)[0])
        < 0.1 * 300**2
    )


@pytest.mark.parametrize("block_size", [512, 7])
def test_pruned_block_search_matches_exhaustive_search(spark, block_size):
    rng = np.random.default_rng(1)
    shapes = rng.integers(0, 4, (25, 6)).astype(float).tolist()
    rows = [
        ((None, 1, 1)[unit % 3], unit, 2000 + offset, shapes[rng.integers(25)])
        for unit, offset in np.ndindex(30, 5)
    ]
    expected = []
    for group, unit, year, curve in rows:
        candidates = sorted(
            (reference_dtw_distance(curve, c, 2), y, u)
            for g, u, y, c in rows
            if g == group and y < year
        )
        expected += [
            (unit, year, i + 1, u, y, distance)
            for i, (distance, y, u) in enumerate(candidates[:3])
        ]
    curves = spark.createDataFrame(
        rows, "area int, unit long, year int, curve array<double>"
    )
    actual = nearest_earlier_curves(curves, ["area"], "unit", block_size=block_size)
    assert_tables_equal(actual, pd.DataFrame(expected, columns=actual.columns))
