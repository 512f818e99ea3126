"""Tests for broken-trend regression against a reference implementation and on synthetic series with known breaks."""

from functools import cache

import numpy as np
import pandas as pd
import pytest

from tests.support.tables import assert_tables_equal
from tests.test_time_series import enumerate_segmentations
from yieldframe import Model, Years
from yieldframe.operators.broken_trends import fit_broken_trends
from yieldframe.operators.segmentation import fit_segments
from yieldframe.plans.trends import forecast_with_trend_breaks

HEAT_MODEL = Model(
    "heat", "y", {"heat": "heat", "trend": "year - 1987"}, Years(1988, 2019)
)
SEASONS_SCHEMA = "place int, year int, heat double, y double"
WEATHER_TERMS = ["jun_shortfall", "temp_ja", "prec_ja", "prec_ja_sq"]


def fit_with_breakpoints(trend, covariates, y, bounds):
    segment_masks = [
        (np.arange(len(y)) >= start) & (np.arange(len(y)) < end)
        for start, end in zip(bounds, bounds[1:])
    ]
    design = np.column_stack(
        [
            *(column for mask in segment_masks for column in (mask, mask * trend)),
            covariates,
        ]
    )
    coefficients, _, rank, _ = np.linalg.lstsq(design, y, rcond=1e-12)
    return (
        coefficients[2 * len(segment_masks) - 2 :],
        ((design @ coefficients - y) ** 2).sum(),
        rank,
    )


def find_optimal_breakpoints(trend, values, penalty):
    @cache
    def segment_sse(start, end):
        x, y = trend[start:end], values[start:end]
        return ((np.polyval(np.polyfit(x, y, 1), x) - y) ** 2).sum()

    return min(
        enumerate_segmentations(0, len(values), 8),
        key=lambda bounds: sum(map(segment_sse, bounds, bounds[1:]))
        + penalty * len(bounds),
    )


def reference_coordinate_descent(trend, covariates, y):
    bounds = (0, len(y))
    linear_coef, cost, rank = fit_with_breakpoints(trend, covariates, y, bounds)
    coef = linear_coef
    penalty = 3 * np.log(len(y)) * cost / (len(y) - rank)
    while True:
        candidate_bounds = find_optimal_breakpoints(
            trend, y - covariates @ coef[2:], penalty
        )
        candidate_coef, sse, _ = fit_with_breakpoints(
            trend, covariates, y, candidate_bounds
        )
        if sse + penalty * (len(candidate_bounds) - 2) >= cost - 1e-7:
            return bounds, coef, linear_coef
        bounds = candidate_bounds
        coef = candidate_coef
        cost = sse + penalty * (len(candidate_bounds) - 2)


def test_query_matches_reference_coordinate_descent(tables):
    expected = []
    for county, rows in (
        tables.stated("county_feature_panel")
        .dropna(subset=WEATHER_TERMS)
        .groupby("county_id")
    ):
        train_rows = (
            rows.query("year <= 2019")
            .dropna(subset="yield_bu_acre")
            .sort_values("year")
        )
        if len(train_rows) < 8:
            continue
        bounds, *coefs = reference_coordinate_descent(
            *(
                train_rows[name].to_numpy()
                for name in ("trend", WEATHER_TERMS, "yield_bu_acre")
            )
        )
        last_break_year = train_rows.year.iloc[bounds[-2]] if len(bounds) > 2 else None
        for _, row in rows.query("year > 2019").iterrows():
            forecast, linear_forecast = (
                coef @ [1, row.trend, *row[WEATHER_TERMS]] for coef in coefs
            )
            result = (
                row.yield_bu_acre,
                forecast,
                forecast - row.yield_bu_acre,
                linear_forecast,
                linear_forecast - row.yield_bu_acre,
            )
            expected.append(
                (
                    county,
                    row.year,
                    len(train_rows),
                    len(bounds) - 2,
                    last_break_year,
                    coefs[0][1],
                    *result,
                )
            )
    actual = tables.query("county_broken_trend_forecasts")
    assert len(actual)
    assert_tables_equal(
        actual, pd.DataFrame(expected, columns=actual.columns), atol=1e-6
    )


def test_detects_level_shift_but_ignores_shift_explained_by_covariate(spark):
    rows = [(3, year, 1.0, 40.0) for year in range(1988, 1995)] + [
        (1, None, 0.0, 1.0),
        (4, 2000, None, None),
    ]
    for year in range(1988, 2020):
        heat = 6.0 * (year >= 2008) + year % 3
        rows += [
            (place, year, heat, year / 2 - 2 * heat + 5 * (place == 2 and year >= 2000))
            for place in (1, 2)
        ]
    seasons_df = spark.createDataFrame(rows[::-1], SEASONS_SCHEMA)
    assert fit_segments(seasons_df.where("place = 1"), ["place"], "y").count() > 1
    without_break, with_break = (
        fit_broken_trends(seasons_df, ["place"], HEAT_MODEL).sort("place").collect()
    )
    assert (without_break.break_years, with_break.break_years) == ([], [2000])
    assert tuple(with_break.coef) == pytest.approx((1987 / 2 + 5, -2, 0.5))
    assert with_break.sse == 0 < with_break.straight_sse


def test_true_breaks_improve_holdout_forecasts_and_false_positives_are_rare(spark):
    rng = np.random.default_rng(3)
    years = np.arange(1988, 2024)
    rows = []
    for place in range(200):
        heat = rng.normal(0, 2, len(years))
        y = (
            0.5 * years
            - 1.5 * heat
            + rng.normal(0, 1, len(years))
            + 10 * (place % 2) * (years >= 2004)
        )
        rows += zip([place] * len(years), years.tolist(), heat.tolist(), y.tolist())
    forecasts = forecast_with_trend_breaks(
        spark.createDataFrame(rows, SEASONS_SCHEMA), ["place"], HEAT_MODEL
    ).toPandas()
    without_break, with_break = (
        forecasts[forecasts.place % 2 == parity] for parity in (0, 1)
    )
    assert (without_break.n_breaks == 0).mean() > 0.9
    assert (with_break.trend_since == 2004).mean() > 0.9
    assert (with_break.error**2).mean() < 0.3 * (with_break.straight_error**2).mean()


def test_rejects_model_without_trend_term(spark):
    with pytest.raises(ValueError, match="no term age"):
        fit_broken_trends(
            spark.createDataFrame([], SEASONS_SCHEMA),
            ["place"],
            HEAT_MODEL,
            trend="age",
        )
