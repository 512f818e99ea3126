"""Tests for per-farm models and their downstream queries, compared with brute-force references."""

import math
from itertools import product

import numpy as np
import pandas as pd
import pytest

from tests.support import brute_force as brute
from tests.support.tables import assert_tables_equal


@pytest.fixture(scope="module")
def seasons(tables):
    return tables.stated("panel_first_rows")


@pytest.fixture(scope="module")
def rated(tables, seasons):
    return seasons.merge(
        tables.stated("county_condition_annual"), on=["county_id", "year"], how="left"
    )


@pytest.fixture(scope="module")
def fits(seasons):
    return list(brute.fit_by_group(seasons, "farm_id"))


@pytest.fixture(scope="module")
def long_fits(fits):
    return [(farm, rows, fit) for farm, rows, fit in fits if fit.n >= 15]


@pytest.fixture(scope="module")
def regular_fits(fits):
    return [
        (farm, rows, regular_fit)
        for farm, rows, fit in fits
        if (regular_fit := fit.regular())
    ]


@pytest.fixture(scope="module")
def distributions(spark):
    return brute.Distributions(spark)


def test_coefficients(tables, fits):
    expected = [
        {"farm_id": farm, "model_rank": fit.rank, **fit.coefficients, **fit.metrics()}
        for farm, _, fit in fits
    ]
    assert_tables_equal(tables.query("farm_coefficients"), expected)


def test_backtest(tables, fits):
    expected = [
        {"farm_id": farm, **fit.metrics("n_obs", "r2"), **backtest}
        for farm, rows, fit in fits
        if (backtest := fit.backtest(rows))
    ]
    result = tables.query("farm_backtest")
    assert_tables_equal(result, expected)
    eligible = tables.stated("farm_model_eligibility").query(
        "status in ('ok', 'short_training')"
    )
    assert set(result.farm_id) == set(eligible.farm_id)


def test_backtest_with_ratings(tables, rated):
    expected = [
        {"farm_id": farm, **fit.metrics(), **backtest, **fit.coefficients}
        for farm, rows, fit in brute.fit_by_group(
            rated, "farm_id", brute.AUGMENTED_TERMS
        )
        if (backtest := fit.backtest(rows))
    ]
    assert_tables_equal(tables.query("farm_backtest_augmented"), expected)


def test_batch_scoring(tables, fits):
    expected = pd.concat(
        rows[["farm_id", "year"]].assign(
            predicted=fit.predict(rows),
            actual=rows.yield_bu_acre,
            in_training=rows.year.isin(fit.rows.year),
        )
        for _, rows, fit in fits
    )
    assert_tables_equal(tables.query("farm_batch_scoring"), expected)


def test_upload_scoring(tables, fits):
    models = {farm: fit for farm, _, fit in fits}
    expected = []
    for row in brute.with_model_terms(tables.stated("panel_upload_rows")).to_dict(
        "records"
    ):
        fit = models.get(row["farm_id"])
        predicted = fit.at(row) if fit else math.nan
        status = (
            "no_model"
            if fit is None
            else "incomplete" if math.isnan(predicted) else "scored"
        )
        keys = {name: row[name] for name in ("upload_id", "row_no", "farm_id", "year")}
        expected.append(
            {
                **keys,
                "status": status,
                "predicted": predicted,
                "actual": row["yield_bu_acre"],
            }
        )
    assert_tables_equal(tables.query("stream_upload_scoring"), expected)


def test_term_inference(tables, regular_fits, distributions):
    expected = [
        {"farm_id": farm, **row}
        for farm, _, fit in regular_fits
        for row in fit.inference(distributions)
    ]
    assert_tables_equal(tables.query("farm_term_inference"), expected)


def test_fit_diagnostics(tables, regular_fits, distributions):
    expected = [
        {"farm_id": farm, **fit.diagnostics(distributions)}
        for farm, _, fit in regular_fits
    ]
    assert_tables_equal(tables.query("farm_fit_diagnostics"), expected, atol=1e-13)


def test_residual_tests(tables, regular_fits):
    expected = [
        {"farm_id": farm, **fit.residual_tests()} for farm, _, fit in regular_fits
    ]
    assert_tables_equal(tables.query("farm_residual_tests"), expected)


def test_prediction_intervals(tables, regular_fits, distributions):
    expected = []
    for farm, rows, fit in regular_fits:
        for row in (
            rows[rows.year > 2019]
            .dropna(subset=brute.BASELINE_TERMS)
            .to_dict("records")
        ):
            weights = np.array([row[term] for term in fit.terms]) @ np.linalg.pinv(
                fit.x
            )
            std_error = math.sqrt(fit.sse / fit.df * (1 + weights @ weights))
            predicted = fit.at(row)
            actual = row["yield_bu_acre"]
            margin = std_error * distributions.t_quantile(fit.df)
            expected.append(
                {
                    "farm_id": farm,
                    "year": row["year"],
                    "predicted": predicted,
                    "actual": actual,
                    "std_error": std_error,
                    "lower": predicted - margin,
                    "upper": predicted + margin,
                    "covered": (
                        None
                        if math.isnan(actual)
                        else abs(actual - predicted) <= margin
                    ),
                }
            )
    assert_tables_equal(tables.query("farm_prediction_intervals"), expected)


def test_scenario_table(tables, fits):
    expected = [
        {"farm_id": farm, **row} for farm, _, fit in fits for row in fit.scenario()
    ]
    assert_tables_equal(tables.query("farm_scenario_table"), expected)


def test_rolling_backtest(tables, seasons):
    assert_tables_equal(
        tables.query("farm_rolling_backtest"),
        list(brute.rolling_backtest(seasons, "farm_id")),
    )


def test_leave_one_year_out(tables, long_fits):
    expected = []
    for _, _, fit in long_fits:
        predicted = [
            fit.x[i]
            @ brute.solve_least_squares(
                np.delete(fit.x, i, axis=0), np.delete(fit.y, i)
            )
            for i in range(fit.n)
        ]
        errors = predicted - fit.y
        cv_results = {
            "predicted": predicted,
            "actual": fit.y,
            "error": errors,
            "cv_rmse": math.sqrt((errors**2).mean()),
        }
        expected.append(fit.rows[["farm_id", "year"]].assign(**cv_results))
    assert_tables_equal(tables.query("farm_leave_one_year_out"), pd.concat(expected))


def test_term_set_comparison(tables, rated):
    term_sets = {
        "base": brute.BASE_TERMS,
        "base_dummy": brute.BASELINE_TERMS,
        "base_gex": [*brute.BASE_TERMS, "gex_ja_min"],
        "base_dummy_gex": brute.AUGMENTED_TERMS,
    }
    expected = []
    for farm, rows, full_fit in brute.fit_by_group(
        rated, "farm_id", brute.AUGMENTED_TERMS, min_obs=15
    ):
        fits = {
            name: brute.OlsFit(full_fit.rows, terms)
            for name, terms in term_sets.items()
        }
        rmses = {name: fit.metrics()["rmse"] for name, fit in fits.items()}
        best_term_set = next(
            name for name, rmse in rmses.items() if rmse <= min(rmses.values()) + 1e-9
        )
        for name, fit in fits.items():
            comparison = {
                "y2020_forecast": fit.forecast_2020(rows),
                "is_best": name == best_term_set,
            }
            expected.append(
                {"farm_id": farm, "term_set": name, **fit.metrics(), **comparison}
            )
    assert_tables_equal(tables.query("term_set_comparison"), expected)


def test_weather_what_if(tables, long_fits):
    expected = []
    for farm, _, fit in long_fits:
        baseline = fit.assumed()
        for temp_shift, rain_pct in product((-2, 0, 2, 4), (50, 75, 100, 125)):
            rain = baseline["prec_ja"] * rain_pct / 100
            forecast = fit.at(
                baseline
                | {
                    "temp_ja": baseline["temp_ja"] + temp_shift,
                    "prec_ja": rain,
                    "prec_ja_pow2": rain**2,
                }
            )
            scenario_result = {
                "forecast": forecast,
                "yield_change": forecast - fit.at(baseline),
            }
            expected.append(
                {
                    "farm_id": farm,
                    "temp_shift": temp_shift,
                    "rain_pct": rain_pct,
                    **scenario_result,
                }
            )
    assert_tables_equal(tables.query("farm_weather_what_if"), expected)


def test_weather_risk(tables, long_fits):
    expected = []
    for farm, _, fit in long_fits:
        predictions = fit.predict(fit.rows.assign(trend=33.0, dummy_2003=0.0))
        percentiles = {
            f"p{percent}_yield": np.percentile(predictions, percent)
            for percent in (10, 50, 90)
        }
        expected.append(
            {
                "farm_id": farm,
                "n_years": fit.n,
                "mean_yield": predictions.mean(),
                "worst_yield": predictions.min(),
                **percentiles,
            }
        )
    assert_tables_equal(tables.query("farm_weather_risk"), expected)


def test_bottom_up_forecast(tables, long_fits):
    farms = pd.concat(
        rows.loc[rows.year == 2020, ["county_id", "acres_harvested"]].assign(**backtest)
        for _, rows, fit in long_fits
        if (backtest := fit.backtest(rows))
    )
    farms = (
        farms.dropna()
        .query("acres_harvested > 0")
        .merge(tables.duck.sql("FROM counties").df(), on="county_id")
    )
    groups = [
        *(
            ("county", state, county, rows)
            for (state, county), rows in farms.groupby(["state", "county_id"])
        ),
        *(("state", state, None, rows) for state, rows in farms.groupby("state")),
        ("nation", "US", None, farms),
    ]
    mean_columns = {
        "forecast_yield": "y2020_forecast",
        "actual_yield": "y2020_actual",
        "error": "y2020_error",
    }
    expected = [
        {
            "level": level,
            "state": state,
            "county_id": county,
            "n_farms": len(rows),
            "acres_harvested": rows.acres_harvested.sum(),
            "forecast_bu": (rows.y2020_forecast * rows.acres_harvested).sum(),
            **{
                name: np.average(rows[column], weights=rows.acres_harvested)
                for name, column in mean_columns.items()
            },
        }
        for level, state, county, rows in groups
    ]
    assert_tables_equal(tables.query("bottom_up_forecast"), expected)


def test_sorted_export_is_lossless(tables, seasons):
    sorted_df = seasons.drop(columns=["row_id", "county_id"]).sort_values(
        ["state", "farm_id", "year"]
    )
    assert_tables_equal(
        tables.query("panel_sorted_export"),
        sorted_df.assign(position=range(1, len(sorted_df) + 1)),
        rtol=0,
        atol=0,
    )


def test_model_refresh(tables):
    old_fits, new_fits = (
        {
            farm: fit
            for farm, _, fit in brute.fit_by_group(tables.stated(name), "farm_id")
        }
        for name in ("panel_first_rows", "panel_upsert")
    )
    expected = []
    for farm in old_fits | new_fits:
        row = {"farm_id": farm, "status": "dropped"}
        if farm in old_fits:
            row |= {
                f"old_{name}": value
                for name, value in old_fits[farm].metrics("n_obs", "rmse").items()
            }
        if farm in new_fits:
            row |= {
                "status": "added",
                **new_fits[farm].metrics("n_obs", "rmse"),
                **new_fits[farm].coefficients,
            }
        if farm in old_fits and farm in new_fits:
            before, after = (
                fits[farm].rows[["year", "yield_bu_acre", *brute.BASELINE_TERMS]]
                for fits in (old_fits, new_fits)
            )
            row["status"] = (
                "unchanged"
                if before.values.tolist() == after.values.tolist()
                else "refitted"
            )
        expected.append(row)
    assert_tables_equal(tables.query("farm_model_refresh"), expected)
