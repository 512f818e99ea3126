"""Test the national and state models against brute-force reference implementations."""

import math

import pandas as pd
import pytest

from tests.support import brute_force as brute
from tests.support.tables import assert_tables_equal

NATIONAL = {
    "national_A": (brute.BASE_TERMS, 2013),
    "national_B": (brute.BASELINE_TERMS, 2019),
    "national_Bp": (brute.AUGMENTED_TERMS, 2019),
}


@pytest.fixture(scope="module")
def nation(tables):
    return brute.with_model_terms(tables.stated("model_frame").query("state == 'US'"))


@pytest.fixture(scope="module")
def national_fits(nation):
    return {
        name: brute.OlsFit(brute.training(nation, terms, last_year), terms)
        for name, (terms, last_year) in NATIONAL.items()
    }


@pytest.fixture(scope="module")
def state_fits(tables):
    frame = tables.stated("model_frame").query("state != 'US'")
    return [
        (state, model, fit, backtest)
        for model, terms in (
            ("baseline", brute.BASELINE_TERMS),
            ("augmented", brute.AUGMENTED_TERMS),
        )
        for state, rows, fit in brute.fit_by_group(frame, "state", terms)
        if (backtest := fit.backtest(rows))
    ]


def test_national_forecasts(tables, nation, national_fits):
    expected = [
        {
            "model": name,
            "first_year": fit.rows.year.min(),
            **fit.metrics(),
            "forecast_2020": (
                math.nan if name == "national_Bp" else fit.forecast_2020(nation)
            ),
        }
        for name, fit in national_fits.items()
    ]
    assert_tables_equal(tables.query("national_model_forecasts"), expected)


def test_national_summary(tables, national_fits):
    distributions = brute.Distributions(tables.spark)
    expected = [
        {"model": name, **row}
        for name, fit in national_fits.items()
        for row in fit.regular().inference(distributions)
    ]
    assert_tables_equal(tables.query("national_model_summary"), expected)


def test_national_diagnostics(tables, national_fits):
    distributions = brute.Distributions(tables.spark)
    expected = [
        {
            "model": name,
            **fit.regular().diagnostics(distributions),
            **fit.regular().residual_tests(),
        }
        for name, fit in national_fits.items()
    ]
    assert_tables_equal(tables.query("national_model_diagnostics"), expected)


def test_national_scenario(tables, national_fits):
    expected = [
        row | {"error": row["forecast"] - 49.8}
        for row in national_fits["national_B"].scenario()
    ]
    assert_tables_equal(tables.query("national_scenario_forecast"), expected)


def test_state_fits(tables, state_fits):
    expected = [
        {
            "state": state,
            "model": model,
            "gex_ja_min": math.nan,
            **fit.metrics(),
            **backtest,
            **fit.coefficients,
        }
        for state, model, fit, backtest in state_fits
    ]
    assert_tables_equal(tables.query("state_model_fits"), expected)


def test_rolling_backtests(tables):
    frame = tables.stated("model_frame").query("state != 'US'")
    expected = [
        {"model": model, **row}
        for model, terms in (
            ("baseline", brute.BASELINE_TERMS),
            ("augmented", brute.AUGMENTED_TERMS),
        )
        for row in brute.rolling_backtest(frame, "state", terms)
    ]
    assert_tables_equal(tables.query("state_rolling_backtest"), expected)


def test_yield_model_report(tables, national_fits, state_fits):
    expected = [
        {"source": name, "metric": metric, "value": value}
        for name, fit in national_fits.items()
        for metric, value in fit.metrics().items()
    ]
    for state, model, fit, backtest in state_fits:
        suffix, metrics = (
            ("aug", fit.metrics())
            if model == "augmented"
            else (model, fit.metrics("n_obs", "r2"))
        )
        expected.append(
            {"source": f"state_results_{suffix}", "state": state, **metrics, **backtest}
        )
        expected.append(
            {"source": f"state_coefs_{suffix}", "state": state, **fit.coefficients}
        )
    assert_tables_equal(tables.query("yield_model_report"), expected)


def test_forecast_study_end_to_end(tables, state_fits):
    expected = {}
    for state, model, fit, backtest in state_fits:
        metrics = {
            "r2": fit.metrics()["r2"],
            "forecast": backtest["y2020_forecast"],
            "error": backtest["y2020_error"],
        }
        row = expected.setdefault(
            state, {"state": state, "actual": backtest["y2020_actual"]}
        )
        row |= {f"{model}_{name}": value for name, value in metrics.items()}
    assert_tables_equal(tables.query("forecast_study_run"), list(expected.values()))


def test_published_yield_model(tables):
    panel = tables.stated("build_feature_panel").query("state != 'US'")
    panel = panel.assign(
        production_bu=panel.yield_bu_acre * panel.acres_harvested, planted_ha=1.0
    )
    published = tables.stated("national_yield").set_index("year").yield_bu_acre
    expected = []
    for weight_col in ("harvest_ha", "production_bu", "planted_ha"):
        weather_cols = ["jun_shortfall", "temp_ja", "prec_ja"]
        total_weight = panel.groupby("year")[weight_col].sum()
        weighted_sums = (
            panel[weather_cols]
            .mul(panel[weight_col], axis=0)
            .groupby(panel.year)
            .agg(lambda group: group.sum(skipna=False))
        )
        annual = (
            weighted_sums.div(total_weight, axis=0)
            .assign(
                weight_column=weight_col, weight_total=total_weight, actual=published
            )
            .reset_index()
        )
        features = {
            "trend": annual.year - 1987,
            "dummy_2003": annual.year == 2003,
            "prec_ja_sq": annual.prec_ja**2,
        }
        rows = brute.with_model_terms(
            annual.assign(yield_bu_acre=annual.actual, **features)
        )
        fit = brute.OlsFit(brute.training(rows), brute.BASELINE_TERMS)
        expected.append(
            annual.assign(
                n_obs=fit.n,
                predicted=fit.predict(rows),
                error=fit.predict(rows) - annual.actual,
            )
        )
    assert_tables_equal(tables.query("published_yield_model"), pd.concat(expected))


def test_study_on_final_estimates(tables):
    expected = []
    for state, rows in brute.with_model_terms(
        tables.stated("final_model_frame")
    ).groupby("state"):
        for model, terms in (
            ("baseline", brute.BASELINE_TERMS),
            ("augmented", brute.AUGMENTED_TERMS),
        ):
            training = brute.training(rows, terms, 2014)
            holdout = rows[rows.year == 2015].dropna(subset=terms)
            if len(holdout) and len(training) >= (
                5 if (state, model) == ("US", "augmented") else 1
            ):
                fit = brute.OlsFit(training, terms)
                actual = holdout.yield_bu_acre.item()
                forecast = fit.predict(holdout).item()
                backtest = {
                    "actual": actual,
                    "forecast": forecast,
                    "error": forecast - actual,
                }
                expected.append(
                    {
                        "state": state,
                        "model": model,
                        **fit.metrics("n_obs", "r2", "rmse"),
                        **backtest,
                    }
                )
    assert expected
    assert_tables_equal(tables.query("raw_file_study_run"), expected)
