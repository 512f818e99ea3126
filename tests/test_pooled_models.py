"""Test pooled multi-farm models against brute-force references or the conditions their solutions must satisfy."""

import math

import numpy as np
import pandas as pd
import pytest

from tests.support import brute_force as brute
from tests.support.tables import assert_tables_equal, to_pandas
from yieldframe.functions.expressions import with_columns
from yieldframe.plans import pooled


@pytest.fixture(scope="module")
def seasons(tables):
    return brute.with_model_terms(tables.stated("panel_first_rows"))


def test_fixed_effects_match_within_estimator(tables, seasons):
    slope_terms = brute.BASELINE_TERMS[1:]
    expected = []
    for state, rows in brute.training(seasons).groupby("state"):
        values = rows[[*slope_terms, "yield_bu_acre"]]
        shifted = values - values.groupby(rows.farm_id).transform("first")
        fit = brute.OlsFit(
            shifted - shifted.groupby(rows.farm_id).transform("mean"), slope_terms
        )
        counts = {"n_farms": rows.farm_id.nunique(), "n_obs": len(rows)}
        expected.append(
            {
                "state": state,
                **counts,
                **fit.coefficients,
                "r2_within": fit.metrics()["r2"],
            }
        )
    assert_tables_equal(tables.query("state_fixed_effects_fit"), expected)


def test_robust_fit_matches_huber_irls(tables, seasons):
    expected = []
    for state, rows in brute.training(seasons).groupby("state"):
        fit = brute.OlsFit(rows, brute.BASE_TERMS)
        if fit.n < 30 or fit.rank < len(brute.BASE_TERMS):
            continue
        beta = fit.beta
        for _ in range(200):
            sqrt_weights = np.sqrt(5 / np.maximum(np.abs(fit.y - fit.x @ beta), 5))
            beta = brute.solve_least_squares(
                fit.x * sqrt_weights[:, None], fit.y * sqrt_weights
            )
        abs_residuals = np.abs(fit.y - fit.x @ beta)
        loss = np.where(
            abs_residuals <= 5, abs_residuals**2 / 2, 5 * abs_residuals - 12.5
        ).mean()
        expected.append(
            {
                "state": state,
                "n_obs": fit.n,
                **dict(zip(brute.BASE_TERMS, beta)),
                "mean_loss": loss,
            }
        )
    assert_tables_equal(tables.query("robust_state_fit"), expected, atol=1e-6)


def test_bootstrap_matches_resampling_by_year(tables, seasons):
    rows = brute.training(seasons)
    fit = brute.OlsFit(rows, brute.BASE_TERMS)
    result = (
        tables.query("bootstrap_weather_effects")
        .set_index("term")
        .loc[brute.BASE_TERMS]
    )
    year_fits = [
        brute.OlsFit(group, brute.BASE_TERMS) for _, group in rows.groupby("year")
    ]
    xtx = np.array([f.x.T @ f.x for f in year_fits])
    xty = np.array([f.x.T @ f.y for f in year_fits])
    draws = np.random.default_rng(1).integers(
        len(year_fits), size=(5000, len(year_fits))
    )
    std_errors = np.std(
        [
            brute.solve_least_squares(xtx[draw].sum(axis=0), xty[draw].sum(axis=0))
            for draw in draws
        ],
        axis=0,
    )
    assert set(result.n_years) == {len(year_fits)}
    np.testing.assert_allclose(result.coefficient, fit.beta, rtol=1e-9)
    np.testing.assert_allclose(result.std_error, std_errors, rtol=0.1)


def test_farm_and_year_effects_match_dummy_variable_regression(tables, seasons):
    observed = seasons.dropna(subset="yield_bu_acre")[
        ["farm_id", "year", "yield_bu_acre"]
    ]
    dummies = pd.get_dummies(observed.year, dtype=float)
    demeaned = [
        values - values.groupby(observed.farm_id).transform("mean")
        for values in (dummies, observed.yield_bu_acre)
    ]
    # The minimum-norm solution has zero mean within each connected component of years.
    year_effect = dummies.to_numpy() @ np.linalg.lstsq(*demeaned, rcond=1e-10)[0]
    farm_effect = (
        (observed.yield_bu_acre - year_effect)
        .groupby(observed.farm_id)
        .transform("mean")
    )
    expected = observed.assign(
        farm_effect=farm_effect,
        year_effect=year_effect,
        fitted=farm_effect + year_effect,
    )
    assert_tables_equal(tables.query("farm_year_effects"), expected)


def test_pooled_model_outperforms_per_farm_trend_on_holdout_years(tables, seasons):
    expected = []
    for _, rows, fit in brute.fit_by_group(seasons, "farm_id", min_obs=15):
        holdout = rows[rows.year > 2019].dropna(subset=brute.BASE_TERMS)
        trend = np.polynomial.Polynomial.fit(fit.rows.year, fit.y, 1)
        expected.append(
            holdout[["farm_id", "year"]].assign(
                actual=holdout.yield_bu_acre, trend_forecast=trend(holdout.year)
            )
        )
    result = tables.query("pooled_yield_learner")
    assert_tables_equal(result.drop(columns="predicted"), pd.concat(expected))
    assert result.predicted.notna().all()
    model_rmse, trend_rmse = (
        math.sqrt(((result[name] - result.actual) ** 2).mean())
        for name in ("predicted", "trend_forecast")
    )
    assert model_rmse <= 0.95 * trend_rmse


def test_pooled_model_ignores_holdout_yields_and_predicts_the_same_after_reload(
    awkward, tmp_path
):
    inputs_df = pooled.prepare_farm_inputs(awkward.catalog.rated_farms)
    zeroed_holdout_df = with_columns(
        inputs_df, yield_bu_acre="if(year > 2019, 0D, yield_bu_acre)"
    )
    trained_model = pooled.PooledModel.train(inputs_df, "farm_id", pooled.FARM_MODEL)
    pooled.PooledModel.train(zeroed_holdout_df, "farm_id", pooled.FARM_MODEL).save(
        str(tmp_path)
    )
    loaded_model = pooled.PooledModel.load(
        awkward.spark, "farm_id", pooled.FARM_MODEL, str(tmp_path)
    )
    assert_tables_equal(
        pooled.forecast_holdout_seasons(loaded_model, inputs_df),
        to_pandas(pooled.forecast_holdout_seasons(trained_model, inputs_df)),
    )
