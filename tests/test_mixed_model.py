"""Test the mixed model against a dense-covariance EM reference and against independent per-farm fits."""

from dataclasses import replace
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from tests.support import brute_force as brute
from tests.support.tables import assert_tables_equal, to_pandas
from yieldframe import Model, Years
from yieldframe.functions.expressions import with_columns
from yieldframe.operators.mixed import MixedModel, effect_tests
from yieldframe.operators.validation import backtest
from yieldframe.plans import hierarchy
from yieldframe.plans.models import BASE

EFFECTS = ["level", "trend", "temp", "prec"]
LINEAR_MODEL = Model("line", "y", {"x": "x"}, Years(2000, 2000))


class DenseMixedModel:
    """Reference model at given variances (residual variance last), using a dense covariance matrix per unit."""

    def __init__(self, units, variances):
        self.units = units
        self.variances = np.asarray(variances)
        covariances = [
            z * self.variances[:-1] @ z.T + self.variances[-1] * np.eye(len(y))
            for _, z, y in units
        ]
        self.inverses = list(map(np.linalg.inv, covariances))
        self.gram = sum(
            x.T @ inverse @ x for (x, _, _), inverse in zip(units, self.inverses)
        )
        moments = sum(
            x.T @ inverse @ y for (x, _, y), inverse in zip(units, self.inverses)
        )
        self.beta = np.linalg.solve(self.gram, moments)
        self.pulls = [
            inverse @ (y - x @ self.beta)
            for (x, _, y), inverse in zip(units, self.inverses)
        ]
        self.effects = np.array(
            [
                self.variances[:-1] * (z.T @ weighted_resid)
                for (_, z, _), weighted_resid in zip(units, self.pulls)
            ]
        )
        deviances = (
            np.linalg.slogdet(2 * np.pi * v)[1] + weighted_resid @ v @ weighted_resid
            for v, weighted_resid in zip(covariances, self.pulls)
        )
        self.log_likelihood = -sum(deviances) / 2

    def forecast(self, unit_index, x, z):
        """Return a new row's best linear unbiased prediction and standard error; ``unit_index`` is None for an unseen unit."""
        predicted = x @ self.beta
        variance = z * self.variances[:-1] @ z + self.variances[-1]
        if unit_index is not None:
            train_x, train_z, _ = self.units[unit_index]
            covariance = train_z * self.variances[:-1] @ z
            weights = self.inverses[unit_index] @ covariance
            predicted += covariance @ self.pulls[unit_index]
            variance = variance - weights @ covariance
            x = x - weights @ train_x
        return predicted, np.sqrt(variance + x @ np.linalg.solve(self.gram, x))

    def em_step(self):
        scores = sum(
            np.append(
                (z.T @ weighted_resid) ** 2 - np.diagonal(z.T @ inverse @ z),
                weighted_resid @ weighted_resid - np.trace(inverse),
            )
            for (_, z, _), inverse, weighted_resid in zip(
                self.units, self.inverses, self.pulls
            )
        )
        counts = [len(self.units)] * (len(scores) - 1) + [
            sum(len(y) for *_, y in self.units)
        ]
        return DenseMixedModel(
            self.units, self.variances + self.variances**2 * scores / counts
        )


def lines(slope_spread, n_units=40):
    rng = np.random.default_rng(3)
    units = np.repeat(np.arange(n_units), rng.integers(1, 12, n_units))
    x = rng.normal(70, 2, len(units))
    intercepts = rng.normal(0, 3, n_units)
    slopes = rng.normal(0, 1, n_units)
    y = (
        10
        + 2 * x
        + intercepts[units]
        + slope_spread * slopes[units] * (x - 70)
        + rng.normal(0, 1, len(units))
    )
    return pd.DataFrame({"unit": units, "year": 2000, "x": x, "y": y})


def test_fit_matches_converged_dense_em(spark):
    rows = lines(slope_spread=1)
    mixed = MixedModel.fit(
        spark.createDataFrame(rows), "unit", LINEAR_MODEL, {"pace": "x"}
    )
    designs = [
        (np.vander(group.x, 2, True), group.y.to_numpy())
        for _, group in rows.groupby("unit")
    ]
    dense = DenseMixedModel(
        [(x, x - [0, rows.x.mean()], y) for x, y in designs], [1.0, 1.0, 1.0]
    )
    for _ in range(200):
        dense = dense.em_step()
    shared = mixed.shared.first()
    np.testing.assert_allclose(
        [*shared.variance, *shared.coef], [*dense.variances, *dense.beta], rtol=1e-5
    )
    np.testing.assert_allclose(
        shared.std_error, np.sqrt(np.diagonal(np.linalg.inv(dense.gram))), rtol=1e-5
    )
    np.testing.assert_allclose(
        mixed.units.sort("unit").select("effect.*").collect(), dense.effects, atol=1e-5
    )
    assert (
        shared.log_likelihood == pytest.approx(dense.log_likelihood)
        and shared.n_passes < 15
    )


def test_variances_locally_maximise_likelihood_and_effects_are_conditional_means(
    tables,
):
    seasons = brute.with_model_terms(tables.stated("panel_first_rows"))
    actual = tables.query("farm_mixed_model")
    rows = brute.training(seasons)
    random_terms = ["intercept", "trend", "temp_ja", "prec_ja"]
    centres = rows[random_terms].mean() * [0, 1, 1, 1]
    farms = rows.groupby("farm_id")
    units = [
        tuple(
            map(
                np.asarray,
                (g[brute.BASELINE_TERMS], g[random_terms] - centres, g.yield_bu_acre),
            )
        )
        for _, g in farms
    ]
    variances = actual.filter(like="var_").iloc[0]
    dense = DenseMixedModel(units, variances)
    for delta in np.vstack([np.eye(5), -np.eye(5)]) * 4e-4:
        if (variances + delta >= 0).all():
            assert (
                DenseMixedModel(units, variances + delta).log_likelihood
                < dense.log_likelihood + 1e-10
            )

    effects = pd.DataFrame(
        dense.effects, farms.size().index, [f"{name}_effect" for name in EFFECTS]
    )
    target = seasons[seasons.year == 2020].set_index("farm_id").reindex(effects.index)
    forecast = target[brute.BASELINE_TERMS] @ dense.beta + (
        (target[random_terms] - centres).to_numpy() * dense.effects
    ).sum(axis=1)
    expected = effects.assign(n_obs=farms.size(), **variances, y2020_forecast=forecast)
    assert_tables_equal(actual, expected.reset_index(), atol=1e-6)


def test_mixed_model_outperforms_per_farm_fits_on_short_histories(sample):
    seasons = sample.catalog.farm_seasons
    model = replace(BASE, years=Years(2012, 2019))
    mixed_forecasts = hierarchy.compute_mixed_forecasts(
        hierarchy.fit_farm_effects(seasons, model), seasons
    ).drop("n_obs")
    joined = to_pandas(
        backtest(seasons, ["farm_id"], [model], 2020).join(mixed_forecasts, "farm_id")
    ).dropna(subset="error")
    assert len(joined) > 100
    assert (
        joined.y2020_forecast - joined.actual
    ).abs().mean() < 0.7 * joined.error.abs().mean()


def test_loaded_model_applies_random_effects_only_to_known_units(spark, tmp_path):
    MixedModel.fit(
        spark.createDataFrame(lines(slope_spread=1)), "unit", LINEAR_MODEL, {}
    ).save(str(tmp_path))
    mixed = MixedModel.load(spark, "unit", LINEAR_MODEL, {}, str(tmp_path))
    rows = spark.createDataFrame(
        [(0, 2001, 71.0), (98, 2001, 71.0), (99, 2001, None)],
        "unit long, year int, x double",
    )
    coef = mixed.shared.first().coef
    random_intercept = mixed.units.where("unit = 0").first().effect.level
    fixed_prediction = coef.intercept + 71 * coef.x
    assert [row.predicted for row in mixed.score(rows).sort("unit").collect()] == [
        fixed_prediction + random_intercept,
        fixed_prediction,
        None,
    ]


def test_single_unit_has_zero_random_effects(spark):
    mixed = MixedModel.fit(
        spark.createDataFrame(lines(slope_spread=0).assign(unit=1)),
        "unit",
        LINEAR_MODEL,
        {"pace": "x"},
    )
    assert mixed.shared.first().variance[:2] == mixed.units.first().effect == (0, 0)


@pytest.mark.parametrize(
    "change", [{"x": "70D"}, {"y": "unit * x"}, {"unit": "hash(x)"}], ids=str
)
def test_collinear_terms_or_inestimable_residual_variance_return_empty_model(
    spark, change
):
    rows = with_columns(spark.createDataFrame(lines(slope_spread=1)), **change)
    mixed = MixedModel.fit(rows, "unit", LINEAR_MODEL, {"pace": "x"})
    assert mixed.shared.isEmpty() and mixed.units.isEmpty()
    assert {(row.predicted, row.lower) for row in mixed.intervals(rows).collect()} == {
        (None, None)
    }
    assert effect_tests(rows, "unit", LINEAR_MODEL, {"pace": "x"}).isEmpty()


def test_raises_when_variances_do_not_converge(spark):
    with pytest.raises(RuntimeError, match="did not settle"):
        MixedModel.fit(
            spark.createDataFrame(lines(slope_spread=1)),
            "unit",
            LINEAR_MODEL,
            {"pace": "x"},
            max_passes=1,
        )


def test_prediction_intervals_match_dense_reference_for_known_and_new_farms(tables):
    seasons = brute.with_model_terms(tables.stated("panel_first_rows"))
    random_terms = ["intercept", "trend", "temp_ja", "prec_ja"]
    rows = brute.training(seasons)
    holdout = seasons[seasons.year > 2019].dropna(subset=brute.BASELINE_TERMS)
    centres = rows[random_terms].mean() * [0, 1, 1, 1]
    farms = rows.groupby("farm_id")
    units = [
        tuple(
            map(
                np.asarray,
                (g[brute.BASELINE_TERMS], g[random_terms] - centres, g.yield_bu_acre),
            )
        )
        for _, g in farms
    ]
    dense = DenseMixedModel(
        units, tables.query("farm_mixed_model").filter(like="var_").iloc[0]
    )
    unit_indices = map(
        {farm_id: index for index, farm_id in enumerate(farms.size().index)}.get,
        holdout.farm_id,
    )
    holdout_designs = holdout[brute.BASELINE_TERMS].to_numpy(float), (
        holdout[random_terms] - centres
    ).to_numpy(float)
    predicted, std_error = np.array(
        list(map(dense.forecast, unit_indices, *holdout_designs))
    ).T
    lower, upper = predicted + np.outer(
        [-1, 1], NormalDist().inv_cdf(0.975) * std_error
    )
    expected = holdout[["farm_id", "year"]].assign(
        n_obs=holdout.farm_id.map(farms.size()).fillna(0),
        predicted=predicted,
        actual=holdout.yield_bu_acre,
        std_error=std_error,
        lower=lower,
        upper=upper,
        covered=holdout.yield_bu_acre.between(lower, upper)
        .astype(object)
        .where(holdout.yield_bu_acre.notna()),
    )
    assert_tables_equal(tables.query("farm_mixed_intervals"), expected, atol=1e-6)


def test_prediction_intervals_cover_most_holdout_yields_and_are_wider_for_new_farms(
    sample,
):
    assert 0.9 < sample.query("farm_mixed_intervals").covered.dropna().mean() < 0.99
    mixed = MixedModel.fit(
        sample.spark.createDataFrame(lines(slope_spread=1)),
        "unit",
        LINEAR_MODEL,
        {"pace": "x"},
    )
    rows = [(0, 2001, 71.0), (98, 2001, 71.0), (99, 2001, None)]
    intervals = mixed.intervals(
        sample.spark.createDataFrame(rows, "unit long, year int, x double"), level=0.5
    )
    known, new, incomplete = intervals.sort("unit").collect()
    assert known.std_error < new.std_error and incomplete.std_error is None
    assert new.upper - new.predicted == pytest.approx(0.67449 * new.std_error, rel=1e-5)


@pytest.mark.parametrize("slope_spread", [0, 1])
def test_likelihood_ratios_match_dense_reduced_models(spark, slope_spread):
    rows = lines(slope_spread)
    designs = [
        (np.vander(group.x, 2, True), group.y.to_numpy())
        for _, group in rows.groupby("unit")
    ]

    def log_likelihood(*variances):
        dense = DenseMixedModel(
            [(x, x - [0, rows.x.mean()], y) for x, y in designs], [*variances, 1.0]
        )
        for _ in range(200):
            dense = dense.em_step()
        return dense.log_likelihood

    intercept_test, slope_test = (
        effect_tests(spark.createDataFrame(rows), "unit", LINEAR_MODEL, {"pace": "x"})
        .sort("effect")
        .collect()
    )
    # EM converges slowly towards a variance of 0, so evaluate that boundary separately.
    reduced = np.maximum(
        [log_likelihood(0, 1), log_likelihood(1, 0)], log_likelihood(0, 0)
    )
    expected_ratios = 2 * (max(log_likelihood(1, 1), *reduced) - reduced)
    np.testing.assert_allclose(
        [intercept_test.likelihood_ratio, slope_test.likelihood_ratio],
        expected_ratios,
        atol=1e-3,
    )
    assert intercept_test.p_value < 1e-6 and (
        slope_test.p_value < 1e-6 if slope_spread else slope_test.p_value > 0.05
    )


def test_effect_tests_report_fitted_variances_and_p_values(tables):
    actual = tables.query("farm_effect_tests").set_index("effect")
    fitted = tables.query("farm_mixed_model").iloc[0]
    np.testing.assert_allclose(
        actual.variance[EFFECTS], [fitted[f"var_{name}"] for name in EFFECTS], atol=1e-6
    )
    expected_p_values = [
        NormalDist().cdf(-(ratio**0.5)) if ratio else 1
        for ratio in actual.likelihood_ratio
    ]
    np.testing.assert_allclose(actual.p_value, expected_p_values, atol=1e-12)
