"""Tests for the cluster jackknife and wild cluster bootstrap, compared with brute-force refits on the raw rows."""

import numpy as np
import pandas as pd
import pytest

from tests.support import brute_force as brute
from tests.support.tables import assert_tables_equal, to_pandas
from yieldframe import Model, Years
from yieldframe.functions.expressions import with_columns
from yieldframe.operators import cluster_resampling
from yieldframe.operators.cluster_resampling import ClusteredFit, sign_bits_sql

TWO_FEATURE_MODEL = Model(
    "plane", "yield_bu_acre", {"x": "x", "w": "w"}, Years(2000, 2020)
)
TERMS = ["intercept", "x", "w"]


def reference_jackknife_fits(rows, terms, cluster_col):
    fit = brute.OlsFit(rows, terms)
    leverage = pd.Series((np.linalg.qr(fit.x).Q ** 2).sum(axis=1), rows.index)
    records = [
        (
            key,
            len(group),
            leverage[group.index].sum(),
            term,
            beta,
            loo_beta,
            loo_beta - beta,
        )
        for key, group in rows.groupby(cluster_col)
        for term, beta, loo_beta in zip(
            terms[1:],
            fit.beta[1:],
            brute.OlsFit(rows.drop(group.index), terms).beta[1:],
        )
    ]
    columns = [
        cluster_col,
        "n_obs",
        "leverage",
        "term",
        "coefficient",
        "coefficient_without",
        "shift",
    ]
    return pd.DataFrame(records, columns=columns)


def bootstrap_p_values(spark, rows, terms, resamples, seed=0):
    years, year_indices = np.unique(rows.year.astype(int), return_inverse=True)
    sign_bits_df = spark.createDataFrame(zip(years.tolist()), "year int").selectExpr(
        sign_bits_sql("year", resamples, seed)
    )
    flips = [
        [0, *(words[i // 64] >> i % 64 & 1 for i in range(resamples))]
        for (words,) in sign_bits_df.collect()
    ]
    signs = 1 - 2 * np.array(flips)[year_indices]
    fit = brute.OlsFit(rows, terms)
    year_indicators = np.eye(len(years))[year_indices].T
    for term, weights in list(zip(terms, x_pinv := np.linalg.pinv(fit.x)))[1:]:
        residuals = brute.OlsFit(
            rows, [other for other in terms if other != term]
        ).residuals[:, None]
        yields = fit.y[:, None] - residuals + signs * residuals
        scores = year_indicators * weights @ (yields - fit.x @ (x_pinv @ yields))
        t_values = np.abs(weights @ yields) / np.linalg.norm(scores, axis=0)
        yield term, np.mean(t_values >= t_values[0] * (1 - 1e-9))


def expected_test_results(spark, rows, terms, resamples):
    f_tail = brute.Distributions(spark).f_tail
    n = rows.year.nunique()
    p_values = dict(bootstrap_p_values(spark, rows, terms, resamples))
    for term, group in reference_jackknife_fits(rows, terms, "year").groupby("term"):
        beta = group.coefficient.iloc[0]
        variance = (n - 1) / n * (group["shift"] ** 2).sum()
        yield term, len(rows), n, beta, variance**0.5, f_tail(
            beta**2 / variance, 1, n - 1
        ), p_values[term]


@pytest.fixture(scope="module")
def summers():
    """Generate seven unbalanced year clusters with per-year shocks to x and to the yield. Only w affects the yield."""
    rng = np.random.default_rng(1)
    years = np.repeat(np.arange(7), [1, 3, 8, 20, 30, 40, 90])
    x, noise = rng.normal(size=(2, 7))[:, years] + rng.normal(size=(2, len(years)))
    w = rng.normal(50, 2, len(years))
    return pd.DataFrame(
        {
            "year": np.int32(2000 + years),
            "intercept": 1.0,
            "x": x,
            "w": w,
            "yield_bu_acre": w + noise,
        }
    )


@pytest.fixture(scope="module")
def seasons(spark, summers):
    return with_columns(spark.createDataFrame(summers), year="int(year)")


def test_queries_match_brute_force_refits(tables):
    rows = brute.training(brute.with_model_terms(tables.stated("panel_first_rows")))
    assert_tables_equal(
        tables.query("influential_seasons"),
        reference_jackknife_fits(rows, brute.BASE_TERMS, "year"),
        atol=1e-8,
    )
    result = tables.query("resampled_weather_tests")
    assert_tables_equal(
        result,
        pd.DataFrame(
            expected_test_results(tables.spark, rows, brute.BASE_TERMS, 999),
            columns=result.columns,
        ),
    )


@pytest.mark.parametrize("n_partitions, held_signs", [(1, 1 << 20), (9, 1)])
def test_resampling_is_independent_of_partitioning(
    spark, summers, seasons, monkeypatch, n_partitions, held_signs
):
    monkeypatch.setattr(cluster_resampling, "_HELD_SIGNS", held_signs)
    result = to_pandas(
        ClusteredFit.of(
            seasons.repartition(n_partitions), TWO_FEATURE_MODEL, "year"
        ).tests(resamples=200)
    )
    assert_tables_equal(
        result,
        pd.DataFrame(
            expected_test_results(spark, summers, TERMS, 200), columns=result.columns
        ),
    )


def test_jackknife_is_undefined_for_cluster_with_own_dummy(seasons):
    fit = ClusteredFit.of(
        with_columns(seasons, w="double(year = 2003)"), TWO_FEATURE_MODEL, "year"
    )
    influence = to_pandas(fit.influence())
    assert (influence["shift"].isna() == (influence.year == 2003)).all()
    assert influence[influence.term == "x"].leverage.sum() == pytest.approx(3)
    assert all(
        row.jackknife_p_value is None and row.bootstrap_p_value > 0
        for row in fit.tests(9).collect()
    )


@pytest.mark.parametrize(
    "change", [{"x": "3D"}, {"yield_bu_acre": "x + w"}, {"x": "double(NULL)"}], ids=str
)
def test_collinear_terms_perfect_fit_or_no_rows_return_empty_results(seasons, change):
    fit = ClusteredFit.of(with_columns(seasons, **change), TWO_FEATURE_MODEL, "year")
    assert fit.influence().isEmpty() and fit.tests().isEmpty()


def test_single_cluster_returns_no_tests_and_empty_results_keep_schema(seasons):
    single_cluster_fit, empty_fit = (
        ClusteredFit.of(seasons.where(f"year = {year}"), TWO_FEATURE_MODEL, "year")
        for year in (2006, 2007)
    )
    assert single_cluster_fit.tests(9).isEmpty()
    assert (
        single_cluster_fit.tests(9).dtypes,
        single_cluster_fit.influence().dtypes,
    ) == (empty_fit.tests().dtypes, empty_fit.influence().dtypes)
