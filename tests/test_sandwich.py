"""Test cluster-robust standard errors against a dense implementation of the sandwich estimator."""

from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from tests.support import brute_force as brute
from tests.support.tables import assert_tables_equal, to_pandas
from yieldframe import Model, Years
from yieldframe.functions.expressions import with_columns
from yieldframe.operators.sandwich import clustered_inference

LINEAR_MODEL = Model("line", "yield_bu_acre", {"x": "x"}, Years(2000, 2020))


def sandwich_variances(fit: brute.OlsFit, cluster_cols) -> np.ndarray:
    scores = (
        pd.DataFrame(fit.x * fit.residuals[:, None])
        .groupby([fit.rows[c].to_numpy() for c in cluster_cols])
        .sum()
    )
    x_pinv = np.linalg.pinv(fit.x)
    n_clusters = len(scores)
    influence = scores.to_numpy() @ x_pinv @ x_pinv.T
    return (
        n_clusters
        / (n_clusters - 1)
        * (fit.n - 1)
        / fit.df
        * np.diagonal(influence.T @ influence)
    )


def test_clustered_weather_effects_match_dense_sandwich_estimator(tables):
    rows = brute.training(
        brute.with_model_terms(tables.stated("panel_first_rows"))
    ).dropna(subset="county_id")
    fit = brute.OlsFit(rows, brute.BASE_TERMS)
    f_tail = brute.Distributions(tables.spark).f_tail
    county_var, year_var, county_year_var = (
        sandwich_variances(fit, columns)
        for columns in (["county_id"], ["year"], ["county_id", "year"])
    )
    cluster_counts = [rows.county_id.nunique(), rows.year.nunique()]
    clusterings = zip(
        ("county", "year", "two_way"),
        (*cluster_counts, min(cluster_counts)),
        (county_var, year_var, county_var + year_var - county_year_var),
    )
    expected = [
        (
            name,
            term,
            fit.n,
            n,
            beta,
            *(
                (v**0.5, beta / v**0.5, f_tail(beta**2 / v, 1, n - 1))
                if v > 0
                else [None] * 3
            ),
        )
        for name, n, variances in clusterings
        for term, beta, v in zip(brute.BASE_TERMS, fit.beta, variances)
    ]
    result = tables.query("clustered_weather_effects")
    assert_tables_equal(result, pd.DataFrame(expected, columns=result.columns))


@pytest.fixture(scope="module")
def crossed():
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        rng.integers(2000, 2006, (300, 3)), columns=["year", "place", "seed"]
    )
    return pdf.assign(
        intercept=1.0,
        x=rng.normal(size=300),
        yield_bu_acre=pdf.year + rng.normal(size=300),
    )


def test_three_way_clustering_uses_inclusion_exclusion(spark, crossed):
    cluster_cols = ["year", "place", "seed"]
    fit = brute.OlsFit(crossed, ["intercept", "x"])
    variance = sum(
        -((-1) ** size) * sandwich_variances(fit, subset)
        for size in (1, 2, 3)
        for subset in combinations(cluster_cols, size)
    )
    result_df = clustered_inference(
        spark.createDataFrame(crossed),
        LINEAR_MODEL,
        dict(zip(cluster_cols, cluster_cols)),
    )
    joint = to_pandas(result_df.where("clustering = 'joint'").sort("term"))
    np.testing.assert_allclose(
        joint.std_error**2, np.where(variance > 0, variance, np.nan)
    )


def test_negative_joint_variance_returns_null_statistics(spark):
    """Residuals in a checkerboard pattern cancel within each year and each place, but not within a year-place cell."""
    rows = [
        (2000 + i, j, x, (-1.0) ** (i + j))
        for i in range(2)
        for j in range(2)
        for x in (-1.0, 1.0)
    ]
    df = spark.createDataFrame(
        rows, "year int, place int, x double, yield_bu_acre double"
    )
    result_df = clustered_inference(
        df, LINEAR_MODEL, {"year": "year", "place": "place"}
    )
    assert result_df.where("clustering = 'joint' AND term = 'intercept'").first()[
        -3:
    ] == (None, None, None)


@pytest.mark.parametrize(
    "change", [{"x": "3D"}, {"yield_bu_acre": "1 + x / 3"}, {"place": "1"}], ids=str
)
def test_collinear_terms_perfect_fit_or_single_cluster_return_no_rows(
    spark, crossed, change
):
    df = with_columns(spark.createDataFrame(crossed), **change)
    assert clustered_inference(
        df, LINEAR_MODEL, {"year": "year", "place": "place"}
    ).isEmpty()
