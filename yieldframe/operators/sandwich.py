"""Cluster-robust standard errors for pooled regressions.

Farms in the same county or year have correlated errors, so classical standard errors greatly overstate
precision. The sandwich estimator instead measures each cluster's influence on the coefficients.
Multi-way clustering uses inclusion-exclusion (Cameron, Gelbach and Miller, JBES 2011).

The data is scanned once to compute moments per cell, i.e. per combination of cluster keys. The fit and each
cluster's influence are derived from sums over those moments, so clusters can be of any size.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from yieldframe.functions.distributions import t_two_sided_p_value
from yieldframe.functions.expressions import (
    sql_array,
    with_columns,
    exact,
    literal,
    to_aliased_columns,
)
from yieldframe.functions.linalg import batch_udf, to_list_array, to_moments
from yieldframe.operators.checks import drop_null_rows
from yieldframe.operators.moments import group_moments
from yieldframe.operators.pooling import PooledFit, pool_summaries
from yieldframe.operators.regression import INTERCEPT, Model, training_rows
from yieldframe.operators.rollup import rollup_levels
from yieldframe.storage import materialize

_RESULT_SCHEMA = (
    "clustering STRING, term STRING, n_obs BIGINT, n_clusters BIGINT,"
    "coefficient DOUBLE, std_error DOUBLE, t_value DOUBLE, p_value DOUBLE"
)


def _with_influence(cells_df: DataFrame, fit: PooledFit) -> DataFrame:
    """Add ``influence``: inv(X'X) times each cell's sum of residual * terms. Terms are centred for accuracy."""
    contrast = np.append(-fit.slopes(), 1.0)
    inverse_covariance = fit.inverse_covariance()

    def compute_influence(
        n_obs: pa.Array, mean: pa.Array, covariance: pa.Array
    ) -> pa.Array:
        means, covariances = to_moments(mean, covariance)
        centred_means = means - fit.mean
        mean_residuals = centred_means @ contrast
        slope_influence = (
            covariances @ contrast + centred_means * mean_residuals[:, None]
        )[:, :-1] @ inverse_covariance
        intercept_influence = mean_residuals - slope_influence @ fit.mean[:-1]
        return to_list_array(
            np.column_stack([intercept_influence, slope_influence])
            * (n_obs.to_numpy() / fit.n_obs)[:, None]
        )

    return cells_df.withColumn(
        "influence",
        batch_udf(compute_influence, "ARRAY<DOUBLE>")("n_obs", "mean", "covariance"),
    )


def _cluster_robust_variances(
    cells_df: DataFrame, fit: PooledFit, grouping_sets: Mapping[str, list[str]]
) -> DataFrame:
    """Return ``level, n_clusters, place, variance`` per grouping set and coefficient, indexed by ``place``."""
    coef_indices = range(len(fit.mean))
    influence_sums = {
        f"_influence_{index}": f"sum(influence[{index}])" for index in coef_indices
    }
    clusters_df = rollup_levels(
        _with_influence(cells_df, fit), [], grouping_sets, **influence_sums
    )
    small_sample_correction = f"try_divide(count(*), count(*) - 1) * {exact((fit.n_obs - 1) / (fit.n_obs - len(coef_indices)))}"
    variances_sql = sql_array(
        f"{small_sample_correction} * sum({name} * {name})" for name in influence_sums
    )
    by_level_df = clusters_df.groupBy("level").agg(
        *to_aliased_columns(n_clusters="count(*)", variances=variances_sql)
    )
    return by_level_df.selectExpr(
        "level", "n_clusters", "posexplode(variances) AS (place, variance)"
    )


def clustered_inference(
    df: DataFrame, model: Model, clusters: Mapping[str, str], joint: str = "joint"
) -> DataFrame:
    """Fit ``model`` to the training rows with non-null cluster keys, and t-test each term under each clustering.

    ``clusters`` maps each clustering name to its column. If there are several, a multi-way clustering labelled
    ``joint`` is added, with ``n_clusters`` set to the smallest cluster count. P-values are two-sided, from Student's t
    with ``n_clusters - 1`` degrees of freedom. A multi-way variance can be zero or negative; its test is then null.

    Returns no rows if the terms are linearly dependent, the fit is perfect, or any clustering has a single cluster.
    """
    if not clusters or joint in clusters:
        raise ValueError(f"Name at least one clustering, and none of them {joint!r}")
    cluster_cols = list(clusters.values())
    empty_df = df.sparkSession.createDataFrame([], _RESULT_SCHEMA)
    training_df = drop_null_rows(training_rows(df, model), cluster_cols)
    cells_df = materialize(
        group_moments(training_df, cluster_cols, [*model.terms, model.target])
    )
    fit = pool_summaries(cells_df, model)
    if fit is None:
        return empty_df
    subsets = [
        names
        for size in range(1, len(clusters) + 1)
        for names in combinations(clusters, size)
    ]
    grouping_sets = {
        str(index): [clusters[name] for name in names]
        for index, names in enumerate(subsets)
    }
    variances_df = materialize(_cluster_robust_variances(cells_df, fit, grouping_sets))
    if not variances_df.filter("n_clusters < 2").isEmpty():
        return empty_df

    clustering_sql = (
        f"get({sql_array(map(literal, clusters))}, int(level)) AS clustering"
    )
    by_clustering_df = variances_df.selectExpr(
        clustering_sql, "place", "n_clusters", "variance"
    ).filter("clustering IS NOT NULL")
    if len(clusters) > 1:
        sign_sql = (
            f"{sql_array(str(-((-1) ** len(names))) for names in subsets)}[int(level)]"
        )
        joint_aggs = to_aliased_columns(
            clustering=literal(joint),
            n_clusters="min(n_clusters)",
            variance=f"sum({sign_sql} * variance)",
        )
        by_clustering_df = by_clustering_df.unionByName(
            variances_df.groupBy("place").agg(*joint_aggs)
        )
    coefficients = [fit.mean[-1] - fit.slopes() @ fit.mean[:-1], *fit.slopes()]
    estimates_df = by_clustering_df.selectExpr(
        "clustering",
        f"{sql_array(map(literal, [INTERCEPT, *model.terms]))}[place] AS term",
        f"{fit.n_obs:d}L AS n_obs",
        "n_clusters",
        f"{sql_array(map(exact, coefficients))}[place] AS coefficient",
        "CASE WHEN variance > 0 THEN sqrt(variance) END AS std_error",
        "coefficient / std_error AS t_value",
    )
    return with_columns(
        estimates_df, p_value=t_two_sided_p_value("t_value", "n_clusters - 1")
    )
