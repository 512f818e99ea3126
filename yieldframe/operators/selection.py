"""Grouped feature selection. Each group's covariances are computed in one pass and reused for all candidate fits."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from yieldframe.functions.expressions import sql_array, literal, quoted
from yieldframe.functions.linalg import (
    batch_udf,
    safe_divide,
    std_and_correlation,
    to_list_array,
    to_moments,
    to_struct_array,
)
from yieldframe.operators.moments import group_moments

MAX_SWEEPS = 1_000_000


def forward_selection(
    df: DataFrame,
    keys: Sequence[str],
    candidates: Sequence[str],
    target: str,
    steps: int,
    min_obs: int,
) -> DataFrame:
    """Run forward stepwise selection per group, adding at each ``step`` the ``feature`` that most increases ``r2``.

    All coefficients are refitted at each step. Ties at nine decimal places are broken by feature name.
    Groups with a constant target or too few rows are dropped.
    """
    features = sorted(candidates)
    n_cols, steps = len(features) + 1, min(steps, len(features))

    def select_features(mean, covariance):
        _, residual_cov = std_and_correlation(*to_moments(mean, covariance))
        group_idx = np.arange(len(residual_cov))
        available = np.ones((len(residual_cov), n_cols - 1), dtype=bool)
        selected = np.zeros((len(residual_cov), steps), dtype=np.int32)
        r2 = np.zeros((len(residual_cov), steps))
        for step in range(steps):
            # `residual_cov` holds the covariances that remain after regressing out the selected features.
            variance = np.diagonal(residual_cov, axis1=1, axis2=2)[:, :-1]
            inv_variance = safe_divide(1.0, variance, variance > 1e-11)
            candidate_r2 = (
                1
                - residual_cov[:, -1, -1:]
                + residual_cov[:, -1, :-1] ** 2 * inv_variance
            )
            best = np.where(available, candidate_r2.round(9), -1.0).argmax(axis=1)
            selected[:, step], r2[:, step], available[group_idx, best] = (
                best,
                candidate_r2[group_idx, best],
                False,
            )
            pivot = residual_cov[group_idx, best]
            residual_cov = (
                residual_cov
                - pivot[:, :, None]
                * pivot[:, None, :]
                * inv_variance[group_idx, best, None, None]
            )
        return to_struct_array(
            chosen=selected, r2=np.maximum.accumulate(r2.clip(0, 1), axis=1)
        )

    moments_df = group_moments(df, keys, [*features, target])
    eligible_df = moments_df.filter(
        f"n_obs >= {min_obs:d} AND element_at(covariance, -1) > 1e-18"
    )
    paths_df = eligible_df.withColumn(
        "path",
        batch_udf(select_features, "chosen ARRAY<INT>, r2 ARRAY<DOUBLE>")(
            "mean", "covariance"
        ),
    )
    return paths_df.selectExpr(
        "*", "posexplode(path.chosen) AS (i, chosen)"
    ).selectExpr(
        *map(quoted, keys),
        "i + 1 AS step",
        f"{sql_array(map(literal, features))}[chosen] AS feature",
        "n_obs",
        "path.r2[i] AS r2",
    )


def lasso(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    target: str,
    penalty: float,
) -> DataFrame:
    """Fit a lasso on the standardised features and return the ``coefficient`` for each group and ``feature``.

    The fit has an unpenalised intercept and minimises half the mean squared error plus ``penalty`` times the L1 norm
    of the coefficients, using coordinate descent with covariance updates (Friedman, Hastie and Tibshirani, 2010).
    """
    n_cols = len(features) + 1

    def run_coordinate_descent(mean, covariance):
        std, correlation = std_and_correlation(*to_moments(mean, covariance))
        feature_corr = correlation[:, :-1, :-1]
        target_cov = correlation[:, :-1, -1] * std[:, -1:]
        coefficients = np.zeros_like(target_cov)
        for _ in range(MAX_SWEEPS):
            previous = coefficients.copy()
            for j in range(n_cols - 1):
                unpenalised = (
                    coefficients[:, j]
                    + target_cov[:, j]
                    - np.vecdot(feature_corr[:, j], coefficients)
                )
                coefficients[:, j] = unpenalised - unpenalised.clip(-penalty, penalty)
            if (np.abs(coefficients - previous) <= 1e-11 * std[:, -1:]).all():
                return to_list_array(coefficients)
        raise ArithmeticError(f"The lasso did not settle in {MAX_SWEEPS} sweeps")

    moments_df = group_moments(df, keys, [*features, target])
    fitted_df = moments_df.withColumn(
        "coefficients",
        batch_udf(run_coordinate_descent, "ARRAY<DOUBLE>")("mean", "covariance"),
    )
    return fitted_df.selectExpr(
        "*", f"posexplode({sql_array(map(literal, features))}) AS (i, feature)"
    ).selectExpr(
        *map(quoted, keys), "feature", "n_obs", "coefficients[i] AS coefficient"
    )
