"""Standard errors for pooled regressions, using a cluster bootstrap by year."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from yieldframe.functions.expressions import (
    sql_array,
    literal,
    to_aliased_columns,
    quoted,
)
from yieldframe.functions.linalg import (
    MOMENT_TOLERANCE,
    LeastSquares,
    batch_udf,
    rows_from_moments,
    to_moments,
    to_struct_array,
)
from yieldframe.operators.moments import group_moments
from yieldframe.operators.regression import INTERCEPT, Model, training_rows


def bootstrap_years(
    df: DataFrame,
    keys: Sequence[str],
    model: Model,
    n_resamples: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Return the pooled ``coefficient``, its bootstrap ``std_error`` and ``n_years`` for each group and term.

    Rows from the same year share that season's shocks, so whole years are resampled instead of rows. The data
    is scanned once to compute per-year moments; each resample only reweights those moments.
    """
    n_cols = len(model.terms) + 1

    def bootstrap_batch(groups):
        estimates = []
        for yearly_moments in groups:
            _, n_obs, mean, covariance = yearly_moments.values.flatten()
            blocks = rows_from_moments(n_obs.to_numpy(), *to_moments(mean, covariance))
            unit_weights = np.ones(len(blocks))
            weights = np.vstack(
                [
                    unit_weights,
                    np.random.default_rng(seed).multinomial(
                        len(unit_weights), unit_weights / len(unit_weights), n_resamples
                    ),
                ]
            )
            stack = (np.sqrt(weights)[:, :, None, None] * blocks).reshape(
                len(weights), -1, n_cols + 1
            )
            estimates.append(LeastSquares(stack, MOMENT_TOLERANCE).coefficients)
        estimates = np.array(estimates)
        return to_struct_array(
            coefficient=estimates[:, 0], std_error=estimates[:, 1:].std(axis=1, ddof=1)
        )

    yearly_moments_df = group_moments(
        training_rows(df, model), [*keys, "year"], [*model.terms, model.target]
    )
    groups_df = yearly_moments_df.groupBy(*keys).agg(
        *to_aliased_columns(
            n_years="count(*)",
            _years="sort_array(collect_list(struct(year, n_obs, mean, covariance)))",
        )
    )
    bootstrap_udf = batch_udf(
        bootstrap_batch, "coefficient ARRAY<DOUBLE>, std_error ARRAY<DOUBLE>"
    )
    fitted_df = groups_df.filter("n_years > 0").withColumn(
        "fit", bootstrap_udf("_years")
    )
    terms_sql = sql_array(map(literal, [INTERCEPT, *model.terms]))
    return fitted_df.selectExpr(
        "*", f"posexplode({terms_sql}) AS (i, term)"
    ).selectExpr(
        *map(quoted, keys),
        "term",
        "n_years",
        "fit.coefficient[i] AS coefficient",
        "fit.std_error[i] AS std_error",
    )
