"""Cluster jackknife and wild cluster bootstrap for pooled regressions with few or unbalanced clusters.

With thirty summers, where one drought drives most of the heat effect, the sandwich estimator still understates the
uncertainty. Leave-one-cluster-out refits identify influential clusters and give the more conservative jackknife
standard error. The wild bootstrap instead flips the sign of each cluster's residuals, under the null hypothesis
that a term has no effect (MacKinnon, Nielsen and Webb, Journal of Econometrics 2023).

Neither method rescans the rows, which are aggregated once into per-cluster summaries. A refit subtracts one summary
from the total, and all resamples for all terms are sums over the summaries, so both scale to any cluster size or count.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from yieldframe.functions.distributions import t_two_sided_p_value
from yieldframe.functions.expressions import (
    sql_array,
    with_columns,
    exact,
    literal,
    to_aliased_columns,
    quoted,
)
from yieldframe.functions.linalg import (
    MOMENT_TOLERANCE,
    batch_udf,
    to_struct_array,
    to_vectors,
)
from yieldframe.operators.checks import drop_null_rows
from yieldframe.operators.moments import group_moments
from yieldframe.operators.pooling import (
    SUMMARY_COLUMNS,
    PooledFit,
    pool_summaries,
    sum_batches,
)
from yieldframe.operators.regression import Model, training_rows
from yieldframe.storage import materialize

_INFLUENCE_FIELDS = {
    "leverage": "double",
    "term": "string",
    "coefficient": "double",
    "coefficient_without": "double",
    "shift": "double",
}
_TESTS_SCHEMA = (
    "term STRING, n_obs BIGINT, n_clusters BIGINT, coefficient DOUBLE,"
    "jackknife_std_error DOUBLE, jackknife_p_value DOUBLE, bootstrap_p_value DOUBLE"
)
# Approximate number of bootstrap signs (one per cluster and resample) that a task holds in memory at a time.
_HELD_SIGNS = 1 << 21


def sign_bits_sql(cluster: str, resamples: int, seed: int) -> str:
    """Build SQL for a cluster's random bits, packed 64 per long. If set, bit i flips its residuals in resample i."""
    return f"transform(sequence(0, {(resamples - 1) // 64:d}), _word -> xxhash64({seed:d}L, _word, {quoted(cluster)}))"


def _residual_contrast(gram: np.ndarray, without: int | None = None) -> np.ndarray:
    """Return the vector that maps a standardised row to its residual, optionally fitting ``without`` one column."""
    predictors = [index for index in range(len(gram) - 1) if index != without]
    contrast = np.eye(len(gram))[-1]
    contrast[predictors] = -np.linalg.solve(
        gram[np.ix_(predictors, predictors)], gram[predictors, -1]
    )
    return contrast


@dataclass(frozen=True)
class ClusteredFit:
    """A pooled least-squares fit together with its per-cluster ``summaries``.

    ``pooled`` is None, and every result is empty, if there are no rows, the terms are collinear or the fit is perfect.
    """

    model: Model
    cluster: str
    summaries: DataFrame
    pooled: PooledFit | None

    @classmethod
    def of(cls, rows: DataFrame, model: Model, cluster: str) -> ClusteredFit:
        """Fit ``model`` to the training rows whose ``cluster`` column is not null."""
        training_df = drop_null_rows(training_rows(rows, model), [cluster]).withColumn(
            "_cluster", col(quoted(cluster))
        )
        summaries = group_moments(
            training_df, ["_cluster"], [*model.terms, model.target]
        )
        summaries = materialize(summaries.withColumnRenamed("_cluster", cluster))
        return cls(model, cluster, summaries, pool_summaries(summaries, model))

    def influence(self) -> DataFrame:
        """Return the ``coefficient``, leave-one-out ``coefficient_without`` and ``shift`` per cluster and term.

        The last two are null if dropping the cluster makes the terms collinear, e.g. dropping a year that has a dummy.
        ``leverage`` covers a cluster's ``n_obs`` rows and sums, over all clusters, to the number of coefficients.
        """
        pooled = self.pooled
        keys = [quoted(self.cluster), "n_obs"]
        if pooled is None:
            null_columns = (
                f"{data_type}(NULL) AS {name}"
                for name, data_type in _INFLUENCE_FIELDS.items()
            )
            return self.summaries.selectExpr(*keys, *null_columns).limit(0)
        gram = pooled.gram()[:-1, :-1]
        contrast = _residual_contrast(pooled.gram())

        def leave_one_out(*summary: pa.Array) -> pa.Array:
            products = pooled.products(*summary)[:, :-1]
            downdated_gram = gram - products[:, :, :-1]
            is_full_rank = (
                np.linalg.eigvalsh(downdated_gram)[:, 0]
                > MOMENT_TOLERANCE * pooled.n_obs
            )
            shifts = -np.linalg.solve(
                np.where(is_full_rank[:, None, None], downdated_gram, gram),
                products @ contrast[:, None],
            )
            return to_struct_array(
                leverage=np.einsum(
                    "gij,ji->g", products[:, :, :-1], np.linalg.inv(gram)
                ),
                regular=is_full_rank,
                shifts=shifts[:, 1:, 0] * pooled.spread[-1] / pooled.spread[:-1],
            )

        refit = batch_udf(
            leave_one_out, "leverage DOUBLE, regular BOOLEAN, shifts ARRAY<DOUBLE>"
        )(*SUMMARY_COLUMNS)
        shifts_df = self.summaries.withColumn("_refit", refit).selectExpr(
            "*", "posexplode(_refit.shifts) AS (_at, _by)"
        )
        return shifts_df.selectExpr(
            *keys,
            "_refit.leverage",
            f"{sql_array(map(literal, self.model.terms))}[_at] AS term",
            f"{sql_array(map(exact, pooled.slopes()))}[_at] AS coefficient",
            "CASE WHEN _refit.regular THEN coefficient + _by END AS coefficient_without",
            "CASE WHEN _refit.regular THEN _by END AS shift",
        )

    def tests(self, resamples: int = 999, seed: int = 0) -> DataFrame:
        """Run two-sided significance tests per term, using the jackknife and a wild bootstrap of the t-statistic.

        The jackknife uses Student's t with ``n_clusters - 1`` degrees of freedom, and is null if any cluster cannot be
        left out. The original sample counts as a resample, so ``bootstrap_p_value`` is at least 1 / (resamples + 1).
        Signs depend only on the seed and the cluster, not on partitioning. A single cluster yields no rows.
        """
        if resamples < 1:
            raise ValueError("At least one resample is needed")
        if self.pooled is None:
            return self.summaries.sparkSession.createDataFrame([], _TESTS_SCHEMA)
        std_error_sql = "CASE WHEN count(shift) = count(*) THEN sqrt((count(*) - 1) * avg(shift * shift)) END"
        aggregates = to_aliased_columns(
            n_obs="sum(n_obs)",
            n_clusters="count(*)",
            coefficient="min(coefficient)",
            jackknife_std_error=std_error_sql,
        )
        term_p_values = zip(self.model.terms, self._bootstrap_p_values(resamples, seed))
        return with_columns(
            self.influence().groupBy("term").agg(*aggregates).filter("n_clusters > 1"),
            jackknife_p_value=t_two_sided_p_value(
                "try_divide(coefficient, jackknife_std_error)", "n_clusters - 1"
            ),
            bootstrap_p_value=f"map({', '.join(f'{literal(term)}, {exact(p)}' for term, p in term_p_values)})[term]",
        )

    def _bootstrap_p_values(self, resamples: int, seed: int) -> np.ndarray:
        """Compute p-values in one pass. A resample shifts the coefficients by the signed sum of cluster ``influences``.

        A cluster's score is then its signed influence minus its ``weights`` times that shift. The sum of squared
        scores, which is the resample's variance, therefore expands into sums that do not depend on the shift.
        """
        pooled, gram = self.pooled, self.pooled.gram()
        gram_inv = np.linalg.inv(gram[:-1, :-1])
        term_indices = np.arange(1, len(gram) - 1)
        contrasts = np.array(
            [_residual_contrast(gram, without=index) for index in term_indices]
        )

        def compute_partial_sums(bits: pa.Array, *summary: pa.Array) -> np.ndarray:
            flips = np.unpackbits(
                to_vectors(bits).astype("<i8").view(np.uint8), 1, resamples, "little"
            )
            signs = 1.0 - 2.0 * np.pad(flips, ((0, 0), (1, 0)))
            products = pooled.products(*summary)
            influences = contrasts @ products[:, :, :-1] @ gram_inv
            weights = gram_inv[term_indices] @ products[:, :-1, :-1]
            term_influences = influences[:, term_indices - 1, term_indices, None]
            signed_sums = np.tensordot(
                signs, np.stack([influences, term_influences * weights], axis=1), (0, 0)
            )
            score_components = np.concatenate([term_influences, weights], axis=2)
            return np.append(
                signed_sums,
                np.einsum("gti,gtj->tij", score_components, score_components),
            )

        signed_summaries_df = self.summaries.selectExpr(
            f"{sign_bits_sql(self.cluster, resamples, seed)} AS bits", *SUMMARY_COLUMNS
        )
        totals = sum_batches(
            signed_summaries_df,
            compute_partial_sums,
            max_rows=max(_HELD_SIGNS // resamples, 1),
        )
        signed_sums, outer_products = np.split(totals, [-len(term_indices) * gram.size])
        shifts, cross_terms = signed_sums.reshape(
            resamples + 1, 2, len(term_indices), -1
        ).swapaxes(0, 1)
        outer_products = outer_products.reshape(len(term_indices), *gram.shape)
        variances = outer_products[:, 0, 0] + np.vecdot(
            shifts, np.matvec(outer_products[:, 1:, 1:], shifts) - 2 * cross_terms
        )
        squared_effects = shifts[:, term_indices - 1, term_indices] ** 2
        # Flipping no clusters or all of them reproduces the observed t-statistic, which must count despite rounding.
        return (
            squared_effects * variances[0]
            >= (1 - 1e-9) * squared_effects[0] * variances
        ).mean(axis=0)
