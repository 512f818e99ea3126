"""Pooled least-squares fit of a whole table, held as small arrays on the driver for use by other models."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import posexplode

from yieldframe.functions.linalg import (
    register_pickle_by_value,
    std_and_correlation,
    to_list_array,
    to_moments,
)
from yieldframe.operators.moments import merge_moments, merge_within_partitions
from yieldframe.operators.regression import Model, fit_moments

SUMMARY_COLUMNS = ("n_obs", "mean", "covariance")


class PooledFit(NamedTuple):
    """The moments of a model's terms and target, with the target last."""

    n_obs: int
    mean: np.ndarray
    spread: np.ndarray
    correlation: np.ndarray

    def inverse_covariance(self) -> np.ndarray:
        """Return the inverse covariance matrix of the terms, excluding the target."""
        return np.linalg.inv(self.correlation[:-1, :-1]) / np.outer(
            self.spread[:-1], self.spread[:-1]
        )

    def slopes(self) -> np.ndarray:
        """Return the regression coefficients of the terms."""
        standardised = np.linalg.solve(
            self.correlation[:-1, :-1], self.correlation[:-1, -1]
        )
        return standardised * self.spread[-1] / self.spread[:-1]

    def gram(self) -> np.ndarray:
        """Return the Gram matrix of the columns ``[1, terms..., target]``, standardised over all rows."""
        gram = np.pad(self.correlation, (1, 0))
        gram[0, 0] = 1.0
        return self.n_obs * gram

    def products(
        self, n_obs: pa.Array, mean: pa.Array, covariance: pa.Array
    ) -> np.ndarray:
        """Return the contribution of each summary in a batch to :meth:`gram`."""
        (means, covariances), scales = to_moments(mean, covariance), np.append(
            1.0, self.spread
        )
        offsets = np.pad(means - self.mean, ((0, 0), (1, 0)), constant_values=1.0)
        moments = (
            np.pad(covariances, ((0, 0), (1, 0), (1, 0)))
            + offsets[:, :, None] * offsets[:, None, :]
        )
        return n_obs.to_numpy()[:, None, None] * moments / np.outer(scales, scales)


def pool_summaries(summaries: DataFrame, model: Model) -> PooledFit | None:
    """Merge ``group_moments`` summaries into one fit. Return None for empty input, collinear terms or a perfect fit."""
    global_summary = merge_moments(merge_within_partitions(summaries), [])
    fit = fit_moments(global_summary, ["mean", "covariance"], model).first()
    if fit is None or fit.model_rank <= len(model.terms) or fit.sse == 0:
        return None
    mean = np.array(fit["mean"])
    return PooledFit(
        fit.n_obs,
        mean,
        *std_and_correlation(mean, np.reshape(fit.covariance, (len(mean), -1))),
    )


def sum_batches(
    summaries: DataFrame, batch_fn: Callable[..., np.ndarray], max_rows: int = 10_000
) -> np.ndarray:
    """Sum the fixed-size flat arrays that ``batch_fn`` computes from the columns of up to ``max_rows`` rows at a time.

    The per-partition totals are summed element-wise in a shuffle, so only one array is collected to the driver.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(start, max_rows)
            for batch in batches
            for start in range(0, len(batch), max_rows)
        )
        yield pa.record_batch(
            {
                "sums": to_list_array(
                    np.atleast_2d(
                        sum((batch_fn(*chunk.columns) for chunk in chunks), 0.0)
                    )
                )
            }
        )

    register_pickle_by_value()
    partition_sums = summaries.mapInArrow(sum_partition, "sums ARRAY<DOUBLE>")
    totals = (
        partition_sums.select(posexplode("sums"))
        .groupBy("pos")
        .agg(F.sum("col").alias("total"))
        .toArrow()
    )
    return totals.sort_by("pos")["total"].to_numpy()
