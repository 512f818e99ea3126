"""Estimate a slowly varying level from noisy observations with a Kalman filter and smoother.

The level follows a random walk in every period, observed or not, and each observation is the level plus noise (the
local level model of Durbin and Koopman, 2012). The recursions loop over periods, vectorised across a batch of series.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from yieldframe.functions.expressions import to_aliased_columns, quoted
from yieldframe.functions.linalg import (
    batch_udf,
    to_list_array,
    to_matrix_stack,
    to_struct_array,
)
from yieldframe.operators.checks import drop_null_rows

ESTIMATE_COLUMNS = ("filtered", "filtered_sd", "smoothed", "smoothed_sd")


def _kalman_filter(
    observations: np.ndarray, step_variance: float, noise_variance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return filtered means and variances by period and series.

    Missing observations are NaN. The first period of each series must be observed.
    """
    means = observations.copy()
    variances = np.full(observations.shape, float(noise_variance))
    for period in range(1, len(observations)):
        prior_variance = variances[period - 1] + step_variance
        is_observed = ~np.isnan(observations[period])
        gain = is_observed * prior_variance / (prior_variance + noise_variance)
        means[period] = means[period - 1] + gain * np.where(
            is_observed, observations[period] - means[period - 1], 0.0
        )
        variances[period] = (1 - gain) * prior_variance
    return means, variances


def _rts_smooth(
    means: np.ndarray, variances: np.ndarray, step_variance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Run the Rauch-Tung-Striebel backward pass. Unobserved periods after the end of a series have no effect."""
    means, variances = means.copy(), variances.copy()
    for period in reversed(range(len(means) - 1)):
        prior_variance = variances[period] + step_variance
        gain = variances[period] / prior_variance
        means[period] += gain * (means[period + 1] - means[period])
        variances[period] += gain**2 * (variances[period + 1] - prior_variance)
    return means, variances


def smooth_levels(
    df: DataFrame,
    keys: Sequence[str],
    period_col: str,
    value_col: str,
    periods: range,
    step_variance: float,
    noise_variance: float,
) -> DataFrame:
    """Estimate the level for every period from each series' first observation to its last, in a single shuffle.

    ``value_col`` is null for unobserved periods. ``filtered`` and ``filtered_sd`` are the level's mean and standard
    deviation given the observations so far, starting from a diffuse prior; ``smoothed`` and ``smoothed_sd`` are
    conditioned on the whole series.

    ``df`` must have at most one row per series and period. Rows with a null value are ignored, as are rows
    outside ``periods``, which bounds the size of a series.
    """
    if step_variance < 0 or noise_variance <= 0:
        raise ValueError(
            "The noise variance must be positive, and the step variance not negative"
        )

    def smooth_batch(series: pa.Array) -> pa.Array:
        row_mask, times, values = to_matrix_stack(series, 3).transpose(2, 0, 1)
        offsets, (series_idx, row_idx) = ((times - times[:, :1]) * row_mask).astype(
            np.int64
        ), np.nonzero(row_mask)
        grid = np.full((offsets.max() + 1, len(offsets)), np.nan)
        grid[offsets[series_idx, row_idx], series_idx] = values[series_idx, row_idx]
        if np.count_nonzero(~np.isnan(grid)) < len(series_idx):
            raise ValueError(f"A series has several rows for one {period_col}")
        filtered = _kalman_filter(grid, step_variance, noise_variance)
        smoothed = _rts_smooth(*filtered, step_variance)
        columns = (
            grid,
            filtered[0],
            np.sqrt(filtered[1]),
            smoothed[0],
            np.sqrt(smoothed[1]),
        )
        in_span = np.arange(len(grid)) <= offsets.max(axis=1)[:, None]
        return to_struct_array(
            **{
                name: to_list_array(column.T, in_span)
                for name, column in zip(fields, columns)
            }
        )

    fields = ("report", *ESTIMATE_COLUMNS)
    period_sql = quoted(period_col)
    observed_df = drop_null_rows(df, [value_col]).filter(
        f"{period_sql} BETWEEN {periods[0]:d} AND {periods[-1]:d}"
    )
    series_sql = f"flatten(sort_array(collect_list(array(1D, double({period_sql}), double({quoted(value_col)})))))"
    series_df = observed_df.groupBy(*keys).agg(
        *to_aliased_columns(_first=f"min({period_sql})", _series=series_sql)
    )
    smooth_udf = batch_udf(
        smooth_batch, ", ".join(f"{name} ARRAY<DOUBLE>" for name in fields)
    )
    exploded_df = series_df.withColumn("_fit", smooth_udf("_series")).selectExpr(
        "*", "posexplode(_fit.report) AS (_i, _report)"
    )
    return exploded_df.selectExpr(
        *map(quoted, keys),
        f"_first + _i AS {period_sql}",
        f"nanvl(_report, NULL) AS {quoted(value_col)}",
        *(f"_fit.{name}[_i] AS {name}" for name in ESTIMATE_COLUMNS),
    )
