"""Estimate the variances of a local level model, and detect outliers and level shifts.

The model is the one in :mod:`yieldframe.operators.smoothing`. A single series is too short to identify both variances,
so they are pooled across a group. Given their ratio, the likelihood needs only two sums over the Kalman filter's
innovations. Both are smooth in the log ratio, so they can be interpolated from their values at Chebyshev nodes. This
takes one pass over the series, where EM would take hundreds.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.polynomial import chebyshev
from pyspark.sql import DataFrame

from yieldframe.functions.expressions import to_aliased_columns, quoted
from yieldframe.functions.linalg import (
    batch_udf,
    safe_divide,
    to_list_array,
    to_matrix_stack,
    to_struct_array,
    to_vectors,
)
from yieldframe.operators.checks import drop_null_rows
from yieldframe.operators.joins import salted_join
from yieldframe.storage import materialize

# The ratio of step variance to noise variance is searched between this value and its reciprocal.
MAX_VARIANCE_RATIO = 1e4
SCORE_COLUMNS = ("surprise_z", "spike", "spike_z", "shift", "shift_z")
# With this many nodes, the interpolated sums are accurate to about ten digits.
_CHEBYSHEV_NODES = chebyshev.chebpts1(64)
_ZOOMS, _ZOOM_GRID = 7, np.linspace(-1, 1, 65)


def _kalman_innovations(
    stack: np.ndarray, step: np.ndarray, noise: np.ndarray | float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the innovation, its precision and the Kalman gain for each observation after the first.

    ``stack`` has rows ``[1, period, value]``. The variances broadcast against one row per series, as do the results.
    Past the end of a series, the precision and the gain are 0.
    """
    mask, periods, values = (column[:, :, None] for column in stack.transpose(2, 1, 0))
    gaps = np.diff(periods, axis=0) * mask[1:]
    if (gaps[mask[1:] > 0] == 0).any():
        raise ValueError("A series has several rows for one period")
    level, level_variance = values[0], noise
    for is_observed, gap, value in zip(mask[1:], gaps, values[1:]):
        level_variance = level_variance + gap * step
        innovation = value - level
        precision = is_observed / (level_variance + noise)
        gain = level_variance * precision
        yield innovation, precision, gain
        level = level + gain * innovation
        level_variance = level_variance * (1 - gain)


def _likelihood_terms(series: pa.Array) -> pa.Array:
    """Sum the squared standardized innovations and their log variances per series and node, at unit noise variance."""
    stack = to_matrix_stack(series, 3)
    squares, logs = np.zeros((2, len(stack), len(_CHEBYSHEV_NODES)))
    for innovation, precision, _ in _kalman_innovations(
        stack, MAX_VARIANCE_RATIO**_CHEBYSHEV_NODES, 1.0
    ):
        squares += innovation**2 * precision
        logs -= np.log(np.where(precision > 0, precision, 1))
    return to_struct_array(squares=squares, logs=logs)


def _most_likely(n_steps: pa.Array, squares: pa.Array, logs: pa.Array) -> pa.Array:
    """Maximise each group's interpolated likelihood with a coarse-to-fine grid search."""
    n, squares, logs = n_steps.to_numpy(), to_vectors(squares).T, to_vectors(logs).T
    log_noise = np.log(squares / n)
    noise_coefs, deviance_coefs = (
        chebyshev.chebfit(_CHEBYSHEV_NODES, values, len(_CHEBYSHEV_NODES) - 1)
        for values in (log_noise, log_noise + logs / n)
    )
    best, radius = np.zeros(len(n)), 1.0
    for _ in range(_ZOOMS):
        grid = np.clip(best + radius * _ZOOM_GRID[:, None], -1, 1)
        deviances = chebyshev.chebval(grid, deviance_coefs, tensor=False)
        best = grid[deviances.argmin(axis=0), np.arange(len(n))]
        radius = radius * (_ZOOM_GRID[1] - _ZOOM_GRID[0])
    noise = np.exp(chebyshev.chebval(best, noise_coefs, tensor=False))
    log_likelihood = -n / 2 * (np.log(2 * np.pi) + 1 + deviances.min(axis=0))
    return to_struct_array(
        step_variance=noise * MAX_VARIANCE_RATIO**best,
        noise_variance=noise,
        log_likelihood=log_likelihood,
    )


def _scores(series: pa.Array, step: pa.Array, noise: pa.Array) -> pa.Array:
    """Test each observation for an additive outlier and a level shift.

    Both tests come from one backward pass of the disturbance smoother (de Jong and Penzer, JASA 1998).
    """
    stack = to_matrix_stack(series, 3)
    zeros = np.zeros((len(stack), 1))
    filter_steps = [
        (zeros, zeros, zeros + 1),
        *_kalman_innovations(
            stack, step.to_numpy()[:, None], noise.to_numpy()[:, None]
        ),
    ]
    scores = []
    cumulant = zeros
    cumulant_variance = zeros

    def estimate_effect(
        contrast: np.ndarray, information: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        effect = np.where(
            information > 0, safe_divide(contrast, information, information > 0), np.nan
        )
        return effect, effect * np.sqrt(information)

    for innovation, precision, gain in reversed(filter_steps):
        scaled_innovation = innovation * precision
        spike = estimate_effect(
            scaled_innovation - gain * cumulant, precision + gain**2 * cumulant_variance
        )
        cumulant = scaled_innovation + (1 - gain) * cumulant
        cumulant_variance = precision + (1 - gain) ** 2 * cumulant_variance
        scores.append(
            np.hstack(
                [
                    estimate_effect(scaled_innovation, precision)[1],
                    *spike,
                    *estimate_effect(cumulant, cumulant_variance),
                ]
            )
        )
    columns = np.array(scores[::-1]).transpose(2, 1, 0)
    return to_struct_array(
        **{
            name: to_list_array(column, stack[:, :, 0] > 0)
            for name, column in zip(SCORE_COLUMNS, columns)
        }
    )


@dataclass(frozen=True)
class ReportedSeries:
    """Time series packed into one row each, with the grouping columns over which variances are pooled."""

    packed: DataFrame
    keys: tuple[str, ...]
    by: tuple[str, ...]
    period: str
    value: str

    @classmethod
    def of(
        cls,
        reports_df: DataFrame,
        keys: Sequence[str],
        period_col: str,
        value_col: str,
        periods: range,
        by: Sequence[str] = (),
    ) -> ReportedSeries:
        """Build from at most one row per series and integer period. ``by`` and ``keys`` together identify a series.

        Null values are dropped, as are observations outside ``periods``, which bounds the size of a series.
        A null in ``by`` forms its own group. Without ``by``, all series belong to one group.
        """
        period_sql = quoted(period_col)
        valid_df = drop_null_rows(reports_df, [value_col]).filter(
            f"{period_sql} BETWEEN {periods[0]:d} AND {periods[-1]:d}"
        )
        series_sql = f"flatten(sort_array(collect_list(array(1D, double({period_sql}), double({quoted(value_col)})))))"
        packed_df = valid_df.groupBy(*by, *keys).agg(
            *to_aliased_columns(_series=series_sql)
        )
        return cls(
            materialize(packed_df), tuple(keys), tuple(by), period_col, value_col
        )

    def variances(self) -> DataFrame:
        """Return each group's maximum-likelihood ``step_variance`` (per period), ``noise_variance`` and ``log_likelihood``.

        ``n_series`` counts the series with at least two observations, and ``n_steps`` their observations after the first.
        Groups whose series are all constant are omitted. Each task aggregates partially, so groups may be of any size.
        """
        eligible_df = self.packed.filter("size(_series) > 3")
        terms = batch_udf(
            _likelihood_terms, "squares ARRAY<DOUBLE>, logs ARRAY<DOUBLE>"
        )("_series")
        points_df = eligible_df.withColumn("_terms", terms).selectExpr(
            "*", "posexplode(_terms.squares) AS (_point, _sum)"
        )
        sum_aggs = to_aliased_columns(
            n_series="count(*)",
            n_steps="sum(size(_series) div 3 - 1)",
            squares="sum(_sum)",
            logs="sum(_terms.logs[_point])",
        )
        curve_agg = to_aliased_columns(
            _curve="sort_array(collect_list(struct(_point, squares, logs)))"
        )
        curves_df = (
            points_df.groupBy(*self.by, "_point")
            .agg(*sum_aggs)
            .groupBy(*self.by, "n_series", "n_steps")
            .agg(*curve_agg)
        )
        mle_udf = batch_udf(
            _most_likely,
            "step_variance DOUBLE, noise_variance DOUBLE, log_likelihood DOUBLE",
        )
        non_constant_df = curves_df.filter("array_min(_curve.squares) > 0")
        fitted_df = non_constant_df.withColumn(
            "_fit", mle_udf("n_steps", "_curve.squares", "_curve.logs")
        )
        return fitted_df.select(*self.by, "n_series", "n_steps", "_fit.*")

    def scores(self, variances_df: DataFrame) -> DataFrame:
        """Compute anomaly scores for each observation, using its group's row in ``variances_df``.

        ``surprise_z`` is the standardized one-step-ahead forecast error. Using the full series, ``spike`` estimates
        an additive outlier and ``shift`` a permanent level shift since the previous observation; ``spike_z`` and
        ``shift_z`` are their z-scores. The first observation of a series has only a spike, and at the last the two
        are equal. Single-observation series and groups without variances get nulls.
        """
        group_key_sql = (
            f"struct({', '.join(['true', *map(quoted, self.by)])}) AS _group"
        )
        lookup_df = variances_df.selectExpr(
            group_key_sql,
            "double(step_variance) AS _step",
            "double(noise_variance) AS _noise",
        )
        joined_df = salted_join(
            self.packed.selectExpr("*", group_key_sql),
            lookup_df,
            ["_group"],
            spread_by="_series",
        )
        score_udf = batch_udf(
            _scores, ", ".join(f"{name} ARRAY<DOUBLE>" for name in SCORE_COLUMNS)
        )
        variance_cols = to_aliased_columns(
            **{name: f"coalesce({name}, double('NaN'))" for name in ("_step", "_noise")}
        )
        scored_df = joined_df.withColumn("_fit", score_udf("_series", *variance_cols))
        return scored_df.selectExpr(
            "*", "posexplode(_fit.spike) AS (_i, _spike)"
        ).selectExpr(
            *map(quoted, (*self.by, *self.keys)),
            f"int(_series[3 * _i + 1]) AS {quoted(self.period)}",
            f"_series[3 * _i + 2] AS {quoted(self.value)}",
            *(f"nanvl(_fit.{name}[_i], NULL) AS {name}" for name in SCORE_COLUMNS),
        )
