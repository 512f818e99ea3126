"""Regressions with structural breaks in the intercept and trend, and constant coefficients for all other terms.

Segmenting the raw series would mistake a run of bad summers for a break. Breakpoints and coefficients are therefore
estimated jointly, as in the partial structural change model of Bai and Perron (2003): fit all terms given the
breakpoints, find the best breakpoints given the other terms' effects, and repeat while the penalised error decreases.
Each step is exact, and the search terminates because no segmentation can recur. It may converge to a local optimum.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from yieldframe.functions.expressions import (
    Expression,
    with_columns,
    to_aliased_columns,
    quoted,
)
from yieldframe.functions.linalg import (
    LeastSquares,
    batch_udf,
    to_list_array,
    to_struct_array,
)
from yieldframe.operators.regression import (
    Model,
    coefficient_struct_sql,
    collect_history_sql,
    unpack_histories,
    with_terms,
)
from yieldframe.operators.segmentation import (
    TIE_TOLERANCE,
    iter_batch_slices,
    assign_segments,
)

_FIT_SCHEMA = "break_years ARRAY<INT>, latest ARRAY<DOUBLE>, sse DOUBLE, straight ARRAY<DOUBLE>, straight_sse DOUBLE"


def _fit_given_segments(
    matrices: np.ndarray, segments: np.ndarray, break_cols: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Fit with per-segment coefficients for ``break_cols``; return the last segment's coefficients and the total SSE."""
    segment_lags = segments.max(axis=1, keepdims=True) - segments
    interactions = [
        matrices[:, :, break_cols] * (segment_lags == lag)[:, :, None]
        for lag in range(1, segment_lags.max() + 1)
    ]
    fit = LeastSquares(
        np.concatenate(
            [matrices[:, :, :-1], *interactions, matrices[:, :, -1:]], axis=2
        )
    )
    return fit.coefficients[:, : matrices.shape[2] - 1], fit.sums_of_squares()[0]


def _search_breakpoints(
    years: np.ndarray, matrices: np.ndarray, trend: int, min_rows: int, penalty: float
) -> pa.Array:
    """Search for breakpoints, starting from the no-break fit. Each group stops once its cost no longer improves."""
    row_mask = matrices[:, :, 0]
    break_cols = [0, trend]
    n_obs = row_mask.sum(axis=1)
    segments = np.ones(row_mask.shape, np.int32)
    baseline_fit = LeastSquares(matrices)
    baseline_sse = baseline_fit.sums_of_squares()[0]
    variance = baseline_sse / (n_obs - baseline_fit.rank)
    break_penalty = penalty * np.log(n_obs) * variance
    coefficients = baseline_fit.coefficients.copy()
    sse = baseline_sse.copy()
    costs = baseline_sse.copy()
    active = np.arange(len(matrices))
    while active.size:
        active_matrices = matrices[active]
        shared_coefficients = coefficients[active]
        shared_coefficients[:, break_cols] = 0
        adjusted = np.dstack(
            [
                active_matrices[:, :, break_cols],
                active_matrices[:, :, -1]
                - np.matvec(active_matrices[:, :, :-1], shared_coefficients),
            ]
        )
        new_segments = assign_segments(adjusted, min_rows, penalty, variance[active])
        new_coefficients, new_sse = _fit_given_segments(
            active_matrices, new_segments, break_cols
        )
        new_costs = new_sse + break_penalty[active] * (new_segments.max(axis=1) - 1)
        improved = new_costs < costs[active] - TIE_TOLERANCE
        active = active[improved]
        for best, candidate in (
            (segments, new_segments),
            (coefficients, new_coefficients),
            (sse, new_sse),
            (costs, new_costs),
        ):
            best[active] = candidate[improved]
    return to_struct_array(
        break_years=to_list_array(
            np.nan_to_num(years[:, 1:]).astype(np.int32), np.diff(segments, axis=1) > 0
        ),
        latest=coefficients,
        sse=sse,
        straight=baseline_fit.coefficients,
        straight_sse=baseline_sse,
    )


def fit_broken_trends(
    seasons: DataFrame,
    keys: Sequence[str],
    model: Model,
    trend: str = "trend",
    min_rows: int = 8,
    penalty: float = 3.0,
    carry: Mapping[str, Expression] | None = None,
) -> DataFrame:
    """Fit ``model`` per group in one shuffle, allowing structural breaks in the intercept and the ``trend`` term.

    Each row has the keys, ``n_obs``, ``break_years`` (the first year of each later segment), ``sse`` and ``coef``,
    which holds the last segment's coefficients so the result can be scored like any model table. ``straight_coef``
    and ``straight_sse`` come from the no-break fit. A group needs at least ``min_rows`` training rows, and more
    rows than the model has coefficients.

    Args:
        seasons: One row per group and ``year``; years may be missing.
        min_rows: Minimum number of rows per segment.
        penalty: Each break costs ``penalty`` times ln(n) times the no-break fit's residual variance. The default
            matches the Bayesian information criterion for three parameters: break year, level shift and slope change.
        carry: Additional aggregates over all of a group's rows, such as the rows to forecast.
    """
    if trend not in model.terms:
        raise ValueError(f"The model has no term {trend}")
    if min_rows < 3 or penalty < 0:
        raise ValueError(
            "A segment needs at least 3 rows, and the penalty cannot be negative"
        )
    terms = list(model.terms)
    carry = dict(carry or {})

    def fit_batch(histories: pa.Array) -> pa.Array:
        years, matrices = unpack_histories(histories, len(terms))
        trend_index = terms.index(trend) + 1
        return pa.concat_arrays(
            [
                _search_breakpoints(
                    years[batch_slice],
                    matrices[batch_slice],
                    trend_index,
                    min_rows,
                    penalty,
                )
                for batch_slice in iter_batch_slices(matrices)
            ]
        )

    histories_df = (
        with_terms(seasons, model)
        .groupBy(*keys)
        .agg(*to_aliased_columns(_history=collect_history_sql(model), **carry))
    )
    with_n_obs_df = with_columns(
        histories_df, n_obs=f"size(_history) div {len(terms) + 3}"
    )
    eligible_df = with_n_obs_df.filter(f"n_obs >= {max(min_rows, len(terms) + 2):d}")
    return eligible_df.withColumn(
        "_fit", batch_udf(fit_batch, _FIT_SCHEMA)("_history")
    ).selectExpr(
        *map(quoted, [*keys, *carry]),
        "n_obs",
        "_fit.break_years",
        f"{coefficient_struct_sql(terms, '_fit.latest')} AS coef",
        "_fit.sse",
        f"{coefficient_struct_sql(terms, '_fit.straight')} AS straight_coef",
        "_fit.straight_sse",
    )
