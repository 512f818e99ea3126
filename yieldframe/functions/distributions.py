"""Tail probabilities and quantiles of the t and F distributions, which Spark SQL lacks.

These run as vectorized Arrow UDFs on tables with one row per model or term.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import expr

from yieldframe.functions.linalg import batch_udf


def _log_gamma(values: np.ndarray) -> np.ndarray:
    unique_values, inverse_indices = np.unique(values, return_inverse=True)
    return np.array([math.lgamma(value) for value in unique_values])[inverse_indices]


def _beta_continued_fraction(x: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Evaluate the continued fraction of the incomplete beta function (DLMF 8.17.22) using Lentz's method."""
    value = np.ones_like(x)
    c = np.ones_like(x)
    d = np.zeros_like(x)
    unconverged = np.ones(len(x), dtype=bool)
    m = 0
    while unconverged.any():
        odd_term = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        m += 1
        even_term = m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m))
        for numerator in (odd_term, even_term):
            d = 1 / (1 + numerator * d + 1e-300)
            c = 1 + numerator / c + 1e-300
            value = np.where(unconverged, value * c * d, value)
        unconverged &= np.abs(c * d - 1) > 1e-15
    return 1 / value


def f_tail_values(
    f: np.ndarray, df_model: np.ndarray, df_resid: np.ndarray
) -> np.ndarray:
    """Compute P(F > f) element-wise, returning NaN where an argument is NaN or out of range."""
    valid = (f >= 0) & (df_model > 0) & (df_resid > 0)
    a = np.where(valid, df_resid, 2.0) / 2
    b = np.where(valid, df_model, 2.0) / 2
    with np.errstate(divide="ignore"):
        odds = np.where(valid, f, 1.0) * b / a
        x, one_minus_x = 1 / (1 + odds), 1 / (1 + 1 / odds)
        # The continued fraction converges quickly on one side of the mode; use symmetry for the other side.
        use_symmetry = x > (a + 1) / (a + b + 2)
        x, one_minus_x, a, b = np.where(
            use_symmetry, (one_minus_x, x, b, a), (x, one_minus_x, a, b)
        )
        log_prefactor = (
            a * np.log(x)
            + b * np.log(one_minus_x)
            + _log_gamma(a + b)
            - _log_gamma(a)
            - _log_gamma(b)
        )
    tail = np.exp(log_prefactor) / a * _beta_continued_fraction(x, a, b)
    return np.where(valid, np.where(use_symmetry, 1 - tail, tail), np.nan)


def t_critical_values(dof: np.ndarray, level: float) -> np.ndarray:
    """Solve P(|T| <= t) = ``level`` for t by bisection, once per distinct ``dof`` (degrees of freedom)."""
    unique_dof, inverse_indices = np.unique(dof, return_inverse=True)
    low = np.zeros_like(unique_dof)
    high = np.full_like(unique_dof, np.pi / 2)
    for _ in range(52):
        angle = (low + high) / 2
        too_low = (
            f_tail_values(np.tan(angle) ** 2, np.ones_like(unique_dof), unique_dof)
            > 1 - level
        )
        low = np.where(too_low, angle, low)
        high = np.where(too_low, high, angle)
    return np.where(unique_dof > 0, np.tan(high), np.nan)[inverse_indices]


def _apply_elementwise(func: Callable[..., np.ndarray], *expressions: str) -> Column:
    def distribution(*columns):
        values = func(*(column.to_numpy(zero_copy_only=False) for column in columns))
        return pa.array(values, mask=np.isnan(values))

    return batch_udf(distribution, "DOUBLE")(
        *(expr(f"double({expression})") for expression in expressions)
    )


def f_upper_tail(f: str, df_model: str, df_resid: str) -> Column:
    """Return the p-value of an F statistic."""
    return _apply_elementwise(f_tail_values, f, df_model, df_resid)


def t_two_sided_p_value(t: str, dof: str) -> Column:
    """Return the two-sided p-value of a t statistic."""
    return f_upper_tail(f"pow({t}, 2)", "1", dof)


def t_critical(dof: str, level: float = 0.95) -> Column:
    """Return the two-sided critical t value for the given confidence level."""
    return _apply_elementwise(lambda values: t_critical_values(values, level), dof)
