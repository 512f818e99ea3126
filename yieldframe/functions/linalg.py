"""Small dense problems, solved for a whole Arrow batch of groups at a time.

Spark reduces every group to an array of bounded size. These helpers turn a batch of such arrays
into one NumPy stack, with the group as its first axis, so that no Python loop runs over groups.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# A singular value below this share of the greatest counts as zero. Second moments square the
# rounding error of the rows they come from, so they need the wider margin.
ROW_TOLERANCE = 1e-12
MOMENT_TOLERANCE = 1e-9
# A sum of squares below this share of the target's own is floating-point noise.
NOISE_TOLERANCE = 1e-22


def register_pickle_by_value() -> None:
    """Have tasks carry the code they use from this package, so executors need not have it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__.partition(".")[0]])


def batch_udf(function: Callable[..., pa.Array], returns: str) -> Callable[..., Column]:
    """An Arrow UDF. It is marked non-deterministic only to keep Spark from running it again for a filter."""
    register_pickle_by_value()

    def apply(*columns: pa.Array) -> pa.Array:
        return function(*columns)

    apply.__name__ = function.__name__
    return arrow_udf(apply, returns).asNondeterministic()


def to_matrix_stack(lists: pa.Array, width: int) -> np.ndarray:
    """Row-major matrices of ``width`` columns as one stack, the short ones padded with zero rows."""
    heights = lists.value_lengths().fill_null(0).to_numpy() // width
    stack = np.zeros((len(heights), heights.max(initial=1), width))
    values = lists.flatten().to_numpy(zero_copy_only=False)
    stack[np.arange(stack.shape[1]) < heights[:, None]] = values.reshape(-1, width)
    return stack


def to_vectors(lists: pa.Array) -> np.ndarray:
    """Arrays of equal length as the rows of one matrix."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def to_moments(mean: pa.Array, covariance: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The means of a batch of summaries as a matrix, and their covariances as a stack."""
    means = to_vectors(mean)
    return means, to_vectors(covariance).reshape(*means.shape, -1)


def to_list_array(stack: np.ndarray, keep: np.ndarray | None = None) -> pa.Array:
    """One flat Arrow list per group, optionally of only the entries that ``keep`` marks."""
    flat = stack.reshape(len(stack), -1)
    keep = np.ones(flat.shape, dtype=bool) if keep is None else keep
    offsets = np.concatenate([[0], keep.sum(axis=1).cumsum()]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, flat[keep])


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """One Arrow struct per group. Fields with more than one axis become lists."""
    arrays = [
        to_list_array(field) if getattr(field, "ndim", 1) > 1 else field
        for field in fields.values()
    ]
    return pa.StructArray.from_arrays(arrays, names=list(fields))


def safe_divide(
    top: np.ndarray | float, bottom: np.ndarray, defined: np.ndarray
) -> np.ndarray:
    """``top / bottom`` where ``defined``, else 0."""
    return np.where(defined, top / np.where(defined, bottom, 1.0), 0.0)


class LeastSquares:
    """Least-norm least-squares fits of a stack of matrices ``[1, terms..., target]``.

    Only the matrices' cross products matter, so zero rows are harmless, and the short matrix from
    :func:`rows_like` gives the same fit as the rows it stands for.
    """

    def __init__(self, stack: np.ndarray, tolerance: float = ROW_TOLERANCE) -> None:
        self.x, self.y = stack[:, :, :-1], stack[:, :, -1]
        left, self.singular, right = np.linalg.svd(self.x, full_matrices=False)
        kept = self.singular > tolerance * self.singular[:, :1]
        self.rank = kept.sum(axis=1, dtype=np.int32)
        self.used = (self.x != 0).any(axis=1)
        self.basis = left * kept[:, None, :]
        # root @ root' is the pseudo-inverse of X'X; it is exactly zero for an all-zero term.
        self.root = (
            right.mT
            * safe_divide(1.0, self.singular, kept)[:, None, :]
            * self.used[:, :, None]
        )
        self.coefficients = np.matvec(self.root, np.vecmat(self.y, self.basis)) + 0.0

    def residuals(self) -> np.ndarray:
        """Actual minus fitted, row by row."""
        return self.y - np.matvec(self.basis, np.vecmat(self.y, self.basis))

    def sums_of_squares(self) -> tuple[np.ndarray, np.ndarray]:
        """Squares about the fit and about the mean; exactly 0 for a perfect fit or a constant target."""
        ones = self.x[:, :, 0]
        mean = safe_divide(
            np.vecdot(ones, self.y), np.vecdot(ones, ones), self.rank > 0
        )
        floor = NOISE_TOLERANCE * np.vecdot(self.y, self.y)
        sse, sst = (
            np.vecdot(part, part)
            for part in (self.residuals(), self.y - mean[:, None] * ones)
        )
        return np.where(sse > floor, sse, 0.0), np.where(sst > floor, sst, 0.0)

    def inverse_gram(self) -> np.ndarray:
        """The pseudo-inverse of X'X."""
        return self.root @ self.root.mT

    def condition_number(self) -> np.ndarray:
        """The greatest singular value over the least that is not zero."""
        least = np.take_along_axis(
            self.singular, np.maximum(self.rank - 1, 0)[:, None], axis=1
        )[:, 0]
        return safe_divide(self.singular[:, 0], least, self.rank > 0)

    def held_out_errors(self) -> np.ndarray:
        """Predicted minus actual for each row, had it been left out of the fit.

        Usually that is the residual scaled by the row's leverage. A row of leverage 1 alone pins
        down one direction of the coefficients, and without it the least-norm fit drops that part.
        """
        slack = 1 - np.vecdot(self.basis, self.basis)
        alone = slack < 1e-11
        direction = self.basis @ self.root.mT
        dropped = safe_divide(
            np.matvec(direction, self.coefficients),
            np.vecdot(direction, direction),
            alone,
        )
        return -(dropped + safe_divide(self.residuals(), slack, ~alone))


def std_and_correlation(
    mean: np.ndarray, covariance: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Standard deviations and correlations; both are 0 for a column that is constant but for noise."""
    spread = np.sqrt(np.maximum(np.diagonal(covariance, axis1=-2, axis2=-1), 0))
    varies = spread > ROW_TOLERANCE * np.abs(mean)
    scale = safe_divide(1.0, spread, varies)
    return spread * varies, covariance * scale[..., :, None] * scale[..., None, :]


def rows_from_moments(
    count: np.ndarray, mean: np.ndarray, covariance: np.ndarray
) -> np.ndarray:
    """Short matrices ``[1, columns...]`` with the cross products of any rows that have these moments."""
    spread, correlation = std_and_correlation(mean, covariance)
    variances, directions = np.linalg.eigh(correlation)
    lengths = np.sqrt(np.where(variances > 1e-13, variances, 0.0))
    stack = np.zeros((len(mean), mean.shape[1] + 1, mean.shape[1] + 1))
    stack[:, 0, 0], stack[:, 0, 1:] = 1.0, mean
    stack[:, 1:, 1:] = lengths[:, :, None] * directions.mT * spread[:, None, :]
    return stack * np.sqrt(count)[:, None, None]
