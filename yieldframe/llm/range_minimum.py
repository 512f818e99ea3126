"""Constant-time range minimum queries using a sparse table (Bender and Farach-Colton, LATIN 2000)."""

from __future__ import annotations

import numpy as np


class SparseTable:
    """Row ``k`` stores the minimum of the ``2 ** k`` values starting at each index. Queries are vectorized."""

    def __init__(self, values: np.ndarray) -> None:
        self._minima = np.tile(values, (len(values).bit_length(), 1))
        for level in range(1, len(self._minima)):
            half = 1 << level - 1
            prev_row = self._minima[level - 1]
            self._minima[level] = np.append(
                np.minimum(prev_row[:-half], prev_row[half:]), prev_row[-half:]
            )

    def minimum(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the minimum of each range ``start:end``. Ranges must be non-empty."""
        levels = np.frexp(ends - starts)[1] - 1
        return np.minimum(
            self._minima[levels, starts], self._minima[levels, ends - (1 << levels)]
        )

    def reach_right(self, starts: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Binary search for the largest ``end`` such that no value in ``start:end`` is below the threshold."""
        ends, size = starts.copy(), self._minima.shape[1]
        for level in reversed(range(len(self._minima))):
            in_bounds = ends + (1 << level) <= size
            ends += (
                in_bounds & (self._minima[level].take(ends, mode="clip") >= thresholds)
            ) << level
        return ends

    def reach_left(self, ends: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Binary search for the smallest ``start`` such that no value in ``start:end`` is below the threshold."""
        starts = ends.copy()
        for level in reversed(range(len(self._minima))):
            candidates = starts - (1 << level)
            starts -= (
                (candidates >= 0)
                & (self._minima[level].take(candidates, mode="clip") >= thresholds)
            ) << level
        return starts
