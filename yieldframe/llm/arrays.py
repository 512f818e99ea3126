"""NumPy helpers for ragged arrays: variable-length sequences stored contiguously in one flat array."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_GOLDEN_RATIO = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 finaliser."""
    mixed = values.astype(np.uint64) + np.uint64(_GOLDEN_RATIO)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one in any column."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal rows."""
    starts = np.flatnonzero(is_run_start(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def find(sorted_keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Binary search ``sorted_keys`` for each value and return the indices and a mask of the values found."""
    if not len(sorted_keys):
        return np.zeros(values.shape, np.int64), np.zeros(values.shape, bool)
    indices = np.minimum(np.searchsorted(sorted_keys, values), len(sorted_keys) - 1)
    return indices, sorted_keys[indices] == values


class HashIndex:
    """A faster alternative to ``find`` for frequent lookups in a fixed, sorted array of 64-bit keys.

    A hash table resolves most values with one probe. Slots with collisions fall back to binary search.
    """

    def __init__(self, keys: np.ndarray) -> None:
        self.keys = keys
        self._bits = len(keys).bit_length() + 3
        slots = self._slots(keys)
        self._places = np.zeros(1 << self._bits, np.int32)
        self._places[slots] = np.where(
            np.bincount(slots)[slots] > 1, -1, np.arange(len(keys))
        )

    def _slots(self, values: np.ndarray) -> np.ndarray:
        return (
            values.view(np.uint64) * np.uint64(_GOLDEN_RATIO)
            >> np.uint64(64 - self._bits)
        ).view(np.int64)

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each value's index in ``keys`` and a mask of the values found."""
        if not len(self.keys):
            return find(self.keys, values)
        indices = self._places.take(self._slots(values)).astype(np.int64)
        collisions = np.flatnonzero(indices < 0)
        indices[collisions] = find(self.keys, values[collisions])[0]
        return indices, self.keys.take(indices) == values


def normalized_histograms(
    parent_indices: np.ndarray, bins: np.ndarray, n_sequences: int, n_bins: int
) -> np.ndarray:
    """Return the square roots of each sequence's relative bin frequencies: a unit vector, or zeros if it is empty."""
    counts = np.bincount(parent_indices * n_bins + bins, minlength=n_sequences * n_bins)
    counts = counts.astype(np.float32).reshape(n_sequences, n_bins)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(values / 2)


def make_list_array(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from list lengths and flat values."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def byte_view(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and value offsets of an Arrow string or binary array, which must not contain nulls."""
    _, offsets, data = (binary := strings.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def make_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array whose element ``i`` holds the bytes of ``values[offsets[i]:offsets[i + 1]]``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values.ravel()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def release_memory() -> None:
    """Release unused memory to the OS. Workers are reused across tasks, and Arrow and NumPy each retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
