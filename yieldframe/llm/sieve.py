"""A size-bounded Bloom filter that lets tasks drop irrelevant keys before a join or aggregation."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

# Caps a filter at 64 MB. Exceeding its capacity raises the false positive rate but never causes false negatives.
MAX_WORDS = 1 << 23
# Each of these six-bit fields of a key sets one bit, all within the single word selected by the key's higher bits.
_BIT_FIELDS, _WORD_FIELD = (0, 6, 12, 18), 24


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter: no false negatives, few false positives. Keys must be well-mixed 64-bit hashes."""

    words: np.ndarray

    @classmethod
    def of(cls, keys: DataFrame, n_keys: int, bits_per_key: int) -> BloomFilter:
        """Build a filter from about ``n_keys`` values of ``key``. Only its words are collected to the driver."""
        words = np.zeros(
            min(1 << (n_keys * bits_per_key // 64).bit_length(), MAX_WORDS), np.int64
        )
        mask_expr = " | ".join(
            f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
            for shift in _BIT_FIELDS
        )
        by_word = keys.groupBy(
            expr(f"int(shiftright(key, {_WORD_FIELD}) & {len(words) - 1}) AS place")
        )
        nonzero_words = by_word.agg(expr(f"bit_or({mask_expr}) AS bits")).toArrow()
        words[nonzero_words["place"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(words)

    def passes(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that might be in the filter."""
        keys = keys.view(np.int64)
        words = self.words.take(keys >> _WORD_FIELD & len(self.words) - 1)
        might_contain = words >> (keys & 63) & 1 == 1
        candidates = np.flatnonzero(might_contain)
        keys = keys[candidates]
        words = words[candidates]
        all_bits_set = 1
        for shift in _BIT_FIELDS[1:]:
            all_bits_set &= words >> (keys >> shift & 63)
        might_contain[candidates] = all_bits_set
        return might_contain
