"""T-occurrence search within one block of sets: find the sets on at least T of a query's posting lists.

Implements MergeSkip and DivideSkip from Li, Lu and Lu, "Efficient Merging and Filtering
Algorithms for Approximate String Searches" (ICDE 2008). The shingles of a shared passage all have the same
posting list, so identical lists are deduplicated into one, weighted by the number of copies.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np

from yieldframe.llm.arrays import find, mix64, lengths_to_offsets
from yieldframe.llm.text import TokenHashes

# The paper's coefficient for how many lists to treat as long.
MU = 0.0085
_BITMAP_BITS_PER_TOKEN = 4


class InvertedIndex:
    """Maps each token in a block to a sorted posting list of the ids of the sets that contain it."""

    def __init__(self, sets: TokenHashes) -> None:
        self.n_sets = len(sets.counts)
        self._set_offsets = lengths_to_offsets(sets.counts)
        _, self._list_of, self._lengths = np.unique(
            sets.values, return_inverse=True, return_counts=True
        )
        self._list_offsets = lengths_to_offsets(self._lengths)
        # Lists are concatenated and encoded as ``list_id * n_sets + set_id``, so one search can probe many of them.
        self._entries = np.sort(self._list_of * self.n_sets + sets.owners())
        self._members = memoryview(self._entries % self.n_sets)
        # Among identical lists, the smallest token's list gets all the weight. Singleton lists have zero weight.
        list_hashes = np.add.reduceat(
            mix64(np.arange(self.n_sets))[self._members], self._list_offsets[:-1]
        )
        _, first_indices, n_copies = np.unique(
            list_hashes, return_index=True, return_counts=True
        )
        self._weights = np.zeros(len(list_hashes), np.int64)
        self._weights[first_indices] = n_copies * (self._lengths[first_indices] > 1)

        is_shared = self._lengths[self._list_of] > 1
        self._n_shared = sets.tally(is_shared)
        n_bitmap_words = int(self._n_shared.mean()) * _BITMAP_BITS_PER_TOKEN // 64 + 1
        word_indices, bit_indices = np.divmod(
            mix64(sets.values[is_shared]) % np.uint64(64 * n_bitmap_words),
            np.uint64(64),
        )
        self._bitmaps = np.zeros((self.n_sets, n_bitmap_words), np.uint64)
        np.bitwise_xor.at(
            self._bitmaps.ravel(),
            sets.owners()[is_shared] * n_bitmap_words + word_indices.view(np.int64),
            1 << bit_indices,
        )

    def _lists(self, query: int) -> np.ndarray:
        return self._list_of[self._set_offsets[query] : self._set_offsets[query + 1]]

    def overlap_bounds(self, query: int, candidates: np.ndarray) -> np.ndarray:
        """Return upper bounds on the overlaps. Each differing bitmap bit implies a token that only one set has."""
        hamming_distances = np.bitwise_count(
            self._bitmaps[candidates] ^ self._bitmaps[query]
        ).sum(axis=1, dtype=np.int64)
        sizes = self._n_shared[candidates], self._n_shared[query]
        return np.minimum(np.minimum(*sizes), (sum(sizes) - hamming_distances) // 2)

    def first_common(
        self, query: int, candidates: np.ndarray, prefix_length: int
    ) -> np.ndarray:
        """Return the position of the first query token each candidate shares, or ``prefix_length`` if there is none.

        Only the query's ``prefix_length`` smallest tokens are checked.
        """
        positions = np.flatnonzero(self._weights[self._lists(query)[:prefix_length]])
        has_token = find(
            self._entries,
            self._lists(query)[positions, None] * self.n_sets + candidates,
        )[1]
        return np.where(has_token, positions[:, None], prefix_length).min(
            axis=0, initial=prefix_length
        )

    def divide_skip(
        self, query: int, min_overlaps: np.ndarray, candidate_mask: bytearray
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(set id, overlap)`` for each candidate whose overlap with ``query`` meets its ``min_overlaps`` entry.

        A set with overlap T is on at least T - L lists other than the L longest. Those short lists are
        merged, and the long ones probed by binary search. The caller may clear flags in ``candidate_mask``
        between results; the merge then skips those sets too.
        """
        list_ids = self._lists(query)[self._weights[self._lists(query)] > 0]
        threshold = int(
            min_overlaps[np.frombuffer(candidate_mask, bool)].min(
                initial=self._n_shared[query] + 1
            )
        )
        if self._n_shared[query] < threshold:
            return
        list_ids = list_ids[np.argsort(-self._lengths[list_ids])]
        max_long = min(
            threshold - 1, threshold / (MU * math.log2(self._lengths[list_ids[0]]) + 1)
        )
        is_long = self._weights[list_ids].cumsum() <= max_long
        long_lists = np.sort(list_ids[is_long])
        base_keys = long_lists * self.n_sets
        long_weights = self._weights[long_lists]
        n_long = int(long_weights.sum())
        for candidate, count in self._merge_skip(
            list_ids[~is_long], threshold - n_long, candidate_mask
        ):
            if count + n_long >= min_overlaps[candidate]:
                overlap = count + int(
                    long_weights @ find(self._entries, base_keys + candidate)[1]
                )
                if overlap >= min_overlaps[candidate]:
                    yield candidate, overlap

    def _merge_skip(
        self, list_ids: np.ndarray, threshold: int, candidate_mask: bytearray
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(set id, weight)`` for each candidate whose total weight in these lists is at least ``threshold``."""
        postings = self._members
        columns = (
            self._list_offsets[list_ids],
            self._list_offsets[list_ids + 1],
            self._weights[list_ids],
        )
        heap = [
            (postings[start], start, end, weight)
            for start, end, weight in zip(*(c.tolist() for c in columns))
        ]
        heapify(heap)
        while heap:
            min_id, popped, count = heap[0][0], [], 0
            while heap and heap[0][0] == min_id:
                popped.append(heappop(heap))
                count += popped[-1][3]
            if count >= threshold:
                if candidate_mask[min_id]:
                    yield min_id, count
                next_id = candidate_mask.find(1, min_id + 1)
            else:
                # While the popped weight is below the threshold, no set before the heap's top can qualify.
                while heap and count + heap[0][3] < threshold:
                    popped.append(heappop(heap))
                    count += popped[-1][3]
                next_id = candidate_mask.find(1, heap[0][0]) if heap else -1
            if next_id < 0:
                return
            for _, position, end, weight in popped:
                position = bisect_left(postings, next_id, position, end)
                if position < end:
                    heappush(heap, (postings[position], position, end, weight))
