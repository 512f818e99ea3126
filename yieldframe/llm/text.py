"""Vectorized character, word and shingle extraction from Arrow batches of texts into flat NumPy arrays.

Words and shingles are compared by 64-bit hashes. For two texts of a million words each, the probability
of a shingle hash collision is below one in ten million.
"""

from __future__ import annotations

import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from yieldframe.llm.arrays import (
    byte_view,
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a about all an and are as at be been but by can for from had has have he her his if in is it its not of on
    or our she so that the their there they this to was we were what when which who will with would you
    als am auch auf aus bei das dass dem den der des die ein eine einer er es für hat ich im ist mit nach nicht
    noch oder sich sie sind und von war wie wir wird zu zum
    à au aux avec ce dans de du elle en est et il la le les mais ne nous ou par pas plus pour que qui se
    ses sont sur un une vous
    al como con del el esta las lo los más no o para pero por si sin sobre son su sus una y
    """.split())

# Character classes. The first three are letters.
LOWER, UPPER, CASELESS, DIGIT, SPACE, PUNCTUATION, SYMBOL = range(7)
N_CHAR_CLASSES = 7

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def char_class_table() -> np.ndarray:
    """Build a lookup table from Unicode code point to character class."""
    characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    is_letter = np.strings.isalpha(characters)
    classes = np.where(is_letter, np.uint8(CASELESS), np.uint8(SYMBOL))
    classes[is_letter & np.strings.islower(characters)] = LOWER
    classes[is_letter & np.strings.isupper(characters)] = UPPER
    classes[np.strings.isdecimal(characters)] = DIGIT
    classes[np.strings.isspace(characters)] = SPACE
    classes[[ord(char) for char in ".,;:?'\"()-¿«»–—‘’“”„…、。"]] = PUNCTUATION
    return classes


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the texts, and each text's offset into them."""
    points = np.frombuffer(
        str(byte_view(texts)[0].data, "utf-8").encode("utf-32-le"), "<u4"
    )
    return points, lengths_to_offsets(pc.utf8_length(texts).to_numpy())


def is_ascii_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes or code points that are ASCII whitespace."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def count_per_text(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values in ``mask`` between each pair of consecutive offsets."""
    counts = np.zeros(len(offsets) - 1, np.int64)
    is_nonempty = np.diff(offsets) > 0
    counts[is_nonempty] = np.add.reduceat(
        mask, offsets[:-1][is_nonempty], dtype=np.int64
    )
    return counts


def stretches(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts, ends and per-text counts of maximal runs of true values, split at text boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
    return starts, ends, np.diff(np.searchsorted(starts, offsets))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each span ``data[start:end]``, reading eight bytes at a time."""
    blocks = np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )
    lengths = ends - starts
    hashes = mix64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_spans] - 1) >> 3
    span_indices = np.repeat(long_spans, n_extra_blocks)
    block_offsets = 8 * concat_ranges(1, n_extra_blocks)
    extra_blocks = (
        blocks[starts[span_indices] + block_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_indices] - block_offsets, 8)]
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(extra_blocks ^ mix64(block_offsets)),
        lengths_to_offsets(n_extra_blocks)[:-1],
    )
    return mix64(hashes + lengths.astype(np.uint64))


class TokenHashes(NamedTuple):
    """The concatenated word or shingle hashes of a batch of texts, and the number of hashes per text."""

    values: np.ndarray
    counts: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each hash belongs to."""
        return lengths_to_parent_indices(self.counts)

    def repeats(self) -> tuple[np.ndarray, np.ndarray]:
        """Return two masks of the hashes duplicated within a text: all occurrences, and all but one of each."""
        keys = self.values + np.repeat(mix64(np.arange(len(self.counts))), self.counts)
        order = np.argsort(keys)
        match_indices = np.flatnonzero(np.diff(keys[order]) == 0)
        is_redundant = np.zeros(len(keys), bool)
        is_redundant[order[match_indices + 1]] = True
        is_repeated = is_redundant.copy()
        is_repeated[order[match_indices]] = True
        return is_repeated, is_redundant

    def tally(self, mask: np.ndarray) -> np.ndarray:
        """Count the hashes selected by ``mask`` in each text."""
        return count_per_text(mask, lengths_to_offsets(self.counts))

    def distinct(self) -> TokenHashes:
        """Deduplicate the hashes within each text."""
        keep_mask = ~self.repeats()[1]
        return TokenHashes(self.values[keep_mask], self.tally(keep_mask))

    def windows(self, width: int) -> TokenHashes:
        """Hash every sliding window of ``width`` tokens in each text, in order."""
        counts = np.maximum(self.counts - width + 1, 0)
        n_starts = max(len(self.values) - width + 1, 0)
        sums = np.zeros(n_starts, np.uint64)
        for position, multiplier in enumerate(_position_multipliers(width)):
            sums += self.values[position : position + n_starts] * multiplier
        return TokenHashes(
            mix64(sums[concat_ranges(lengths_to_offsets(self.counts)[:-1], counts)]),
            counts,
        )

    def shingles(self, width: int) -> TokenHashes:
        """Like ``windows``, but a non-empty text shorter than ``width`` yields one shingle of all its tokens."""
        full_windows = self.windows(width)
        is_short = (self.counts > 0) & (self.counts < width)
        if not is_short.any():
            return full_windows
        lengths = self.counts[is_short]
        short_hashes = self.values[
            concat_ranges(lengths_to_offsets(self.counts)[:-1][is_short], lengths)
        ]
        sums = np.add.reduceat(
            short_hashes * _position_multipliers(width)[concat_ranges(0, lengths)],
            lengths_to_offsets(lengths)[:-1],
        )
        return TokenHashes(
            np.insert(
                full_windows.values,
                lengths_to_offsets(full_windows.counts)[:-1][is_short],
                mix64(sums),
            ),
            full_windows.counts + is_short,
        )


def _position_multipliers(width: int) -> np.ndarray:
    return mix64(np.arange(width)) | np.uint64(1)


def words(texts: pa.Array) -> TokenHashes:
    """Split the texts on ASCII whitespace and hash each word without normalising it."""
    data, offsets = byte_view(texts)
    starts, ends, counts = stretches(~is_ascii_whitespace(data), offsets)
    return TokenHashes(hash_spans(data, starts, ends), counts)


def hash_normalised_words(texts: pa.Array) -> TokenHashes:
    """Lowercase the texts and hash each run of letters, combining marks and digits."""
    non_ascii_separator_pattern = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"
    data, offsets = byte_view(
        pc.utf8_lower(
            pc.replace_substring_regex(texts, non_ascii_separator_pattern, " ")
        )
    )
    is_word_byte = (data >= 0x80) | (data - ord("a") < 26) | (data - ord("0") < 10)
    starts, ends, counts = stretches(is_word_byte, offsets)
    return TokenHashes(hash_spans(data, starts, ends), counts)
