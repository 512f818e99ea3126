"""SentencePiece BPE encoding and decoding, using vectorised merge rounds.

The symbols of all distinct words in a chunk are stored in one flat array. Each round finds every word's
lowest-rank pair with a segmented minimum, merges the leftmost such pair in all words at once, and compacts
the array. A word is removed once it has no mergeable pairs. This matches the merge order of the
``sentencepiece`` library, so the token ids are identical. The library is only used to load the model file.

Two characters that are never adjacent in any piece cannot be merged, so words are pre-split between them.
This does not affect the ids, and also breaks text without spaces, such as Chinese, into short segments.
"""

from __future__ import annotations

import codecs
import sys
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from yieldframe.functions.linalg import to_struct_array
from yieldframe.llm.arrays import (
    HashIndex,
    is_run_start,
    make_binary_array,
    byte_view,
    make_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
)
from yieldframe.llm.frames import chunked_udf, sanitize_text, with_struct_fields
from yieldframe.llm.text import code_points

SPACE_MARKER = "▁"
# An unsplittable segment of n symbols, such as one repeated letter, can take n rounds over n symbols.
# Segments longer than this limit fall back to a heap, which applies the same merges.
MAX_ROUND_SYMBOLS = 256
_NO_PAIR = np.iinfo(np.int64).max
_ID_MASK = 0xFFFFFFFF
# Sample text used to detect models that normalise their input or use a different segmentation algorithm.
_PROBE_TEXT = "  Unbelievably   ﬁne Ｗeather,\tcafé 1234 \U0001f331 internationalisations überraschenderweise\n"


def _decode_bytes(data: bytes) -> str:
    """Decode UTF-8, replacing each malformed byte with U+FFFD."""
    codecs.register_error("replace_each_byte", lambda error: ("�", error.start + 1))
    return data.decode(errors="replace_each_byte")


class PieceModel:
    """A BPE model with byte fallback and no normalisation other than a leading space marker.

    Raises ``ValueError`` for any other model type.
    """

    def __init__(self, model_file: str) -> None:
        processor = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.begin_id = processor.bos_id()
        self.end_id = processor.eos_id()
        self.size = processor.vocab_size()
        pieces = processor.id_to_piece(list(range(self.size)))
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        self._is_byte = np.isin(np.arange(self.size), self._byte_ids)
        is_special = [
            processor.is_control(i) or processor.is_unknown(i) for i in range(self.size)
        ]
        vocab = {
            piece: i
            for i, piece in enumerate(pieces)
            if not is_special[i] and not self._is_byte[i]
        }

        surfaces = [
            (
                processor.decode([i])
                if is_special[i]
                else piece.replace(SPACE_MARKER, " ")
            ).encode()
            for i, piece in enumerate(pieces)
        ]
        for byte, i in enumerate(self._byte_ids):
            surfaces[i] = bytes([byte])
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._opens_with_mark = np.array(
            [piece.startswith(SPACE_MARKER) for piece in pieces]
        )

        # An out-of-vocabulary character maps to the symbol ``size + code point``, which never merges.
        self._letters = np.array(
            [(ord(piece), i) for piece, i in vocab.items() if len(piece) == 1]
        ).T
        ranks = np.unique(
            [-processor.get_score(i) for i in range(self.size)], return_inverse=True
        )[1].tolist()
        merges = sorted(
            (vocab[piece[:split]] << 32 | vocab[piece[split:]], ranks[i] << 32 | i)
            for piece, i in vocab.items()
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        )
        pairs, self._merges = np.array(merges, np.int64).reshape(-1, 2).T.copy()
        self._pairs = HashIndex(pairs)
        char_bigrams = {
            pair
            for piece in vocab
            for pair in pairwise(piece)
            if vocab.keys() >= set(pair)
        }
        self._joinable = HashIndex(
            np.array(
                sorted(vocab[a] << 32 | vocab[b] for a, b in char_bigrams), np.int64
            )
        )

        spans_words = any(SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in vocab)
        if spans_words or self.encode(pa.array([_PROBE_TEXT]), framed=False)[
            0
        ].as_py() != processor.encode(_PROBE_TEXT):
            raise ValueError(
                f"{model_file} is not a BPE model with byte fallback and without normalisation"
            )

    def _merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return ``rank << 32 | id`` of the merged piece for each symbol pair, or ``_NO_PAIR`` if there is none."""
        indices, found = self._pairs.find(left << 32 | right)
        return np.where(found, self._merges[indices], _NO_PAIR)

    def _merge_in_rounds(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply BPE merges to concatenated words. Each piece's id is at its start position, with -1 elsewhere."""
        result = np.full(len(symbols), -1)
        positions = np.arange(len(symbols))
        symbols = symbols.copy()
        # ``merges[i]`` is the merge candidate for symbols i and i + 1.
        merges = self._merge_of(symbols, np.roll(symbols, -1))
        while len(lengths):
            offsets = lengths_to_offsets(lengths)
            merges[offsets[1:] - 1] = _NO_PAIR
            best_pairs = np.minimum.reduceat(
                merges & ~_ID_MASK | np.arange(len(merges)), offsets[:-1]
            )
            has_merge = merges[best_pairs & _ID_MASK] != _NO_PAIR
            merge_indices = best_pairs[has_merge] & _ID_MASK
            active = np.repeat(has_merge, lengths)
            finished = np.flatnonzero(~active)
            result[positions[finished]] = symbols[finished]
            symbols[merge_indices], active[merge_indices + 1] = (
                merges[merge_indices] & _ID_MASK,
                False,
            )
            active = np.flatnonzero(active)
            symbols = symbols[active]
            merges = merges[active]
            positions = positions[active]
            lengths = lengths[has_merge] - 1
            merge_indices += lengths_to_offsets(lengths)[:-1] - offsets[:-1][has_merge]
            changed = np.concatenate([merge_indices - 1, merge_indices])
            merges[changed] = self._merge_of(
                symbols[changed], symbols.take(changed + 1, mode="wrap")
            )
        return result

    def _merge_from_heap(self, word: np.ndarray, merges: dict[int, int]) -> list[int]:
        """Apply the same merges as ``_merge_in_rounds`` to a single long word, using a heap."""
        symbols = [*word.tolist(), -1]
        next_pos = list(range(1, len(symbols) + 1))
        prev_pos = list(range(-1, len(symbols)))

        def get_candidates(*positions: int) -> list[tuple[int, int, int]]:
            pairs = (
                (pos, symbols[pos] << 32 | symbols[next_pos[pos]])
                for pos in positions
                if pos >= 0
            )
            return [
                (merges[pair] >> 32, pos, pair) for pos, pair in pairs if pair in merges
            ]

        heap = get_candidates(*range(len(word)))
        heapify(heap)
        while heap:
            _, left, pair = heappop(heap)
            right = next_pos[left]
            if symbols[left] << 32 | symbols[right] == pair:
                symbols[left], symbols[right] = merges[pair] & _ID_MASK, -1
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                for candidate in get_candidates(prev_pos[left], left):
                    heappush(heap, candidate)
        return symbols[:-1]

    def _encode_words(
        self, codepoints: np.ndarray, lengths: np.ndarray
    ) -> pa.ListArray:
        """Encode each word's code points as token ids."""
        symbol_lookup = np.arange(
            self.size, self.size + sys.maxunicode + 1, dtype=np.int32
        )
        symbol_lookup[self._letters[0]] = self._letters[1]
        symbols = symbol_lookup[codepoints].astype(np.int64)
        offsets = lengths_to_offsets(lengths)
        is_boundary = np.append(
            ~self._joinable.find(np.roll(symbols, 1) << 32 | symbols)[1], True
        )
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        segment_lengths = np.diff(bounds)
        is_short = segment_lengths <= MAX_ROUND_SYMBOLS
        in_short_segment = np.repeat(is_short, segment_lengths)
        symbols[in_short_segment] = self._merge_in_rounds(
            symbols[in_short_segment], segment_lengths[is_short]
        )
        if not is_short.all():
            merges = dict(zip(self._pairs.keys.tolist(), self._merges.tolist()))
            for start, end in zip(bounds[:-1][~is_short], bounds[1:][~is_short]):
                symbols[start:end] = self._merge_from_heap(symbols[start:end], merges)

        is_oov = symbols >= self.size
        n_ids = (symbols >= 0).astype(np.int64)
        n_ids[is_oov] = 1 + np.searchsorted(
            [0x80, 0x800, 0x10000], codepoints[is_oov], "right"
        )
        ids = np.repeat(symbols, n_ids).astype(np.int32)
        fallback_bytes = codepoints[is_oov].tobytes().decode("utf-32-le").encode()
        ids[ids >= self.size] = self._byte_ids[np.frombuffer(fallback_bytes, np.uint8)]
        return make_list_array(np.add.reduceat(n_ids, offsets[:-1]), ids)

    def encode(self, texts: pa.Array, framed: bool = True) -> pa.ListArray:
        """Encode each text as token ids, adding the BOS and EOS ids if ``framed`` is true."""
        codepoints, offsets = code_points(texts)
        non_empty = np.diff(offsets) > 0
        marker = np.uint32(ord(SPACE_MARKER))
        codepoints = np.insert(
            np.where(codepoints == ord(" "), marker, codepoints),
            offsets[:-1][non_empty],
            marker,
        )
        offsets = offsets + lengths_to_offsets(non_empty)
        is_word_start = (codepoints == marker) & is_run_start(codepoints)
        is_word_start[offsets[:-1][non_empty]] = True
        word_offsets = np.append(np.flatnonzero(is_word_start), len(codepoints))

        words = make_binary_array(codepoints, word_offsets).dictionary_encode()
        dict_bytes, dict_offsets = byte_view(words.dictionary)
        encoded = self._encode_words(
            dict_bytes.view("<u4"), np.diff(dict_offsets) // 4
        ).take(words.indices)
        ids = encoded.values.to_numpy()
        bounds = encoded.offsets.to_numpy()[np.searchsorted(word_offsets, offsets)]
        if not framed:
            return make_list_array(np.diff(bounds), ids)
        bos_eos_ids = np.tile([self.begin_id, self.end_id], len(texts))
        return make_list_array(
            np.diff(bounds) + 2, np.insert(ids, np.repeat(bounds, 2)[1:-1], bos_eos_ids)
        )

    def decode(self, sequences: pa.Array) -> pa.Array:
        """Decode each list of token ids to text. Return null if the list is null or has an out-of-range id."""
        lengths = sequences.value_lengths().fill_null(0).to_numpy()
        ids = sequences.flatten().fill_null(-1).to_numpy()
        row_indices = lengths_to_parent_indices(lengths)
        out_of_range = (ids < 0) | (ids >= self.size)
        invalid = sequences.is_null().to_numpy(zero_copy_only=False)
        invalid[row_indices[out_of_range]] = True
        ids = np.where(out_of_range, 0, ids)
        data, offsets = byte_view(self._surfaces.take(ids))
        bounds = offsets[lengths_to_offsets(lengths)]
        starts, ends = bounds[:-1].copy(), bounds[1:]
        non_empty = np.flatnonzero(np.diff(offsets))
        first_non_empty = non_empty[is_run_start(row_indices[non_empty])]
        starts[row_indices[first_non_empty]] += self._opens_with_mark[
            ids[first_non_empty]
        ]

        # Byte pieces only form a character when adjacent. Even a piece that decodes to nothing separates them.
        breaks = offsets[1:-1][self._is_byte[ids[:-1]] & (np.diff(offsets[1:]) == 0)]
        texts, data = [], data.tobytes()
        for start, end in zip(starts, ends):
            splits = [start, *breaks[(breaks > start) & (breaks < end)], end]
            texts.append(
                "".join(
                    _decode_bytes(data[left:right])
                    for left, right in zip(splits, splits[1:])
                )
            )
        return pa.array(texts, pa.string(), mask=invalid)


def encode_pieces(text: str | Column, model: PieceModel, framed: bool = True) -> Column:
    """Tokenise text without truncation. Null is treated as empty, giving only the BOS and EOS ids if ``framed``."""

    def encode(texts: pa.Array) -> pa.Array:
        return model.encode(texts, framed)

    return chunked_udf(encode, "array<int>", sanitize_text(text))


def decode_pieces(ids: str | Column, model: PieceModel) -> Column:
    """Decode an array of token ids to text. Return null if the array is null or has a null or out-of-range id."""
    return chunked_udf(
        model.decode, "string", col(ids) if isinstance(ids, str) else ids
    )


def with_round_trip(
    docs: DataFrame, model: PieceModel, packed: bool = False
) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``decoded`` (the ids decoded back to text) in one pass, without a shuffle.

    If ``packed`` is true, the ids are a single binary value of little-endian uint32s, the format training data
    loaders read. A null ``text`` is treated as empty. Rows are processed independently, regardless of duplicates
    or other columns, and existing columns with these three names are overwritten. Texts are never truncated,
    rank ties merge the leftmost pair first, and empty input produces empty output.
    """

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = model.encode(texts)
        output_ids = (
            make_binary_array(
                ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
            )
            if packed
            else ids
        )
        return to_struct_array(
            token_ids=output_ids,
            n_tokens=ids.value_lengths(),
            decoded=model.decode(ids),
        )

    schema = f"token_ids {'binary' if packed else 'array<int>'}, n_tokens long, decoded string"
    return with_struct_fields(
        docs, chunked_udf(round_trip, schema, sanitize_text("text"))
    )
