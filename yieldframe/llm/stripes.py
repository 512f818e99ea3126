"""Count phrases with the stripes pattern: map each prefix to the counts of the words that follow it.

The pattern is from Lin and Dyer, "Data-Intensive Text Processing with MapReduce" (2010). Each chunk
of text emits partial stripes, which are then merged per prefix by summing the word counts. The stripe
of the empty prefix holds a language's unigram counts.

Each pass over the texts extends the prefixes by one word. A phrase can only be frequent if both its prefix and
its suffix (one word shorter) are frequent, so a Bloom filter of the previous pass's frequent phrases prunes
candidates before the shuffle. The filter is only an optimization: words are compared by their bytes, and counts
are exact. The previous pass has already counted the prefixes, so a chunk emits nothing for one it cannot extend.
To mitigate skew, the stripe of a hot prefix is partitioned by next word and merged across many tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline, octet_length

from yieldframe.functions.linalg import register_pickle_by_value, to_struct_array
from yieldframe.llm.arrays import (
    HashIndex,
    make_binary_array,
    byte_view,
    make_list_array,
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    release_memory,
    find_runs,
)
from yieldframe.llm.exchange import BLOCK_SCHEMA, Exchange
from yieldframe.llm.frames import iter_chunks, stored
from yieldframe.llm.sieve import BloomFilter
from yieldframe.llm.text import hash_spans, stretches

# Phrases never span a phrase delimiter; word delimiters only separate words.
PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
WORD_DELIMITERS = b" \t"
_BLOOM_BITS_PER_PHRASE = 16
# A hot prefix must account for over 1 / MAX_HOT_PREFIXES of all occurrences, which bounds their number.
MAX_HOT_PREFIXES = 1 << 20
_CHUNK_BYTES, _CHUNK_WORDS = 4 << 20, 1 << 20
_SHUFFLE_BATCH_BYTES = 8 << 20
_STRIPES_SCHEMA = "lang string, prefix string, total long, extensions array<struct<word: string, n: long, key: long>>"


def _hash_strings(strings: pa.Array) -> np.ndarray:
    data, offsets = byte_view(strings)
    return hash_spans(data, offsets[:-1], offsets[1:])


def _extend_prefix_keys(keys: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Compute phrase keys from prefix keys and next-word hashes. The empty phrase's key is its language hash."""
    return mix64(keys) + word_hashes


@dataclass(frozen=True)
class _FrequentPrefixes:
    """Task-side lookups for frequent phrases of ``length`` words: a Bloom filter and an index of hot keys."""

    length: int
    sieve: BloomFilter
    hot: HashIndex

    @classmethod
    def empty(cls) -> _FrequentPrefixes:
        return cls(0, BloomFilter(np.full(1, -1)), HashIndex(np.zeros(0, np.uint64)))

    @classmethod
    def after(
        cls, stripes: DataFrame, length: int, least_hot: int
    ) -> _FrequentPrefixes:
        """Build the lookups from the previous pass's stripes, whose prefixes are one word shorter."""
        frequent_df = stripes.select(inline("extensions"))
        n_phrases, n_occurrences = frequent_df.agg(count("*"), F.sum("n")).first()
        bloom_filter = BloomFilter.of(frequent_df, n_phrases, _BLOOM_BITS_PER_PHRASE)
        hot_keys_df = frequent_df.filter(
            col("n") > max((n_occurrences or 0) // MAX_HOT_PREFIXES, least_hot)
        ).select("key")
        return cls(
            length,
            bloom_filter,
            HashIndex(
                np.unique(hot_keys_df.toArrow()["key"].to_numpy().view(np.uint64))
            ),
        )

    def are_hot(self, keys: np.ndarray) -> np.ndarray:
        return self.hot.find(keys)[1] if self.length else np.ones(len(keys), bool)


class _EncodedChunk:
    """A chunk of texts with its words dictionary-encoded. ``vocabulary`` ends with an empty-string sentinel."""

    def __init__(self, langs: pa.Array, texts: pa.Array) -> None:
        data, offsets = byte_view(pc.ascii_lower(texts))
        class_table = np.zeros(256, np.uint8)
        class_table[list(WORD_DELIMITERS)], class_table[list(PHRASE_DELIMITERS)] = 1, 2
        byte_classes = class_table[data]
        starts, ends, counts = stretches(byte_classes == 0, offsets)
        words = make_binary_array(
            data[byte_classes == 0], lengths_to_offsets(ends - starts)
        ).dictionary_encode()
        self.codes = words.indices.to_numpy()
        self.vocabulary = pa.concat_arrays(
            [words.dictionary.cast(pa.string()), pa.array([""])]
        )
        self.word_hashes = _hash_strings(self.vocabulary)
        langs = langs.dictionary_encode()
        self.langs = langs.dictionary
        self.lang_codes = np.repeat(langs.indices.to_numpy(), counts)
        # ``room`` is the number of words from each word (inclusive) to the next phrase delimiter or end of text.
        lengths = np.diff(
            np.searchsorted(
                starts, np.sort(np.append(np.flatnonzero(byte_classes == 2), offsets))
            )
        )
        self.room = np.repeat(lengths.cumsum(), lengths) - np.arange(len(starts))

    def _keys(self, positions: np.ndarray, length: int) -> np.ndarray:
        word_hashes = (
            self.word_hashes.take(self.codes.take(positions + offset))
            for offset in range(length)
        )
        return reduce(
            _extend_prefix_keys,
            word_hashes,
            _hash_strings(self.langs).take(self.lang_codes.take(positions)),
        )

    def _candidates(
        self, positions: np.ndarray, prefixes: _FrequentPrefixes
    ) -> tuple[np.ndarray, np.ndarray]:
        """Filter consecutive ``positions`` to those that may start a longer frequent phrase, with their prefix keys."""
        length = prefixes.length
        if not length:
            return positions, self._keys(positions, length)
        # A phrase's suffix is the prefix at the next position, so each position needs only one Bloom filter lookup.
        positions = np.append(positions, positions[-1] + 1)[
            : len(self.codes) - positions[0]
        ]
        positions = positions[self.room[positions] >= length]
        keys = self._keys(positions, length)
        maybe_frequent = prefixes.sieve.passes(keys)
        candidate_indices = np.flatnonzero(
            maybe_frequent[:-1]
            & maybe_frequent[1:]
            & (self.room[positions[:-1]] > length)
        )
        return positions[candidate_indices], keys[candidate_indices]

    def stripes(
        self, positions: np.ndarray, prefixes: _FrequentPrefixes, exchange: Exchange
    ) -> pa.Table:
        """Build partial stripes of candidate next words for the prefixes at the consecutive ``positions``.

        Only the empty prefix gets a ``total`` here, as no earlier pass has counted it. Like the prefix, ``words``
        is a space-delimited string: a list would need an offset per word, and offsets compress poorly.
        """
        length = prefixes.length
        sentinel_code = len(self.vocabulary) - 1
        positions, keys = self._candidates(positions, prefixes)
        next_codes = self.codes[positions + length]
        buckets = exchange.buckets(
            keys + self.word_hashes[next_codes] * prefixes.are_hot(keys)
        )
        order = np.argsort(
            mix64(keys + buckets).view(np.int64) << sentinel_code.bit_length()
            | next_codes
        )
        positions, next_codes, buckets = (
            positions[order],
            next_codes[order],
            buckets[order],
        )
        del keys, order
        group_keys = [
            buckets,
            self.lang_codes[positions],
            *(self.codes[positions + offset] for offset in range(length)),
        ]
        entry_starts, counts = find_runs(*group_keys, next_codes)
        stripe_starts, stripe_sizes = find_runs(
            *(column[entry_starts] for column in group_keys)
        )
        bucket, lang, *prefix_codes = (
            column[entry_starts[stripe_starts]] for column in group_keys
        )
        prefix_words = [
            self.vocabulary.take(codes)
            for codes in prefix_codes or [np.full(len(stripe_starts), sentinel_code)]
        ]
        return pa.table(
            {
                "bucket": bucket,
                "lang": self.langs.take(lang),
                "prefix": pc.binary_join_element_wise(*prefix_words, " "),
                "total": (
                    np.zeros(len(stripe_starts), np.int64)
                    if length
                    else np.add.reduceat(counts, stripe_starts)
                ),
                "words": pc.binary_join(
                    make_list_array(
                        stripe_sizes, self.vocabulary.take(next_codes[entry_starts])
                    ),
                    " ",
                ),
                "counts": make_list_array(stripe_sizes, counts.astype(np.int32)),
            }
        )


def _build_total_stripes(phrases: pa.RecordBatch, exchange: Exchange) -> pa.Table:
    """Build empty stripes that carry the previous pass's phrase counts as prefix totals."""
    return pa.table(
        {
            "bucket": exchange.buckets(phrases["key"].to_numpy().view(np.uint64)),
            "lang": phrases["lang"],
            "prefix": phrases["phrase"].cast(pa.string()),
            "total": phrases["n"],
            "words": pa.nulls(len(phrases), pa.string()),
            "counts": make_list_array(
                np.zeros(len(phrases), np.int64), pa.array([], pa.int32())
            ),
        }
    )


def _merge(stripes: pa.Table, length: int, min_count: int) -> pa.Table:
    """Sum the totals and word counts of each prefix's partial stripes, and drop words below ``min_count``."""
    langs, prefixes, partial_totals, words, counts = (
        stripes[name].chunk(0) for name in stripes.column_names[1:]
    )
    lang_codes, prefix_codes = (
        column.dictionary_encode().indices.to_numpy() for column in (langs, prefixes)
    )
    group_keys = lang_codes.astype(np.int64) << 32 | prefix_codes
    _, first_indices, group_ids = np.unique(
        group_keys, return_index=True, return_inverse=True
    )
    next_words = pc.split_pattern(words, " ").flatten().dictionary_encode()
    entry_keys = (
        np.repeat(group_ids, counts.value_lengths().to_numpy()) << 32
        | next_words.indices.to_numpy()
    )
    order = np.argsort(entry_keys)
    starts, _ = find_runs(entry_keys[order])
    entry_keys = entry_keys[order[starts]]
    counts = np.add.reduceat(counts.flatten().to_numpy()[order], starts, dtype=np.int64)
    totals = np.zeros(len(first_indices), np.int64)
    np.add.at(totals, group_ids, partial_totals.to_numpy())

    is_frequent = counts >= min_count
    stripe_sizes = np.bincount(
        entry_keys[is_frequent] >> 32, minlength=len(first_indices)
    )
    is_nonempty = (totals > 0) | (stripe_sizes > 0)
    langs, prefixes, stripe_sizes = (
        langs.take(first_indices[is_nonempty]),
        prefixes.take(first_indices[is_nonempty]),
        stripe_sizes[is_nonempty],
    )
    words = next_words.dictionary.take(entry_keys[is_frequent] & 0xFFFFFFFF)
    prefix_word_hashes = (
        _hash_strings(pc.split_pattern(prefixes, " ").flatten()).reshape(-1, length).T
        if length
        else []
    )
    keys = _extend_prefix_keys(
        reduce(_extend_prefix_keys, prefix_word_hashes, _hash_strings(langs))[
            lengths_to_parent_indices(stripe_sizes)
        ],
        _hash_strings(words),
    )
    extensions = make_list_array(
        stripe_sizes,
        to_struct_array(word=words, n=counts[is_frequent], key=keys.view(np.int64)),
    )
    return pa.table(
        {
            "lang": langs,
            "prefix": prefixes,
            "total": totals[is_nonempty],
            "extensions": extensions,
        }
    )


def _partition_in_batches(
    tables: Iterable[pa.Table], exchange: Exchange
) -> Iterator[pa.RecordBatch]:
    """Buffer small tables before partitioning: each flush emits a block per bucket, and buckets grow with the input."""
    buffer = []
    for table in tables:
        buffer.append(table)
        if sum(buffered.nbytes for buffered in buffer) >= _SHUFFLE_BATCH_BYTES:
            yield exchange.deal(pa.concat_tables(buffer).combine_chunks())
            buffer.clear()
            release_memory()
    if buffer:
        yield exchange.deal(pa.concat_tables(buffer).combine_chunks())


def _run_count_pass(
    texts: DataFrame,
    prefixes: _FrequentPrefixes,
    min_count: int,
    exchange: Exchange,
    previous_pass: DataFrame | None = None,
) -> DataFrame:
    length = prefixes.length

    def iter_chunk_stripes(batch: pa.RecordBatch) -> Iterator[pa.Table]:
        chunk = _EncodedChunk(batch["lang"], batch["text"])
        for start in range(0, len(chunk.codes), _CHUNK_WORDS):
            yield chunk.stripes(
                np.arange(start, min(start + _CHUNK_WORDS, len(chunk.codes))),
                prefixes,
                exchange,
            )

    def partition_stripes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_chunks(batch["text"], _CHUNK_BYTES, len(batch))
        )
        return _partition_in_batches(
            (table for chunk in chunks for table in iter_chunk_stripes(chunk)), exchange
        )

    def partition_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _partition_in_batches(
            (_build_total_stripes(batch, exchange) for batch in batches), exchange
        )

    blocks_df = texts.mapInArrow(partition_stripes, BLOCK_SCHEMA)
    if previous_pass is not None:
        phrase_sql = "concat_ws(' ', nullif(prefix, ''), word) AS phrase"
        phrase_counts_df = previous_pass.select(
            "lang", "prefix", inline("extensions")
        ).selectExpr("lang", phrase_sql, "n", "key")
        blocks_df = blocks_df.union(
            phrase_counts_df.mapInArrow(partition_totals, BLOCK_SCHEMA)
        )
    return stored(
        exchange.deliver(
            blocks_df,
            lambda stripes: _merge(stripes, length, min_count),
            _STRIPES_SCHEMA,
        ),
        "stripes",
    )


def count_stripes(
    texts: DataFrame, max_words: int, min_count: int, bucket_bytes: int
) -> DataFrame:
    """Return the merged stripes of all frequent prefixes under ``max_words`` words, from non-null ``lang`` and ``text``.

    Each row has ``lang``, ``prefix``, ``total`` and ``extensions``: every ``word`` that follows the prefix at
    least ``min_count`` times, with its count ``n``. The empty prefix and hot prefixes span several rows,
    partitioned by word; a prefix's totals sum to its number of occurrences.
    """
    register_pickle_by_value()
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    exchange = Exchange(
        max(
            n_bytes // bucket_bytes + 1,
            texts.sparkSession.sparkContext.defaultParallelism,
        )
    )
    passes = [_run_count_pass(texts, _FrequentPrefixes.empty(), min_count, exchange)]
    for length in range(1, max_words):
        prefixes = _FrequentPrefixes.after(
            passes[-1], length, least_hot=bucket_bytes // 64
        )
        passes.append(_run_count_pass(texts, prefixes, min_count, exchange, passes[-1]))
    return reduce(DataFrame.union, passes)
