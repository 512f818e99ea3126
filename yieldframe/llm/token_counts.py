"""Token counting with a persistent digest-keyed cache, so each distinct text is encoded once per tokenizer version."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cached_property
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    regexp_replace,
    replace,
    sha2,
    substring,
    trim,
    unhex,
)

from yieldframe.llm.arrays import lengths_to_offsets
from yieldframe.llm.frames import chunked_udf, temp_column_name, sanitize_text
from yieldframe.operators.joins import BROADCAST_ROWS, broadcast_if_small
from yieldframe.storage import is_write_complete, list_names, materialize

# Approximate size limit of each task's per-word token count cache.
MAX_CACHED_WORDS = 500_000
# Included in every version digest. Bump it whenever the normalisation or counting logic changes.
_CACHE_FORMAT_VERSION = 1
_WORDS_PER_CALL = 500
_ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
_PROBE_WORDS = ("Word", "12", "'s", "...", "́é", "語", "")


class TokenCounter:
    """Counts tokens using ``tokenizers`` for a ``.json`` file, or ``sentencepiece`` for a ``.model`` file.

    No special tokens are added, and nothing is truncated or padded. The file's content is serialized with
    the tasks, so executors do not need access to the file.
    """

    def __init__(self, tokenizer_file: str) -> None:
        self._suffix = Path(tokenizer_file).suffix
        if self._suffix not in (".json", ".model"):
            raise ValueError(f"{tokenizer_file} is neither a .json nor a .model file")
        self._content = Path(tokenizer_file).read_bytes()
        self.ignores_spacing = self._suffix == ".json" and self._splits_at_blanks(
            self._load()
        )
        library = tokenizers if self._suffix == ".json" else sentencepiece
        version_header = f"{_CACHE_FORMAT_VERSION} {library.__name__} {library.__version__} ".encode()
        self.version = hashlib.sha256(version_header + self._content).hexdigest()

    def _load(self) -> tokenizers.Tokenizer | sentencepiece.SentencePieceProcessor:
        if self._suffix == ".model":
            return sentencepiece.SentencePieceProcessor(model_proto=self._content)
        tokenizer = tokenizers.Tokenizer.from_buffer(self._content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @staticmethod
    def _splits_at_blanks(tokenizer: tokenizers.Tokenizer) -> bool:
        """Check whether the tokenizer splits on whitespace and discards it, so per-word counts can be summed."""
        added_token_chars = "".join(
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        if tokenizer.pre_tokenizer is None or set(added_token_chars) & set(
            _ASCII_WHITESPACE
        ):
            return False

        def pre_tokenize(text: str) -> list[str]:
            text = (
                tokenizer.normalizer.normalize_str(text)
                if tokenizer.normalizer
                else text
            )
            return [
                token for token, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)
            ]

        probes = product(_PROBE_WORDS, _ASCII_WHITESPACE, _PROBE_WORDS)
        return all(
            pre_tokenize(left + separator + right)
            == pre_tokenize(left) + pre_tokenize(right)
            for left, separator, right in probes
        )

    @cached_property
    def _task_state(
        self,
    ) -> tuple[
        tokenizers.Tokenizer | sentencepiece.SentencePieceProcessor, dict[str, int]
    ]:
        return self._load(), {}

    def normalised(self, text: Column) -> Column:
        """Collapse and trim whitespace if doing so cannot change the token count."""
        if not self.ignores_spacing:
            return text
        # Literal replacements are several times faster than a single regex for all whitespace.
        for char in _ASCII_WHITESPACE[1:]:
            text = replace(text, lit(char), lit(" "))
        return trim(regexp_replace(text, "  +", " "))

    @staticmethod
    def _count_words(
        tokenizer: tokenizers.Tokenizer, words: list[str]
    ) -> Iterator[tuple[str, int]]:
        """Encode the words as a single text and count the tokens that start within each word."""
        starts = [
            start
            for start, _ in tokenizer.encode(
                " ".join(words), add_special_tokens=False
            ).offsets
        ]
        return zip(
            words,
            np.diff(
                np.searchsorted(
                    starts, lengths_to_offsets([len(word) + 1 for word in words])
                )
            ).tolist(),
        )

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        tokenizer, word_cache = self._task_state
        if not self.ignores_spacing:
            options = {"add_special_tokens": False} if self._suffix == ".json" else {}
            return pa.array(
                [len(tokenizer.encode(text, **options)) for text in texts.to_pylist()],
                pa.int64(),
            )

        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
        if len(word_cache) > MAX_CACHED_WORDS:
            word_cache.clear()
        uncached_words = [word for word in vocabulary if word not in word_cache]
        for start in range(0, len(uncached_words), _WORDS_PER_CALL):
            word_cache.update(
                self._count_words(
                    tokenizer, uncached_words[start : start + _WORDS_PER_CALL]
                )
            )
        counts = np.fromiter(
            map(word_cache.__getitem__, vocabulary), np.int64, len(vocabulary)
        )
        return pa.array(
            np.diff(
                lengths_to_offsets(counts[words.indices.to_numpy()])[
                    word_lists.offsets.to_numpy()
                ]
            )
        )


class CountCache:
    """A cache of token counts, stored as Parquet under ``<folder>/<tokenizer version>/<part>``.

    Each append writes a separate part that is only read once complete, so failed or concurrent jobs are safe.
    """

    SCHEMA = "tokenizer_digest string, content_digest binary, n_tokens long"

    def __init__(self, spark: SparkSession, folder: str, version: str) -> None:
        self._spark = spark
        self._version = version
        self._folder = f"{folder}/{version}"

    def read(self, digests_df: DataFrame) -> DataFrame:
        """Return one ``content_digest, n_tokens`` row for each digest in ``digests_df`` that is cached."""
        part_paths = [
            f"{self._folder}/{name}" for name in list_names(self._spark, self._folder)
        ]
        cached_df = self._spark.read.schema(self.SCHEMA).parquet(
            *(path for path in part_paths if is_write_complete(self._spark, path))
        )
        cached_df = cached_df.filter(col("tokenizer_digest") == self._version).join(
            digests_df, "content_digest", "left_semi"
        )
        return cached_df.groupBy("content_digest").agg(
            F.min("n_tokens").alias("n_tokens")
        )

    def append(self, counts: DataFrame) -> DataFrame:
        """Write ``content_digest, n_tokens`` rows as a new part, and return them as read back from storage."""
        part_path = f"{self._folder}/counts{temp_column_name()}"
        counts.select(
            lit(self._version).alias("tokenizer_digest"), "content_digest", "n_tokens"
        ).write.parquet(part_path)
        return (
            self._spark.read.schema(self.SCHEMA)
            .parquet(part_path)
            .drop("tokenizer_digest")
        )


def _content_digest(content: Column) -> Column:
    """Return the first 128 bits of the SHA-256, made non-nullable so joins do not recompute it for a null check."""
    return coalesce(unhex(substring(sha2(content, 256), 1, 32)), lit(b""))


def _count_uncached_tokens(
    docs: DataFrame, misses_df: DataFrame, counter: TokenCounter, cache: CountCache
) -> DataFrame:
    """Count tokens once per distinct text whose digest is in ``misses_df``; cache the counts and return them."""
    content = counter.normalised(sanitize_text("text"))
    texts_df = docs.select(content.alias("content")).withColumn(
        "content_digest", _content_digest(col("content"))
    )
    n_misses = misses_df.count()
    if not n_misses:
        return misses_df.withColumn("n_tokens", lit(None).cast("long"))
    if n_misses <= BROADCAST_ROWS:
        texts_df = texts_df.join(
            broadcast(misses_df), "content_digest", "left_semi"
        ).dropDuplicates(["content_digest"])
    else:
        # Each task deduplicates map-side before the shuffle, and the join reuses that shuffle.
        texts_df = texts_df.dropDuplicates(["content_digest"]).join(
            misses_df, "content_digest", "left_semi"
        )
    return cache.append(
        texts_df.withColumn(
            "n_tokens", chunked_udf(counter.count, "long", col("content"))
        )
    )


def with_token_counts(
    docs: DataFrame, tokenizer_file: str, cache_folder: str
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` for each full ``text``, and update the cache.

    A null text is treated as empty and has no tokens. Every row gets counts, including duplicates and rows with
    a null ``doc_id``; existing columns with these two names are replaced. An empty input leaves the cache unchanged.
    Only the columns used downstream are shuffled for the join with the counts, and a small
    batch scans a large cache once, without shuffling it.
    """
    counter = TokenCounter(tokenizer_file)
    cache = CountCache(docs.sparkSession, cache_folder, counter.version)
    # Salt the join key to spread duplicate texts across partitions. Counts are replicated only for salts that occur.
    n_salts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    digest_col = temp_column_name()
    salt_col = temp_column_name()
    join_keys = {
        digest_col: _content_digest(counter.normalised(sanitize_text("text"))),
        salt_col: pmod(F.hash("doc_id"), lit(n_salts)),
    }
    keyed_df = docs.drop("n_tokens").withColumns(
        join_keys | {"n_bytes": octet_length(sanitize_text("text")).cast("long")}
    )

    salted_keys_df = materialize(
        keyed_df.select(col(digest_col).alias("content_digest"), salt_col).distinct()
    )
    digests_df = broadcast_if_small(
        salted_keys_df.select("content_digest"), salted_keys_df.count()
    )
    hits_df = materialize(cache.read(digests_df))
    misses_df = (
        salted_keys_df.select("content_digest")
        .distinct()
        .join(hits_df, "content_digest", "left_anti")
    )
    counts_df = hits_df.unionByName(
        _count_uncached_tokens(docs, materialize(misses_df), counter, cache)
    )

    salted_counts_df = salted_keys_df.join(
        counts_df, "content_digest"
    ).withColumnRenamed("content_digest", digest_col)
    return keyed_df.join(
        salted_counts_df.hint("merge"), [digest_col, salt_col], "left"
    ).drop(digest_col, salt_col)
