"""Collocation extraction and scoring from next-word stripes.

Everything is derived from the single ``stripes`` table. Its extensions are the candidate phrases, its
totals are the frequencies of their sub-phrases, and its maximum counts identify phrases that mostly
occur inside longer ones.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, inline, lit, row_number

from yieldframe.functions.expressions import to_aliased_columns
from yieldframe.llm.frames import skew_join, sanitize_text
from yieldframe.llm.language_id import UNDETERMINED
from yieldframe.llm.stripes import count_stripes

# The score of a phrase whose parts occur nowhere else.
PERFECT_SCORE = 1_000_000


def _sql_wide_multiply(factor: int, count_col: str) -> str:
    """Return SQL that multiplies as DECIMAL, since the product may overflow 64 bits."""
    return f"{factor:d} * CAST({count_col} AS DECIMAL(20))"


def _candidates(stripes: DataFrame) -> DataFrame:
    extensions = stripes.filter("prefix != ''").select(
        "lang", "prefix", inline("extensions")
    )
    return extensions.selectExpr(
        "lang", "concat(prefix, ' ', word) AS phrase", "n AS frequency"
    )


def _drop_subsumed_phrases(
    candidates: DataFrame, stripes: DataFrame, subsumed_percent: int
) -> DataFrame:
    """Drop phrases that mostly occur inside a longer phrase.

    A phrase is never more frequent than its sub-phrases, so only one-word extensions need checking.
    """
    right_extensions = stripes.filter("size(extensions) > 0").selectExpr(
        "lang", "prefix", "array_max(extensions.n)"
    )
    left_extensions = candidates.selectExpr(
        "lang", "substring(phrase, instr(phrase, ' ') + 1)", "frequency"
    )
    extension_counts = (
        right_extensions.union(left_extensions)
        .toDF("lang", "phrase", "n")
        .filter("contains(phrase, ' ')")
    )
    max_counts = extension_counts.groupBy("lang", "phrase").agg(
        F.max("n").alias("peak")
    )
    not_subsumed = f"peak IS NULL OR {_sql_wide_multiply(100, 'peak')} < {_sql_wide_multiply(subsumed_percent, 'frequency')}"
    return (
        candidates.join(max_counts.hint("merge"), ["lang", "phrase"], "left")
        .filter(not_subsumed)
        .drop("peak")
    )


def _find_weakest_splits(candidates: DataFrame, totals: DataFrame) -> DataFrame:
    n_words_sql = "size(split(phrase, ' '))"
    splits = candidates.selectExpr(
        "*", f"explode(sequence(1, {n_words_sql} - 1)) AS cut"
    )
    parts_sql = f"array(substring_index(phrase, ' ', cut), substring_index(phrase, ' ', cut - {n_words_sql}))"
    parts = splits.selectExpr("*", f"posexplode({parts_sql}) AS (half, prefix)")
    parts = skew_join(parts, totals, ["lang", "prefix"], "phrase")
    phrase_keys = ("lang", "phrase", "frequency")
    frequency_aggs = to_aliased_columns(
        left_frequency="max(if(half = 0, total, 0))",
        right_frequency="max(if(half = 1, total, 0))",
    )
    split_frequencies = (
        parts.repartition(*phrase_keys)
        .groupBy(*phrase_keys, "cut")
        .agg(*frequency_aggs)
    )
    score_sql = f"{_sql_wide_multiply(2 * PERFECT_SCORE, 'frequency')} DIV ({_sql_wide_multiply(1, 'left_frequency')} + right_frequency)"
    weakest_split = expr(
        f"min(struct({score_sql} AS score, cut, left_frequency, right_frequency)) AS weakest"
    )
    return (
        split_frequencies.groupBy(*phrase_keys)
        .agg(weakest_split)
        .select(*phrase_keys, "weakest.*")
    )


def score_phrases(stripes: DataFrame, subsumed_percent: int = 80) -> DataFrame:
    """Return ``lang, phrase, frequency, score, cut, left_frequency, right_frequency`` for non-subsumed phrases.

    Splitting a phrase after ``cut`` words gives two parts, scored by their Dice coefficient in integer
    millionths. A phrase's ``score`` is the minimum over its splits, with ties going to the first split. A phrase
    is dropped if a longer frequent phrase containing it is at least ``subsumed_percent`` percent as frequent.
    """
    totals = stripes.groupBy("lang", "prefix").agg(F.sum("total").alias("total"))
    return _find_weakest_splits(
        _drop_subsumed_phrases(_candidates(stripes), stripes, subsumed_percent), totals
    )


def _top_k_phrases(phrases: DataFrame, top: int, *partition_cols: str) -> DataFrame:
    window = Window.partitionBy(*partition_cols).orderBy(
        desc("score"), desc("frequency"), "phrase"
    )
    return phrases.withColumn("rank", row_number().over(window).cast("long")).filter(
        col("rank") <= top
    )


def find_collocations(
    docs: DataFrame,
    top: int = 2000,
    max_words: int = 4,
    min_count: int = 30,
    subsumed_percent: int = 80,
    bucket_bytes: int = 8 << 20,
) -> DataFrame:
    """Return each language's ``top`` phrases of 2 to ``max_words`` words that occur at least ``min_count`` times.

    Each row has the columns of ``score_phrases``, a 1-based ``rank``, and ``n_words``, the total word count
    of its ``lang``. Phrases are ranked by score, then by frequency, then by their UTF-8 bytes.

    A-Z are lowercased. Words are delimited by spaces and tabs, and phrases never span a line break or any
    of ``.,;:!?``. Every occurrence counts, including overlapping ones, those in duplicate rows, and those deep in
    a very long text, which is processed in chunks of a million words. A null text is treated as empty and a null
    ``lang`` as ``und``. No other column is read, and the result is empty if there are no frequent phrases.

    ``bucket_bytes`` is the amount of text whose stripes one task merges; it does not affect results.
    """
    if top < 1 or max_words < 2 or min_count < 1:
        raise ValueError("top and min_count must be positive, and max_words at least 2")
    lang = sanitize_text(coalesce(col("lang").cast("string"), lit(UNDETERMINED)))
    texts = docs.select(lang.alias("lang"), sanitize_text("text").alias("text"))
    stripes = count_stripes(texts, max_words, min_count, bucket_bytes)
    # Two-stage top-k: rank within salted buckets first, so no task has to sort all of a language's phrases.
    n_salt_buckets = math.isqrt(_candidates(stripes).count() // top) + 1
    phrases = score_phrases(stripes, subsumed_percent).withColumn(
        "heat", expr(f"pmod(xxhash64(phrase), {n_salt_buckets})")
    )
    top_phrases = _top_k_phrases(
        _top_k_phrases(phrases, top, "lang", "heat"), top, "lang"
    ).drop("heat")
    word_counts = (
        stripes.filter("prefix = ''")
        .groupBy("lang")
        .agg(F.sum("total").alias("n_words"))
    )
    return top_phrases.join(word_counts.hint("merge"), "lang")
