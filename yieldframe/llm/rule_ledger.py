"""Quality rule ledger: scan the texts once, then evaluate any filtering policy from a stored bitmask.

``write_ledger`` stores each document's measurements and one failure bit per rule. A policy is a
versioned set of rules, represented as a bitmask. Applying a policy or running a per-rule ablation reads
only the ledger's integer columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    inline,
    lit,
    struct,
    when,
)

from yieldframe.functions.linalg import to_struct_array
from yieldframe.llm.arrays import HashIndex, is_run_start, byte_view
from yieldframe.llm.frames import chunked_udf, sanitize_text, with_struct_fields
from yieldframe.llm.text import (
    CASELESS,
    STOP_WORDS,
    UPPER,
    TokenHashes,
    code_points,
    count_per_text,
    hash_spans,
    is_ascii_whitespace,
    char_class_table,
    stretches,
    words,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
MEASUREMENTS = {
    "n_words": "stretches between ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among SYMBOLS",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a window of REPEAT_WINDOW words that the text has twice or more",
    "n_lines": "lines with a word",
    "n_letters": "letters of any script",
    "n_capitals": "upper-case letters",
    "n_echo_words": "words that equal the word before",
    "n_stop_words": "words among STOP_WORDS, in any case",
}


@dataclass(frozen=True)
class Rule:
    """A SQL failure condition on the measurements. Stored ledgers depend on ``bit``, so never change or reuse it."""

    bit: int
    name: str
    fails_if: str

    @property
    def mask(self) -> Column:
        return lit(1 << self.bit).cast("long")


RULES = (
    Rule(0, "too_short", "n_words < 20"),
    Rule(1, "repeated_passages", "100 * n_repeat_words > 30 * n_words"),
    Rule(2, "many_symbols", "100 * n_symbols > 10 * n_words"),
    Rule(3, "repeated_lines", "100 * n_dup_lines > 50 * n_lines"),
    Rule(4, "shouting", "100 * n_capitals > 50 * n_letters"),
    Rule(5, "few_letters", "100 * n_letters < 50 * word_chars"),
    Rule(6, "odd_word_length", "word_chars < 2 * n_words OR word_chars > 15 * n_words"),
    Rule(7, "stutter", "100 * n_echo_words > 20 * n_words"),
    Rule(8, "no_stop_words", "n_stop_words < 2"),
    Rule(9, "under_fifty_words", "n_words < 50"),
    Rule(10, "some_repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
)


@dataclass(frozen=True)
class Policy:
    """The rules that a document must pass to be kept. Change a policy by adding a version."""

    version: str
    rules: tuple[Rule, ...]

    @property
    def mask(self) -> Column:
        return lit(sum({1 << rule.bit for rule in self.rules})).cast("long")

    def failures(self) -> Column:
        """Return a ledger row's failure bits under this policy, or null if the row predates one of its rules."""
        all_evaluated = col("evaluated_bits").bitwiseAND(self.mask) == self.mask
        return when(all_evaluated, col("failure_bits").bitwiseAND(self.mask))


BASE = Policy("base-1", RULES[:2])
STANDARD = Policy("standard-1", RULES[:8])
STRICT = Policy("strict-1", RULES)
POLICIES = (BASE, STANDARD, STRICT)


def _hash_lines(data: np.ndarray, offsets: np.ndarray) -> TokenHashes:
    """Hash the non-blank lines of each text."""
    starts, ends, counts = stretches(data != ord("\n"), offsets)
    lines = TokenHashes(hash_spans(data, starts, ends), counts)
    is_non_blank = np.logical_or.reduceat(~is_ascii_whitespace(data), starts)
    return TokenHashes(lines.values[is_non_blank], lines.tally(is_non_blank))


def _count_repeat_words(word_hashes: TokenHashes) -> np.ndarray:
    """Count the words in each text that fall in a repeated window, counting overlaps only once."""
    windows = word_hashes.windows(REPEAT_WINDOW)
    repeated = np.flatnonzero(windows.repeats()[0])
    text_indices = windows.owners()[repeated]
    n_new_words = np.where(
        is_run_start(text_indices),
        REPEAT_WINDOW,
        np.minimum(np.diff(repeated, prepend=0), REPEAT_WINDOW),
    )
    return np.bincount(text_indices, n_new_words, len(windows.counts)).astype(np.int64)


def measure_text(text: str | Column) -> Column:
    """Compute the ``MEASUREMENTS`` of a full text as a struct. All fields are 0 for a null or blank text."""
    class_lookup = char_class_table()
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))
    stop_words = HashIndex(np.sort(words(pa.array(list(STOP_WORDS))).values))

    def measure_texts(texts: pa.Array) -> pa.Array:
        (data, offsets), (codepoints, codepoint_offsets) = byte_view(
            texts
        ), code_points(texts)
        word_hashes = words(texts)
        lines = _hash_lines(data, offsets)
        char_classes = class_lookup.take(codepoints)
        return to_struct_array(
            n_words=word_hashes.counts,
            word_chars=count_per_text(
                ~is_ascii_whitespace(codepoints), codepoint_offsets
            ),
            n_symbols=count_per_text(is_symbol.take(data), offsets),
            n_dup_lines=lines.tally(lines.repeats()[1]),
            n_repeat_words=_count_repeat_words(word_hashes),
            n_lines=lines.counts,
            n_letters=count_per_text(char_classes <= CASELESS, codepoint_offsets),
            n_capitals=count_per_text(char_classes == UPPER, codepoint_offsets),
            n_echo_words=word_hashes.tally(
                ~is_run_start(word_hashes.values, word_hashes.owners())
            ),
            n_stop_words=word_hashes.tally(
                stop_words.find(words(pc.utf8_lower(texts)).values)[1]
            ),
        )

    return chunked_udf(
        measure_texts,
        ", ".join(f"{name} long" for name in MEASUREMENTS),
        sanitize_text(text),
    )


def evaluate_rules(
    measurements_df: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Set ``failure_bits`` and ``evaluated_bits`` from the measurements. Can backfill new rules on an old ledger."""
    if len({rule.bit for rule in rules if 0 <= rule.bit < 63}) < len(rules):
        raise ValueError("Every rule needs a bit of its own, from 0 to 62")
    failure_bits = sum(
        (when(F.expr(rule.fails_if), rule.mask).otherwise(0) for rule in rules),
        lit(0).cast("long"),
    )
    return measurements_df.withColumns(
        {
            "failure_bits": failure_bits,
            "evaluated_bits": Policy("all", tuple(rules)).mask,
        }
    )


def write_ledger(
    docs: DataFrame,
    path: str,
    carry: Sequence[str] = ("doc_id",),
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Write each row's ``carry`` columns, measurements and rule bits to ``path`` and return the stored table.

    ``path`` must not exist. Each row is evaluated on its ``text`` alone, so duplicate rows and null ids are
    preserved. A null or blank text has no words and fails ``too_short``. Other columns are not read, and
    there is no shuffle. Texts are never truncated, and empty input produces an empty ledger.
    """
    measurements_df = with_struct_fields(docs, measure_text("text")).select(
        *carry, *MEASUREMENTS
    )
    evaluate_rules(measurements_df, rules).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def apply_policy(ledger: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Add the columns ``policy`` (its version), ``kept`` and ``failed_rules`` (names of the rules that failed)."""
    failures = policy.failures()
    names = [
        when(failures.bitwiseAND(rule.mask) != 0, rule.name) for rule in policy.rules
    ]
    failed_rules = array_compact(array(*names).cast("array<string>"))
    return ledger.withColumns(
        {
            "policy": lit(policy.version),
            "kept": failures == 0,
            "failed_rules": failed_rules,
        }
    )


def ablate_rules(
    ledger: DataFrame, policies: Sequence[Policy] = POLICIES, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ablation metrics for each policy and rule, grouped by ``by``. An empty ledger returns no rows.

    Out of ``n_docs`` documents, the policy keeps ``n_kept`` and would keep ``n_kept_without`` without the rule.
    ``n_failed`` documents fail the rule. ``ever_with_bits`` marks the policy's rules failed by any of those
    documents, and ``always_with_bits`` the rules failed by all of them. If ``always_with_bits`` includes
    another rule's bit, this rule is redundant.
    """
    bitmask_counts = ledger.groupBy(*by, "failure_bits", "evaluated_bits").agg(
        count("*").alias("n_rows")
    )
    rule_structs = [
        struct(
            lit(policy.version).alias("policy"),
            lit(rule.name).alias("rule"),
            rule.mask.alias("bit"),
            policy.failures().alias("failures"),
        )
        for policy in policies
        for rule in policy.rules
    ]
    agg_exprs = {
        "n_docs": "sum(n_rows)",
        "n_kept": "sum(if(failures = 0, n_rows, 0))",
        "n_kept_without": "sum(if((failures & ~bit) = 0, n_rows, 0))",
        "n_failed": "sum(if((failures & bit) != 0, n_rows, 0))",
        "ever_with_bits": "bit_or(failures) FILTER (WHERE (failures & bit) != 0)",
        "always_with_bits": "bit_and(failures) FILTER (WHERE (failures & bit) != 0)",
    }
    grouped = bitmask_counts.select(
        *by, "n_rows", inline(array(*rule_structs))
    ).groupBy(*by, "policy", "rule")
    return grouped.agg(*(F.expr(expr).alias(name) for name, expr in agg_exprs.items()))
