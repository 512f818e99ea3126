"""I-Match fingerprints, in built-in functions only.

A text is reduced to its distinct terms that are in a lexicon: those that are neither so common nor so
rare that they say nothing about it. Sorted and hashed, they give a signature that word order, repetition,
stop words and typing errors do not change (Chowdhury and others, TOIS 2002). One changed lexicon term does
change it, so further signatures use random subsets of the lexicon, some of which will lack that term
(Kolcz, Chowdhury and Alspector, KDD 2004). The thinner a subset, the larger the edits that it survives.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    find_in_set,
    lit,
    ln,
    lower,
    lpad,
    octet_length,
    pmod,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zip_with,
)

from yieldframe.functions.expressions import quoted
from yieldframe.llm.frames import (
    let,
    skew_join,
    stored,
    text_digest,
    temp_column_name,
    sanitize_text,
    with_lookup_value,
)

# The share of the lexicon behind each signature after the first, which uses all of it.
SUBSET_FRACTIONS = (2 / 3,) * 3 + (1 / 4,) * 4 + (1 / 16,) * 4 + (1 / 64,) * 4
# A lexicon of more bytes than this is joined to the terms instead of being sent to every task as a hash table.
MAX_TABLE_BYTES = 16 << 20
_SEPARATOR = "-"


def distinct_terms(text: str | Column) -> Column:
    """The distinct stretches of letters, marks and digits in a text, in lower case."""
    return array_remove(
        array_distinct(split(lower(sanitize_text(text)), r"[^\p{L}\p{M}\p{N}]+")), ""
    )


def _hash_slot(term: str | Column, n_slots: int) -> Column:
    return pmod(F.hash(term), lit(n_slots))


@dataclass(frozen=True)
class Lexicon:
    """A table with one row per ``term`` and, if that is small enough, a hash table of comma-joined terms."""

    terms: DataFrame
    slots: list[str] | None

    @classmethod
    def of(cls, terms: DataFrame, max_table_bytes: int = MAX_TABLE_BYTES) -> Lexicon:
        """From distinct terms, such as the stored ones of an earlier corpus. Only equal lexicons give equal prints."""
        n_terms, n_bytes = terms.agg(
            count("*"), F.sum(octet_length("term") + 1)
        ).first()
        if (n_bytes or 0) > max_table_bytes:
            return cls(terms, None)
        n_slots = n_terms // 4 + 1
        filled = dict(
            terms.groupBy(_hash_slot("term", n_slots))
            .agg(concat_ws(",", collect_list("term")))
            .collect()
        )
        return cls(terms, [filled.get(slot, "") for slot in range(n_slots)])

    def with_known_terms(self, docs: DataFrame, text: str, output: str) -> DataFrame:
        """Add the distinct terms of ``text`` that are in the lexicon, in any order."""
        if self.slots is not None:
            table = split(lit(" ".join(self.slots)), " ")

            def is_known(term: Column) -> Column:
                return find_in_set(term, table[_hash_slot(term, len(self.slots))]) > 0

            return docs.withColumn(output, F.filter(distinct_terms(text), is_known))
        postings = docs.select(
            text_digest(text).alias("digest"),
            explode(distinct_terms(text)).alias("term"),
        )
        known = skew_join(
            postings, self.terms.select("term"), ["term"], "digest", "inner"
        )
        by_text = known.groupBy("digest").agg(collect_set("term"))
        whole_row = to_json(struct(*map(quoted, docs.columns)))
        joined = with_lookup_value(
            docs, text_digest(text), by_text, output, spread_by=whole_row
        )
        return joined.withColumn(output, coalesce(output, array()))


def build_lexicon(
    docs: DataFrame,
    min_idf: float = math.log(5),
    max_idf: float = math.log(10_000),
    min_documents: int = 2,
    max_table_bytes: int = MAX_TABLE_BYTES,
) -> Lexicon:
    """The terms of all ``text`` values whose ``idf``, ln(rows / rows with the term), lies in the band.

    By default a term must be in at most a fifth of the rows and in at least one of 10,000, so the lexicon
    stops growing with the corpus: it has at most 10,000 times the terms of an average text. In a small corpus
    ``min_documents`` keeps one-off terms out. Null texts and repeated rows count; an empty table has no terms.
    """
    if not 0 <= min_idf <= max_idf:
        raise ValueError("The band must run from min_idf, at least 0, up to max_idf")
    postings = docs.select(explode(distinct_terms("text")).alias("term"))
    counts = postings.groupBy("term").agg(count("*").alias("n_documents"))
    weighed = counts.withColumn("idf", ln(docs.count() / col("n_documents")))
    in_band = col("idf").between(min_idf - 1e-12, max_idf + 1e-12) & (
        col("n_documents") >= min_documents
    )
    return Lexicon.of(stored(weighed.filter(in_band), "lexicon"), max_table_bytes)


def _compute_signatures(digests: Column, shares: Sequence[float]) -> Column:
    """From the digests of the sorted terms. An empty subset gives way to all terms: lacking terms is no likeness."""

    def subset(number: int, share: float) -> Column:
        drawn = F.filter(
            digests,
            lambda term: xxhash64(term, lit(number)) <= int(share * 2**64) - 2**63 - 1,
        )
        return let(drawn, lambda kept: when(size(kept) > 0, kept).otherwise(digests))

    subsets = [
        digests,
        *(subset(number, share) for number, share in enumerate(shares, start=1)),
    ]
    hashes = (xxhash64(lit(number), terms) for number, terms in enumerate(subsets))
    return lower(
        concat_ws(_SEPARATOR, *(lpad(F.hex(value), 16, "0") for value in hashes))
    )


def with_fingerprints(
    docs: DataFrame,
    lexicon: Lexicon,
    text: str = "text",
    output: str = "fingerprint",
    shares: Sequence[float] = SUBSET_FRACTIONS,
    min_terms: int = 5,
) -> DataFrame:
    """Add ``output``: the hexadecimal signatures of each whole text, under the lexicon and each of its subsets.

    A text with fewer than ``min_terms`` lexicon terms is signed by all its terms, and one without any term
    by its characters, so that short or foreign texts do not all look alike. A null text is empty. Equal texts
    get equal fingerprints, whatever their rows hold and however long they are. Every row stays, repeated ones
    too; a column named ``output`` is replaced, and an empty table gives an empty one.

    Nothing is shuffled unless the lexicon is too large for a hash table; the fingerprints are the same either way.
    """
    if min_terms < 1 or not all(0 < share <= 1 for share in shares):
        raise ValueError(
            "min_terms must be positive, and each share above 0 and at most 1"
        )
    known = temp_column_name()
    all_terms = let(distinct_terms(text), lambda terms: when(size(terms) > 0, terms))
    chosen = let(col(known), lambda terms: when(size(terms) >= min_terms, terms))
    ordered = sort_array(coalesce(chosen, all_terms, array(sanitize_text(text))))
    digests = transform(ordered, lambda term: xxhash64(term))
    fingerprint = let(digests, lambda bound: _compute_signatures(bound, shares))
    return (
        lexicon.with_known_terms(docs, text, known)
        .withColumn(output, fingerprint)
        .drop(known)
    )


def fingerprint_similarity(left: str | Column, right: str | Column) -> Column:
    """The share of two fingerprints' signatures that agree, from 0 to 1."""
    agree = zip_with(
        split(left, _SEPARATOR),
        split(right, _SEPARATOR),
        lambda one, other: one == other,
    )
    return let(agree, lambda flags: size(array_remove(flags, False)) / size(flags))
