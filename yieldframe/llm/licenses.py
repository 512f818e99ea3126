"""Detect licences by Dice similarity over word bigrams, using only built-in Spark functions and no shuffle.

The Dice coefficient of sets A and T is 2 |A ∩ T| / (|A| + |T|). It can reach a threshold t only if their overlap,
and therefore the size of each set, is at least t / (2 - t) times the size of the other. This bound prunes
candidates in two stages: an overlap filter keeps only the templates that share enough bigrams with the whole
document, and a size filter compares each passage only with templates of a similar size.

Two versions of a licence may differ by a single bigram, so a template can list required phrases, usually its name
and version, that a passage must contain regardless of its score.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    flatten,
    forall,
    from_json,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from yieldframe.functions.expressions import sql_in
from yieldframe.llm.frames import let, temp_column_name, sanitize_text
from yieldframe.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES

# Equivalent spellings in licence text, mapped to their canonical form.
_SPELLING_VARIANTS = {
    "licence": "license",
    "https:": "http:",
    "non-commercial": "noncommercial",
}
_VERSION_PREFIX_PATTERN = r" v\.? ?(?=[0-9])"
# Match one identifier in an SPDX expression (the first, or one after OR or AND), without "-only" or "-or-later".
_SPDX_TAG = "spdx-license-identifier:"
_SPDX_TERM = (
    rf"(?:{_SPDX_TAG}|\G(?!\A)[ )]*(?:with +[\w.-]+[ )]*)?(?:or|and) )[ \t(]*"
    r"([\w.-]*?\w)(?:-only|-or-later|\+)?(?![\w+]|[.-]\w)"
)
# A number such as 2.1 is a single token.
_WORD = r"[\p{L}\p{N}]+(?:\.(?<=[0-9]\.)[0-9]+)?"
# Patterns that split text into paragraphs, sentences, lines, and sentences within lines.
_PASSAGE_DELIMITERS = (r"\n[^\p{L}\p{N}\n]*\n", r"[.!?]\s", r"\n", r"[.!?]\s|\n")
_MATCHES_SCHEMA = "array<struct<license: string, dice: double, n_shared: int>>"
_TEMPLATES_SCHEMA = (
    "array<struct<license: string, bigrams: array<string>, required: array<string>,"
    "length: int, anchor: string, lead: int>>"
)
_ROUNDING_TOLERANCE = 1e-9


def _normalise_text(text: Column) -> Column:
    text = lower(text)
    for variant, canonical in _SPELLING_VARIANTS.items():
        text = replace(text, lit(variant), lit(canonical))
    return let(
        regexp_replace(text, _VERSION_PREFIX_PATTERN, " version "),
        _expand_spdx_identifiers,
    )


def _expand_spdx_identifiers(text: Column) -> Column:
    """Give each identifier in an SPDX expression its own tag and end marker, so MIT-0 does not match MIT."""
    expanded = regexp_replace(text, _SPDX_TERM, f"{_SPDX_TAG} $1 spdx ")
    return when(text.contains(_SPDX_TAG), expanded).otherwise(text)


def _extract_bigrams(normalised: Column) -> Column:
    """Return the word bigrams, including duplicates. Non-alphanumeric characters separate words."""

    def to_bigrams(words: Column) -> Column:
        n_bigrams = greatest(size(words) - 1, lit(0))
        return transform(
            F.slice(words, 1, n_bigrams),
            lambda word, index: concat_ws(" ", word, words[index + 1]),
        )

    return let(regexp_extract_all(normalised, lit(_WORD), 0), to_bigrams)


def _prepare_templates(
    spark: SparkSession, templates: Sequence[Sequence[str]]
) -> list[dict]:
    """Compute each template's distinct and ``required`` bigrams, using the same expressions as for documents.

    ``length`` is the number of bigrams in the template text, ``anchor`` is the last required bigram, and ``lead``
    is the anchor's offset in the text, in bigrams.
    """
    templates_df = spark.range(1).select(
        explode(from_json(lit(json.dumps(templates)), "array<array<string>>"))
    )
    rows = templates_df.select(
        transform("col", lambda part: _extract_bigrams(_normalise_text(part)))
    ).collect()
    prepared = []
    for (name, *_), ((_, text_bigrams, *phrases),) in zip(templates, rows):
        required = [bigram for phrase in phrases for bigram in phrase]
        if not set(required) <= set(text_bigrams):
            raise ValueError(f"A required phrase of {name} is not in its wording")
        anchor_fields = (
            {"anchor": required[-1], "lead": text_bigrams.index(required[-1])}
            if required
            else {}
        )
        bigram_fields = {
            "bigrams": list(dict.fromkeys(text_bigrams)),
            "required": required,
            "length": len(text_bigrams),
        }
        prepared += (
            [{"license": name, **bigram_fields, **anchor_fields}]
            if text_bigrams
            else []
        )
    return prepared


def _has_required_bigrams(bigrams: Column, template: Column) -> Column:
    return forall(template["required"], lambda bigram: array_contains(bigrams, bigram))


def _best_match(
    bigrams: Column, templates: Column, threshold: float, min_ratio: float
) -> Column:
    """Return an array holding a passage's best template match, or an empty array if none reaches ``threshold``."""

    def is_candidate(template: Column) -> Column:
        sizes = size(bigrams), size(template["bigrams"])
        return (least(*sizes) >= min_ratio * greatest(*sizes)) & _has_required_bigrams(
            bigrams, template
        )

    def score_template(template: Column) -> Column:
        return let(
            size(array_intersect(bigrams, template["bigrams"])),
            lambda n_shared: struct(
                (-2 * n_shared / (size(bigrams) + size(template["bigrams"]))).alias(
                    "minus_dice"
                ),
                (-n_shared).alias("minus_shared"),
                template["license"].alias("license"),
            ),
        )

    scored = transform(F.filter(templates, is_candidate), score_template)
    return F.slice(
        sort_array(
            F.filter(
                scored,
                lambda match: -match["minus_dice"] >= threshold - _ROUNDING_TOLERANCE,
            )
        ),
        1,
        1,
    )


def _split_passages(text: Column, known_bigrams: Column) -> Column:
    """Return the full text, its paragraphs, sentences and lines, and each run of licence-like lines.

    A line is licence-like if at least half of its bigrams are in ``known_bigrams``. These runs isolate a
    multi-paragraph licence, or one in a comment, from the rest of a longer file.
    """

    def mask_unrelated_line(line: Column) -> Column:
        line_bigrams = array_distinct(_extract_bigrams(line))
        is_license_line = let(
            line_bigrams,
            lambda bigrams: 2 * size(array_intersect(known_bigrams, bigrams))
            >= size(bigrams),
        )
        return when(is_license_line, line).otherwise("\n")

    def split_text(full_text: Column) -> Column:
        runs = split(
            array_join(transform(split(full_text, "\n"), mask_unrelated_line), " "),
            "\n",
        )
        return concat(
            array(full_text),
            runs,
            *(split(full_text, pattern) for pattern in _PASSAGE_DELIMITERS),
        )

    return let(text, split_text)


def _anchor_windows(bigrams: Column, templates: Column) -> Column:
    """Return a template-length window of bigrams aligned on each occurrence of a template's anchor.

    These windows isolate a short notice from the rest of a longer sentence.
    """

    def extract_windows(template: Column) -> Column:
        def window_at(bigram: Column, index: Column) -> Column:
            start = index - template["lead"]
            window = F.slice(
                bigrams,
                greatest(start, lit(0)) + 1,
                template["length"] + least(start, lit(0)),
            )
            return when(bigram == template["anchor"], window)

        return array_compact(transform(bigrams, window_at))

    return flatten(transform(templates, extract_windows))


def _match_licenses(
    passages: Column, templates: Column, threshold: float, min_ratio: float
) -> Column:
    """Return the best match for each licence across all passages, sorted by shared bigram count descending."""
    bigram_sets = transform(passages, lambda passage: array_distinct(passage))
    matches = flatten(
        transform(
            bigram_sets,
            lambda bigrams: _best_match(bigrams, templates, threshold, min_ratio),
        )
    )
    ranked = sort_array(
        transform(
            matches,
            lambda match: struct(
                match["minus_shared"].alias("rank"), match.alias("match")
            ),
        )
    )["match"]

    def add_if_new(acc: Column, match: Column) -> Column:
        entry = array(
            struct(match["license"], -match["minus_dice"], -match["minus_shared"])
        ).cast(_MATCHES_SCHEMA)
        return when(array_contains(acc["license"], match["license"]), acc).otherwise(
            concat(acc, entry)
        )

    return aggregate(ranked, array().cast(_MATCHES_SCHEMA), add_if_new)


def with_licenses(
    docs: DataFrame,
    templates: Sequence[Sequence[str]] = TEMPLATES,
    threshold: float = 0.8,
    defaults: Collection[str] = (ALL_RIGHTS_RESERVED,),
) -> DataFrame:
    """Add the licences that match the full ``text`` or any paragraph, sentence, line, run of lines or window in it.

    Each template is ``(licence, text, *required phrases)``. A passage matches the template with the highest Dice
    coefficient, provided it reaches ``threshold``; ties are broken by most shared bigrams, then by licence name.
    ``licenses`` lists each matched licence once, as ``license, dice, n_shared``, sorted by ``n_shared``
    descending. Licences in ``defaults`` are included only if no other licence matches. ``license`` and ``dice``
    come from the first entry, and are null if there is no match, such as for null or empty text.

    Texts are never truncated. Rows are processed independently, regardless of other columns or duplicates.
    Existing columns with these three names are overwritten, and empty input returns an empty DataFrame.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    min_ratio = threshold / (2 - threshold) - _ROUNDING_TOLERANCE
    prepared = _prepare_templates(docs.sparkSession, templates)
    template_array = from_json(lit(json.dumps(prepared)), _TEMPLATES_SCHEMA)
    vocabulary = sorted(
        {bigram for template in prepared for bigram in template["bigrams"]}
    )
    text = _normalise_text(sanitize_text("text"))
    bigrams_col = temp_column_name()
    matches_col = temp_column_name()

    def select_candidates(known_bigrams: Column) -> Column:
        def is_candidate(template: Column) -> Column:
            min_overlap = min_ratio * size(template["bigrams"])
            return _has_required_bigrams(known_bigrams, template) & (
                size(array_intersect(known_bigrams, template["bigrams"])) >= min_overlap
            )

        return when(size(known_bigrams) > 0, F.filter(template_array, is_candidate))

    def prefer_non_defaults(matches: Column) -> Column:
        non_defaults = F.filter(
            matches, lambda match: ~match["license"].isin(*defaults)
        )
        return when(size(non_defaults) > 0, non_defaults).otherwise(matches)

    def find_matches(known_bigrams: Column) -> Column:
        def match_candidates(candidates: Column) -> Column:
            passage_bigrams = transform(
                array_distinct(_split_passages(text, known_bigrams)), _extract_bigrams
            )
            passages = concat(
                passage_bigrams, _anchor_windows(col(bigrams_col), candidates)
            )
            matches = let(
                _match_licenses(passages, candidates, threshold, min_ratio),
                prefer_non_defaults,
            )
            return when(size(candidates) > 0, matches).otherwise(
                array().cast(_MATCHES_SCHEMA)
            )

        return let(select_candidates(known_bigrams), match_candidates)

    known_bigrams = expr(
        f"array_distinct(filter({bigrams_col}, bigram -> {sql_in('bigram', vocabulary)}))"
    )
    # Wrap the scan in a generator (explode) so it runs once per row, even when the caller filters on its results.
    scan_expr = explode(array(let(known_bigrams, find_matches)))
    scanned_df = docs.withColumn(bigrams_col, _extract_bigrams(text)).withColumn(
        matches_col, scan_expr
    )
    top_match = get(matches_col, 0)
    output_columns = {
        "license": top_match["license"],
        "dice": top_match["dice"],
        "licenses": col(matches_col),
    }
    return scanned_df.withColumns(output_columns).drop(bigrams_col, matches_col)
