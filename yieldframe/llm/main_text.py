"""Extract the main text of web pages with two-pass, rule-based block classification (after Pomikálek, 2011).

The first pass is context-free: it labels each block by length, link density and stop-word density, and resolves
only the clear cases. The second pass resolves the ambiguous blocks, mostly short ones, from their nearest
resolved neighbours. Every visible block goes through both passes. The region that ``page_marks`` assigns to a
block adjusts the first-pass thresholds, which are more lenient inside the article than outside it.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from yieldframe.llm.frames import chunked_udf, sanitize_text
from yieldframe.llm.html_blocks import HEADING_TAGS, Block, parse_blocks
from yieldframe.llm.page_marks import (
    ARTICLE,
    BESIDE,
    FURNITURE,
    UNMARKED,
    classify_block_regions,
)
from yieldframe.llm.text import STOP_WORDS

# Final labels. An INSET block, such as an advert, is dropped like a BAD one, but the main text may continue past it.
GOOD, BAD, INSET = "good", "bad", "inset"
# Ambiguous labels. A STRAY block looks like prose but is outside the article.
NEAR_GOOD = "near good"
SHORT = "short"
STRAY = "stray"

# Sales calls to action, and advert labels in English, German, French and Spanish.
_AD_PHRASE_PATTERN = re.compile(
    r"\b(?:(?:buy|order|shop|subscribe) (?:now|today)|free shipping|[0-9]{1,2} ?% off"
    r"|advertisement|sponsored|anzeige|werbung|publicité|publicidad)\b"
)
_SENTENCE_END = re.compile(r"[.!?…。！？؟।][\"'”’»」)]?$")
_TEXT_WORD = re.compile(r"\w+")


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for the first pass. Lengths are in characters; densities are fractions."""

    short_length: int = 70
    long_length: int = 140
    low_stop_density: float = 0.10
    high_stop_density: float = 0.15
    max_link_density: float = 0.25
    max_article_link_density: float = 0.6
    stop_words: frozenset[str] = STOP_WORDS


def _classify_by_text(
    block: Block, in_article: bool, rules: BlockRules, unknown_language: bool
) -> str:
    """Label a block by its length, link density and stop-word density.

    Inside the article, low stop-word density makes a block ambiguous rather than bad, unless it is an advert.
    The same applies to high link density in the headline or in a sentence that also has non-link text.
    With ``unknown_language``, the page's stop words are not known, so sentence-ending punctuation identifies prose.
    """
    if block.link_density > (
        rules.max_article_link_density if in_article else rules.max_link_density
    ):
        is_sentence = (
            block.box.tag == "p"
            and block.plain_length
            and _SENTENCE_END.search(block.text[-2:])
        )
        return SHORT if in_article and (block.box.tag == "h1" or is_sentence) else BAD
    if "©" in block.text and not in_article:
        return BAD
    lower_text = block.text.lower()
    is_short = len(block.text) < rules.short_length
    words = _TEXT_WORD.findall(lower_text)
    stop_density = sum(map(rules.stop_words.__contains__, words)) / max(len(words), 1)
    if unknown_language and not is_short and _SENTENCE_END.search(block.text[-2:]):
        return GOOD if len(block.text) >= rules.long_length else NEAR_GOOD
    if (
        in_article
        and not stop_density
        and not block.holder.in_code
        and block.box.tag not in HEADING_TAGS
    ):
        is_banner = block.box.tag == "div" and not is_short and not unknown_language
        if is_banner or (
            len(block.text) < 2 * rules.long_length
            and _AD_PHRASE_PATTERN.search(lower_text)
        ):
            return INSET
    if is_short:
        return SHORT
    if stop_density >= rules.high_stop_density and len(block.text) >= rules.long_length:
        return GOOD
    return NEAR_GOOD if stop_density >= rules.low_stop_density or in_article else BAD


def classify_block(
    block: Block, region: str, rules: BlockRules, unknown_language: bool = False
) -> str:
    """Run the first pass: label a block using only its own text and its ``region``."""
    if region == FURNITURE:
        return INSET
    label = _classify_by_text(block, region == ARTICLE, rules, unknown_language)
    if region == BESIDE:
        return STRAY if label in (GOOD, NEAR_GOOD) else INSET
    return GOOD if block.box.tag == "h1" and not block.link_density else label


def _context_scores(
    blocks: list[Block], labels: list[str], has_article: bool
) -> list[int]:
    """Score each block from the blocks that precede it, back to the nearest resolved one.

    The score is 2 after a good block in the same container or after the article boundary, 1 after any other good
    block or an intervening near-good one, and 0 otherwise. A ``STRAY`` block scores 1 after article content.
    """
    scores = []
    current_score = 2 * has_article
    container = None
    at_boundary = True
    for block, label in zip(blocks, labels):
        shares_container = container is not None and container is block.box.parent
        scores.append(
            int(current_score and not at_boundary)
            if label == STRAY
            else current_score + shares_container
        )
        if label == GOOD or (label == NEAR_GOOD and has_article):
            current_score, container, at_boundary = (
                (2, None, False) if has_article else (1, block.box.parent, False)
            )
        elif label == BAD:
            current_score, container = 0, None
        elif label == NEAR_GOOD:
            current_score = max(current_score, 1)
    return scores


def classify_by_context(
    blocks: list[Block], labels: list[str], has_article: bool
) -> list[bool]:
    """Run the second pass: return whether to keep each block. ``has_article`` means an article region was found.

    A near-good block needs a context score from one side, unless it is in the article. A short or stray block needs
    a score from both sides, or a high score from one; a short heading needs one only from the text that follows.
    """
    scores_before = _context_scores(blocks, labels, has_article)
    scores_after = _context_scores(blocks[::-1], labels[::-1], has_article)[::-1]
    min_scores = {GOOD: 0, NEAR_GOOD: 0 if has_article else 1, SHORT: 2, STRAY: 2}
    return [
        label in min_scores
        and before + after * (1 + (label == SHORT and block.box.tag in HEADING_TAGS))
        >= min_scores[label]
        for block, label, before, after in zip(
            blocks, labels, scores_before, scores_after
        )
    ]


def extract_main_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Return a page's content blocks in document order, joined by blank lines."""
    elements, blocks = parse_blocks(html)

    def is_prose(block: Block, unknown_language: bool = True) -> bool:
        return _classify_by_text(block, False, rules, unknown_language) in (
            GOOD,
            NEAR_GOOD,
        )

    regions = classify_block_regions(
        elements, blocks, is_prose, rules.short_length, rules.long_length
    )
    block_regions = list(zip(blocks, regions))
    unknown_language = not any(
        region in (ARTICLE, UNMARKED) and is_prose(block, False)
        for block, region in block_regions
    )
    keep_mask = classify_by_context(
        blocks,
        [
            classify_block(block, region, rules, unknown_language)
            for block, region in block_regions
        ],
        ARTICLE in regions,
    )
    return "\n\n".join(block.text for block, keep in zip(blocks, keep_mask) if keep)


def with_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Add ``text``, the main text of ``html``, and ``n_chars``, its length in code points, without a shuffle.

    The text is empty if the page is null, empty or all boilerplate. Malformed or truncated markup is parsed on a
    best-effort basis. Rows are processed independently, regardless of other columns or duplicates. Existing
    columns with these two names are overwritten. Pages are never truncated, and empty input returns an empty
    DataFrame.
    """

    def extract_batch(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [extract_main_text(html, rules) for html in htmls.to_pylist()], pa.string()
        )

    extracted_df = pages.withColumn(
        "text", chunked_udf(extract_batch, "string", sanitize_text("html"))
    )
    return extracted_df.withColumn("n_chars", length("text").cast("long"))
