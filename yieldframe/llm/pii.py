"""Find and redact personal data with patterns and a skip-chain conditional random field.

Patterns find what has a fixed form, and those spans always stand. The field adds names, local phone and
identity numbers, and secrets, which only their context gives away. Its skip edges carry that evidence
through the document: one "Dr. Okafor" or "ada.okafor@..." marks every other "Okafor" as well.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from yieldframe.llm.arrays import is_run_start
from yieldframe.llm.frames import stratified_sample, chunked_udf, sanitize_text
from yieldframe.llm.pii_examples import generate_examples
from yieldframe.llm.pii_graph import EDGE_PRIORS, GraphBuilder
from yieldframe.llm.pii_patterns import Span, find_base_spans
from yieldframe.llm.skip_chain import ConditionalRandomField

# CRF labels. The first one means not PII.
LABELS = ("", "name", "number", "secret")
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})


def _find_base_spans_batch(texts: pa.Array) -> list[list[Span]]:
    candidate_mask = pc.match_substring_regex(texts, "[0-9@]").to_pylist()
    return [
        find_base_spans(text.as_py()) if is_candidate else []
        for text, is_candidate in zip(texts, candidate_mask)
    ]


def redact(text: str, spans: Sequence[Span]) -> str:
    """Replace each span with a placeholder such as ``[EMAIL]``. Overlapping spans merge under the first one's kind."""
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


class PiiTagger:
    """A CRF tagger trained on texts and their annotated spans. Spans whose kind is not in ``LABELS`` are ignored."""

    def __init__(self, examples: Sequence[tuple[str, Sequence[Span]]]) -> None:
        self.builder = GraphBuilder()
        texts = pa.array([text for text, _ in examples], pa.string())
        base_spans = _find_base_spans_batch(texts)
        nodes = self.builder.build(texts, base_spans)
        labels = np.zeros(len(nodes.owners), np.int64)
        position_keys = nodes.owners << 32 | nodes.starts
        for doc_index, (_, spans) in enumerate(examples):
            phone_spans = [
                ("number", start, end)
                for kind, start, end in base_spans[doc_index]
                if kind == "phone"
            ]
            for kind, start, end in (
                span for span in (*spans, *phone_spans) if span[0] in LABELS
            ):
                labels[
                    slice(
                        *np.searchsorted(
                            position_keys,
                            [doc_index << 32 | start, doc_index << 32 | end],
                        )
                    )
                ] = LABELS.index(kind)
        self.field = ConditionalRandomField.fit(
            nodes.graph, labels, len(LABELS), EDGE_PRIORS
        )

    def spans(self, texts: pa.Array) -> list[list[Span]]:
        """Return each text's base spans, then its CRF spans, ordered by kind and start. CRF spans overlap no others."""
        spans_by_doc = _find_base_spans_batch(texts)
        nodes = self.builder.build(texts, spans_by_doc)
        labels = self.field.marginals(nodes.graph).argmax(axis=0) * nodes.free
        boundaries = np.append(
            np.flatnonzero(is_run_start(labels) | ~nodes.attached), len(labels)
        )
        run_starts = boundaries[:-1]
        run_ends = boundaries[1:] - 1
        for label in range(1, len(LABELS)):
            for start, end in zip(
                run_starts[labels[run_starts] == label],
                run_ends[labels[run_starts] == label],
            ):
                spans_by_doc[nodes.owners[start]].append(
                    (LABELS[label], int(nodes.starts[start]), int(nodes.ends[end]))
                )
        return spans_by_doc


@cache
def default_tagger() -> PiiTagger:
    """Return a tagger trained on the synthetic examples. Training takes a few seconds and runs once per process."""
    return PiiTagger(generate_examples())


def fit_tagger(annotated_df: DataFrame, max_examples: int = 2000) -> PiiTagger:
    """Train a tagger on the synthetic examples plus up to ``max_examples`` rows of ``text`` and ``pii_spans``."""
    examples_df = annotated_df.select(
        "text", "pii_spans", lit(True).alias("all")
    ).dropna()
    sample = sorted(
        stratified_sample(
            examples_df, "all", max_examples, "text", "pii_spans"
        ).collect(),
        key=lambda row: row.draw,
    )
    return PiiTagger(
        generate_examples() + [(row.text, row.pii_spans) for row in sample]
    )


def with_pii_spans(docs: DataFrame, tagger: PiiTagger | None = None) -> DataFrame:
    """Add ``pii_spans``: ``kind, start, end`` of the personal data in each whole ``text``, without a shuffle.

    Offsets are code points, with the end excluded. Spans come by kind (``BASE_KINDS``, then ``LABELS``) and
    then by start; base spans of different kinds may overlap. A null or empty text has none. Each row gets
    its own result, whatever its other columns hold and however often it repeats; a column of that name is
    replaced. Texts of any length are tagged whole, labels that tie go to the earlier one, which is first of all
    "not personal", and an empty table gives an empty one.
    """
    tagger = tagger or default_tagger()

    def find_spans(texts: pa.Array) -> pa.Array:
        return pa.array(tagger.spans(texts), pa.list_(_SPAN_TYPE))

    return_type = "array<struct<kind: string, start: long, end: long>>"
    return docs.withColumn(
        "pii_spans", chunked_udf(find_spans, return_type, sanitize_text("text"))
    )


def redact_pii(docs: DataFrame, tagger: PiiTagger | None = None) -> DataFrame:
    """Redact the spans that ``with_pii_spans`` detects in ``text``. Null text and text without PII are unchanged."""
    tagger = tagger or default_tagger()

    def redact_texts(texts: pa.Array) -> pa.Array:
        texts_with_spans = zip(texts, tagger.spans(texts))
        return pa.array(
            [
                redact(text.as_py(), spans) if spans else None
                for text, spans in texts_with_spans
            ],
            pa.string(),
        )

    return docs.withColumn(
        "text",
        coalesce(chunked_udf(redact_texts, "string", sanitize_text("text")), "text"),
    )
