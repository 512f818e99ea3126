"""Build the skip-chain CRF graph for a batch of texts (Sutton and McCallum, 2004).

A token is a run of letters and digits. Tokens that contain an uppercase letter or a digit, or are in an email
local part, become nodes; all others are treated as non-PII and only provide context. Chain edges connect
adjacent nodes. Skip edges connect the *mentions* of a word anywhere in a document: the nodes that differ
only by case or a trailing s.

A feature or neighbour shared by several mentions is counted only for the first. Skip edges propagate it
to the others, so many uninformative mentions cannot outweigh one with a strong PII cue.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from yieldframe.llm.arrays import (
    HashIndex,
    find,
    mix64,
    lengths_to_parent_indices,
    concat_ranges,
    find_runs,
)
from yieldframe.llm.pii_patterns import Span
from yieldframe.llm.skip_chain import NO_FEATURE, Graph
from yieldframe.llm.text import (
    DIGIT,
    LOWER,
    STOP_WORDS,
    UPPER,
    code_points,
    hash_spans,
    char_class_table,
    stretches,
)

# Frequent given names that are not also ordinary words.
GIVEN_NAMES = """
    Ahmed Alice Andrea Anna Antonio Barbara Carlos Carmen Claire Daniel David Elena Elizabeth Emma Fatima
    Francisco François Isabel James Jane Javier Jennifer John José Joseph Juan Julia Jürgen Klaus Laura Linda
    Lucía Manuel Maria María Marie Mary Michael Michel Mohammed Monika Nicolas Patricia Paul Peter Pierre Richard
    Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula William Wolfgang
""".split()
TITLES = "Dr Frau Herr Herrn Madame Mme Monsieur Mr Mrs Ms Mx Prof Señor Señora Sr Sra".split()
# Prefixes that mark the following given name as part of a place name.
PLACE_PREFIXES = (
    "Cape Fort Lake Mount Port Puerto Saint Sainte San Sankt Santa Santo São St".split()
)
# Prior penalty for label disagreement, by edge type: across a space, across joining punctuation, between mentions.
EDGE_PRIORS = (1.0, 1.0, 12.0)
_JOINING_GAPS = ("-", ".", "/", "'", "’", "_", ") ")
# Token zones: free text, an email local part, a phone number, or any other part of a base span.
_FREE, _MAILBOX, _PHONE, _FIXED = range(4)
_HAS_DIGIT = 1 << DIGIT
_HAS_UPPER = 1 << UPPER
_HAS_LOWER = 1 << LOWER
_LENGTH_BUCKETS = (1, 2, 3, 4, 6, 8, 12, 19)
_MIN_MENTION_LENGTH = 3


@dataclass(frozen=True)
class TokenGraph:
    """A graph with each node's document index and span within that document."""

    graph: Graph
    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    # Per node: whether it is outside all base spans, and whether it can share a span with the previous node.
    free: np.ndarray
    attached: np.ndarray


def _lowercase_bytes(texts: pa.Array) -> np.ndarray:
    """Return the low byte of each lowercased code point, which is enough to distinguish words within one script."""
    return code_points(pc.utf8_lower(texts))[0].astype(np.uint8)


def _build_vocabulary(strings: Iterable[str]) -> HashIndex:
    texts = pa.array(list(strings), pa.string())
    offsets = code_points(texts)[1]
    return HashIndex(
        np.unique(hash_spans(_lowercase_bytes(texts), offsets[:-1], offsets[1:]))
    )


def _mark_span_zones(
    codepoints: np.ndarray, offsets: np.ndarray, spans: Sequence[Sequence[Span]]
) -> np.ndarray:
    zones = np.full(len(codepoints), _FREE, np.uint8)
    for offset, doc_spans in zip(offsets, spans):
        for kind, start, end in doc_spans:
            start, end = offset + start, offset + end
            zones[start:end] = _PHONE if kind == "phone" else _FIXED
            if kind == "email":
                zones[start : start + np.argmax(codepoints[start:end] == ord("@"))] = (
                    _MAILBOX
                )
    return zones


def _first_occurrence_indices(keys: np.ndarray) -> np.ndarray:
    return np.sort(np.unique(keys, return_index=True)[1])


class _Tokens:
    """All tokens in a batch of texts. ``nodes`` holds the indices of the tokens that the CRF labels."""

    def __init__(
        self, texts: pa.Array, spans: Sequence[Sequence[Span]], class_table: np.ndarray
    ) -> None:
        codepoints, self.offsets = code_points(texts)
        char_classes = class_table.take(codepoints)
        self.folded = _lowercase_bytes(texts)
        self.starts, self.ends, counts = stretches(char_classes <= DIGIT, self.offsets)
        self.owners, self.zones = (
            lengths_to_parent_indices(counts),
            _mark_span_zones(codepoints, self.offsets, spans)[self.starts],
        )
        self.words = hash_spans(self.folded, self.starts, self.ends)
        self.document_salts = np.repeat(mix64(np.arange(len(texts))), counts)
        class_bits = np.bitwise_or.reduceat(
            np.uint8(1) << char_classes, self.starts
        ) & (_HAS_DIGIT | _HAS_UPPER | _HAS_LOWER)
        self.cases = class_bits << 1 | (char_classes[self.starts] == UPPER)
        self.numeric = class_bits & _HAS_DIGIT > 0
        # The shape includes a length bucket only for tokens that contain a digit.
        self.shapes = (
            self.numeric * np.searchsorted(_LENGTH_BUCKETS, self.ends - self.starts)
            << 8
            | self.cases
        )

        # Two identical capitalised words in a row are a repetition, not a first and last name.
        is_repeated = (self.words[:-1] == self.words[1:]) & (
            self.starts[1:] - self.ends[:-1] == 1
        )
        capitalised = class_bits & _HAS_UPPER > 0
        capitalised[1:] &= ~is_repeated
        capitalised[:-1] &= ~is_repeated
        self.nodes = np.flatnonzero(
            (self.zones != _FIXED)
            & (capitalised | self.numeric | (self.zones == _MAILBOX))
        )

    def near(
        self, values: np.ndarray, offset: int, default: np.ndarray | int = 0
    ) -> np.ndarray:
        """Return the value of the token at ``offset`` from each node, or ``default`` if it is outside the document."""
        indices = np.clip(self.nodes + offset, 0, len(self.starts) - 1)
        in_bounds = (indices == self.nodes + offset) & (
            self.owners[indices] == self.owners[self.nodes]
        )
        return np.where(in_bounds, values[indices], default)

    def gaps(self) -> tuple[np.ndarray, np.ndarray]:
        """Return hashes of the whitespace and punctuation before and after each node."""
        doc_indices = self.owners[self.nodes]
        return (
            hash_spans(
                self.folded,
                self.near(self.ends, -1, self.offsets[doc_indices]),
                self.starts[self.nodes],
            ),
            hash_spans(
                self.folded,
                self.ends[self.nodes],
                self.near(self.starts, 1, self.offsets[doc_indices + 1]),
            ),
        )

    def also_in_lower_case(self) -> np.ndarray:
        """Return whether each node's word also appears in lowercase in the same document."""
        keys = self.words + self.document_salts
        return find(
            np.sort(keys[(self.cases == _HAS_LOWER << 1) & (self.zones == _FREE)]),
            keys[self.nodes],
        )[1]

    def mention_keys(self) -> np.ndarray:
        """Return a key per node that is shared by all mentions of the same word in a document."""
        starts = self.starts[self.nodes]
        ends = self.ends[self.nodes]
        stems = hash_spans(
            self.folded, starts, ends - (self.folded[ends - 1] == ord("s"))
        )
        return stems + self.document_salts[self.nodes]

    def spans(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's start and end offsets in its document, including parentheses around an area code."""
        starts = self.starts[self.nodes]
        ends = self.ends[self.nodes]
        doc_starts = self.offsets[self.owners[self.nodes]]
        has_open_paren = (starts > doc_starts) & (self.folded[starts - 1] == ord("("))
        has_close_paren = (ends < self.offsets[self.owners[self.nodes] + 1]) & (
            self.folded.take(ends, mode="clip") == ord(")")
        )
        in_parens = self.numeric[self.nodes] & has_open_paren & has_close_paren
        return starts - doc_starts - in_parens, ends - doc_starts + in_parens


def _build_skip_edges(
    nodes: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Connect nodes with the same key in a binary tree, which needs few edges and keeps paths between mentions short."""
    order = np.argsort(keys, kind="stable")
    nodes, (run_starts, n_mentions) = nodes[order], find_runs(keys[order])
    ranks = concat_ranges(0, n_mentions)
    parents = np.repeat(run_starts, n_mentions) + (ranks - 1) // 2
    return nodes[parents[ranks > 0]], nodes[ranks > 0]


class GraphBuilder:
    """Builds graph nodes, features and edges from texts and their base spans."""

    def __init__(self) -> None:
        self._kind_of = char_class_table()
        self._stop_words, self._given_names, self._titles = map(
            _build_vocabulary, (STOP_WORDS, GIVEN_NAMES, TITLES)
        )
        self._place_prefixes = _build_vocabulary(PLACE_PREFIXES)
        self._space = _build_vocabulary(" ")
        self._joining_gaps = _build_vocabulary(_JOINING_GAPS)

    def _features(
        self,
        tokens: _Tokens,
        gap_before: np.ndarray,
        gap_after: np.ndarray,
        is_common: np.ndarray,
    ) -> np.ndarray:
        """Return a hashed feature per template and node. Every template includes the node's case and digit pattern."""
        words = tokens.words
        cases = tokens.cases
        shapes = tokens.shapes
        near = tokens.near
        word, case, shape, zone = (
            values[tokens.nodes] for values in (words, cases, shapes, tokens.zones)
        )
        prev_word = near(words, -1)
        next_word = near(words, 1)

        def is_given_name(offset: int) -> np.ndarray:
            return (
                self._given_names.find(near(words, offset))[1]
                & ~self._place_prefixes.find(near(words, offset - 1))[1]
            )

        flags = [
            (is_given_name(0), is_given_name(-1)),
            tuple(self._titles.find(near(words, offset))[1] for offset in (0, -1, -2)),
        ]
        templates = [
            *flags,
            (shape, zone),
            (word,),
            (is_common, zone),
            (gap_before, prev_word),
            (prev_word, near(words, -2)),
            (gap_before, near(cases, -1), near(words, -2)),
            (gap_before, near(cases, -1), near(words, -2), near(words, -3)),
            (gap_after, next_word),
            (gap_before, near(cases, -1), zone),
            (gap_after, near(cases, 1), zone),
            (shape, gap_before, near(shapes, -1), gap_after, near(shapes, 1)),
        ]
        features = np.zeros((len(templates), len(word)), np.uint64)
        for i, parts in enumerate(templates):
            for part, factor in zip(
                (case, *parts), mix64(np.arange(len(parts) + 1) + 16 * i)
            ):
                features[i] += (part.astype(np.uint64) + np.uint64(1)) * factor
        # A mention without a title or given name must not count as evidence against a mention that has one.
        for i, parts in enumerate(flags):
            features[i, ~np.any(parts, axis=0)] = NO_FEATURE
        return features

    def build(self, texts: pa.Array, spans: Sequence[Sequence[Span]]) -> TokenGraph:
        """Build the graph, with chain edges across spaces and joining punctuation, and skip edges between mentions."""
        tokens = _Tokens(texts, spans, self._kind_of)
        (gap_before, gap_after), (starts, ends), mention_keys = (
            tokens.gaps(),
            tokens.spans(),
            tokens.mention_keys(),
        )
        doc_indices = tokens.owners[tokens.nodes]
        words = tokens.words[tokens.nodes]
        is_common = tokens.also_in_lower_case() | self._stop_words.find(words)[1]

        linkable = np.flatnonzero(~is_common & (ends - starts >= _MIN_MENTION_LENGTH))
        skip_edges = _build_skip_edges(linkable, mention_keys[linkable])
        features = self._features(tokens, gap_before, gap_after, is_common)
        mentions = np.union1d(*skip_edges)
        for keys in features:
            keys[
                np.delete(
                    mentions,
                    _first_occurrence_indices(keys[mentions] + mention_keys[mentions]),
                )
            ] = NO_FEATURE

        neighbours = np.flatnonzero(
            (np.diff(tokens.nodes) == 1) & (np.diff(doc_indices) == 0)
        )
        attached = np.zeros(len(doc_indices), bool)
        chain_edges = []
        for separators in (self._space, self._joining_gaps):
            left = neighbours[separators.find(gap_after[neighbours])[1]]
            attached[left + 1] = True
            left = left[
                _first_occurrence_indices(mix64(mention_keys[left]) + words[left + 1])
            ]
            chain_edges.append((left, left + 1))
        graph = Graph(features, [*chain_edges, skip_edges], doc_indices)
        return TokenGraph(
            graph,
            doc_indices,
            starts,
            ends,
            tokens.zones[tokens.nodes] == _FREE,
            attached,
        )
