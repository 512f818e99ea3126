"""Finding personal data. Every name, address, number and secret here is made up for the tests."""

import hashlib
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    create_documents_df,
    prose,
    read_sample_texts,
)
from yieldframe.llm import queries
from yieldframe.llm.arrays import HashIndex
from yieldframe.llm.pii import (
    LABELS,
    default_tagger,
    fit_tagger,
    redact,
    redact_pii,
    with_pii_spans,
)
from yieldframe.llm.pii_examples import generate_examples
from yieldframe.llm.pii_patterns import BASE_KINDS, find_base_spans
from yieldframe.llm.skip_chain import Graph, ConditionalRandomField

FRAGMENTS = [
    *"a@.+- (1é",
    "b.c",
    "@x.y",
    "1.",
    "25",
    "0",
    "2.3.4",
    "4111 1111 1111 1111",
    "+1 555",
]
PATHOLOGICAL_TEXTS = [
    "7" * 500_000 + ".1.1.1",
    "a" * 500_000 + " 1",
    "1 " * 250_000,
    "@a" * 250_000,
]
KEY = "0a1b" * 10


def plain_base_spans(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def passes_luhn(match):
        reversed_digits = extract_digits(match)[::-1]
        return (
            sum(reversed_digits[::2])
            + sum(sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2])
        ) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 16 <= len(extract_digits(match)) <= 19 and passes_luhn(match),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 8 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


def redact_texts(*texts, tagger=None):
    return [
        redact(text, spans)
        for text, spans in zip(
            texts, (tagger or default_tagger()).spans(pa.array(texts))
        )
    ]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_base_spans_match_reference_patterns(fragments):
    assert find_base_spans("".join(fragments)) == plain_base_spans("".join(fragments))


@pytest.mark.parametrize("text", PATHOLOGICAL_TEXTS, ids=len)
def test_patterns_avoid_catastrophic_backtracking(text):
    assert find_base_spans(text) == []


def test_belief_propagation_is_exact_on_tree_and_approximate_on_loopy_graph():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=(3, 6))
    potentials = rng.normal(size=(2, 3, 3)) / 2
    crf = ConditionalRandomField(
        HashIndex(np.arange(1, 6, dtype=np.uint64)), weights, potentials
    )
    for skip_edges, tolerance in (([(1, 4)], 1e-3), ([(1, 4), (0, 3)], 2e-2)):
        edges, exact = [[(0, 1), (1, 2), (2, 3)], skip_edges], np.zeros((3, 5))
        for labels in product(range(3), repeat=5):
            pairwise_score = sum(
                potentials[kind, labels[a], labels[b]]
                for kind in (0, 1)
                for a, b in edges[kind]
            )
            exact[labels, range(5)] += np.exp(
                weights[labels, range(5)].sum() + pairwise_score
            )
        graph = Graph(
            crf.known.keys[None],
            [tuple(np.array(pairs).T) for pairs in edges],
            np.zeros(5, int),
        )
        np.testing.assert_allclose(
            crf.marginals(graph), exact / exact.sum(axis=0), atol=tolerance
        )
    with pytest.raises(RuntimeError, match="did not settle"):
        crf.marginals(graph, patience=2)


def test_document_marginals_match_brute_force_enumeration():
    text = "We met Okafor in Paris. Call 555-0142 for Dr. Okafor."
    tagger = default_tagger()
    graph = tagger.builder.build(pa.array([text]), [[]]).graph
    crf = tagger.field
    scores = crf._scores(crf._columns(graph))
    labelings = np.indices([len(LABELS)] * scores.shape[1]).reshape(scores.shape[1], -1)
    total_scores = sum(
        scores[labels, node] for node, labels in enumerate(labelings)
    ) + sum(
        potential[labelings[left], labelings[right]].sum(axis=0)
        for potential, (left, right) in zip(crf.potentials, graph.edges)
    )
    weights = np.exp(total_scores - total_scores.max())
    exact = (
        np.transpose([np.bincount(labels, weights) for labels in labelings])
        / weights.sum()
    )
    np.testing.assert_allclose(crf.marginals(graph), exact, atol=1e-3)
    assert redact_texts(text) == [
        "We met [NAME] in Paris. Call [NUMBER] for Dr. [NAME]."
    ]


@pytest.mark.parametrize("n_mentions", [61, 1001, 100_000])
def test_redacts_all_mentions_regardless_of_cue_position_or_batch_contents(n_mentions):
    uncued = "We met Okafor there. "
    cued = "Then Dr. Okafor left. "
    texts = [
        uncued * n + cued + uncued * (n_mentions - 1 - n)
        for n in (0, n_mentions // 2, n_mentions - 1)
    ]
    assert redact_texts(*texts, uncued) == [
        *(text.replace("Okafor", "[NAME]") for text in texts),
        uncued,
    ]


def test_spans_are_independent_of_batching():
    texts = [text for text, _ in generate_examples(1600)[1500:]]
    assert redact_texts(*texts) == [redact_texts(text)[0] for text in texts]


def test_cue_propagates_to_distant_mentions_only_within_same_document():
    filler = prose(1, 5000) + ". Okafor left, and Berlin was quiet." * 30
    title_cued, email_cued, uncued = redact_texts(
        f"We met Dr. Okafor. {filler}", f"ada.okafor@example.org {filler}", filler
    )
    assert title_cued == "We met Dr. [NAME]. " + filler.replace("Okafor", "[NAME]")
    assert email_cued == "[EMAIL] " + filler.replace("Okafor", "[NAME]")
    assert uncued == filler


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "My name is Greta Lindqvist. Call 555-0142 after six.",
            "My name is [NAME]. Call [NUMBER] after six.",
        ),
        ("Yesterday John Smith went home.", "Yesterday [NAME] went home."),
        (
            f'set token = "{KEY}" and reuse {KEY} later',
            'set token = "[SECRET]" and reuse [SECRET] later',
        ),
        ("🌱 10.0.0.1, 256.0.0.1, 4111-1111-1111-1111", "🌱 [IP], 256.0.0.1, [CARD]"),
        ("+1 10.20.30.40 overlaps", "[PHONE] overlaps"),
        (
            "The United Nations met in New York in 1999. The Security Council had 15 members.",
            None,
        ),
        ("They sailed across San Francisco Bay and on to Santa Barbara County.", None),
        (f"commit {KEY}", None),
        ("Haha " * 50, None),
    ],
)
def test_redacts_only_pii_in_example_sentences(text, expected):
    assert redact_texts(text) == [expected or text]


def test_precision_and_recall_on_held_out_examples():
    texts, annotations = zip(*generate_examples(1900)[1500:])
    ground_truth = {
        (i, *span)
        for i, spans in enumerate(annotations)
        for span in spans
        if "@" not in texts[i][span[1] : span[2]]
    }
    predicted = {
        (i, *span)
        for i, spans in enumerate(default_tagger().spans(pa.array(texts)))
        for span in spans
    }
    predicted = {span for span in predicted if span[1] in LABELS}
    assert len(predicted & ground_truth) > max(
        0.97 * len(predicted), 0.93 * len(ground_truth)
    )


def test_tagger_learns_new_cues_from_labeled_dataframe(spark):
    texts = [
        f"{prose(seed, 5)}\nPatient: {prose(seed, 1, 'de').title()}"
        for seed in range(100)
    ]
    rows = [(text, [("name", text.rindex(" ") + 1, len(text))]) for text in texts] + [
        (None, None)
    ]
    schema = (
        "text string, pii_spans array<struct<kind: string, start: long, end: long>>"
    )
    tagger = fit_tagger(spark.createDataFrame(rows, schema))
    assert redact_texts("seen today\nPatient: Okafor", tagger=tagger) == [
        "seen today\nPatient: [NAME]"
    ]


def test_texts_without_pii_are_unchanged(spark):
    docs = create_documents_df(spark, [*EDGE_CASE_TEXTS, "🌱 a@b.c"])
    assert column(redact_pii(docs), "text") == [*EDGE_CASE_TEXTS, "🌱 [EMAIL]"]
    assert column(with_pii_spans(docs), "pii_spans") == [[]] * len(EDGE_CASE_TEXTS) + [
        [("email", 2, 7)]
    ]


def test_query_keeps_all_base_spans_with_few_false_positive_names(sample):
    rows = sorted(queries.personal_data(sample.spark, sample.folder).collect())
    for row, spans in zip(
        rows, map(plain_base_spans, read_sample_texts(sample)), strict=True
    ):
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert list(row[1:5]) == [
            [kind for kind, *_ in spans].count(kind) for kind in BASE_KINDS
        ]
        assert row.base_sha256 == hashlib.sha256(
            serialized_spans.encode()
        ).hexdigest() and row.spans.startswith(serialized_spans)
    assert (
        sum("name" in row.spans for row in rows)
        <= len(rows) / 500
        < sum("secret" in row.spans for row in rows)
    )
