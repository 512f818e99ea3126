"""Test measurements against a pure-Python reference, and policies and ablations against rule-by-rule evaluation."""

import re
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    create_documents_df,
    prose,
    read_sample_texts,
)
from tests.support.tables import collect_sorted_rows
from yieldframe.llm import queries
from yieldframe.llm.rule_ledger import (
    MEASUREMENTS,
    POLICIES,
    RULES,
    STRICT,
    Policy,
    Rule,
    ablate_rules,
    apply_policy,
    evaluate_rules,
    write_ledger,
)
from yieldframe.llm.text import STOP_WORDS

EXPECTED_FAILURES = {
    prose(1): [],
    prose(2, 19): ["too_short"],
    prose(2, 20): [],
    f"{prose(3, 15)} {prose(4, 70)} {prose(3, 15)}": [],
    f"{prose(3, 15)} {prose(4, 69)} {prose(3, 15)}": ["repeated_passages"],
    prose(5).replace(" ", " | "): ["many_symbols"],
    prose(6) + "\nsame line" * 4: ["repeated_lines"],
    prose(7).upper(): ["shouting"],
    " ".join(map(str, range(1000, 1080))): ["few_letters"],
    prose(8).replace(" ", "x" * 20 + " "): ["odd_word_length"],
    re.sub(r"\w+", r"\g<0> \g<0>", prose(9)): ["stutter"],
}


def measured(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(
            {
                i + offset
                for i, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for offset in range(8)
            }
        ),
        len(lines),
        sum(map(str.isalpha, text)),
        sum(map(str.isupper, text)),
        sum(first == second for first, second in zip(words, words[1:])),
        sum(word.lower() in STOP_WORDS for word in words),
    )


TEXTS = [
    *EXPECTED_FAILURES,
    *EDGE_CASE_TEXTS,
    "a\r\na\n \n \na\n a\n\n",
    "x " * 8,
    "x " * 9,
    "The end",
    "end of IT",
]


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    return write_ledger(
        create_documents_df(spark, TEXTS),
        str(tmp_path_factory.mktemp("rules") / "ledger"),
    )


def test_measurements_match_reference(ledger):
    assert collect_sorted_rows(ledger.select("doc_id", *MEASUREMENTS)) == [
        (i, *measured(text)) for i, text in enumerate(TEXTS)
    ]


def test_each_rule_rejects_its_target_document(ledger):
    verdicts_df = apply_policy(ledger)
    assert column(verdicts_df, "failed_rules")[: len(EXPECTED_FAILURES)] == list(
        EXPECTED_FAILURES.values()
    )
    assert column(verdicts_df, "kept") == [
        EXPECTED_FAILURES.get(text) == [] for text in TEXTS
    ]


def test_ablations_match_leave_one_out_evaluation(ledger):
    all_failures = list(map(set, column(apply_policy(ledger, STRICT), "failed_rules")))
    bit_by_rule = {r.name: r.bit for r in RULES}
    expected = []
    for policy in POLICIES:
        policy_failures = [
            names & {rule.name for rule in policy.rules} for names in all_failures
        ]
        for rule in policy.rules:
            rule_failures = [names for names in policy_failures if rule.name in names]
            counts = (
                len(policy_failures),
                policy_failures.count(set()),
                sum(names <= {rule.name} for names in policy_failures),
                len(rule_failures),
            )
            co_failures = (
                combine(*rule_failures) if rule_failures else ()
                for combine in (set.union, set.intersection)
            )
            masks = (
                sum(1 << bit_by_rule[name] for name in names) or None
                for names in co_failures
            )
            expected.append((policy.version, rule.name, *counts, *masks))
    assert collect_sorted_rows(ablate_rules(ledger)) == sorted(expected)


def test_new_rule_is_evaluated_from_stored_measurements(ledger):
    policy = Policy("long-1", (Rule(40, "too_long", "n_words > 1000"),))
    assert set(column(apply_policy(ledger, policy), "kept")) == {None}
    updated_df = apply_policy(evaluate_rules(ledger, RULES + policy.rules), policy)
    assert column(updated_df, "kept") == [measured(text)[0] <= 1000 for text in TEXTS]
    with pytest.raises(ValueError, match="bit of its own"):
        evaluate_rules(ledger, RULES * 2)


def test_queries_measure_all_documents_and_keep_high_quality_ones(sample):
    verdicts_df = queries.quality_rule_verdicts(sample.spark, sample.folder)
    indexed_metrics = enumerate(map(measured, read_sample_texts(sample)))
    expected = [
        (i, *metrics[:5], metrics[0] < 20 or 100 * metrics[4] > 30 * metrics[0])
        for i, metrics in indexed_metrics
    ]
    assert collect_sorted_rows(verdicts_df.select(verdicts_df.columns[:7])) == expected
    labeled_df = verdicts_df.join(
        sample.spark.read.parquet(f"{sample.folder}/labels.parquet"), "doc_id"
    )
    assert (
        labeled_df.filter("kept != (quality = 1 AND NOT base_failed)").count()
        <= labeled_df.count() / 100
    )
    ablation_df = queries.quality_rule_ablation(sample.spark, sample.folder).filter(
        "policy = 'standard-1'"
    )
    assert {row[1] for row in ablation_df.groupBy("rule").sum("n_kept").collect()} == {
        verdicts_df.filter("kept").count()
    }
