"""Test text statistics against a reference, and learned rules on synthetic and held-out labels."""

from __future__ import annotations

from collections import Counter

import numpy as np

from cartpulse.llm.corpus import read_table
from cartpulse.llm.decision_lists import (
    Condition,
    DecisionList,
    Rule,
    learn_decision_list,
)
from cartpulse.llm.quality_rules import (
    drop_low_quality_documents,
    learn_quality_rules,
    with_quality,
)
from tests.llm.brute_force import reference_text_stats
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
)

SYMBOL_RATIO_RULE = Rule((Condition("symbols_per_word", True, 0.5),))
UPPERCASE_RULE = Rule(
    (Condition("capital_share", True, 0.5), Condition("n_words", False, 100))
)
ROWS = [
    *EDGE_CASE_ROWS,
    (1, "a b c d e x a b c d e f"),
    (2, "a a a a a a"),
    (3, "a a a a a"),
    (4, "line\n \n \nline\nline\r\nother # * $ % & | < >\nline"),
    (5, f"p q r s t {generate_text(5, 40)} p q r s t"),
    (6, f"p q r s t {generate_text(6, 39)} p q r s t"),
    (7, generate_text(7).replace(" ", "### ").upper()),
    (8, generate_text(8).upper()),
    (9, generate_text(9, 200).upper()),
    (10, "again and " * 20_000),
]


def test_text_stats_and_rejection_reasons(spark):
    docs = documents(spark, ROWS)
    rules = DecisionList((SYMBOL_RATIO_RULE, UPPERCASE_RULE))
    rows = with_quality(docs, rules).collect()
    assert len(rows) == len(ROWS)
    assert_extra_columns_preserved(rows, "n_words", "kept")
    stat_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    for row in rows:
        assert tuple(row[name] for name in stat_columns) == reference_text_stats(
            row.text or ""
        )
        assert row.kept == (row.rejected_by is None)
    reasons = {row.doc_id: row.rejected_by for row in rows}
    expected = [
        None,
        "base checks",
        str(SYMBOL_RATIO_RULE),
        "capital_share > 0.5 and n_words <= 100",
        None,
    ]
    assert [reasons[doc_id] for doc_id in (5, 6, 7, 8, 9)] == expected

    accepted_rows = drop_low_quality_documents(docs, rules).collect()
    assert Counter(row.doc_id for row in accepted_rows) == Counter(
        row.doc_id for row in rows if row.kept
    )
    assert_extra_columns_preserved(accepted_rows)


def test_learns_ground_truth_rules_from_noisy_labels():
    rng = np.random.default_rng(0)
    train, test = ({name: rng.random(3000) for name in "abcd"} for _ in range(2))

    def get_true_labels(features):
        return (features["a"] > 0.9) | ((features["b"] <= 0.3) & (features["c"] > 0.6))

    model = learn_decision_list(
        train, get_true_labels(train) ^ (rng.random(3000) < 0.03)
    )
    predicted = np.any([rule.holds(test) for rule in model.rules], axis=0)
    assert (predicted == get_true_labels(test)).mean() > 0.98
    assert len(model.rules) <= 6


def test_learns_no_rules_when_classes_are_indistinguishable():
    features = {"a": np.ones(9)}
    for labels in (np.zeros(9, bool), np.ones(9, bool), np.arange(9) < 4):
        assert learn_decision_list(features, labels) == DecisionList()


def test_held_out_accuracy(spark, medium_shop):
    docs, labels = (
        read_table(spark, medium_shop, name) for name in ("documents", "labels")
    )
    rules = learn_quality_rules(docs, labels.where("doc_id % 2 = 0"))
    scored_rows = with_quality(
        docs.join(labels.where("doc_id % 2 = 1"), "doc_id"), rules
    ).collect()

    def accuracy(predict):
        return np.mean([predict(row) == row.quality for row in scored_rows])

    assert accuracy(lambda row: row.kept) > max(
        0.95, accuracy(lambda row: not row.base_failed)
    )


def test_handles_edge_case_labels_and_empty_input(spark, no_documents):
    rows = [
        (n, generate_text(n).replace(" ", " | ") if n < 10 else generate_text(n))
        for n in range(30)
    ]
    edge_case_labels = [(None, 0), (20, None), (777, 0), (0, 1), (9001, 0)]
    labels = [(n, int(n >= 10)) for n in range(30)] + edge_case_labels
    labels = spark.createDataFrame(labels, "doc_id bigint, quality int")
    (rule,) = learn_quality_rules(documents(spark, rows + EDGE_CASE_ROWS), labels).rules
    assert [condition.statistic for condition in rule.conditions] == [
        "symbols_per_word"
    ]
    assert learn_quality_rules(no_documents, labels.limit(0)) == DecisionList()
    assert with_quality(no_documents, DecisionList()).collect() == []
