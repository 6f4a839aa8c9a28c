"""Tests for the rule cascade against reference metrics, and for the classifier against held-out labels."""

import time
import zlib
from collections import Counter

import numpy as np
import pytest

from feedgauge.llm import quality_classifier, queries
from feedgauge.llm.quality_classifier import FtrlOptimiser
from feedgauge.llm.quality_rules import (
    RULES,
    QualityRule,
    RuleEstimate,
    apply_cascade,
    order_rules,
    plan_cascade,
)
from tests.comparing import assert_same_rows, sorted_records, rows_of, sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    random_words,
    read_sample_rows,
    table,
    split_words,
    write_corpus,
)

WORDS = random_words(1, 100)
# Synthetic low-quality texts, keyed by the single rule each one violates.
LOW_QUALITY_TEXTS = {
    "repeated_words": " ".join(WORDS[:30] * 2),
    "repeated_lines": " ".join(WORDS) + "\nagain" * 9,
    "few_words": " ".join(WORDS[:49]),
    "short_words": " ".join(chr(0x4E00 + i) for i in range(60)),
    "long_words": " ".join(word * 6 for word in WORDS),
    "many_symbols": "# ".join(WORDS),
    "few_letters": " ".join(map(str, range(100, 200))),
    "many_capitals": " ".join(WORDS).upper(),
}


def reference_quality_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    num_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    num_symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 50 or 100 * num_repeated > 50 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def test_metrics_match_reference_and_good_documents_are_kept(
    spark, sample_folder, tmp_path
):
    rows = (
        EDGE_CASE_ROWS
        + read_sample_rows(sample_folder)
        + [(-9, "a a a a\n \n \nb\nb\nb \na a a a")]
    )
    results = rows_of(
        queries.quality_verdicts(spark, write_corpus(tmp_path, documents=rows))
    )
    assert_same_rows(
        [row[:-1] for row in results], [reference_quality_metrics(*row) for row in rows]
    )
    assert not any(failed and is_kept for *_, failed, is_kept in results)
    labels = dict(read_sample_rows(sample_folder, "labels"))
    assert all(
        is_kept == labels[doc_id]
        for doc_id, *_, failed, is_kept in results
        if doc_id in labels and not failed
    )


@pytest.mark.parametrize("rules", [RULES, RULES[::-1]])
def test_each_rule_rejects_its_violation_regardless_of_order(spark, rules):
    rows = list(enumerate([*LOW_QUALITY_TEXTS.values(), " ".join(WORDS[:50])]))
    result_df = apply_cascade(
        documents(spark, rows), [RuleEstimate(rule, 0, 0) for rule in rules]
    )
    assert sorted_rows(result_df) == [
        (doc_id, name is None, name)
        for doc_id, name in enumerate([*LOW_QUALITY_TEXTS, None])
    ]


def test_redundant_rule_is_ordered_last():
    failed = np.array([[1, 1, 0], [0, 0, 1], [0, 0, 0]], bool)
    cascade = order_rules(
        RULES[:3], failed, np.array([50, 10, 40]), np.array([2.0, 1.0, 4.0])
    )
    assert [(RULES.index(step.rule), step.selectivity) for step in cascade] == [
        (1, 0.5),
        (2, 0.2),
        (0, 0),
    ]


def test_cheap_rule_runs_first_and_short_circuits_later_rules(spark):
    def expensive_check(batch):
        deadline = time.thread_time() + 0.02
        while time.thread_time() < deadline:
            continue
        return batch["n_words"] < 50

    def assert_no_short_texts(batch):
        assert batch["n_words"].min() >= 50
        return batch["n_words"] < 0

    docs_df = documents(spark, EDGE_CASE_ROWS)
    cheap_rule = QualityRule("cheap", lambda batch: batch["n_words"] < 50)
    first, second = plan_cascade(
        docs_df, [QualityRule("costly", expensive_check), cheap_rule]
    )
    assert first.rule.name == "cheap" and first.seconds < second.seconds
    result_df = apply_cascade(
        docs_df,
        [first, RuleEstimate(QualityRule("picky", assert_no_short_texts), 0, 0)],
    )
    assert [row["doc_id"] for row in sorted_records(result_df) if row["kept"]] == [
        2**63 - 1
    ]


def test_unregularised_ftrl_matches_adagrad():
    rng = np.random.default_rng(0)
    optimiser = FtrlOptimiser(alpha=0.3, beta=1, l1=0, l2=0)
    state = np.zeros((2, 4))
    weights = np.zeros(4)
    squared_gradient_sum = np.zeros(4)
    for features in rng.normal(size=(200, 4)):
        optimiser.learn(state, np.arange(4), features, features[0] > 0)
        gradient = (
            1 / (1 + np.exp(-weights @ features)) - (features[0] > 0)
        ) * features
        squared_gradient_sum += gradient**2
        weights -= 0.3 / (1 + np.sqrt(squared_gradient_sum)) * gradient
    np.testing.assert_allclose(optimiser.weights(*state), weights)
    assert np.flatnonzero(
        FtrlOptimiser(alpha=0.3, beta=1, l1=10).weights(*state)
    ).tolist() == [0]


def test_predicts_held_out_labels_without_leakage(spark, sample_folder, tmp_path):
    labels = dict(read_sample_rows(sample_folder, "labels"))
    scored = sorted_records(queries.quality_scores(spark, sample_folder))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in scored
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in scored
    )
    held_out = {
        row["doc_id"]: row["predicted"]
        for row in scored
        if row["held_out"] and row["doc_id"] in labels
    }
    assert (
        np.mean([labels[doc_id] == predicted for doc_id, predicted in held_out.items()])
        >= 0.95
    )

    flipped_labels = [
        (doc_id, 1 - label if doc_id in held_out else label)
        for doc_id, label in labels.items()
    ]
    rescored_df = queries.quality_scores(
        spark,
        write_corpus(
            tmp_path, documents=read_sample_rows(sample_folder), labels=flipped_labels
        ),
    )
    assert sorted_records(rescored_df) == scored


def test_classifier_handles_edge_case_rows_and_labels(spark):
    rows = [
        (seed, ("$$$ " if seed % 2 else " ").join(random_words(seed, 60)))
        for seed in range(100)
    ]
    labels = [(seed, 1 - seed % 2) for seed in range(80)] * 2 + [
        (None, 1),
        (-8, None),
        (-1, 1),
        (10**9, 0),
    ]
    docs_df = documents(spark, rows + EDGE_CASE_ROWS)
    model = quality_classifier.train(
        docs_df, table(spark, "labels", labels), max_examples=60
    )
    filtered_df = model.keep(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert (
        sorted_rows(
            filtered_df.where("doc_id BETWEEN 0 AND 99").select("doc_id", "text")
        )
        == rows[::2]
    )
    assert (
        len(
            set(
                rows_of(
                    docs_df.where("text IS NULL OR text = ''").select(
                        model.score(docs_df)
                    )
                )
            )
        )
        == 1
    )
    untrained_model = quality_classifier.train(docs_df, table(spark, "labels", []))
    assert rows_of(docs_df.select(untrained_model.score(docs_df))) == [(0.5,)] * len(
        rows + EDGE_CASE_ROWS
    )
