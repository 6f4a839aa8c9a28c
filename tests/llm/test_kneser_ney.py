"""Tests that the distributed Kneser-Ney model matches an in-memory reference implementation."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from feedgauge.llm import kneser_ney, queries
from tests.comparing import assert_same_rows, sorted_records, rows_of
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    random_words,
    read_sample_rows,
    table,
    with_task_failures,
    split_words,
)

START, END = object(), object()


def tokenize(text):
    return [*split_words(text, lower=True), END]


class ReferenceModel:
    def __init__(self, texts, order):
        self.order = order
        self.words = Counter(token for text in texts for token in tokenize(text))
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.grams(text))
        }
        for size in range(order - 1, 0, -1):
            self.counts[size] = Counter()
            for ngram, count in self.counts[size + 1].items():
                self.counts[size][ngram[1:]] += count if ngram[1] is START else 1
        self.discounts = {}
        self.totals = defaultdict(int)
        self.freed = defaultdict(float)
        for size, counts in self.counts.items():
            self.discounts[size] = [0, *self.estimate(Counter(counts.values()))]
            for ngram, count in counts.items():
                self.totals[ngram[:-1]] += count
                self.freed[ngram[:-1]] += self.discounts[size][min(count, 3)]

    @staticmethod
    def estimate(n):
        if not all(n[count] for count in (1, 2, 3, 4)):
            return kneser_ney.FALLBACK_DISCOUNTS
        discounts = [
            k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k] for k in (1, 2, 3)
        ]
        return discounts if min(discounts) > 0 else kneser_ney.FALLBACK_DISCOUNTS

    def grams(self, text):
        padded = [START] * (self.order - 1) + tokenize(text)
        return zip(*(padded[offset:] for offset in range(self.order)))

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.words) + 1)
        lower_order_prob = self.probability(ngram[1:])
        count = self.counts[len(ngram)][ngram]
        context = ngram[:-1]
        if not self.totals[context]:
            return lower_order_prob
        return (
            count
            - self.discounts[len(ngram)][min(count, 3)]
            + self.freed[context] * lower_order_prob
        ) / self.totals[context]

    def scores(self, rows):
        smoothed_total = self.words.total() + 0.1 * (len(self.words) + 1)
        for doc_id, text in rows:
            counts = [self.words[token] for token in tokenize(text)]
            unigram_score = sum(
                math.log10((count + 0.1) / smoothed_total) for count in counts
            )
            score = sum(
                math.log10(self.probability(ngram)) for ngram in self.grams(text)
            )
            yield doc_id, len(counts), sum(map(bool, counts)), unigram_score, score


@pytest.mark.parametrize(("order", "fan_out"), [(1, 256), (2, 2), (3, 4), (5, 256)])
def test_scores_match_reference_despite_task_failures(spark, output, order, fan_out):
    train_rows = EDGE_CASE_ROWS + [
        (seed, " ".join(random_words(seed, 60, 40))) for seed in range(40)
    ]
    rows = train_rows + [
        (100, "never seen words"),
        (101, " ".join(random_words(101, 200))),
    ]
    docs_df = with_task_failures(table(spark, "documents", train_rows))
    model = kneser_ney.train(
        docs_df, output, order=order, shard_bytes=30_000, fan_out=fan_out
    )
    assert len(model.sizes["words"]) > 4
    scored_df = kneser_ney.score(
        documents(spark, rows), kneser_ney.NgramModel.load(output)
    )
    expected = ReferenceModel([text for _, text in train_rows], order).scores(rows)
    assert_same_rows(rows_of(scored_df.drop("perplexity")), list(expected))


def test_handles_empty_and_start_token_only_shards(spark, output):
    rows = [(1, "a" + " " * 60), (2, "a b"), (3, None)]
    model = kneser_ney.train(documents(spark, rows[:1]), output, order=3, shard_bytes=1)
    scored_df = kneser_ney.score(documents(spark, rows), model)
    assert_same_rows(
        rows_of(scored_df.drop("perplexity")),
        list(ReferenceModel(["a"], 3).scores(rows)),
    )


def test_probabilities_sum_to_one_in_any_context(spark, output):
    model = kneser_ney.train(
        documents(spark, [(1, " ".join(random_words(1, 3000, 300)))]), output, order=3
    )
    word_ids = np.arange(1, model.n_words + 2, dtype=np.uint64)
    for context in ([0, 0], [0, 5], [7, 9], [1, 1]):
        ngrams = np.stack(
            [*(np.full_like(word_ids, word_id) for word_id in context), word_ids]
        )
        probability = 1 / len(word_ids)
        for order in (1, 2, 3):
            (count, _), (_, successor_stats) = model.entries(
                ngrams[-order:]
            ), model.entries(ngrams[-order:-1])
            probability = model.interpolate(order, count, successor_stats, probability)
            assert probability.sum() == pytest.approx(1)
    with pytest.raises(FileExistsError):
        kneser_ney.train(documents(spark, []), output, order=3)


def test_all_tokens_are_unknown_with_empty_training_set(spark, output):
    model = kneser_ney.train(documents(spark, []), output, order=2)
    assert rows_of(kneser_ney.score(documents(spark, [(1, "a b")]), model)) == [
        (1, 3, 0, 0.0, 0.0, 1.0)
    ]


def test_query_trains_on_90_percent_and_beats_unigram_baseline_on_holdout(
    spark, sample_folder
):
    rows = read_sample_rows(sample_folder)
    train_texts = {
        doc_id: text for doc_id, text in rows if zlib.crc32(str(doc_id).encode()) % 10
    }
    reference = ReferenceModel(train_texts.values(), queries.LANGUAGE_MODEL_ORDER)
    scored = sorted_records(queries.language_model_scores(spark, sample_folder))
    columns = ["doc_id", "n_tokens", "n_known", "base_score", "score"]
    assert_same_rows(
        [tuple(map(row.get, columns)) for row in scored], list(reference.scores(rows))
    )
    assert all(row["held_out"] != (row["doc_id"] in train_texts) for row in scored)
    assert {row["train_tokens"] for row in scored} == {reference.words.total()}
    assert (
        sum(row["score"] - row["base_score"] for row in scored if row["held_out"]) > 0
    )
