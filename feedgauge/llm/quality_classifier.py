"""A quality classifier: logistic regression over hashed word n-grams, trained by FTRL-Proximal (McMahan et al., 2013).

Features are the unigrams and bigrams of two representations of a text: lowercased words and word shapes. A shape
encodes capitalization, digits, punctuation and whether the word repeats the previous one. Shapes let the model detect
low-quality patterns in languages it has no labels for. The text is the only input.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    count,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from feedgauge.llm.corpus import text_or_empty, texts
from feedgauge.llm.ragged import Ragged, hash_columns
from feedgauge.llm.words import hash_strings, split_words
from feedgauge.llm.workers import limit_batch_size, prepare_workers
from feedgauge.scratch import prepare_lookup_table, materialize_to_parquet, workspace

THRESHOLD = 0.3
FEATURE_BITS = 18
_NGRAM_WIDTHS = (1, 2)
_WORD_SHAPE_PATTERNS = ((r"\p{Lu}+", "A"), (r"[\p{Ll}\p{Lo}\pM]+", "a"), (r"\pN+", "9"))
_BIAS_INDEX = 0


@dataclass(frozen=True)
class FtrlOptimiser:
    """Follow-the-regularised-leader with per-feature learning rates. The state array has two rows, `z` and `n`."""

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative regularised loss. The L1 penalty zeroes weak features."""
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def learn(
        self, state: np.ndarray, features: np.ndarray, values: np.ndarray, label: float
    ) -> None:
        """Update the state in place with one example."""
        z, n = state.take(features, axis=1)
        weights = self.weights(z, n)
        gradient = (_sigmoid(weights @ values) - label) * values
        updated_n = n + gradient**2
        state[0][features] = (
            z + gradient - (np.sqrt(updated_n) - np.sqrt(n)) / self.alpha * weights
        )
        state[1][features] = updated_n


@dataclass(frozen=True, eq=False)
class QualityModel:
    """A linear model with one weight per hashed feature. Its size is fixed, so it can be sent to every task."""

    weights: np.ndarray

    def score(self, docs: DataFrame) -> Column:
        """Return the probability of label 1 for each row of `docs`. Null texts are scored as empty strings."""
        prepare_workers(docs.sparkSession)

        @arrow_udf("double")
        def probability(text: pa.Array) -> pa.Array:
            feature_batches = (
                _extract_features(batch["text"])
                for batch in limit_batch_size([pa.record_batch({"text": text})])
            )
            logits = [
                features.sums(self.weights[features.values] * values)
                for features, values in feature_batches
            ]
            return pa.array(_sigmoid(np.concatenate([[], *logits])))

        return probability(text_or_empty(docs))

    def keep(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Filter to rows that score at least `threshold`, preserving all columns."""
        return docs.where(self.score(docs) >= threshold)


def train(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 50_000,
    epochs: int = 3,
    shard_bytes: int = 12 << 20,
    optimiser: FtrlOptimiser = FtrlOptimiser(),
) -> QualityModel:
    """Train a model to predict `labels.quality` (0 or 1) from the full texts of at most `max_examples` labelled ids.

    Examples are sampled by id hash and partitioned into shards of about `shard_bytes` of text. Each shard is fitted
    independently, and Spark averages the weights. Labels with a null value or no matching document are ignored. If an
    id has multiple labels, they are averaged; if it has multiple texts, the first in sort order is used. With no
    training examples, every text scores 0.5.
    """
    spark = docs.sparkSession
    id_hash = xxhash64("doc_id")
    prepare_workers(spark)

    def fit_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = sorted(_iter_examples(batches), key=itemgetter(0))
        state = np.zeros((2, 1 << FEATURE_BITS))
        for _, *example in examples * epochs:
            optimiser.learn(state, *example)
        weights = optimiser.weights(*state)
        yield pa.record_batch(
            {
                "feature": np.flatnonzero(weights),
                "weight": weights[weights != 0] * len(examples),
            }
        )

    avg_labels = (
        labels.groupBy(col("doc_id").cast("long").alias("doc_id"))
        .agg(avg("quality").alias("label"))
        .dropna()
    )
    with workspace(spark, "quality-examples") as folder:
        sampled_labels = prepare_lookup_table(
            materialize_to_parquet(
                avg_labels.orderBy(id_hash).limit(max_examples), f"{folder}/labels"
            )
        )
        labelled = (
            texts(docs)
            .join(sampled_labels, "doc_id")
            .groupBy(id_hash.alias("lot"), "label")
        )
        sample = materialize_to_parquet(
            labelled.agg(F.min("text").alias("text")), f"{folder}/sample"
        )
        num_examples, total_bytes = sample.agg(
            count("*"), F.sum(octet_length("text"))
        ).first()
        shards = sample.groupBy(pmod("lot", lit((total_bytes or 0) // shard_bytes + 1)))
        weight_sums = (
            shards.applyInArrow(fit_shard, "feature long, weight double")
            .groupBy("feature")
            .sum("weight")
            .toArrow()
        )
    features, weights = (column.to_numpy() for column in weight_sums.columns)
    return QualityModel(
        np.bincount(features, weights / max(num_examples, 1), 1 << FEATURE_BITS).astype(
            np.float32
        )
    )


def _iter_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, np.ndarray, float]]:
    """Yield each row's training sort key, feature indices, feature values and label."""
    for batch in limit_batch_size(batches):
        features, values = _extract_features(batch["text"])
        columns = features.values.astype(np.int32), values.astype(np.float32)
        per_row = (np.split(column, features.offsets[1:-1]) for column in columns)
        yield from zip(batch["lot"].to_pylist(), *per_row, batch["label"].to_pylist())


def _extract_features(text: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Return each text's distinct feature indices and their values, the square root of the frequency per word."""
    words = split_words(text)
    vocab_shapes = words.vocabulary
    for pattern, replacement in _WORD_SHAPE_PATTERNS:
        vocab_shapes = pc.replace_substring_regex(vocab_shapes, pattern, replacement)
    # Pad both ends with a boundary token so that even an empty text has features.
    tokens = words.mapped(hash_strings(pc.utf8_lower(words.vocabulary))).padded(
        0, before=1, after=1
    )
    shapes = words.mapped(hash_strings(vocab_shapes)).padded(0, before=1, after=1)
    is_repeat = (
        (tokens.values == np.roll(tokens.values, 1)) & (tokens.values != 0)
    ).astype(np.uint64)
    shapes = Ragged(
        hash_columns([shapes.values, is_repeat], len(is_repeat)), shapes.lengths
    )

    flat_indices = [tokens.rows << FEATURE_BITS | _BIAS_INDEX]
    for ngrams in (
        sequence.ngrams(width)
        for sequence in (tokens, shapes)
        for width in _NGRAM_WIDTHS
    ):
        flat_indices.append(
            ngrams.rows << FEATURE_BITS
            | (ngrams.values >> (64 - FEATURE_BITS)).view(np.int64)
        )
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    rows = flat_indices >> FEATURE_BITS
    features = Ragged(
        flat_indices & ((1 << FEATURE_BITS) - 1), np.bincount(rows, minlength=len(text))
    )
    return features, np.sqrt(counts / tokens.lengths[rows])


def _sigmoid(value: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(value / 2)) / 2
