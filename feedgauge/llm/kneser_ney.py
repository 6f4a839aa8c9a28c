"""Score texts with an interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998).

A text is tokenized into words, with ASCII letters lowercased, followed by one end token. No pruning is applied. The
model is stored as the following count tables in a shared folder:

    words         each token's count and frequency rank; the rank determines its id in the other tables
    grams-k       the count of each k-gram. Below the highest order, this is the continuation count (the number of
                  distinct preceding tokens), and four more counts describe the k-gram as a context: the total count
                  of its successors, and the number of successors with a count of 1, 2, and 3 or more
    spectrum-k    the count-of-counts of k-grams for counts 1 to 4, used to estimate the discounts
    total         the total number of tokens

Each order is derived from the next higher one, so training reads the texts only to count words and highest-order
n-grams.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from feedgauge.llm.corpus import texts
from feedgauge.llm.count_tables import (
    FAN_OUT,
    PAYLOAD_SCHEMA,
    SHARDS_PER_FILE,
    KeyCounts,
    CountTable,
    ShardRouting,
)
from feedgauge.llm.flat_files import mapped, new_file
from feedgauge.llm.ragged import Ragged
from feedgauge.llm.words import hash_strings, split_words
from feedgauge.llm.workers import map_texts, releasing_shuffles
from feedgauge.scratch import workspace
from feedgauge.sinks.files import FileSystemClient

# Discounts for counts of 1, 2, and 3 or more, used when the corpus is too small or atypical to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
UNIGRAM_SMOOTHING = 0.1
# Words never contain whitespace, so the end token cannot collide with one.
_END_TOKEN = "\n"
_START_ID = 0
# A known word's id is this value plus its 1-based rank.
_UNKNOWN_ID = 1
_LOW_COUNTS = np.arange(1, 5, dtype=np.uint64)
_EMPTY_KEY = np.zeros((0, 1), np.uint64)
_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class NgramModel:
    """A model's location and the shard sizes of its tables. The counts themselves stay on disk."""

    folder: str
    order: int
    sizes: dict[str, list[int]]

    @classmethod
    def load(cls, folder: str) -> "NgramModel":
        """Load the model that `train` wrote to `folder`."""
        return cls(folder, **json.loads(mapped(f"{folder}/model.json").to_pybytes()))

    def table(self, name: str) -> CountTable:
        """Return the count table with the given name."""
        return CountTable(self.folder, name, self.sizes.get(name, [0]))

    @cached_property
    def n_tokens(self) -> int:
        """The number of tokens in the training texts."""
        return int(self.table("total").look_up(_EMPTY_KEY).item())

    @property
    def n_words(self) -> int:
        """The number of distinct tokens in the training texts."""
        return sum(self.table("words").sizes)

    def discounts(self, order: int) -> np.ndarray:
        """Return the discounts for counts of 0, 1, 2, and 3 or more."""
        (count_freqs,) = self.table(f"spectrum-{order}").look_up(_LOW_COUNTS[None])
        if count_freqs.all():
            estimate = (
                _LOW_COUNTS[:3]
                - _LOW_COUNTS[1:]
                * count_freqs[0]
                / (count_freqs[0] + 2 * count_freqs[1])
                * count_freqs[1:]
                / count_freqs[:3]
            )
            if (estimate > 0).all():
                return np.array([0, *estimate])
        return np.array([0, *FALLBACK_DISCOUNTS])

    def entries(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up each n-gram's count and context counts. The highest order has no context counts."""
        counts = self.table(f"grams-{len(ngrams)}").look_up(
            ngrams, width=1 if len(ngrams) == self.order else 5
        )
        return counts[0], counts[1:]

    def interpolate(
        self,
        order: int,
        count: np.ndarray,
        context: np.ndarray,
        lower_prob: np.ndarray | float,
    ) -> np.ndarray:
        """Return the probability of each n-gram's last token, interpolated with its lower-order probability."""
        discounts = self.discounts(order)
        total = context[0]
        backoff_mass = discounts[1:] @ context[1:]
        discounted = count - discounts[np.minimum(count, 3).astype(np.intp)]
        return np.where(
            total > 0,
            (discounted + backoff_mass * lower_prob) / np.maximum(total, 1),
            lower_prob,
        )


def train(
    docs: DataFrame,
    folder: str,
    *,
    order: int,
    shard_bytes: int = 8 << 20,
    fan_out: int = FAN_OUT,
) -> NgramModel:
    """Train a model on all texts and write it to `folder`, which must not already contain a model.

    One shard is created per `shard_bytes` of text, which limits task memory to roughly 30 times that size. Every row
    is counted, including duplicates; a null or empty text contributes only the end token. If the input is empty,
    every token is out of vocabulary.
    """
    if order < 1 or fan_out < 2:
        raise ValueError("the order must be at least 1, and the fan-out at least 2")
    if FileSystemClient(docs.sparkSession, folder).exists("model.json"):
        raise FileExistsError(f"{folder} already holds a model")
    corpus = texts(docs).select("text")
    num_shards = max(
        ceil((corpus.agg(F.sum(octet_length("text"))).first()[0] or 0) / shard_bytes), 1
    )
    routing = ShardRouting(num_shards, fan_out)
    vocab_model = NgramModel(
        folder,
        order,
        _build_count_tables(corpus, _count_words, folder, routing, steps=2),
    )
    sizes = vocab_model.sizes | _build_count_tables(
        corpus, partial(_count_ngrams, vocab_model), folder, routing, steps=order + 1
    )
    with new_file(f"{folder}/model.json") as file:
        file.write(json.dumps({"order": order, "sizes": sizes}).encode())
    return NgramModel(folder, order, sizes)


def score(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Return `(doc_id, n_tokens, n_known, base_score, score, perplexity)` for every row, even with a null id or text.

    `score` is the text's log10 probability. `base_score` is its log10 probability under a unigram baseline with
    additive smoothing. All out-of-vocabulary words map to a single unknown token. No shuffle is needed because tasks
    memory-map the model files.
    """
    scored = map_texts(texts(docs), partial(_score_batch, model), _SCORE_SCHEMA)
    return scored.withColumn("perplexity", F.pow(10, -col("score") / col("n_tokens")))


def _build_count_tables(
    corpus: DataFrame,
    count_fn: Callable[[pa.RecordBatch], tuple[str, KeyCounts]],
    folder: str,
    routing: ShardRouting,
    steps: int,
) -> dict[str, list[int]]:
    """Write the table produced by `count_fn` and, in later steps, its derived tables. Return their shard sizes."""
    spark = corpus.sparkSession
    num_files = ceil(routing.shards / SHARDS_PER_FILE)
    with workspace(spark, "count-shards") as shard_folder:
        sizes = _count_shards(corpus, count_fn, shard_folder, routing, steps)
        tables = [
            CountTable(folder, name, shard_sizes) for name, shard_sizes in sizes.items()
        ]

        def compact_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for table_index, file_index in (
                    divmod(task_id, num_files) for task_id in batch["id"].to_pylist()
                ):
                    tables[table_index].gather(
                        shard_folder, file_index * SHARDS_PER_FILE
                    )
                yield batch

        file_tasks = spark.range(
            len(tables) * num_files, numPartitions=max(len(tables) * num_files, 1)
        )
        file_tasks.mapInArrow(compact_shards, "id long").count()
    return sizes


def _count_shards(
    corpus: DataFrame,
    count_fn: Callable[[pa.RecordBatch], tuple[str, KeyCounts]],
    folder: str,
    routing: ShardRouting,
    steps: int,
) -> dict[str, list[int]]:
    def map_counts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        table, counts = count_fn(batch)
        yield counts.parcels(table, routing, TaskContext.get().partitionId())

    def reduce_counts(
        group_key: tuple[pa.Scalar, ...], payloads: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        table, shard, span = (part.as_py() for part in group_key)
        if span == 0:
            yield from payloads
        elif span > 1:
            yield KeyCounts.merged(payloads).parcels(
                table, routing, shard, span // routing.fan_out
            )
        else:
            counts = KeyCounts.merged(payloads)
            output = (
                _add_frequency_rank(counts, shard, routing.shards)
                if table == "words"
                else counts
            )
            yield output.write(folder, table, shard)
            yield from (
                derived.parcels(name, routing, shard)
                for name, derived in _derive_counts(table, counts)
            )

    payloads = map_texts(corpus, map_counts, PAYLOAD_SCHEMA)
    for _ in range(steps * len(routing.spans)):
        payloads = payloads.groupBy("table", "shard", "span").applyInArrow(
            reduce_counts, PAYLOAD_SCHEMA
        )
    sizes = defaultdict(lambda: [0] * routing.shards)
    with releasing_shuffles(corpus.sparkSession):
        for table, shard, num_entries in payloads.select(
            "table", "shard", "entries"
        ).collect():
            sizes[table][shard] = num_entries
    return dict(sizes)


def _add_frequency_rank(words: KeyCounts, shard: int, num_shards: int) -> KeyCounts:
    """Add a frequency rank to each word.

    Shards have similar distributions and their ranks are interleaved, so ranks are unique and approximate the global
    order.
    """
    ranks = np.empty_like(words.hashes)
    ranks[np.argsort(~words.counts[0], kind="stable")] = (
        np.arange(len(ranks)) * num_shards + shard + 1
    )
    return replace(words, counts=np.vstack([words.counts, ranks]))


def _derive_counts(table: str, shard: KeyCounts) -> Iterator[tuple[str, KeyCounts]]:
    """Yield the counts that a fully aggregated shard contributes to other tables."""
    if table == "words":
        yield "total", KeyCounts.summed(
            _EMPTY_KEY, shard.counts.sum(axis=1, keepdims=True)
        )
    elif table.startswith("grams") and (order := len(shard.keys)):
        # The start token only occurs as a context and has no count of its own.
        keys = shard.keys[:, shard.counts[0] > 0]
        count = shard.counts[0, shard.counts[0] > 0]
        yield f"spectrum-{order}", KeyCounts.summed(
            _LOW_COUNTS[None], (count == _LOW_COUNTS[:, None]).sum(axis=1)[None]
        )
        contexts = KeyCounts.summed(
            keys[:-1], np.stack([count, count == 1, count == 2, count > 2])
        )
        yield f"grams-{order - 1}", replace(
            contexts, counts=np.pad(contexts.counts, [(1, 0), (0, 0)])
        )
        if order > 1:
            # Nothing can precede the start token, so n-grams that begin with it keep their raw count.
            suffixes = KeyCounts.summed(
                keys[1:], np.where(keys[1] == _START_ID, count, 1)[None]
            )
            yield f"grams-{order - 1}", replace(
                suffixes, counts=np.pad(suffixes.counts, [(0, 4), (0, 0)])
            )


def _count_words(batch: pa.RecordBatch) -> tuple[str, KeyCounts]:
    codes, hashes = _tokenize(batch)
    counts = np.bincount(codes.values, minlength=len(hashes)).astype(np.uint64)
    return "words", KeyCounts.summed(hashes[None, counts > 0], counts[None, counts > 0])


def _count_ngrams(model: NgramModel, batch: pa.RecordBatch) -> tuple[str, KeyCounts]:
    codes, hashes = _tokenize(batch)
    _, ids = _lookup_word_ids(model, hashes)
    return f"grams-{model.order}", KeyCounts.summed(
        _build_ngrams(codes, ids, model.order)
    )


def _score_batch(model: NgramModel, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    codes, hashes = _tokenize(batch)
    counts, ids = _lookup_word_ids(model, hashes)
    unigram_prob = (counts + UNIGRAM_SMOOTHING) / (
        model.n_tokens + UNIGRAM_SMOOTHING * (model.n_words + 1)
    )
    ngrams = _build_ngrams(codes, ids, model.order)
    probability = 1 / (model.n_words + 1)
    _, context = model.entries(_EMPTY_KEY)
    for order in range(1, model.order + 1):
        if order == 1:
            count, successor_counts = (
                part.take(codes.values, axis=-1) for part in model.entries(ids[None])
            )
        else:
            count, successor_counts = model.entries(ngrams[-order:])
        probability = model.interpolate(order, count, context, probability)
        # The n-gram ending at a token is the context of the next token at the next higher order.
        context = np.roll(successor_counts, 1, axis=1)
        context[:, codes.offsets[:-1]] = model.entries(
            np.full((order, 1), _START_ID, np.uint64)
        )[1]
    yield pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_tokens": codes.lengths,
            "n_known": codes.sums((counts > 0)[codes.values]),
            "base_score": codes.sums(np.log10(unigram_prob)[codes.values]),
            "score": codes.sums(np.log10(probability)),
        }
    )


def _tokenize(batch: pa.RecordBatch) -> tuple[Ragged, np.ndarray]:
    """Return each text's dictionary-encoded tokens and the token hash for each code."""
    words = split_words(pc.ascii_lower(batch["text"]))
    hashes = np.append(
        hash_strings(words.vocabulary), hash_strings(pa.array([_END_TOKEN]))
    )
    return words.codes.padded(len(hashes) - 1, after=1), hashes


def _lookup_word_ids(
    model: NgramModel, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    counts, ranks = model.table("words").look_up(hashes[None], width=2)
    return counts, (ranks + _UNKNOWN_ID).astype(np.uint64)


def _build_ngrams(codes: Ragged, ids: np.ndarray, order: int) -> np.ndarray:
    """Return one column per token, containing the ids of the `order` tokens that end at that position."""
    padded = Ragged(ids[codes.values], codes.lengths).padded(
        _START_ID, before=order - 1
    )
    starts = padded.windows(order).values
    return np.stack([padded.values[shift:][starts] for shift in range(order)])
