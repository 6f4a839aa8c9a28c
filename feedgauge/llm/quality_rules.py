"""Filter documents with a cascade of heuristic rules that short-circuits at a text's first failure.

Rule order affects cost but never whether a text is kept. The order is chosen greedily on a sample: the next rule is
the one that rejects the most remaining texts per second of CPU time, which accounts for correlated rules
(Babu et al., 2004).
"""

import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count

from feedgauge.llm.corpus import texts
from feedgauge.llm.ragged import hash_columns
from feedgauge.llm.words import EncodedWords, encode_lists, split_words
from feedgauge.llm.workers import map_texts

_REPEAT_NGRAM_SIZE = 3
_SAMPLE_TASKS = 4


@dataclass
class Texts:
    """A batch of texts whose metrics (see `MEASURES`) are computed lazily and cached by name."""

    content: pa.Array
    words: EncodedWords
    measured: dict[str, np.ndarray] = field(default_factory=dict)

    def __getitem__(self, name: str) -> np.ndarray:
        if name not in self.measured:
            self.measured[name] = MEASURES[name](self)
        return self.measured[name]

    def take(self, indices: np.ndarray) -> "Texts":
        """Return the texts at the given indices, along with their cached metrics."""
        words = EncodedWords(self.words.codes.take(indices), self.words.vocabulary)
        return Texts(
            self.content.take(indices),
            words,
            {name: values[indices] for name, values in self.measured.items()},
        )

    def over_words(self, word_fn: Callable[..., pa.Array], *args: str) -> np.ndarray:
        """Apply an Arrow function to each word and sum the results per text."""
        per_word = self.words.mapped(word_fn(self.words.vocabulary, *args))
        return per_word.sums(per_word.values)


def _count_repeated_lines(batch: Texts) -> np.ndarray:
    lines = encode_lists(pc.split_pattern(batch.content, "\n")).codes
    return lines.lengths - lines.distinct().lengths


def _count_repeated_words(batch: Texts) -> np.ndarray:
    codes = batch.words.codes
    starts = codes.windows(_REPEAT_NGRAM_SIZE)
    columns = [
        starts.rows,
        *(codes.values[starts.values + shift] for shift in range(_REPEAT_NGRAM_SIZE)),
    ]
    hashes = hash_columns(
        (column.astype(np.uint64) for column in columns), len(starts.values)
    )
    _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    is_repeated = np.zeros(len(codes.values), bool)
    is_repeated[
        starts.values[counts[inverse] > 1, None] + np.arange(_REPEAT_NGRAM_SIZE)
    ] = True
    return codes.sums(is_repeated)


MEASURES: Mapping[str, Callable[[Texts], np.ndarray]] = {
    "n_words": lambda batch: batch.words.codes.lengths,
    "word_chars": lambda batch: batch.over_words(pc.utf8_length),
    "n_symbols": lambda batch: batch.over_words(pc.count_substring_regex, "[#*$%&|<>]"),
    "n_letter_words": lambda batch: batch.over_words(pc.match_substring_regex, r"\pL"),
    "n_capital_words": lambda batch: batch.over_words(pc.utf8_is_upper),
    "n_lines": lambda batch: pc.count_substring(batch.content, "\n")
    .to_numpy()
    .astype(np.int64)
    + 1,
    # Non-blank lines that duplicate an earlier line.
    "n_dup_lines": _count_repeated_lines,
    # Words in trigrams that occur more than once in the text, including the first occurrence.
    "n_repeat_words": _count_repeated_words,
}


@dataclass(frozen=True)
class QualityRule:
    """A named predicate that returns a boolean mask of the texts it rejects in a batch."""

    name: str
    rejects: Callable[[Texts], np.ndarray]


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's CPU time per sampled text and its rejection rate among the texts that reach it."""

    rule: QualityRule
    seconds: float
    selectivity: float


MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5
RULES = (
    QualityRule(
        "repeated_words",
        lambda t: t["n_repeat_words"] > MAX_REPEATED_SHARE * t["n_words"],
    ),
    QualityRule(
        "repeated_lines", lambda t: t["n_dup_lines"] > MAX_REPEATED_SHARE * t["n_lines"]
    ),
    QualityRule("few_words", lambda t: t["n_words"] < MIN_WORDS),
    QualityRule("short_words", lambda t: t["word_chars"] < 2 * t["n_words"]),
    QualityRule("long_words", lambda t: t["word_chars"] > 12 * t["n_words"]),
    QualityRule("many_symbols", lambda t: t["n_symbols"] > 0.1 * t["n_words"]),
    QualityRule("few_letters", lambda t: t["n_letter_words"] < 0.7 * t["n_words"]),
    QualityRule("many_capitals", lambda t: t["n_capital_words"] > 0.5 * t["n_words"]),
)


def plan_cascade(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, *, sample_rows: int = 4000
) -> list[RuleEstimate]:
    """Profile the rules on about `sample_rows` random texts and order them. Empty input keeps the given order."""
    sample = (
        texts(docs)
        .sample(min(sample_rows / max(docs.count(), 1), 1.0), seed=0)
        .repartition(_SAMPLE_TASKS)
    )
    profiles = map_texts(
        sample,
        partial(_profile_rules, rules),
        "failed array<boolean>, seconds array<double>",
    )
    total_seconds = array(*(F.sum(col("seconds")[i]) for i in range(len(rules))))
    outcomes = profiles.groupBy("failed").agg(count("*"), total_seconds).collect()
    if not outcomes:
        return [RuleEstimate(rule, 0.0, 0.0) for rule in rules]
    failed, counts, seconds = map(np.array, zip(*outcomes))
    return order_rules(rules, failed, counts, seconds.sum(axis=0) / counts.sum())


def order_rules(
    rules: Sequence[QualityRule],
    failed: np.ndarray,
    counts: np.ndarray,
    seconds: np.ndarray,
) -> list[RuleEstimate]:
    """Order rules greedily by rejections per unit cost, breaking ties in favour of the cheaper rule.

    Each row of `failed` is a failure pattern, and `counts` holds the number of texts with that pattern.
    """
    remaining = list(np.argsort(seconds, kind="stable"))
    cascade = []
    while remaining:
        rejected = counts @ failed
        best = remaining.pop(
            np.argmax(rejected[remaining] / np.maximum(seconds[remaining], 1e-12))
        )
        cascade.append(
            RuleEstimate(
                rules[best],
                float(seconds[best]),
                float(rejected[best] / max(counts.sum(), 1)),
            )
        )
        counts = counts * ~failed[:, best]
    return cascade


def apply_cascade(
    docs: DataFrame, cascade: Sequence[RuleEstimate], report: Sequence[str] = ()
) -> DataFrame:
    """Return `doc_id`, the metrics named in `report`, `kept` and `rejected_by` (the first failed rule) for every row.

    A null text is treated as empty: its word counts are all 0, so the default rules reject it. A value exactly at a
    threshold passes. Duplicate rows and rows with a null id are evaluated like any other. No shuffle is needed.
    """
    schema = ", ".join(
        [
            "doc_id long",
            *(f"{name} long" for name in report),
            "kept boolean, rejected_by string",
        ]
    )
    return map_texts(
        texts(docs),
        partial(_apply_rules, [step.rule for step in cascade], report),
        schema,
    )


def _profile_rules(
    rules: Sequence[QualityRule], batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    words = split_words(batch["text"])
    failed = []
    seconds = []
    for rule in rules:
        start_time = time.thread_time()
        failed.append(rule.rejects(Texts(batch["text"], words)))
        seconds.append((time.thread_time() - start_time) / len(batch))
    yield pa.record_batch(
        {"failed": np.transpose(failed).tolist(), "seconds": [seconds] * len(batch)}
    )


def _apply_rules(
    rules: Sequence[QualityRule], report: Sequence[str], batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    remaining, indices = Texts(batch["text"], split_words(batch["text"])), np.arange(
        len(batch)
    )
    metrics = {name: remaining[name] for name in report}
    reasons = np.full(len(batch), None)
    for rule in rules:
        if len(indices) and (is_rejected := rule.rejects(remaining)).any():
            reasons[indices[is_rejected]] = rule.name
            remaining, indices = (
                remaining.take(np.flatnonzero(~is_rejected)),
                indices[~is_rejected],
            )
    reasons = pa.array(reasons, pa.string())
    yield pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            **metrics,
            "kept": reasons.is_null(),
            "rejected_by": reasons,
        }
    )
