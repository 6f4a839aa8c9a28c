"""Detect benchmark contamination in training documents with spaced seeds, tolerating word substitutions.

A seed is the hash of the words at a mask's 1 positions; words at its 0 positions are ignored (Ma, Tromp and Li,
2002). The masks are chosen so that, wherever the allowed substitutions fall in a window, some seed avoids them all.
Joining both sides on the seed therefore has no false negatives, and each candidate is then verified word by word.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bit_or,
    col,
    count_distinct,
    explode,
    expr,
    greatest,
    least,
    lit,
    shiftright,
    shiftrightunsigned,
    size,
    zip_with,
)

from feedgauge.llm.corpus import (
    ROW_KEY,
    texts_with_hash,
    row_key_condition,
    text_or_empty,
)
from feedgauge.llm.ragged import Ragged, hash_columns
from feedgauge.llm.words import split_words
from feedgauge.llm.workers import map_texts
from feedgauge.scratch import (
    prepare_lookup_table,
    new_scratch_path,
    materialize_to_parquet,
)

_BLOOM_BITS_PER_SEED = 128
_MOST_FILTER_BITS = 1 << 27
_PROBE_SHIFTS = (0, 18, 36)
_SEEDS_PER_BATCH = 20_000
# Padding values for documents and benchmark items. They differ so that padding never counts as a match.
_BEYOND_DOCUMENT, _BEYOND_ITEM = 0, 1
_SEED_SCHEMA = "seed long, position long, n_words long, context array<long>"
_PUNCTUATION_TO_SPACES = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class SpacedSeeds:
    """Overlap criteria and the seed masks that detect them. Masks that could miss an overlap raise `ValueError`.

    An overlap is a `window` of an item's words that differs from a document's in at most `substitutions` positions. A
    shorter item is compared in full, with proportionally fewer substitutions, down to `shortest_item` words.
    """

    masks: tuple[str, ...] = ("111111", "11010111", "11101011")
    window: int = 13
    substitutions: int = 2
    shortest_item: int = 8

    def __post_init__(self) -> None:
        if not all(mask[0] == mask[-1] == "1" for mask in self.masks):
            raise ValueError("a mask must start and end with a 1")
        for length in range(min(self.shortest_item, self.window), self.window + 1):
            placements = [
                {start + i for i in offsets}
                for offsets in self.ones
                for start in range(length - offsets[-1])
            ]
            for substituted in combinations(
                range(length), self.substitutions * length // self.window
            ):
                if not any(seed.isdisjoint(substituted) for seed in placements):
                    raise ValueError(
                        f"the masks miss {length} words with substitutions at {substituted}"
                    )

    @property
    def ones(self) -> list[list[int]]:
        """The offsets of the 1 bits in each mask."""
        return [
            [offset for offset, bit in enumerate(mask) if bit == "1"]
            for mask in self.masks
        ]

    @property
    def lead(self) -> int:
        """The maximum number of words by which a window can start before its seed."""
        return self.window - min(map(len, self.masks))


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return `(doc_id, text_hash, item_id, coverage, substitutions, start_word, end_word)` for each overlapping pair.

    Words are lowercased runs of letters and digits. `coverage` is the fraction of the item's windows that matched,
    and `substitutions` is the minimum over those matches. Uncontaminated, null and empty texts produce no rows, and
    duplicate rows in either table are reported once. Null ids are preserved. Null or too-short items match nothing.

    The corpus is scanned once and not shuffled: a Bloom filter of at most 16 MB prefilters its seeds before the join.
    """
    items = benchmark.select(
        col("item_id").cast("long"), text_or_empty(benchmark).alias("text")
    )
    raw_item_seeds = map_texts(
        items,
        partial(_extract_seeds, seeds, _BEYOND_ITEM, None),
        f"item_id long, {_SEED_SCHEMA}",
    )
    item_seeds = materialize_to_parquet(
        raw_item_seeds, new_scratch_path(docs.sparkSession, "benchmark-seeds")
    )
    extract_doc_seeds = partial(
        _extract_seeds, seeds, _BEYOND_DOCUMENT, _build_bloom_filter(item_seeds)
    )
    doc_seeds = map_texts(
        texts_with_hash(docs),
        extract_doc_seeds,
        f"doc_id long, text_hash long, {_SEED_SCHEMA}",
    )
    hits = doc_seeds.alias("doc").join(
        prepare_lookup_table(item_seeds, weight=4).alias("item"), "seed"
    )
    return (
        _find_matching_windows(hits, seeds)
        .groupBy(*ROW_KEY, "item_id")
        .agg(
            (count_distinct("item_start") / F.max("item_windows")).alias("coverage"),
            F.min("substitutions").alias("substitutions"),
            F.min("start_word").alias("start_word"),
            F.max("end_word").alias("end_word"),
        )
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return the rows of `docs` whose text overlaps no benchmark item, keeping all columns."""
    overlap_keys = find_overlaps(docs, benchmark, seeds).select(*ROW_KEY)
    contaminated = prepare_lookup_table(
        materialize_to_parquet(
            overlap_keys, new_scratch_path(docs.sparkSession, "leaks")
        )
    )
    return docs.join(contaminated, row_key_condition(docs, contaminated), "left_anti")


def _find_matching_windows(hits: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Return the item windows around each seed hit that match the document within the substitution limit."""
    word_matches = zip_with(
        "doc.context", "item.context", lambda doc_word, item_word: doc_word == item_word
    )
    length = least("item.n_words", lit(seeds.window))
    item_start, doc_start = (
        col(f"{side}.position") - col("back") for side in ("item", "doc")
    )
    window = F.slice("agrees", seeds.lead - col("back") + 1, length.cast("int"))
    substitutions = size(array_remove(window, True)).cast("long")
    item_windows = col("item.n_words") - length + 1
    return (
        hits.where(col("item.n_words") >= seeds.shortest_item)
        .withColumn("agrees", word_matches)
        .withColumn("back", explode(lit(list(range(seeds.lead + 1)))))
        .where(
            item_start.between(0, item_windows - 1)
            & (substitutions * seeds.window <= seeds.substitutions * length)
        )
        .select(
            *ROW_KEY,
            "item_id",
            item_start.alias("item_start"),
            item_windows.alias("item_windows"),
            substitutions.alias("substitutions"),
            greatest(doc_start, lit(0)).alias("start_word"),
            least(doc_start + length, "doc.n_words").alias("end_word"),
        )
    )


def _build_bloom_filter(item_seeds: DataFrame) -> np.ndarray:
    """Build a Bloom filter of the seeds as 64-bit words. An oversized benchmark only raises the false positive rate."""
    num_bits = min(
        1 << (max(item_seeds.count(), 1) * _BLOOM_BITS_PER_SEED).bit_length(),
        _MOST_FILTER_BITS,
    )
    probes = array(
        *(
            shiftrightunsigned("seed", shift).bitwiseAND(num_bits - 1)
            for shift in _PROBE_SHIFTS
        )
    )
    nonzero_words = (
        item_seeds.select(explode(probes).alias("bit"))
        .groupBy(shiftright("bit", 6).alias("word"))
        .agg(bit_or(expr("shiftleft(1L, int(bit % 64))")).alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(num_bits // 64, "<i8")
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitset.view("<u8")


def _probe_bloom_filter(bloom: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    indices = np.arange(len(hashes))
    for shift in _PROBE_SHIFTS:
        bit = (hashes >> shift) & (len(bloom) * 64 - 1)
        is_set = (bloom[(bit >> 6).view(np.int64)] >> (bit & 63)) & 1 == 1
        indices, hashes = indices[is_set], hashes[is_set]
    return indices


def _extract_seeds(
    seeds: SpacedSeeds, beyond: int, bloom: np.ndarray | None, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield each text's seeds that pass the optional Bloom filter, with the context words their windows can cover."""
    words = _normalize_words(batch["text"])
    padded = words.padded(beyond, before=seeds.lead, after=seeds.window)
    context_offsets = np.arange(-seeds.lead, seeds.window)
    for mask_offsets in seeds.ones:
        count = len(padded.values) - mask_offsets[-1]
        hashes = hash_columns(
            (padded.values[i : i + count] for i in mask_offsets),
            count,
            sum(1 << i for i in mask_offsets),
        )
        indices = (
            np.arange(count) if bloom is None else _probe_bloom_filter(bloom, hashes)
        )
        rows = np.searchsorted(padded.offsets, indices, side="right") - 1
        positions = indices - padded.offsets[rows] - seeds.lead
        in_bounds = np.flatnonzero(
            (positions >= 0) & (positions + mask_offsets[-1] < words.lengths[rows])
        )
        for chunk in np.array_split(in_bounds, len(in_bounds) // _SEEDS_PER_BATCH + 1):
            context = Ragged(
                padded.values[indices[chunk, None] + context_offsets].ravel(),
                np.full(len(chunk), len(context_offsets)),
            )
            yield pa.record_batch(
                {
                    **{
                        name: batch[name].take(rows[chunk])
                        for name in batch.column_names
                        if name != "text"
                    },
                    "seed": hashes[indices[chunk]].view(np.int64),
                    "position": positions[chunk],
                    "n_words": words.lengths[rows[chunk]],
                    "context": context.to_arrow(),
                }
            )


def _normalize_words(texts: pa.Array) -> Ragged:
    """Lowercase the texts, replace punctuation with spaces and return the word hashes.

    Non-ASCII punctuation is rare and is handled by a regex. ASCII punctuation is frequent and uses a byte lookup table.
    """
    lowered = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pM\pN\x00-\x7f]", " "
    )
    validity, offsets, data = lowered.buffers()
    cleaned = pa.py_buffer(_PUNCTUATION_TO_SPACES[np.frombuffer(data, np.uint8)])
    return split_words(
        pa.Array.from_buffers(lowered.type, len(lowered), [validity, offsets, cleaned])
    ).hashes()
