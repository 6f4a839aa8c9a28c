"""Count tables that Spark aggregates and stores as sorted hash arrays, which workers memory-map for key lookups.

A table is range-partitioned into shards by key hash, so shards stay balanced even when key frequencies are skewed.
Tasks pre-aggregate their counts and shuffle them as compressed payloads, which is much smaller and faster than one
row per key. To keep payloads large, each sender emits at most `FAN_OUT` of them. With more shards than that, a payload
holds the keys of a `span` of shards and is routed to one of them, which merges its inputs and repartitions the result.

Task memory limits the size of a shard, but every batch of lookups reads every file, so finished shards are
concatenated into a few large files.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import zstandard

from feedgauge.llm.flat_files import is_local_path
from feedgauge.llm.hash_arrays import HashArray, concatenate
from feedgauge.llm.ragged import hash_columns, find_run_starts

FAN_OUT = 256
SHARDS_PER_FILE = 64
# Sized so that a search's working arrays fit in the CPU cache.
_PROBES_PER_SEARCH = 1 << 13
# Keys wider than this are hashes, which do not benefit from sorting.
_ID_BITS = 40
# A payload with a span of 0 and no data acknowledges that a shard has been written.
PAYLOAD_SCHEMA = "table string, shard long, span long, entries long, keys array<array<binary>>, counts array<array<binary>>"
_PAYLOAD_ARROW_SCHEMA = pa.schema(
    {
        "table": pa.string(),
        "shard": pa.int64(),
        "span": pa.int64(),
        "entries": pa.int64(),
    }
    | dict.fromkeys(["keys", "counts"], pa.list_(pa.list_(pa.binary())))
)


@dataclass(frozen=True)
class ShardRouting:
    """The multi-stage shuffle plan that routes payloads to the shards of a table."""

    shards: int
    fan_out: int = FAN_OUT

    @property
    def spans(self) -> list[int]:
        """The number of shards a payload covers at each shuffle stage. The last is always 1."""
        spans = [1]
        while spans[0] * self.fan_out < self.shards:
            spans.insert(0, spans[0] * self.fan_out)
        return spans


@dataclass(frozen=True)
class KeyCounts:
    """Counts of distinct keys, sorted by hash. `keys` and `counts` are uint64 arrays with one row per field."""

    hashes: np.ndarray
    keys: np.ndarray
    counts: np.ndarray

    @classmethod
    def summed(cls, keys: np.ndarray, counts: np.ndarray | None = None) -> Self:
        """Sum the counts by key. If `counts` is omitted, count the occurrences of each key."""
        hashes = hash_columns(keys, keys.shape[1])
        order = np.argsort(hashes)
        starts = find_run_starts(hashes[order])
        if counts is None:
            totals = np.diff(starts, append=len(order)).astype(np.uint64)[None]
        else:
            totals = np.empty((len(counts), len(starts)), np.uint64)
            ends = np.roll(starts, -1) - 1
            for total, column in zip(totals, counts):
                total[:] = np.diff(
                    column.take(order).cumsum(dtype=np.uint64).take(ends),
                    prepend=np.uint64(0),
                )
        return cls(hashes[order[starts]], keys.take(order[starts], axis=1), totals)

    @classmethod
    def merged(cls, payloads: Iterable[pa.RecordBatch]) -> Self:
        """Merge payloads incrementally, so memory scales with the number of distinct keys rather than payloads."""
        keys, counts = [], []
        for batch in payloads:
            for row in batch.to_pylist():
                keys.append(_decompress_columns(row["keys"], row["entries"]))
                keys[-1][:1] = keys[-1][:1].cumsum(axis=1)
                counts.append(_decompress_columns(row["counts"], row["entries"]))
            if sum(chunk.shape[1] for chunk in keys[1:]) > max(
                keys[0].shape[1], 1 << 21
            ):
                partial_sums = cls.summed(np.hstack(keys), np.hstack(counts))
                keys, counts = [partial_sums.keys], [partial_sums.counts]
        keys, counts = np.hstack(keys), np.hstack(counts)
        return cls.summed(keys, counts)

    def parcels(
        self, table: str, routing: ShardRouting, sender: int, span: int | None = None
    ) -> pa.RecordBatch:
        """Serialize the counts into one payload per `span` of shards, using the widest span by default.

        The target shard within a span is assigned round-robin by `sender`. Each payload is sorted by its first key
        column, which is delta-encoded.
        """
        rows, span = [], span or routing.spans[0]
        leading_key = (
            np.minimum(self.keys[0], (1 << _ID_BITS) - 1) if len(self.keys) else 0
        )
        order = np.argsort(
            _assign_spans(self.hashes, routing.shards, span) << _ID_BITS | leading_key
        )
        keys = self.keys.take(order, axis=1)
        counts = self.counts.take(order, axis=1)
        for first_shard, bounds in _slice_by_shard(self.hashes, routing.shards, span):
            keys[:1, bounds] = np.diff(keys[:1, bounds], prepend=np.uint64(0))
            destination = (
                table,
                first_shard + sender % min(span, routing.shards - first_shard),
                span,
            )
            rows.append(
                (
                    *destination,
                    bounds.stop - bounds.start,
                    _compress_columns(keys[:, bounds]),
                    _compress_columns(counts[:, bounds]),
                )
            )
        return pa.RecordBatch.from_pylist(
            [dict(zip(_PAYLOAD_ARROW_SCHEMA.names, row)) for row in rows],
            _PAYLOAD_ARROW_SCHEMA,
        )

    def write(self, folder: str, table: str, shard: int) -> pa.RecordBatch:
        """Write the counts as one shard and return an acknowledgement. A retried task writes the same file.

        Single-column keys are few, so they keep their full hash. Multi-column keys make up most of a model, so their
        hashes are truncated.
        """
        HashArray.build(self.hashes, self.counts, exact=len(self.keys) < 2).write(
            _shard_path(folder, table, shard)
        )
        ack = {"table": table, "shard": shard, "span": 0, "entries": len(self.hashes)}
        return pa.RecordBatch.from_pylist([ack], _PAYLOAD_ARROW_SCHEMA)


@dataclass(frozen=True)
class CountTable:
    """A stored count table, with the number of entries in each shard."""

    folder: str
    name: str
    sizes: list[int]

    def gather(self, shard_folder: str, first_shard: int) -> None:
        """Concatenate the shards written by `KeyCounts.write` into the file that starts at `first_shard`."""
        if shards := self._filled(first_shard):
            source_paths = [
                _shard_path(shard_folder, self.name, shard) for shard in shards
            ]
            concatenate(source_paths, _shard_path(self.folder, self.name, first_shard))

    def look_up(self, keys: np.ndarray, width: int = 1) -> np.ndarray:
        """Return an array with a row for each of the table's `width` counts and a column per key, zero if missing."""
        hashes = hash_columns(keys, keys.shape[1])
        # Sort the probes so that each file is read in a single sequential pass.
        order = np.argsort(hashes)
        hashes = hashes[order]
        counts = np.zeros((len(order), width))
        open_file = _open_cached if is_local_path(self.folder) else HashArray.open
        for first_shard, bounds in _slice_by_shard(
            hashes, len(self.sizes), SHARDS_PER_FILE
        ):
            if self._filled(first_shard):
                hash_array = open_file(_shard_path(self.folder, self.name, first_shard))
                for start, end in pairwise(
                    [*range(bounds.start, bounds.stop, _PROBES_PER_SEARCH), bounds.stop]
                ):
                    counts[start:end] = hash_array.look_up(hashes[start:end], width)
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return counts.take(inverse_order, axis=0).T

    def _filled(self, first_shard: int) -> list[int]:
        return [
            shard
            for shard, size in enumerate(
                self.sizes[first_shard : first_shard + SHARDS_PER_FILE], first_shard
            )
            if size
        ]


# Memory maps use no private worker memory and the files are immutable, so they can be reused across batches.
_open_cached = lru_cache(maxsize=1 << 14)(HashArray.open)


def _assign_spans(hashes: np.ndarray, num_shards: int, span: int) -> np.ndarray:
    """Return the index of the span of shards that each hash belongs to."""
    return ((hashes >> 32) * np.uint64(num_shards) >> 32) // np.uint64(span)


def _slice_by_shard(
    sorted_hashes: np.ndarray, num_shards: int, span: int = 1
) -> Iterator[tuple[int, slice]]:
    """Yield the first shard of each non-empty span and its slice of `sorted_hashes`."""
    span_ids = _assign_spans(sorted_hashes, num_shards, span)
    for start, end in pairwise([*find_run_starts(span_ids).tolist(), len(span_ids)]):
        yield int(span_ids[start]) * span, slice(start, end)


def _shard_path(folder: str, table: str, shard: int) -> str:
    return f"{folder}/{table}/{shard:06d}.counts"


def _compress_columns(columns: np.ndarray) -> list[list[bytes]]:
    """Split each column into byte planes and compress them separately, omitting all-zero high-order planes."""
    compress = zstandard.ZstdCompressor(level=1).compress
    compressed = []
    for column in columns:
        planes = (
            column.view(np.uint8)
            .reshape(-1, 8)
            .T[: (int(column.max()).bit_length() + 7) // 8]
        )
        compressed.append([compress(plane.tobytes()) for plane in planes])
    return compressed


def _decompress_columns(compressed: list[list[bytes]], num_entries: int) -> np.ndarray:
    decompress = zstandard.ZstdDecompressor().decompress
    columns = np.zeros((len(compressed), num_entries), np.uint64)
    for column, compressed_planes in zip(columns, compressed):
        for plane, compressed_plane in zip(
            column.view(np.uint8).reshape(-1, 8).T, compressed_planes
        ):
            plane[:] = np.frombuffer(decompress(compressed_plane), np.uint8)
    return columns
