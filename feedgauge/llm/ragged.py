"""Ragged arrays backed by a flat NumPy array, with 64-bit hashing utilities."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the first multiplier of the SplitMix64 generator.
_HASH_INIT = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def hash_columns(
    columns: Iterable[np.ndarray], n_rows: int, seed: int = 0
) -> np.ndarray:
    """Hash uint64 columns row by row. Column order matters, and hashing a single column is collision-free."""
    hashes = np.full(n_rows, _HASH_INIT + np.uint64(seed)) * _HASH_MULTIPLIER
    for column in columns:
        hashes ^= column
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
        hashes *= _HASH_MULTIPLIER
    return hashes


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    output_offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - output_offsets, lengths) + np.arange(lengths.sum())


def find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_run_start)


@dataclass(frozen=True)
class Ragged:
    """Variable-length lists, stored as contiguous `values` and per-list `lengths`."""

    values: np.ndarray
    lengths: np.ndarray

    @classmethod
    def from_arrow(cls, lists: pa.Array | pa.ChunkedArray) -> Self:
        """Build from an Arrow list column that has no nulls."""
        return cls(
            pc.list_flatten(lists).to_numpy(),
            pc.list_value_length(lists).to_numpy().astype(np.int64),
        )

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list column. Hashes are reinterpreted as signed, since Spark has no unsigned types."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), values)

    def to_bytes(self) -> pa.BinaryArray:
        """Convert to an Arrow binary column containing the raw bytes of each list."""
        offsets = (self.offsets * self.values.itemsize).astype(np.int32)
        return pa.Array.from_buffers(
            pa.binary(),
            len(self),
            [None, pa.py_buffer(offsets), pa.py_buffer(self.values)],
        )

    def __len__(self) -> int:
        return len(self.lengths)

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @cached_property
    def offsets(self) -> np.ndarray:
        """The start offset of each list, followed by the end offset of the last one."""
        return np.concatenate([[0], np.cumsum(self.lengths)])

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def sums(self, per_value: np.ndarray) -> np.ndarray:
        """Sum `per_value`, an array aligned with `values`, within each list."""
        totals = np.zeros(
            len(self), np.float64 if per_value.dtype.kind == "f" else np.int64
        )
        is_nonempty = self.lengths > 0
        totals[is_nonempty] = np.add.reduceat(
            per_value, self.offsets[:-1][is_nonempty], dtype=totals.dtype
        )
        return totals

    def digests(self) -> np.ndarray:
        """Return a signed, order-independent hash of each list of 64-bit values."""
        return self.sums(
            hash_columns([self.values.view(np.uint64)], len(self.values)).view(np.int64)
        )

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values of each list by a boolean mask."""
        return Ragged(self.values[mask], self.sums(mask))

    def take(self, indices: np.ndarray) -> "Ragged":
        """Select the lists at the given row indices."""
        return Ragged(
            self.values[concat_ranges(self.offsets[indices], self.lengths[indices])],
            self.lengths[indices],
        )

    def padded(
        self, value: int, before: int | np.ndarray = 0, after: int | np.ndarray = 0
    ) -> "Ragged":
        """Pad each list with `before` leading and `after` trailing copies of `value`."""
        lengths = self.lengths + before + after
        result = Ragged(np.full(lengths.sum(), value, self.values.dtype), lengths)
        result.values[concat_ranges(result.offsets[:-1] + before, self.lengths)] = (
            self.values
        )
        return result

    def windows(self, width: int) -> "Ragged":
        """For each list, return the start indices in `values` of its sliding windows of size `width`."""
        counts = np.maximum(self.lengths - width + 1, 0)
        return Ragged(concat_ranges(self.offsets[:-1], counts), counts)

    def ngrams(self, width: int) -> "Ragged":
        """For each list of hashes, return the hash of every n-gram of size `width`."""
        count = max(len(self.values) - width + 1, 0)
        hashes = hash_columns(
            (self.values[shift : shift + count] for shift in range(width)), count
        )
        windows = self.windows(width)
        return Ragged(hashes[windows.values], windows.lengths)

    def distinct(self) -> "Ragged":
        """Deduplicate each list and sort it in ascending order."""
        sorted_lists = Ragged(self.values.copy(), self.lengths)
        for row in range(len(sorted_lists)):
            sorted_lists[row].sort()
        is_run_start = np.zeros(len(self.values), bool)
        is_run_start[find_run_starts(sorted_lists.values)] = True
        is_run_start[self.offsets[:-1][self.lengths > 0]] = True
        return sorted_lists.where(is_run_start)
