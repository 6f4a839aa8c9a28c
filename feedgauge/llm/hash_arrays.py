"""A compact, memory-mappable index from sorted 64-bit hashes to rows of counts.

The leading bits of a hash select a bucket of a few entries, so only the remaining bits are stored. Most entries share
a few distinct rows of counts, so rows are dictionary-encoded with a one-byte code per entry. This takes under 6 bytes
per entry, and a lookup touches one page of each array regardless of its length.

Arrays for consecutive hash ranges can be concatenated. Each becomes a segment with its own buckets and codes, and one
lookup covers all segments. A file stores the arrays back to back in NumPy's `.npy` format.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, fields, replace
from typing import Self

import numpy as np
import pyarrow as pa
from numpy.lib import format as npy

from feedgauge.llm.flat_files import mapped, new_file
from feedgauge.llm.ragged import hash_columns

# Upper bound on the average number of entries per bucket.
_BUCKET_ENTRIES = 8
# Code 0 is the all-zero row returned for missing hashes. The escape code marks entries whose row is stored separately.
_ESCAPE_CODE = 255
_SEGMENT_FIELDS = 5


@dataclass(frozen=True, eq=False)
class HashArray:
    """A bucketed hash index: segment metadata, bucket start offsets, and each entry's remainder and code.

    A segment records its minimum hash, bucket width in bits, bucket count, first bucket and first row. Its `rows`
    hold the counts for each code, followed by the counts for its escaped entries, whose indices are in `rare`.
    """

    segments: np.ndarray
    starts: np.ndarray
    remainders: np.ndarray
    codes: np.ndarray
    rare: np.ndarray
    rows: np.ndarray

    @classmethod
    def build(cls, hashes: np.ndarray, counts: np.ndarray, *, exact: bool) -> Self:
        """Build an index from one or more distinct, ascending hashes and `counts` with one column per hash.

        Unless `exact`, remainders are truncated to 32 bits, giving a false positive rate of about 1 in 500 million.
        """
        encoded = pa.array(hash_columns(counts, len(hashes))).dictionary_encode()
        dict_indices = encoded.indices.to_numpy()
        code_map = np.full(len(encoded.dictionary), _ESCAPE_CODE, np.uint8)
        most_frequent = np.argsort(-np.bincount(dict_indices), kind="stable")[
            : _ESCAPE_CODE - 1
        ]
        code_map[most_frequent] = np.arange(len(most_frequent)) + 1
        codes = code_map.take(dict_indices)
        entry_by_code = np.zeros(_ESCAPE_CODE + 1, np.intp)
        entry_by_code[codes] = np.arange(len(codes))
        escaped = np.flatnonzero(codes == _ESCAPE_CODE)
        rows = counts.take(np.append(entry_by_code[:_ESCAPE_CODE], escaped), axis=1).T
        rows[0] = 0
        num_buckets = 2 << (len(hashes) // _BUCKET_ENTRIES // 2).bit_length()
        shift = np.uint64(
            max(
                int(hashes[-1] - hashes[0]).bit_length()
                - (num_buckets - 1).bit_length(),
                0,
            )
        )
        bucket_ids, remainders = _split(
            hashes - hashes[0],
            shift,
            num_buckets,
            np.dtype(np.uint64 if exact else np.uint32),
        )
        starts = np.append(
            0, np.cumsum(np.bincount(bucket_ids, minlength=num_buckets + 1))
        )
        segment = np.array([hashes[0], shift, num_buckets, 0, 0], np.uint64)
        return cls(
            segment,
            _downcast(starts),
            remainders,
            codes,
            _downcast(escaped),
            _downcast(rows.ravel()),
        )

    @classmethod
    def open(cls, location: str) -> Self:
        """Open a file written by `write` or `concatenate`, memory-mapping it if it is local."""
        file = pa.BufferReader(mapped(location))
        arrays = []
        for _ in fields(cls):
            npy.read_magic(file)
            (length,), _, dtype = npy.read_array_header_1_0(file)
            arrays.append(
                np.frombuffer(file.read_buffer(length * dtype.itemsize), dtype)
            )
            file.read(-file.tell() % npy.ARRAY_ALIGN)
        return cls(*arrays)

    def write(self, location: str) -> None:
        """Write the arrays to a single file."""
        _write_parts(lambda: [self], location)

    def look_up(self, hashes: np.ndarray, width: int) -> np.ndarray:
        """Return a row of `width` counts per hash, or zeros if it is missing, using binary search within its bucket."""
        segments = self.segments.reshape(-1, _SEGMENT_FIELDS).T
        segment_ids = np.searchsorted(segments[0, 1:], hashes, side="right")
        min_hash, shift, num_buckets, first_bucket, first_row = segments.take(
            segment_ids, axis=1
        )
        bucket_ids, targets = _split(
            hashes - min_hash, shift, num_buckets, self.remainders.dtype
        )
        bucket_ids += first_bucket.view(np.intp)
        first = self.starts.take(bucket_ids).astype(np.intp)
        last = self.starts.take(bucket_ids + 1).astype(np.intp) - 1
        cursor = np.minimum(first, last)
        for power in reversed(range(int((last - first).max(initial=0)).bit_length())):
            probe = np.minimum(cursor + (1 << power), last)
            cursor += (probe - cursor) * (self.remainders.take(probe) <= targets)
        found = (first <= last) & (self.remainders.take(cursor) == targets)
        codes = (self.codes.take(cursor) * found).astype(np.intp)
        escaped = np.flatnonzero(codes == _ESCAPE_CODE)
        codes += first_row.view(np.intp)
        codes[escaped] = _ESCAPE_CODE * (segment_ids[escaped] + 1) + np.searchsorted(
            self.rare, cursor[escaped].astype(self.rare.dtype)
        )
        return self.rows.reshape(-1, width).take(codes, axis=0)


def concatenate(sources: Sequence[str], target: str) -> None:
    """Concatenate files with ascending, non-overlapping hash ranges into one, loading one source at a time."""

    def iter_rebased_parts() -> Iterator[HashArray]:
        bucket_offset = entry_offset = row_offset = 0
        for part in map(HashArray.open, sources):
            segments = part.segments.reshape(-1, _SEGMENT_FIELDS) + np.array(
                [0, 0, 0, bucket_offset, row_offset], np.uint64
            )
            starts, escaped = (
                _downcast(indices.astype(np.int64) + entry_offset)
                for indices in (part.starts, part.rare)
            )
            yield replace(part, segments=segments.ravel(), starts=starts, rare=escaped)
            bucket_offset, entry_offset = bucket_offset + len(
                starts
            ), entry_offset + len(part.codes)
            row_offset += _ESCAPE_CODE * len(segments) + len(escaped)

    _write_parts(iter_rebased_parts, target)


def _write_parts(get_parts: Callable[[], Iterable[HashArray]], location: str) -> None:
    layouts = [
        {name: (len(array), array.dtype) for name, array in vars(part).items()}
        for part in get_parts()
    ]
    with new_file(location) as file:
        for field in fields(HashArray):
            lengths, dtypes = zip(*(layout[field.name] for layout in layouts))
            dtype = np.result_type(*set(dtypes))
            npy.write_array_header_1_0(
                file,
                {"descr": dtype.str, "fortran_order": False, "shape": (sum(lengths),)},
            )
            for part in get_parts():
                file.write(getattr(part, field.name).astype(dtype, copy=False))
            file.write(bytes(-file.tell() % npy.ARRAY_ALIGN))


def _split(
    offsets: np.ndarray,
    shift: np.ndarray,
    num_buckets: np.ndarray | int,
    dtype: np.dtype,
) -> tuple[np.ndarray, np.ndarray]:
    """Split segment offsets into bucket ids and remainders. Out-of-range offsets map to an empty sentinel bucket."""
    remainder_bits = 8 * dtype.itemsize
    remainders = offsets >> (np.maximum(shift, remainder_bits) - remainder_bits)
    return np.minimum(offsets >> shift, num_buckets).astype(np.intp), remainders.astype(
        dtype
    )


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))
