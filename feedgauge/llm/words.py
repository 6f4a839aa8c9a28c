"""Split a batch of texts into dictionary-encoded words, so per-word computations run once per distinct word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from feedgauge.llm.ragged import Ragged


@dataclass(frozen=True)
class EncodedWords:
    """The words of each text, stored as `codes` that index into the batch's `vocabulary`."""

    codes: Ragged
    vocabulary: pa.Array

    def mapped(self, lookup: np.ndarray | pa.Array) -> Ragged:
        """Replace each word with its value in `lookup`, an array aligned with `vocabulary`."""
        return Ragged(np.asarray(lookup)[self.codes.values], self.codes.lengths)

    def hashes(self) -> Ragged:
        """Return each text's words as 64-bit hashes, which are stable across batches."""
        return self.mapped(hash_strings(self.vocabulary))


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts into words on ASCII whitespace: space and the control characters from tab to carriage return."""
    return encode_lists(pc.ascii_split_whitespace(texts))


def encode_lists(lists: pa.Array) -> EncodedWords:
    """Dictionary-encode lists of strings as `EncodedWords`, dropping empty and whitespace-only strings."""
    encoded = pc.list_flatten(lists).dictionary_encode()
    codes = Ragged(
        encoded.indices.to_numpy(),
        pc.list_value_length(lists).to_numpy().astype(np.int64),
    )
    is_nonblank = (
        pc.binary_length(pc.ascii_trim_whitespace(encoded.dictionary)).to_numpy() > 0
    )
    return EncodedWords(
        codes if is_nonblank.all() else codes.where(is_nonblank[codes.values]),
        encoded.dictionary,
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))
