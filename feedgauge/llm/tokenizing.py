"""Tokenize text with a `tokenizers` file, caching the token ids of each distinct word.

Byte-pair encoders never merge across the start of a word, and most words in a corpus are repeats. Texts are therefore
split into fragments at word boundaries, the library encodes only the fragments missing from this worker's cache, and
Arrow reassembles the ids. The result is identical to encoding the whole text.
"""

import os
import string
from functools import cached_property, lru_cache
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from feedgauge.llm.flat_files import mapped
from feedgauge.llm.ragged import Ragged

_REMEMBERED_FRAGMENTS = 500_000
_MAX_CACHED_FRAGMENT_LENGTH = 48
_FRAGMENTS_PER_CALL = 256
_TOKEN_ID_DTYPE = np.dtype("<u4")
# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
# A Unicode noncharacter, registered as a special token so that many fragments can be encoded in one call.
_SEPARATOR = chr(0xFFFF)
_PROBE_TEXT = "It's one  test, of the 12 345 cuts.\nNew line:\n\nnext!\n  indented (é ü) 'tis\tall \n end. "


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return f"{folder or os.environ['TOKENIZER_DIR']}/{name}"


def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer from a file, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_buffer(mapped(path).to_pybytes())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class CachingEncoder:
    """A tokenizer with a bounded fragment cache. Encodes whole texts if a probe shows that splitting changes the ids."""

    def __init__(self, path: str):
        self._path = path
        self._joining = load_tokenizer(path)
        special_tokens = [
            token.content.encode()
            for token in self._joining.get_added_tokens_decoder().values()
        ]
        self._joining.add_special_tokens([_SEPARATOR])
        self._separator_id = self._joining.token_to_id(_SEPARATOR)
        self._known: dict[bytes, bytes] = {}
        # Special tokens are matched first, so never split inside or immediately before one.
        self._starts_word = _build_byte_mask(
            range(33, 256),
            but=_UNICODE_SPACE_LEAD_BYTES + bytes(token[0] for token in special_tokens),
        )
        self._is_mark = _build_byte_mask(
            string.punctuation.encode(), but=b"".join(special_tokens)
        )
        self._is_letter = _build_byte_mask(string.ascii_letters.encode())
        expected_ids = _encode_text(self._joining, _PROBE_TEXT).tolist()
        self._by_word = (
            self._encode(pa.array([_PROBE_TEXT]), by_word=True).values.tolist()
            == expected_ids
        )

    def encode(self, texts: pa.Array, end_id: int) -> Ragged:
        """Return each text's token ids followed by `end_id`. No other special tokens are added."""
        ids = self._encode(texts, self._by_word)
        return Ragged(np.insert(ids.values, ids.offsets[1:], end_id), ids.lengths + 1)

    @cached_property
    def _plain(self) -> Tokenizer:
        """The tokenizer without the separator token, for the rare text that contains that code point."""
        return load_tokenizer(self._path)

    def _encode(self, texts: pa.Array, by_word: bool) -> Ragged:
        texts = texts.cast(pa.large_binary())
        _, offsets_buffer, content = texts.buffers()
        text_offsets = np.frombuffer(
            offsets_buffer, np.int64, texts.offset + len(texts) + 1
        )[texts.offset :]
        content = content.slice(text_offsets[0], text_offsets[-1] - text_offsets[0])
        text_offsets = text_offsets - text_offsets[0]
        is_split = (
            self._cuts(np.frombuffer(content, np.uint8), text_offsets)
            if by_word
            else np.zeros(len(content) + 1, bool)
        )
        is_split[text_offsets] = True
        split_offsets = np.flatnonzero(is_split)
        fragments = pa.Array.from_buffers(
            pa.large_binary(),
            len(split_offsets) - 1,
            [None, pa.py_buffer(split_offsets), content],
        )
        dict_encoded = fragments.dictionary_encode()
        ids = self._recall(dict_encoded.dictionary.to_numpy(zero_copy_only=False)).take(
            dict_encoded.indices
        )
        id_offsets = (
            np.frombuffer(ids.buffers()[1], np.int64, len(split_offsets))[
                np.searchsorted(split_offsets, text_offsets)
            ]
            // _TOKEN_ID_DTYPE.itemsize
        )
        return Ragged(
            np.frombuffer(ids.buffers()[2], _TOKEN_ID_DTYPE, id_offsets[-1]),
            np.diff(id_offsets),
        )

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Mark splits before a word's leading space, around its leading newline, and between a letter and punctuation."""
        left, right = data[:-1], data[1:]
        precedes_word = self._starts_word[right]
        # Trailing whitespace in one text must not be treated as leading whitespace of the next.
        precedes_word[
            text_offsets[(text_offsets > 0) & (text_offsets < len(data))] - 1
        ] = False
        is_leading_newline = precedes_word & (left == ord("\n"))
        is_split = np.zeros(len(data) + 1, bool)
        is_split[:-2] = is_leading_newline | (precedes_word & (left == ord(" ")))
        is_split[1:-1] |= is_leading_newline
        punct_indices = np.flatnonzero(self._is_mark[right])
        is_split[punct_indices[self._is_letter[left[punct_indices]]] + 1] = True
        return is_split

    def _recall(self, fragments: np.ndarray) -> pa.Array:
        """Return each fragment's token ids as bytes, tokenizing only on a cache miss."""
        if len(self._known) > _REMEMBERED_FRAGMENTS:
            # Evict the newest entries, since frequent words tend to be cached early.
            for fragment in list(
                islice(
                    reversed(self._known),
                    len(self._known) - _REMEMBERED_FRAGMENTS * 4 // 5,
                )
            ):
                del self._known[fragment]
        ids = list(map(self._known.get, fragments))
        miss_indices = [
            index for index, fragment_ids in enumerate(ids) if fragment_ids is None
        ]
        for start in range(0, len(miss_indices), _FRAGMENTS_PER_CALL):
            batch_indices = miss_indices[start : start + _FRAGMENTS_PER_CALL]
            batch = fragments[batch_indices].tolist()
            for index, fragment, fragment_ids in zip(
                batch_indices, batch, self._tokenize(batch)
            ):
                ids[index] = fragment_ids
                if len(fragment) <= _MAX_CACHED_FRAGMENT_LENGTH:
                    self._known[fragment] = fragment_ids
        return pa.array(ids, pa.large_binary())

    def _tokenize(self, fragments: list[bytes]) -> list[bytes]:
        joined = _SEPARATOR.encode().join(fragments).decode()
        if (
            joined.count(_SEPARATOR) >= len(fragments)
            or len(joined) > _MAX_CACHED_FRAGMENT_LENGTH * _FRAGMENTS_PER_CALL
        ):
            texts = map(bytes.decode, fragments)
            return [
                _encode_text(
                    self._plain if _SEPARATOR in text else self._joining, text
                ).tobytes()
                for text in texts
            ]
        ids = _encode_text(self._joining, joined)
        separator_offsets = (
            np.flatnonzero(ids == self._separator_id) * _TOKEN_ID_DTYPE.itemsize
        ).tolist()
        id_bytes = ids.tobytes()
        return [
            id_bytes[start + _TOKEN_ID_DTYPE.itemsize : end]
            for start, end in pairwise(
                [-_TOKEN_ID_DTYPE.itemsize, *separator_offsets, len(id_bytes)]
            )
        ]


@lru_cache(maxsize=1)
def encoder_for(path: str) -> CachingEncoder:
    """Return the per-process encoder for a tokenizer file, so that its cache is reused across tasks."""
    # Spark gives a task one core, so the library's own threads would only compete with other tasks.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return CachingEncoder(path)


def _encode_text(tokenizer: Tokenizer, text: str) -> np.ndarray:
    return np.array(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
        _TOKEN_ID_DTYPE,
    )


def _build_byte_mask(byte_values: bytes | range, but: bytes = b"") -> np.ndarray:
    return np.isin(np.arange(256), list(set(byte_values) - set(but)))
