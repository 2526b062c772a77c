"""Vectorized word splitting and n-gram hashing, without allocating a Python object per word."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

WHITE_SPACE = b" \t\n\x0b\x0c\r"

# The odd number nearest to 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """The concatenated words of several UTF-8 texts. Text ``n`` spans the words ``bounds[n]:bounds[n + 1]``."""

    tokens: pa.Array
    bounds: np.ndarray
    # The texts joined into one buffer, and the byte offsets of each text and each word within it.
    data: bytes
    origins: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word. Each distinct word is hashed once."""
        dict_encoded = self.tokens.dictionary_encode()
        distinct = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
        )[dict_encoded.indices.to_numpy()]

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Map each word index to the index of the text that contains it."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def excerpt(self, start: int, end: int) -> bytes:
        """Return the original bytes spanning the words ``start:end``."""
        return (
            self.data[self.starts[start] : self.ends[end - 1]] if start < end else b""
        )

    def without(self, text_index: int, spans: Iterable[Sequence[int]]) -> str:
        """Return a text with the given word spans removed, preserving everything between and around them."""
        parts = []
        cursor = self.origins[text_index]
        first_word = self.bounds[text_index]
        for start, end in merged(spans):
            parts.append(self.data[cursor : self.starts[first_word + start]])
            cursor = self.ends[first_word + end - 1]
        return b"".join(
            [*parts, self.data[cursor : self.origins[text_index + 1] - 1]]
        ).decode(errors="replace")


def split_words(
    texts: Sequence[bytes], separators: bytes = WHITE_SPACE, fold_case: bool = False
) -> Words:
    """Split texts into words on runs of ``separators``, which must be ASCII and include the space character."""
    data = b" ".join([b"", *texts, b""])
    in_word = np.frombuffer(
        data.translate(bytes(byte not in separators for byte in range(256))), np.bool_
    )
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2].copy()
    ends = boundaries[1::2]
    word_bytes = (data.lower() if fold_case else data).translate(None, separators)
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    tokens = pa.Array.from_buffers(
        pa.large_binary(),
        len(starts),
        [None, pa.py_buffer(offsets), pa.py_buffer(word_bytes)],
    )
    text_offsets = np.cumsum([1, *(len(text) + 1 for text in texts)])
    return Words(
        tokens, np.searchsorted(starts, text_offsets), data, text_offsets, starts, ends
    )


def ngram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every n-gram of ``length`` consecutive values, including those that cross text boundaries."""
    count = max(len(hashes) - length + 1, 0)
    ngrams = np.zeros(count, np.uint64)
    for offset in range(length):
        ngrams += hashes[offset : offset + count]
        ngrams *= _HASH_MULTIPLIER
    return ngrams ^ (ngrams >> np.uint64(32))


def merged(spans: Iterable[Sequence[int]]) -> list[list[int]]:
    """Merge overlapping or adjacent half-open intervals and return them in sorted order."""
    union: list[list[int]] = []
    for start, end in sorted(map(tuple, spans)):
        if union and start <= union[-1][1]:
            union[-1][1] = max(union[-1][1], end)
        else:
            union.append([start, end])
    return union
