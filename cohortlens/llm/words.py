"""Hashes of words and word shingles, computed on whole Arrow batches.

A word is a longest run of characters other than space and the control
characters 9 to 13.  Hashing works on the UTF-8 bytes of many texts at once: a
polynomial hash of any byte range is a difference of prefix sums, so no text is
split into Python strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_CHUNK = 1 << 20
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """The finaliser of splitmix64: every input bit affects every output bit."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n + 1, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the offset of each; a null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def chunks(offsets: np.ndarray, size: int = _CHUNK) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about ``size`` bytes together, one text at least."""
    lo, n = 0, len(offsets) - 1
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + size, "right")) - 1)
        yield lo, hi
        lo = hi


class WordHasher:
    """Hashes the words of texts; keeps the tables that this needs."""

    def __init__(self, lower: bool = False):
        values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
        if lower:
            values[65:91] = values[97:123]
        self._values = values
        self._space = np.zeros(256, bool)
        self._space[[32, 9, 10, 11, 12, 13]] = True
        self._up = self._down = np.ones(1, np.uint64)

    def words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A hash for each word, and the offset of each text's words."""
        if len(self._up) <= len(data):
            self._up = _powers(_BASE, len(data))
            self._down = _powers(pow(_BASE, -1, 1 << 64), len(data))
        inside = ~self._space[data]
        before = np.zeros(len(data) + 1, bool)
        before[1:] = inside
        before[offsets] = False
        after = np.zeros(len(data) + 1, bool)
        after[:-1] = inside
        after[offsets] = False
        start = np.flatnonzero(inside & ~before[:-1])
        end = np.flatnonzero(inside & ~after[1:]) + 1
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self._values[data] * self._up[:len(data)], out=sums[1:])
        return mix((sums[end] - sums[start]) * self._down[start]), np.searchsorted(start, offsets)


def shingles(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each run of ``size`` words in a text, and each text's offset.

    A text with fewer words, but one at least, has one shingle of all its words.
    """
    counts = np.diff(offsets)
    if not len(words):
        return words, offsets
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    factors = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    left = np.repeat(offsets[1:], counts) - np.arange(len(words))
    out = np.zeros(len(words), np.uint64)
    for j in range(size):
        out += np.where(left > j, padded[j:j + len(words)] * factors[j], np.uint64(0))
    first = np.zeros(len(words), bool)
    first[offsets[:-1][counts > 0]] = True
    keep = (left >= size) | first
    return mix(out[keep]), np.concatenate([[0], np.cumsum(keep)])[offsets]


def each_chunk(texts: pa.Array, size: int, lower: bool = False
               ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Shingle hashes of a column, some texts at a time: (from, to, hashes, offsets)."""
    hasher = WordHasher(lower)
    data, offsets = text_bytes(texts)
    for lo, hi in chunks(offsets):
        at = offsets[lo:hi + 1]
        words, words_at = hasher.words(data[at[0]:at[-1]], at - at[0])
        yield lo, hi, *shingles(words, words_at, size)
