"""Hashes of words and word n-grams, computed with numpy for whole Arrow batches.

Texts stay UTF-8 bytes in Arrow's buffers.  Words are separated by ASCII
bytes only, so byte classes find them without decoding, and a word that
holds non-ASCII letters stays whole.  Every word becomes a 64-bit
polynomial hash taken from running sums, so the work per byte is a few
vectorised operations whatever the number of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
#: For work that needs many times the memory of its text, as arrays with several values for every letter do.
SMALL_SLICE_BYTES = 1 << 20
BLOCK_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15 | 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags, true within the inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


SPACE = byte_class((0x20, 0x20), (0x09, 0x0D))
NOT_SPACE = ~SPACE
ALNUM = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
EXACT = np.arange(256, dtype=np.uint8)
LOWER = np.where(byte_class((0x41, 0x5A)), EXACT + 32, EXACT).astype(np.uint8)
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


@lru_cache(maxsize=4)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    n = 1 << bits
    up, down = np.full(n, BASE, np.uint64), np.full(n, pow(BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of at most ``limit`` bytes of text each; a longer text is a slice of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        i = 0
        while i < len(ends):
            done = ends[i - 1] if i else 0
            j = max(i + 1, int(np.searchsorted(ends, done + limit, "right")))
            yield batch.slice(i, j - i)
            i = j


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(all bytes, offset of each text and the end) of a string column; null is an empty text."""
    if column.null_count:
        column = pc.fill_null(column, "")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, kind, len(column) + 1, column.offset * np.dtype(kind).itemsize).astype(np.int64)
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8, int(at[-1] - at[0]), int(at[0])), at - at[0]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: np.ndarray = EXACT) -> np.ndarray:
    """A 64-bit hash of each span of bytes; spans are disjoint and in order, ``fold`` maps bytes first."""
    out = np.empty(len(starts), np.uint64)
    values = BYTE_VALUES[fold]
    i = 0
    while i < len(starts):
        a = int(starts[i])
        j = max(i + 1, int(np.searchsorted(ends, a + BLOCK_BYTES, "right")))
        n = int(ends[j - 1]) - a
        up, down = _powers(max(20, n.bit_length()))
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values[data[a:a + n]] * up[:n], out=sums[1:])
        first = starts[i:j] - a
        out[i:j] = (sums[ends[i:j] - a] - sums[first]) * down[first]
        i = j
    return mix(out)


@dataclass
class Words:
    """Words of several texts: text ``i`` has words ``offsets[i]`` to ``offsets[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


def runs(flag: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, run offset of each text) of the maximal runs of true flags within each text."""
    n = len(flag)
    if not n:
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    begins, stops = flag.copy(), flag.copy()
    begins[1:] &= ~flag[:-1] | edge[1:n]
    stops[:-1] &= ~flag[1:] | edge[1:n]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets)


def find_words(column: pa.Array, inside: np.ndarray = NOT_SPACE, fold: np.ndarray = LOWER) -> Words:
    """The words of each text of a column, hashed; by default split at ASCII white space with A-Z lower-cased."""
    data, offsets = text_bytes(column)
    starts, ends, at = runs(inside[data], offsets)
    return Words(span_hashes(data, starts, ends, fold), starts, ends, at)


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """The hash of every ``n`` consecutive values (also those that cross from one text into the next)."""
    m = max(0, len(hashes) - n + 1)
    out = np.full(m, n, np.uint64)
    for k in range(n):
        out = out * np.uint64(BASE) + hashes[k:k + m]
    return mix(out)


def text_ngrams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(n-gram hashes, their offset per text); a text of fewer words, but not none, is one n-gram of its own length."""
    counts = words.counts
    sizes = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    text = np.repeat(np.arange(len(counts)), sizes)
    at = words.offsets[text] + np.arange(offsets[-1]) - offsets[text]
    out = np.empty(offsets[-1], np.uint64)
    whole = counts[text] >= n
    out[whole] = ngrams(words.hashes, n)[at[whole]]
    for k in range(1, n):
        short = counts[text] == k
        if short.any():
            out[short] = ngrams(words.hashes, k)[at[short]]
    return out, offsets
