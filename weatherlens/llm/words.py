"""Hashes of words and of word windows, for many texts at once.

Words are runs of bytes other than blank and 0x09-0x0D. All hashes are
64-bit polynomials modulo 2**64, so the hash of any span comes from two
prefix sums; a final mixing step spreads the bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BYTE_BASE, WORD_BASE = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F
#: Bytes that one prefix sum covers; keeps its tables of powers small.
SLICE = (1 << 18) - 2
_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_EXACT = np.arange(1, 257, dtype=np.uint64)
_FOLDED = _EXACT.copy()
_FOLDED[ord("A"):ord("Z") + 1] = _EXACT[ord("a"):ord("z") + 1]


@lru_cache(maxsize=8)
def _powers(base: int, length: int) -> np.ndarray:
    out = np.full(length, base % 2**64, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def polynomial_tables(base: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``base`` and of its inverse, at least ``length`` of them."""
    size = 1 << max(16, int(length - 1).bit_length())
    return _powers(base, size), _powers(pow(base, -1, 2**64), size)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = 2 << 20,
           most_rows: int = 1 << 16) -> Iterator[pa.RecordBatch]:
    """Runs of rows whose texts have about ``most_bytes``; a longer text stands alone."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends, at = np.cumsum(sizes, dtype=np.int64), 0
    while at < len(sizes):
        before = ends[at - 1] if at else 0
        stop = max(at + 1, min(at + most_rows, int(np.searchsorted(ends, before + most_bytes, side="right"))))
        yield batch.slice(at, stop - at)
        at = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, and where each text starts (one more for the end)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_hashes(texts: pa.Array, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word, and the number of words before each text (one more for the end)."""
    raw, offsets = text_bytes(texts)
    if not len(raw):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    blank = _BLANK[raw]
    begins, lasts = ~blank, ~blank
    begins[1:] &= blank[:-1]
    lasts[:-1] &= blank[1:]
    heads, tails = offsets[offsets < len(raw)], offsets[offsets > 0] - 1
    begins[heads] = ~blank[heads]
    lasts[tails] = ~blank[tails]
    begin, end = np.flatnonzero(begins), np.flatnonzero(lasts) + 1
    letters = _FOLDED if fold_case else _EXACT
    out, at = np.empty(len(begin), np.uint64), 0
    while at < len(begin):
        stop = max(at + 1, int(np.searchsorted(end, begin[at] + SLICE, side="right")))
        piece = letters[raw[begin[at]:end[stop - 1]]]
        up, down = polynomial_tables(BYTE_BASE, len(piece) + 1)
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(piece * up[:len(piece)], out=sums[1:])
        a, b = begin[at:stop] - begin[at], end[at:stop] - begin[at]
        out[at:stop] = (sums[b] - sums[a]) * down[a]
        at = stop
    return mix(out), np.searchsorted(begin, offsets)


def window_hashes(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text number and first word of each run of ``width`` words within one text."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    up, down = polynomial_tables(WORD_BASE, len(words) + 1)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * up[:len(words)], out=sums[1:])
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    whole = np.flatnonzero(text[:n] == text[width - 1:])
    hashes = (sums[whole + width] - sums[whole]) * down[whole]
    return mix(hashes), text[whole], whole - first[text[whole]]
