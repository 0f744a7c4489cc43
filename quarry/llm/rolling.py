"""Array helpers for whole Arrow columns of text: words, rolling digests and content-chosen cuts.

All functions work on one flat array holding the symbols (bytes or word digests) of many
documents, so that the cost per document is a few array slots and not a few function calls.
Digests are polynomials over the integers modulo 2**64, finished by an avalanche step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n - 1) modulo 2**64; the longest table so far is kept."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        size = max(n, 1 << 16)
        table = np.ones(size, dtype=np.uint64)
        table[1:] = np.uint64(base)
        table = np.multiply.accumulate(table)
        _powers[base] = table
    return table[:n]


def avalanche(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = x ^ (x >> np.uint64(31))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(32)
    return x


class Digests:
    """Digests of any stretch [start, end) of a symbol array in constant time each."""

    def __init__(self, symbols: np.ndarray) -> None:
        n = len(symbols)
        self.sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum((symbols.astype(np.uint64) + np.uint64(1)) * powers(BASE, n), out=self.sums[1:])
        self.shift = powers(INVERSE, n + 1)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return avalanche((self.sums[end] - self.sums[start]) * self.shift[start] + (end - start).astype(np.uint64))

    def fixed(self, length: int) -> np.ndarray:
        """Digest of every stretch of one length."""
        n = len(self.sums) - length
        return avalanche((self.sums[length:] - self.sums[:n]) * self.shift[:n])


def text_slices(column: pa.Array, most_bytes: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into (first row, bytes, row offsets) of about most_bytes; a longer text stands alone."""
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most_bytes, side="right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every white-space separated word, and the first word of every row (with the total last)."""
    word = np.zeros(len(data) + 2, dtype=bool)
    word[1:-1] = ~IS_SPACE[data]
    begins = word[1:] & ~word[:-1]
    ends = word[:-1] & ~word[1:]
    # a row's text ends a word even if the next row starts with one
    inner = offsets[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    split = inner[word[inner] & word[inner + 1]]
    begins[split] = True
    ends[split] = True
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends), np.searchsorted(starts, offsets)


def stretches(digests: Digests, bounds: np.ndarray, window: int, gram: int) -> dict[str, np.ndarray]:
    """Group consecutive windows of each row by the gram of lowest digest that they contain.

    bounds holds the first symbol of every row and the total. Equal windows choose the same gram
    at the same place, whatever stands around them. One entry per group: row, first (window
    within the row), windows (their number), anchor (place of the gram after the first window's
    start), seed (digest of the gram), path (digest of all symbols that the windows cover).
    """
    n = int(bounds[-1])
    if n < window:
        bounds, n = np.zeros(1, dtype=np.int64), window
        digests = Digests(np.zeros(n, dtype=np.uint64))
    grams = digests.fixed(gram)
    # the upper half orders the grams, the lower half keeps the leftmost place
    least = (grams >> np.uint64(32) << np.uint64(32)) | np.arange(len(grams), dtype=np.uint64)
    width, span = 1, window - gram + 1
    while width < span:
        step = min(width, span - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    chosen = (least & np.uint64((1 << 32) - 1)).astype(np.int64)
    row_end = np.repeat(bounds[1:], np.diff(bounds))[: len(chosen)]
    inside = np.zeros(len(chosen) + 2, dtype=bool)
    inside[1 : len(row_end) + 1] = row_end - np.arange(len(row_end)) >= window
    moves = chosen[1:] != chosen[:-1]
    first = np.flatnonzero(inside[1:-1] & (~inside[:-2] | np.concatenate([[True], moves])))
    last = np.flatnonzero(inside[1:-1] & (~inside[2:] | np.concatenate([moves, [True]])))
    row = np.searchsorted(bounds, first, side="right") - 1
    return {
        "row": row,
        "first": first - bounds[row],
        "windows": last - first + 1,
        "anchor": chosen[first] - first,
        "seed": grams[chosen[first]],
        "path": digests.of(first, last + window),
    }
