"""Vectorised words and word n-grams over Arrow text columns.

Words are runs of bytes outside the six ASCII white-space characters.  All
functions work on the column's own buffers, so a batch of documents costs a few
passes over its bytes and no Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15 | 1
_STEP = 0xD6E8FEB86659FD93 | 1
_BLOCK = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_CODES = np.random.default_rng(20160301).integers(1, 2**63, 256, dtype=np.uint64)
_CODES[SPACE] = 0
_LOWER_CODES = _CODES.copy()
_LOWER_CODES[65:91] = _CODES[97:123]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column, and where each row starts and ends; a null
    is an empty text."""
    col = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = col.buffers()
    bounds = np.frombuffer(offsets, np.int64)[col.offset:col.offset + len(col) + 1]
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), np.zeros(len(col) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def pieces(batch: pa.RecordBatch, text: str = "text", size: int = 1 << 20
           ) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with at most ``size`` bytes of text (a longer
    row comes alone), which bounds the memory of what follows."""
    _, bounds = text_bytes(batch[text])
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + size, "right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_BASE, _BLOCK)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), _BLOCK)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def find_words(data: np.ndarray, bounds: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of all words, and the number of words before each row."""
    word = ~SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[bounds] = True
    begins, finishes = word.copy(), word.copy()
    begins[1:] &= ~word[:-1] | cut[1:-1]
    finishes[:-1] &= ~word[1:] | cut[1:-1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(finishes) + 1, np.searchsorted(starts, bounds)


def word_hashes(data: np.ndarray, starts: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each word; ``lower`` takes A-Z as a-z."""
    codes, out, at = _LOWER_CODES if lower else _CODES, np.zeros(len(starts), np.uint64), 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(starts, starts[at] + _BLOCK, "right")) - 1)
        end = starts[to] if to < len(starts) else len(data)
        here, n = starts[at:to] - starts[at], int(end - starts[at])
        up, down = (_UP, _DOWN) if n <= _BLOCK else (
            _powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n))
        out[at:to] = np.add.reduceat(codes[data[starts[at]:end]] * up[:n], here) * down[here]
        at = to
    return mix(out)


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` values, built by doubling the length."""
    if n == 1:
        return hashes
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    half = n // 2
    part = ngrams(hashes, half)
    out = part[:-half] * np.uint64(pow(_STEP, half, 1 << 64)) + part[half:]
    return out if n % 2 == 0 else out[:-1] * np.uint64(_STEP) + hashes[n - 1:]


def window_rows(first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the windows of ``n`` words that lie within one row, with that
    row's number; ``first`` holds the number of words before each row."""
    rows = np.repeat(np.arange(len(first) - 1), np.diff(first))
    at = np.arange(first[-1])
    keep = at + n <= first[1:][rows]
    return at[keep], rows[keep]
