"""Words and fingerprints of whole Arrow text columns, computed with NumPy.

A text column arrives as one byte buffer with row offsets.  The helpers here
work on that buffer directly, so no Python string is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def text_slices(column: pa.Array, max_bytes: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of rows of about ``max_bytes``: first row, their bytes, and row offsets from 0.

    A null is an empty text.  A longer text comes alone and whole.
    """
    if not len(column):
        return
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def spans(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every word; ``gaps`` marks the byte values between words."""
    inside = ~gaps[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.empty_like(inside)
    after = np.empty_like(inside)
    before[:1], before[1:] = False, inside[:-1]
    after[-1:], after[:-1] = False, inside[1:]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every bit over all others."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


class Fingerprints:
    """Fingerprints of any byte range of a buffer, from one running sum.

    The value of a range depends on its bytes alone, wherever it stands.
    """

    def __init__(self, data: np.ndarray, seed: int = 0) -> None:
        # One size serves all slices of usual length, so a process keeps one table of powers.
        values, forward, self.back = _powers(seed, 1 << max(21, int(len(data)).bit_length() if len(data) > 1 << 21 else 0))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * forward[: len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.back[starts])


@lru_cache(maxsize=2)
def _powers(seed: int, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rng = np.random.default_rng(7919 + seed)
    values = rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    base = int(rng.integers(2**40, 2**62)) * 8 + 5
    tables = []
    for factor in (base, pow(base, -1, 2**64)):
        table = np.full(size, factor % 2**64, np.uint64)
        table[0] = 1
        tables.append(np.cumprod(table, dtype=np.uint64))
    return values, tables[0], tables[1]


def ngrams(words: np.ndarray, rows: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprint and row of every run of ``n`` words within a row.

    A row with fewer words, but not none, is one run of all its words.
    """
    total = len(words)
    if not total:
        return words, rows
    last = np.flatnonzero(np.append(rows[1:] != rows[:-1], True))
    counts = np.diff(np.append(-1, last))
    room = np.repeat(last, counts) - np.arange(total) + 1
    keep = np.flatnonzero((room >= n) | ((room == np.repeat(counts, counts)) & (room < n)))
    out = np.zeros(len(keep), np.uint64)
    with np.errstate(over="ignore"):
        for k in range(n):
            at = keep + k
            there = k < room[keep]
            value = words[np.minimum(at, total - 1)]
            out = np.where(there, mix(out * np.uint64(0x9E3779B97F4A7C15) + value), out)
    return out, rows[keep]


def large_binary_rows(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """One binary value per row: the bytes of ``values`` between its offsets."""
    width = values.dtype.itemsize
    data = pa.py_buffer(np.ascontiguousarray(values))
    bounds = pa.py_buffer(np.ascontiguousarray(offsets, np.int64) * width)
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, bounds, data]).cast(pa.binary())


def text_pieces(column: pa.Array, max_bytes: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Like ``text_slices``, but a longer text comes in pieces, cut after white space where there is some.

    Gives the row of each piece, the bytes of all pieces and their offsets.
    """
    for first, data, offsets in text_slices(column, max_bytes):
        if len(data) <= max_bytes:
            yield first + np.arange(len(offsets) - 1), data, offsets
            continue
        start = 0
        while start < len(data):
            piece = data[start : start + max_bytes]
            if start + max_bytes < len(data):
                spaces = np.flatnonzero(SPACES[piece[-4096:]])
                if len(spaces):
                    piece = piece[: len(piece) - len(piece[-4096:]) + spaces[-1] + 1]
            yield np.array([first]), piece, np.array([0, len(piece)])
            start += len(piece)
