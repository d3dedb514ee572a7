"""Vectorised word splitting and hashing of Arrow text columns.

A text column arrives from Spark as one UTF-8 buffer with row offsets. The
functions here find the words of many rows at once and give each word, and each
window of consecutive words, a 64-bit hash, without creating a Python string
per word. Work is done in slices of a few megabytes, so memory does not depend
on the batch size; only a single longer document makes a slice larger.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
PIECE_BYTES = 1 << 20

_rng = np.random.Generator(np.random.PCG64(20))
_BYTE_CODES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
_WORD_BASE = 0x9E3779B97F4A7C15
_WINDOW_BASE = 0xD1342543DE82EF95


class Alphabet(NamedTuple):
    """Which bytes belong to words, and the code each byte is hashed with."""

    inside: np.ndarray
    codes: np.ndarray


def _alphabet(separators: list[int], lower: bool) -> Alphabet:
    inside = np.ones(256, bool)
    inside[separators] = False
    codes = _BYTE_CODES.copy()
    if lower:
        codes[65:91] = codes[97:123]
    return Alphabet(inside, codes)


#: Words between ASCII white space, letters A-Z as they are or lower-cased.
SPACED = _alphabet([0x20, *range(0x09, 0x0E)], lower=False)
SPACED_LOWER = _alphabet([0x20, *range(0x09, 0x0E)], lower=True)
#: Words of ASCII letters and digits and of all non-ASCII characters, A-Z lower-cased.
ALNUM_LOWER = _alphabet([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)], lower=True)


class Words(NamedTuple):
    """Words of consecutive rows.

    Row ``r`` has the words ``first[r]:first[r + 1]`` and begins at byte
    ``offsets[r]`` of ``data``; ``rows`` is the slice's place in the column.
    """

    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    data: np.ndarray
    rows: slice
    offsets: np.ndarray

    def row_of(self) -> np.ndarray:
        """The row, counted from the slice's first, of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a one-to-one map)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(4)
def _powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """base**0..n modulo 2**64, and their inverses."""
    def run(b: int) -> np.ndarray:
        steps = np.full(n + 1, b, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    return run(base), run(pow(base, -1, 1 << 64))


def _span_hashes(codes: np.ndarray, start: np.ndarray, end: np.ndarray, base: int) -> np.ndarray:
    """A hash of codes[start:end] for every pair, from one running sum."""
    up, down = _powers(base, 1 << max(10, int(len(codes)).bit_length()))
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[:len(codes)], out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row offsets and bytes of a string column; a null counts as an empty text."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return offsets, np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)


def _pieces(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut the bytes of all rows into pieces that never cut a word."""
    lo, last = int(offsets[0]), int(offsets[-1])
    while lo < last:
        hi = lo + PIECE_BYTES
        if hi < last:
            gap = np.flatnonzero(~inside[data[lo:hi]])
            row = int(offsets[np.searchsorted(offsets, hi, "right") - 1])
            cut = max(lo + int(gap[-1]) + 1 if len(gap) else lo, row)
            while cut <= lo:  # one word longer than a piece
                ahead = np.flatnonzero(~inside[data[hi:hi + PIECE_BYTES]])
                after = int(offsets[np.searchsorted(offsets, hi, "left")])
                cut = min(hi + int(ahead[0]) + 1 if len(ahead) else after, after)
            hi = cut
        yield lo, min(hi, last)
        lo = hi


def words(column: pa.Array, alphabet: Alphabet, slice_bytes: int = SLICE_BYTES) -> Iterator[Words]:
    """The words of a text column, a few megabytes of whole rows at a time."""
    offsets, data = text_buffer(column)
    row, n = 0, len(column)
    while row < n:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + slice_bytes, "right")) - 1)
        at = offsets[row:stop + 1]
        parts = []
        for lo, hi in _pieces(data, at, alphabet.inside):
            part = data[lo:hi]
            inside = np.zeros(hi - lo + 2, bool)
            inside[1:-1] = alphabet.inside[part]
            begins = inside[1:] & ~inside[:-1]
            ends = ~inside[1:] & inside[:-1]
            seams = at[(at > lo) & (at < hi)] - lo  # rows that touch without a separator
            seams = np.unique(seams[inside[seams] & inside[seams + 1]])
            begins[seams] = ends[seams] = True
            start, end = np.flatnonzero(begins), np.flatnonzero(ends)
            parts.append((start + lo, end + lo, _span_hashes(alphabet.codes[part], start, end, _WORD_BASE)))
        start, end, hashes = (np.concatenate(x) for x in zip(*parts)) if parts else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))
        yield Words(np.searchsorted(start, at), start, end, hashes, data, slice(row, stop), at)
        row = stop


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive words, by the window's first word.

    Windows may reach over row ends; the caller keeps those that start early
    enough in their row.
    """
    if len(hashes) < size:
        return np.zeros(0, np.uint64)
    start = np.arange(len(hashes) - size + 1)
    return _span_hashes(hashes, start, start + size, _WINDOW_BASE)


def whole_windows(first: np.ndarray, size: int, count: int) -> np.ndarray:
    """Of ``count`` window starts, those whose window ends within its row."""
    left = np.repeat(first[1:], np.diff(first))[:count] - np.arange(count)
    return np.flatnonzero(left >= size)
