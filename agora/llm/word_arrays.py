"""Texts of an Arrow column as flat numpy arrays of bytes, words and rolling hashes.

Text operators see a batch of documents as one UTF-8 byte array with row
offsets, so each step is a few numpy calls for many documents.  A word is a
run of characters other than space and the ASCII controls 0x09 to 0x0D; those
are single bytes in UTF-8, so words are found without decoding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
BASE = 0xD6E8FEB86659FD93
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def mix(x: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: spreads every input bit over all 64 bits."""
    x = x + GOLDEN
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(256, dtype=np.uint64))
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next batch."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
        have[0] = 1
        np.cumprod(have, out=have)
        _powers[base] = have if n <= 4 * CHUNK_BYTES else _powers.get(base, have[:1])
    return have[:n]


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = BASE) -> np.ndarray:
    """Polynomial hash of codes[start:end] for each span, independent of where it lies."""
    n = len(codes)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(codes * powers(base, n), out=total[1:])
    shift = powers(pow(base, -1, 1 << 64), n + 1)
    return mix((total[ends] - total[starts]) * shift[starts] + (ends - starts).astype(np.uint64))


class Texts:
    """One chunk of texts: ``data`` bytes, ``offsets`` of rows, and word spans.

    ``gaps`` tells which bytes lie between words.
    """

    def __init__(self, column: pa.Array, gaps: np.ndarray = SPACE):
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
        raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        self.data = raw[offsets[0]:offsets[-1]]
        self.offsets = offsets - offsets[0]
        self.rows = len(column)
        word = ~gaps[self.data]
        edge = np.ones(len(word) + 1, bool)
        edge[1:-1] = word[1:] != word[:-1]
        edge[self.offsets] = True
        at = np.flatnonzero(edge)
        inside = word[at[:-1]] if len(at) > 1 else np.zeros(0, bool)
        self.starts, self.ends = at[:-1][inside], at[1:][inside]
        self.row = self.row_of(self.starts)
        self.n_words = np.bincount(self.row, minlength=self.rows)
        self.first_word = np.concatenate([[0], np.cumsum(self.n_words)])

    def row_of(self, at: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, at, "right") - 1

    def word_hashes(self) -> np.ndarray:
        return span_hashes(BYTE_CODES[self.data], self.starts, self.ends)

    def windows(self, n: int) -> np.ndarray:
        """Index of the first word of each run of n words within one row."""
        at = np.arange(max(len(self.row) - n + 1, 0))
        return at[self.row[at] == self.row[at + n - 1]]

    def per_row(self, flags: np.ndarray) -> np.ndarray:
        """Sum of a value for each byte, by row."""
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]


def chunks(column: pa.Array, limit: int = CHUNK_BYTES, gaps: np.ndarray = SPACE) -> Iterator[tuple[int, Texts]]:
    """Slices of at most ``limit`` bytes (a longer text alone), each with its first row."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, Texts(column.slice(first, last - first), gaps)
        first = last


def repeated(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs at least twice."""
    order = np.sort(keys)
    twice = np.unique(order[1:][order[1:] == order[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    return twice[at] == keys


def covered(starts: np.ndarray, length: int, total: int) -> np.ndarray:
    """Which of ``total`` positions lie in a run of ``length`` from one of ``starts``."""
    depth = np.zeros(total + 1, np.int32)
    np.add.at(depth, starts, 1)
    np.add.at(depth, np.minimum(starts + length, total), -1)
    return np.cumsum(depth[:-1]) > 0
