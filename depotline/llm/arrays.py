"""Numpy views of Arrow text columns: bytes, words and 64-bit hashes.

Hashes are polynomials over the bytes modulo 2^64, so the hash of any stretch
of text follows from running sums, without a loop over the words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

#: A-Z to a-z, every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Bytes that end a word when only white space does.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False
#: Letters, digits and everything beyond ASCII, after lower-casing.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[0x30:0x3A] = ALPHANUMERIC[0x61:0x7B] = ALPHANUMERIC[0x80:] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    h = (h ^ (h >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> U64(27))) * U64(0x94D049BB133111EB)
    return h ^ (h >> U64(31))


#: One random number per byte value.
_BYTE = mix(np.arange(1, 257, dtype=U64) * U64(_BASE))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, _INVERSE):
        p = np.full(n + 1, U64(base))
        p[0] = 1
        out.append(np.cumprod(p, dtype=U64))
    return out[0], out[1]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n (at least) of the hash base and of its inverse."""
    return _powers(1 << max(16, int(n).bit_length()))


def running_hash(data: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``span_hash`` reads the hash of any byte range."""
    out = np.zeros(len(data) + 1, U64)
    np.cumsum(_BYTE[data] * powers(len(data))[0][: len(data)], out=out[1:])
    return out


def span_hash(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mix((prefix[end] - prefix[start]) * powers(len(prefix))[1][start])


def texts(column: pa.Array, limit: int = 1 << 18) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into pieces of about ``limit`` bytes, whole texts each.

    Yields (first row, row after the last, bytes, offsets of the texts in them).
    A text longer than the limit makes a piece of its own; nulls are empty. Callers
    need up to a hundred times a piece as working memory.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_binary())
    n = len(column)
    _, where, what = column.buffers()
    offs = np.frombuffer(where, np.int64)[column.offset: column.offset + n + 1] if n else np.zeros(1, np.int64)
    data = np.frombuffer(what, np.uint8) if what is not None and len(what) else np.zeros(0, np.uint8)
    i = 0
    while i < n:
        j = max(i + 1, int(np.searchsorted(offs, offs[i] + limit, "right")) - 1)
        j = min(j, n)
        yield i, j, data[offs[i]: offs[j]], offs[i: j + 1] - offs[i]
        i = j


class Words:
    """The words of some texts: ``start`` and ``end`` byte, ``text`` number and ``hash``.

    ``data`` are the texts' bytes one after another, ``offs`` where each begins;
    a word is a longest run of bytes that ``kind`` marks, inside one text.
    """

    def __init__(self, data: np.ndarray, offs: np.ndarray, kind: np.ndarray):
        inside = kind[data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        cuts = offs[:-1][offs[1:] > offs[:-1]]
        first[cuts] = inside[cuts]
        last[cuts[1:] - 1] = inside[cuts[1:] - 1]
        self.start, self.end = np.flatnonzero(first), np.flatnonzero(last) + 1
        self.count = np.diff(np.searchsorted(self.start, offs))
        self.text = np.repeat(np.arange(len(offs) - 1), self.count)
        self.hash = span_hash(running_hash(data), self.start, self.end)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """(text, hash) of every run of ``size`` words; a shorter text is one run as a whole."""
        h, n = self.hash, len(self.hash)
        joined = np.zeros(n, U64)
        left = np.cumsum(self.count)[self.text] - np.arange(n) if n else np.zeros(0, np.int64)
        for k in range(min(size, n)):
            part = mix(h[k:] + U64(k + 1)) * U64(2 * k + 3)
            joined[: n - k] += np.where(left[: n - k] > k, part, U64(0))
        begins = np.cumsum(self.count) - self.count
        keep = left >= size
        keep[begins[(self.count > 0) & (self.count < size)]] = True
        return self.text[keep], mix(joined[keep])
