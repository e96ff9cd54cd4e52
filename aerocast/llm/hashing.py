"""Hashed words of whole Arrow columns, computed on their UTF-8 bytes with numpy.

A token is a longest run of word bytes (letters, digits and all non-ASCII characters) or of
symbol bytes (other visible ASCII). ASCII capitals count as small letters. The hash of a token is
a polynomial over its bytes modulo 2**64; prefix sums over the buffer give the hash of any
stretch, so the work is a few array operations however many tokens there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACE, WORD, SYMBOL = 0, 1, 2
_BASE = 0x9E3779B97F4A7C15
#: Texts are read in stretches of about this many bytes, which bounds the memory of a task.
#: A longer text is cut at white space; only n-grams across such a cut are missed.
STRETCH = 1 << 20


def _byte_tables() -> tuple[np.ndarray, np.ndarray]:
    kind = np.full(256, WORD, np.uint8)
    for b in range(128):
        kind[b] = SPACE if b <= 32 or b == 127 else WORD if chr(b).isalnum() else SYMBOL
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    return kind, lower


KIND, LOWER = _byte_tables()


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, modulo 2**64."""
    def series(x: int) -> np.ndarray:
        return np.multiply.accumulate(np.append(np.uint64(1), np.full(n - 1, x, np.uint64)))

    return series(_BASE), series(pow(_BASE, -1, 1 << 64))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads differences in any bit of ``h`` over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


@dataclass
class Tokens:
    """The tokens of a stretch of texts, in order."""

    text: np.ndarray  #: row of the text that each token is from
    start: np.ndarray  #: first byte, counted in ``data``
    end: np.ndarray
    symbol: np.ndarray  #: whether it is a run of symbols
    data: np.ndarray  #: bytes of the stretch, in small letters
    sums: np.ndarray  #: sums of the bytes before each place, each times a power of the base
    inverse: np.ndarray  #: powers of the base's inverse

    def hashes(self, first: int | None = None) -> np.ndarray:
        """One hash for each token, or for its first bytes only."""
        end = self.end if first is None else np.minimum(self.start + first, self.end)
        return mixed((self.sums[end] - self.sums[self.start]) * self.inverse[self.start])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the n + 1 offsets of its texts; null counts as empty."""
    column = column.fill_null("").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def stretches(data: np.ndarray, offsets: np.ndarray, size: int = STRETCH) -> Iterator[tuple[int, int]]:
    """Cuts the bytes at text ends, or at white space in longer texts, into runs of about ``size``."""
    at, end = int(offsets[0]), int(offsets[-1])
    while at < end:
        cut = int(offsets[np.searchsorted(offsets, at + size, "right") - 1])
        if cut <= at:
            stop = min(at + size, end, int(offsets[np.searchsorted(offsets, at, "right")]))
            spaces = np.flatnonzero(KIND[data[at:stop]] == SPACE)
            cut = stop if len(spaces) == 0 or stop in offsets else at + int(spaces[-1]) + 1
        yield at, cut
        at = cut


def whole_runs(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray, size: int = STRETCH) -> Iterator[tuple[int, int]]:
    """Cuts the bytes into stretches of about ``size`` that never cut a run of the bytes marked in ``inside``.

    Only a run longer than that makes a stretch larger.
    """
    at, end = int(offsets[0]), int(offsets[-1])
    while at < end:
        cut = min(at + size, end)
        last = int(offsets[np.searchsorted(offsets, cut)])
        while cut < last:
            gaps = np.flatnonzero(~inside[data[cut : min(cut + size, last)]])
            if len(gaps):
                cut += int(gaps[0])
                break
            cut = min(cut + size, last)
        yield at, cut
        at = cut


def power_series(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base and of its inverse, from 0 to ``size``."""
    return _powers(size + 1)


def tokens(column: pa.Array, size: int = STRETCH) -> Iterator[Tokens]:
    """The tokens of all texts of a column, stretch by stretch."""
    data, offsets = text_bytes(column)
    powers, inverse = _powers(max(1, min(size, int(offsets[-1] - offsets[0]))))
    for at, cut in stretches(data, offsets, size):
        kind, small = KIND[data[at:cut]], LOWER[data[at:cut]]
        edge = np.ones(len(kind) + 1, bool)
        np.not_equal(kind[1:], kind[:-1], out=edge[1:-1])
        inner = offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, cut)] - at
        edge[inner] = True
        edges = np.flatnonzero(edge)
        seen = kind[edges[:-1]] != SPACE
        start, end = edges[:-1][seen], edges[1:][seen]
        sums = np.zeros(len(small) + 1, np.uint64)
        np.cumsum((small + np.uint64(1)) * powers[: len(small)], out=sums[1:])
        yield Tokens(np.searchsorted(offsets, start + at, "right") - 1, start, end, kind[start] == SYMBOL, small, sums, inverse)
