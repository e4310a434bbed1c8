"""Words of whole Arrow text columns, found and hashed byte by byte in numpy.

UTF-8 keeps every byte of a non-ASCII character at 0x80 or above, so a word
rule that only names ASCII separators can be applied to bytes.  A-Z are
lowered, which keeps the length of a text; every other byte stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer text is handled on its own.
CHUNK_BYTES = 1 << 16

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes of words cut at anything but ASCII letters and digits.
PLAIN = np.ones(256, bool)
PLAIN[:128] = False
PLAIN[48:58] = PLAIN[97:123] = True

#: Bytes of words cut at ASCII white space only.
SPACED = np.ones(256, bool)
SPACED[[9, 10, 11, 12, 13, 32]] = False

#: ASCII letters, and the ASCII marks that may follow one in a word.
LETTERS, MARKS = np.zeros(256, bool), ~PLAIN & SPACED
LETTERS[97:123] = True

_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_VALUE = np.random.default_rng(20_240_229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@dataclass
class Words:
    """Words of some consecutive texts of a column.

    ``data`` holds the texts' lowered bytes, one after the other; text i owns
    bytes ``text_at[i]:text_at[i + 1]`` and words ``first[i]:first[i + 1]``.
    """

    row: int
    raw: np.ndarray
    data: np.ndarray
    text_at: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    def text(self, lo: int, hi: int) -> bytes:
        """Words lo to hi (exclusive), joined by single spaces."""
        return b" ".join(self.data[s:e].tobytes() for s, e in zip(self.start[lo:hi], self.end[lo:hi]))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(32))) * _STEP
    return x ^ (x >> np.uint64(29))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(_BASE), -1, 2**64))
    up, down = np.full(n, _BASE), np.full(n, inverse)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and where each row starts; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    at = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), at


def words_of(column: pa.Array, kind: np.ndarray, chunk: int = CHUNK_BYTES, marks_apart: bool = False) -> Iterator[Words]:
    """Words of every row, some rows at a time; ``row`` is the first of them.

    ``marks_apart`` also cuts words between an ASCII letter and a mark after it.
    """
    raw, at = text_bytes(column)
    row = 0
    while row < len(at) - 1:
        stop = max(row + 1, int(np.searchsorted(at, at[row] + chunk, side="right")) - 1)
        yield _split(raw[at[row] : at[stop]], at[row : stop + 1] - at[row], kind, row, marks_apart)
        row = stop


def _split(raw: np.ndarray, text_at: np.ndarray, kind: np.ndarray, row: int, marks_apart: bool = False) -> Words:
    data = LOWER[raw]
    n = len(data)
    inside = kind[data]
    before, after = np.zeros(n + 1, bool), np.zeros(n + 1, bool)
    before[1:] = inside
    after[: n - 1] = inside[1:]
    before[text_at] = False
    after[text_at[text_at > 0] - 1] = False
    if marks_apart and n:
        cut = np.flatnonzero(LETTERS[data[:-1]] & MARKS[data[1:]])
        after[cut] = before[cut + 1] = False
    start = np.flatnonzero(inside & ~before[:n])
    end = np.flatnonzero(inside & ~after[:n]) + 1
    up, down = _powers(max(CHUNK_BYTES, 1 << n.bit_length()))
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_VALUE[data] * up[:n], out=total[1:])
    return Words(row, raw, data, text_at, start, end, mixed((total[end] - total[start]) * down[start]), np.searchsorted(start, text_at))


def hashed(word: bytes) -> np.uint64:
    """The hash that one lowered word gets."""
    return _split(np.frombuffer(word, np.uint8), np.array([0, len(word)]), np.ones(256, bool), 0).hash[0]


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` consecutive words, by its first word."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:n].copy()
    for k in range(1, size):
        out *= _BASE
        out += hashes[k : n + k]
    return mixed(out)
