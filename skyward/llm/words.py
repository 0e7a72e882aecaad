"""Words, windows and their hashes for whole Arrow batches of texts, without a Python string per word.

The functions look at the UTF-8 bytes of a string column as one numpy array. A word is a run of bytes
that a 256-entry table accepts, cut at text borders; its hash is a polynomial in its bytes, taken from
running sums, so the work is a few array passes however many words there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

BLANKS = bytes([0x20, *range(0x09, 0x0E)])
PIECE_BYTES = 1 << 19
#: Bytes hashed at once, as a power of two; the arrays for them then fit into a core's cache.
_BLOCK_BITS = 17
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def byte_table(excluded: bytes) -> np.ndarray:
    """True for every byte that belongs to a word."""
    table = np.ones(256, dtype=bool)
    table[list(excluded)] = False
    return table


NOT_BLANK = byte_table(BLANKS)
#: Digits, a-z and everything outside ASCII; upper-case letters count as their lower-case form.
LETTERS_DIGITS = byte_table(bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))

_rng = np.random.default_rng(20)
EXACT_BYTES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
FOLDED_BYTES = EXACT_BYTES.copy()
FOLDED_BYTES[65:91] = EXACT_BYTES[97:123]


@cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(1 << bits, _BASE, dtype=np.uint64)
    down = np.full(1 << bits, _INVERSE, dtype=np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


@dataclass
class Texts:
    """The bytes of consecutive texts; text i is ``data[bounds[i]:bounds[i + 1]]``. Nulls are empty."""

    data: np.ndarray
    bounds: np.ndarray

    @property
    def size(self) -> int:
        return len(self.bounds) - 1


def texts_of(column: pa.Array) -> Texts:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    if len(column) == 0 or offsets is None:
        return Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return Texts(raw[bounds[0] : bounds[-1]], bounds - bounds[0])


def pieces(column: pa.Array, most: int = PIECE_BYTES, change: Callable[[pa.Array], pa.Array] | None = None) -> Iterator[Texts]:
    """Consecutive runs of whole texts of about ``most`` bytes, which bounds the arrays made from each.
    ``change`` is applied to each run, so the whole column is never held twice."""
    texts = texts_of(column)
    i = 0
    while i < texts.size:
        j = max(i + 1, int(np.searchsorted(texts.bounds, texts.bounds[i] + most, "right")) - 1)
        cut = texts.bounds[i : j + 1]
        yield texts_of(change(column[i:j])) if change else Texts(texts.data[cut[0] : cut[-1]], cut - cut[0])
        i = j


@dataclass
class Words:
    """Words in text order: byte spans, and per text the range ``first[i]:first[i + 1]`` of its words."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def words_of(texts: Texts, table: np.ndarray) -> Words:
    inside = table[texts.data]
    opens, closes = inside.copy(), inside.copy()
    if len(inside):
        border = texts.bounds[1:-1]
        border = border[border < len(inside)]
        opens[1:] &= ~inside[:-1]
        opens[border] = inside[border]
        closes[:-1] &= ~inside[1:]
        closes[border[border > 0] - 1] = inside[border[border > 0] - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(starts, ends, np.searchsorted(starts, texts.bounds))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = FOLDED_BYTES) -> np.ndarray:
    """A 64-bit hash per span; spans are in order and don't overlap. Worked off in blocks."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        low = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, low + (1 << _BLOCK_BITS), "right")))
        length = int(ends[j - 1] - low)
        up, down = _powers(max(_BLOCK_BITS, length.bit_length()))
        total = np.zeros(length + 1, np.uint64)
        np.cumsum(values[data[low : low + length]] * up[:length], out=total[1:])
        out[i:j] = (total[ends[i:j] - low] - total[starts[i:j] - low]) * down[starts[i:j] - low]
        i = j
    return mixed(out)


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """The hash of every run of ``width`` consecutive entries, text borders not regarded."""
    n = max(0, len(hashes) - width + 1)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out = out * np.uint64(_BASE) + hashes[k : k + n]
    return mixed(out)


def whole_windows(first: np.ndarray, width: int) -> np.ndarray:
    """Positions at which a window of ``width`` words lies inside one text."""
    n = int(first[-1]) - width + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    inside = np.ones(n, bool)
    for k in range(1, width):  # a window may not reach over a border
        at = first[1:-1] - k
        inside[at[(at >= 0) & (at < n)]] = False
    return np.flatnonzero(inside)


def covered(positions: np.ndarray, widths: np.ndarray | int, total: int) -> np.ndarray:
    """Which of ``total`` words lie in any of the windows."""
    change = np.zeros(total + 1, np.int64)
    np.add.at(change, positions, 1)
    np.add.at(change, positions + widths, -1)
    return np.cumsum(change[:-1]) > 0


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per text, the sum of one value per word."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.float64 if values.dtype.kind == "f" else np.int64)])
    return total[first[1:]] - total[first[:-1]]


class Lookup:
    """Sorted 64-bit keys with values; most absent keys are told by a bit table before the search."""

    BITS = 22

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys, kind="stable")
        self.keys, self.values = keys[order], values[order]
        self.seen = np.zeros(1 << self.BITS, bool)
        self.seen[keys >> np.uint64(64 - self.BITS)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``hashes`` that have a key, and the index of the first such key."""
        at = np.flatnonzero(self.seen[hashes >> np.uint64(64 - self.BITS)])
        if not len(self.keys) or not len(at):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        k = np.minimum(np.searchsorted(self.keys, hashes[at]), len(self.keys) - 1)
        hit = self.keys[k] == hashes[at]
        return at[hit], k[hit]

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """The value of every hash, 0 where it has no key."""
        out = np.zeros(len(hashes), self.values.dtype)
        at, k = self.find(hashes)
        out[at] = self.values[k]
        return out
