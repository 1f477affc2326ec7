"""Word fingerprints of whole Arrow text columns, computed with numpy.

The bytes of a column are hashed in one sweep: with prefix sums ``P`` of ``byte * B**i``
(mod 2**64) the Karp-Rabin hash of any stretch ``[a, b)`` is ``(P[b] - P[a]) / B**a``, so the
cost does not depend on the number of words, documents or window lengths.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once; a longer text is handled alone, in segments of this size.
PIECE_BYTES = 4 << 20
SEGMENT_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_WINDOW_BASE = 0xD6E8FEB86659FD93 | 1
_WRAP = 1 << 64


def _byte_table(separators: str) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[[ord(c) for c in separators]] = True
    return table


#: Space and the ASCII controls from tab to carriage return.
WHITE_SPACE = _byte_table(" \t\n\v\f\r")
#: Every ASCII character but digits and letters; characters beyond ASCII belong to words.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: Maps A-Z to a-z and leaves every other byte alone.
LOWER_CASE = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)


@dataclass
class Words:
    """Words of a column: byte offsets into ``data``, hashes, and the first word of each text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @cached_property
    def text_of(self) -> np.ndarray:
        """Index of the text that holds each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def pieces(batches: Iterator[pa.RecordBatch], column: str | int = "text") -> Iterator[pa.RecordBatch]:
    """Slices of the batches with about PIECE_BYTES of text each, so memory stays bounded."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        sizes = sizes.astype(np.int64) + 64  # so a slice has at most 65,536 rows
        part = np.cumsum(sizes) // PIECE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for lo, hi in zip(cuts, cuts[1:]):
            yield batch.slice(lo, hi - lo)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes, and where each text begins in them; a null is an empty text."""
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if offsets is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    at = at.astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads the bits of uint64 values, one to one."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i (mod 2**64) for i below n or more."""
    if base not in _powers or len(_powers[base][0]) < n:
        tables = []
        for b in (base, pow(base, -1, _WRAP)):
            steps = np.full(n, b, np.uint64)
            steps[:1] = 1
            tables.append(np.cumprod(steps, dtype=np.uint64))
        if n > 2 * SEGMENT_BYTES:  # one very long word: not worth keeping
            return tables[0], tables[1]
        _powers[base] = (tables[0], tables[1])
    return _powers[base]


def _stretch_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    up, down = _power_tables(base, len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def words_of(column: pa.Array, separators: np.ndarray = WHITE_SPACE, fold: np.ndarray | None = None) -> Words:
    """Split every text of the column at separator bytes and hash its words (after ``fold``)."""
    data, offsets = utf8(column)
    borders = np.unique(offsets)
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    lo = 0
    while lo < len(data):
        hi = min(lo + SEGMENT_BYTES, len(data))
        apart = separators[data[lo:hi]]
        while hi < len(data) and not apart.any():  # a word longer than the segment
            hi = min(hi + SEGMENT_BYTES, len(data))
            apart = separators[data[lo:hi]]
        if hi < len(data):  # end after the last separator, not inside a word
            hi = lo + len(apart) - int(np.argmax(apart[::-1]))
            apart = apart[: hi - lo]
        cut = np.ones(len(apart) + 1, bool)  # a word can't go on over these places
        cut[1:] = apart
        cut[borders[np.searchsorted(borders, lo) : np.searchsorted(borders, hi)] - lo] = True
        starts = np.flatnonzero(~apart & cut[:-1])
        cut[:-1] = np.where(apart, True, cut[:-1])
        cut[-1] = True
        ends = np.flatnonzero(~apart & cut[1:]) + 1
        segment = data[lo:hi] if fold is None else fold[data[lo:hi]]
        hashes = _stretch_hashes(segment.astype(np.uint64) + np.uint64(1), starts, ends, _BASE)
        found.append((starts + lo, ends + lo, hashes))
        lo = hi
    if found:
        starts, ends, hashes = (np.concatenate(x) for x in zip(*found))
    else:
        starts, ends, hashes = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return Words(data, starts, ends, hashes, np.searchsorted(starts, offsets))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive values, across text borders too."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.empty(n, np.uint64)
    for lo in range(0, n, SEGMENT_BYTES):
        m = min(SEGMENT_BYTES, n - lo)
        starts = np.arange(m)
        out[lo : lo + m] = _stretch_hashes(hashes[lo : lo + m + width - 1], starts, starts + width, _WINDOW_BASE)
    return out


def within_text(words: Words, width: int) -> np.ndarray:
    """First words of the windows of ``width`` words that lie inside one text."""
    n = len(words.hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    last = np.repeat(words.first[1:], words.counts)[:n]  # end of the text that holds each word
    return np.flatnonzero(np.arange(n) + width <= last)
