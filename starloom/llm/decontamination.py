"""Benchmark decontamination by greedy string tiling.

Documents that share a short run of words with a benchmark item are its candidates. For each,
the longest common stretch of unmarked words is found by comparing Karp-Rabin hashes of windows
and marked in both texts, again and again, until only short stretches are left. The share of the
item's words under marks counts, so passages are found in any order.

Items of fewer words than such a run say little on their own: they count where a line of a document
holds all of the item and nothing else.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.rows import packed, repacked, unpacked
from starloom.llm.words import LOWER_CASE, NOT_ALPHANUMERIC, Words, pieces, window_hashes, within_text, words_of

#: Shortest run of words that counts as a match.
MIN_TILE = 5
#: Share of an item's words that must be covered.
MIN_COVERAGE = 0.5
#: Benchmark text that is held by each task at once; a larger benchmark is taken in blocks.
BLOCK_BYTES = 8 << 20


@dataclass
class _Seeds:
    """Words of a block of items, and their short windows in hash order."""

    ids: list
    hashes: np.ndarray
    first: np.ndarray
    windows: np.ndarray
    at: np.ndarray
    #: Hashes of whole short items in order, and their items, by number of words.
    short: dict[int, tuple[np.ndarray, np.ndarray]]

    @cached_property
    def item_of(self) -> np.ndarray:
        """The item that holds each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def _seeds(ids: list, texts: pa.Array) -> _Seeds:
    words = words_of(texts, NOT_ALPHANUMERIC, LOWER_CASE)
    at = within_text(words, MIN_TILE)
    windows = window_hashes(words.hashes, MIN_TILE)[at] if len(at) else np.zeros(0, np.uint64)
    order = np.argsort(windows, kind="stable")
    short = {}
    for n in range(1, MIN_TILE):
        if len(items := np.flatnonzero(words.counts == n)):
            whole = window_hashes(words.hashes, n)[words.first[items]]
            by_hash = np.argsort(whole, kind="stable")
            short[n] = (whole[by_hash], items[by_hash])
    return _Seeds(ids, words.hashes, words.first, windows[order], at[order], short)


def _blocks(benchmark: DataFrame, item: str, text: str) -> Iterator[_Seeds]:
    """The benchmark in blocks of about BLOCK_BYTES, one at a time on the driver."""
    items = benchmark.where(F.col(text).isNotNull()).select(item, text)
    total = items.agg(F.sum(F.octet_length(text))).first()[0] or 0
    n = -(-total // BLOCK_BYTES)
    for i in range(n):
        rows = items.where(F.pmod(F.xxhash64(text), F.lit(n)) == i).distinct().orderBy(item, text).collect()
        yield _seeds([r[0] for r in rows], pa.array([r[1] for r in rows], pa.string()))


def tile(item: np.ndarray, doc: np.ndarray, shortest: int = MIN_TILE) -> list[tuple[int, int, int]]:
    """Greedy tiles (start in item, start in doc, length) of two hashed word sequences.

    Every step marks the longest common stretch of unmarked words; of several, the first in the
    item and then in the document. A stretch holds shorter ones, so its length is found by
    bisection.
    """
    used = [np.zeros(len(x) + 1, np.int64) for x in (item, doc)]
    tiles: list[tuple[int, int, int]] = []
    longest = min(len(item), len(doc))

    def common(length: int) -> tuple[int, int] | None:
        free = []
        for x, marks in zip((item, doc), used):
            before = np.concatenate([[0], np.cumsum(marks[:-1])])
            free.append(np.flatnonzero(before[length:] == before[:-length]))
        a, b = window_hashes(item, length)[free[0]], window_hashes(doc, length)[free[1]]
        same = np.flatnonzero(np.isin(a, b))
        return (int(free[0][same[0]]), int(free[1][np.argmax(b == a[same[0]])])) if len(same) else None

    while longest >= shortest and (best := common(shortest)):
        low, high = shortest, longest
        while low < high:
            middle = (low + high + 1) // 2
            if found := common(middle):
                low, best = middle, found
            else:
                high = middle - 1
        for marks, start in zip(used, best):
            marks[start : start + low] = 1
        tiles.append((*best, low))
        longest = low
    return tiles


def _whole_lines(words: Words, seeds: _Seeds) -> set[tuple[int, int, float, int, int]]:
    """The short items that are lines of a text, as ``_matches`` gives them."""
    found: set[tuple[int, int, float, int, int]] = set()
    if not seeds.short or not len(words.hashes):
        return found
    line = np.cumsum(words.data == 10)[words.starts]
    begins = np.ones(len(line) + 1, bool)  # whether a line or a text begins with this word
    begins[1:-1] = (line[1:] != line[:-1]) | (words.text_of[1:] != words.text_of[:-1])
    at = np.flatnonzero(begins)
    for n, (hashes, items) in seeds.short.items():
        lines = at[:-1][np.diff(at) == n]
        own = window_hashes(words.hashes, n)[lines] if len(lines) else np.zeros(0, np.uint64)
        low, high = np.searchsorted(hashes, own), np.searchsorted(hashes, own, side="right")
        for i in np.flatnonzero(high > low):
            found |= {(int(words.text_of[lines[i]]), int(item), 1.0, 1, n) for item in items[low[i] : high[i]]}
    return found


def _matches(texts: pa.Array, seeds: _Seeds, min_coverage: float) -> list[tuple[int, int, float, int, int]]:
    """(text, item, coverage, tiles, longest tile) for the texts that cover enough of an item."""
    words = words_of(texts, NOT_ALPHANUMERIC, LOWER_CASE)
    at = within_text(words, MIN_TILE)
    found = [*_whole_lines(words, seeds)]
    if not len(at) or not len(seeds.windows):
        return found
    windows = window_hashes(words.hashes, MIN_TILE)[at]
    spot = np.minimum(np.searchsorted(seeds.windows, windows), len(seeds.windows) - 1)
    hit = seeds.windows[spot] == windows
    # Each text's shared windows once: they bound what tiles could cover.
    pairs = np.unique(np.stack([words.text_of[at[hit]], spot[hit]], axis=1), axis=0) if hit.any() else np.zeros((0, 2), int)
    lengths = np.diff(seeds.first)
    for text in np.unique(pairs[:, 0]):
        low = pairs[pairs[:, 0] == text, 1]
        high = np.searchsorted(seeds.windows, seeds.windows[low], side="right")
        places = np.concatenate([seeds.at[a:b] for a, b in zip(low, high)])
        # The words of all items that shared windows cover, at once.
        items, reach = np.unique(seeds.item_of[np.unique(places[:, None] + np.arange(MIN_TILE))], return_counts=True)
        doc = words.hashes[words.first[text] : words.first[text + 1]]
        for i in items[reach >= min_coverage * lengths[items]]:
            item = seeds.hashes[seeds.first[i] : seeds.first[i + 1]]
            tiles = tile(item, doc)
            coverage = sum(t[2] for t in tiles) / len(item)
            if coverage >= min_coverage:
                found.append((int(text), int(i), coverage, len(tiles), max(t[2] for t in tiles)))
    return found


def contaminated(
    docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE, key: str = "doc_id", item: str = "item_id", text: str = "text"
) -> DataFrame:
    """Pairs of a document and a benchmark item of which it covers ``min_coverage`` of the words.

    Has the key, the item, ``coverage`` (0 to 1), ``n_tiles`` and ``longest_tile``. Words are
    compared without case and punctuation. Items of under MIN_TILE words match whole lines only. Null
    texts match nothing; repeated rows give repeated pairs; without items or documents there are no pairs.
    """
    docs = docs.select(F.col(key), F.col(text).alias("__text"))
    out = f"{key} {docs.schema[0].dataType.simpleString()}, {item} {benchmark.schema[item].dataType.simpleString()}, coverage double, n_tiles long, longest_tile long"
    result = None
    for seeds in _blocks(benchmark, item, text):
        shared = docs.sparkSession.sparkContext.broadcast(seeds)  # about BLOCK_BYTES of text

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in pieces(batches, "__text"):
                if found := _matches(batch.column("__text"), shared.value, min_coverage):
                    texts, items, *rest = zip(*found)
                    keys = batch.column(0).take(pa.array(texts))
                    yield pa.RecordBatch.from_arrays([keys, pa.array([shared.value.ids[i] for i in items]), *map(pa.array, rest)], names)

        names = [key, item, "coverage", "n_tiles", "longest_tile"]
        part = docs.mapInArrow(search, out)
        result = part if result is None else result.union(part)
    return result if result is not None else docs.sparkSession.createDataFrame([], out)


def decontaminated(docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE, item: str = "item_id", text: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, that cover too little of any benchmark item."""
    for seeds in _blocks(benchmark, item, text):
        shared = docs.sparkSession.sparkContext.broadcast(seeds)  # about BLOCK_BYTES of text
        at = docs.columns.index(text)
        rows = docs.select(packed(docs))

        def keep(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in pieces(unpacked(batches), at):
                clean = np.ones(batch.num_rows, bool)
                clean[[m[0] for m in _matches(batch.column(at), shared.value, min_coverage)]] = False
                yield repacked(batch.filter(pa.array(clean)))

        docs = rows.mapInArrow(keep, rows.schema).select("__row.*")
    return docs
