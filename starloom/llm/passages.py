"""Removal of long passages that repeat an earlier document, by seed and extend.

Seeds are winnowed anchors: short word windows picked so that any repeat of the threshold length
holds one. Documents are joined on them, and only what lies around a shared anchor is extended,
both ways, to every stretch of the threshold length; stretches that an earlier document has as
well are merged to maximal repeats and cut out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.rows import key_of, with_own_keys
from starloom.llm.words import Words, pieces, utf8, window_hashes, within_text, words_of


def _rolling(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """``best`` of every ``width`` values in a row, by doubling."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = best(values[:-step], values[step:])
        have += step
    return values


def anchors(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of anchors: every ``length`` words in a row of a text hold a whole one."""
    size = (length + 1) // 2
    span = length - size + 1
    whole = within_text(words, length)
    if not len(whole):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashes = window_hashes(words.hashes, size)
    lowest = np.zeros(len(hashes) + span - 1, np.uint64)
    lowest[span - 1 :][whole] = _rolling(hashes, span, np.minimum)[whole]
    picked = np.flatnonzero(_rolling(lowest, span, np.maximum) == hashes)
    return picked, hashes[picked]


def _first_of_each(*columns: np.ndarray) -> np.ndarray:
    """Rows that keep one of each combination of values."""
    order = np.lexsort(columns)
    new = np.ones(len(order), bool)
    new[1:] = np.any([c[order][1:] != c[order][:-1] for c in columns], axis=0)
    return order[new]


def repeated_stretches(docs: DataFrame, length: int = 50, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``__key`` and ``__starts``, the first words of stretches that also lie in a text of a lower key."""
    texts = docs.select(F.col(key).alias("__key"), F.col(text).alias("__text"))
    key_type = texts.schema[0].dataType.simpleString()

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "__text"):
            words = words_of(batch.column("__text"))
            at, hashes = anchors(words, length)
            rows = words.text_of[at]
            one = _first_of_each(rows, hashes)
            yield pa.RecordBatch.from_arrays([batch.column("__key").take(pa.array(rows[one])), pa.array(hashes[one].view(np.int64))], ["__key", "__anchor"])

    found = texts.mapInArrow(seeds, f"__key {key_type}, __anchor long")
    shared = found.groupBy("__anchor").agg(F.min("__key").alias("a"), F.max("__key").alias("b")).where("a < b").select("__anchor")
    seeded = found.join(shared, "__anchor").groupBy("__key").agg(F.collect_set("__anchor").alias("__anchors"))

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces((b.filter(b.column("__anchors").is_valid()) for b in batches), "__text"):
            words = words_of(batch.column("__text"))
            at, hashes = anchors(words, length)
            known = batch.column("__anchors")
            owner = np.repeat(np.arange(batch.num_rows), known.value_lengths().to_numpy(zero_copy_only=False))
            known = known.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            tell = np.uint64(0x9E3779B97F4A7C15)
            at = at[np.isin(hashes + words.text_of[at].astype(np.uint64) * tell, known + owner.astype(np.uint64) * tell)]
            near = np.zeros(len(words.hashes) + 1, np.int64)
            np.add.at(near, np.maximum(at - (length - (length + 1) // 2), 0), 1)
            np.add.at(near, at + 1, -1)
            starts = within_text(words, length)
            starts = starts[np.cumsum(near)[starts] > 0]
            hashes = window_hashes(words.hashes, length)[starts] if len(starts) else np.zeros(0, np.uint64)
            rows = words.text_of[starts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("__key").take(pa.array(rows)), pa.array((starts - words.first[rows]).astype(np.int32)), pa.array(hashes.view(np.int64))],
                ["__key", "__start", "__stretch"],
            )

    # Both joins with the texts deal them out alike, so Spark shuffles them once.
    stretches = texts.join(seeded, "__key", "left").mapInArrow(extend, f"__key {key_type}, __start int, __stretch long")
    earliest = stretches.groupBy("__stretch").agg(F.min("__key").alias("__earliest"), F.max("__key").alias("__latest")).where("__earliest < __latest")
    repeats = stretches.join(earliest, "__stretch").where("__key > __earliest")
    return repeats.groupBy("__key").agg(F.collect_set("__start").alias("__starts"))


def without_repeats(docs: DataFrame, length: int = 50, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key, ``n_words``, ``n_removed`` and ``kept``, the words that are left joined by spaces.

    A word goes if it lies in ``length`` words in a row that a document with a lower key has as
    well; what goes is decided on the texts as they come. A null text has no words. Texts with a
    null key, texts of fewer words and repeats inside one text stay. Rows with one key and different
    texts are documents of their own, in an order that their texts decide; repeated rows are one
    document. An empty table gives no rows.
    """
    docs, repeated = with_own_keys(docs, key, text)
    texts = docs.select(F.col("__id").alias("__key"), F.col(text).alias("__text"))
    marked = texts.join(repeated_stretches(docs, length, "__id", text), "__key", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "__text"):
            words = words_of(batch.column("__text"))
            data, offsets = utf8(batch.column("__text"))
            lists = batch.column("__starts")
            sizes = np.nan_to_num(lists.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
            starts = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64) + np.repeat(words.first[:-1], sizes)
            gone = np.zeros(len(words.hashes) + length, np.int64)
            np.add.at(gone, starts, 1)
            np.add.at(gone, starts + length, -1)
            gone = np.cumsum(gone)[: len(words.hashes)] > 0
            # Copy the kept words, each with one space from the byte behind it.
            after = words.ends < offsets[1:][words.text_of]
            data = data.copy()
            data[words.ends[after]] = 32
            edge = np.zeros(len(data) + 1, np.int8)
            edge[words.starts[~gone]] += 1
            edge[(words.ends + after)[~gone]] -= 1
            inside = np.cumsum(edge[:-1], dtype=np.int8) > 0
            place = np.concatenate([[0], np.cumsum(inside)])[offsets]
            body = data[inside].tobytes()
            kept = pa.array([body[a:b].rstrip(b" ") for a, b in zip(place, place[1:])], pa.binary()).cast(pa.string())
            removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.first])
            yield pa.RecordBatch.from_arrays([batch.column("__key"), pa.array(words.counts), pa.array(removed), kept], [key, "n_words", "n_removed", "kept"])

    left = marked.mapInArrow(cut, f"{key} {texts.schema[0].dataType.simpleString()}, n_words long, n_removed long, kept string")
    return left.withColumn(key, key_of(F.col(key))) if repeated else left
