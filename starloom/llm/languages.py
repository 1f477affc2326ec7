"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A run of three letters is bound into one vector by
multiplying its letters' vectors, shifted by their place; a text is the sum of its runs, and so is
a language. The language whose profile has the highest cosine with the text wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.words import pieces

DIMENSIONS = 1024
#: Texts of each language that its profile is made from.
MAX_TEXTS = 4000
UNKNOWN = "und"
#: Runs and texts whose vectors are held at once.
_RUNS = 8192
_TEXTS = 4096


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


@lru_cache(20_000)
def _letter_vector(code: int) -> np.ndarray:
    return (np.random.default_rng([7, code]).integers(0, 2, DIMENSIONS) * 2 - 1).astype(np.int8)


def _vectors(texts: list[str | None]) -> np.ndarray:
    """The sum of the vectors of all three-letter runs of each text; zeros for a text without letters.

    Case doesn't matter; whatever stands between words counts as one blank, as do the text's ends.
    However many different runs there are, a bounded number of them is held as vectors.
    """
    lowered = [f" {t.lower()} " if t else " " for t in texts]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    text = np.repeat(np.arange(len(texts)), [len(t) for t in lowered])
    codes = np.where(_letters()[codes], codes, 0)
    used = np.ones(len(codes), bool)
    used[1:] = (codes[1:] > 0) | (codes[:-1] > 0) | (text[1:] != text[:-1])
    codes, text = codes[used], text[used]
    alphabet = np.flatnonzero(np.bincount(codes, minlength=1))
    n = len(alphabet)
    letter = np.zeros(int(alphabet[-1]) + 1 if n else 1, np.int64)
    letter[alphabet] = np.arange(n)
    at = letter[codes]
    keys = ((text[:-2] * n + at[:-2]) * n + at[1:-1]) * n + at[2:]
    keys, counts = np.unique(keys[text[:-2] == text[2:]], return_counts=True)
    kinds, run = np.unique(keys % n**3, return_inverse=True)
    table = np.stack([_letter_vector(int(c)) for c in alphabet]) if n else np.zeros((1, DIMENSIONS), np.int8)
    first, second = np.roll(table, 2, axis=1), np.roll(table, 1, axis=1)
    edges, counts = np.searchsorted(keys // n**3, np.arange(len(texts) + 1)), counts.astype(np.float32)
    vectors = np.zeros((len(texts), DIMENSIONS), np.float32)
    for start in range(0, len(kinds), _RUNS):
        part = kinds[start : start + _RUNS]
        bound = (first[part // n**2] * second[part // n % n] * table[part % n]).astype(np.float32)
        for i, (lo, hi) in enumerate(zip(edges, edges[1:])):
            lo, hi = lo + np.searchsorted(run[lo:hi], (start, start + _RUNS))
            if hi > lo:
                vectors[i] += counts[lo:hi] @ bound[run[lo:hi] - start]
    return vectors


def _blocks(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray]]:
    """The vectors of some texts at a time, with the place of the first one."""
    return ((lo, _vectors(texts[lo : lo + _TEXTS])) for lo in range(0, len(texts), _TEXTS))


def profiles(labelled: DataFrame, text: str = "text", lang: str = "lang", max_texts: int = MAX_TEXTS) -> dict[str, np.ndarray]:
    """A unit vector for each language, from about ``max_texts`` of its texts, drawn by their hash."""
    labelled = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(text).alias("text"), F.col(lang).alias("lang"))
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return {}
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, max_texts / n))])
    drawn = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in pieces(batches):
            langs = np.array(batch.column("lang").to_pylist(), object)
            for start, vectors in _blocks(batch.column("text").to_pylist()):
                names = langs[start : start + len(vectors)]
                for name in set(names):
                    sums[name] = sums.get(name, 0) + vectors[names == name].sum(axis=0, dtype=np.float64)
        for name, total in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([name] * DIMENSIONS), pa.array(np.arange(DIMENSIONS)), pa.array(total)], ["lang", "i", "x"])

    found: dict[str, np.ndarray] = {}
    for r in drawn.mapInArrow(bundle, "lang string, i long, x double").groupBy("lang", "i").agg(F.sum("x").alias("x")).collect():
        found.setdefault(r["lang"], np.zeros(DIMENSIONS))[r["i"]] = r["x"]
    return {name: v / (np.linalg.norm(v) or 1) for name, v in sorted(found.items())}


def identify(docs: DataFrame, known: dict[str, np.ndarray], key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key, ``lang_pred`` and ``score``, the cosine (0 to 1) with the best profile.

    A null text, or one without letters, is UNKNOWN with score 0, as is any text without profiles.
    Ties go to the language that comes first in the alphabet.
    """
    texts = docs.select(F.col(key), F.col(text).alias("__text"))
    names = [*known]
    matrix = np.stack([*known.values()], axis=1).astype(np.float32) if known else np.zeros((DIMENSIONS, 0), np.float32)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "__text"):
            langs, scores = [UNKNOWN] * batch.num_rows, np.zeros(batch.num_rows)
            for start, vectors in _blocks(batch.column("__text").to_pylist()) if names else ():
                lengths = np.linalg.norm(vectors, axis=1)
                cosines = vectors @ matrix / np.maximum(lengths, 1e-9)[:, None]
                best = cosines.argmax(axis=1)
                for i in np.flatnonzero(lengths):
                    langs[start + i], scores[start + i] = names[best[i]], min(1.0, max(0.0, float(cosines[i, best[i]])))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(langs, pa.string()), pa.array(scores)], [key, "lang_pred", "score"])

    return texts.mapInArrow(compare, f"{key} {texts.schema[0].dataType.simpleString()}, lang_pred string, score double")


def held_out(key: Column) -> Column:
    """True for a quarter of the keys, by the CRC-32 of their text."""
    return F.coalesce(F.crc32(F.encode(key.cast("string"), "UTF-8")) % 4 == 2, F.lit(False))
