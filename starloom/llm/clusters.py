"""Exact k-means of short vectors by bit planes.

Components become whole numbers, and bit ``b`` of all 64 components of a vector one 64-bit word.
The scalar product of two vectors is then a weighted sum of the bits that their planes have in
common, ``sum of w[a] * w[b] * popcount(x[a] & y[b])``, and distances are exact: the clusters do
not depend on how the rows are split, or in which order they are added up.

Every round is one pass over the packed vectors. A task returns one sum for each cluster, so what
reaches the driver has the size of the centroids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.llm.storage import checkpointed

#: Components of a vector: one bit of each fills a word.
COMPONENTS = 64
#: Whole components are held within this bound either way, so squared distances fit in 64 bits.
BOUND = 1 << 27


def weights(planes: int) -> np.ndarray:
    """What a bit of each plane counts; the last plane holds the sign (two's complement)."""
    values = np.int64(1) << np.arange(planes, dtype=np.int64)
    values[-1] = -values[-1]
    return values


def pack(values: np.ndarray, planes: int) -> np.ndarray:
    """Bit planes of rows of 64 whole numbers: ``planes`` words for each row."""
    bits = (values[:, None, :] >> np.arange(planes)[:, None] & 1).astype(np.uint8)
    return np.packbits(bits, axis=2, bitorder="little").view(np.uint64)[:, :, 0]


def products(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Scalar product of each packed vector with each of the others."""
    weight = weights(vectors.shape[1])
    total = np.zeros((len(vectors), len(others)), np.int64)
    for a, wa in enumerate(weight):
        for b, wb in enumerate(weight):
            total += wa * wb * np.bitwise_count(vectors[:, a, None] & others[None, :, b])
    return total


def _norms(packed: np.ndarray) -> np.ndarray:
    return np.concatenate([products(row[None], row[None])[0] for row in packed]) if len(packed) else np.zeros(0, np.int64)


def _words(column: pa.ListArray, planes: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).view(np.uint64).reshape(-1, planes)


def _nearest(batch: pa.RecordBatch, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed vectors of a batch, the number of the nearest centroid, and the squared distance to it."""
    vectors = _words(batch.column("__planes"), centroids.shape[1])
    norms = batch.column("__norm").to_numpy()
    distances = norms[:, None] - 2 * products(vectors, centroids) + _norms(centroids)
    nearest = distances.argmin(axis=1)  # the first of equally near ones
    return vectors, nearest, distances[np.arange(len(vectors)), nearest]


def usable(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """The rows whose vector has exactly 64 components, all of them finite numbers."""
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where((F.size(vector) == COMPONENTS) & ~broken)


def _packed(vectors: DataFrame, key: str, vector: str, scale: int) -> tuple[DataFrame, int]:
    """Key, bit planes and squared length of each vector, and the number of planes that all need."""
    whole = F.transform(vector, lambda x: F.greatest(F.lit(-BOUND), F.least(F.lit(BOUND), F.floor(x.cast("double") * scale))).cast("long"))
    rows = vectors.select(F.col(key).alias("__key"), whole.alias("__whole"))
    low, high = rows.agg(F.min(F.array_min("__whole")), F.max(F.array_max("__whole"))).first()
    planes = 1 + max(1, int(high or 0).bit_length(), (-int(low or 0)).bit_length())

    def pack_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("__whole").flatten().to_numpy(zero_copy_only=False).reshape(-1, COMPONENTS)
            words = pack(values, planes)
            starts = np.arange(0, words.size + 1, planes, dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(starts), pa.array(np.ascontiguousarray(words).view(np.int64).ravel()))
            lengths = np.einsum("ij,ij->i", values, values)
            yield pa.RecordBatch.from_arrays([batch.column(0), lists, pa.array(lengths)], ["__key", "__planes", "__norm"])

    schema = T.StructType([rows.schema["__key"], T.StructField("__planes", T.ArrayType(T.LongType())), T.StructField("__norm", T.LongType())])
    return checkpointed(rows.mapInArrow(pack_rows, schema)), planes


def _totals(packed: DataFrame, centroids: np.ndarray) -> dict[int, list[int]]:
    """The sums of each component over the vectors nearest to each centroid, and then their number."""
    planes = centroids.shape[1]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), COMPONENTS + 1), np.int64)
        for batch in batches:
            vectors, nearest, _ = _nearest(batch, centroids)
            bits = np.unpackbits(np.ascontiguousarray(vectors).view(np.uint8).reshape(-1, planes, 8), axis=2, bitorder="little")
            for c in np.unique(nearest):
                sums[c, :-1] += weights(planes) @ bits[nearest == c].sum(axis=0, dtype=np.int64)
                sums[c, -1] += np.count_nonzero(nearest == c)
        filled = np.flatnonzero(sums[:, -1])
        yield pa.RecordBatch.from_pydict({"cluster": pa.array(filled, pa.int32()), "sums": pa.array(sums[filled].tolist(), pa.list_(pa.int64()))})

    parts = packed.mapInArrow(add, "cluster int, sums array<long>").select("cluster", F.posexplode("sums").alias("at", "part"))
    totals: dict[int, list[int]] = {}
    # 65 numbers for each cluster
    for r in parts.groupBy("cluster", "at").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total")).collect():
        totals.setdefault(r["cluster"], [0] * (COMPONENTS + 1))[r["at"]] = int(r["total"])
    return totals


def cluster(
    vectors: DataFrame, k: int = 8, rounds: int = 10, scale: int = 1024, seed: int = 3, key: str = "vec_id", vector: str = "embedding"
) -> tuple[DataFrame, dict[int, list[int]]]:
    """``key``, ``cluster`` and squared ``distance`` of each usable vector, and the centroids.

    A component ``x`` counts as ``floor(scale * x)``. The first centroids are the ``k`` vectors whose
    key has the lowest SHA-256 with the seed. A round gives each vector to the nearest centroid (the
    first of equally near ones) and moves every centroid that has vectors to the floor of their mean.

    Rows whose vector is null, has another length, or holds a null or an infinite number are left out.
    Repeated rows count as often as they occur, a null key is a key as well, and other columns are
    ignored. With fewer than ``k`` vectors each of them is a centroid; an empty table gives no rows.
    """
    rows = usable(vectors, vector)
    packed, planes = _packed(rows, key, vector, scale)
    mark = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("__key").cast("string"), F.lit(""))), 256)
    first = packed.orderBy(mark, "__planes").limit(k).collect()  # k rows
    if not first:
        return packed.select(F.col("__key").alias(key), F.lit(0).alias("cluster"), F.col("__norm").alias("distance")), {}
    packed_centroids = np.array([r["__planes"] for r in first], np.int64).view(np.uint64)
    bits = np.unpackbits(packed_centroids.view(np.uint8).reshape(-1, planes, 8), axis=2, bitorder="little")
    centroids = np.einsum("p,kpc->kc", weights(planes), bits.astype(np.int64))
    for _ in range(rounds):
        for c, (*sums, n) in _totals(packed, pack(centroids, planes)).items():
            centroids[c] = [s // n for s in sums]
    final = pack(centroids, planes)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, nearest, distance = _nearest(batch, final)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(nearest, pa.int32()), pa.array(distance)], [key, "cluster", "distance"])

    schema = T.StructType([T.StructField(key, packed.schema["__key"].dataType), T.StructField("cluster", T.IntegerType()), T.StructField("distance", T.LongType())])
    return packed.mapInArrow(assign, schema), {c: row.tolist() for c, row in enumerate(centroids)}
