"""Two-pass external shuffle of a corpus into training shards.

The first pass scatters rows by seeded hashes: a shard, and inside it a bucket small enough
for the memory of one task. The second pass shuffles every bucket with Fisher-Yates. No task
ever holds more than one bucket, however large a shard is.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.llm.rows import packed


def shard_of(key: Column, shards: int, seed: int = 0) -> Column:
    """The shard, from 0, whose seeded hash with the key is highest.

    Only the key and the number of shards decide, so rows that are read again or repeated go to
    the same shard, and one more shard takes rows only into itself. A null key is a key as well.
    """
    scores = [F.struct(F.xxhash64(key, F.lit(seed), F.lit(s)).alias("score"), F.lit(s).alias("shard")) for s in range(shards)]
    return (F.greatest(*scores) if shards > 1 else scores[0])["shard"]


def shuffle_into_shards(
    docs: DataFrame, shards: int = 24, seed: int = 0, bucket_bytes: int = 48 << 20, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """All rows and columns of ``docs``, with ``shard`` and ``slot``, the row's place in its shard.

    Slots of a shard run from 0 without gaps. Rows with equal keys and texts share a bucket;
    columns named ``shard`` or ``slot`` are replaced, and an empty table stays empty. The same
    rows and seed give the same order again.
    """
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 64
    total = docs.agg(F.sum(size)).first()[0] or 0
    buckets = max(1, math.ceil(total / shards / bucket_bytes))
    mark = F.xxhash64(F.lit(seed + 1), F.col(key), F.col(text)) if buckets > 1 else F.xxhash64(F.lit(seed + 1), F.col(key))
    placed = docs.select(
        packed(docs, ("shard", "slot")),
        shard_of(F.col(key), shards, seed).alias("shard"),
        F.pmod(mark, F.lit(buckets)).cast("int").alias("__bucket"),
        mark.alias("__mark"),
    )
    before = Window.partitionBy("shard").orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy("shard", "__bucket")
        .agg(F.count(F.lit(1)).alias("__rows"))
        .select("shard", "__bucket", F.coalesce(F.sum("__rows").over(before), F.lit(0)).cast("long").alias("slot"))
    )

    def shuffled(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("__mark")  # rows arrive in any order; start from the same one
        name = f"{seed} {bucket['shard'][0]} {bucket['__bucket'][0]}".encode()
        order = np.random.default_rng(zlib.crc32(name)).permutation(len(bucket))  # Fisher-Yates
        slots = pa.array(np.arange(len(bucket)) + bucket["slot"][0].as_py())
        out = bucket.take(pa.array(order)).drop_columns(["__bucket", "__mark"])
        return out.set_column(out.column_names.index("slot"), "slot", slots)

    joined = placed.join(offsets, ["shard", "__bucket"]).select(*placed.columns, "slot")
    schema = T.StructType([f for f in joined.schema.fields if f.name not in ("__bucket", "__mark")])
    return joined.groupBy("shard", "__bucket").applyInArrow(shuffled, schema).select("__row.*", "shard", "slot")


def write_shards(shuffled: DataFrame, path: str) -> None:
    """Write one folder for each shard below ``path``, its files in slot order."""
    shuffled.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
