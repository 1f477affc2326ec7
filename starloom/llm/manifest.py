"""A Merkle tree over a dataset, so that single rows can be proven against one root digest.

Each group of rows (a language, say) is a tree whose leaves ascend by key; the groups' top digests
are the leaves of one more tree. Up to eight nodes side by side make their parent.

A leaf's place is the number of lower keys in its group. It comes from bitmaps of the keys, not
from sorting rows: tasks build compressed bitmaps for stretches of 65,536 keys, those of equal
stretches are merged, and a directory of bit counts tells how many keys lie below a given one.
Places are then the keys of slot arrays: 4,096 nodes fill an array by place, and four levels are
folded at once. Every step handles bounded stretches, however large a group is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.storage import checkpointed
from starloom.operators.keys import with_dense_keys

#: Children of a node, and nodes whose slot array one task folds (four levels).
FAN_OUT = 8
BLOCK = FAN_OUT**4
#: Keys of a bitmap, and the number of them from which bits take less space than a list.
STRETCH = 1 << 16
_DENSE = STRETCH // 16
#: Stretches whose counts are summed up without an intermediate step.
_FEW = 100_000
_LOWEST = -(1 << 63)


def digest(*columns: Column) -> Column:
    """SHA-256 of a row's values: each as its number of UTF-8 bytes, a colon and itself, or ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def to_bitmap(low: np.ndarray) -> bytes:
    """A compressed bitmap of distinct numbers below 65,536: a sorted list of them, or bits if there are many."""
    if len(low) < _DENSE:
        return np.sort(low).astype("<u2").tobytes()
    bits = np.zeros(STRETCH, np.uint8)
    bits[low] = 1
    return np.packbits(bits, bitorder="little").tobytes()


def merged(bitmaps: Iterator[bytes]) -> np.ndarray:
    """The union of compressed bitmaps as 1,024 words."""
    words, bits = np.zeros(STRETCH // 64, np.uint64), np.zeros(STRETCH, np.uint8)
    for bitmap in bitmaps:
        if len(bitmap) == STRETCH // 8:
            words |= np.frombuffer(bitmap, "<u8")
        else:
            bits[np.frombuffer(bitmap, "<u2")] = 1
    return words | np.packbits(bits, bitorder="little").view("<u8")


def ranks(words: np.ndarray, low: np.ndarray) -> np.ndarray:
    """How many bits are set below each of the given numbers."""
    directory = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
    below = (np.uint64(1) << (low & 63).astype(np.uint64)) - np.uint64(1)
    return directory[low >> 6] + np.bitwise_count(words[low >> 6] & below)


def _bitmaps(entries: DataFrame) -> DataFrame:
    """The merged bitmap, and the number of its keys, for each ``tree`` and ``stretch``."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [(*names, to_bitmap(np.unique(low))) for names, low in batch.to_pandas().groupby(["tree", "stretch"])["low"]]
            if parts:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*parts)], ["tree", "stretch", "bits"])

    def merge(parts: pa.Table) -> pa.Table:
        words = merged(parts["bits"].to_pylist())
        low = np.flatnonzero(np.unpackbits(words.view(np.uint8), bitorder="little"))
        return parts.slice(0, 1).set_column(2, "bits", [[to_bitmap(low)]]).append_column("keys", [[len(low)]])

    parts = entries.select("tree", "stretch", "low").mapInArrow(build, "tree string, stretch long, bits binary")
    return parts.groupBy("tree", "stretch").applyInArrow(merge, "tree string, stretch long, bits binary, keys long")


def _keys_before(counts: DataFrame, steps: int = 4) -> DataFrame:
    """``before``, the number of keys in lower stretches of the same tree, for each ``tree`` and ``stretch``.

    Many stretches are summed up within runs of 4,096, and the runs among themselves likewise; after
    four steps a tree has two runs at most.
    """
    before = "coalesce(sum(keys) over (partition by {} order by stretch rows between unbounded preceding and 1 preceding), 0)"
    if not steps or counts.count() <= _FEW:
        return counts.selectExpr("tree", "stretch", f"{before.format('tree')} as before")
    counts = counts.withColumn("run", F.shiftright("stretch", 12))
    runs = checkpointed(counts.groupBy("tree", "run").agg(F.sum("keys").alias("keys")).withColumnRenamed("run", "stretch"))
    inside = counts.selectExpr("tree", "run", "stretch", f"{before.format('tree, run')} as inside")
    return inside.join(_keys_before(runs, steps - 1).withColumnRenamed("stretch", "run"), ["tree", "run"]).selectExpr("tree", "stretch", "inside + before as before")


def _placed(entries: DataFrame) -> DataFrame:
    """``entries`` with ``at``, the number of lower keys in their tree, and ``size``, that of all."""
    entries = entries.withColumns({"stretch": F.shiftright("key", 16), "low": F.col("key").bitwiseAND(STRETCH - 1)})
    index = checkpointed(_bitmaps(entries))
    sizes = index.groupBy("tree").agg(F.sum("keys").alias("size"))
    index = index.join(_keys_before(index.select("tree", "stretch", "keys")), ["tree", "stretch"]).join(sizes, "tree")
    columns = [c for c in entries.columns if c not in ("stretch", "low")]

    def rank(rows: pa.Table, found: pa.Table) -> pa.Table:
        bitmap = found.slice(0, 1).to_pylist()[0]
        at = ranks(merged([bitmap["bits"]]), rows["low"].to_numpy()) + bitmap["before"]
        return rows.select(columns).append_column("at", pa.array(at, pa.int64())).append_column("size", pa.array(np.full(len(at), bitmap["size"])))

    schema = ", ".join(f"`{c}` {entries.schema[c].dataType.simpleString()}" for c in columns) + ", at long, size long"
    return entries.groupBy("tree", "stretch").cogroup(index.groupBy("tree", "stretch")).applyInArrow(rank, schema)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _runs(block: pa.Table) -> tuple[list[list[str]], str]:
    """The runs of nodes that make a parent, for each level of a block of nodes, and the block's top."""
    slots = [""] * len(block)
    for at, node in zip(block["at"].to_pylist(), block["node"].to_pylist()):
        slots[at % BLOCK] = node
    levels, size = [], block["size"][0].as_py()
    while size > 1 and FAN_OUT ** len(levels) < BLOCK:
        levels.append(["".join(slots[i : i + FAN_OUT]) for i in range(0, len(slots), FAN_OUT)])
        slots, size = [sha256(run) for run in levels[-1]], -(-size // FAN_OUT)
    return levels, slots[0]


def _blocks(nodes: DataFrame):
    return nodes.withColumn("block", F.expr(f"at div {BLOCK}")).groupBy("tree", "block")


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` (``tree``, ``at``, ``size`` and ``node``), the tops of their blocks, and so on up to the tops of the trees."""

    def top(block: pa.Table) -> pa.Table:
        size = -(-block["size"][0].as_py() // BLOCK)
        return pa.table({"tree": block["tree"].slice(0, 1), "at": [block["block"][0].as_py()], "size": [size], "node": [_runs(block)[1]]})

    levels, size = [nodes], nodes.agg(F.max("size")).first()[0] or 0
    while len(levels) == 1 or size > 1:
        columns = _blocks(levels[-1].select("tree", "at", "size", "node"))
        levels.append(checkpointed(columns.applyInArrow(top, "tree string, at long, size long, node string")))
        size = -(-size // BLOCK)
    return levels


def _ways(block: pa.Table, above: pa.Table) -> Iterator[list[tuple[int, str]]]:
    """For each node of a block the runs on its way to the root, each with the slot of the node or its parent."""
    levels, rest = _runs(block)[0], [(w["slot"], w["run"]) for w in above["way"][0].as_py()]
    for at in block["at"].to_pylist():
        at, way = at % BLOCK, []
        for runs in levels:
            at, slot = divmod(at, FAN_OUT)
            way.append((slot, runs[at]))
        yield way + rest


_WAY = pa.list_(pa.struct([("slot", pa.int64()), ("run", pa.string())]))
_WAYS = "tree string, at long, way array<struct<slot:long,run:string>>, subroot string"


def _down(levels: list[DataFrame], ways: DataFrame) -> DataFrame:
    """``way`` for each node of the first of the levels, from those for the nodes of the last."""

    def extend(block: pa.Table, above: pa.Table) -> pa.Table:
        found = pa.array([[{"slot": s, "run": r} for s, r in way] for way in _ways(block, above)], _WAY)
        return pa.table({"tree": block["tree"], "at": block["at"], "way": found, "subroot": pa.repeat(above["subroot"][0], len(block))})

    for nodes in reversed(levels[:-1]):
        ways = _blocks(nodes).cogroup(ways.withColumnRenamed("at", "block").groupBy("tree", "block")).applyInArrow(extend, _WAYS)
    return ways


def prove(rows: DataFrame, leaf: Column, seen: Column, key: str = "doc_id", group: str = "lang") -> DataFrame:
    """A manifest of ``rows``, and whether the digests ``seen`` now agree with it.

    ``leaf`` is each row's digest when the manifest is made. Returns ``key``, ``group`` (as text),
    ``leaf``, ``subroot`` (the group's top), ``root``, ``proof_sha256`` (over the nodes beside the way
    from leaf to root), ``folded_root`` (the root that follows from ``seen`` and those nodes) and
    ``verified``, which tells whether that is ``root``.

    There is one leaf for each key of a group: repeated rows share it. Different rows with one key
    share the leaf with the lowest digest and are not verified. A null key comes before all others,
    a null group before all groups. An empty table gives no rows.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree")
    given = rows.select(tree, F.col(key).cast("long").alias("own"), leaf.alias("node"), seen.alias("seen"))
    entries = given.groupBy("tree", F.coalesce("own", F.lit(_LOWEST)).alias("key")).agg(
        F.min("own").alias("own"), F.min("node").alias("node"), F.min("seen").alias("seen"),
        ((F.min("node") == F.max("node")) & (F.min("seen") == F.max("seen"))).alias("alike"),
    )
    leaves = checkpointed(_placed(entries))
    levels = _levels(leaves)
    tops = with_dense_keys(levels[-1].select("tree", F.col("node").alias("subroot")), "tree", "number")
    tops = checkpointed(tops.selectExpr("tree as name", "subroot", "number - 1 as at"))
    upper = _levels(tops.selectExpr("'' as tree", "at", f"{tops.count()}L as size", "subroot as node"))
    root = (upper[-1].first() or {"node": ""})["node"]
    start = upper[-1].selectExpr("tree", "at", f"cast(array() as array<struct<slot:long,run:string>>) as way", "'' as subroot")
    ways = _down(upper, start).drop("tree", "subroot").join(tops, "at").selectExpr("name as tree", "0L as at", "way", "subroot")
    ways = _down(levels[1:], ways)

    def fold(block: pa.Table, above: pa.Table) -> pa.Table:
        proofs, folded = [], []
        for node, way in zip(block["seen"].to_pylist(), _ways(block, above)):
            beside = [(run[: 64 * slot], run[64 * slot + 64 :]) for slot, run in way]
            proofs.append(sha256("".join(left + right for left, right in beside)))
            for left, right in beside:
                node = sha256(left + node + right)
            folded.append(node)
        return block.select(["own", "tree", "node", "alike"]).append_column("proof", [proofs]).append_column("folded", [folded]).append_column("subroot", pa.chunked_array([pa.repeat(above["subroot"][0], len(block))]))

    schema = "own long, tree string, node string, alike boolean, proof string, folded string, subroot string"
    proven = _blocks(leaves).cogroup(ways.withColumnRenamed("at", "block").groupBy("tree", "block")).applyInArrow(fold, schema)
    return proven.select(
        F.col("own").alias(key), F.when(F.col("tree") != "", F.expr("substring(tree, 2)")).alias(group), F.col("node").alias("leaf"), "subroot",
        F.lit(root).alias("root"), F.col("proof").alias("proof_sha256"), F.col("folded").alias("folded_root"), (F.col("alike") & (F.col("folded") == root)).alias("verified"),
    )
