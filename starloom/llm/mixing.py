"""Mixing overlapping sources to target weights by min-cost flow.

A text may belong to several sources. Documents are first summed by membership pattern (the set
of sources that hold them), so the flow network has one node for each pattern and one for each
source, whatever the number of documents. Reading a pattern's words again costs more each time,
which makes the costs convex and repeats a last resort. The flow says how many words each
pattern gives; documents are then selected in the order of a seeded hash.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.storage import checkpointed

#: A word is a run of characters other than space and the ASCII controls from tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"
_CELLS = 1 << 16
#: About so many documents of a pattern are looked at one by one to meet its quota.
_FILL = 2000


def cyclic_weights(sources: Sequence[str | None]) -> dict[str | None, float]:
    """Weights 1, 2, 3 and again from 1, over the sources by code point with null last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {s: float(i % 3 + 1) for i, s in enumerate(ordered)}


def quotas(sizes: dict[str | None, int], weights: dict[str | None, float], total: int, most: int) -> dict[str | None, float]:
    """Share ``total`` by weight; no source gets over ``most`` times its size, others share the rest."""
    share: dict[str | None, float] = {}
    open_, left = {s for s in sizes if weights[s] > 0}, float(total)
    while open_:
        unit = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if unit * weights[s] > most * sizes[s]}
        if not full:
            return {s: 0.0 for s in sizes} | share | {s: unit * weights[s] for s in open_}
        share |= {s: float(most * sizes[s]) for s in full}
        left -= sum(share[s] for s in full)
        open_ -= full
    return {s: 0.0 for s in sizes} | share


def route(patterns: list[tuple[frozenset, int]], wanted: dict[str | None, float], most: int) -> list[int]:
    """Words that each pattern gives, as the cheapest flow that fills the sources' quotas.

    The k-th reading of a pattern costs k a word. All costs lie on the edges that enter the
    network, so cheapest paths come first when the readings are opened one after another.
    """
    need = {s: round(w) for s, w in wanted.items()}
    given = [0] * len(patterns)
    flow: list[dict] = [dict.fromkeys(members, 0) for members, _ in patterns]
    holders: dict = {s: [i for i, (members, _) in enumerate(patterns) if s in members] for s in need}
    for reading in range(1, most + 1):
        for start, (_, size) in enumerate(patterns):
            while (room := reading * size - given[start]) > 0:
                came, queue, end = {("p", start): None}, deque([("p", start)]), None
                while queue and end is None:
                    kind, x = node = queue.popleft()
                    if kind == "p":
                        steps = [("s", s) for s in flow[x]]
                    elif need[x] > 0:
                        end = node
                        break
                    else:  # take words back from a pattern that can serve another source
                        steps = [("p", i) for i in holders[x] if flow[i][x] > 0]
                    for step in steps:
                        if step not in came:
                            came[step] = node
                            queue.append(step)
                if end is None:
                    break
                path = [end]
                while came[path[-1]] is not None:
                    path.append(came[path[-1]])
                path.reverse()
                amount = min([room, need[end[1]], *(flow[b[1]][a[1]] for a, b in zip(path, path[1:]) if a[0] == "s")])
                for a, b in zip(path, path[1:]):
                    if a[0] == "p":
                        flow[a[1]][b[1]] += amount
                    else:
                        flow[b[1]][a[1]] -= amount
                need[end[1]] -= amount
                given[start] += amount
    return given


def mix(
    docs: DataFrame,
    members: Column,
    weigh: Callable[[Sequence[str | None]], dict[str | None, float]] = cyclic_weights,
    most: int = 3,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """How often the mix takes each document, and the quotas that it follows.

    ``members`` is an array of the sources that hold a row; a null in it is a source as well.
    The first result has all rows and columns of ``docs`` and ``size`` (words; a null text has
    none) and ``copies`` (0 to ``most``), which replace columns of these names. The second has
    ``source``, ``source_size`` and ``target``. Rows that are equal in key and size are taken
    equally often; rows without words are never taken; an empty table gives empty results.
    Only sums by pattern reach the driver.
    """
    spark = docs.sparkSession
    marked = docs.select(
        *[F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("size", "copies")],
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.to_json(F.sort_array(F.array_distinct(members)), {"ignoreNullFields": "false"}).alias("__pattern"),
        F.sort_array(F.array_distinct(members)).alias("__members"),
    ).withColumn("__order", F.xxhash64(F.lit(seed), F.col(key), F.col("size")))
    marked = marked.withColumn("__cell", F.pmod("__order", F.lit(_CELLS)).cast("int"))
    sized = checkpointed(marked.select(F.col(key).alias("__key"), "size", "__pattern", "__members", "__order", "__cell"))

    sums = sized.groupBy("__pattern").agg(F.first("__members").alias("m"), F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()
    sums.sort(key=lambda r: r["__pattern"] or "")
    sizes: dict[str | None, int] = {}
    for r in sums:
        for s in r["m"] or ():
            sizes[s] = sizes.get(s, 0) + r["size"]
    wanted = quotas(sizes, weigh(list(sizes)), sum(r["size"] for r in sums), most)
    given = route([(frozenset(r["m"] or ()), r["size"]) for r in sums], wanted, most)

    plan = spark.createDataFrame(
        [(r["__pattern"], *(divmod(g, r["size"]) if r["size"] else (0, 0)), -(-_FILL * _CELLS // r["n"])) for r, g in zip(sums, given)],
        "__pattern string, __full long, __rest long, __span long",
    )
    so_far = Window.partitionBy("__pattern").orderBy("__cell")
    cells = sized.groupBy("__pattern", "__cell").agg(F.sum("size").alias("s")).withColumn("upto", F.sum("s").over(so_far))
    cut = F.min(F.when(F.col("upto") > F.col("__rest"), F.struct("__cell", (F.col("__rest") - F.col("upto") + F.col("s")).alias("gap"))))
    cuts = (
        cells.join(F.broadcast(plan), "__pattern")
        .groupBy("__pattern", "__full", "__span")
        .agg(cut.alias("cut"))
        .select("__pattern", "__full", F.col("cut.__cell").alias("__from"), (F.col("cut.__cell") + F.col("__span")).alias("__to"), F.col("cut.gap").alias("__gap"))
    )
    cuts = checkpointed(cuts)  # a row for each pattern

    def fill(pool: pd.DataFrame) -> pd.DataFrame:
        """The documents that fit into what is left of the quota, first come first served."""
        pool = pool.sort_values(["__order", "size"], kind="stable")
        left, sizes = int(pool["__gap"].iloc[0]), pool["total"].to_numpy()
        take = np.cumsum(sizes) <= left
        left -= int(sizes[take].sum())
        for i in np.flatnonzero(~take):
            if sizes[i] <= left:
                take[i] = True
                left -= int(sizes[i])
        return pool.loc[take, ["__order", "size"]].assign(__more=1)

    in_pool = (F.col("__cell") >= F.col("__from")) & (F.col("__cell") < F.col("__to"))
    filled = (
        sized.join(F.broadcast(cuts), "__pattern")
        .where(in_pool & (F.col("size") > 0))
        .groupBy("__pattern", "__order", "size", "__gap")
        .agg(F.sum("size").alias("total"))
        .groupBy("__pattern")
        .applyInPandas(fill, "__order long, size long, __more int")
    )
    # Bounded: about _FILL documents of each pattern at most.
    decided = (
        marked.join(F.broadcast(cuts), "__pattern", "left")
        .join(F.broadcast(filled.dropDuplicates(["__order", "size"])), ["__order", "size"], "left")
        .withColumn("copies", F.when(F.col("size") == 0, 0).otherwise(F.col("__full") + F.when(F.col("__cell") < F.col("__from"), 1).otherwise(F.coalesce("__more", F.lit(0)))).cast("int"))
    )
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("size", "copies")]
    table = spark.createDataFrame([(s, sizes[s], float(wanted[s])) for s in sizes], "source string, source_size long, target double")
    return decided.select(*kept, "size", F.coalesce("copies", F.lit(0)).alias("copies")), table


def mixed_corpus(docs: DataFrame, members: Column, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The mix itself: every row of ``docs``, with its columns as they are, as often as it is taken."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("__row")
    rows = docs.select(row, F.col(key).alias("__id"), F.col(text).alias("__text"), members.alias("__sources"))
    taken, _ = mix(rows, F.col("__sources"), key="__id", text="__text", **options)
    return taken.where("copies > 0").select("__row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("__row.*")
