"""Products bought together: pairs of products that share orders.

An order of ``n`` products holds ``n * (n - 1) / 2`` pairs, so a bulk order can
outweigh all others.  Orders of more than ``PART`` products are cut into parts
of that size and every two parts meet in a task of their own, which bounds the
work of one task and leaves no order or pair out.  Pairs are counted map-side
before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.joins import lookup

Tables = dict[str, DataFrame]

# Products of an order that one task pairs with each other or with those of another part.
PART = 200


def shared_orders(items: DataFrame, part: int = PART) -> DataFrame:
    """Orders that hold both ``a`` and ``b``, for every two different products of an order (``a < b``).

    ``items`` has ``order_id`` and ``product_id``; repeated rows count once.
    """
    items = items.select("order_id", "product_id").distinct()
    sizes = items.groupBy("order_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > part)
    sizes = sizes.select(F.col("order_id").alias("__order"), F.ceil(F.col("n") / part).cast("int").alias("parts"))
    dealt = lookup(items, sizes, "order_id", "__order").select(
        "order_id", "product_id", F.coalesce("parts", F.lit(1)).alias("parts"),
        F.pmod(F.xxhash64("product_id"), F.coalesce("parts", F.lit(1))).cast("int").alias("part"),
    )
    others = F.sequence(F.lit(0), F.col("parts") - 1)
    one = dealt.select("order_id", F.col("product_id").alias("a"), F.col("part").alias("left"), F.explode(others).alias("right"))
    two = dealt.select("order_id", F.col("product_id").alias("b"), F.explode(others).alias("left"), F.col("part").alias("right"))
    pairs = one.join(two, ["order_id", "left", "right"]).where("a < b")
    return pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("orders"))


def bought_together(wh: Tables, k: int = 5, part: int = PART) -> DataFrame:
    """For each product the ``k`` products in most of its orders; ties go to the lower id."""
    per_key = shared_orders(wh["fact_sales"].select("order_id", F.col("product_key").alias("product_id")), part)
    ids = wh["dim_product"].select(F.col("product_key").alias("__key"), F.col("product_id").alias("__id"))
    for side in ("a", "b"):
        per_key = lookup(per_key, ids, side, "__key").withColumn(side, F.col("__id")).drop("__id")
    both = F.array(F.struct(F.col("a").alias("product_id"), F.col("b").alias("other_product_id")),
                   F.struct(F.col("b").alias("product_id"), F.col("a").alias("other_product_id")))
    mirrored = per_key.select(F.explode(both).alias("pair"), "orders").select("pair.*", "orders")
    best = Window.partitionBy("product_id").orderBy(F.col("orders").desc(), F.col("other_product_id"))
    return (
        mirrored.withColumn("position", F.row_number().over(best)).where(F.col("position") <= k)
        .select("product_id", "position", "other_product_id", "orders")
    )
