"""Proof that a load lost nothing: source lines against the stored fact and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions import cents, money_sum
from starloom.plans.fact import exact_total, line_columns
from starloom.plans.kpis import Tables


def reconcile(wh: Tables, order_line: DataFrame, order_head: DataFrame) -> DataFrame:
    """Rows read, repeated, loaded and rejected, and the amounts, per month of the order date.

    Lines of orders that don't exist share a row without year and month. On every row the source
    rows are the repeated rows and the loaded and rejected lines together.
    """
    lines = line_columns(order_line).withColumn("total", cents(exact_total()))
    lines = lines.groupBy("order_line").agg(
        F.first("order_id").alias("order_id"), F.first("total").alias("total"), F.count(F.lit(1)).alias("copies")
    )
    loaded = wh["fact_sales"].select("order_line", F.col("total_amount").alias("loaded"), F.lit(1).alias("is_loaded"))
    rejected = wh["fact_quarantine"].select("order_line", F.lit(1).alias("is_rejected"))
    found = lines.join(loaded, "order_line", "left").join(rejected, "order_line", "left")
    per_order = found.groupBy("order_id").agg(
        F.sum("copies").alias("source_rows"),
        F.sum(F.col("copies") - 1).alias("repeated_rows"),
        F.count("is_loaded").alias("loaded_lines"),
        F.count("is_rejected").alias("rejected_lines"),
        F.sum("loaded").alias("loaded_amount"),
        F.sum(F.when(F.col("is_rejected").isNotNull(), F.col("total"))).alias("rejected_amount"),
    )
    months = order_head.select(
        F.col("sales_order_id").cast("long").alias("order_id"), F.year("order_date").alias("year"), F.month("order_date").alias("month")
    ).dropDuplicates(["order_id"])
    counts = ["source_rows", "repeated_rows", "loaded_lines", "rejected_lines"]
    amounts = ["loaded_amount", "rejected_amount"]
    none = F.lit(0).cast("decimal(38,2)")
    return per_order.join(months, "order_id", "left").groupBy("year", "month").agg(
        *[F.sum(c).cast("long").alias(c) for c in counts], *[F.coalesce(money_sum(c), none).alias(c) for c in amounts]
    )
