"""Customer analyses: channels, customer types and cohorts.

The fact is summed per order or per customer before anything is joined to it, so a customer with a
large share of the orders never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions import money_sum
from starloom.operators.joins import lookup
from starloom.plans.channels import channel_name
from starloom.plans.dimensions import latest_accounts
from starloom.plans.kpis import Tables, known_rows


def channel_mix(wh: Tables, order_head: DataFrame, customer_account: DataFrame) -> DataFrame:
    """Revenue and its share per channel of the order and type of the customer.

    A customer is a store when the newest version of its account names one. The share is NULL
    when there is no revenue at all.
    """
    per_order = wh["fact_sales"].groupBy("order_id", "customer_key").agg(F.sum("total_amount").alias("amount"))
    channels = order_head.select(
        F.col("sales_order_id").cast("long").alias("order_id"),
        channel_name(F.col("online_order_flag"), F.col("sales_person_id")).alias("channel"),
    ).dropDuplicates(["order_id"])
    per_customer = per_order.join(channels, "order_id").groupBy("channel", "customer_key").agg(F.sum("amount").alias("amount"))
    ids = wh["dim_customer"].select(F.col("customer_key").alias("__key"), "customer_id")
    named = lookup(per_customer, ids, "customer_key", "__key", dim_rows=known_rows(wh, "dim_customer"), skew_split=False)
    types = latest_accounts(customer_account).select(
        F.col("customer_id").alias("__id"), F.when(F.col("store_id").isNotNull(), "store").otherwise("person").alias("customer_type")
    )
    typed = lookup(named, types, "customer_id", "__id", dim_rows=known_rows(wh, "dim_customer"), skew_split=False)
    mix = typed.groupBy("channel", "customer_type").agg(money_sum("amount").alias("revenue"))
    whole = F.sum("revenue").over(Window.partitionBy(F.lit(0))).cast("double")  # six rows at most
    return mix.withColumn("share_pct", F.when(whole != 0, 100 * F.col("revenue").cast("double") / whole))


def cohort_retention(wh: Tables) -> DataFrame:
    """Customers per month of their first purchase and months since then, with the cohort's size."""
    month = (F.col("date_key") / 10000).cast("int") * 12 + (F.col("date_key") / 100).cast("int") % 100 - 1
    # A customer has one entry for each month of the calendar at most.
    months = wh["fact_sales"].groupBy("customer_key").agg(F.collect_set(month).alias("months"))
    bought = months.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
    counts = bought.groupBy("cohort", (F.col("month") - F.col("cohort")).alias("months_since")).agg(F.count(F.lit(1)).alias("customers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("cohort_size", size).select(
        F.make_date((F.col("cohort") / 12).cast("int"), F.col("cohort") % 12 + 1, F.lit(1)).alias("cohort_month"),
        "months_since",
        "customers",
        "cohort_size",
        (100 * F.col("customers") / F.col("cohort_size")).alias("retention_pct"),
    )
