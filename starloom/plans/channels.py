"""Sales channel dimension and the channel of each order.

Three channels: orders placed online are ``Online``; orders taken offline
with a sales person are ``Retail`` (rep-assisted, through a store or
reseller); other offline orders are ``Direct``.  The channel dimension is a
fixed three-row table; each order gets its channel's key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Channel keys and names of the sales channel dimension.
CHANNELS = [(1, "Online"), (2, "Retail"), (3, "Direct")]


def channel_dimension(spark) -> DataFrame:
    return spark.createDataFrame(CHANNELS, "channel_key long, channel_name string")


def channel_name(online: F.Column, sales_person: F.Column) -> F.Column:
    return (
        F.when(online, F.lit("Online"))
        .when(sales_person.isNotNull(), F.lit("Retail"))
        .otherwise(F.lit("Direct"))
    )


def assign_channels(order_head: DataFrame) -> DataFrame:
    """One row per distinct order: order id, channel key and channel name."""
    orders = order_head.select(
        F.col("sales_order_id").cast("long").alias("order_id"),
        channel_name(F.col("online_order_flag"), F.col("sales_person_id")).alias("channel_name"),
    ).dropDuplicates(["order_id"])
    dim = F.broadcast(channel_dimension(order_head.sparkSession))
    return orders.join(dim, "channel_name", "left").select("order_id", "channel_key", "channel_name")
