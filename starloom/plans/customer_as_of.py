"""Sales with the customer version in force when they were ordered."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom import config
from starloom.operators.as_of import as_of_join
from starloom.operators.joins import lookup

Tables = dict[str, DataFrame]


def sales_as_of(
    wh: Tables, order_head: DataFrame, history: DataFrame,
    calendar: tuple[_dt.date, _dt.date] = (config.CALENDAR_START, config.CALENDAR_END),
) -> DataFrame:
    """One row per fact row with ``valid_from``, ``territory_id`` and ``full_name`` of the customer's version.

    ``history`` holds dated customer versions (see ``customer_history_load``).  The
    version is found once per order, not per line; an order before the customer's
    first version has none and keeps its sales.
    """
    orders = order_head.select(
        F.col("sales_order_id").cast("long").alias("__order"), F.col("customer_id").cast("long").alias("customer_id"),
        F.col("order_date").cast("timestamp_ntz").alias("__ordered"),
    ).dropDuplicates(["__order"])
    dated = as_of_join(orders, history, "customer_id", "__ordered", ["valid_from", "territory_id", "full_name"], span=calendar)
    sales = wh["fact_sales"].select("order_line", "order_id", "total_amount")
    return lookup(sales, dated.drop("__ordered"), "order_id", "__order").select(
        "order_line", "order_id", "customer_id", "valid_from", "territory_id", "full_name", "total_amount"
    )
