"""The order-line sales fact and its quarantine.

Lines count once per line id and orders once per order id.  A line enters the
fact when its order exists, its product exists, the order's customer exists
and the order day lies inside the warehouse calendar; every other line is
quarantined with the first reason that applies.  One classification feeds
both outputs, so every distinct line lands in exactly one of them.

Plan shape: the orders are looked up in the customer dimension (skew-safe:
one store account places a large share of orders) and in the small territory
and sales-person dimensions (broadcast after a size check), then deduplicated;
the lines are looked up in the orders with the same skew-safe lookup, so neither
a hot customer nor a very large order lands whole in one task, and are
deduplicated on their line id in the same shuffle; product and promotion
lookups are broadcasts.  Measures are exact decimals rounded once.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom import config
from starloom.functions import cents, date_key, rate, whole
from starloom.operators.joins import lookup
from starloom.plans.schemas import COLUMNS

MISSING_ORDER = "missing_order"
MISSING_PRODUCT = "missing_product"
MISSING_CUSTOMER = "missing_customer"
DATE_OUT_OF_RANGE = "date_out_of_range"


# The source columns that the fact is derived from.
LINE_INPUTS = (
    "sales_order_id", "sales_order_detail_id", "product_id", "special_offer_id", "order_qty", "unit_price", "unit_price_discount",
)
ORDER_INPUTS = ("sales_order_id", "order_date", "customer_id", "sales_person_id", "territory_id")


def line_columns(order_line: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The order-line columns the fact uses, renamed and typed (plus the ``keep`` columns as they are)."""
    return order_line.select(
        whole(order_line, "sales_order_id").alias("order_id"),
        whole(order_line, "sales_order_detail_id").alias("order_line"),
        whole(order_line, "product_id").alias("product_id"),
        whole(order_line, "special_offer_id", "int").alias("special_offer_id"),
        whole(order_line, "order_qty", "int").alias("quantity"),
        F.col("unit_price").cast("decimal(19,4)").alias("unit_price_raw"),
        F.col("unit_price_discount").cast("decimal(19,4)").alias("discount_rate"),
        *keep,
    )


def order_columns(order_head: DataFrame) -> DataFrame:
    return order_head.select(
        whole(order_head, "sales_order_id").alias("order_id"),
        F.to_date(F.col("order_date")).alias("order_day"),
        whole(order_head, "customer_id").alias("customer_id"),
        whole(order_head, "sales_person_id").alias("sales_person_id"),
        whole(order_head, "territory_id", "int").alias("territory_id"),
    )


def distinct_orders(order_head: DataFrame) -> DataFrame:
    return order_columns(order_head).dropDuplicates(["order_id"])


def keyed_orders(
    order_head: DataFrame, dims: dict[str, DataFrame], rows: dict[str, int] | None = None, keys_from: DataFrame | None = None
) -> DataFrame:
    """Orders with their customer, territory and sales-person keys; copies of an order stay.

    Copies get equal keys, so whoever joins the orders can drop them in the join's
    own shuffle on the order id.  ``keys_from`` is a stored table of orders that is
    cheaper to sample for busy customers than ``order_head``.
    """
    rows = rows or {}
    orders = order_columns(order_head)
    customers = dims["dim_customer"].select(F.col("customer_id").alias("dim_customer_id"), "customer_key")
    orders = lookup(
        orders, customers, "customer_id", "dim_customer_id", dim_rows=rows.get("dim_customer"),
        keys_from=None if keys_from is None else order_columns(keys_from),
    )
    orders = lookup(
        orders,
        dims["dim_territory"].select(F.col("territory_id").alias("dim_territory_id"), "territory_key"),
        "territory_id",
        "dim_territory_id",
        dim_rows=rows.get("dim_territory"),
    )
    orders = lookup(
        orders,
        dims["dim_sales_person"].select(F.col("sales_person_id").alias("dim_sales_person_id"), "sales_person_key"),
        "sales_person_id",
        "dim_sales_person_id",
        dim_rows=rows.get("dim_sales_person"),
    )
    return orders.select(
        "order_id", "order_day", "customer_key", "territory_key", "sales_person_key",
        F.lit(True).alias("has_order"),
    )


def classify(
    lines: DataFrame,
    orders: DataFrame,
    dims: dict[str, DataFrame],
    *,
    calendar: tuple[_dt.date, _dt.date] = (config.CALENDAR_START, config.CALENDAR_END),
    rows: dict[str, int] | None = None,
    skew_split: bool = True,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """``lines``, once per line id, joined to keyed ``orders`` and the product and promotion keys, with a ``reason``.

    ``orders`` may hold copies.  ``keys_from`` (column ``order_id``) is a stored table
    that is cheaper to sample for very large orders than ``lines``.
    ``skew_split=False`` keeps every lookup a plain join (for streaming input,
    where a lookup cannot sample its input first).
    """
    rows = rows or {}
    # The order count is bounded by the order_head row count when known; the
    # lookup broadcasts the orders under that bound and otherwise splits hot
    # orders off before a shuffle join.
    lines = lookup(
        lines,
        orders.withColumnRenamed("order_id", "__order_id"),
        "order_id",
        "__order_id",
        dim_rows=rows.get("order_head"),
        skew_split=skew_split,
        keys_from=keys_from,
        once_per="order_line",
        dim_copies=True,
    )
    lines = lookup(
        lines,
        dims["dim_product"].select(
            F.col("product_id").alias("dim_product_id"), "product_key", F.col("standard_cost").alias("unit_cost")
        ),
        "product_id",
        "dim_product_id",
        dim_rows=rows.get("dim_product"),
        skew_split=skew_split,
    )
    lines = lookup(
        lines,
        dims["dim_promotion"].select(F.col("promotion_id").alias("dim_promotion_id"), "promotion_key"),
        "special_offer_id",
        "dim_promotion_id",
        dim_rows=rows.get("dim_promotion"),
        skew_split=skew_split,
    )
    start, end = calendar
    reason = (
        F.when(F.col("has_order").isNull(), F.lit(MISSING_ORDER))
        .when(F.col("product_key").isNull(), F.lit(MISSING_PRODUCT))
        .when(F.col("customer_key").isNull(), F.lit(MISSING_CUSTOMER))
        .when(
            (F.col("order_day") < F.lit(start)) | (F.col("order_day") > F.lit(end)), F.lit(DATE_OUT_OF_RANGE)
        )
    )
    return lines.withColumn("reason", reason)


def classify_lines(
    order_line: DataFrame,
    order_head: DataFrame,
    dims: dict[str, DataFrame],
    *,
    calendar: tuple[_dt.date, _dt.date] = (config.CALENDAR_START, config.CALENDAR_END),
    rows: dict[str, int] | None = None,
    stored: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Every distinct line with its dimension keys, raw inputs and a ``reason`` (NULL = loads).

    ``rows`` may give the dimensions' known row counts (saves size-check jobs).  Where the
    lines and orders are themselves results of joins, ``stored`` gives the stored lines and
    orders they come from, so that looking for hot keys doesn't compute those joins again.
    """
    lines, heads = stored or (None, None)
    return classify(
        line_columns(order_line), keyed_orders(order_head, dims, rows, heads), dims, calendar=calendar, rows=rows,
        keys_from=None if lines is None else line_columns(lines),
    )


def exact_total() -> F.Column:
    """A line's total before its one rounding: the price in cents, times quantity, less the discount."""
    less = F.lit(1).cast("decimal(1,0)") - rate(F.col("discount_rate"))
    return cents(F.col("unit_price_raw"), 12) * F.col("quantity").cast("decimal(10,0)") * less


def fact_rows(classified: DataFrame) -> DataFrame:
    """Fact rows with measures: unit price rounded to cents first, each measure rounded once."""
    ok = classified.where(F.col("reason").isNull())
    p = cents(F.col("unit_price_raw"), 12)
    q = F.col("quantity").cast("decimal(10,0)")
    r = rate(F.col("discount_rate"))
    c = F.col("unit_cost")
    extended = p * q
    total_exact = exact_total()
    return ok.select(
        F.col("order_line").alias("sales_key"),
        date_key(F.col("order_day")).alias("date_key"),
        "customer_key",
        "product_key",
        "territory_key",
        "sales_person_key",
        "promotion_key",
        "order_id",
        "order_line",
        "quantity",
        p.alias("unit_price"),
        cents(extended).alias("extended_price"),
        cents(p * q * r).alias("discount_amount"),
        cents(total_exact).alias("total_amount"),
        cents(c * q).alias("cost_amount"),
        cents(total_exact - c * q).alias("margin_amount"),
    ).select(*COLUMNS["fact_sales"])


def quarantine_rows(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select("order_line", "order_id", "reason")
