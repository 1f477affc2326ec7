"""Sales breakdowns and estimates over the star tables.

Breakdowns aggregate the fact first on its own keys (map-side combined, so a
hot customer or product never lands whole in one task) and only then attach
dimension attributes to the much smaller aggregate.  Estimates use Spark's
HyperLogLog++ distinct counter and the Greenwald-Khanna quantile sketch, whose
state per group is bounded however many rows it sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions import date_key_to_date, money_sum
from starloom.operators.joins import lookup
from starloom.plans.kpis import Tables, active_customer_rows, known_rows, order_totals

# Relative standard deviation asked of the HyperLogLog++ distinct counter: 1 %
# keeps a 5 % error bound about five standard deviations away.
APPROX_RSD = 0.01
# Accuracy of the quantile sketch: its rank error is at most N / accuracy.
QUANTILE_ACCURACY = 10_000


def _year_month(date_key: str = "date_key") -> list[F.Column]:
    return [
        (F.col(date_key) / 10000).cast("int").alias("year"),
        ((F.col(date_key) / 100).cast("int") % 100).alias("month"),
    ]


def _attach(agg: DataFrame, wh: Tables, dim: str, key: str, cols: list[str]) -> DataFrame:
    d = wh[dim].select(F.col(key).alias(f"__{key}"), *cols)
    return lookup(agg, d, key, f"__{key}", dim_rows=known_rows(wh, dim), skew_split=False)


def top_customers(wh: Tables, k: int = 20) -> DataFrame:
    per = wh["fact_sales"].groupBy("customer_key").agg(
        money_sum("total_amount").alias("revenue"), F.count_distinct("order_id").cast("long").alias("orders")
    )
    named = _attach(per, wh, "dim_customer", "customer_key", ["customer_id", "full_name"])
    return (
        named.orderBy(F.col("revenue").desc(), F.col("customer_id").asc())
        .limit(k)
        .select("customer_id", "full_name", "revenue", "orders")
    )


def customer_sales_summary(wh: Tables) -> DataFrame:
    per = wh["fact_sales"].groupBy("customer_key").agg(
        F.count_distinct("order_id").cast("long").alias("orders"),
        F.count(F.lit(1)).cast("long").alias("lines"),
        money_sum("total_amount").alias("revenue"),
        money_sum("margin_amount").alias("margin"),
        F.min("date_key").alias("first_key"),
        F.max("date_key").alias("last_key"),
    )
    named = _attach(per, wh, "dim_customer", "customer_key", ["customer_id"])
    return named.select(
        "customer_id", "orders", "lines", "revenue", "margin",
        date_key_to_date(F.col("first_key")).alias("first_order_date"),
        date_key_to_date(F.col("last_key")).alias("last_order_date"),
    )


def promotion_summary(wh: Tables) -> DataFrame:
    per = wh["fact_sales"].groupBy("promotion_key").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        money_sum("total_amount").alias("revenue"),
        money_sum("discount_amount").alias("discount"),
    )
    named = _attach(per, wh, "dim_promotion", "promotion_key", ["promotion_id", "promotion_name"])
    return named.select("promotion_id", "promotion_name", "lines", "revenue", "discount")


def revenue_by_territory(wh: Tables) -> DataFrame:
    per = wh["fact_sales"].groupBy("territory_key").agg(
        money_sum("total_amount").alias("revenue"),
        money_sum("margin_amount").alias("margin"),
        F.count_distinct("order_id").cast("long").alias("orders"),
    )
    named = _attach(
        per, wh, "dim_territory", "territory_key", ["territory_id", "territory_name", "country_region", "group_name"]
    )
    return named.select(
        "territory_id", "territory_name", "country_region", "group_name", "revenue", "margin", "orders"
    )


def revenue_by_weekday(wh: Tables) -> DataFrame:
    per_day = wh["fact_sales"].groupBy("date_key").agg(
        F.sum("total_amount").alias("revenue"), F.count(F.lit(1)).alias("lines")
    )
    named = _attach(per_day, wh, "dim_date", "date_key", ["weekday_name"])
    return named.groupBy("weekday_name").agg(
        money_sum("revenue").alias("revenue"), F.sum("lines").cast("long").alias("lines")
    )


def revenue_by_category_month(wh: Tables) -> DataFrame:
    per = (
        wh["fact_sales"]
        .select("product_key", *_year_month(), "total_amount", "margin_amount")
        .groupBy("product_key", "year", "month")
        .agg(
            F.sum("total_amount").alias("revenue"),
            F.sum("margin_amount").alias("margin"),
            F.count(F.lit(1)).alias("lines"),
        )
    )
    named = _attach(per, wh, "dim_product", "product_key", ["category"])
    return named.groupBy("category", "year", "month").agg(
        money_sum("revenue").alias("revenue"),
        money_sum("margin").alias("margin"),
        F.sum("lines").cast("long").alias("lines"),
    )


def top_products_by_territory(wh: Tables, k: int = 5) -> DataFrame:
    """Top ``k`` product names by revenue per country code; ties by name ascending.

    The ranking window runs over the (country, name) aggregate, whose size per
    country is bounded by the number of distinct product names.
    """
    per = (
        wh["fact_sales"]
        .where(F.col("territory_key").isNotNull())
        .groupBy("territory_key", "product_key")
        .agg(F.sum("total_amount").alias("revenue"))
    )
    per = _attach(per, wh, "dim_territory", "territory_key", ["country_region"])
    per = _attach(per, wh, "dim_product", "product_key", ["product_name"])
    grouped = per.groupBy("country_region", "product_name").agg(money_sum("revenue").alias("revenue"))
    w = Window.partitionBy("country_region").orderBy(F.col("revenue").desc(), F.col("product_name").asc())
    return (
        grouped.withColumn("position", F.row_number().over(w).cast("int"))
        .where(F.col("position") <= k)
        .select("country_region", "position", "product_name", "revenue")
    )


def approx_customers_by_month(wh: Tables, rsd: float = APPROX_RSD) -> DataFrame:
    return (
        wh["fact_sales"]
        .select(*_year_month(), "customer_key")
        .groupBy("year", "month")
        .agg(F.approx_count_distinct("customer_key", rsd).cast("long").alias("customers"))
    )


def approx_active_customers(wh: Tables, months: int = 12, rsd: float = APPROX_RSD) -> DataFrame:
    rows = active_customer_rows(wh, months)
    if rows is None:
        return wh["fact_sales"].sparkSession.createDataFrame([(0,)], "active_customers long")
    return rows.agg(F.approx_count_distinct("customer_key", rsd).cast("long").alias("active_customers"))


def approx_ticket_quantiles(
    wh: Tables, quantiles: tuple[float, ...] = (0.25, 0.5, 0.75, 0.99), accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Quantiles of order totals from a bounded sketch; each value is an actual order total."""
    totals = order_totals(wh)
    est = totals.agg(
        F.percentile_approx("order_total", list(quantiles), accuracy).alias("values"),
        F.count(F.lit(1)).alias("n"),
    )
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return (
        est.where(F.col("n") > 0)
        .select(F.explode(F.arrays_zip(qs.alias("q"), F.col("values").alias("value"))).alias("p"))
        .select(F.col("p.q").alias("q"), F.col("p.value").cast("decimal(38,2)").alias("value"))
    )


def margin_alert(wh: Tables, threshold_pct: int = -30) -> DataFrame:
    """Fact lines whose margin is below ``threshold_pct`` percent of their revenue.

    The test is done on exact decimals (margin * 100 against threshold * total,
    with the inequality flipped for negative totals), so a line at exactly the
    threshold is never flagged by floating-point noise.
    """
    m = F.col("margin_amount") * 100
    t = F.col("total_amount") * threshold_pct
    below = F.when(F.col("total_amount") > 0, m < t).otherwise(m > t)
    return (
        wh["fact_sales"]
        .where((F.col("total_amount") != 0) & below)
        .select(
            "order_line",
            "order_id",
            "total_amount",
            "margin_amount",
            (F.lit(100.0) * F.col("margin_amount").cast("double") / F.col("total_amount").cast("double")).alias(
                "margin_pct"
            ),
        )
    )
