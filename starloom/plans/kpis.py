"""Business KPIs and headline reports over the star tables.

Every function takes the warehouse tables (``wh``: name -> DataFrame) and
returns a DataFrame.  Money sums are exact decimal(38,2); averages and
percentages are doubles computed from exact sums.  KPIs per dimension
attribute sum the fact per dimension key first and look the attributes up on
those per-key rows (a broadcast when the row-count check in
:func:`starloom.operators.joins.lookup` proves the dimension small, a shuffle
of one row per key otherwise); aggregations are partial + final hash
aggregates, so a hot product or customer is combined map-side before the
shuffle.  Date-bounded KPIs first find the bound, then
filter the fact on ``date_key`` and on the ``order_year`` partition column, so
the filter reaches the parquet scan and whole years are skipped.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions import date_key_to_date, money_sum, safe_pct
from starloom.operators.joins import lookup

Tables = dict[str, DataFrame]


def known_rows(wh: Tables, name: str) -> int | None:
    """Row count of a warehouse table when its write recorded one."""
    return getattr(wh, "row_counts", {}).get(name)


def _avg(col: str) -> F.Column:
    """Mean of a decimal column as a double, from its exact sum."""
    return F.sum(col).cast("double") / F.count(col)


def _fact_by_day(wh: Tables, first_day: _dt.date | None) -> DataFrame:
    fact = wh["fact_sales"]
    if first_day is None:
        return fact
    bound = first_day.year * 10000 + first_day.month * 100 + first_day.day
    out = fact.where(F.col("date_key") >= bound)
    if "order_year" in fact.columns:
        out = out.where(F.col("order_year") >= first_day.year)
    return out


def _sums_by_dim(fact: DataFrame, wh: Tables, dim: str, key: str, cols: list[str], measure: str) -> DataFrame:
    """Per-key sum (``__sum``) and count (``__n``) of ``measure`` with the dimension's ``cols`` attached.

    The fact is aggregated on the dimension key first (partial + final hash
    aggregate), so the lookup sees one row per key instead of one per fact row:
    the join stays small even for a dimension too large to broadcast, and the
    keys are unique, so no skew handling is needed.  A NULL or unmatched key
    keeps its own row with NULL attributes.  Callers re-aggregate on ``cols``.
    """
    per_key = fact.groupBy(key).agg(F.sum(measure).alias("__sum"), F.count(measure).alias("__n"))
    d = wh[dim].select(F.col(key).alias(f"__{key}"), *cols)
    return lookup(per_key, d, key, f"__{key}", dim_rows=known_rows(wh, dim), skew_split=False)


def _avg_of_sums() -> F.Column:
    """Mean of the measure behind :func:`_sums_by_dim` rows, as a double from the exact total."""
    return F.sum("__sum").cast("double") / F.sum("__n")


def total_revenue(wh: Tables) -> DataFrame:
    return wh["fact_sales"].agg(money_sum("total_amount").alias("revenue"))


def total_margin(wh: Tables) -> DataFrame:
    return wh["fact_sales"].agg(money_sum("margin_amount").alias("margin"))


def order_totals(wh: Tables) -> DataFrame:
    """One row per order among fact rows with the sum of its lines' total_amount."""
    return wh["fact_sales"].groupBy("order_id").agg(F.sum("total_amount").cast("decimal(38,2)").alias("order_total"))


def avg_ticket(wh: Tables) -> DataFrame:
    return order_totals(wh).agg(_avg("order_total").alias("avg_ticket"))


def latest_sale_day(wh: Tables) -> _dt.date | None:
    """The latest order day among fact rows (one aggregate; ``None`` for an empty fact)."""
    key = wh["fact_sales"].agg(F.max("date_key")).first()[0]
    if key is None:
        return None
    return _dt.date(key // 10000, key // 100 % 100, key % 100)


def months_before(day: _dt.date, months: int) -> _dt.date:
    """The same day ``months`` calendar months earlier, clamped to the month's last day."""
    y, m = divmod(day.year * 12 + day.month - 1 - months, 12)
    m += 1
    last = (_dt.date(y + (m == 12), m % 12 + 1, 1) - _dt.timedelta(days=1)).day
    return _dt.date(y, m, min(day.day, last))


def active_customer_rows(wh: Tables, months: int = 12) -> DataFrame | None:
    """Fact rows of the last ``months`` months of data (bound inclusive); None when no fact rows."""
    last = latest_sale_day(wh)
    if last is None:
        return None
    return _fact_by_day(wh, months_before(last, months))


def active_customers(wh: Tables, months: int = 12) -> DataFrame:
    rows = active_customer_rows(wh, months)
    if rows is None:
        return wh["fact_sales"].sparkSession.createDataFrame([(0,)], "active_customers long")
    return rows.agg(F.count_distinct("customer_key").cast("long").alias("active_customers"))


def revenue_by_product_name(wh: Tables) -> DataFrame:
    """Revenue per exact product name (products sharing a name merge)."""
    sums = _sums_by_dim(wh["fact_sales"], wh, "dim_product", "product_key", ["product_name"], "total_amount")
    return sums.groupBy("product_name").agg(money_sum("__sum").alias("revenue"))


def top_products(wh: Tables, k: int = 10) -> DataFrame:
    """The ``k`` names with the largest revenue; ties by name ascending (binary order)."""
    return revenue_by_product_name(wh).orderBy(F.col("revenue").desc(), F.col("product_name").asc()).limit(k)


def promo_share(wh: Tables) -> DataFrame:
    fact = wh["fact_sales"]
    promo = F.sum(F.when(F.col("promotion_key").isNotNull(), F.col("total_amount")).otherwise(F.lit(0)))
    total = F.sum("total_amount")
    return fact.agg(safe_pct(promo, total).alias("promo_pct"))


def margin_by_category(wh: Tables) -> DataFrame:
    sums = _sums_by_dim(wh["fact_sales"], wh, "dim_product", "product_key", ["category"], "margin_amount")
    return sums.groupBy("category").agg(_avg_of_sums().alias("avg_margin"))


def salesperson_quota(wh: Tables) -> DataFrame:
    fact = wh["fact_sales"].where(F.col("sales_person_key").isNotNull())
    sums = _sums_by_dim(fact, wh, "dim_sales_person", "sales_person_key", ["full_name", "quota"], "total_amount")
    grouped = sums.groupBy("full_name", "quota").agg(F.sum("__sum").alias("revenue"))
    return grouped.select(
        "full_name",
        "quota",
        F.col("revenue").cast("decimal(38,2)").alias("revenue"),
        safe_pct(F.col("revenue"), F.col("quota")).alias("pct_quota"),
    )


def month_start_minus(day: _dt.date, months: int) -> _dt.date:
    y, m = divmod(day.year * 12 + day.month - 1 - months, 12)
    return _dt.date(y, m + 1, 1)


def monthly_revenue(wh: Tables, as_of: _dt.date, months_back: int = 6) -> DataFrame:
    """Revenue per (year, month) from the first day of ``as_of``'s month minus ``months_back`` months."""
    fact = _fact_by_day(wh, month_start_minus(as_of, months_back))
    return (
        fact.select(
            (F.col("date_key") / 10000).cast("int").alias("year"),
            ((F.col("date_key") / 100).cast("int") % 100).alias("month"),
            "total_amount",
        )
        .groupBy("year", "month")
        .agg(money_sum("total_amount").alias("revenue"))
    )


def monthly_growth(wh: Tables) -> DataFrame:
    """Revenue per month and its percent change against the calendar month before.

    The monthly table holds one row per month (a few hundred at most), so the
    prior month is found by a join of that small table with itself.
    """
    cur = _monthly_all(wh).withColumn("idx", F.col("year") * 12 + F.col("month"))
    prev = cur.select((F.col("idx") + 1).alias("idx"), F.col("revenue").alias("prior"))
    return cur.join(prev, "idx", "left").select(
        "year",
        "month",
        "revenue",
        safe_pct(F.col("revenue") - F.col("prior"), F.col("prior")).alias("growth_pct"),
    )


def _monthly_all(wh: Tables) -> DataFrame:
    return (
        wh["fact_sales"]
        .select(
            (F.col("date_key") / 10000).cast("int").alias("year"),
            ((F.col("date_key") / 100).cast("int") % 100).alias("month"),
            "total_amount",
        )
        .groupBy("year", "month")
        .agg(money_sum("total_amount").alias("revenue"))
    )


def margin_by_region(wh: Tables) -> DataFrame:
    fact = wh["fact_sales"].where(F.col("territory_key").isNotNull())
    sums = _sums_by_dim(fact, wh, "dim_territory", "territory_key", ["country_region"], "margin_amount")
    return sums.groupBy("country_region").agg(_avg_of_sums().alias("avg_margin"))


# ---- headline reports -------------------------------------------------------


def gross_margin_pct(wh: Tables) -> DataFrame:
    return wh["fact_sales"].agg(safe_pct(F.sum("margin_amount"), F.sum("total_amount")).alias("margin_pct"))


def _share(wh: Tables, condition: F.Column) -> DataFrame:
    agg = wh["fact_sales"].agg(
        F.count_if(condition).cast("long").alias("lines"), F.count(F.lit(1)).cast("long").alias("total_lines")
    )
    return agg.select("lines", "total_lines", safe_pct(F.col("lines"), F.col("total_lines")).alias("share_pct"))


def no_salesperson_share(wh: Tables) -> DataFrame:
    return _share(wh, F.col("sales_person_key").isNull())


def negative_margin_share(wh: Tables) -> DataFrame:
    return _share(wh, F.col("margin_amount") < 0)


def best_product(wh: Tables) -> DataFrame:
    return top_products(wh, 1)


def best_salesperson(wh: Tables) -> DataFrame:
    return salesperson_quota(wh).orderBy(
        F.col("revenue").desc(), F.col("full_name").asc_nulls_last(), F.col("quota").asc()
    ).limit(1)


def best_region(wh: Tables) -> DataFrame:
    return margin_by_region(wh).orderBy(F.col("avg_margin").desc(), F.col("country_region").asc()).limit(1)


def sale_date_range(wh: Tables) -> DataFrame:
    agg = wh["fact_sales"].agg(F.min("date_key").alias("lo"), F.max("date_key").alias("hi"))
    return agg.select(date_key_to_date(F.col("lo")).alias("first_day"), date_key_to_date(F.col("hi")).alias("last_day"))


def top10_by_category(wh: Tables, k: int = 10) -> DataFrame:
    """Per category, how many of the top-``k`` product names have a product in it."""
    names = top_products(wh, k).select("product_name")
    products = wh["dim_product"].select("product_name", "category")
    hits = products.join(F.broadcast(names), "product_name", "left_semi").select("product_name", "category").distinct()
    return hits.groupBy("category").agg(F.count(F.lit(1)).cast("long").alias("names"))


def region_margin_ratio(wh: Tables, region_a: str, region_b: str) -> DataFrame:
    def pick(code: str) -> F.Column:
        return F.max(F.when(F.col("country_region") == F.lit(code), F.col("avg_margin")))

    agg = margin_by_region(wh).agg(pick(region_a).alias("a"), pick(region_b).alias("b"))
    return agg.select(
        F.lit(region_a).alias("region_a"),
        F.lit(region_b).alias("region_b"),
        F.when(F.col("b") == 0, F.lit(None).cast("double")).otherwise(F.col("a") / F.col("b")).alias("ratio"),
    )


def kpi_snapshot(wh: Tables) -> DataFrame:
    """The headline KPIs as (kpi_name, value) rows.

    One fact aggregate gives revenue, margin, order count and promoted revenue
    (a single result row); the active-customer count is a second, date-pruned
    aggregate.  The six values are then laid out as rows.
    """
    fact = wh["fact_sales"]
    spark = fact.sparkSession
    row = fact.agg(
        F.sum("total_amount").alias("revenue"),
        F.sum("margin_amount").alias("margin"),
        F.count_distinct("order_id").alias("orders"),
        F.sum(F.when(F.col("promotion_key").isNotNull(), F.col("total_amount")).otherwise(F.lit(0))).alias("promo"),
    )
    r = row.first()
    a = active_customers(wh).first()[0]
    revenue = r["revenue"]
    rows = [
        ("total_revenue", float(revenue) if revenue is not None else None),
        ("total_margin", float(r["margin"]) if r["margin"] is not None else None),
        ("avg_ticket", float(revenue) / r["orders"] if r["orders"] else None),
        ("active_customers", float(a)),
        ("promo_pct", 100.0 * float(r["promo"]) / float(revenue) if revenue else None),
        ("margin_pct", 100.0 * float(r["margin"]) / float(revenue) if revenue else None),
    ]
    return spark.createDataFrame(rows, "kpi_name string, value double")
