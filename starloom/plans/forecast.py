"""Demand forecast: pieces of each product in the coming months.

Monthly sales of one product are mostly small with a few bulk orders, so the
median month misses by less than the mean.  A product's months are first
divided by the whole company's sales in that month, relative to its trend,
which removes growth and weak months, and the median is then carried on along
the trend.
"""

from __future__ import annotations

import datetime as _dt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import lookup
from starloom.plans.kpis import known_rows

Tables = dict[str, DataFrame]

HISTORY_MONTHS = 24
FORECAST_MONTHS = 6


def trend(totals: dict[int, int], history: int = HISTORY_MONTHS, ahead: int = FORECAST_MONTHS) -> tuple[list[float], list[float]]:
    """Level of each past and each coming month, from the totals by month (-1 is the last one before the start).

    Past levels are the totals themselves; coming ones follow a straight line
    through them, within half and double of the last year's mean.  Months before the
    first sale count for nothing.
    """
    first = min((m for m, total in totals.items() if total > 0), default=0)
    months = np.arange(max(first, -history), 0)
    past = np.array([max(totals.get(int(m), 0), 0) for m in range(-history, 0)], float)
    if len(months) < 2:
        return past.tolist(), [float(past[-1])] * ahead
    slope, level = np.polyfit(months, past[history + months], 1)
    usual = past[-12:][past[-12:] > 0].mean() if (past[-12:] > 0).any() else 0.0
    return past.tolist(), np.clip(level + slope * np.arange(ahead), usual / 2, usual * 2).tolist()


def demand_forecast(wh: Tables, start: _dt.date) -> DataFrame:
    """``forecast`` and ``actual`` pieces per product and month, for six months from ``start`` on.

    Products sold before ``start`` have a row for each month; sales from then on
    change no forecast.
    """
    sold = wh["fact_sales"].select(
        "product_key", "quantity",
        F.expr(f"(date_key div 10000 - {start.year}) * 12 + date_key div 100 % 100 - {start.month}").cast("int").alias("month"),
    )
    monthly = sold.where(F.col("month") < FORECAST_MONTHS).groupBy("product_key", "month").agg(F.sum("quantity").alias("pieces"))
    recent = monthly.where(F.col("month").between(-HISTORY_MONTHS, -1))
    # One row per month.
    totals = {r["month"]: r["pieces"] for r in recent.groupBy("month").agg(F.sum("pieces").alias("pieces")).collect()}
    past, coming = trend(totals)
    share = F.lit(0.0)
    for month, level in zip(range(-HISTORY_MONTHS, 0), past):
        if level > 0:
            share = F.when(F.col("month") == month, F.col("pieces") / F.lit(level)).otherwise(share)
    # Months without sales count as zero: the median over all months since the first one with any.
    counted = max(1, sum(level > 0 for level in past))
    shares = recent.withColumn("share", share).groupBy("product_key").agg(F.sort_array(F.collect_list("share")).alias("shares"))
    filled = F.sort_array(F.concat("shares", F.array_repeat(F.lit(0.0), F.lit(counted) - F.size("shares"))))
    middle = (F.get(filled, F.lit((counted - 1) // 2)) + F.get(filled, F.lit(counted // 2))) / 2
    usual = shares.select(F.col("product_key").alias("__product"), F.greatest(middle, F.lit(0.0)).alias("usual"))
    products = monthly.where("month < 0").select("product_key").distinct().join(usual, F.col("product_key") == F.col("__product"), "left")
    levels = F.array(*[F.struct(F.lit(m).alias("month"), F.lit(level).alias("level")) for m, level in enumerate(coming)])
    rows = products.select("product_key", F.coalesce("usual", F.lit(0.0)).alias("usual"), F.explode(levels).alias("ahead"))
    rows = rows.select("product_key", "ahead.month", (F.col("usual") * F.col("ahead.level")).alias("forecast"))
    both = rows.join(monthly, ["product_key", "month"], "left")
    ids = wh["dim_product"].select(F.col("product_key").alias("__key"), "product_id")
    return lookup(both, ids, "product_key", "__key", dim_rows=known_rows(wh, "dim_product")).select(
        "product_id", F.add_months(F.lit(start), F.col("month")).alias("month"), "forecast",
        F.coalesce("pieces", F.lit(0)).cast("long").alias("actual"),
    )
