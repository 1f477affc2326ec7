"""The demand forecast: its law, odd products, and its accuracy on the bundled sales."""

import datetime as dt

from pyspark.sql import functions as F

from starloom import jobs
from starloom.plans.forecast import demand_forecast

START = dt.date(2025, 1, 1)
FACT = "product_key long, date_key int, quantity int"


def test_odd_products(spark):
    months = [202400 + m for m in range(1, 13)]
    rows = [(1, m * 100 + 3, 10) for m in months] + [(1, 20240601, 500)]  # steady, but for one bulk order
    rows += [(2, 20250215, 9), (3, 20100101, 5), (4, 20241201, 0), (1, 20250105, 3), (1, 20250131, 4), (1, 20250701, 99)]
    products = spark.createDataFrame([(k, k * 10) for k in range(1, 6)], "product_key long, product_id long")
    found = {(r.product_id, r.month): (r.forecast, r.actual) for r in demand_forecast({"fact_sales": spark.createDataFrame(rows, FACT), "dim_product": products}, START).collect()}
    assert found.keys() == {(p, dt.date(2025, m, 1)) for p in (10, 30, 40) for m in range(1, 7)}
    assert [found[10, dt.date(2025, m, 1)][1] for m in range(1, 7)] == [7, 0, 0, 0, 0, 0]
    assert all(v >= 0 for v, _ in found.values()) and found[30, START] == (0.0, 0)
    empty = spark.createDataFrame([], FACT)
    assert demand_forecast({"fact_sales": empty, "dim_product": products}, START).count() == 0


def test_forecast_beats_the_last_year_and_knows_no_future(spark, data_dir):
    wh = jobs.warehouse(spark, f"{data_dir}/sf0.01")
    found = jobs.demand_forecast(spark, f"{data_dir}/sf0.01")
    past = {**wh, "fact_sales": wh["fact_sales"].where("date_key < 20250101")}
    blind = demand_forecast(past, START).drop("actual")
    assert blind.exceptAll(found.drop("actual")).isEmpty() and found.count() == blind.count()
    year = past["fact_sales"].where("date_key >= 20240101").groupBy("product_key").agg((F.sum("quantity") / 12).alias("mean"))
    usual = year.join(wh["dim_product"], "product_key").select("product_id", "mean")
    off = found.join(usual, "product_id", "left").agg(
        F.sum(F.abs(F.col("forecast") - F.col("actual"))), F.sum(F.abs(F.coalesce("mean", F.lit(0)) - F.col("actual"))), F.sum("actual")
    ).first()
    assert off[2] > 10_000 and off[0] <= 0.92 * off[1]
