"""Jobs whose result is an estimate or a process, checked against brute force."""

import math

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starloom import config, jobs
from starloom.plans import kpis


@pytest.fixture(scope="module")
def src(data_dir):
    return f"{data_dir}/sf0.001"


def test_approx_counts_within_five_percent(spark, src):
    exact = kpis.active_customers(jobs.warehouse(spark, src)).first()[0]
    approx = jobs.approx_active_customers(spark, src).first()[0]
    assert abs(approx - exact) <= 0.05 * exact
    fact = jobs.warehouse(spark, src)["fact_sales"]
    exact_month = {
        (r["y"], r["m"]): r["n"]
        for r in fact.groupBy((F.col("date_key") / 10000).cast("int").alias("y"),
                              ((F.col("date_key") / 100).cast("int") % 100).alias("m"))
        .agg(F.count_distinct("customer_key").alias("n")).collect()
    }
    got = {(r["year"], r["month"]): r["customers"] for r in jobs.approx_customers_by_month(spark, src).collect()}
    assert got.keys() == exact_month.keys()
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in exact_month.items())


def test_ticket_quantiles_are_order_totals_near_their_rank(spark, src):
    totals = sorted(r["order_total"] for r in kpis.order_totals(jobs.warehouse(spark, src)).collect())
    n = len(totals)
    for r in jobs.approx_ticket_quantiles(spark, src).collect():
        target = math.ceil(r["q"] * n)
        positions = [i + 1 for i, v in enumerate(totals) if v == r["value"]]
        assert positions, r
        assert min(abs(p - target) for p in positions) <= 0.01 * n


def test_type_vote_matches_a_pandas_recount(spark, src):
    got = {(r["table_name"], r["column_name"]): r["inferred_type"]
           for r in jobs.source_type_inference(spark, src).collect()}
    for table in config.SOURCE_TABLES:
        arrow = pq.read_table(f"{src}/{table}.parquet")
        pdf = arrow.to_pandas(types_mapper=pd.ArrowDtype)
        first = pdf.sort_values(list(pdf.columns), na_position="first", kind="stable").head(500)
        for field in arrow.schema:
            t = field.type
            if first[field.name].isna().all():
                want = "TEXT"
            elif pa.types.is_boolean(t):
                want = "BOOLEAN"
            elif pa.types.is_integer(t):
                want = "INT"
            elif pa.types.is_floating(t):
                want = "DOUBLE"
            elif pa.types.is_decimal(t):
                want = "NUMERIC(18,4)"
            elif pa.types.is_timestamp(t) or pa.types.is_date(t):
                want = "TIMESTAMP"
            else:
                want = "TEXT"
            assert got[(table, field.name)] == want, (table, field.name)


def test_empty_sources_keep_their_columns(spark, src):
    rows = {r["table_name"]: r for r in jobs.stage_empty_source(spark, src).collect()}
    for table in config.SOURCE_TABLES:
        assert rows[table]["row_count"] == 0
        assert rows[table]["column_count"] == len(spark.read.parquet(f"{src}/{table}.parquet").columns)


def test_retention_keeps_recent_staging_only(spark, src):
    rows = jobs.staging_retention(spark, src).collect()
    status = {(r["table_name"], r["run_date"]): r["status"] for r in rows}
    assert len(rows) == 2 * len(config.SOURCE_TABLES)
    assert {s for (t, d), s in status.items() if d == jobs.RUN_DATE} == {"keep"}
    assert {s for (t, d), s in status.items() if d != jobs.RUN_DATE} == {"expired"}


def test_price_history_has_one_open_row_per_product(spark, src):
    hist = jobs.dim_product_price_history(spark, src)
    per = hist.groupBy("product_id").agg(F.count_if("is_current").alias("open"), F.count(F.lit(1)).alias("n"))
    assert per.where("open != 1").count() == 0
    assert hist.select("product_id").distinct().count() == spark.read.parquet(f"{src}/product.parquet").count()
    assert hist.where("is_current and valid_to is not null").count() == 0


def test_quality_gate_publishes_a_clean_load(spark, src):
    rows = jobs.quality_gate(spark, src).collect()
    assert rows and all(r["passed"] for r in rows) and all(r["published"] for r in rows)


def test_sales_channels_cover_every_order_once(spark, src):
    ch = jobs.dim_sales_channel(spark, src)
    orders = spark.read.parquet(f"{src}/order_head.parquet").select("sales_order_id").distinct().count()
    assert ch.count() == orders == ch.select("order_id").distinct().count()
    assert {r[0] for r in ch.select("channel_name").distinct().collect()} <= {"Online", "Retail", "Direct"}
