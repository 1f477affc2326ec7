"""Ready-to-run jobs: each takes ``(spark, source_dir)`` and returns a DataFrame.

``source_dir`` holds the eleven source extracts as ``<table>.parquet``.  Jobs
that read the warehouse first make sure a daily load of ``source_dir`` for the
run day is published below the session's shared folder
(``spark.checkpoint.dir``) and reuse it afterwards; scenario jobs (second
loads, restarts, incremental loads) work in a fresh folder of their own.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import config
from starloom.operators.store import TableStore, new_run_id
from starloom.plans import analytics, baskets, cube, customer_as_of, customers, fact_updates, forecast, kpis, quality, reconciliation, scenarios, source_checks
from starloom.plans.schemas import COLUMNS
from starloom.plans.warehouse import (
    LoadInterrupted,
    read_warehouse,
    row_count_frame,
    run_daily_load,
    warehouse_store,
)
from starloom.session import checkpoint_root
from starloom.sources.ranges import stage_in_ranges
from starloom.sources.reader import extracts_version, read_sources
from starloom.sources.staging import empty_like, expire_staged, stage_sources

RUN_DATE = config.DEFAULT_RUN_DATE
# Country codes compared by the region margin ratio job.
RATIO_REGIONS = ("US", "DE")
# First month of the bundled forecast; the months after it can be held against what was sold.
FORECAST_START = _dt.date(2025, 1, 1)


def _source_root(spark: SparkSession, source_dir: str) -> str:
    digest = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/starloom/{digest}"


def _fresh_root(spark: SparkSession, source_dir: str, name: str) -> str:
    return f"{_source_root(spark, source_dir)}/scenarios/{name}-{uuid.uuid4().hex[:10]}"


def warehouse_root(spark: SparkSession, source_dir: str, run_date: _dt.date = RUN_DATE) -> str:
    return f"{_source_root(spark, source_dir)}/daily-{run_date:%Y%m%d}"


def warehouse(spark: SparkSession, source_dir: str, run_date: _dt.date = RUN_DATE) -> dict[str, DataFrame]:
    """The published warehouse of ``source_dir`` for ``run_date``, loading it first if needed.

    It is loaded when there is none yet, and again when the extracts have changed since.
    The fact keeps its ``order_year`` partition column so date filters can prune.
    """
    root = warehouse_root(spark, source_dir, run_date)
    tables = read_warehouse(spark, root, keep_partitions=True)
    if set(config.WAREHOUSE_TABLES) - tables.keys() or not tables.loaded_from(extracts_version(spark, source_dir)):
        run_daily_load(spark, source_dir, root, run_date)
        tables = read_warehouse(spark, root, keep_partitions=True)
    return tables


def _sources(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return read_sources(spark, source_dir)


# ---- loads and scenarios -----------------------------------------------------


def daily_warehouse_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the daily load (idempotent for a run day) and report rows per warehouse table."""
    result = run_daily_load(spark, source_dir, warehouse_root(spark, source_dir), RUN_DATE)
    return row_count_frame(spark, result.row_counts, config.WAREHOUSE_TABLES)


def daily_load_rerun(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load once, stop a second load part-way, restart it, and compare with one clean load."""
    clean_root = _fresh_root(spark, source_dir, "clean")
    rerun_root = _fresh_root(spark, source_dir, "rerun")
    run_daily_load(spark, source_dir, clean_root, RUN_DATE)
    run_daily_load(spark, source_dir, rerun_root, RUN_DATE)
    try:
        run_daily_load(spark, source_dir, rerun_root, RUN_DATE, stop_after="dim_product")
    except LoadInterrupted:
        pass
    restarted = run_daily_load(spark, source_dir, rerun_root, RUN_DATE)
    clean = scenarios.natural_form(read_warehouse(spark, clean_root))
    again = scenarios.natural_form(read_warehouse(spark, rerun_root))
    rows = [
        (t, int(restarted.row_counts[t]), scenarios.same_rows(clean[t], again[t])) for t in config.WAREHOUSE_TABLES
    ]
    return spark.createDataFrame(rows, "table_name string, row_count long, same_as_clean boolean")


def quality_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run a daily load that publishes only when the quality checks pass; report the checks."""
    root = _fresh_root(spark, source_dir, "gated")
    reports: list[DataFrame] = []

    def gate(tables: dict[str, DataFrame]) -> None:
        reports.append(quality.assert_quality(tables))

    try:
        run_daily_load(spark, source_dir, root, RUN_DATE, gate=gate)
    except quality.QualityGateError as failed:
        return failed.report.withColumn("published", F.lit(False))
    return reports[0].withColumn("published", F.lit(True))


def source_type_inference(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage every source table with its voted column types and list the types."""
    store = TableStore(spark, _fresh_root(spark, source_dir, "typed") + "/staging")
    _, types, _ = stage_sources(spark, _sources(spark, source_dir), store, RUN_DATE, new_run_id())
    rows = [(t, c, ty) for t, cols in types.items() for c, ty in cols.items()]
    return spark.createDataFrame(rows, "table_name string, column_name string, inferred_type string")


def stage_empty_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage an empty copy of every source table and report its columns and rows."""
    store = TableStore(spark, _fresh_root(spark, source_dir, "empty") + "/staging")
    empties = {t: empty_like(df) for t, df in _sources(spark, source_dir).items()}
    staged, _, counts = stage_sources(spark, empties, store, RUN_DATE, new_run_id())
    rows = [(t, len(df.columns), int(counts[t])) for t, df in staged.items()]
    return spark.createDataFrame(rows, "table_name string, column_count int, row_count long")


def staging_retention(spark: SparkSession, source_dir: str, keep_days: int = 7) -> DataFrame:
    """Stage the sources for two run days eight days apart and report which copies are kept.

    Staged snapshots older than ``keep_days`` run days are retired from the
    staging manifest (no longer readable through it); the warehouse tables are
    never retired.
    """
    root = _fresh_root(spark, source_dir, "retention")
    store = TableStore(spark, root + "/staging")
    sources = _sources(spark, source_dir)
    older = RUN_DATE - _dt.timedelta(days=keep_days + 1)
    stage_sources(spark, sources, store, older, new_run_id())
    stage_sources(spark, sources, store, RUN_DATE, new_run_id())
    report = expire_staged(store, RUN_DATE, keep_days)
    rows = [(r["table_name"], r["run_date"], r["row_count"], r["status"]) for r in report]
    return spark.createDataFrame(rows, "table_name string, run_date date, row_count long, status string")


def customer_upsert_second_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Second customer load as an upsert: known customers keep keys and creation day."""
    src = _sources(spark, source_dir)
    store = TableStore(spark, _fresh_root(spark, source_dir, "customer-upsert"))
    _, second = scenarios.customer_second_load(
        store, src["customer_account"], src["person"], scenarios.DEFAULT_CUSTOMER_CUTOFF,
        scenarios.DEFAULT_FIRST_DAY, scenarios.DEFAULT_SECOND_DAY,
    )
    return second.select("customer_key", "customer_id", "first_name", "last_name", "full_name", "create_date",
                         "update_date")


def dim_customer_surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer keys after a first and a second load: dense on both, stable across them."""
    src = _sources(spark, source_dir)
    store = TableStore(spark, _fresh_root(spark, source_dir, "customer-keys"))
    first, second = scenarios.customer_second_load(
        store, src["customer_account"], src["person"], scenarios.DEFAULT_CUSTOMER_CUTOFF,
        scenarios.DEFAULT_FIRST_DAY, scenarios.DEFAULT_SECOND_DAY,
    )
    return scenarios.surrogate_key_report(first, second)


def product_upsert_second_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Second product load as an upsert: known products keep keys and start day."""
    src = _sources(spark, source_dir)
    store = TableStore(spark, _fresh_root(spark, source_dir, "product-upsert"))
    product = src["product"]
    scenarios.product_dimension_load(
        store, src, product.where(F.col("modified_at") < F.lit(scenarios.DEFAULT_PRODUCT_CUTOFF)),
        scenarios.DEFAULT_FIRST_DAY,
    )
    second = scenarios.product_dimension_load(store, src, product, scenarios.DEFAULT_SECOND_DAY)
    return second.select("product_key", "product_id", "product_name", "category", "subcategory", "standard_cost",
                         "list_price", "start_date", "end_date")


def dim_customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dated customer history: a first load before a cutoff, then a reload appending new versions."""
    src = _sources(spark, source_dir)
    store = TableStore(spark, _fresh_root(spark, source_dir, "customer-history"))
    acc = src["customer_account"]
    scenarios.customer_history_load(
        store, acc.where(F.col("modified_at") < F.lit(scenarios.DEFAULT_CUSTOMER_CUTOFF)), src["person"],
        scenarios.DEFAULT_FIRST_DAY,
    )
    return scenarios.customer_history_load(store, acc, src["person"], scenarios.DEFAULT_SECOND_DAY)


def dim_product_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dated list-price and cost history of products over two loads."""
    src = _sources(spark, source_dir)
    store = TableStore(spark, _fresh_root(spark, source_dir, "price-history"))
    product = src["product"]
    scenarios.product_price_history_load(
        store, product.where(F.col("modified_at") < F.lit(scenarios.DEFAULT_PRODUCT_CUTOFF)),
        scenarios.DEFAULT_FIRST_DAY,
    )
    return scenarios.product_price_history_load(store, product, scenarios.DEFAULT_SECOND_DAY)


def fact_incremental_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact loaded in two incremental runs around a cutoff; ends equal to a full load."""
    src = _sources(spark, source_dir)
    dims = warehouse(spark, source_dir)
    store = TableStore(spark, _fresh_root(spark, source_dir, "incremental"))
    scenarios.incremental_fact_load(
        spark, store, src["order_line"], src["order_head"], dims, scenarios.DEFAULT_FIRST_DAY,
        upto=scenarios.DEFAULT_FACT_CUTOFF,
    )
    fact = scenarios.incremental_fact_load(
        spark, store, src["order_line"], src["order_head"], dims, scenarios.DEFAULT_SECOND_DAY
    )
    return fact.select("order_line", "order_id", "date_key", "quantity", "total_amount", "margin_amount", "sales_key")


def fact_rebuild_changed_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact after order headers have changed, with the orders whose header comes from a change."""
    src = _sources(spark, source_dir)
    dims = warehouse(spark, source_dir)
    store = TableStore(spark, _fresh_root(spark, source_dir, "changed-orders"))
    fact_updates.store_fact(store, dims["fact_sales"], dims["fact_quarantine"], RUN_DATE)
    changes = read_sources(spark, source_dir, tables=["order_head_change"])["order_head_change"]
    fact_updates.apply_header_changes(store, src["order_line"], src["order_head"], changes, dims, RUN_DATE)
    return fact_updates.changed_orders_report(store, dims)


def fact_partition_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per order-year partition of the written fact."""
    fact = warehouse(spark, source_dir)["fact_sales"]
    return fact.groupBy(F.col("order_year").cast("int").alias("order_year")).agg(
        F.count(F.lit(1)).cast("long").alias("row_count")
    )


def dim_sales_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the sales channel dimension and assign each order to a channel (see :mod:`starloom.plans.channels`)."""
    from starloom.plans.channels import assign_channels, channel_dimension

    _publish(spark, source_dir, "dim_sales_channel", channel_dimension(spark))
    return assign_channels(_sources(spark, source_dir)["order_head"])


# ---- warehouse tables ----------------------------------------------------------


def _published(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return warehouse(spark, source_dir)[name].select(*COLUMNS[name])


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer dimension of the daily load."""
    return _published(spark, source_dir, "dim_customer")


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product dimension of the daily load."""
    return _published(spark, source_dir, "dim_product")


def dim_territory(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales territory dimension of the daily load."""
    return _published(spark, source_dir, "dim_territory")


def dim_sales_person(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales person dimension of the daily load."""
    return _published(spark, source_dir, "dim_sales_person")


def dim_promotion(spark: SparkSession, source_dir: str) -> DataFrame:
    """The promotion dimension of the daily load."""
    return _published(spark, source_dir, "dim_promotion")


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """The calendar dimension of the daily load."""
    return _published(spark, source_dir, "dim_date")


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order-line sales fact of the daily load."""
    return _published(spark, source_dir, "fact_sales")


def fact_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines the sales fact rejects, with the reason."""
    return _published(spark, source_dir, "fact_quarantine")


def customer_latest_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest version of each customer account with its number of versions."""
    from starloom.plans.dimensions import latest_accounts

    return latest_accounts(_sources(spark, source_dir)["customer_account"], count_versions="versions")


def _publish(spark: SparkSession, source_dir: str, name: str, df: DataFrame) -> DataFrame:
    """Write ``df`` as a table beside the warehouse, for readers outside of Spark, and return it."""
    store = TableStore(spark, warehouse_root(spark, source_dir) + "/published")
    run_id = new_run_id()
    path, rows = store.write(name, df, run_id)
    store.publish([(name, path, rows)], RUN_DATE, run_id)
    return spark.read.schema(df.schema).parquet(path)


# ---- KPIs and reports -----------------------------------------------------------


def kpi_total_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.total_revenue(warehouse(spark, source_dir))


def kpi_total_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.total_margin(warehouse(spark, source_dir))


def kpi_avg_ticket(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.avg_ticket(warehouse(spark, source_dir))


def kpi_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.active_customers(warehouse(spark, source_dir))


def kpi_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.top_products(warehouse(spark, source_dir), 10)


def kpi_promo_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.promo_share(warehouse(spark, source_dir))


def kpi_margin_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.margin_by_category(warehouse(spark, source_dir))


def kpi_salesperson_quota(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.salesperson_quota(warehouse(spark, source_dir))


def kpi_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.monthly_revenue(warehouse(spark, source_dir), RUN_DATE)


def kpi_monthly_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.monthly_growth(warehouse(spark, source_dir))


def kpi_margin_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.margin_by_region(warehouse(spark, source_dir))


def kpi_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline KPIs as one labelled table, written to the warehouse for consumers."""
    return _publish(spark, source_dir, "kpi_snapshot", kpis.kpi_snapshot(warehouse(spark, source_dir)))


def rep_gross_margin_pct(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.gross_margin_pct(warehouse(spark, source_dir))


def rep_no_salesperson_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.no_salesperson_share(warehouse(spark, source_dir))


def rep_negative_margin_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.negative_margin_share(warehouse(spark, source_dir))


def rep_best_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.best_product(warehouse(spark, source_dir))


def rep_best_salesperson(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.best_salesperson(warehouse(spark, source_dir))


def rep_best_region(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.best_region(warehouse(spark, source_dir))


def rep_sale_date_range(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.sale_date_range(warehouse(spark, source_dir))


def rep_top10_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.top10_by_category(warehouse(spark, source_dir))


def rep_region_margin_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.region_margin_ratio(warehouse(spark, source_dir), *RATIO_REGIONS)


# ---- breakdowns and estimates ------------------------------------------------------


def top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.top_customers(warehouse(spark, source_dir), 20)


def customer_sales_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.customer_sales_summary(warehouse(spark, source_dir))


def promotion_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.promotion_summary(warehouse(spark, source_dir))


def revenue_by_territory(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.revenue_by_territory(warehouse(spark, source_dir))


def revenue_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.revenue_by_weekday(warehouse(spark, source_dir))


def revenue_by_category_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.revenue_by_category_month(warehouse(spark, source_dir))


def top_products_by_territory(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.top_products_by_territory(warehouse(spark, source_dir), 5)


def approx_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_customers_by_month(warehouse(spark, source_dir))


def approx_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_active_customers(warehouse(spark, source_dir))


def approx_ticket_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_ticket_quantiles(warehouse(spark, source_dir))


def customer_channel_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per sales channel and customer type (store or person)."""
    src = _sources(spark, source_dir)
    return customers.channel_mix(warehouse(spark, source_dir), src["order_head"], src["customer_account"])


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many customers of each first-purchase month buy again in later months."""
    return customers.cohort_retention(warehouse(spark, source_dir))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each product, the five others most often bought in the same orders."""
    return baskets.bought_together(warehouse(spark, source_dir), 5)


def dashboard_sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales totals at every time, product and region level, written as a table for dashboards."""
    wh = warehouse(spark, source_dir)
    return _publish(spark, source_dir, "dashboard_sales_cube", cube.sales_cube(wh))


def fact_customer_as_of_sale(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each sale with the customer version in force when it was ordered."""
    src = _sources(spark, source_dir)
    store = TableStore(spark, _fresh_root(spark, source_dir, "as-of"))
    history = scenarios.customer_history_load(store, src["customer_account"], src["person"], RUN_DATE)
    return customer_as_of.sales_as_of(warehouse(spark, source_dir), src["order_head"], history)


def demand_forecast(spark: SparkSession, source_dir: str, start: _dt.date = FORECAST_START) -> DataFrame:
    """Pieces of each product expected in the six months from ``start`` on, and those sold."""
    return forecast.demand_forecast(warehouse(spark, source_dir), start)


def margin_alert(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.margin_alert(warehouse(spark, source_dir))


# ---- quality ------------------------------------------------------------------------


def dq_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.row_counts(warehouse(spark, source_dir))


def dq_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.orphans(warehouse(spark, source_dir))


def dq_null_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.null_keys(warehouse(spark, source_dir))


def dq_negative_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.negative_margin(warehouse(spark, source_dir))


def dq_discount_buckets(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.discount_buckets(warehouse(spark, source_dir))


def load_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source lines against loaded and rejected lines and their amounts, per order month."""
    src = _sources(spark, source_dir)
    return reconciliation.reconcile(warehouse(spark, source_dir), src["order_line"], src["order_head"])


def check_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_unique_keys(warehouse(spark, source_dir))


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_not_null(warehouse(spark, source_dir))


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_foreign_keys(warehouse(spark, source_dir))


def check_type_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_type_bounds(warehouse(spark, source_dir))


# ---- source profiles -----------------------------------------------------------------


def src_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return source_checks.source_row_counts(_sources(spark, source_dir))


def src_repeated_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return source_checks.repeated_rows(_sources(spark, source_dir))


def src_orphan_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return source_checks.orphan_references(_sources(spark, source_dir))


def source_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gaps, distinct values, range and text length of every source column."""
    return source_checks.column_profile(_sources(spark, source_dir))


def source_extract_by_range(spark: SparkSession, source_dir: str, rows_per_range: int = 50_000) -> DataFrame:
    """Stage every source table from key ranges read side by side and list the ranges."""
    store = TableStore(spark, _fresh_root(spark, source_dir, "ranges") + "/staging")
    staged = stage_in_ranges(spark, _sources(spark, source_dir), store, RUN_DATE, new_run_id(), rows_per_range)
    rows = [(t, n, r.first, r.last, r.rows) for t, ranges in staged.items() for n, r in enumerate(ranges, 1)]
    return spark.createDataFrame(rows, "table_name string, range_no int, first_key long, last_key long, row_count long")


def src_late_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _sources(spark, source_dir)
    return source_checks.late_lines(src["order_line"], src["order_head"], 14)
