"""Updates of a stored sales fact that rewrite only the years they touch.

The fact is stored as one table version per order year.  An update derives all
lines of the orders it concerns anew, from their source lines and current
headers, and puts them in place of the stored ones: lines move between the
fact and its quarantine as their orders come, change or go.  The new versions
of the touched years and of the quarantine appear together in one manifest
append; the files of other years stay as they are.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom import config
from starloom.functions import date_key_year
from starloom.operators.joins import lookup
from starloom.operators.store import TableStore, new_run_id
from starloom.operators.versions import latest_version
from starloom.plans.fact import classify_lines, fact_rows, quarantine_rows
from starloom.plans.schemas import DIMENSION_KEYS, SCHEMAS

Tables = dict[str, DataFrame]
Entry = tuple[str, str, int]

FACT = "fact_sales"
QUARANTINE = "fact_quarantine"
HEADERS = "order_headers"
CALENDAR_YEARS = range(config.CALENDAR_START.year, config.CALENDAR_END.year + 1)

# What a full extract of orders is compared by, in the order in which differences are listed.
COMPARED = ["order_date", "status", "online_order_flag", "customer_id", "sales_person_id", "territory_id"]


def read_fact(store: TableStore, years: list[int] | None = None) -> DataFrame:
    """The stored fact, or only the given order years of it."""
    entries = {int(t.split("/")[1]): e for t, e in store.current_entries().items() if t.startswith(f"{FACT}/")}
    paths = [e["path"] for y, e in sorted(entries.items()) if e["row_count"] and (years is None or y in years)]
    if not paths:
        return store.spark.createDataFrame([], SCHEMAS[FACT])
    return store.spark.read.schema(SCHEMAS[FACT]).parquet(*paths)


def _write_years(store: TableStore, fact: DataFrame, years: list[int], run_id: str) -> list[Entry]:
    """Write a new version of each of the years; a year that has lost all its rows gets an empty one."""
    rows = fact.withColumn("order_year", date_key_year(F.col("date_key")))
    path, _ = store.write(FACT, rows, run_id, partition_by=["order_year"])
    written = store.spark.read.schema("date_key int, order_year int").parquet(path).groupBy("order_year").count()
    counts = {r["order_year"]: r["count"] for r in written.collect()}
    return [(f"{FACT}/{y}", f"{path}/order_year={y}", counts.get(y, 0)) for y in years]


def store_fact(store: TableStore, fact: DataFrame, quarantine: DataFrame, run_date: _dt.date, extra: tuple[Entry, ...] = ()) -> None:
    """Store a whole fact, by year, and its quarantine."""
    run_id = new_run_id()
    entries = _write_years(store, fact.select(*SCHEMAS[FACT].names), list(CALENDAR_YEARS), run_id)
    path, rows = store.write(QUARANTINE, quarantine, run_id)
    store.publish([*entries, (QUARANTINE, path, rows), *extra], run_date, run_id)


def key_set(ids: DataFrame, count: int | None = None) -> DataFrame:
    """Stored ``ids`` to pick rows by: sent to every task when they are few enough, which spares those rows a shuffle."""
    count = ids.count() if count is None else count
    return F.broadcast(ids) if count <= config.BROADCAST_MAX_KEYS else ids


def rebuild_orders(
    store: TableStore, order_ids: DataFrame, order_line: DataFrame, headers: DataFrame, known_dates: DataFrame,
    dims: Tables, run_date: _dt.date, run_id: str, extra: list[Entry], stored: tuple[DataFrame, DataFrame] | None = None,
) -> list[int]:
    """Derive the lines of the orders in ``order_ids`` (column ``order_id``) anew; return the years rewritten.

    ``headers`` holds current headers; an order without one has only rejected
    lines.  ``known_dates`` (column ``order_date``) holds every date these orders
    have had, which tells the years of their stored lines.  ``stored`` gives the stored
    lines and headers that ``order_line`` and ``headers`` are derived from, if they are.
    """
    first, last = CALENDAR_YEARS[0], CALENDAR_YEARS[-1]
    year = F.year("order_date")
    # One row for each calendar year at most.
    years = sorted(r[0] for r in known_dates.where(year.between(first, last)).select(year).distinct().collect())
    ids = order_ids.select(F.col("order_id").alias("__order")).distinct()
    count = ids.count()
    ids = key_set(ids, count)

    def of_these(df: DataFrame, key: str) -> DataFrame:
        return df.join(ids, F.col(key) == F.col("__order"), "left_semi")

    classified = classify_lines(
        of_these(order_line, "sales_order_id"), of_these(headers, "sales_order_id"), dims,
        rows={**getattr(dims, "row_counts", {}), "order_head": count}, stored=stored or (order_line, headers),
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        kept = read_fact(store, years).join(ids, F.col("order_id") == F.col("__order"), "left_anti")
        entries = _write_years(store, kept.unionByName(fact_rows(classified)), years, run_id) if years else []
        rejected = quarantine_rows(classified)
        before = store.read(QUARANTINE)
        if before is not None:
            rejected = before.join(ids, F.col("order_id") == F.col("__order"), "left_anti").unionByName(rejected)
        path, rows = store.write(QUARANTINE, rejected, run_id)
    finally:
        classified.unpersist()
    store.publish([*entries, (QUARANTINE, path, rows), *extra], run_date, run_id)
    return years


def current_headers(order_head: DataFrame, changes: DataFrame) -> DataFrame:
    """Each order's header with the greatest revision, and ``changed``: whether it comes from ``changes``.

    On equal revisions the one in ``order_head`` counts.
    """
    columns = [c for c in changes.columns if c in order_head.columns]
    both = order_head.select(*columns, F.lit(False).alias("changed")).unionByName(changes.select(*columns, F.lit(True).alias("changed")))
    both = both.withColumn("__rank", F.struct("revision_number", ~F.col("changed")))
    return latest_version(both, "sales_order_id", "__rank").drop("__rank")


def apply_header_changes(
    store: TableStore, order_line: DataFrame, order_head: DataFrame, changes: DataFrame, dims: Tables, run_date: _dt.date
) -> list[int]:
    """Bring the stored fact in line with changed order headers; return the years rewritten.

    Changes that are older than an order's known revision are ignored, and so are
    those applied before: the same changes again alter nothing.
    """
    applied = store.read(HEADERS)
    known = order_head if applied is None else order_head.select(*changes.columns).unionByName(applied)
    ids = changes.select("sales_order_id").distinct()
    now = current_headers(known.join(ids, "sales_order_id", "left_semi"), changes).where("changed").drop("changed").checkpoint()
    if now.isEmpty():
        return []
    run_id = new_run_id()
    headers = now.select(*changes.columns)
    if applied is not None:
        headers = headers.unionByName(applied.join(now, "sales_order_id", "left_anti"))
    path, rows = store.write(HEADERS, headers, run_id)
    dates = known.join(now, "sales_order_id", "left_semi").select("order_date").unionByName(now.select("order_date"))
    return rebuild_orders(
        store, now.select(F.col("sales_order_id").alias("order_id")), order_line, now, dates, dims, run_date, run_id, [(HEADERS, path, rows)]
    )


def with_ids(fact: DataFrame, dims: Tables, names: tuple[str, ...]) -> DataFrame:
    """``fact`` with the natural ids behind its keys to the dimensions in ``names``."""
    for name in names:
        key, own = DIMENSION_KEYS[name]
        ids = dims[name].select(F.col(key).alias("__key"), own)
        fact = lookup(fact, ids, key, "__key", dim_rows=getattr(dims, "row_counts", {}).get(name))
    return fact


def changed_orders_report(store: TableStore, dims: Tables) -> DataFrame:
    """The stored fact with the ids behind its keys, and whether an applied change gave the order's header."""
    applied = store.read(HEADERS)
    fact = with_ids(read_fact(store), dims, ("dim_customer", "dim_territory", "dim_sales_person"))
    if applied is None:
        fact = fact.withColumn("changed", F.lit(False))
    else:
        marks = applied.select(F.col("sales_order_id").alias("__order"), F.lit(True).alias("changed"))
        fact = lookup(fact, marks, "order_id", "__order", max_rows=config.BROADCAST_MAX_KEYS, keys_from=read_fact(store))
    return fact.select(
        "order_line", "order_id", "sales_key", "date_key", "customer_id", "territory_id", "sales_person_id", "total_amount",
        "margin_amount", F.coalesce("changed", F.lit(False)).alias("changed"),
    )


# ---- full extracts, which also tell what is gone --------------------------------


def store_extract(store: TableStore, order_head: DataFrame, run_id: str) -> Entry:
    """Keep what later extracts of the orders are compared with; returns its unpublished entry."""
    rows = order_head.select("sales_order_id", *COMPARED).dropDuplicates(["sales_order_id"])
    return (HEADERS, *store.write(HEADERS, rows, run_id))


def sync_full_extract(store: TableStore, order_line: DataFrame, extract: DataFrame, dims: Tables, run_date: _dt.date) -> DataFrame:
    """Bring the stored fact in line with a new full extract of the orders; return what differs.

    One row per order that only one extract holds or whose compared columns differ:
    ``change`` (``added``, ``removed``, ``changed``), ``changed_columns``, and the
    order's revenue in the fact before and after.  The same extract again finds no
    difference and writes nothing.
    """
    run_id = new_run_id()
    today = extract.select("sales_order_id", *COMPARED).dropDuplicates(["sales_order_id"])
    old, new = store.read(HEADERS).alias("old"), today.alias("new")
    differing = F.filter(
        F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in COMPARED]), lambda c: c.isNotNull()
    )
    change = (
        F.when(F.col("old.sales_order_id").isNull(), F.lit("added"))
        .when(F.col("new.sales_order_id").isNull(), F.lit("removed"))
        .when(F.size(differing) > 0, F.lit("changed"))
    )
    found = old.join(new, F.col("old.sales_order_id") == F.col("new.sales_order_id"), "full_outer").select(
        F.coalesce("old.sales_order_id", "new.sales_order_id").cast("long").alias("order_id"), change.alias("change"),
        F.when(change == "changed", differing).alias("changed_columns"), F.col("old.order_date").alias("before"), F.col("new.order_date").alias("after"),
    ).where("change is not null").checkpoint()
    ids = key_set(found.select("order_id"))
    revenue = [read_fact(store)]
    if not found.isEmpty():
        dates = found.select(F.explode(F.array("before", "after")).alias("order_date"))
        kept = store_extract(store, today, run_id)
        headers = store.spark.read.parquet(kept[1])  # the extract may be costly to derive again
        rebuild_orders(store, found.select("order_id"), order_line, headers, dates, dims, run_date, run_id, [kept])
    revenue.append(read_fact(store))
    sums = [
        fact.join(ids, "order_id", "left_semi").groupBy("order_id").agg(F.sum("total_amount").alias(name))
        for fact, name in zip(revenue, ("revenue_before", "revenue_after"))
    ]
    joined = reduce(lambda a, b: a.join(b, "order_id", "left"), sums, found)
    amounts = [F.coalesce(c, F.lit(0)).cast("decimal(38,2)").alias(c) for c in ("revenue_before", "revenue_after")]
    return joined.select("order_id", "change", "changed_columns", *amounts)
