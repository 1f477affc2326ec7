"""The daily warehouse load.

``run_daily_load`` reads the eleven source tables whole, stages typed copies,
upserts the six dimensions (keys of known natural keys never change), rebuilds
the sales fact and its quarantine from the staged lines, and publishes all
eight tables in one manifest append.  Until the publish nothing of the run is
visible, so a load stopped part-way leaves the previous warehouse intact and a
rerun (same input, same run day) produces the same tables as one clean run.

The fact is rebuilt whole because the load reads its sources whole; its
``sales_key`` is the source line id, so a line keeps its key across loads.
The fact is written partitioned by order year for partition pruning.
"""

from __future__ import annotations

import datetime as _dt
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom import config
from starloom.functions import date_key_year
from starloom.operators.store import TableStore, new_run_id
from starloom.operators.upsert import insert_missing, upsert
from starloom.plans import dimensions as D
from starloom.plans.fact import classify_lines, fact_rows, quarantine_rows
from starloom.plans.schemas import COLUMNS, SCHEMAS
from starloom.sources.reader import Reader, extracts_version, read_sources
from starloom.sources.staging import expire_staged, stage_sources, staging_store


class LoadInterrupted(RuntimeError):
    """Raised by a load asked to stop after a given step (used to exercise restarts)."""


@dataclass
class LoadResult:
    run_id: str
    run_date: _dt.date
    row_counts: dict[str, int]
    source_counts: dict[str, int]
    inferred_types: dict[str, dict[str, str]]
    tables: dict[str, DataFrame] = field(default_factory=dict)
    seconds: dict[str, float] = field(default_factory=dict)


def warehouse_store(spark: SparkSession, root: str) -> TableStore:
    return TableStore(spark, root.rstrip("/") + "/warehouse")


class WarehouseTables(dict):
    """Warehouse tables by name, with the row counts their writes recorded and the load of the fact."""

    def __init__(self, tables: dict[str, DataFrame], row_counts: dict[str, int], run_id: str = ""):
        super().__init__(tables)
        self.row_counts = dict(row_counts)
        self.run_id = run_id

    def loaded_from(self, version: str) -> bool:
        """Whether the fact comes from extracts of this version (see ``extracts_version``)."""
        return self.run_id.endswith(f"-{version}")


def read_warehouse(spark: SparkSession, root: str, *, keep_partitions: bool = False) -> WarehouseTables:
    """The published warehouse tables below ``root``.

    Only the declared columns are kept, unless ``keep_partitions`` also keeps the
    fact's ``order_year`` partition column for partition pruning.
    """
    entries = warehouse_store(spark, root).current_entries()
    tables = {}
    for name, e in entries.items():
        if name in SCHEMAS:
            # The declared layout spares the footer reads of schema inference.
            schema = SCHEMAS[name]
            if name == "fact_sales":
                schema = T.StructType(schema.fields + [T.StructField("order_year", T.IntegerType())])
            df = spark.read.schema(schema).parquet(e["path"])
        else:
            df = spark.read.parquet(e["path"])
        if name in COLUMNS:
            extra = ["order_year"] if keep_partitions and "order_year" in df.columns else []
            df = df.select(*COLUMNS[name], *extra)
        tables[name] = df
    return WarehouseTables(
        tables, {name: e["row_count"] for name, e in entries.items()}, entries.get("fact_sales", {}).get("run_id", "")
    )


def dimension_snapshots(
    spark: SparkSession,
    staged: dict[str, DataFrame],
    current: dict[str, DataFrame],
    run_date: _dt.date,
    write: Callable[[str, DataFrame], tuple[DataFrame, int]],
    calendar: tuple[_dt.date, _dt.date] = (config.CALENDAR_START, config.CALENDAR_END),
    rows: dict[str, int] | None = None,
    parallelism: int = 6,
) -> tuple[dict[str, DataFrame], dict[str, int]]:
    """Upsert every dimension and hand each new snapshot to ``write``.

    ``write`` returns the written table and its row count.  The dimensions are
    independent except that sales persons point at territory keys, so they are
    built as concurrent Spark jobs from a small driver thread pool.
    """
    rows = dict(rows or {})

    def build_date():
        return insert_missing(current.get("dim_date"), D.build_dim_date(spark, *calendar), "date_key")

    def build_territory():
        return upsert(
            current.get("dim_territory"),
            D.dim_territory_source(staged["sales_territory"]),
            natural_key="territory_id",
            surrogate_key="territory_key",
            columns=COLUMNS["dim_territory"],
            update_cols=["territory_name", "country_region", "group_name"],
            run_date=run_date,
        )

    def build_customer():
        return upsert(
            current.get("dim_customer"),
            D.dim_customer_source(staged["customer_account"], staged["person"], rows),
            natural_key="customer_id",
            surrogate_key="customer_key",
            columns=COLUMNS["dim_customer"],
            update_cols=["first_name", "last_name", "full_name"],
            insert_day_cols=("create_date",),
            touch_col="update_date",
            run_date=run_date,
        )

    def build_product():
        return upsert(
            current.get("dim_product"),
            D.dim_product_source(
                staged["product"], staged["product_subcategory"], staged["product_category"], rows
            ),
            natural_key="product_id",
            surrogate_key="product_key",
            columns=COLUMNS["dim_product"],
            update_cols=[
                "product_name", "category", "subcategory", "model", "color", "size", "standard_cost", "list_price",
            ],
            insert_day_cols=("start_date",),
            run_date=run_date,
        )

    def build_promotion():
        return upsert(
            current.get("dim_promotion"),
            D.dim_promotion_source(staged["special_offer"]),
            natural_key="promotion_id",
            surrogate_key="promotion_key",
            columns=COLUMNS["dim_promotion"],
            update_cols=["promotion_name", "discount_pct", "start_date", "end_date"],
            run_date=run_date,
        )

    def build_sales_person(territory: DataFrame, territory_rows: int):
        return upsert(
            current.get("dim_sales_person"),
            D.dim_sales_person_source(
                staged["sales_rep"], staged["person"], staged["staff"], territory,
                {**rows, "dim_territory": territory_rows},
            ),
            natural_key="sales_person_id",
            surrogate_key="sales_person_key",
            columns=COLUMNS["dim_sales_person"],
            update_cols=["full_name", "territory_key", "hire_date", "quota"],
            run_date=run_date,
        )

    builders = {
        "dim_date": build_date,
        "dim_territory": build_territory,
        "dim_customer": build_customer,
        "dim_product": build_product,
        "dim_promotion": build_promotion,
    }
    out: dict[str, DataFrame] = {}
    counts: dict[str, int] = {}
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        futures = {name: pool.submit(lambda n=name, b=fn: write(n, b())) for name, fn in builders.items()}
        territory, territory_rows = futures["dim_territory"].result()
        person_future = pool.submit(
            lambda: write("dim_sales_person", build_sales_person(territory, territory_rows))
        )
        for name, fut in futures.items():
            out[name], counts[name] = fut.result()
        out["dim_sales_person"], counts["dim_sales_person"] = person_future.result()
    return out, counts


def run_daily_load(
    spark: SparkSession,
    source_dir: str | None,
    root: str,
    run_date: _dt.date = config.DEFAULT_RUN_DATE,
    *,
    reader: Reader | None = None,
    stop_after: str | None = None,
    gate: Callable[[dict[str, DataFrame]], None] | None = None,
    calendar: tuple[_dt.date, _dt.date] = (config.CALENDAR_START, config.CALENDAR_END),
    typed: bool = True,
) -> LoadResult:
    """Run one daily load into the warehouse below ``root`` and publish it.

    ``gate`` sees the unpublished tables and may raise to stop the publish.
    ``stop_after`` names a step ("staging", a table name) after which the load
    raises :class:`LoadInterrupted` without publishing.  The run id ends with the
    version of the extracts in ``source_dir``, so readers can tell a stale warehouse.
    Staged copies older than seven run days are withdrawn after the publish.
    ``typed=False`` loads extracts whose values are all text (see ``stage_sources``).
    """
    run_id = new_run_id()
    if reader is None and source_dir is not None:
        run_id += f"-{extracts_version(spark, source_dir)}"
    seconds: dict[str, float] = {}
    clock = time.perf_counter()
    sources = read_sources(spark, source_dir, reader=reader)
    staged, types, source_counts = stage_sources(
        spark, sources, staging_store(spark, root), run_date, run_id, typed=typed
    )
    seconds["staging"] = time.perf_counter() - clock
    if stop_after == "staging":
        raise LoadInterrupted("staging")

    store = warehouse_store(spark, root)
    current = store.read_all()
    written: dict[str, tuple[str, int]] = {}

    def write(name: str, df: DataFrame, partition_by: list[str] | None = None) -> tuple[DataFrame, int]:
        path, rows = store.write(name, df, run_id, partition_by=partition_by)
        written[name] = (path, rows)
        if stop_after == name:
            raise LoadInterrupted(name)
        return spark.read.parquet(path).select(*COLUMNS[name]), rows

    clock = time.perf_counter()
    dims, dim_rows = dimension_snapshots(spark, staged, current, run_date, write, calendar, source_counts)
    seconds["dimensions"] = time.perf_counter() - clock
    clock = time.perf_counter()
    classified = classify_lines(
        staged["order_line"], staged["order_head"], dims, calendar=calendar,
        rows={**dim_rows, "order_head": source_counts["order_head"]},
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fact = fact_rows(classified).withColumn("order_year", date_key_year(F.col("date_key")))
        tables = dict(dims)
        tables["fact_sales"], _ = write("fact_sales", fact, ["order_year"])
        tables["fact_quarantine"], _ = write("fact_quarantine", quarantine_rows(classified))
    finally:
        classified.unpersist()
    seconds["fact"] = time.perf_counter() - clock
    if gate is not None:
        gate(tables)
    store.publish([(t, p, n) for t, (p, n) in written.items()], run_date, run_id)
    expire_staged(staging_store(spark, root), run_date)
    return LoadResult(
        run_id=run_id,
        run_date=run_date,
        row_counts={t: n for t, (_, n) in written.items()},
        source_counts=source_counts,
        inferred_types=types,
        tables=tables,
        seconds=seconds,
    )


def row_count_frame(spark: SparkSession, counts: dict[str, int], tables: tuple[str, ...]) -> DataFrame:
    return spark.createDataFrame(
        [(t, int(counts[t])) for t in tables], "table_name string, row_count long"
    )
