"""Staging: a typed, full-refresh copy of every source table per run day.

Each run day's staged tables are written whole (with the inferred types) as
new versions in a staging :class:`~starloom.operators.store.TableStore`, so a
stopped run leaves nothing half-visible.  Row counts are observed during the
write itself.  An empty source is staged as an empty table that keeps every
source column (instead of a placeholder schema that would break later steps).
"""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from starloom import config
from starloom.operators.store import TableStore
from starloom.sources.inference import TEXT, apply_types, infer_types


def staging_store(spark: SparkSession, warehouse_root: str) -> TableStore:
    return TableStore(spark, warehouse_root.rstrip("/") + "/staging")


def stage_sources(
    spark: SparkSession,
    sources: dict[str, DataFrame],
    store: TableStore,
    run_date: _dt.date,
    run_id: str,
    *,
    sample_rows: int = config.INFERENCE_SAMPLE_ROWS,
    parallelism: int = 8,
    typed: bool = True,
) -> tuple[dict[str, DataFrame], dict[str, dict[str, str]], dict[str, int]]:
    """Write every source table as a staged copy; return staged frames, types and row counts.

    Tables are independent, so their vote and write jobs run concurrently from a
    small driver thread pool and share the cluster.  The staged copies are
    published together in one manifest append.

    ``typed=False`` keeps every value as text instead of voting on types.  A vote
    sees the first rows only and would turn ``00123`` into a number; the loads
    parse each column to the type that the warehouse declares for it.
    """

    def stage_one(table: str) -> tuple[str, dict[str, str], str, int]:
        df = sources[table]
        types = infer_types(df, sample_rows) if typed else dict.fromkeys(df.columns, TEXT)
        path, rows = store.write(table, apply_types(df, types), run_id)
        return table, types, path, rows

    with ThreadPoolExecutor(max_workers=max(1, min(len(sources), parallelism))) as pool:
        results = list(pool.map(stage_one, list(sources)))
    staged = {t: spark.read.parquet(p) for t, _, p, _ in results}
    types = {t: ty for t, ty, _, _ in results}
    counts = {t: n for t, _, _, n in results}
    store.publish([(t, p, n) for t, _, p, n in results], run_date, run_id)
    return staged, types, counts


def empty_like(df: DataFrame) -> DataFrame:
    """A copy of ``df`` with no rows and the same columns and types."""
    return df.where(F.lit(False))


def retention_report(store: TableStore, run_date: _dt.date, keep_days: int = 7) -> DataFrame:
    """Every staged snapshot in the manifest with whether it is kept on ``run_date``.

    Snapshots of the last ``keep_days`` run days (``run_date`` included) are kept;
    older ones expire.
    """
    cutoff = run_date - _dt.timedelta(days=keep_days - 1)
    return store.manifest().select(
        "table_name",
        "run_date",
        "run_id",
        "path",
        "row_count",
        F.when(F.col("run_date") >= F.lit(cutoff), F.lit("keep")).otherwise(F.lit("expired")).alias("status"),
    )


def expire_staged(store: TableStore, run_date: _dt.date, keep_days: int = 7) -> list[Row]:
    """Withdraw the staged snapshots that ``retention_report`` calls expired; return its rows.

    Read before anything is withdrawn, the rows still list the expired snapshots.
    """
    report = retention_report(store, run_date, keep_days).collect()  # a row for each staged table and run
    store.retire(sorted({r["run_id"] for r in report if r["status"] == "expired"}))
    return report
