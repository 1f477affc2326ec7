"""A folder of versioned tables with an atomic publish step.

Each write of a table goes to a fresh folder ``<root>/<table>/<run id>``; a
stopped or failed write leaves an orphan folder nobody points at.  A table
version becomes visible only when a manifest entry names it, and one publish
appends the entries for every table of a load in a single small write, so
readers see either all tables of a load or none of them.  Nothing is ever
overwritten in place or deleted, which also makes every step safe to retry.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

MANIFEST_SCHEMA = (
    "table_name string, path string, run_date date, run_id string, published_at timestamp, row_count long"
)

# Manifest rows with this table name withdraw a run's versions.
RETIRED = "__retired__"


class TableStore:
    """Versioned parquet tables below ``root`` with a published manifest."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.manifest_path = f"{self.root}/_manifest"

    def _entries(self) -> DataFrame:
        try:
            return self.spark.read.schema(MANIFEST_SCHEMA).parquet(self.manifest_path)
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], MANIFEST_SCHEMA)

    def manifest(self) -> DataFrame:
        """Published table versions, without those of retired runs."""
        entries = self._entries()
        retired = entries.where(F.col("table_name") == RETIRED).select("run_id")
        return entries.where(F.col("table_name") != RETIRED).join(retired, "run_id", "left_anti").select(
            *entries.columns
        )

    def retire(self, run_ids: list[str]) -> None:
        """Withdraw every table version of the given runs from the manifest.

        The files stay where they are (removal is left to the storage's
        lifecycle rules); readers of the store no longer see them.
        """
        if not run_ids:
            return
        now = _dt.datetime.now()
        rows = [(RETIRED, None, None, r, now, 0) for r in run_ids]
        self.spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(
            self.manifest_path
        )

    def current_entries(self) -> dict[str, dict]:
        """Newest published entry per table.

        The manifest holds one small row per published table version, so it is
        read whole (one scan) and the newest entry per table is picked on the driver.
        """
        rows = [r.asDict() for r in self._entries().collect()]
        retired = {e["run_id"] for e in rows if e["table_name"] == RETIRED}
        newest: dict[str, dict] = {}
        for e in rows:
            if e["table_name"] == RETIRED or e["run_id"] in retired:
                continue
            old = newest.get(e["table_name"])
            if old is None or (e["published_at"], e["run_id"]) > (old["published_at"], old["run_id"]):
                newest[e["table_name"]] = e
        return newest

    def read(self, table: str) -> DataFrame | None:
        entry = self.current_entries().get(table)
        if entry is None:
            return None
        return self.spark.read.parquet(entry["path"])

    def read_all(self) -> dict[str, DataFrame]:
        return {t: self.spark.read.parquet(e["path"]) for t, e in self.current_entries().items()}

    def write(
        self,
        table: str,
        df: DataFrame,
        run_id: str,
        *,
        partition_by: list[str] | None = None,
    ) -> tuple[str, int]:
        """Write an unpublished version of ``table``; return its path and row count.

        The row count is observed on the write itself, not by a second pass.  Tables are
        kept for long and read often, so they are packed tighter than Spark's default.
        """
        path = f"{self.root}/{table}/{run_id}"
        obs = Observation(f"rows_{table}_{run_id}".replace("-", "_"))
        writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path, int(obs.get["rows"])

    def publish(self, entries: list[tuple[str, str, int]], run_date: _dt.date, run_id: str) -> None:
        """Make the given (table, path, rows) versions current in one manifest append."""
        now = _dt.datetime.now()
        rows = [(t, p, run_date, run_id, now, int(n)) for t, p, n in entries]
        self.spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(
            self.manifest_path
        )


def new_run_id() -> str:
    return _dt.datetime.now().strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
