"""Reading the source extracts of a daily load.

Each source table is one dataset ``<source_dir>/<table>.parquet``.  A different
``reader`` callable (JDBC, csv, a catalog table) can stand in for parquet, as
long as it returns one DataFrame per table name.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from starloom import config
from starloom.sources.ranges import key_ranges

Reader = Callable[[SparkSession, str], DataFrame]


# How csv extracts are written and read.
CSV_OPTIONS = {
    "header": True, "multiLine": True, "escape": '"',
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def parquet_reader(source_dir: str) -> Reader:
    base = source_dir.rstrip("/")
    return lambda spark, table: spark.read.parquet(f"{base}/{table}.parquet")


def csv_reader(source_dir: str) -> Reader:
    """Untyped extracts: every column arrives as text.

    Values keep their blanks, quotes (doubled inside quotes) and line breaks, and an
    empty text in quotes is told from a missing value.
    """
    base = source_dir.rstrip("/")
    # Fields without quotes and text are missing; no value holds the NUL that stands for them.
    return lambda spark, table: spark.read.options(**CSV_OPTIONS, nullValue="\0").csv(f"{base}/{table}.csv")


def jdbc_reader(url: str, properties: dict[str, str], keys: dict[str, str] | None = None, rows_per_range: int = 1_000_000) -> Reader:
    """Read source tables over JDBC.

    ``keys`` names the whole-number key column of the tables to read in parallel: the
    database then gets a query for each key range (see ``key_ranges``), all of which
    Spark reads side by side.  Other tables are read in one stream.
    """

    def read(spark: SparkSession, table: str) -> DataFrame:
        key = (keys or {}).get(table)
        if key is None:
            return spark.read.jdbc(url, table, properties=properties)
        found = key_ranges(spark.read.jdbc(url, f"(SELECT {key} FROM {table}) keys", properties=properties), rows_per_range)
        conditions = [r.predicate(key) for r in found]
        return spark.read.jdbc(url, table, predicates=conditions or ["1 = 0"], properties=properties)

    return read


def extracts_version(spark: SparkSession, source_dir: str, tables: Iterable[str] = config.SOURCE_TABLES) -> str:
    """A short text that changes when a file of the extracts is added, removed or replaced.

    It comes from each table's number of files, size and modification time, which
    the storage tells without a Spark job; no file is opened.
    """
    hadoop = spark.sparkContext._jsc.hadoopConfiguration()
    marks = []
    for table in tables:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{source_dir.rstrip('/')}/{table}.parquet")
        storage = path.getFileSystem(hadoop)
        held = storage.getContentSummary(path)
        marks.append((table, held.getFileCount(), held.getLength(), storage.getFileStatus(path).getModificationTime()))
    return hashlib.sha1(repr(marks).encode()).hexdigest()[:16]


def read_sources(
    spark: SparkSession,
    source_dir: str | None = None,
    *,
    reader: Reader | None = None,
    tables: Iterable[str] = config.SOURCE_TABLES,
) -> dict[str, DataFrame]:
    """One DataFrame per source table, read whole (lazily)."""
    if reader is None:
        if source_dir is None:
            raise ValueError("give a source_dir or a reader")
        reader = parquet_reader(source_dir)
    return {t: reader(spark, t) for t in tables}
