"""Helpers to compare a Spark result with a DuckDB result row by row."""

from __future__ import annotations

import datetime as _dt
import decimal
import math

import duckdb

from starloom import config


def duckdb_with_sources(source_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per source table of ``source_dir``."""
    con = duckdb.connect()
    for t in (*config.SOURCE_TABLES, "order_head_change"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return v.item()
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0)
                 for x in row)


def rows_equal(a, b, rel=1e-9) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if x is None or y is None:
            if x is not y:
                return False
        elif isinstance(x, float) or isinstance(y, float):
            if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9):
                return False
        elif isinstance(x, decimal.Decimal) or isinstance(y, decimal.Decimal):
            if decimal.Decimal(str(x)) != decimal.Decimal(str(y)):
                return False
        elif x != y:
            return False
    return True


def compare(spark_rows: list[tuple], duck_rows: list[tuple]) -> list[str]:
    """Differences between two row multisets (empty when equal), floats compared approximately."""
    a = sorted([tuple(_norm(v) for v in r) for r in spark_rows], key=lambda r: repr(_sortable(r)))
    b = sorted([tuple(_norm(v) for v in r) for r in duck_rows], key=lambda r: repr(_sortable(r)))
    problems = []
    if len(a) != len(b):
        problems.append(f"row count {len(a)} != {len(b)}")
    for x, y in zip(a, b):
        if not rows_equal(x, y):
            problems.append(f"{x} != {y}")
            if len(problems) > 5:
                break
    return problems


def _sortable(r):
    out = []
    for v in r:
        if isinstance(v, float):
            out.append(round(v, 6))
        elif isinstance(v, decimal.Decimal):
            out.append(float(v))
        else:
            out.append(v)
    return out
