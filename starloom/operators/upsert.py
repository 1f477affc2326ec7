"""Type-1 upsert of a dimension snapshot into the current dimension table.

Parquet tables cannot be updated in place, so an upsert produces the next full
snapshot of the dimension:

* a known natural key takes every update column from the source, NULLs
  included (an update to NULL is an update), keeps its surrogate key and its
  insert-only columns, and gets the run day in the touch column unless the row
  was inserted by a load of that same day (so re-running a day is a no-op);
* a new natural key gets a fresh dense key after the current maximum, the run
  day in its insert-day columns and NULL in the touch column;
* rows the source no longer carries are kept (Type 1 never deletes).

One full outer join on the natural key does the matching.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.keys import max_key, with_dense_keys


def upsert(
    target: DataFrame | None,
    source: DataFrame,
    *,
    natural_key: str,
    surrogate_key: str,
    columns: list[str],
    update_cols: list[str],
    insert_day_cols: tuple[str, ...] = (),
    touch_col: str | None = None,
    run_date: _dt.date,
) -> DataFrame:
    """Return the next snapshot: ``target`` upserted with ``source`` (one row per natural key).

    ``columns`` is the output column order.  ``source`` must hold ``natural_key`` and
    ``update_cols``; it must be unique on ``natural_key``.  Insert-only columns other
    than the insert-day columns keep their target value (or come from the source on
    insert when present there).
    """
    day = F.lit(run_date).cast("date")
    first_day_col = insert_day_cols[0] if insert_day_cols else None

    def fresh_rows(rows: DataFrame, start: int) -> DataFrame:
        keyed = with_dense_keys(rows, natural_key, surrogate_key, start=start)
        out = []
        for c in columns:
            if c == surrogate_key or c == natural_key or c in update_cols:
                out.append(F.col(c))
            elif c in insert_day_cols:
                out.append(day.alias(c))
            elif c == touch_col:
                out.append(F.lit(None).cast("date").alias(c))
            elif c in rows.columns:
                out.append(F.col(c))
            else:
                raise ValueError(f"no value for new rows in column {c}")
        return keyed.select(*out)

    if target is None:
        return fresh_rows(source, 0)

    t = target.alias("t")
    s = source.alias("s")
    joined = t.join(s, F.col(f"t.{natural_key}") == F.col(f"s.{natural_key}"), "full_outer")
    matched_or_kept = joined.where(F.col(f"t.{surrogate_key}").isNotNull())
    in_source = F.col(f"s.{natural_key}").isNotNull()
    same_day = (
        F.col(f"t.{first_day_col}") == day if first_day_col else F.lit(False)
    )
    kept = []
    for c in columns:
        if c in update_cols:
            kept.append(F.when(in_source, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        elif c == touch_col:
            kept.append(
                F.when(in_source & ~F.coalesce(same_day, F.lit(False)), day)
                .otherwise(F.col(f"t.{c}"))
                .alias(c)
            )
        else:
            kept.append(F.col(f"t.{c}").alias(c))
    existing = matched_or_kept.select(*kept)
    new_source = joined.where(F.col(f"t.{surrogate_key}").isNull()).select("s.*")
    start = max_key(target, surrogate_key)
    return existing.unionByName(fresh_rows(new_source, start))


def insert_missing(target: DataFrame | None, source: DataFrame, key: str) -> DataFrame:
    """``target`` plus the ``source`` rows whose key it lacks (insert, ignore existing keys)."""
    if target is None:
        return source.dropDuplicates([key])
    fresh = source.dropDuplicates([key]).join(target.select(key), key, "left_anti")
    return target.unionByName(fresh.select(*target.columns))
