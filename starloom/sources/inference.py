"""Staging's column type vote.

Per source table the rows are ordered by the first column, then by the other
columns in table order (ascending, NULLs first) and the first ``sample_rows``
vote.  Every non-NULL value gets a tag; NULLs do not vote.  A column whose
values carry one tag gets that type (a decimal becomes ``NUMERIC(18,4)``),
integers mixed with decimals become ``NUMERIC(18,4)``, and a column with no
non-NULL value or any other mix becomes ``TEXT``.

Typed extracts (parquet, JDBC) tag a value by its column's type.  Untyped
extracts (csv: every value a string) tag each string by what it parses as,
trying boolean, whole number, decimal, floating point and timestamp in turn.
The sample is a bounded top-k (``TakeOrderedAndProject``), not a full sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom import config

INT = "INT"
BOOLEAN = "BOOLEAN"
NUMERIC = "NUMERIC"
NUMERIC_18_4 = "NUMERIC(18,4)"
TIMESTAMP = "TIMESTAMP"
TEXT = "TEXT"
DOUBLE = "DOUBLE"

# Storage type for each inferred type name.
STORAGE_TYPES = {
    INT: "bigint",
    BOOLEAN: "boolean",
    NUMERIC_18_4: "decimal(18,4)",
    TIMESTAMP: "timestamp_ntz",
    TEXT: "string",
    DOUBLE: "double",
}


def type_tag(dtype: T.DataType) -> str:
    """Tag of a non-NULL value of a typed column."""
    if isinstance(dtype, T.BooleanType):
        return BOOLEAN
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return INT
    if isinstance(dtype, T.DecimalType):
        return NUMERIC
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return DOUBLE
    if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return TIMESTAMP
    return TEXT


def text_tag(col: F.Column) -> F.Column:
    """Tag of a string value by what it parses as (NULL for NULL)."""
    s = F.trim(col)
    lowered = F.lower(s)
    return (
        F.when(col.isNull(), F.lit(None))
        .when(lowered.isin("true", "false"), F.lit(BOOLEAN))
        .when(s.rlike(r"^[+-]?[0-9]+$"), F.lit(INT))
        .when(s.rlike(r"^[+-]?[0-9]*\.[0-9]+$"), F.lit(NUMERIC))
        .when(s.try_cast("double").isNotNull() & s.rlike(r"[eE]|^[+-]?(inf|nan)"), F.lit(DOUBLE))
        .when(F.try_to_timestamp(s).isNotNull(), F.lit(TIMESTAMP))
        .otherwise(F.lit(TEXT))
    )


def consolidate(tags: set[str]) -> str:
    """Type of a column from the set of tags its sampled values carry."""
    if not tags:
        return TEXT
    if tags == {NUMERIC} or tags == {INT, NUMERIC}:
        return NUMERIC_18_4
    if len(tags) == 1:
        return next(iter(tags))
    return TEXT


def vote_sample(
    df: DataFrame, sample_rows: int = config.INFERENCE_SAMPLE_ROWS, max_tasks: int = 2000
) -> DataFrame:
    """The rows that vote: first ``sample_rows`` in (all columns, ascending, NULLs first) order.

    A plain top-k sends ``sample_rows`` rows per input partition to one task,
    which is too much for a table with hundreds of thousands of partitions.
    So the cut-off is found on the first column alone, by at most ``max_tasks``
    tasks that each read several partitions of such a table (no shuffle), and only
    rows at or below the cut-off (a filter parquet can push down) are then
    sorted on every column.  The result is the same rows.
    """
    first = df.columns[0]
    order = [F.col(c).asc_nulls_first() for c in df.columns]
    keys = [
        r[0]
        for r in df.select(first)
        .coalesce(max_tasks)
        .orderBy(F.col(first).asc_nulls_first())
        .limit(sample_rows)
        .collect()
    ]
    if len(keys) < sample_rows:
        return df.orderBy(*order).limit(sample_rows)
    cutoff = keys[-1]
    keep = F.col(first).isNull() if cutoff is None else F.col(first).isNull() | (F.col(first) <= F.lit(cutoff))
    return df.where(keep).orderBy(*order).limit(sample_rows)


def infer_types(
    df: DataFrame,
    sample_rows: int = config.INFERENCE_SAMPLE_ROWS,
    *,
    untyped: bool | None = None,
    null_vote: str = "ignore",
) -> dict[str, str]:
    """Inferred type name per column (in column order).

    ``untyped`` parses string values (csv); by default it is on only when every
    column is a string.  ``null_vote="text"`` lets a NULL vote for ``TEXT``
    (any NULL in the sample then makes the column text), the stricter rule of
    older loaders; the default ignores NULLs.
    """
    if null_vote not in ("ignore", "text"):
        raise ValueError("null_vote must be 'ignore' or 'text'")
    if untyped is None:
        untyped = all(isinstance(f.dataType, T.StringType) for f in df.schema.fields)
    sample = vote_sample(df, sample_rows)
    aggs = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if untyped and isinstance(f.dataType, T.StringType):
            tag = text_tag(c)
        else:
            tag = F.when(c.isNotNull(), F.lit(type_tag(f.dataType)))
        if null_vote == "text":
            tag = F.when(c.isNull(), F.lit(TEXT)).otherwise(tag)
        aggs.append(F.collect_set(tag).alias(f.name))
    # One bounded aggregate over at most sample_rows rows: the result is one row.
    row = sample.agg(*aggs).first()
    return {f.name: consolidate(set(row[f.name] or [])) for f in df.schema.fields}


def apply_types(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast each column to its inferred storage type (integers keep their width)."""
    cols = []
    for f in df.schema.fields:
        inferred = types[f.name]
        target = STORAGE_TYPES[inferred]
        c = F.col(f.name)
        if inferred == INT and isinstance(f.dataType, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
            cols.append(c)
        elif inferred == TEXT and isinstance(f.dataType, T.StringType):
            cols.append(c)
        elif inferred == TIMESTAMP and isinstance(f.dataType, T.DateType):
            cols.append(c.cast("timestamp_ntz").alias(f.name))
        elif inferred == TIMESTAMP and isinstance(f.dataType, T.StringType):
            cols.append(F.to_timestamp_ntz(c).alias(f.name))
        else:
            cols.append(c.cast(target).alias(f.name))
    return df.select(*cols)
