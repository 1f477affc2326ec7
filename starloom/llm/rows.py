"""Whole rows and their identity, for tables with any column names and repeated keys."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Room for a text's hash behind a key of 64 bits in a decimal of 38 digits.
_ROOM = 10**18


def packed(df: DataFrame, without: tuple[str, ...] = ()) -> Column:
    """All columns of a row as one, ``__row``, so that dots and clashes in their names don't matter."""
    return F.struct(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in without]).alias("__row")


def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The columns of batches that hold only packed rows."""
    return (pa.RecordBatch.from_struct_array(batch.column(0)) for batch in batches)


def repacked(batch: pa.RecordBatch) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([batch.to_struct_array()], ["__row"])


def with_own_keys(docs: DataFrame, key: str, text: str) -> tuple[DataFrame, bool]:
    """``docs`` with ``__id``, and whether that differs from the key.

    It does where keys repeat: ``__id`` then tells different texts with one key apart, and keeps the
    order of the keys. Keys that aren't whole numbers stay as they are.
    """
    whole = isinstance(docs.schema[key].dataType, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))
    if not whole or docs.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1").isEmpty():
        return docs.withColumn("__id", F.col(key)), False
    own = F.col(key).cast("decimal(20,0)") * F.lit(_ROOM).cast("decimal(19,0)") + F.pmod(F.xxhash64(text), F.lit(_ROOM))
    return docs.withColumn("__id", own.cast("decimal(38,0)")), True


def key_of(own: Column) -> Column:
    """The key in an ``__id`` that differs from it."""
    room = F.lit(_ROOM).cast("decimal(38,0)")
    return F.call_function("div", own - F.pmod(own, room), room).cast("long")
