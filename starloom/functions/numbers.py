"""Whole numbers from typed, decimal and text columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def whole(df: DataFrame, name: str, to: str = "long") -> Column:
    """Column ``name`` as a whole number, rounded half away from zero.

    A plain cast would truncate ``12.5`` and refuse the text ``12.0000``.  Text that
    is no number fails the job instead of becoming NULL.
    """
    if isinstance(df.schema[name].dataType, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return F.col(name).cast(to)
    return F.round(F.col(name).cast("decimal(38,10)"), 0).cast(to)
