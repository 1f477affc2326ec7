"""Calendar expressions: integer yyyymmdd day keys and English day names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(col: Column) -> Column:
    """Day of a date or timestamp as the integer yyyymmdd (monotone in the day)."""
    day = F.to_date(col)
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int")


def date_key_to_date(col: Column) -> Column:
    """Inverse of :func:`date_key`."""
    return F.make_date(
        (col / 10000).cast("int"), ((col / 100).cast("int") % 100), (col % 100).cast("int")
    )


def date_key_year(col: Column) -> Column:
    """The year part (first four digits) of a yyyymmdd key."""
    return (col / 10000).cast("int")


def month_name(col: Column) -> Column:
    """Full English month name, e.g. ``January``."""
    return F.date_format(col, "MMMM")


def weekday_name(col: Column) -> Column:
    """Full English weekday name, e.g. ``Monday``."""
    return F.date_format(col, "EEEE")
