"""Decimal money arithmetic.

Measures are computed exactly in decimals and each is rounded once, half away
from zero, when stored.  Spark's decimal cast and ``round`` both use HALF_UP,
which is "away from zero" for ties; doubles never enter a stored amount.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cents(col: Column, precision: int = 14) -> Column:
    """Round an exact decimal to two places (half away from zero) as decimal(precision, 2)."""
    return col.cast(f"decimal({precision},2)")


def rate(col: Column) -> Column:
    """A discount rate with NULL read as 0, kept exact at four places."""
    return F.coalesce(col.cast("decimal(19,4)"), F.lit(0).cast("decimal(19,4)"))


def money_sum(col: Column) -> Column:
    """Exact sum of cent amounts as decimal(38,2); NULL over no rows."""
    return F.sum(col).cast("decimal(38,2)")


def safe_pct(numerator: Column, denominator: Column) -> Column:
    """100 * numerator / denominator as a double, NULL when the denominator is 0 or NULL.

    Exact sums become doubles before the division, so the result has about 15 digits.
    """
    num = numerator.cast("double")
    den = denominator.cast("double")
    return F.when(denominator == 0, F.lit(None).cast("double")).otherwise(F.lit(100.0) * num / den)
