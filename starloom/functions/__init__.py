"""Column expressions shared by the warehouse jobs (all built-in, codegen-friendly)."""

from starloom.functions.dates import (
    date_key,
    date_key_to_date,
    date_key_year,
    month_name,
    weekday_name,
)
from starloom.functions.money import cents, money_sum, rate, safe_pct
from starloom.functions.numbers import whole

__all__ = [
    "cents",
    "date_key",
    "date_key_to_date",
    "date_key_year",
    "money_sum",
    "month_name",
    "rate",
    "safe_pct",
    "weekday_name",
    "whole",
]
