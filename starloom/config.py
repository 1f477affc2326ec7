"""Constants that fix the warehouse's semantics.

They are business rules, not tuning knobs: changing them changes results.
"""

from __future__ import annotations

import datetime as _dt

# The calendar the warehouse covers: dim_date holds every day of this range and
# fact lines whose order day falls outside it are quarantined.
CALENDAR_START = _dt.date(2008, 1, 1)
CALENDAR_END = _dt.date(2025, 12, 31)

# Run day used by the bundled jobs when the caller gives none: the first day
# after the order window of the source extracts.
DEFAULT_RUN_DATE = _dt.date(2025, 7, 1)

# The eleven source tables of a daily load, in load order.
SOURCE_TABLES = (
    "order_line",
    "order_head",
    "customer_account",
    "person",
    "product",
    "product_subcategory",
    "product_category",
    "sales_territory",
    "sales_rep",
    "staff",
    "special_offer",
)

# The warehouse tables a daily load publishes.
DIMENSION_TABLES = (
    "dim_date",
    "dim_customer",
    "dim_product",
    "dim_territory",
    "dim_sales_person",
    "dim_promotion",
)
WAREHOUSE_TABLES = DIMENSION_TABLES + ("fact_sales", "fact_quarantine")

# Sample size of the staging type vote.
INFERENCE_SAMPLE_ROWS = 500

# Largest dimension (in rows, and in bytes) that lookups ship to every task as a broadcast.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 200 << 20
# Largest set of bare ids that is shipped to every task to pick rows by.
BROADCAST_MAX_KEYS = 5_000_000
