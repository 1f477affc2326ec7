"""Warehouse table layouts and their declared constraints, as data.

Parquet enforces none of these constraints; the check functions in
:mod:`starloom.plans.quality` read them from here.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L, _I, _S, _D, _B = T.LongType(), T.IntegerType(), T.StringType(), T.DateType(), T.BooleanType()


def _dec(p: int, s: int) -> T.DecimalType:
    return T.DecimalType(p, s)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "dim_date": _schema(
        ("date_key", _I), ("full_date", _D), ("year", _I), ("quarter", _I), ("month", _I),
        ("day", _I), ("month_name", _S), ("weekday_name", _S),
    ),
    "dim_customer": _schema(
        ("customer_key", _L), ("customer_id", _L), ("first_name", _S), ("last_name", _S),
        ("full_name", _S), ("email", _S), ("create_date", _D), ("update_date", _D),
    ),
    "dim_product": _schema(
        ("product_key", _L), ("product_id", _L), ("product_name", _S), ("category", _S),
        ("subcategory", _S), ("model", _S), ("color", _S), ("size", _S),
        ("standard_cost", _dec(12, 2)), ("list_price", _dec(12, 2)), ("start_date", _D), ("end_date", _D),
    ),
    "dim_territory": _schema(
        ("territory_key", _L), ("territory_id", _I), ("territory_name", _S), ("country_region", _S),
        ("group_name", _S),
    ),
    "dim_sales_person": _schema(
        ("sales_person_key", _L), ("sales_person_id", _L), ("full_name", _S), ("territory_key", _L),
        ("hire_date", _D), ("quota", _dec(14, 2)),
    ),
    "dim_promotion": _schema(
        ("promotion_key", _L), ("promotion_id", _I), ("promotion_name", _S), ("discount_pct", _dec(5, 2)),
        ("start_date", _D), ("end_date", _D),
    ),
    "fact_sales": _schema(
        ("sales_key", _L), ("date_key", _I), ("customer_key", _L), ("product_key", _L),
        ("territory_key", _L), ("sales_person_key", _L), ("promotion_key", _L), ("order_id", _L),
        ("order_line", _L), ("quantity", _I), ("unit_price", _dec(12, 2)), ("extended_price", _dec(14, 2)),
        ("discount_amount", _dec(14, 2)), ("total_amount", _dec(14, 2)), ("cost_amount", _dec(14, 2)),
        ("margin_amount", _dec(14, 2)),
    ),
    "fact_quarantine": _schema(("order_line", _L), ("order_id", _L), ("reason", _S)),
}

COLUMNS = {name: [f.name for f in s.fields] for name, s in SCHEMAS.items()}

# Surrogate key and natural key of each dimension.
DIMENSION_KEYS = {
    "dim_date": ("date_key", "date_key"),
    "dim_customer": ("customer_key", "customer_id"),
    "dim_product": ("product_key", "product_id"),
    "dim_territory": ("territory_key", "territory_id"),
    "dim_sales_person": ("sales_person_key", "sales_person_id"),
    "dim_promotion": ("promotion_key", "promotion_id"),
}

# Columns that must hold each value at most once (table, column).
UNIQUE_KEYS = [
    ("dim_date", "date_key"),
    ("dim_customer", "customer_key"), ("dim_customer", "customer_id"),
    ("dim_product", "product_key"), ("dim_product", "product_id"),
    ("dim_territory", "territory_key"), ("dim_territory", "territory_id"),
    ("dim_sales_person", "sales_person_key"), ("dim_sales_person", "sales_person_id"),
    ("dim_promotion", "promotion_key"), ("dim_promotion", "promotion_id"),
    ("fact_sales", "sales_key"), ("fact_sales", "order_line"),
]

# Columns declared NOT NULL.
NOT_NULL = [
    ("dim_date", "full_date"), ("dim_date", "year"), ("dim_date", "quarter"), ("dim_date", "month"),
    ("dim_date", "day"),
    ("fact_sales", "date_key"), ("fact_sales", "customer_key"), ("fact_sales", "product_key"),
]

# Foreign keys: (table, column, referenced dimension).
FOREIGN_KEYS = [
    ("fact_sales", "date_key", "dim_date"),
    ("fact_sales", "customer_key", "dim_customer"),
    ("fact_sales", "product_key", "dim_product"),
    ("fact_sales", "territory_key", "dim_territory"),
    ("fact_sales", "sales_person_key", "dim_sales_person"),
    ("fact_sales", "promotion_key", "dim_promotion"),
    ("dim_sales_person", "territory_key", "dim_territory"),
]

# Declared text lengths (characters) of the warehouse's VARCHAR columns.
TEXT_LIMITS = [
    ("dim_date", "month_name", 20), ("dim_date", "weekday_name", 20),
    ("dim_customer", "first_name", 50), ("dim_customer", "last_name", 50),
    ("dim_customer", "full_name", 120), ("dim_customer", "email", 120),
    ("dim_product", "product_name", 120), ("dim_product", "category", 80),
    ("dim_product", "subcategory", 80), ("dim_product", "model", 80),
    ("dim_product", "color", 30), ("dim_product", "size", 20),
    ("dim_territory", "territory_name", 80), ("dim_territory", "country_region", 80),
    ("dim_territory", "group_name", 80),
    ("dim_sales_person", "full_name", 120),
    ("dim_promotion", "promotion_name", 120),
]

# Declared NUMERIC(p, s) sizes as the smallest absolute value that does not fit (10^(p-s)).
DECIMAL_LIMITS = [
    ("dim_product", "standard_cost", 10**10), ("dim_product", "list_price", 10**10),
    ("fact_sales", "unit_price", 10**10),
    ("fact_sales", "extended_price", 10**12), ("fact_sales", "discount_amount", 10**12),
    ("fact_sales", "total_amount", 10**12), ("fact_sales", "cost_amount", 10**12),
    ("fact_sales", "margin_amount", 10**12),
    ("dim_sales_person", "quota", 10**12),
    ("dim_promotion", "discount_pct", 10**3),
]
