"""Dimension snapshots built from staged source tables.

Each ``*_source`` function returns one row per natural key with the
dimension's attributes but without surrogate key or load-day columns; the
daily load upserts that snapshot into the current dimension
(:func:`starloom.operators.upsert.upsert`), which assigns keys and days.
Source columns are cast to the types the warehouse declares, so a staged
column whose type vote came out as text still builds.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import config
from starloom.functions import cents, date_key, month_name, weekday_name, whole
from starloom.operators.joins import lookup
from starloom.operators.versions import latest_version


def full_name(first: F.Column, last: F.Column) -> F.Column:
    """First name, one space, last name, exactly as stored; NULL if either is NULL."""
    return F.concat(first, F.lit(" "), last)


def build_dim_date(
    spark: SparkSession, start: _dt.date = config.CALENDAR_START, end: _dt.date = config.CALENDAR_END
) -> DataFrame:
    """One row per day of [start, end] with its yyyymmdd key, parts and English names.

    The day range is generated from ``spark.range`` over day offsets, so it is
    split across tasks like any other table.
    """
    days = (end - start).days + 1
    d = spark.range(days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("full_date"))
    return d.select(
        date_key(F.col("full_date")).alias("date_key"),
        "full_date",
        F.year("full_date").alias("year"),
        F.quarter("full_date").alias("quarter"),
        F.month("full_date").alias("month"),
        F.dayofmonth("full_date").alias("day"),
        month_name(F.col("full_date")).alias("month_name"),
        weekday_name(F.col("full_date")).alias("weekday_name"),
    )


def latest_accounts(customer_account: DataFrame, *, count_versions: str | None = None) -> DataFrame:
    """Newest version of each customer account (repeats and older versions dropped)."""
    acc = customer_account.select(
        whole(customer_account, "customer_id").alias("customer_id"),
        whole(customer_account, "person_id").alias("person_id"),
        whole(customer_account, "store_id").alias("store_id"),
        whole(customer_account, "territory_id", "int").alias("territory_id"),
        F.col("account_number").cast("string").alias("account_number"),
        F.col("modified_at").cast("timestamp_ntz").alias("modified_at"),
    )
    return latest_version(acc, "customer_id", "modified_at", count_versions=count_versions)


def person_names(person: DataFrame) -> DataFrame:
    return person.select(
        whole(person, "business_entity_id").alias("business_entity_id"),
        F.col("first_name").cast("string").alias("first_name"),
        F.col("last_name").cast("string").alias("last_name"),
    )


def dim_customer_source(
    customer_account: DataFrame, person: DataFrame, rows: dict[str, int] | None = None
) -> DataFrame:
    """Customer attributes from each customer's newest account version and its person.

    ``rows`` may give known row counts of the source tables (saves size-check jobs).
    """
    rows = rows or {}
    latest = latest_accounts(customer_account).select("customer_id", "person_id")
    named = lookup(latest, person_names(person), "person_id", "business_entity_id", dim_rows=rows.get("person"))
    return named.select(
        "customer_id",
        "first_name",
        "last_name",
        full_name(F.col("first_name"), F.col("last_name")).alias("full_name"),
        F.lit(None).cast("string").alias("email"),
    )


def dim_product_source(
    product: DataFrame, subcategory: DataFrame, category: DataFrame, rows: dict[str, int] | None = None
) -> DataFrame:
    """Product attributes with subcategory and category names; money rounded to cents."""
    rows = rows or {}
    sub = subcategory.select(
        whole(subcategory, "product_subcategory_id", "int").alias("sub_id"),
        F.col("name").cast("string").alias("subcategory"),
        whole(subcategory, "product_category_id", "int").alias("cat_ref"),
    )
    cat = category.select(
        whole(category, "product_category_id", "int").alias("cat_id"),
        F.col("name").cast("string").alias("category"),
    )
    p = product.select(
        whole(product, "product_id").alias("product_id"),
        F.col("name").cast("string").alias("product_name"),
        whole(product, "product_subcategory_id", "int").alias("sub_ref"),
        whole(product, "product_model_id").cast("string").alias("model"),
        F.col("color").cast("string").alias("color"),
        F.col("size").cast("string").alias("size"),
        cents(F.coalesce(F.col("standard_cost").cast("decimal(19,4)"), F.lit(0).cast("decimal(19,4)")), 12).alias(
            "standard_cost"
        ),
        cents(F.col("list_price").cast("decimal(19,4)"), 12).alias("list_price"),
    )
    with_sub = lookup(p, sub, "sub_ref", "sub_id", dim_rows=rows.get("product_subcategory"))
    with_cat = lookup(with_sub, cat, "cat_ref", "cat_id", dim_rows=rows.get("product_category"))
    return with_cat.select(
        "product_id", "product_name", "category", "subcategory", "model", "color", "size",
        "standard_cost", "list_price", F.lit(None).cast("date").alias("end_date"),
    )


def dim_territory_source(sales_territory: DataFrame) -> DataFrame:
    """One row per territory id (rows repeating an id are copies)."""
    t = sales_territory.select(
        whole(sales_territory, "territory_id", "int").alias("territory_id"),
        F.col("name").cast("string").alias("territory_name"),
        F.col("country_region_code").cast("string").alias("country_region"),
        F.col("group_name").cast("string").alias("group_name"),
    )
    return t.dropDuplicates(["territory_id"])


def dim_promotion_source(special_offer: DataFrame) -> DataFrame:
    """Promotion attributes; the discount rate rounded to two places with NULL as 0."""
    return special_offer.select(
        whole(special_offer, "special_offer_id", "int").alias("promotion_id"),
        F.col("description").cast("string").alias("promotion_name"),
        F.coalesce(F.col("discount_pct").cast("decimal(19,4)"), F.lit(0).cast("decimal(19,4)"))
        .cast("decimal(5,2)")
        .alias("discount_pct"),
        F.to_date(F.col("start_date")).alias("start_date"),
        F.to_date(F.col("end_date")).alias("end_date"),
    )


def dim_sales_person_source(
    sales_rep: DataFrame,
    person: DataFrame,
    staff: DataFrame,
    dim_territory: DataFrame,
    rows: dict[str, int] | None = None,
) -> DataFrame:
    """Sales rep attributes: name, territory key (from the built territory dimension), hire day, quota.

    Reps are few while people are many: when the rep count is within the
    broadcast bound, the person and staff tables are first cut down to the reps'
    ids by a broadcast semi-join, which leaves at most one row per rep.
    """
    rows = rows or {}
    reps = sales_rep.select(
        whole(sales_rep, "business_entity_id").alias("sales_person_id"),
        whole(sales_rep, "territory_id", "int").alias("rep_territory"),
        cents(
            F.coalesce(F.nullif(F.trim(F.col("sales_quota").cast("string")), F.lit("")).cast("decimal(19,4)"), F.lit(0).cast("decimal(19,4)")), 14
        ).alias("quota"),
    )
    people = person_names(person)
    hires = staff.select(
        whole(staff, "business_entity_id").alias("staff_id"),
        F.to_date(F.col("hire_date")).alias("hire_date"),
    )
    rep_rows = rows.get("sales_rep")
    small = rep_rows is not None and rep_rows <= config.BROADCAST_MAX_ROWS
    if small:
        ids = F.broadcast(reps.select(F.col("sales_person_id").alias("__rep")))
        people = people.join(ids, F.col("business_entity_id") == F.col("__rep"), "left_semi")
        hires = hires.join(ids, F.col("staff_id") == F.col("__rep"), "left_semi")
    named = lookup(
        reps, people, "sales_person_id", "business_entity_id", broadcast=True if small else None,
        dim_rows=rows.get("person"),
    )
    hired = lookup(named, hires, "sales_person_id", "staff_id", broadcast=True if small else None,
                   dim_rows=rows.get("staff"))
    terr = dim_territory.select("territory_id", "territory_key")
    placed = lookup(hired, terr, "rep_territory", "territory_id", dim_rows=rows.get("dim_territory"))
    return placed.select(
        "sales_person_id",
        full_name(F.col("first_name"), F.col("last_name")).alias("full_name"),
        "territory_key",
        "hire_date",
        "quota",
    )
