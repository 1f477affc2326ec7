"""Profiles of the raw source extracts before they are staged.

These run on the source tables as delivered: how many rows each delivers,
how many exact repeats it carries, which references point nowhere, and which
order lines changed long after their order.  Repeated rows are collapsed on
the tables' identifying keys before references are counted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.operators.joins import lookup
from starloom.plans.dimensions import latest_accounts

Sources = dict[str, DataFrame]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def source_row_counts(sources: Sources) -> DataFrame:
    return _union(
        [df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(F.lit(t).alias("table_name"), "row_count")
         for t, df in sources.items()]
    )


def repeated_rows(sources: Sources) -> DataFrame:
    """Rows, distinct rows (all columns compared, NULLs equal) and repeats per table."""
    frames = []
    for t, df in sources.items():
        # Grouping on every column puts equal rows (NULLs equal) together; the
        # group sizes then give both counts in one pass.
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        counts = groups.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("row_count"),
            F.count(F.lit(1)).cast("long").alias("distinct_rows"),
        )
        frames.append(
            counts.select(
                F.lit(t).alias("table_name"),
                "row_count",
                "distinct_rows",
                (F.col("row_count") - F.col("distinct_rows")).alias("repeats"),
            )
        )
    return _union(frames)


def _ids(df: DataFrame, col: str, alias: str) -> DataFrame:
    return df.select(F.col(col).alias(alias)).where(F.col(alias).isNotNull()).distinct()


def orphan_references(sources: Sources) -> DataFrame:
    """Six reference checks, each counting distinct referencing rows that point to no row."""
    lines = sources["order_line"].select("sales_order_detail_id", "sales_order_id", "product_id",
                                         "special_offer_id").dropDuplicates(["sales_order_detail_id"])
    orders = sources["order_head"].select("sales_order_id", "customer_id", "territory_id").dropDuplicates(
        ["sales_order_id"]
    )
    order_ids = _ids(sources["order_head"], "sales_order_id", "ref")
    product_ids = _ids(sources["product"], "product_id", "ref")
    offer_ids = _ids(sources["special_offer"], "special_offer_id", "ref")
    customer_ids = _ids(sources["customer_account"], "customer_id", "ref")
    territory_ids = _ids(sources["sales_territory"], "territory_id", "ref")
    person_ids = _ids(sources["person"], "business_entity_id", "ref")
    latest = latest_accounts(sources["customer_account"]).select("customer_id", "person_id")

    def missing(df: DataFrame, col: str, ids: DataFrame, name: str, nullable: bool) -> DataFrame:
        # A skew-safe lookup with a marker instead of a plain anti-join: the
        # referenced ids are unique, and a hot reference (one product on a
        # tenth of all lines) must not land whole in one task.
        refs = df.where(F.col(col).isNotNull()) if nullable else df
        marked = lookup(refs.select(col), ids.withColumn("__hit", F.lit(True)), col, "ref")
        return marked.agg(F.count_if(F.col("__hit").isNull()).cast("long").alias("violations")).select(
            F.lit(name).alias("check_name"), "violations"
        )

    return _union([
        missing(lines, "sales_order_id", order_ids, "line_order", False),
        missing(lines, "product_id", product_ids, "line_product", False),
        missing(lines, "special_offer_id", offer_ids, "line_offer", True),
        missing(orders, "customer_id", customer_ids, "order_customer", False),
        missing(orders, "territory_id", territory_ids, "order_territory", True),
        missing(latest, "person_id", person_ids, "account_person", True),
    ])


def late_lines(order_line: DataFrame, order_head: DataFrame, late_days: int = 14) -> DataFrame:
    """Lines modified more than ``late_days`` days (exact elapsed time) after their order's date."""
    lines = order_line.select(
        F.col("sales_order_detail_id").alias("order_line"),
        F.col("sales_order_id").alias("order_id"),
        "modified_at",
    ).dropDuplicates(["order_line"])
    orders = order_head.select(F.col("sales_order_id").alias("order_id"), "order_date").dropDuplicates(["order_id"])
    joined = lines.join(orders, "order_id", "inner")
    micros = F.timestamp_diff("MICROSECOND", F.col("order_date"), F.col("modified_at"))
    day = 86_400_000_000
    return joined.where(micros > F.lit(late_days * day)).select(
        "order_line",
        "order_id",
        "order_date",
        "modified_at",
        F.floor(micros / F.lit(day)).cast("int").alias("days_late"),
    )


def column_profile(sources: dict[str, DataFrame]) -> DataFrame:
    """One row per column of each table: rows, gaps, distinct values (estimated), range and text length.

    Every table is read once, however many columns it has.
    """
    return reduce(DataFrame.unionByName, [_profile(name, df) for name, df in sources.items()])


def _profile(table: str, df: DataFrame) -> DataFrame:
    measures, rows = [F.count(F.lit(1)).alias("rows")], []
    for i, field in enumerate(df.schema.fields):
        column = F.col(f"`{field.name}`")
        text = isinstance(field.dataType, T.StringType)
        measures += [
            F.count(column).alias(f"filled{i}"),
            # Below one percent standard error; the sign keeps empty texts, which sketches leave out.
            F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), column.cast("string")), 14)).alias(f"distinct{i}"),
            F.min(column).cast("string").alias(f"min{i}"),
            F.max(column).cast("string").alias(f"max{i}"),
            (F.max(F.length(column)) if text else F.lit(None)).cast("int").alias(f"length{i}"),
        ]
        rows.append(F.struct(
            F.lit(table).alias("table_name"), F.lit(field.name).alias("column_name"), F.col("rows").alias("row_count"),
            (F.col("rows") - F.col(f"filled{i}")).alias("null_count"), F.col(f"distinct{i}").alias("distinct_values"),
            F.col(f"min{i}").alias("min_value"), F.col(f"max{i}").alias("max_value"), F.col(f"length{i}").alias("max_length"),
        ))
    return df.agg(*measures).select(F.inline(F.array(*rows)))
