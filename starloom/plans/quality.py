"""Data-quality reports and constraint checks over the warehouse.

The reports count; the checks verify the constraints declared in
:mod:`starloom.plans.schemas` (which parquet does not enforce) and return one
row per constraint with its violation count, so a clean warehouse still
yields rows.  Counts that share a table are folded into one aggregate over a
single scan instead of one query per count.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom import config
from starloom.operators.joins import lookup, small_enough
from starloom.plans.kpis import Tables, known_rows
from starloom.plans.schemas import (
    DECIMAL_LIMITS,
    DIMENSION_KEYS,
    FOREIGN_KEYS,
    NOT_NULL,
    TEXT_LIMITS,
    UNIQUE_KEYS,
)

ROW_COUNT_TABLES = (
    "dim_date", "dim_customer", "dim_product", "dim_territory", "dim_sales_person", "dim_promotion", "fact_sales",
)

# Fact foreign keys checked for orphans, with the labels the orphan report uses.
ORPHAN_KINDS = [
    ("orfao_customer", "customer_key", "dim_customer"),
    ("orfao_product", "product_key", "dim_product"),
    ("orfao_territory", "territory_key", "dim_territory"),
    ("orfao_sales_person", "sales_person_key", "dim_sales_person"),
    ("orfao_promotion", "promotion_key", "dim_promotion"),
]

# Discount-amount bands: label, lower bound (inclusive) and upper bound (exclusive).
DISCOUNT_BANDS = ("Sem desconto", "<50", "50-199", ">=200")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _stack(row: DataFrame, names: list[tuple[str, str]], label: str, value: str) -> DataFrame:
    """Turn one wide row into (label, value) rows; ``names`` pairs output label with column."""
    exprs = ", ".join(f"'{lbl}', `{col}`" for lbl, col in names)
    return row.selectExpr(f"stack({len(names)}, {exprs}) as ({label}, {value})")


def row_counts(wh: Tables, tables: tuple[str, ...] = ROW_COUNT_TABLES) -> DataFrame:
    return _union(
        [wh[t].agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
            F.lit(t).alias("table_name"), "row_count") for t in tables]
    )


def orphans(wh: Tables, max_broadcast_rows: int = config.BROADCAST_MAX_ROWS) -> DataFrame:
    """Fact rows per foreign key whose key is NULL or finds no dimension row.

    Dimensions that a row count proves small are checked in one fact scan with
    a broadcast lookup per key.  A larger dimension would make that scan
    shuffle every fact row, so for it the fact is first counted per key
    (partial + final aggregate) and only those per-key counts meet the
    dimension; the orphan count is the sum over keys without a match.
    """
    small, large = [], []
    for kind, key, dim in ORPHAN_KINDS:
        rows = known_rows(wh, dim)
        fits = rows <= max_broadcast_rows if rows is not None else small_enough(wh[dim], max_broadcast_rows)
        (small if fits else large).append((kind, key, dim))
    parts = []
    if small:
        fact = wh["fact_sales"].select(*[k for _, k, _ in small])
        for _, key, dim in small:
            sk = DIMENSION_KEYS[dim][0]
            marker = wh[dim].select(F.col(sk).alias(f"__m_{key}"), F.lit(True).alias(f"__hit_{key}"))
            fact = lookup(fact, marker, key, f"__m_{key}", broadcast=True)
        counts = fact.agg(
            *[F.count_if(F.col(f"__hit_{key}").isNull()).cast("long").alias(kind) for kind, key, _ in small]
        )
        parts.append(_stack(counts, [(kind, kind) for kind, _, _ in small], "kind", "orphans"))
    for kind, key, dim in large:
        sk = DIMENSION_KEYS[dim][0]
        per_key = wh["fact_sales"].groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
        marker = wh[dim].select(F.col(sk).alias("__m"), F.lit(True).alias("__hit"))
        hits = lookup(per_key, marker, key, "__m", broadcast=False, skew_split=False)
        parts.append(
            hits.agg(F.coalesce(F.sum(F.when(F.col("__hit").isNull(), F.col("__n"))), F.lit(0)).cast("long")
                     .alias("orphans"))
            .select(F.lit(kind).alias("kind"), "orphans")
        )
    if not large:
        return parts[0]
    order = F.create_map(*[F.lit(x) for i, (kind, _, _) in enumerate(ORPHAN_KINDS) for x in (kind, i)])
    return _union(parts).orderBy(order[F.col("kind")])


def null_keys(wh: Tables) -> DataFrame:
    return wh["fact_sales"].agg(
        *[F.count_if(F.col(c).isNull()).cast("long").alias(f"null_{c}") for c in ("date_key", "customer_key",
                                                                                  "product_key")]
    )


def negative_margin(wh: Tables) -> DataFrame:
    return wh["fact_sales"].agg(F.count_if(F.col("margin_amount") < 0).cast("long").alias("negative_margins"))


def discount_band(col: F.Column) -> F.Column:
    """Band of a discount amount; the first matching rule wins, NULL falls in the last band."""
    zero, low, mid, high = DISCOUNT_BANDS
    return (
        F.when(col == 0, F.lit(zero))
        .when(col < 50, F.lit(low))
        .when(col < 200, F.lit(mid))
        .otherwise(F.lit(high))
    )


def discount_buckets(wh: Tables) -> DataFrame:
    return (
        wh["fact_sales"]
        .select(discount_band(F.col("discount_amount")).alias("band"))
        .groupBy("band")
        .agg(F.count(F.lit(1)).cast("long").alias("lines"))
    )


def check_unique_keys(wh: Tables) -> DataFrame:
    frames = []
    for table, col in UNIQUE_KEYS:
        dupes = (
            wh[table].where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1)
        )
        frames.append(
            dupes.agg(F.count(F.lit(1)).cast("long").alias("violations")).select(
                F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "violations"
            )
        )
    return _union(frames)


def check_not_null(wh: Tables) -> DataFrame:
    frames = []
    for table in dict.fromkeys(t for t, _ in NOT_NULL):
        cols = [c for t, c in NOT_NULL if t == table]
        counts = wh[table].agg(*[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in cols])
        stacked = _stack(counts, [(c, c) for c in cols], "column_name", "nulls")
        frames.append(stacked.select(F.lit(table).alias("table_name"), "column_name", "nulls"))
    return _union(frames)


def check_foreign_keys(wh: Tables, max_broadcast_rows: int = config.BROADCAST_MAX_ROWS) -> DataFrame:
    """Non-NULL references per foreign key that find no row in the referenced dimension.

    A dimension proven small is broadcast to the referencing rows; for a larger
    one the references are counted per key first, so only one row per distinct
    key is shuffled to meet the dimension.
    """
    frames = []
    for table, col, dim in FOREIGN_KEYS:
        sk = DIMENSION_KEYS[dim][0]
        refs = wh[table].select(col).where(F.col(col).isNotNull())
        marker = wh[dim].select(F.col(sk).alias("__ref"), F.lit(True).alias("__hit"))
        rows = known_rows(wh, dim)
        fits = rows <= max_broadcast_rows if rows is not None else small_enough(wh[dim], max_broadcast_rows)
        if fits:
            keyed = lookup(refs, marker, col, "__ref", broadcast=True)
            violations = F.count_if(F.col("__hit").isNull())
        else:
            per_key = refs.groupBy(col).agg(F.count(F.lit(1)).alias("__n"))
            keyed = lookup(per_key, marker, col, "__ref", broadcast=False, skew_split=False)
            violations = F.coalesce(F.sum(F.when(F.col("__hit").isNull(), F.col("__n"))), F.lit(0))
        frames.append(
            keyed.agg(violations.cast("long").alias("violations")).select(
                F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "violations"
            )
        )
    return _union(frames)


def check_type_bounds(wh: Tables) -> DataFrame:
    frames = []
    tables = dict.fromkeys([t for t, _, _ in TEXT_LIMITS] + [t for t, _, _ in DECIMAL_LIMITS])
    for table in tables:
        texts = [(c, n) for t, c, n in TEXT_LIMITS if t == table]
        decs = [(c, n) for t, c, n in DECIMAL_LIMITS if t == table]
        aggs = [F.count_if(F.char_length(F.col(c)) > n).cast("long").alias(c) for c, n in texts]
        aggs += [
            F.count_if(F.abs(F.col(c)) >= F.lit(n).cast("decimal(20,0)")).cast("long").alias(c) for c, n in decs
        ]
        counts = wh[table].agg(*aggs)
        limits = {c: n for c, n in texts + decs}
        stacked = _stack(counts, [(c, c) for c in limits], "column_name", "violations")
        limit_map = F.create_map(*[x for c, n in limits.items() for x in (F.lit(c), F.lit(n).cast("decimal(20,0)"))])
        frames.append(
            stacked.select(
                F.lit(table).alias("table_name"),
                "column_name",
                limit_map[F.col("column_name")].alias("limit"),
                "violations",
            )
        )
    return _union(frames)


class QualityGateError(RuntimeError):
    """The warehouse failed a quality threshold and was not published; ``report`` lists all checks."""

    def __init__(self, message: str, report: DataFrame):
        super().__init__(message)
        self.report = report


# Default thresholds of the quality gate: most violations allowed per check.
DEFAULT_THRESHOLDS = {
    "unique_keys": 0,
    "not_null": 0,
    "foreign_keys": 0,
}


def gate_report(wh: Tables, thresholds: dict[str, int] | None = None) -> DataFrame:
    """One row per checked constraint with its count, the allowed maximum and whether it passes."""
    limits = {**DEFAULT_THRESHOLDS, **(thresholds or {})}
    parts = [
        check_unique_keys(wh).select(F.lit("unique_keys").alias("check"), "table_name", "column_name",
                                     F.col("violations").alias("found")),
        check_not_null(wh).select(F.lit("not_null").alias("check"), "table_name", "column_name",
                                  F.col("nulls").alias("found")),
        check_foreign_keys(wh).select(F.lit("foreign_keys").alias("check"), "table_name", "column_name",
                                      F.col("violations").alias("found")),
    ]
    allowed = F.create_map(*[x for k, v in limits.items() for x in (F.lit(k), F.lit(int(v)).cast("long"))])
    return _union(parts).withColumn("allowed", allowed[F.col("check")]).withColumn(
        "passed", F.col("found") <= F.col("allowed")
    )


def assert_quality(wh: Tables, thresholds: dict[str, int] | None = None) -> DataFrame:
    """The gate's report, computed once; raises :class:`QualityGateError` when a check exceeds its threshold."""
    report = gate_report(wh, thresholds)
    rows = report.collect()  # one row per declared constraint
    checked = report.sparkSession.createDataFrame(rows, report.schema)
    failed = [r for r in rows if not r["passed"]]
    if failed:
        summary = ", ".join(f"{r['check']} {r['table_name']}.{r['column_name']}={r['found']}" for r in failed)
        raise QualityGateError(f"quality gate failed: {summary}", checked)
    return checked
