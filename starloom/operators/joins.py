"""Many-to-one lookups that survive skewed and NULL keys.

Fact-to-dimension joins are left lookups on a key that is unique on the
dimension side.  Two things hurt them at scale: a shuffle join sends every
NULL key, and every row of a hot key, to one task.  ``lookup`` therefore

* broadcasts the dimension when its rows and bytes prove small enough,
* otherwise deals the rows of hot and NULL keys over ``SALTS`` tasks and gives
  each of those a copy of the few hot dimension rows.

Either way it is one join that reads each side once; no row is dropped or
capped.  Hot keys come from a sample of the key column alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom import config

# Tasks that share the rows of one hot key.
SALTS = 64
# Tables of fewer rows are taken as small without measuring their texts.
FEW_ROWS = 10_000


def small_enough(
    df: DataFrame, max_rows: int = config.BROADCAST_MAX_ROWS, rows: int | None = None,
    max_bytes: int = config.BROADCAST_MAX_BYTES,
) -> bool:
    """True when ``df`` has at most ``max_rows`` rows and ``max_bytes`` bytes (measured in parallel, not estimated).

    ``rows`` may give the known row count; the table is then only read if it has texts of unknown length.
    """
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.StringType, T.BinaryType))]
    fixed = 16 * len(df.columns)
    if rows is not None and (rows > max_rows or rows * fixed > max_bytes):
        return False
    if rows is not None and (not texts or rows <= FEW_ROWS):
        return True
    size = F.lit(0)
    for name in texts:
        size = size + F.coalesce(F.octet_length(F.col(f"`{name}`")), F.lit(0))
    measured = df.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(size.cast("long")), F.lit(0)).alias("text")).first()
    return measured["rows"] <= max_rows and measured["rows"] * fixed + measured["text"] <= max_bytes


def hot_keys(
    df: DataFrame,
    key: str,
    *,
    hot_fraction: float = 0.001,
    sample_fraction: float = 0.01,
    max_hot_keys: int = 1000,
) -> list:
    """Keys holding at least ``hot_fraction`` of a sample of ``df``'s non-NULL keys.

    At most ``1 / hot_fraction`` keys can pass the threshold, and the result is
    further bounded by ``max_hot_keys``, so it is safe to bring to the driver.
    """
    sample = df.where(F.col(key).isNotNull()).select(F.col(key).alias("k")).sample(fraction=sample_fraction, seed=17)
    # The grand total comes with the counts: it is the only row without a key.
    counts = sample.rollup("k").agg(F.count(F.lit(1)).alias("n"))
    rows = counts.orderBy(F.col("n").desc(), F.col("k").isNotNull()).limit(max_hot_keys + 1).collect()
    total = next((r["n"] for r in rows if r["k"] is None), 0)
    threshold = max(2, int(total * hot_fraction))
    return [r["k"] for r in rows if r["k"] is not None and r["n"] >= threshold]


def salted(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str, hot: list, salts: int = SALTS
) -> tuple[DataFrame, DataFrame]:
    """Both sides with ``__salt`` and ``__salts``, to be joined on as well as on their keys.

    Rows of ``left`` with a hot or NULL key are dealt over ``salts`` values by a
    hash of the row, so a task that runs again deals them alike; the hot rows of
    ``right`` are repeated for each value.
    """
    spread = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in left.columns]), F.lit(salts)).cast("int")
    hot_left = F.col(left_key).isNull() | F.col(left_key).isin(hot) if hot else F.col(left_key).isNull()
    left = left.withColumn("__salt", F.when(hot_left, spread).otherwise(F.lit(0)))
    values = F.array(F.lit(0))
    if hot:
        values = F.when(F.col(right_key).isin(hot), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(values)
    return left, right.withColumn("__salts", F.explode(values))


def lookup(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    *,
    max_rows: int = config.BROADCAST_MAX_ROWS,
    broadcast: bool | None = None,
    dim_rows: int | None = None,
    skew_split: bool = True,
    keys_from: DataFrame | None = None,
    once_per: str | None = None,
    dim_copies: bool = False,
    hot_fraction: float = 0.001,
    sample_fraction: float = 0.01,
    max_hot_keys: int = 1000,
) -> DataFrame:
    """``fact LEFT JOIN dim ON fact[fact_key] = dim[dim_key]``; ``dim_key`` must be unique in dim.

    With ``skew_split=False`` a dimension too large to broadcast is joined with a
    plain shuffle join (AQE's skew handling still applies); streaming input needs
    this, since it cannot be sampled before the query starts.

    The dimension's columns other than ``dim_key`` are appended.  ``dim_rows`` is
    the dimension's row count where the caller knows it (for instance from the
    write that produced it).  ``keys_from`` is a table with the column ``fact_key``
    that is cheaper to sample than ``fact``, such as the stored table it comes from.

    ``once_per`` names a column of ``fact`` whose repeats are copies of a row, of which
    one is kept.  A shuffle join drops the others where its own shuffle has brought
    them together, so that the rows are not shuffled twice.  ``dim_copies`` does the same
    for a dimension that may hold copies of its rows.
    """
    d = dim.withColumnRenamed(dim_key, "__dim_key")
    on = F.col(fact_key) == F.col("__dim_key")
    if broadcast is None:
        broadcast = small_enough(dim, max_rows, dim_rows)
    if once_per and (broadcast or not skew_split):
        fact = fact.dropDuplicates([once_per])
    if dim_copies and (broadcast or not skew_split):
        d = d.dropDuplicates(["__dim_key"])
    if broadcast:
        return fact.join(F.broadcast(d), on, "left").drop("__dim_key")
    if not skew_split:
        return fact.join(d, on, "left").drop("__dim_key")
    hot = hot_keys(
        fact if keys_from is None else keys_from, fact_key,
        hot_fraction=hot_fraction, sample_fraction=sample_fraction, max_hot_keys=max_hot_keys,
    )
    left, right = salted(fact, d, fact_key, "__dim_key", hot)
    if dim_copies:
        right = right.dropDuplicates(["__dim_key", "__salts"])
    if once_per:
        left = left.repartition(fact_key, "__salt").dropDuplicates([fact_key, "__salt", once_per])
    return left.join(right, on & (F.col("__salt") == F.col("__salts")), "left").drop("__dim_key", "__salt", "__salts")
