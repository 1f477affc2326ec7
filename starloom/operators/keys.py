"""Dense surrogate keys without a single-task window.

A global ``row_number()`` moves every row into one task.  Instead the rows are
range-partitioned and sorted on the natural key, materialised with a reliable
checkpoint (so a recomputed partition can never renumber rows), and each
partition's row count becomes an offset; a row's key is ``start + offset of its
partition + its position inside the partition``.  The per-partition counts are
one row per partition, so the offsets table is bounded by the partition count
and is safe to broadcast.  Keys come out as ``start+1 .. start+n`` in natural
key order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_PID = "__key_pid"
_POS = "__key_pos"


def with_dense_keys(
    df: DataFrame,
    order_by: str | list[str],
    key_name: str,
    start: int = 0,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``key_name`` = ``start`` + rank of the row in ``order_by`` order (1-based, dense).

    ``order_by`` must be unique over ``df`` for the keys to follow it exactly.
    """
    spark = df.sparkSession
    cols = [order_by] if isinstance(order_by, str) else list(order_by)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *cols)
        .sortWithinPartitions(*cols)
        .withColumn(_PID, F.spark_partition_id())
        # monotonically_increasing_id = (partition id << 33) + position in the partition
        .withColumn(_POS, F.monotonically_increasing_id() - F.shiftleft(F.col(_PID).cast("long"), 33))
        .checkpoint(eager=True)
    )
    offsets = (
        ranged.groupBy(_PID)
        .agg(F.count(F.lit(1)).alias("__rows"))
        .withColumn(
            "__offset",
            F.coalesce(
                F.sum("__rows").over(
                    Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .select(_PID, "__offset")
    )
    return (
        ranged.join(F.broadcast(offsets), _PID)
        .withColumn(key_name, (F.lit(start) + F.col("__offset") + F.col(_POS) + 1).cast("long"))
        .drop(_PID, _POS, "__offset")
    )


def max_key(df: DataFrame | None, key_name: str) -> int:
    """Largest key in ``df`` (0 when absent or empty): the start for new keys."""
    if df is None:
        return 0
    value = df.agg(F.max(key_name)).first()[0]
    return int(value) if value is not None else 0
