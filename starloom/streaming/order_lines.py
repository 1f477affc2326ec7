"""Order lines as a stream: the sales fact and revenue per order day kept current.

Both come from one stream that reads order lines; everything else is static (orders with their
dimension keys are materialised once, so a micro-batch only joins against a prepared table). Lines
are classified exactly as the batch fact does it, so a late line, however late, lands on its
order's day.

Each micro-batch keeps the lines that no other batch has brought yet and publishes two parts
together: their fact rows, and what they add to each order day. A part is named by the stream's id
and the batch number. A replayed batch therefore replaces its own parts, while a new stream on the
same store adds to what is there: lines are neither lost nor counted twice.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom import config
from starloom.functions import date_key_to_date, money_sum
from starloom.operators.store import TableStore, new_run_id
from starloom.plans.fact import classify, fact_rows, keyed_orders, line_columns
from starloom.plans.fact_updates import key_set
from starloom.plans.schemas import SCHEMAS

FACT_PART = "fact_stream_part/"
DAILY_PART = "revenue_stream_part/"


def prepare_orders(store: TableStore, order_head: DataFrame, dims: dict[str, DataFrame],
                   run_date: _dt.date = config.DEFAULT_RUN_DATE) -> DataFrame:
    """Write the keyed orders once for the stream to join against; return them."""
    run_id = new_run_id()
    path, rows = store.write("stream_orders", keyed_orders(order_head, dims), run_id)
    store.publish([("stream_orders", path, rows)], run_date, run_id)
    return store.spark.read.parquet(path)


def _parts(store: TableStore, prefix: str, other_than: str = "") -> list[str]:
    return [e["path"] for name, e in store.current_entries().items() if name.startswith(prefix) and name != other_than]


def fact_batch_writer(
    store: TableStore,
    orders: DataFrame,
    dims: dict[str, DataFrame],
    checkpoint: str,
    run_date: _dt.date = config.DEFAULT_RUN_DATE,
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that adds each batch's new lines to the fact and to the daily sums."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = store.spark
        stream = spark.read.json(f"{checkpoint.rstrip('/')}/metadata").first()["id"]  # stays the same over restarts
        part = f"{stream}/{batch_id:010d}"
        arrived = lines = line_columns(batch)
        earlier = _parts(store, FACT_PART, other_than=FACT_PART + part)
        if earlier:
            known = spark.read.schema(SCHEMAS["fact_sales"]).parquet(*earlier).select("order_line")
            # Most lines are new, so only ids are shuffled to find those that came before.
            again = lines.select("order_line").join(known, "order_line", "left_semi").distinct().checkpoint()
            lines = lines.join(key_set(again), "order_line", "left_anti").select(lines.columns)
        facts = fact_rows(classify(lines, orders, dims, keys_from=arrived))
        run_id = new_run_id()
        path, rows = store.write(FACT_PART + part, facts, run_id)
        added = spark.read.schema(SCHEMAS["fact_sales"]).parquet(path).groupBy("date_key").agg(
            money_sum("total_amount").alias("revenue"),
            money_sum("margin_amount").alias("margin"),
            F.count(F.lit(1)).alias("lines"),
        )
        daily_path, days = store.write(DAILY_PART + part, added, run_id)
        store.publish([(FACT_PART + part, path, rows), (DAILY_PART + part, daily_path, days)], run_date, run_id)

    return write_batch


def start_fact_stream(
    line_stream: DataFrame,
    orders: DataFrame,
    dims: dict[str, DataFrame],
    store: TableStore,
    checkpoint: str,
    *,
    available_now: bool = True,
) -> StreamingQuery:
    """Start maintaining the sales fact and the daily revenue from a stream of order lines."""
    writer = line_stream.writeStream.foreachBatch(fact_batch_writer(store, orders, dims, checkpoint)).option(
        "checkpointLocation", checkpoint
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def streamed_fact(store: TableStore) -> DataFrame | None:
    """The fact maintained by the stream, one row per line; None before the first batch."""
    parts = _parts(store, FACT_PART)
    return store.spark.read.schema(SCHEMAS["fact_sales"]).parquet(*parts) if parts else None


def revenue_by_day(store: TableStore) -> DataFrame | None:
    """Revenue, margin and lines per order day over all batches; None before the first one."""
    parts = _parts(store, DAILY_PART)
    if not parts:
        return None
    return store.spark.read.parquet(*parts).groupBy(date_key_to_date(F.col("date_key")).alias("order_day")).agg(
        money_sum("revenue").alias("revenue"), money_sum("margin").alias("margin"), F.sum("lines").alias("lines")
    )


def line_stream(spark: SparkSession, landing_dir: str, schema, files_per_batch: int = 1) -> DataFrame:
    """Order lines arriving as parquet files in ``landing_dir``, oldest file first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )
