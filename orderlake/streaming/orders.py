"""Streaming jobs over the orders feed alone.

* ``dedupe_orders``: pass each order id downstream once; seen ids live in
  the state store (sharded by id over the shuffle partitions), so they
  survive restarts.
* ``delivery_alerts``: stateless filter of late deliveries, deduplicated
  on (order, delay).
* ``hourly_orders``: distinct orders per purchase hour in event-time
  windows closed by a watermark; rows later than the allowance are dropped.
* ``latest_order_status``: the furthest lifecycle status seen per order.
* ``watch_open_orders``: open orders with their promised date, taken back
  when a later row closes them, to list those overdue on any day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.cleaning import ntz_literal, parse_timestamp
from orderlake.functions.money import MILLIS_PER_DAY, as_utc_instant, ms_between
from orderlake.streaming.feeds import read_feed, run_available

# Order lifecycle ranks: a re-sent row replaces the current status only when
# its status is at least as far along.
STATUS_RANK = {
    "created": 0,
    "approved": 1,
    "invoiced": 2,
    "processing": 3,
    "shipped": 4,
    "delivered": 5,
    "unavailable": 5,
    "canceled": 5,
}
CLOSED_STATUSES = ("delivered", "canceled", "unavailable")


def dedupe_orders(spark: SparkSession, orders_path: str, sink: str, checkpoint: str) -> None:
    """Append each order id's first arriving row to the ``sink`` Parquet folder."""
    orders = read_feed(spark, orders_path, "orders")
    writer = orders.dropDuplicates(["order_id"]).writeStream.format("parquet").option("path", sink)
    run_available(writer, checkpoint)


def delivery_alerts(
    spark: SparkSession, orders_path: str, sink: str, checkpoint: str, days: float = 7.0
) -> None:
    """Append one alert per (order, delay) for deliveries over ``days`` late."""
    orders = read_feed(spark, orders_path, "orders")
    delivered = parse_timestamp(F.col("order_delivered_customer_date"))
    promised = parse_timestamp(F.col("order_estimated_delivery_date"))
    alerts = (
        orders.select(
            "order_id", (ms_between(promised, delivered) / MILLIS_PER_DAY).alias("delay_days")
        )
        .where(F.col("delay_days") > days)
        .dropDuplicates(["order_id", "delay_days"])
    )
    run_available(alerts.writeStream.format("parquet").option("path", sink), checkpoint)


def _as_wall_clock(instant: Column) -> Column:
    """The zone-free time whose UTC reading is ``instant``; the inverse of
    ``as_utc_instant``."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch)


def hourly_orders(
    spark: SparkSession, orders_path: str, sink: str, checkpoint: str, lateness: str = "2 hours"
) -> None:
    """Append distinct orders per purchase hour once each window closes.

    The watermark trails the latest purchase time seen by ``lateness``; rows
    older than it are dropped, and a window is written once the watermark
    passes its end.
    """
    orders = read_feed(spark, orders_path, "orders").select(
        "order_id", as_utc_instant(parse_timestamp(F.col("order_purchase_timestamp"))).alias("ts")
    ).where(F.col("ts").isNotNull())
    counts = (
        orders.withWatermark("ts", lateness)
        .dropDuplicatesWithinWatermark(["order_id"])
        .groupBy(F.window("ts", "1 hour"))
        .agg(F.count(F.lit(1)).alias("orders"))
        .select(
            _as_wall_clock(F.col("window.start")).alias("hour_start"),
            _as_wall_clock(F.col("window.end")).alias("hour_end"),
            "orders",
        )
    )
    writer = counts.writeStream.outputMode("append").format("parquet").option("path", sink)
    run_available(writer, checkpoint)


def latest_order_status(spark: SparkSession, orders_path: str, sink: str, checkpoint: str) -> None:
    """Keep the furthest status per order; each micro-batch's changed orders
    are written under their batch id, so replays overwrite, never duplicate."""
    ranks = F.create_map(*[x for k, v in STATUS_RANK.items() for x in (F.lit(k), F.lit(v))])
    orders = read_feed(spark, orders_path, "orders")
    rows = orders.select(
        "order_id",
        "order_status",
        F.coalesce(ranks[F.col("order_status")], F.lit(-1)).alias("rank"),
        parse_timestamp(F.col("order_delivered_customer_date")).alias("delivered"),
    )
    best = F.max(F.struct("rank", F.col("delivered").isNotNull().alias("has_delivery"), "order_status"))
    latest = rows.groupBy("order_id").agg(best.alias("b")).select(
        "order_id", F.col("b.order_status").alias("status"), F.col("b.rank").alias("rank")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    run_available(latest.writeStream.outputMode("update").foreachBatch(write), checkpoint)


def read_latest_order_status(spark: SparkSession, sink: str) -> DataFrame:
    """Current status per order: its row from the latest batch that changed it."""
    updates = spark.read.schema("order_id string, status string, rank int, batch long").parquet(sink)
    newest = F.max_by(F.struct("status", "rank"), "batch")
    return updates.groupBy("order_id").agg(newest.alias("s")).select(
        "order_id", "s.status", "s.rank"
    )


def watch_open_orders(spark: SparkSession, orders_path: str, sink: str, checkpoint: str) -> None:
    """Keep what the list of overdue orders needs, as order rows arrive.

    The state of an order is its latest promised date and whether any of its rows
    closed it, so neither the order of the rows nor repeats matter. Each
    micro-batch writes the orders it changed under its id, and a replayed batch
    overwrites its own rows. An order that no row has shown open is never
    written; one that was open is written again when it closes.
    """
    delivered = parse_timestamp(F.col("order_delivered_customer_date")).isNotNull()
    closed = delivered | F.coalesce(F.col("order_status").isin(*CLOSED_STATUSES), F.lit(False))
    rows = read_feed(spark, orders_path, "orders").select(
        "order_id", parse_timestamp(F.col("order_estimated_delivery_date")).alias("promised"), closed.alias("closed")
    )
    state = rows.groupBy("order_id").agg(
        F.max("promised").alias("promised_date"), F.max("closed").alias("closed"), F.min("closed").alias("never_open")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        seen_open = batch.where(~F.col("never_open")).select("order_id", "promised_date", "closed")
        seen_open.write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    run_available(state.writeStream.outputMode("update").foreachBatch(write), checkpoint)


def read_overdue_orders(spark: SparkSession, sink: str, as_of: dt.datetime) -> DataFrame:
    """Open orders whose promised date lies before ``as_of``, with the days since."""
    schema = "order_id string, promised_date timestamp_ntz, closed boolean, batch long"
    newest = F.max_by(F.struct("promised_date", "closed"), "batch")
    now = spark.read.schema(schema).parquet(sink).groupBy("order_id").agg(newest.alias("now")).select("order_id", "now.*")
    overdue = ms_between(F.col("promised_date"), ntz_literal(as_of)) / MILLIS_PER_DAY
    return now.where(~F.col("closed") & (F.col("promised_date") < ntz_literal(as_of))).select(
        "order_id", "promised_date", overdue.alias("days_overdue")
    )


def read_parquet_sink(spark: SparkSession, sink: str, schema: str) -> DataFrame:
    """Rows committed to a streaming Parquet sink (empty when none)."""
    return spark.read.schema(schema).parquet(sink)
