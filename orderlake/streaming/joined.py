"""Streaming jobs that join two feeds arriving in any relative order.

Orders are passed on once per id (or id and purchase day) and joined, stream to
stream, with their lines or payments. The join's state keeps both sides, so a
child meets its order whichever arrives first, and each meeting is emitted
once. Every micro-batch's rows are summed per report group (purchase day,
payment type) before they are written under the micro-batch's id, so a
replayed batch overwrites its own totals and each batch adds at most one row
per group to the sink. The result is the sum of the batch totals per group.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.session import empty_frame
from orderlake.streaming.feeds import purchase_date, read_feed, run_available


def _batch_totals(sink: str, key: str, *measures: str):
    """foreachBatch writer: the batch's contributions summed per ``key``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        totals = batch.groupBy(key).agg(*[F.sum(m).alias(m) for m in measures])
        totals.write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    return write


def _read_totals(spark: SparkSession, sink: str, schema: str) -> DataFrame:
    """Every batch's totals in ``sink``; none before the first batch ran."""
    try:
        return spark.read.schema(schema).parquet(sink)
    except AnalysisException:
        return empty_frame(spark, schema)


# --- orders and lines per purchase day -------------------------------------------

_DAILY_OUT = "purchase_date string, orders long, lines long"


def daily_orders(
    spark: SparkSession, orders_path: str, items_path: str, sink: str, checkpoint: str
) -> None:
    """Maintain orders and lines per purchase day as both feeds arrive.

    An order counts once under each distinct purchase date its rows carry;
    its lines count under each of those dates, whether they arrive before or
    after the order. Late rows are never dropped.
    """
    days = read_feed(spark, orders_path, "orders").select(
        "order_id", purchase_date().cast("string").alias("purchase_date")
    ).where("purchase_date is not null").dropDuplicates()
    lines = read_feed(spark, items_path, "order_items").select(F.col("order_id").alias("line_of"))
    placed = days.select("purchase_date", F.lit(1).alias("orders"), F.lit(0).alias("lines"))
    sold = days.join(lines, F.col("order_id") == F.col("line_of")).select(
        "purchase_date", F.lit(0).alias("orders"), F.lit(1).alias("lines")
    )
    deltas = placed.unionByName(sold)
    writer = deltas.writeStream.outputMode("append").foreachBatch(
        _batch_totals(sink, "purchase_date", "orders", "lines")
    )
    run_available(writer, checkpoint)


def read_daily_orders(spark: SparkSession, sink: str) -> DataFrame:
    return (
        _read_totals(spark, sink, _DAILY_OUT)
        .groupBy(F.col("purchase_date").cast("date").alias("purchase_date"))
        .agg(F.sum("orders").alias("orders"), F.sum("lines").alias("lines"))
    )


# --- payment mix over payments of known orders ------------------------------------

_MIX_OUT = "payment_type string, count long, cents long"


def payment_mix(
    spark: SparkSession, orders_path: str, payments_path: str, sink: str, checkpoint: str
) -> None:
    """Maintain payment counts and values per type, over payments whose order
    exists; payments that arrive first wait in the order's state.

    Values are carried as whole cents, so totals are exact.
    """
    known = read_feed(spark, orders_path, "orders").select("order_id").dropDuplicates()
    pays = read_feed(spark, payments_path, "payments").select(
        F.col("order_id").alias("payment_of"),
        "payment_type",
        F.coalesce(F.round(F.col("payment_value") * 100).cast("long"), F.lit(0)).alias("cents"),
    )
    deltas = known.join(pays, F.col("order_id") == F.col("payment_of")).select(
        "payment_type", F.lit(1).alias("count"), "cents"
    )
    writer = deltas.writeStream.outputMode("append").foreachBatch(
        _batch_totals(sink, "payment_type", "count", "cents")
    )
    run_available(writer, checkpoint)


def read_payment_mix(spark: SparkSession, sink: str) -> DataFrame:
    """The payment mix from the appended contributions, largest share first."""
    totals = (
        _read_totals(spark, sink, _MIX_OUT)
        .groupBy("payment_type")
        .agg(F.sum("count").alias("count"), F.sum("cents").alias("cents"))
    )
    return totals.select(
        "payment_type",
        "count",
        (F.col("cents") / 100.0).alias("total_value"),
        (F.lit(100.0) * F.col("count") / F.sum("count").over(Window.partitionBy())).alias(
            "percentage"
        ),
    ).orderBy(F.desc("percentage"), F.asc_nulls_last("payment_type"))
