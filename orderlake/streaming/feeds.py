"""Stream readers for the raw tables and helpers to run a query to the end of
the available input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from orderlake.functions.cleaning import parse_timestamp
from orderlake.schemas import RAW_SCHEMAS
from orderlake.sources.raw import conform


def _text(*names: str) -> list[StructField]:
    return [StructField(n, StringType(), True) for n in names]


# Columns read from each feed, with their stored types (file streams need a
# schema up front). Extra stored columns are simply not read.
FEED_SCHEMAS = {
    "orders": StructType(_text(*RAW_SCHEMAS["orders"].fieldNames())),
    "customers": StructType(_text(*RAW_SCHEMAS["customers"].fieldNames())),
    "products": StructType(_text("product_id", "product_category_name")),
    "order_items": StructType(
        _text("order_id")
        + [StructField("order_item_id", IntegerType(), True)]
        + _text("product_id")
        + [StructField("price", DoubleType(), True), StructField("freight_value", DoubleType(), True)]
    ),
    "payments": StructType(
        _text("order_id")
        + [StructField("payment_sequential", IntegerType(), True)]
        + _text("payment_type")
        + [
            StructField("payment_installments", IntegerType(), True),
            StructField("payment_value", DoubleType(), True),
        ]
    ),
}


def read_feed(
    spark: SparkSession, path: str, table: str, fmt: str = "parquet", max_files: int | None = None
) -> DataFrame:
    """A raw table as a stream, scanned into its declared schema.

    ``path`` is a folder (or glob) that new files of the feed arrive in.
    """
    reader = spark.readStream.schema(FEED_SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if fmt == "csv":
        reader = reader.option("header", True).option("escape", '"')
    return conform(reader.format(fmt).load(path), RAW_SCHEMAS[table])


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Run a stream over all input available now, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def purchase_date(col: str = "order_purchase_timestamp") -> F.Column:
    """Calendar date of a purchase-time text, null when it does not parse."""
    return F.to_date(parse_timestamp(F.col(col)))
