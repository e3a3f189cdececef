"""Scans of the five raw order tables.

Each scan finds its columns by name (extra columns are ignored, order does not
matter), turns missing-value tokens in text columns into nulls and applies the
declared type. Parquet and CSV exports are both supported; CSV is read as text
with a header, ``""`` as the quote escape, and cast afterwards, so a column is
never matched by position.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from orderlake.functions import duckdb_sql
from orderlake.functions.cleaning import null_missing_tokens, parse_zip_prefix
from orderlake.schemas import ORDER_HANDOVER_SCHEMA, ORDER_PROGRESS_SCHEMA, RAW_SCHEMAS, SELLER_LINES_SCHEMA

# File name (without extension) of each raw table inside an export folder.
RAW_TABLE_FILES = {
    "orders": "shop_orders",
    "order_items": "order_items",
    "customers": "customers",
    "products": "products",
    "payments": "payments",
}

_TEXT_TO_TYPE = {"customer_zip_code_prefix": parse_zip_prefix}


def read_raw(
    spark: SparkSession, path: str, fmt: str = "parquet", multiline: bool = False
) -> DataFrame:
    """Read one raw export file or folder as it is stored."""
    if fmt == "csv":
        return (
            spark.read.option("header", True)
            .option("escape", '"')
            .option("multiLine", multiline)
            .option("inferSchema", False)
            .csv(path)
        )
    return spark.read.format(fmt).load(path)


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select ``schema``'s columns by name and give them their declared types.

    Text values equal to a missing token become null. Text headed for a
    numeric column is read with ``try_cast`` (junk becomes null); the zip prefix
    accepts digits only.
    """
    source_types = {f.name.lower(): f.dataType for f in df.schema.fields}
    columns = []
    for field in schema.fields:
        value = F.col(field.name)
        is_text = isinstance(source_types.get(field.name.lower()), StringType)
        if is_text:
            value = null_missing_tokens(value)
        if field.name in _TEXT_TO_TYPE:
            value = _TEXT_TO_TYPE[field.name](value.cast("string"))
        elif isinstance(field.dataType, StringType):
            value = value.cast("string")
        elif is_text:
            value = value.try_cast(field.dataType)
        else:
            value = value.cast(field.dataType)
        columns.append(value.alias(field.name))
    return df.select(*columns)


def _table_path(raw_dir: str, table: str, fmt: str) -> str:
    return os.path.join(raw_dir, f"{RAW_TABLE_FILES[table]}.{fmt}")


def scan_table(
    spark: SparkSession, raw_dir: str, table: str, fmt: str = "parquet"
) -> DataFrame:
    """Scan one of the five raw tables of an export folder into its schema."""
    return conform(read_raw(spark, _table_path(raw_dir, table, fmt), fmt), RAW_SCHEMAS[table])


def scan_orders(spark: SparkSession, raw_dir: str, fmt: str = "parquet") -> DataFrame:
    """Orders, timestamps still text."""
    return scan_table(spark, raw_dir, "orders", fmt)


def scan_order_items(spark: SparkSession, raw_dir: str, fmt: str = "parquet") -> DataFrame:
    """Order lines: id, line number, product, price and freight."""
    return scan_table(spark, raw_dir, "order_items", fmt)


def scan_customers(spark: SparkSession, raw_dir: str, fmt: str = "parquet") -> DataFrame:
    """Accounts, with the zip prefix as an integer and text otherwise untouched."""
    return scan_table(spark, raw_dir, "customers", fmt)


def scan_products(spark: SparkSession, raw_dir: str, fmt: str = "parquet") -> DataFrame:
    """Catalogue: product id and category only."""
    return scan_table(spark, raw_dir, "products", fmt)


def scan_seller_lines(spark: SparkSession, raw_dir: str, fmt: str = "parquet") -> DataFrame:
    """Order lines with their seller and shipping deadline (still text)."""
    path = _table_path(raw_dir, "order_items", fmt)
    return conform(read_raw(spark, path, fmt), SELLER_LINES_SCHEMA)


def scan_order_handover(spark: SparkSession, raw_dir: str, fmt: str = "parquet") -> DataFrame:
    """Order rows with purchase, approval and carrier hand-over text."""
    path = _table_path(raw_dir, "orders", fmt)
    return conform(read_raw(spark, path, fmt), ORDER_HANDOVER_SCHEMA)


def scan_order_progress(spark: SparkSession, raw_dir: str, fmt: str = "parquet") -> DataFrame:
    """Order rows with their status and the text of every time, carrier hand-over included."""
    path = _table_path(raw_dir, "orders", fmt)
    return conform(read_raw(spark, path, fmt), ORDER_PROGRESS_SCHEMA)


def scan_payments(spark: SparkSession, raw_dir: str, fmt: str = "parquet") -> DataFrame:
    """Payments of orders."""
    return scan_table(spark, raw_dir, "payments", fmt)


def load_all_raw(spark: SparkSession, raw_dir: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """The ETL's input bundle: all five scans under their fixed names."""
    return {table: scan_table(spark, raw_dir, table, fmt) for table in RAW_TABLE_FILES}


def raw_row_counts(raw: dict[str, DataFrame]) -> DataFrame:
    """One row per bundle table: ``table_name``, ``row_count`` (repeats included)."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in raw.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# DuckDB statements of the scans over the stored tables.
SCAN_ORDERS_SQL = duckdb_sql.SCANNED_ORDERS
SCAN_ORDER_ITEMS_SQL = duckdb_sql.SCANNED_ITEMS
SCAN_CUSTOMERS_SQL = duckdb_sql.SCANNED_CUSTOMERS
SCAN_PRODUCTS_SQL = duckdb_sql.SCANNED_PRODUCTS
SCAN_PAYMENTS_SQL = duckdb_sql.SCANNED_PAYMENTS
LOAD_ALL_RAW_SQL = """
SELECT 'orders' AS table_name, COUNT(*) AS row_count FROM shop_orders
UNION ALL SELECT 'order_items', COUNT(*) FROM order_items
UNION ALL SELECT 'customers', COUNT(*) FROM customers
UNION ALL SELECT 'products', COUNT(*) FROM products
UNION ALL SELECT 'payments', COUNT(*) FROM payments"""
