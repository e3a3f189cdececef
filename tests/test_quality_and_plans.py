"""Integrity checks, the missing-value profile, store layout and plan shape."""

import contextlib
import datetime as dt
import glob
import io
import json
import os

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from orderlake.operators.documents import build_documents
from orderlake.plans.store_ops import select_orders, upsert_documents
from orderlake.sources.raw import RAW_TABLE_FILES, load_all_raw, read_raw
from orderlake.sources.store import (
    read_documents,
    read_partitions,
    write_documents,
)


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_category_filter_skips_row_groups(spark, tmp):
    # made-up documents of one month: 40 categories, a tenth with a second line
    line = lambda c: F.struct(F.lit(1).alias("order_item_id"), F.lit("p").alias("product_id"),
                              F.format_string("c%02d", c).alias("product_category"),
                              F.lit(1.0).alias("price"), F.lit(1.0).alias("freight_value"))
    first, second = F.col("id") % 40, (F.col("id") * 7) % 40
    docs = spark.range(40_000).select(
        F.sha2(F.col("id").cast("string"), 256).alias("_id"),
        F.struct(F.lit("delivered").alias("status"), *[
            F.lit("2022-01-05 10:00:00").cast("timestamp_ntz").alias(n)
            for n in ("purchase_timestamp", "approved_at", "delivered_customer_date", "estimated_delivery_date")
        ]).alias("order"),
        F.struct(F.lit("a").alias("id"), F.lit("u").alias("unique_id"), F.lit(1).alias("zip_code_prefix"),
                 F.lit("City").alias("city"), F.lit("SP").alias("state")).alias("customer"),
        F.when(F.col("id") % 10 == 0, F.array(line(first), line(second))).otherwise(F.array(line(first))).alias("items"),
        F.expr("cast(array() as array<struct<payment_sequential:int,payment_type:string,"
               "payment_installments:int,payment_value:double>>)").alias("payments"),
    )
    block = "parquet.block.size"
    hadoop = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop.set(block, str(64 * 1024))
    try:
        write_documents(docs, tmp + "/store")
    finally:
        hadoop.unset(block)
    may_match = []
    for path in glob.glob(tmp + "/store/data/**/*.parquet", recursive=True):
        meta = pq.ParquetFile(path).metadata
        for i in range(meta.num_row_groups):
            group = meta.row_group(i)
            stats = {c["path_in_schema"]: c["statistics"] for c in group.to_dict()["columns"]}
            may_match.append(stats["category_low"]["min"] <= "c20" <= stats["category_high"]["max"])
    assert len(may_match) >= 10
    assert sum(may_match) <= len(may_match) / 2
    picked = select_orders(spark, tmp + "/store", category="c20")
    assert picked.count() == docs.where(F.array_contains("items.product_category", "c20")).count()
