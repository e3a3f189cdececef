"""Operations on a document store: selective reads and upserts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.cleaning import ntz_literal
from orderlake.operators.changes import document_changes
from orderlake.schemas import DOCUMENT_COLUMNS
from orderlake.session import checkpoint_root
from orderlake.sources.store import (
    BUCKET_COLUMN,
    CATEGORY_HIGH,
    CATEGORY_LOW,
    PARTITION_COLUMN,
    commit_version,
    current_partitions,
    id_bucket,
    new_version,
    place_of,
    purchase_month,
    read_documents,
    read_partitions,
    split_of,
    write_version,
)

BUCKET_ROWS = 1_000_000  # documents, some hundred MB


def _month_key(ts: dt.datetime) -> int:
    return ts.year * 100 + ts.month


def select_orders(
    spark: SparkSession,
    store: str,
    status: str | None = None,
    state: str | None = None,
    city: str | None = None,
    category: str | None = None,
    purchased_from: dt.datetime | None = None,
    purchased_until: dt.datetime | None = None,
) -> DataFrame:
    """Stored documents meeting every given filter; no filter returns all.

    Comparisons are exact on the cleaned document values and a null field
    meets no filter. The purchase range is half-open, [from, until). The
    range also becomes a predicate on the month partition column, so only
    folders that can hold matches are listed and read; status, state, city
    and time reach the Parquet reader as pushed struct-field filters, and the
    category as filters on the document's least and greatest category.
    """
    docs = read_documents(spark, store, with_partition=True)
    cond = F.lit(True)
    part = F.col(PARTITION_COLUMN)
    ts = F.col("order.purchase_timestamp")
    if status is not None:
        cond = cond & (F.col("order.status") == F.lit(status))
    if state is not None:
        cond = cond & (F.col("customer.state") == F.lit(state))
    if city is not None:
        cond = cond & (F.col("customer.city") == F.lit(city))
    if purchased_from is not None:
        cond = cond & (ts >= ntz_literal(purchased_from)) & (part >= _month_key(purchased_from))
    if purchased_until is not None:
        last = purchased_until - dt.timedelta(microseconds=1)
        cond = cond & (ts < ntz_literal(purchased_until)) & (part <= _month_key(last))
    if category is not None:
        # Null in documents without lines, and in files written before these columns.
        low, high = F.col(CATEGORY_LOW), F.col(CATEGORY_HIGH)
        cond = cond & (low.isNull() | (low <= category)) & (high.isNull() | (high >= category))
        cond = cond & F.array_contains(F.col("items.product_category"), category)
    return docs.where(cond).select(*DOCUMENT_COLUMNS)


def upsert_documents(
    spark: SparkSession, store: str, new_docs: DataFrame, bucket_rows: int = BUCKET_ROWS, checkpointed: bool = False
) -> str:
    """Merge ``new_docs`` into the store by ``_id``: insert new ids, replace
    existing ones whole. Running the same merge twice changes nothing.

    ``new_docs`` must hold one document per ``_id``. Only the folders where a new
    document belongs, or that hold an old copy of a replaced one, are rewritten;
    the others carry over into the new version unchanged. A rewritten folder of
    more than ``bucket_rows`` documents is split by id, so later merges read and
    rewrite only the buckets that their ids fall in, whatever the month. Documents
    that the caller has ``checkpointed`` are not written to the checkpoint folder again.
    """
    _, partitions = current_partitions(spark, store)
    places = {folder: place_of(folder) for folder in partitions}
    splits: dict[int | None, int] = {}
    for month, bucket in places.values():
        splits[month] = max(splits.get(month, 1), split_of(bucket))
    # The new documents feed several queries (the folders they touch, then the
    # write); checkpointing them once keeps these from rebuilding them.
    fresh = new_docs.select(*DOCUMENT_COLUMNS).withColumn(
        PARTITION_COLUMN, purchase_month(F.col("order.purchase_timestamp"))
    )
    if not checkpointed:
        checkpoint_root(spark)
        fresh = fresh.checkpoint()
    # Where each id would be, for every split in use: at most a number per folder and split.
    used = sorted({1, *(split_of(bucket) for _, bucket in places.values())})
    homes = F.explode(F.array(*[id_bucket(F.col("_id"), n) for n in used])).alias(BUCKET_COLUMN)
    arriving = {
        (row[0], row[1]): row[2]
        for row in fresh.select(PARTITION_COLUMN, homes).groupBy(PARTITION_COLUMN, BUCKET_COLUMN).count().collect()
    }
    buckets = {bucket for _, bucket in arriving}
    possible = read_partitions(spark, store, [f for f, (_, bucket) in places.items() if bucket in buckets])
    replaced = fresh.select("_id", F.lit(True).alias("replaced"))
    held = (
        possible.join(replaced, "_id", "left").groupBy(PARTITION_COLUMN, BUCKET_COLUMN)
        .agg(F.count(F.lit(1)), F.count("replaced")).collect()
    )
    touched, staying = set(), set()
    for month, bucket, rows, old in held:
        if old or (month, bucket) in arriving:
            touched.add((month, bucket))
            if rows > old:
                staying.add((month, bucket))
            grown = split_of(bucket) * _split(rows - old + arriving.get((month, bucket), 0), bucket_rows)
            splits[month] = max(splits[month], grown)
    for (month, bucket), rows in arriving.items():
        if bucket == 1 and month not in splits:
            splits[month] = _split(rows, bucket_rows)

    # A folder whose documents are all replaced has nothing to carry over.
    carried = [folder for folder, place in places.items() if place in staying]
    kept = read_partitions(spark, store, carried).join(fresh.select("_id"), "_id", "left_anti")
    docs = kept.select(*DOCUMENT_COLUMNS).unionByName(fresh.select(*DOCUMENT_COLUMNS))
    written = write_version(docs, store, new_version(), splits)
    untouched = tuple(folder for folder, place in places.items() if place not in touched)
    commit_version(spark, store, written.version, untouched + written.partitions)
    return written.version


def _split(rows: int, bucket_rows: int) -> int:
    """The least power of two that divides ``rows`` into buckets of ``bucket_rows``."""
    return 1 << max(-(-rows // bucket_rows) - 1, 0).bit_length()


def store_changes(spark: SparkSession, store: str, since: str, until: str | None = None) -> DataFrame:
    """What changed between two committed versions, by default up to the newest one.

    Folders that the later version took over unchanged are not read.
    """
    _, before = current_partitions(spark, store, since)
    _, after = current_partitions(spark, store, until)
    shared = set(before) & set(after)
    old, new = (read_partitions(spark, store, [p for p in side if p not in shared]) for side in (before, after))
    return document_changes(old, new)
