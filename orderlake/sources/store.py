"""The order document store: a versioned, partitioned Parquet table.

Layout under the store folder::

    data/version=<v>/purchase_month=<yyyyMM>/id_bucket=<n>/part-*.parquet
    commits/<v>/part-*.txt    the committed version's partition folders
    latest/part-*.txt         name of the newest committed version

A version is a list of partition folders. A full reload writes every
partition anew; an upsert rewrites only the folders it touches and lists the
others of the previous version unchanged. A month starts as one folder, bucket 1.
Upserts split it by the hash of the document id once it has grown large. The bucket
number tells the split: of ``n`` buckets, a power of two, bucket ``n + r`` holds the
hashes with remainder ``r``. Writing a
version never changes the folders another version lists, and a version is
visible only once its commit is written, so a load that stops midway leaves
the previous store readable and never exposes a partial one. While the
``latest`` pointer itself is being replaced, readers fall back to the
newest commit. Version names start with a zero-padded clock reading, so the
newest version has the greatest name.

Inside a partition, documents are range-clustered by status, state, categories
and city, so the filters that Parquet receives skip row groups and pages by
their min/max statistics, and month filters prune whole folders. Parquet keeps
no usable statistics for list elements, so the least and greatest category of a
document's lines are stored as plain columns. Most orders have a single line:
sorting by both keeps documents with a wide range of categories together.
"""

from __future__ import annotations

import dataclasses
import time
import uuid
from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from orderlake.schemas import DOCUMENT_COLUMNS, DOCUMENT_SCHEMA
from orderlake.session import empty_frame, literal_rows

PARTITION_COLUMN = "purchase_month"
BUCKET_COLUMN = "id_bucket"
VERSION_COLUMN = "version"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
CATEGORY_LOW, CATEGORY_HIGH = "category_low", "category_high"
STORE_SCHEMA = StructType(
    DOCUMENT_SCHEMA.fields
    + [
        StructField(CATEGORY_LOW, StringType(), True),
        StructField(CATEGORY_HIGH, StringType(), True),
        StructField(VERSION_COLUMN, StringType(), True),
        StructField(PARTITION_COLUMN, IntegerType(), True),
        StructField(BUCKET_COLUMN, IntegerType(), True),
    ]
)
CLUSTER_COLUMNS = (
    "order.status", "customer.state", CATEGORY_LOW, CATEGORY_HIGH, "customer.city", "order.purchase_timestamp"
)
# Ids are random text: zstd stores them in about half the space that snappy needs.
COMPRESSION = "zstd"
_HEADER = "#"


@dataclasses.dataclass(frozen=True)
class WrittenVersion:
    """A version folder as written: its rows and partition folders."""

    version: str
    rows: int
    partitions: tuple[str, ...]


def purchase_month(ts: Column) -> Column:
    """Partition value of a purchase time: yyyyMM as an int, null for null."""
    return (F.year(ts) * 100 + F.month(ts)).cast("int")


def new_version() -> str:
    """A fresh version name that sorts after every earlier one."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def _root(store: str) -> str:
    return store.rstrip("/")


def id_bucket(id: Column, split: Column | int) -> Column:
    """Bucket of a document id in a month split into ``split`` buckets."""
    split = F.lit(split).cast("long")
    return split.bitwiseOR(F.xxhash64(id).bitwiseAND(split - 1)).cast("int")


def split_of(bucket: int) -> int:
    """Into how many buckets a month was split when ``bucket`` was written."""
    return 1 << (bucket.bit_length() - 1)


def partition_folder(version: str, month: int | None, bucket: int) -> str:
    """Folder of one month's bucket in a version, relative to ``<store>/data``."""
    value = NULL_PARTITION if month is None else str(month)
    return f"{VERSION_COLUMN}={version}/{PARTITION_COLUMN}={value}/{BUCKET_COLUMN}={bucket}"


def place_of(folder: str) -> tuple[int | None, int]:
    """Month and bucket of a partition folder."""
    month, bucket = (part.split("=")[1] for part in folder.split("/")[-2:])
    return None if month == NULL_PARTITION else int(month), int(bucket)


def _observed(observation: Observation) -> dict:
    try:
        return observation.get
    except Py4JJavaError:
        return {}


def write_version(
    docs: DataFrame, store: str, version: str, splits: Mapping[int | None, int] | None = None
) -> WrittenVersion:
    """Write ``docs`` as the uncommitted folder of ``version``.

    ``splits`` says into how many buckets a month is divided, by default one.
    Rows and the folders written are observed during the write itself.
    """
    month = F.col(PARTITION_COLUMN)
    split = [F.when(month.eqNullSafe(F.lit(m)), F.lit(n)) for m, n in (splits or {}).items() if n > 1]
    cluster = [month, F.col(BUCKET_COLUMN)] + [F.col(c) for c in CLUSTER_COLUMNS]
    metrics_of = (
        F.count(F.lit(1)).alias("rows"),
        F.collect_set(F.struct(F.coalesce(month, F.lit(0)).alias("month"), BUCKET_COLUMN)).alias("places"),
    )
    seen = Observation(f"write-{version}")
    laid_out = (
        docs.select(*DOCUMENT_COLUMNS)
        .withColumn(CATEGORY_LOW, F.array_min("items.product_category"))
        .withColumn(CATEGORY_HIGH, F.array_max("items.product_category"))
        .withColumn(PARTITION_COLUMN, purchase_month(F.col("order.purchase_timestamp")))
        .withColumn(BUCKET_COLUMN, id_bucket(F.col("_id"), F.coalesce(*split, F.lit(1))))
        .repartitionByRange(*cluster)
        .sortWithinPartitions(*cluster)
        .observe(seen, *metrics_of)
    )
    spark, path = docs.sparkSession, f"{_root(store)}/data/{VERSION_COLUMN}={version}"
    laid_out.write.mode("errorifexists").partitionBy(PARTITION_COLUMN, BUCKET_COLUMN).parquet(
        path, compression=COMPRESSION
    )
    metrics = _observed(seen)
    if not metrics:
        # An empty input is dropped from the plan with its observation; so that
        # full data is never taken for empty, the written files decide.
        files = spark.read.schema(STORE_SCHEMA).parquet(path)
        metrics = files.agg(*metrics_of).first().asDict()
    places = sorted(metrics["places"])
    folders = tuple(partition_folder(version, month or None, bucket) for month, bucket in places)
    return WrittenVersion(version, int(metrics["rows"]), folders)


def commit_version(spark: SparkSession, store: str, version: str, partitions: tuple[str, ...]) -> None:
    """Make ``version``, made of ``partitions``, the store's visible contents."""
    lines = [(_HEADER + version,)] + [(p,) for p in partitions]
    literal_rows(spark, lines, "value string").coalesce(1).write.mode("errorifexists").text(
        f"{_root(store)}/commits/{version}"
    )
    literal_rows(spark, [(version,)], "value string").coalesce(1).write.mode("overwrite").text(
        f"{_root(store)}/latest"
    )


def write_documents(docs: DataFrame, store: str) -> str:
    """Replace the whole store with ``docs``; returns the committed version.

    Nothing of the previous contents stays visible. Earlier versions stay on
    disk for readers still using them; removing them is left to the
    operator's retention policy.
    """
    written = write_version(docs, store, new_version())
    commit_version(docs.sparkSession, store, written.version, written.partitions)
    return written.version


def current_version(spark: SparkSession, store: str) -> str | None:
    """Name of the newest committed version, or None for an empty store."""
    try:
        row = spark.read.text(f"{_root(store)}/latest").first()
        if row is not None:
            return row["value"]
    except AnalysisException:
        pass
    try:
        heads = spark.read.option("recursiveFileLookup", True).text(f"{_root(store)}/commits")
        row = heads.where(F.col("value").startswith(_HEADER)).agg(F.max("value").alias("v")).first()
    except AnalysisException:
        return None
    return None if row is None or row["v"] is None else row["v"][len(_HEADER):]


def current_partitions(
    spark: SparkSession, store: str, version: str | None = None
) -> tuple[str | None, list[str]]:
    """``version``, by default the newest committed one, and the partition
    folders it lists."""
    version = version or current_version(spark, store)
    if version is None:
        return None, []
    lines = spark.read.text(f"{_root(store)}/commits/{version}").collect()
    return version, sorted(r["value"] for r in lines if not r["value"].startswith(_HEADER))


def read_partitions(spark: SparkSession, store: str, partitions: list[str]) -> DataFrame:
    """Documents of the listed partition folders, with version, month and bucket."""
    if not partitions:
        return empty_frame(spark, STORE_SCHEMA)
    base = f"{_root(store)}/data"
    return (
        spark.read.schema(STORE_SCHEMA)
        .option("basePath", base)
        .parquet(*[f"{base}/{p}" for p in partitions])
        .select(*[f.name for f in STORE_SCHEMA.fields])
    )


def read_documents(
    spark: SparkSession, store: str, with_partition: bool = False, version: str | None = None
) -> DataFrame:
    """Read the committed documents with the declared document schema, of the
    newest version or of the one named ``version``.

    An empty or missing store reads as zero rows with the same columns.
    ``with_partition`` keeps the columns that only serve pruning: the purchase
    month and the least and greatest category.
    """
    _, partitions = current_partitions(spark, store, version)
    docs = read_partitions(spark, store, partitions)
    keep = DOCUMENT_COLUMNS + ([PARTITION_COLUMN, CATEGORY_LOW, CATEGORY_HIGH] if with_partition else [])
    return docs.select(*keep)


def _timestamp_text(ts: F.Column) -> F.Column:
    """Zone-free ISO text: ``yyyy-MM-ddTHH:mm:ss``, with micro-seconds only
    when the value has a fraction of a second."""
    # A cast never goes through the session time zone, unlike date_format.
    text = F.replace(ts.cast("string"), F.lit(" "), F.lit("T"))
    return F.when(text.contains("."), F.rpad(text, 26, "0")).otherwise(text)


def export_jsonl(docs: DataFrame, path: str) -> None:
    """Write documents as JSON Lines: one object per order, nulls kept.

    Every key is written, nulls as ``null`` and empty lists as ``[]``;
    timestamps are zone-free text ``yyyy-MM-ddTHH:mm:ss``.
    """
    order_fields = [f.name for f in DOCUMENT_SCHEMA["order"].dataType.fields]
    order = F.struct(
        *[
            (F.col(f"order.{n}") if n == "status" else _timestamp_text(F.col(f"order.{n}"))).alias(n)
            for n in order_fields
        ]
    )
    (
        docs.select("_id", F.when(F.col("order").isNotNull(), order).alias("order"),
                    "customer", "items", "payments")
        .write.mode("errorifexists")
        .option("ignoreNullFields", False)
        .json(path)
    )


def read_jsonl(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines documents back with the document schema."""
    return spark.read.schema(DOCUMENT_SCHEMA).json(path)
