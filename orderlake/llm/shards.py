"""Shards of equal size by vector bin packing.

Documents with the same text are placed together. Each group is a vector of
three shares of one shard's capacity: bytes, words and rows. Groups are placed
from the largest to the smallest, each on the shard where the dot product of
its vector with the shard's residual capacity is highest, so a group goes where
there is most room of what it needs.

Only a bounded list is packed one by one. Groups above ``1 / GRAIN`` of a shard
are listed themselves, and there are at most ``3 * GRAIN`` of them per shard;
all others are first gathered by hash into bundles of three graded sizes, whose
smallest ones level the shards at the end. A group larger than a shard is split.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.common import checkpointed, running_total, word_count
from orderlake.session import scratch_path

GRAIN = 64
PIECES = 8  # parts of one shard's size that an oversized group is cut into
# What is balanced, and how much each counts in the dot product. Bytes come
# first: small documents, placed last, then level the shards' sizes.
SIZES = {"size": 1.0, "words": 0.2, "n_rows": 0.05}


def pack(vectors: np.ndarray, shards: int) -> np.ndarray:
    """Shard of every row of ``vectors`` (shares of a shard's capacity)."""
    residual = np.ones((shards, vectors.shape[1])) * list(SIZES.values())
    placed = np.zeros(len(vectors), np.int64)
    for i in np.argsort(-vectors.max(axis=1), kind="stable"):
        placed[i] = np.argmax(residual @ vectors[i])
        residual[placed[i]] -= vectors[i] * list(SIZES.values())
    return placed


def _numbered(docs: DataFrame, text: str, overhead: int, row: Column) -> DataFrame:
    """``row`` with what packing needs to know, and a number ``n`` of its own."""
    return docs.select(
        row.alias("row"),
        (F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + overhead).alias("size"),
        word_count(F.col(text)).alias("words"),
        F.xxhash64(text).alias("group"),
        F.monotonically_increasing_id().alias("n"),
    )


def _placed(rows: DataFrame, shards: int) -> DataFrame:
    """``rows`` (stored, as ``_numbered`` makes them) with their ``shard`` and ``slot``."""
    spark = rows.sparkSession
    totals = rows.agg(F.sum("size"), F.sum("words"), F.count("*")).first()
    if not totals[2]:
        return rows.withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("long")})
    capacity = np.maximum(np.array(totals, float), 1) / shards
    sums = [F.sum("size").alias("size"), F.sum("words").alias("words"), F.count("*").alias("n_rows")]

    share = F.greatest(*[F.col(c) / F.lit(float(k)) for c, k in zip(SIZES, capacity)])
    large = rows.groupBy("group").agg(*sums).withColumn("share", share).where(F.col("share") > 1 / GRAIN)
    pieces = F.when(F.col("share") > 1, F.ceil(F.col("share") * PIECES)).otherwise(1).cast("int")
    listed = checkpointed(large.select("group", pieces.alias("pieces")))

    # Hash shares: 15/16 of the small groups in coarse bundles, then finer ones.
    draw, bundle = F.pmod(F.xxhash64("group", F.lit("grade")), F.lit(256)), F.xxhash64("group", F.lit("bundle"))
    grade = F.when(draw < 240, -1).when(draw < 255, -2).otherwise(-3)
    units = rows.join(F.broadcast(listed), "group", "left").withColumns({
        "unit": F.when(F.col("pieces").isNotNull(), F.col("group")).otherwise(F.pmod(bundle, F.lit(shards * GRAIN))),
        "part": F.coalesce(F.pmod(F.xxhash64("n"), F.col("pieces")), grade).cast("int"),
    })
    sized = units.groupBy("unit", "part").agg(*sums).orderBy("unit", "part").toPandas()
    sized["shard"] = pack(sized[list(SIZES)].to_numpy(float) / capacity, shards)
    homes = F.broadcast(spark.createDataFrame(pa.Table.from_pandas(sized[["unit", "part", "shard"]].astype({"shard": "int32"}))))
    placed = units.join(homes, ["unit", "part"]).select("row", "size", "n", "shard")
    # Ordered by a hash of the number, so that copies of a document don't stand together.
    return running_total(placed, "shard", F.xxhash64("n"), "n", F.lit(1), "slot").withColumn("slot", F.col("slot").cast("long"))


def assign_shards(
    docs: DataFrame, shards: int, id: str = "doc_id", text: str = "text", overhead: int = 16
) -> DataFrame:
    """Put every document into one of ``shards`` shards of nearly equal bytes,
    words and rows.

    Returns one row per document: its id, ``size`` (UTF-8 bytes plus
    ``overhead``; null counts as no bytes), ``text_crc32`` (null for a null
    text), ``shard`` (from 0) and ``slot``, its place in the shard, gapless from
    0 in a shuffled order. Ids may be null or repeated: every row has its own
    slot. An empty table gives no rows.
    """
    row = F.struct(F.col(id).alias("id"), F.crc32(text).alias("text_crc32"))
    placed = _placed(checkpointed(_numbered(docs, text, overhead, row)), shards)
    return placed.select(F.col("row.id").alias(id), "size", "row.text_crc32", "shard", "slot")


def shard_documents(docs: DataFrame, shards: int, text: str = "text", overhead: int = 16) -> DataFrame:
    """``docs`` with the columns ``shard`` and ``slot`` of ``assign_shards``.

    Rows of a shard stand together. Columns already named ``shard`` or ``slot`` are
    replaced. The rows are stored once, in the checkpoint folder, to keep their numbers.
    """
    columns = [c for c in docs.columns if c not in ("shard", "slot")]
    path = scratch_path(docs.sparkSession, "numbered")
    _numbered(docs, text, overhead, F.struct(*[F.col(f"`{c}`") for c in columns])).write.parquet(path)
    return _placed(docs.sparkSession.read.parquet(path), shards).select("row.*", "shard", "slot")
