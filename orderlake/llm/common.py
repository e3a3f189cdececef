"""Shared steps: checkpoints, word splitting and distributed running totals."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from orderlake.session import checkpoint_root

# A word is a run of characters other than ASCII white space. ``bytes.split()``
# without arguments cuts UTF-8 text at exactly the same places.
WORD = r"[^\x20\x09-\x0D]+"
LOWER_ASCII = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_SPACE = re.compile(rb"[ \t-\r]")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back from the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def word_count(text: Column) -> Column:
    """Number of words of ``text``; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def word_blocks(data: bytes, block: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of ``data`` in lists cut from about ``block`` bytes each.

    Keeps the memory for word objects bounded however long the text is.
    """
    start = 0
    while start < len(data):
        cut = _SPACE.search(data, start + block)
        end = cut.start() if cut else len(data)
        yield data[start:end].split()
        start = end


def running_total(
    df: DataFrame, key: str, spread: Column, tie: str, value: Column, out: str, parts: int = 1024
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the same ``key`` that
    come before this one in the order of (``spread``, ``tie``).

    ``spread`` is an evenly distributed 64-bit hash. Its top bits cut every key
    into ``parts`` slices, so the largest key is summed by many tasks: one
    small aggregate gives the total before each slice, and a window inside the
    slice adds the rest. ``df`` is read twice, so pass a checkpointed table.
    """
    shift = 64 - (parts - 1).bit_length()
    sliced = df.withColumns({"_spread": spread, "_value": value}).withColumn(
        "_slice", F.shiftright("_spread", shift).cast("int")
    )
    slices = sliced.groupBy(key, "_slice").agg(F.sum("_value").alias("_sum"))
    before = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select(
        F.col(key).alias("_key"),
        F.col("_slice").alias("_of"),
        F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset"),
    )
    within = (
        Window.partitionBy(key, "_slice")
        .orderBy("_spread", tie)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sliced.join(offsets, (F.col(key) == F.col("_key")) & (F.col("_slice") == F.col("_of")))
        .withColumn(out, F.col("_offset") + F.coalesce(F.sum("_value").over(within), F.lit(0)))
        .drop("_spread", "_value", "_slice", "_key", "_of", "_offset")
    )
