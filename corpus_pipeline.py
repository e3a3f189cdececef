"""Build a training corpus from a table of documents.

``STAGES`` names the steps in order. Each takes (spark, docs, tables_dir) and
returns a DataFrame; ``run`` writes it as Parquet and hands it to the next step.
The last step gives every document of the mix its shard and its slot there, and
writes the documents of a shard together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.llm.decontaminate import drop_contaminated
from orderlake.llm.jobs import SHARDS, SOURCE_WEIGHTS, table
from orderlake.llm.mixing import mixed_documents
from orderlake.llm.quality_cascade import keep_good
from orderlake.llm.shards import shard_documents
from orderlake.llm.simhash import drop_near_duplicates
from orderlake.session import scratch_path


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return drop_near_duplicates(docs, shingle=3, max_bits=3)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return drop_contaminated(docs, table(spark, tables_dir, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return mixed_documents(docs, SOURCE_WEIGHTS)


def sharding(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return shard_documents(docs, SHARDS)


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicate removal", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("source mix", source_mix),
    ("sharding", sharding),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of ``tables_dir``; the last one's result."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
