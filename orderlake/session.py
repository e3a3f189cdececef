"""Session settings and the shared scratch location.

Jobs that must write intermediate tables (document stores made for a report,
checkpoints that cut lineage, streaming progress) put them under the folder
the cluster names in ``spark.checkpoint.dir``, which every executor can see.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Settings the jobs are written for: adaptive execution re-plans joins from
# runtime sizes, splits skewed join partitions and coalesces small shuffles.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Stateful streams keep one entry per order id ever seen (re-sent order
    # rows have no lateness bound): RocksDB keeps that state on local disk
    # rather than in executor memory, and checkpoints only its changes.
    STATE_STORE_PROVIDER_KEY: ROCKSDB_STATE_STORE,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str = "orderlake", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the recommended settings plus ``conf`` overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    When none is set and Spark runs in local mode, a fresh local folder is
    set as the checkpoint folder; a cluster must name a shared one.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root is None:
        configured = sc.getConf().get("spark.checkpoint.dir")
        if configured:
            sc.setCheckpointDir(configured)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="orderlake-"))
        else:
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors"
            )
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """A zero-row DataFrame of ``schema`` (a struct type or DDL text).

    Planned entirely on the JVM: unlike ``createDataFrame([])`` it starts no
    Python workers, and the optimizer sees an empty relation it can prune.
    """
    if isinstance(schema, str):
        schema = DataType.fromDDL(schema)
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def literal_rows(spark: SparkSession, rows: list[tuple], schema: StructType | str) -> DataFrame:
    """A small DataFrame of literal ``rows``, built as JVM literals."""
    if isinstance(schema, str):
        schema = DataType.fromDDL(schema)
    if not rows:
        return empty_frame(spark, schema)
    structs = [
        F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, schema.fields)])
        for row in rows
    ]
    return spark.range(1).select(F.inline(F.array(*structs)))
