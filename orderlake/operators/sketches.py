"""Approximate aggregates and sampling over the documents.

All sketches here are mergeable, so Spark builds them map-side and only the
sketches cross the shuffle: HyperLogLog for distinct people, the
Greenwald-Khanna style sketch of ``percentile_approx`` for quantiles, and the
frequent-items sketch of ``approx_top_k`` for heavy hitters.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.kpis import _delay_millis, explode_items, explode_payments
from orderlake.functions.money import MILLIS_PER_DAY

# log2 of the HLL register count: 2^14 registers give about 0.8% relative
# standard error, and small groups are counted exactly in the sketch's
# list and set modes.
HLL_LG_K = 14
# percentile_approx accuracy: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_by_state(docs: DataFrame) -> DataFrame:
    """Per customer state: exact documents and estimated distinct people."""
    return docs.groupBy(F.col("customer.state").alias("state")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(
            F.hll_sketch_estimate(F.hll_sketch_agg(F.col("customer.unique_id"), HLL_LG_K)),
            F.lit(0),
        )
        .cast("bigint")
        .alias("people_estimate"),
    )


def delay_quantiles(docs: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Approximate delay percentiles overall (scope 'all') and per state."""
    delays = _delay_millis(docs, state=F.col("customer.state")).select(
        "state", (F.col("delay_ms") / MILLIS_PER_DAY).alias("delay_days")
    )
    q = F.percentile_approx("delay_days", list(quantiles), QUANTILE_ACCURACY)
    grouped = delays.rollup("state").agg(
        F.grouping("state").alias("_all"), F.count(F.lit(1)).alias("orders"), q.alias("_q")
    )
    names = [f"p{round(x * 100)}" for x in quantiles]
    return grouped.select(
        F.when(F.col("_all") == 1, "all").otherwise("state").alias("scope"),
        "state",
        "orders",
        *[F.col("_q")[i].alias(n) for i, n in enumerate(names)],
    )


def payment_value_quantiles(docs: DataFrame) -> DataFrame:
    """Approximate median and 95th percentile of payment value per type."""
    rows = explode_payments(docs, "payment_type", "payment_value").where(
        F.col("payment_value").isNotNull()
    )
    return rows.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payments"),
        F.percentile_approx("payment_value", [0.5, 0.95], QUANTILE_ACCURACY).alias("_q"),
    ).select("payment_type", "payments", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))


def frequent_products(docs: DataFrame, support: float = 0.01, error: float = 0.0005) -> DataFrame:
    """Products making up at least ``support`` of all lines, with line counts.

    One pass: every task keeps a frequent-items sketch of bounded size, and the
    sketches are merged. An estimate is never below the true count and at most
    ``error`` times all lines above it, so no product at or above ``support`` is
    missed, and none below ``support - error`` appears. With fewer products than
    the sketch has counters, counts are exact.
    """
    # A sketch of m counters is off by at most 3.5 / m of all rows.
    counters = math.ceil(3.5 / error)
    most = math.ceil(1.0 / (support - error)) + 1
    top = (
        explode_items(docs, "product_id")
        .where(F.col("product_id").isNotNull())
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.expr(f"approx_top_k(product_id, {most}, {counters})").alias("top"),
        )
    )
    return (
        top.select("lines", F.inline("top"))
        .where(F.col("count") >= F.lit(support) * F.col("lines"))
        .select(F.col("item").alias("product_id"), F.col("count").alias("line_count_estimate"))
    )


def sample_documents_by_state(docs: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A Bernoulli sample of documents, each kept with probability ``fraction``.

    The draw for a document is a hash of its ``_id`` and the seed, so it is
    independent of every other document (hence stratified by state with the
    same fraction in each), and the same seed gives the same sample however
    the store is split into files or partitions.
    """
    mantissa = (1 << 53) - 1
    u = F.xxhash64(F.col("_id"), F.lit(seed)).bitwiseAND(F.lit(mantissa)) / float(1 << 53)
    return docs.where(u < F.lit(fraction))
