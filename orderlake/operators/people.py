"""How people come back, and how many different people buy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions.duckdb_sql import DOCUMENT_CTES
from orderlake.functions.money import MILLIS_PER_DAY, ms_between
from orderlake.operators.analytics import month_text

# log2 of the sketch registers: estimates are off by 0.4% (one standard error),
# so 2% is almost five times that.
PEOPLE_LG_K = 16


def _purchase() -> Column:
    return F.col("order.purchase_timestamp")


def time_to_next_order(docs: DataFrame) -> DataFrame:
    """Share of new buyers who have ordered again after each number of days.

    A person waits from their first purchase to their second. Whoever has not
    ordered again waits until the last purchase in the data and counts as
    ``at_risk`` up to then, neither as returned nor as lost (the Kaplan-Meier
    estimate). One row per day on which somebody returned.
    """
    times = docs.select(F.col("customer.unique_id").alias("person"), _purchase().alias("time")).where("time is not null")
    # Ranks up to 2 are cut off before the shuffle, so a person with very many orders sends few rows.
    nth = F.row_number().over(Window.partitionBy("person").orderBy("time"))
    firsts = times.where("person is not null").withColumn("nth", nth).where("nth <= 2")
    waits = firsts.groupBy("person").agg(F.min("time").alias("first"), F.max("time").alias("next"), F.count("*").alias("n"))
    end = F.when(F.col("n") == 2, F.col("next")).otherwise(times.agg(F.max("time")).scalar())
    days = waits.select(
        F.floor(ms_between(F.col("first"), end) / MILLIS_PER_DAY).cast("int").alias("day"), (F.col("n") == 2).alias("again")
    )
    # One row per day from here on, so few that one task can hold them in order.
    by_day = days.groupBy("day").agg(F.count("*").alias("waits"), F.count_if("again").alias("ordered_again"))
    at_risk = F.sum("waits").over(Window.orderBy(F.desc("day")))
    still_waiting = F.product(1 - F.col("ordered_again") / F.col("at_risk")).over(Window.orderBy("day"))
    return (
        by_day.withColumn("at_risk", at_risk)
        .where("ordered_again > 0")
        .select("day", "at_risk", "ordered_again", (100 * (1 - still_waiting)).alias("ordered_again_pct"))
    )


def store_monthly_people(docs: DataFrame, path: str) -> None:
    """Write one row per purchase month to ``path``: its orders, and a sketch of its people."""
    people = F.hll_sketch_agg("customer.unique_id", PEOPLE_LG_K).alias("people")
    months = docs.where(_purchase().isNotNull()).groupBy(month_text(_purchase()).alias("month"))
    months.agg(F.count(F.lit(1)).alias("orders"), people).write.parquet(path)


def people_in_period(spark: SparkSession, path: str) -> DataFrame:
    """Orders and different people for every range of the months stored at ``path``.

    Sketches of the months merge into that of the period, in which somebody who bought in
    several of them counts once. No document is read.
    """
    months = spark.read.schema("month string, orders bigint, people binary").parquet(path)
    starts = months.select(F.col("month").alias("from_month"))
    so_far = Window.partitionBy("from_month").orderBy("month")
    return months.join(F.broadcast(starts), F.col("from_month") <= F.col("month")).select(
        "from_month",
        F.col("month").alias("to_month"),
        F.sum("orders").over(so_far).alias("orders"),
        F.hll_sketch_estimate(F.hll_union_agg("people").over(so_far)).alias("people_estimate"),
    )


TIME_TO_NEXT_ORDER_SQL = DOCUMENT_CTES + """,
bought AS (SELECT unique_id, purchase_timestamp AS t,
                  row_number() OVER (PARTITION BY unique_id ORDER BY purchase_timestamp) AS nth
           FROM doc WHERE purchase_timestamp IS NOT NULL AND unique_id IS NOT NULL),
wait AS (SELECT a.unique_id, b.t IS NOT NULL AS again,
                (epoch_ms(COALESCE(b.t, (SELECT MAX(purchase_timestamp) FROM doc))) - epoch_ms(a.t)) // 86400000 AS day
         FROM bought a LEFT JOIN bought b ON a.unique_id = b.unique_id AND b.nth = 2 WHERE a.nth = 1),
days AS (SELECT w.day, COUNT(*) FILTER (w.again) AS ordered_again,
                (SELECT COUNT(*) FROM wait x WHERE x.day >= w.day) AS at_risk FROM wait w GROUP BY w.day)
SELECT CAST(day AS INTEGER) AS day, at_risk, ordered_again,
       100 * (1 - product(1 - ordered_again / at_risk) OVER (ORDER BY day)) AS ordered_again_pct
FROM days WHERE ordered_again > 0"""
