"""The five dashboard KPIs and the unnesting steps they read.

Every KPI takes the document DataFrame and returns a lazy DataFrame. Money
totals are summed exactly (see ``orderlake.functions.money``); a KPI that has
nothing to average returns zero rows rather than a null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.duckdb_sql import DOCUMENT_CTES, exact_mean as sql_mean, money, ms
from orderlake.functions.money import MILLIS_PER_DAY, exact_mean, money_sum, ms_between


def _check_limit(limit: int) -> None:
    if limit < 1:
        raise ValueError(f"limit must be at least 1, got {limit}")


def explode_items(docs: DataFrame, *fields: str, **doc_columns: Column) -> DataFrame:
    """One row per item element with the chosen element fields.

    Only the named fields of ``items`` are zipped before unnesting, so a
    Parquet store is read for those leaf columns alone. A document with an
    empty list gives no row.
    """
    zipped = F.arrays_zip(*[F.col(f"items.{f}").alias(f) for f in fields])
    return docs.select(*[c.alias(n) for n, c in doc_columns.items()], F.inline(zipped))


def explode_payments(docs: DataFrame, *fields: str, **doc_columns: Column) -> DataFrame:
    """One row per payment element with the chosen element fields."""
    zipped = F.arrays_zip(*[F.col(f"payments.{f}").alias(f) for f in fields])
    return docs.select(*[c.alias(n) for n, c in doc_columns.items()], F.inline(zipped))


def item_revenue(docs: DataFrame) -> DataFrame:
    """One row per order line with its revenue (price plus freight)."""
    rows = explode_items(
        docs,
        "order_item_id",
        "product_id",
        "product_category",
        "price",
        "freight_value",
        order_id=F.col("_id"),
        customer_state=F.col("customer.state"),
    )
    return rows.select(
        "order_id",
        "order_item_id",
        "product_id",
        "product_category",
        "customer_state",
        "price",
        "freight_value",
        (F.col("price") + F.col("freight_value")).alias("revenue"),
    )


def unnest_payments(docs: DataFrame) -> DataFrame:
    """One row per payment element of the documents."""
    return explode_payments(
        docs,
        "payment_sequential",
        "payment_type",
        "payment_installments",
        "payment_value",
        order_id=F.col("_id"),
    )


def delivery_delays(docs: DataFrame) -> DataFrame:
    """Signed delay of each order with both a delivery and a promised date.

    ``delay_days`` is milliseconds from promised to delivered over 86,400,000:
    positive when late, fractional, zone-free.
    """
    return _delay_millis(docs).select(
        "order_id", (F.col("delay_ms") / MILLIS_PER_DAY).alias("delay_days")
    )


def _delay_millis(docs: DataFrame, **extra: Column) -> DataFrame:
    delivered = F.col("order.delivered_customer_date")
    estimated = F.col("order.estimated_delivery_date")
    return docs.where(delivered.isNotNull() & estimated.isNotNull()).select(
        F.col("_id").alias("order_id"),
        ms_between(estimated, delivered).alias("delay_ms"),
        *[c.alias(n) for n, c in extra.items()],
    )


def revenue_by_category(docs: DataFrame, limit: int = 10) -> DataFrame:
    """Top ``limit`` product categories by revenue, with their line counts.

    Every status counts. Ties go to the category name ascending.
    """
    _check_limit(limit)
    lines = explode_items(docs, "product_category", "price", "freight_value")
    return (
        lines.groupBy("product_category")
        .agg(
            money_sum(F.col("price"), F.col("freight_value")).alias("total_revenue"),
            F.count(F.lit(1)).alias("items_count"),
        )
        .orderBy(F.desc("total_revenue"), F.asc_nulls_last("product_category"))
        .limit(limit)
    )


def revenue_by_state(docs: DataFrame, limit: int = 10) -> DataFrame:
    """Top ``limit`` customer states by revenue; the null state is a group."""
    _check_limit(limit)
    lines = explode_items(docs, "price", "freight_value", state=F.col("customer.state"))
    return (
        lines.groupBy("state")
        .agg(money_sum(F.col("price"), F.col("freight_value")).alias("total_revenue"))
        .orderBy(F.desc("total_revenue"), F.asc_nulls_last("state"))
        .limit(limit)
    )


def avg_delivery_delay(docs: DataFrame) -> DataFrame:
    """Mean signed delay in days; zero rows when no order qualifies."""
    return (
        _delay_millis(docs)
        .agg(exact_mean(F.col("delay_ms")).alias("mean_ms"), F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 0)
        .select((F.col("mean_ms") / MILLIS_PER_DAY).alias("avg_delay"))
    )


def orders_per_customer(docs: DataFrame) -> DataFrame:
    """Documents per account id; documents without one form a null group."""
    return docs.groupBy(F.col("customer.id").alias("customer_id")).agg(
        F.count(F.lit(1)).alias("orders_count")
    )


def _repeat_rate(counts: DataFrame) -> DataFrame:
    return (
        counts.agg(
            F.count_if(F.col("orders_count") >= 2).alias("repeat"),
            F.count(F.lit(1)).alias("groups"),
        )
        .where(F.col("groups") > 0)
        .select(
            (F.lit(100.0) * F.col("repeat") / F.col("groups")).alias("repeat_customer_rate_pct")
        )
    )


def repeat_customer_rate(docs: DataFrame) -> DataFrame:
    """Percentage of account ids with two or more documents (null id is a group)."""
    return _repeat_rate(orders_per_customer(docs))


def repeat_customer_rate_by_person(docs: DataFrame) -> DataFrame:
    """Percentage of people (``customer.unique_id``) with two or more documents."""
    people = (
        docs.where(F.col("customer.unique_id").isNotNull())
        .groupBy(F.col("customer.unique_id"))
        .agg(F.count(F.lit(1)).alias("orders_count"))
    )
    return _repeat_rate(people)


def payment_mix(docs: DataFrame) -> DataFrame:
    """Count, value and share of count per payment type, largest share first.

    The share's denominator is a window over the grouped rows, one per
    payment type, so only those few rows meet in one task.
    """
    rows = explode_payments(docs, "payment_type", "payment_value")
    grouped = rows.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("count"),
        money_sum(F.col("payment_value")).alias("total_value"),
    )
    everything = Window.partitionBy()
    return grouped.select(
        "payment_type",
        "count",
        "total_value",
        (F.lit(100.0) * F.col("count") / F.sum("count").over(everything)).alias("percentage"),
    ).orderBy(F.desc("percentage"), F.asc_nulls_last("payment_type"))


def all_kpis(docs: DataFrame) -> dict[str, DataFrame]:
    """The five KPIs with default arguments, keyed by name."""
    return {
        "revenue_by_category": revenue_by_category(docs),
        "revenue_by_state": revenue_by_state(docs),
        "avg_delivery_delay": avg_delivery_delay(docs),
        "repeat_customer_rate": repeat_customer_rate(docs),
        "payment_mix": payment_mix(docs),
    }


def _long(df: DataFrame, kpi: str, dimension: Column, metrics: list[str]) -> DataFrame:
    wide = df.select(
        F.lit(kpi).alias("kpi"),
        dimension.cast("string").alias("dimension"),
        *[F.col(m).cast("double").alias(m) for m in metrics],
    )
    return wide.unpivot(["kpi", "dimension"], metrics, "metric", "value")


def kpi_dashboard(docs: DataFrame) -> DataFrame:
    """All five KPIs as one long table of (kpi, dimension, metric, value)."""
    return report_table(all_kpis(docs))


def report_table(k: dict[str, DataFrame]) -> DataFrame:
    """Reshape the five KPI results into (kpi, dimension, metric, value) rows.

    Counts become exact integers in double form; a KPI without rows
    contributes none.
    """
    parts = [
        _long(k["revenue_by_category"], "revenue_by_category", F.col("product_category"),
              ["total_revenue", "items_count"]),
        _long(k["revenue_by_state"], "revenue_by_state", F.col("state"), ["total_revenue"]),
        _long(k["avg_delivery_delay"], "avg_delivery_delay", F.lit(None), ["avg_delay"]),
        _long(k["repeat_customer_rate"], "repeat_customer_rate", F.lit(None),
              ["repeat_customer_rate_pct"]),
        _long(k["payment_mix"], "payment_mix", F.col("payment_type"),
              ["count", "total_value", "percentage"]),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# DuckDB statements of the KPIs over the flat raw tables.
ITEM_REVENUE_SQL = DOCUMENT_CTES + """
SELECT order_id, order_item_id, product_id, product_category, customer_state, price, freight_value,
       price + freight_value AS revenue
FROM line"""

UNNEST_PAYMENTS_SQL = DOCUMENT_CTES + """
SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value FROM pay"""

DELIVERY_DELAYS_SQL = DOCUMENT_CTES + f"""
SELECT order_id,
       CAST({ms('estimated_delivery_date', 'delivered_customer_date')} AS DOUBLE) / 86400000.0::DOUBLE AS delay_days
FROM doc
WHERE delivered_customer_date IS NOT NULL AND estimated_delivery_date IS NOT NULL"""

ORDERS_PER_CUSTOMER_SQL = DOCUMENT_CTES + """
SELECT customer_id, COUNT(*) AS orders_count FROM doc GROUP BY customer_id"""

REVENUE_BY_CATEGORY_SQL = DOCUMENT_CTES + f"""
SELECT product_category, {money('price', 'freight_value')} AS total_revenue, COUNT(*) AS items_count
FROM line GROUP BY product_category
ORDER BY total_revenue DESC, product_category ASC NULLS LAST LIMIT 10"""

REVENUE_BY_STATE_SQL = DOCUMENT_CTES + f"""
SELECT customer_state AS state, {money('price', 'freight_value')} AS total_revenue
FROM line GROUP BY customer_state
ORDER BY total_revenue DESC, state ASC NULLS LAST LIMIT 10"""

AVG_DELIVERY_DELAY_SQL = DOCUMENT_CTES + f"""
SELECT {sql_mean('d')} / 86400000.0::DOUBLE AS avg_delay
FROM (SELECT {ms('estimated_delivery_date', 'delivered_customer_date')} AS d FROM doc
      WHERE delivered_customer_date IS NOT NULL AND estimated_delivery_date IS NOT NULL)
HAVING COUNT(*) > 0"""

REPEAT_CUSTOMER_RATE_SQL = DOCUMENT_CTES + """
SELECT 100.0::DOUBLE * COUNT(*) FILTER (WHERE n >= 2) / COUNT(*) AS repeat_customer_rate_pct
FROM (SELECT customer_id, COUNT(*) AS n FROM doc GROUP BY customer_id)
HAVING COUNT(*) > 0"""

REPEAT_CUSTOMER_RATE_BY_PERSON_SQL = DOCUMENT_CTES + """
SELECT 100.0::DOUBLE * COUNT(*) FILTER (WHERE n >= 2) / COUNT(*) AS repeat_customer_rate_pct
FROM (SELECT unique_id, COUNT(*) AS n FROM doc WHERE unique_id IS NOT NULL GROUP BY unique_id)
HAVING COUNT(*) > 0"""

PAYMENT_MIX_SQL = DOCUMENT_CTES + f"""
SELECT payment_type, count, total_value, 100.0::DOUBLE * count / SUM(count) OVER () AS percentage
FROM (SELECT payment_type, COUNT(*) AS count, {money('payment_value')} AS total_value
      FROM pay GROUP BY payment_type)
ORDER BY percentage DESC, payment_type ASC NULLS LAST"""

KPI_DASHBOARD_SQL = DOCUMENT_CTES + f"""
, k1 AS (SELECT product_category, {money('price', 'freight_value')} AS total_revenue, COUNT(*) AS items_count
         FROM line GROUP BY product_category
         ORDER BY total_revenue DESC, product_category ASC NULLS LAST LIMIT 10),
k2 AS (SELECT customer_state AS state, {money('price', 'freight_value')} AS total_revenue
       FROM line GROUP BY customer_state ORDER BY total_revenue DESC, state ASC NULLS LAST LIMIT 10),
k3 AS (SELECT {sql_mean('d')} / 86400000.0::DOUBLE AS avg_delay
       FROM (SELECT {ms('estimated_delivery_date', 'delivered_customer_date')} AS d FROM doc
             WHERE delivered_customer_date IS NOT NULL AND estimated_delivery_date IS NOT NULL)
       HAVING COUNT(*) > 0),
k4 AS (SELECT 100.0::DOUBLE * COUNT(*) FILTER (WHERE n >= 2) / COUNT(*) AS rate
       FROM (SELECT customer_id, COUNT(*) AS n FROM doc GROUP BY customer_id) HAVING COUNT(*) > 0),
k5 AS (SELECT payment_type, count, total_value, 100.0::DOUBLE * count / SUM(count) OVER () AS percentage
       FROM (SELECT payment_type, COUNT(*) AS count, {money('payment_value')} AS total_value
             FROM pay GROUP BY payment_type))
SELECT 'revenue_by_category' AS kpi, product_category AS dimension, 'total_revenue' AS metric, total_revenue AS value FROM k1
UNION ALL SELECT 'revenue_by_category', product_category, 'items_count', CAST(items_count AS DOUBLE) FROM k1
UNION ALL SELECT 'revenue_by_state', state, 'total_revenue', total_revenue FROM k2
UNION ALL SELECT 'avg_delivery_delay', NULL, 'avg_delay', avg_delay FROM k3
UNION ALL SELECT 'repeat_customer_rate', NULL, 'repeat_customer_rate_pct', rate FROM k4
UNION ALL SELECT 'payment_mix', payment_type, 'count', CAST(count AS DOUBLE) FROM k5
UNION ALL SELECT 'payment_mix', payment_type, 'total_value', total_value FROM k5
UNION ALL SELECT 'payment_mix', payment_type, 'percentage', percentage FROM k5"""
