"""Reports over the order documents beyond the five dashboard KPIs.

Per-document totals (revenue of the lines, value of the payments) are
computed inside each document with higher-order functions, so reports keyed
by order attributes aggregate documents directly instead of unnesting lines.
Reports keyed by line attributes (category, product) unnest only the leaf
fields they read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.duckdb_sql import DOCUMENT_CTES, money, ms
from orderlake.functions.duckdb_sql import exact_mean as sql_mean
from orderlake.functions.money import (
    MILLIS_PER_DAY,
    MILLIS_PER_HOUR,
    MONEY_DECIMAL,
    decimal_total,
    exact_avg,
    exact_mean,
    items_total_dec,
    money_sum,
    ms_between,
    payments_total_dec,
)
from orderlake.operators.kpis import _check_limit, _delay_millis, explode_items, explode_payments
from orderlake.session import checkpoint_root

def _purchase() -> Column:
    return F.col("order.purchase_timestamp")


def month_text(ts: Column) -> Column:
    """``yyyy-MM`` of a timestamp; null for null."""
    return F.date_format(ts, "yyyy-MM")


def _share(count: Column) -> Column:
    return F.lit(100.0) * count / F.sum(count).over(Window.partitionBy())


def top_products(docs: DataFrame, limit: int = 10) -> DataFrame:
    """The ``limit`` products with the highest revenue, with line counts."""
    _check_limit(limit)
    lines = explode_items(docs, "product_id", "price", "freight_value")
    return (
        lines.groupBy("product_id")
        .agg(
            money_sum(F.col("price"), F.col("freight_value")).alias("total_revenue"),
            F.count(F.lit(1)).alias("items_count"),
        )
        .orderBy(F.desc("total_revenue"), F.asc_nulls_last("product_id"))
        .limit(limit)
    )


def revenue_by_city(docs: DataFrame, limit: int = 10) -> DataFrame:
    """The ``limit`` (city, state) pairs with the highest revenue.

    ``orders`` counts the documents with at least one line in the group;
    documents are unique per order id, so no distinct count is needed.
    """
    _check_limit(limit)
    return (
        docs.where(F.size("items") > 0)
        .groupBy(F.col("customer.city").alias("city"), F.col("customer.state").alias("state"))
        .agg(
            decimal_total(items_total_dec(F.col("items"))).alias("total_revenue"),
            F.count(F.lit(1)).alias("orders"),
        )
        .orderBy(F.desc("total_revenue"), F.asc_nulls_last("city"), F.asc_nulls_last("state"))
        .limit(limit)
    )


def customer_summary(docs: DataFrame) -> DataFrame:
    """Per person (``customer.unique_id``): orders, accounts, revenue, payments
    and first and last purchase."""
    return (
        docs.where(F.col("customer.unique_id").isNotNull())
        .groupBy(F.col("customer.unique_id").alias("unique_id"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_distinct(F.col("customer.id")).alias("accounts"),
            decimal_total(items_total_dec(F.col("items"))).alias("total_revenue"),
            decimal_total(payments_total_dec(F.col("payments"))).alias("payments_value"),
            F.min(_purchase()).alias("first_purchase"),
            F.max(_purchase()).alias("last_purchase"),
        )
    )


def monthly_cohort_retention(docs: DataFrame) -> DataFrame:
    """People grouped by first purchase month, active in each later month.

    Orders are first reduced to distinct (person, month) pairs, so a person
    contributes at most one row per calendar month however many orders they
    place; the per-person and per-cohort windows then see bounded groups.
    """
    person_months = (
        docs.where(F.col("customer.unique_id").isNotNull() & _purchase().isNotNull())
        .select(
            F.col("customer.unique_id").alias("unique_id"),
            F.trunc(_purchase().cast("date"), "month").alias("month"),
        )
        .distinct()
    )
    with_cohort = person_months.withColumn(
        "cohort", F.min("month").over(Window.partitionBy("unique_id"))
    )
    active = with_cohort.groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("active"))
    per_cohort = Window.partitionBy("cohort")
    return active.select(
        F.date_format("cohort", "yyyy-MM").alias("cohort_month"),
        F.months_between("month", "cohort").cast("int").alias("month_offset"),
        "active",
        F.max(F.when(F.col("month") == F.col("cohort"), F.col("active")))
        .over(per_cohort)
        .alias("cohort_size"),
    ).withColumn("retention_pct", F.lit(100.0) * F.col("active") / F.col("cohort_size"))


def days_between_orders(docs: DataFrame) -> DataFrame:
    """For each person's orders after the first, the days since the one before.

    Orders of a person are ordered by purchase time, ties by order id. The
    orders are range-partitioned by (person, time, id), so a person with very
    many orders spans several ranges instead of filling one task. The table is
    checkpointed, which fixes its ranges; each range also gets the last order of
    the range before it (one row per range), and pairs its rows in order.
    """
    checkpoint_root(docs.sparkSession)
    key = ["unique_id", "ts", "order_id"]
    ranged = (
        docs.where(F.col("customer.unique_id").isNotNull() & _purchase().isNotNull())
        .select(
            F.col("customer.unique_id").alias("unique_id"), F.col("_id").alias("order_id"), _purchase().alias("ts")
        )
        .repartitionByRange(*key)
        .withColumn("part", F.spark_partition_id())
        .checkpoint()
    )
    carried = (
        ranged.groupBy("part")
        .agg(F.max(F.struct(*key)).alias("last"))
        .select(F.lead("part").over(Window.orderBy("part")).alias("part"), "last.*")
        .where(F.col("part").isNotNull())
    )
    rows = ranged.withColumn("carried", F.lit(False)).unionByName(carried.withColumn("carried", F.lit(True)))
    before = F.lag(F.struct(*key)).over(Window.partitionBy("part").orderBy(*key))
    return (
        rows.withColumn("before", before)
        .where(~F.col("carried") & (F.col("before.unique_id") == F.col("unique_id")))
        .select(
            "unique_id",
            "order_id",
            F.col("before.order_id").alias("previous_order_id"),
            (ms_between(F.col("before.ts"), F.col("ts")) / MILLIS_PER_DAY).alias("days_since_previous"),
        )
    )


def category_buyers(docs: DataFrame, category: str) -> DataFrame:
    """Everyone who bought from ``category``: orders, units, first and last purchase.

    For a safety notice or a campaign. A null person stands for orders whose
    buyer is not known.
    """
    units = F.size(F.filter("items", lambda line: line["product_category"] == category))
    return (
        docs.select(F.col("customer.unique_id").alias("unique_id"), _purchase().alias("ts"), units.alias("units"))
        .where(F.col("units") > 0)
        .groupBy("unique_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("units").alias("units"),
            F.min("ts").alias("first_purchase"),
            F.max("ts").alias("last_purchase"),
        )
    )


def _state_category_lines(docs: DataFrame) -> DataFrame:
    return explode_items(
        docs, "product_category", "price", "freight_value", state=F.col("customer.state")
    )


def revenue_rollup_state_category(docs: DataFrame) -> DataFrame:
    """Revenue by (state, category), with state subtotals and a grand total.

    ``level`` is 0 for (state, category) rows, 1 for state subtotals and 2
    for the grand total, so a null state is told apart from a subtotal.
    """
    return (
        _state_category_lines(docs)
        .rollup("state", "product_category")
        .agg(
            F.grouping_id().alias("_gid"),
            F.count(F.lit(1)).alias("items_count"),
            money_sum(F.col("price"), F.col("freight_value")).alias("total_revenue"),
        )
        .select(
            F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2).alias("level"),
            "state",
            "product_category",
            "items_count",
            "total_revenue",
        )
    )


def category_revenue_by_year(docs: DataFrame, years: tuple[int, ...] = (2021, 2022, 2023)) -> DataFrame:
    """Revenue per category with one column per purchase year and one for the rest.

    A year column is null when the category has no line that year. The pivot
    is written as conditional aggregates, so it needs no extra pass to find
    the pivot values.
    """
    lines = explode_items(docs, "product_category", "price", "freight_value", year=F.year(_purchase()))
    line_rev = F.col("price").cast(MONEY_DECIMAL) + F.col("freight_value").cast(MONEY_DECIMAL)
    other = F.col("year").isNull() | ~F.col("year").isin(*years)

    def cell(cond: Column, name: str) -> Column:
        total = F.coalesce(F.sum(F.when(cond, line_rev)), F.lit(0).cast(MONEY_DECIMAL))
        return F.when(F.count_if(cond) > 0, total.cast("double")).alias(name)

    cells = [cell(F.col("year") == y, f"revenue_{y}") for y in years]
    return lines.groupBy("product_category").agg(*cells, cell(other, "revenue_other"))


def top_categories_per_state(docs: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` highest-revenue categories within each customer state."""
    totals = _state_category_lines(docs).groupBy("state", "product_category").agg(
        money_sum(F.col("price"), F.col("freight_value")).alias("total_revenue")
    )
    ranked = Window.partitionBy("state").orderBy(F.desc("total_revenue"), F.asc("product_category"))
    return (
        totals.withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= top)
        .select("state", "rank", "product_category", "total_revenue")
    )


def orders_by_state(docs: DataFrame) -> DataFrame:
    """Per customer state: documents, their lines and their revenue."""
    return docs.groupBy(F.col("customer.state").alias("state")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.size("items")).cast("bigint").alias("items_count"),
        decimal_total(items_total_dec(F.col("items"))).alias("total_revenue"),
    )


def orders_by_status(docs: DataFrame) -> DataFrame:
    """Documents per order status and each status's share of all documents."""
    counts = docs.groupBy(F.col("order.status").alias("status")).agg(
        F.count(F.lit(1)).alias("orders")
    )
    return counts.select("status", "orders", _share(F.col("orders")).alias("share_pct"))


def monthly_revenue(docs: DataFrame) -> DataFrame:
    """Per purchase month: documents, lines, line revenue and payments."""
    return docs.groupBy(month_text(_purchase()).alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.size("items")).cast("bigint").alias("items_count"),
        decimal_total(items_total_dec(F.col("items"))).alias("total_revenue"),
        decimal_total(payments_total_dec(F.col("payments"))).alias("payments_value"),
    )


def category_monthly_revenue(docs: DataFrame) -> DataFrame:
    """Lines and revenue per (category, purchase month)."""
    lines = explode_items(
        docs, "product_category", "price", "freight_value", month=month_text(_purchase())
    )
    return lines.groupBy("product_category", "month").agg(
        F.count(F.lit(1)).alias("items_count"),
        money_sum(F.col("price"), F.col("freight_value")).alias("total_revenue"),
    )


def delay_by_state(docs: DataFrame) -> DataFrame:
    """Per customer state: delivered orders, mean delay and share delivered late."""
    delays = _delay_millis(docs, state=F.col("customer.state"))
    return (
        delays.groupBy("state")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            exact_mean(F.col("delay_ms")).alias("_mean_ms"),
            F.count_if(F.col("delay_ms") > 0).alias("_late"),
        )
        .select(
            "state",
            "orders",
            (F.col("_mean_ms") / MILLIS_PER_DAY).alias("avg_delay"),
            (F.lit(100.0) * F.col("_late") / F.col("orders")).alias("late_pct"),
        )
    )


def late_delivery_rate_by_month(docs: DataFrame) -> DataFrame:
    """Per promised-delivery month: deliveries, late ones and mean lateness."""
    delays = _delay_millis(docs, month=month_text(F.col("order.estimated_delivery_date")))
    late = F.col("delay_ms") > 0
    return (
        delays.groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("delivered"),
            F.count_if(late).alias("late"),
            exact_mean(F.when(late, F.col("delay_ms"))).alias("_late_ms"),
        )
        .select(
            "month",
            "delivered",
            "late",
            (F.lit(100.0) * F.col("late") / F.col("delivered")).alias("late_pct"),
            (F.col("_late_ms") / MILLIS_PER_DAY).alias("avg_late_days"),
        )
    )


def approval_lag_by_month(docs: DataFrame) -> DataFrame:
    """Hours from purchase to payment approval, per purchase month."""
    approved = F.col("order.approved_at")
    lags = docs.where(_purchase().isNotNull() & approved.isNotNull()).select(
        month_text(_purchase()).alias("month"), ms_between(_purchase(), approved).alias("lag_ms")
    )
    return (
        lags.groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            exact_mean(F.col("lag_ms")).alias("_mean_ms"),
            F.max("lag_ms").alias("_max_ms"),
            F.count_if(F.col("lag_ms") > 24 * MILLIS_PER_HOUR).alias("over_24h"),
        )
        .select(
            "month",
            "orders",
            (F.col("_mean_ms") / MILLIS_PER_HOUR).alias("avg_lag_hours"),
            (F.col("_max_ms") / MILLIS_PER_HOUR).alias("max_lag_hours"),
            "over_24h",
        )
    )


def basket_size_distribution(docs: DataFrame) -> DataFrame:
    """Documents and their revenue per number of lines (0 included)."""
    return docs.groupBy(F.size("items").alias("items_per_order")).agg(
        F.count(F.lit(1)).alias("orders"),
        decimal_total(items_total_dec(F.col("items"))).alias("total_revenue"),
    )


def installments_by_payment_type(docs: DataFrame) -> DataFrame:
    """Payments, value and mean value per (payment type, instalments)."""
    rows = explode_payments(docs, "payment_type", "payment_installments", "payment_value")
    return rows.groupBy("payment_type", "payment_installments").agg(
        F.count(F.lit(1)).alias("payments"),
        money_sum(F.col("payment_value")).alias("total_value"),
        exact_avg(F.col("payment_value")).alias("avg_value"),
    )


def payment_reconciliation(docs: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Per document: line value, payment value, their difference and a match flag.

    The difference is taken between exact decimal totals, so the tolerance
    test is not disturbed by floating-point error.
    """
    items_dec = items_total_dec(F.col("items"))
    pays_dec = payments_total_dec(F.col("payments"))
    return docs.select(
        F.col("_id").alias("order_id"), items_dec.alias("_i"), pays_dec.alias("_p")
    ).select(
        "order_id",
        F.col("_i").cast("double").alias("items_total"),
        F.col("_p").cast("double").alias("payments_total"),
        (F.col("_p") - F.col("_i")).cast("double").alias("difference"),
        (F.abs(F.col("_p") - F.col("_i")) <= F.lit(tolerance).cast(MONEY_DECIMAL)).alias("matched"),
    )


def payments_by_category(docs: DataFrame) -> DataFrame:
    """Which payment types pay for which categories, without counting money twice.

    Every payment is divided among its order's categories by their revenue.
    An order without revenue has the null category. All of this happens
    within the document, so only the sums are shuffled.
    """
    zero = F.lit(0.0)

    def revenue_of(category: Column) -> Column:
        own = F.filter("items", lambda item: item["product_category"].eqNullSafe(category))
        return F.aggregate(own, zero, lambda acc, x: acc + F.coalesce(x["price"] + x["freight_value"], zero))

    def value_of(kind: Column) -> Column:
        own = F.filter("payments", lambda payment: payment["payment_type"].eqNullSafe(kind))
        return F.aggregate(own, zero, lambda acc, x: acc + F.coalesce(x["payment_value"], zero))

    revenues = F.transform(
        F.array_distinct("items.product_category"),
        lambda c: F.struct(c.alias("product_category"), revenue_of(c).alias("revenue")),
    )
    values = F.transform(
        F.array_distinct("payments.payment_type"), lambda t: F.struct(t.alias("payment_type"), value_of(t).alias("value"))
    )
    total = F.aggregate("revenues", zero, lambda acc, x: acc + x["revenue"])
    unknown = F.array(F.struct(F.lit(None).cast("string").alias("product_category"), F.lit(1.0).alias("revenue")))
    divided = (
        docs.select(revenues.alias("revenues"), values.alias("values"))
        .withColumn("total", total)
        .withColumn("revenues", F.when(F.col("total") > 0, F.col("revenues")).otherwise(unknown))
        .withColumn("total", F.when(F.col("total") > 0, F.col("total")).otherwise(1.0))
        .select("total", "revenues", F.inline("values"))
        .select("total", "payment_type", "value", F.inline("revenues"))
    )
    return divided.groupBy("payment_type", "product_category").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(F.col("value") * F.col("revenue") / F.col("total")).alias("amount")
    )


# DuckDB statements of the reports over the flat raw tables.
TOP_PRODUCTS_SQL = DOCUMENT_CTES + f"""
SELECT product_id, {money('price', 'freight_value')} AS total_revenue, COUNT(*) AS items_count
FROM line GROUP BY product_id ORDER BY total_revenue DESC, product_id ASC NULLS LAST LIMIT 10"""

REVENUE_BY_CITY_SQL = DOCUMENT_CTES + f"""
SELECT customer_city AS city, customer_state AS state, {money('price', 'freight_value')} AS total_revenue,
       COUNT(DISTINCT order_id) AS orders
FROM line GROUP BY customer_city, customer_state
ORDER BY total_revenue DESC, city ASC NULLS LAST, state ASC NULLS LAST LIMIT 10"""

CUSTOMER_SUMMARY_SQL = DOCUMENT_CTES + """
SELECT unique_id, COUNT(*) AS orders, COUNT(DISTINCT customer_id) AS accounts,
       CAST(SUM(items_dec) AS DOUBLE) AS total_revenue, CAST(SUM(pays_dec) AS DOUBLE) AS payments_value,
       MIN(purchase_timestamp) AS first_purchase, MAX(purchase_timestamp) AS last_purchase
FROM docx WHERE unique_id IS NOT NULL GROUP BY unique_id"""

MONTHLY_COHORT_RETENTION_SQL = DOCUMENT_CTES + """
, pm AS (SELECT DISTINCT unique_id, date_trunc('month', purchase_timestamp) AS month
         FROM doc WHERE unique_id IS NOT NULL AND purchase_timestamp IS NOT NULL),
pc AS (SELECT unique_id, month, MIN(month) OVER (PARTITION BY unique_id) AS cohort FROM pm),
act AS (SELECT cohort, month, COUNT(*) AS active FROM pc GROUP BY cohort, month)
SELECT strftime(cohort, '%Y-%m') AS cohort_month,
       CAST(date_diff('month', cohort, month) AS INTEGER) AS month_offset, active,
       MAX(CASE WHEN month = cohort THEN active END) OVER (PARTITION BY cohort) AS cohort_size,
       100.0::DOUBLE * active / MAX(CASE WHEN month = cohort THEN active END) OVER (PARTITION BY cohort) AS retention_pct
FROM act"""

DAYS_BETWEEN_ORDERS_SQL = DOCUMENT_CTES + """
SELECT * FROM (
  SELECT unique_id, order_id,
         lag(order_id) OVER w AS previous_order_id,
         CAST(epoch_ms(purchase_timestamp) - epoch_ms(lag(purchase_timestamp) OVER w) AS DOUBLE)
           / 86400000.0::DOUBLE AS days_since_previous
  FROM doc WHERE unique_id IS NOT NULL AND purchase_timestamp IS NOT NULL
  WINDOW w AS (PARTITION BY unique_id ORDER BY purchase_timestamp, order_id))
WHERE previous_order_id IS NOT NULL"""

REVENUE_ROLLUP_STATE_CATEGORY_SQL = DOCUMENT_CTES + f"""
SELECT CAST(CASE GROUPING(customer_state, product_category) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
       customer_state AS state, product_category, COUNT(*) AS items_count,
       {money('price', 'freight_value')} AS total_revenue
FROM line GROUP BY ROLLUP (customer_state, product_category)"""

CATEGORY_REVENUE_BY_YEAR_SQL = DOCUMENT_CTES + """
, ly AS (SELECT product_category, year(purchase_timestamp) AS y,
                CAST(price AS DECIMAL(18,2)) + CAST(freight_value AS DECIMAL(18,2)) AS r FROM line)
SELECT product_category,
  CASE WHEN COUNT(*) FILTER (WHERE y = 2021) > 0 THEN CAST(COALESCE(SUM(r) FILTER (WHERE y = 2021), 0) AS DOUBLE) END AS revenue_2021,
  CASE WHEN COUNT(*) FILTER (WHERE y = 2022) > 0 THEN CAST(COALESCE(SUM(r) FILTER (WHERE y = 2022), 0) AS DOUBLE) END AS revenue_2022,
  CASE WHEN COUNT(*) FILTER (WHERE y = 2023) > 0 THEN CAST(COALESCE(SUM(r) FILTER (WHERE y = 2023), 0) AS DOUBLE) END AS revenue_2023,
  CASE WHEN COUNT(*) FILTER (WHERE y IS NULL OR y NOT IN (2021, 2022, 2023)) > 0
       THEN CAST(COALESCE(SUM(r) FILTER (WHERE y IS NULL OR y NOT IN (2021, 2022, 2023)), 0) AS DOUBLE) END AS revenue_other
FROM ly GROUP BY product_category"""

TOP_CATEGORIES_PER_STATE_SQL = DOCUMENT_CTES + f"""
SELECT state, CAST(rank AS INTEGER) AS rank, product_category, total_revenue FROM (
  SELECT customer_state AS state, product_category, {money('price', 'freight_value')} AS total_revenue,
         row_number() OVER (PARTITION BY customer_state ORDER BY {money('price', 'freight_value')} DESC,
                            product_category ASC) AS rank
  FROM line GROUP BY customer_state, product_category)
WHERE rank <= 3"""

ORDERS_BY_STATE_SQL = DOCUMENT_CTES + """
SELECT state, COUNT(*) AS orders, CAST(SUM(n_items) AS BIGINT) AS items_count,
       CAST(SUM(items_dec) AS DOUBLE) AS total_revenue
FROM docx GROUP BY state"""

ORDERS_BY_STATUS_SQL = DOCUMENT_CTES + """
SELECT status, orders, 100.0::DOUBLE * orders / SUM(orders) OVER () AS share_pct
FROM (SELECT status, COUNT(*) AS orders FROM doc GROUP BY status)"""

MONTHLY_REVENUE_SQL = DOCUMENT_CTES + """
SELECT strftime(purchase_timestamp, '%Y-%m') AS month, COUNT(*) AS orders,
       CAST(SUM(n_items) AS BIGINT) AS items_count, CAST(SUM(items_dec) AS DOUBLE) AS total_revenue,
       CAST(SUM(pays_dec) AS DOUBLE) AS payments_value
FROM docx GROUP BY 1"""

CATEGORY_MONTHLY_REVENUE_SQL = DOCUMENT_CTES + f"""
SELECT product_category, strftime(purchase_timestamp, '%Y-%m') AS month, COUNT(*) AS items_count,
       {money('price', 'freight_value')} AS total_revenue
FROM line GROUP BY 1, 2"""

_DELAYS = f"""
, dl AS (SELECT order_id, state, estimated_delivery_date,
                {ms('estimated_delivery_date', 'delivered_customer_date')} AS d
         FROM doc WHERE delivered_customer_date IS NOT NULL AND estimated_delivery_date IS NOT NULL)"""

DELAY_BY_STATE_SQL = DOCUMENT_CTES + _DELAYS + f"""
SELECT state, COUNT(*) AS orders, {sql_mean('d')} / 86400000.0::DOUBLE AS avg_delay,
       100.0::DOUBLE * COUNT(*) FILTER (WHERE d > 0) / COUNT(*) AS late_pct
FROM dl GROUP BY state"""

LATE_DELIVERY_RATE_BY_MONTH_SQL = DOCUMENT_CTES + _DELAYS + f"""
SELECT strftime(estimated_delivery_date, '%Y-%m') AS month, COUNT(*) AS delivered,
       COUNT(*) FILTER (WHERE d > 0) AS late,
       100.0::DOUBLE * COUNT(*) FILTER (WHERE d > 0) / COUNT(*) AS late_pct,
       {sql_mean('CASE WHEN d > 0 THEN d END')} / 86400000.0::DOUBLE AS avg_late_days
FROM dl GROUP BY 1"""

APPROVAL_LAG_BY_MONTH_SQL = DOCUMENT_CTES + f"""
SELECT strftime(purchase_timestamp, '%Y-%m') AS month, COUNT(*) AS orders,
       {sql_mean('lag')} / 3600000.0::DOUBLE AS avg_lag_hours,
       CAST(MAX(lag) AS DOUBLE) / 3600000.0::DOUBLE AS max_lag_hours,
       COUNT(*) FILTER (WHERE lag > 86400000) AS over_24h
FROM (SELECT purchase_timestamp, {ms('purchase_timestamp', 'approved_at')} AS lag FROM doc
      WHERE purchase_timestamp IS NOT NULL AND approved_at IS NOT NULL)
GROUP BY 1"""

BASKET_SIZE_DISTRIBUTION_SQL = DOCUMENT_CTES + """
SELECT CAST(n_items AS INTEGER) AS items_per_order, COUNT(*) AS orders,
       CAST(SUM(items_dec) AS DOUBLE) AS total_revenue
FROM docx GROUP BY 1"""

INSTALLMENTS_BY_PAYMENT_TYPE_SQL = DOCUMENT_CTES + f"""
SELECT payment_type, payment_installments, COUNT(*) AS payments, {money('payment_value')} AS total_value,
       CAST(SUM(CAST(payment_value AS DECIMAL(18,2))) AS DOUBLE) / CAST(COUNT(payment_value) AS DOUBLE) AS avg_value
FROM pay GROUP BY 1, 2"""

PAYMENT_RECONCILIATION_SQL = DOCUMENT_CTES + """
SELECT order_id, CAST(items_dec AS DOUBLE) AS items_total, CAST(pays_dec AS DOUBLE) AS payments_total,
       CAST(pays_dec - items_dec AS DOUBLE) AS difference, abs(pays_dec - items_dec) <= 0.01 AS matched
FROM docx"""

CATEGORY_BUYERS_SQL = DOCUMENT_CTES + """
, bought AS (SELECT order_id, COUNT(*) AS n FROM line WHERE product_category = 'unknown' GROUP BY order_id)
SELECT unique_id, COUNT(*) AS orders, CAST(SUM(n) AS BIGINT) AS units,
       MIN(purchase_timestamp) AS first_purchase, MAX(purchase_timestamp) AS last_purchase
FROM doc JOIN bought USING (order_id) GROUP BY unique_id"""

PAYMENTS_BY_CATEGORY_SQL = DOCUMENT_CTES + """,
revenue AS (SELECT order_id, product_category, SUM(COALESCE(price + freight_value, 0)) AS r FROM line GROUP BY ALL),
total AS (SELECT order_id, SUM(r) AS r FROM revenue GROUP BY order_id HAVING SUM(r) > 0),
part AS (SELECT doc.order_id, revenue.product_category, COALESCE(revenue.r / total.r, 1) AS part
         FROM doc LEFT JOIN total USING (order_id) LEFT JOIN revenue ON revenue.order_id = total.order_id)
SELECT payment_type, product_category, COUNT(DISTINCT pay.order_id) AS orders,
       SUM(COALESCE(payment_value, 0) * part) AS amount
FROM pay JOIN part ON pay.order_id = part.order_id GROUP BY payment_type, product_category"""
