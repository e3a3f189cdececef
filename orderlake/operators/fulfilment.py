"""Fulfilment reports: how quickly orders reach the carrier.

They read raw columns that the order documents leave out: each line's seller
and shipping deadline, and each order's carrier hand-over time. An order
that appears in several export rows (exact repeats, a shipped row re-sent as
delivered) is first reduced to one row per order id, taking the earliest
parsed time of each event over its rows: every row that records an event
records the same event, and a row sent before the event carries null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.cleaning import parse_timestamp
from orderlake.functions.duckdb_sql import DOCUMENT_CTES, ms, tok, ts
from orderlake.functions.duckdb_sql import exact_mean as sql_mean
from orderlake.functions.money import MILLIS_PER_DAY, MILLIS_PER_HOUR, exact_mean, money_sum, ms_between
from orderlake.operators.analytics import month_text
from orderlake.operators.kpis import _delay_millis

# A hand-over later than this after approval counts as slow.
SLOW_HANDOVER_HOURS = 72


def order_events(orders: DataFrame) -> DataFrame:
    """One row per order id: earliest purchase, approval and carrier hand-over.

    ``orders`` has the text columns of ``ORDER_HANDOVER_SCHEMA``. A plain
    per-key aggregate, so repeated rows of an order combine map-side.
    """
    return (
        orders.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.min(parse_timestamp(F.col("order_purchase_timestamp"))).alias("purchase_timestamp"),
            F.min(parse_timestamp(F.col("order_approved_at"))).alias("approved_at"),
            F.min(parse_timestamp(F.col("order_delivered_carrier_date"))).alias("carrier_date"),
        )
    )


def seller_performance(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller: orders, lines, revenue and lines handed over after the deadline.

    Lines of orders missing from the orders export drop out, as they do from
    the documents; a null seller is a group. A line is ``handed_over`` when
    its order has a carrier hand-over time and the line a parseable shipping
    deadline, and ``late`` when the hand-over came after the deadline.
    ``late_pct`` is null for a seller with no handed-over line.

    The seller aggregate is partial per task before its shuffle, so a seller
    holding a large share of all lines does not load one task; the distinct
    order count is grouped by (seller, order) first for the same reason.
    """
    events = order_events(orders).select("order_id", "carrier_date")
    rows = lines.join(events, "order_id").select(
        "seller_id",
        "order_id",
        "price",
        "freight_value",
        "carrier_date",
        parse_timestamp(F.col("shipping_limit_date")).alias("limit_date"),
    )
    known = F.col("carrier_date").isNotNull() & F.col("limit_date").isNotNull()
    late = known & (F.col("carrier_date") > F.col("limit_date"))
    return (
        rows.groupBy("seller_id")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.count(F.lit(1)).alias("lines"),
            money_sum(F.col("price"), F.col("freight_value")).alias("total_revenue"),
            F.count_if(known).alias("handed_over_lines"),
            F.count_if(late).alias("late_lines"),
        )
        .withColumn(
            "late_pct",
            F.try_divide(F.lit(100.0) * F.col("late_lines"), F.col("handed_over_lines").cast("double")),
        )
    )


def carrier_handover_lag(orders: DataFrame) -> DataFrame:
    """Hours from payment approval to carrier hand-over, per purchase month.

    Over orders with both times; a null purchase time forms a null month.
    ``before_approval`` counts hand-overs recorded before the approval, a
    sign of clock or export trouble.
    """
    events = order_events(orders).where(
        F.col("approved_at").isNotNull() & F.col("carrier_date").isNotNull()
    )
    lags = events.select(
        month_text(F.col("purchase_timestamp")).alias("month"),
        ms_between(F.col("approved_at"), F.col("carrier_date")).alias("lag_ms"),
    )
    return (
        lags.groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            exact_mean(F.col("lag_ms")).alias("_mean_ms"),
            F.max("lag_ms").alias("_max_ms"),
            F.count_if(F.col("lag_ms") > SLOW_HANDOVER_HOURS * MILLIS_PER_HOUR).alias("over_72h"),
            F.count_if(F.col("lag_ms") < 0).alias("before_approval"),
        )
        .select(
            "month",
            "orders",
            (F.col("_mean_ms") / MILLIS_PER_HOUR).alias("avg_lag_hours"),
            (F.col("_max_ms") / MILLIS_PER_HOUR).alias("max_lag_hours"),
            "over_72h",
            "before_approval",
        )
    )


def delivery_delay_by_seller(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """What each seller's customers see: delay and share of late deliveries.

    ``docs`` are order documents, ``lines`` the raw order lines with their seller.
    An order with a known delay counts once for every seller with a line in it;
    ``delivered_lines`` counts their line rows in those orders.
    """
    shares = lines.where(F.col("order_id").isNotNull()).groupBy("seller_id", "order_id").agg(
        F.count(F.lit(1)).alias("lines")
    )
    return (
        shares.join(_delay_millis(docs), "order_id")
        .groupBy("seller_id")
        .agg(
            F.sum("lines").alias("delivered_lines"),
            F.count(F.lit(1)).alias("delivered_orders"),
            (exact_mean(F.col("delay_ms")) / MILLIS_PER_DAY).alias("avg_delay"),
            (F.lit(100.0) * F.count_if(F.col("delay_ms") > 0) / F.count(F.lit(1))).alias("late_pct"),
        )
    )


def seller_record_at_purchase(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Each order's sellers with their delivery record at the moment of purchase.

    The record covers the seller's other orders delivered strictly before the
    purchase: their number, how many were late and their mean delay. A model that
    predicts delays can use it without seeing what came later.

    Totals are carried from day to day, and events are put in order only within
    one seller's day, so a seller with very many orders spreads over many tasks.
    """
    delivered, promised = F.col("order.delivered_customer_date"), F.col("order.estimated_delivery_date")
    orders = docs.select(
        F.col("_id").alias("order_id"),
        F.col("order.purchase_timestamp").alias("bought"),
        F.when(promised.isNotNull(), delivered).alias("delivered"),
        ms_between(promised, delivered).alias("delay"),
    )
    sold = lines.select("seller_id", "order_id").distinct().join(orders, "order_id")
    late = (F.col("delay") > 0).cast("long")
    none = F.lit(0).cast("long")

    def events(at: str, *record: Column, is_delivery: bool) -> DataFrame:
        n, n_late, delay = record
        return sold.where(F.col(at).isNotNull()).select(
            "seller_id", F.col(at).alias("ts"), F.col(at).cast("date").alias("day"),
            F.lit(is_delivery).alias("is_delivery"), "order_id",
            n.alias("n"), n_late.alias("late"), delay.alias("delay"),
        )

    # A purchase takes its own delivery out of the record, should that be dated earlier.
    own = F.coalesce(F.col("delivered") < F.col("bought"), F.lit(False))
    purchases = events(
        "bought", *[F.when(own, -value).otherwise(none) for value in (F.lit(1).cast("long"), late, F.col("delay"))],
        is_delivery=False,
    )
    deliveries = events("delivered", F.lit(1).cast("long"), late, F.col("delay"), is_delivery=True)
    timeline = deliveries.unionByName(purchases)
    measures = ("n", "late", "delay")

    def delivered_sum(name: str) -> Column:
        return F.sum(F.when(F.col("is_delivery"), F.col(name)).otherwise(none))

    earlier_days = Window.partitionBy("seller_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (
        timeline.groupBy("seller_id", "day")
        .agg(*[delivered_sum(m).alias(m) for m in measures])
        .select(
            F.col("seller_id").alias("_seller"), F.col("day").alias("_day"),
            *[F.coalesce(F.sum(m).over(earlier_days), none).alias(f"before_{m}") for m in measures],
        )
    )
    # At the same instant, purchases come before deliveries.
    so_far = Window.partitionBy("seller_id", "day").orderBy("ts", "is_delivery")
    record = (
        timeline.withColumns({f"today_{m}": delivered_sum(m).over(so_far) for m in measures})
        .where(~F.col("is_delivery"))
        .join(days, F.col("seller_id").eqNullSafe(F.col("_seller")) & (F.col("day") == F.col("_day")))
    )
    total = {m: F.col(f"before_{m}") + F.col(f"today_{m}") + F.col(m) for m in measures}
    return record.select(
        "order_id",
        "seller_id",
        total["n"].alias("prior_delivered"),
        total["late"].alias("prior_late"),
        (F.try_divide(total["delay"].cast("double"), total["n"].cast("double")) / MILLIS_PER_DAY).alias(
            "prior_avg_delay"
        ),
    )


# DuckDB statements of the reports over the stored tables.
SELLER_RECORD_AT_PURCHASE_SQL = DOCUMENT_CTES + f"""
, sold AS (SELECT DISTINCT {tok('seller_id')} AS seller_id, {tok('order_id')} AS order_id FROM order_items),
past AS (
  SELECT seller_id, order_id, delivered_customer_date AS delivered,
         CAST({ms('estimated_delivery_date', 'delivered_customer_date')} AS BIGINT) AS delay
  FROM sold JOIN doc USING (order_id)
  WHERE delivered_customer_date IS NOT NULL AND estimated_delivery_date IS NOT NULL)
SELECT s.order_id, s.seller_id, COUNT(p.order_id) AS prior_delivered,
       COUNT(*) FILTER (WHERE p.delay > 0) AS prior_late,
       AVG(p.delay) / 86400000.0::DOUBLE AS prior_avg_delay
FROM sold s JOIN doc ON s.order_id = doc.order_id
LEFT JOIN past p ON p.seller_id IS NOT DISTINCT FROM s.seller_id
  AND p.order_id <> s.order_id AND p.delivered < doc.purchase_timestamp
WHERE doc.purchase_timestamp IS NOT NULL
GROUP BY s.order_id, s.seller_id"""

DELIVERY_DELAY_BY_SELLER_SQL = DOCUMENT_CTES + f"""
, delays AS (
  SELECT order_id, CAST({ms('estimated_delivery_date', 'delivered_customer_date')} AS BIGINT) AS delay
  FROM doc WHERE delivered_customer_date IS NOT NULL AND estimated_delivery_date IS NOT NULL),
seller_orders AS (
  SELECT {tok('seller_id')} AS seller_id, {tok('order_id')} AS order_id, COUNT(*) AS n
  FROM order_items GROUP BY 1, 2)
SELECT seller_id, CAST(SUM(n) AS BIGINT) AS delivered_lines, COUNT(*) AS delivered_orders,
       AVG(delay) / 86400000.0::DOUBLE AS avg_delay,
       100.0::DOUBLE * COUNT(*) FILTER (WHERE delay > 0) / COUNT(*) AS late_pct
FROM seller_orders JOIN delays USING (order_id) GROUP BY seller_id"""

_EVENTS = f"""
WITH ev AS (
  SELECT {tok('order_id')} AS order_id,
         MIN({ts('order_purchase_timestamp')}) AS purchase_timestamp,
         MIN({ts('order_approved_at')}) AS approved_at,
         MIN({ts('order_delivered_carrier_date')}) AS carrier_date
  FROM shop_orders WHERE {tok('order_id')} IS NOT NULL GROUP BY 1)"""

def order_backlog_by_day(orders: DataFrame) -> DataFrame:
    """Orders waiting for approval, for hand-over and for delivery at each day's end.

    ``orders`` has the text columns of ``ORDER_PROGRESS_SCHEMA``. Orders whose end is unknown are
    left out: canceled and unavailable ones, and delivered ones without a
    delivery time. Every day from the first to the last purchase has a row.

    An order enters and leaves a state once, so the days' changes are summed
    and then added up over the calendar.
    """
    def day(column: str) -> Column:
        return F.to_date(F.min(parse_timestamp(F.col(column))))

    known = orders.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        day("order_purchase_timestamp").alias("bought"),
        day("order_approved_at").alias("approved"),
        day("order_delivered_carrier_date").alias("handed_over"),
        day("order_delivered_customer_date").alias("delivered"),
        F.coalesce(F.bool_or(F.col("order_status").isin("canceled", "unavailable")), F.lit(False)).alias("stopped"),
        F.coalesce(F.bool_or(F.col("order_status") == "delivered"), F.lit(False)).alias("arrived"),
    ).where("bought is not null and not stopped and (delivered is not null or not arrived)")

    def stay(state: str, reached: str, *ends: str) -> Column:
        """The changes that an order makes to the count of a state: in, and out again."""
        start = F.when(F.col(reached).isNotNull(), F.greatest("bought", reached))
        end = F.least(*ends) if len(ends) > 1 else F.col(ends[0])
        entered = start.isNotNull() & (end.isNull() | (start < end))
        return F.array(*[
            F.struct(F.when(entered, at).alias("day"), F.lit(state).alias("state"), F.lit(change).alias("change"))
            for at, change in ((start, 1), (end, -1))
        ])

    stays = F.concat(
        stay("awaiting_approval", "bought", "approved", "handed_over", "delivered"),
        stay("awaiting_handover", "approved", "handed_over", "delivered"),
        stay("in_delivery", "handed_over", "delivered"),
    )
    states = ("awaiting_approval", "awaiting_handover", "in_delivery")
    changes = known.select(F.inline(stays)).where("day is not null").groupBy("day").agg(
        *[F.sum(F.when(F.col("state") == s, F.col("change"))).alias(s) for s in states]
    )
    calendar = known.agg(F.min("bought").alias("since"), F.max("bought").alias("until")).where("since is not null")
    days = calendar.select(F.explode(F.sequence("since", "until")).alias("day"))
    so_far = Window.orderBy("day")  # one row per calendar day
    return days.join(changes, "day", "left").select(
        "day", *[F.coalesce(F.sum(s).over(so_far), F.lit(0)).alias(s) for s in states]
    )


SELLER_PERFORMANCE_SQL = _EVENTS + f"""
, sl AS (
  SELECT {tok('order_id')} AS order_id, {tok('seller_id')} AS seller_id,
         {ts('shipping_limit_date')} AS limit_date, price, freight_value
  FROM order_items)
SELECT seller_id, COUNT(DISTINCT sl.order_id) AS orders, COUNT(*) AS lines,
       CAST(COALESCE(SUM(CAST(price AS DECIMAL(18,2)) + CAST(freight_value AS DECIMAL(18,2))), 0) AS DOUBLE)
         AS total_revenue,
       COUNT(*) FILTER (WHERE carrier_date IS NOT NULL AND limit_date IS NOT NULL) AS handed_over_lines,
       COUNT(*) FILTER (WHERE carrier_date > limit_date) AS late_lines,
       CASE WHEN COUNT(*) FILTER (WHERE carrier_date IS NOT NULL AND limit_date IS NOT NULL) > 0
            THEN 100.0::DOUBLE * COUNT(*) FILTER (WHERE carrier_date > limit_date)
                 / CAST(COUNT(*) FILTER (WHERE carrier_date IS NOT NULL AND limit_date IS NOT NULL) AS DOUBLE)
       END AS late_pct
FROM sl JOIN ev ON sl.order_id = ev.order_id
GROUP BY seller_id"""

CARRIER_HANDOVER_LAG_SQL = _EVENTS + f"""
, lg AS (SELECT purchase_timestamp, {ms('approved_at', 'carrier_date')} AS lag FROM ev
         WHERE approved_at IS NOT NULL AND carrier_date IS NOT NULL)
SELECT strftime(purchase_timestamp, '%Y-%m') AS month, COUNT(*) AS orders,
       {sql_mean('lag')} / 3600000.0::DOUBLE AS avg_lag_hours,
       CAST(MAX(lag) AS DOUBLE) / 3600000.0::DOUBLE AS max_lag_hours,
       COUNT(*) FILTER (WHERE lag > {SLOW_HANDOVER_HOURS} * 3600000) AS over_72h,
       COUNT(*) FILTER (WHERE lag < 0) AS before_approval
FROM lg GROUP BY 1"""

ORDER_BACKLOG_BY_DAY_SQL = f"""
WITH known AS (
  SELECT order_id, MIN({ts('order_purchase_timestamp')}) AS bought, MIN({ts('order_approved_at')}) AS approved,
         MIN({ts('order_delivered_carrier_date')}) AS handed_over, MIN({ts('order_delivered_customer_date')}) AS delivered
  FROM shop_orders WHERE {tok('order_id')} IS NOT NULL GROUP BY order_id
  HAVING COUNT(*) FILTER (order_status IN ('canceled', 'unavailable')) = 0 AND bought IS NOT NULL
     AND (delivered IS NOT NULL OR COUNT(*) FILTER (order_status = 'delivered') = 0)),
days AS (SELECT CAST(unnest(generate_series(MIN(CAST(bought AS DATE)), MAX(CAST(bought AS DATE)), INTERVAL 1 DAY)) AS DATE) AS day
         FROM known),
states AS (
  SELECT day, CASE WHEN delivered < day + 1 THEN 'closed' WHEN handed_over < day + 1 THEN 'in_delivery'
                   WHEN approved < day + 1 THEN 'awaiting_handover' ELSE 'awaiting_approval' END AS state
  FROM days JOIN known ON bought < day + 1)
SELECT day, COUNT(*) FILTER (state = 'awaiting_approval') AS awaiting_approval,
       COUNT(*) FILTER (state = 'awaiting_handover') AS awaiting_handover,
       COUNT(*) FILTER (state = 'in_delivery') AS in_delivery
FROM states GROUP BY day"""
