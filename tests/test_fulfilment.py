"""Seller performance and carrier hand-over lag on a small hand-checked export.

All rows are made up for the tests.
"""

import os

import pytest

from orderlake.plans import jobs

ORDER_COLUMNS = (
    "order_id string, customer_id string, order_status string, order_purchase_timestamp string, "
    "order_approved_at string, order_delivered_carrier_date string, "
    "order_delivered_customer_date string, order_estimated_delivery_date string, note string"
)

ORDERS = [
    ("a1", "c1", "shipped", "2022-01-03 10:00:00", "2022-01-03 12:00:00", "2022-01-05 12:00:00", None, "2022-01-20 00:00:00", "x"),
    # the same order re-sent once delivered
    ("a1", "c1", "delivered", "2022-01-03 10:00:00", "2022-01-03 12:00:00", "2022-01-05 12:00:00", "2022-01-09 10:00:00", "2022-01-20 00:00:00", "x"),
    # first sent before the hand-over, then again after it
    ("a2", "c2", "approved", "2022-01-20 08:00:00", "2022-01-20 09:00:00", "NA", None, "2022-02-10 00:00:00", None),
    ("a2", "c2", "shipped", "2022-01-20 08:00:00", "2022-01-20 09:00:00", "2022-01-25T09:00:00", None, "2022-02-10 00:00:00", None),
    # hand-over recorded before the approval
    ("a3", "c3", "shipped", "2022-02-01 00:00:00", "2022-02-02 00:00:00", "2022-02-01 12:00:00", None, "2022-02-20 00:00:00", None),
    # unparseable purchase time: its lag falls in the null month
    ("a4", "c4", "shipped", "not-a-date", "2022-03-01 00:00:00", "2022-03-02 00:00:00", None, "2022-03-20 00:00:00", None),
    # never approved: no lag
    ("a5", "c5", "shipped", "2022-03-05 10:00:00", None, "2022-03-06 00:00:00", None, "2022-03-25 00:00:00", None),
]

LINE_COLUMNS = (
    "order_id string, order_item_id int, product_id string, seller_id string, "
    "shipping_limit_date string, price double, freight_value double"
)

LINES = [
    ("a1", 1, "p1", "s1", "2022-01-05 00:00:00", 10.0, 1.0),
    ("a1", 2, "p2", "s2", "2022-01-06 00:00:00", 20.0, 2.0),
    ("a2", 1, "p1", "s1", "2022-01-26 00:00:00", 30.0, 0.0),
    ("a2", 1, "p1", "s1", "2022-01-26 00:00:00", 30.0, 0.0),
    ("a3", 1, "p3", "s2", "pending", 5.0, None),
    ("a5", 1, "p1", "NA", "2022-03-07 00:00:00", 7.0, 1.0),
    ("zz", 1, "p1", "s1", "2022-01-01 00:00:00", 500.0, 5.0),
]


@pytest.fixture()
def export(spark, tmp):
    folder = os.path.join(tmp, "export")
    spark.createDataFrame(ORDERS, ORDER_COLUMNS).write.parquet(os.path.join(folder, "shop_orders.parquet"))
    spark.createDataFrame(LINES, LINE_COLUMNS).write.parquet(os.path.join(folder, "order_items.parquet"))
    return folder


def test_seller_performance(spark, export):
    out = {r["seller_id"]: r.asDict() for r in jobs.seller_performance(spark, export).collect()}
    assert set(out) == {"s1", "s2", None}
    s1 = out["s1"]
    assert (s1["orders"], s1["lines"], s1["total_revenue"]) == (2, 3, 71.0)
    assert (s1["handed_over_lines"], s1["late_lines"]) == (3, 1)
    assert s1["late_pct"] == pytest.approx(100.0 / 3)
    s2 = out["s2"]
    assert (s2["orders"], s2["lines"], s2["total_revenue"]) == (2, 2, 22.0)
    assert (s2["handed_over_lines"], s2["late_lines"], s2["late_pct"]) == (1, 0, 0.0)
    none = out[None]
    assert (none["orders"], none["lines"], none["total_revenue"], none["late_pct"]) == (1, 1, 8.0, 0.0)


def test_seller_without_handed_over_lines_has_no_rate(spark, tmp):
    folder = os.path.join(tmp, "export")
    orders = [("b1", "c1", "processing", "2022-01-03 10:00:00", "2022-01-03 11:00:00", None, None, None, None)]
    lines = [("b1", 1, "p1", "s9", "2022-01-05 00:00:00", 10.0, 1.0)]
    spark.createDataFrame(orders, ORDER_COLUMNS).write.parquet(os.path.join(folder, "shop_orders.parquet"))
    spark.createDataFrame(lines, LINE_COLUMNS).write.parquet(os.path.join(folder, "order_items.parquet"))
    (row,) = jobs.seller_performance(spark, folder).collect()
    assert (row["handed_over_lines"], row["late_lines"], row["late_pct"]) == (0, 0, None)


def test_carrier_handover_lag(spark, export):
    out = {r["month"]: r.asDict() for r in jobs.carrier_handover_lag(spark, export).collect()}
    assert set(out) == {"2022-01", "2022-02", None}
    jan = out["2022-01"]
    assert (jan["orders"], jan["avg_lag_hours"], jan["max_lag_hours"]) == (2, 84.0, 120.0)
    assert (jan["over_72h"], jan["before_approval"]) == (1, 0)
    feb = out["2022-02"]
    assert (feb["orders"], feb["avg_lag_hours"], feb["before_approval"]) == (1, -12.0, 1)
    assert (out[None]["orders"], out[None]["avg_lag_hours"]) == (1, 24.0)
