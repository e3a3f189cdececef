"""Streaming jobs on small feeds written by the tests, with restarts.

All rows are made up for the tests.
"""

import os

import pandas as pd
import pytest

from orderlake.session import ROCKSDB_STATE_STORE, STATE_STORE_PROVIDER_KEY
from orderlake.streaming import joined, orders

ORDER_COLUMNS = [
    "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
    "order_delivered_customer_date", "order_estimated_delivery_date",
]


def _append(spark, folder, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


ORDER_SCHEMA = ", ".join(f"{c} string" for c in ORDER_COLUMNS)
PAY_SCHEMA = "order_id string, payment_sequential int, payment_type string, payment_installments int, payment_value double"
ITEM_SCHEMA = "order_id string, order_item_id int, product_id string, price double, freight_value double"


def _order(oid, ts="2022-01-01 10:00:00", status="delivered", delivered=None, promised=None):
    return (oid, "c", status, ts, None, delivered, promised)


def test_dedupe_survives_a_restart(spark, tmp):
    feed, sink, cp = (os.path.join(tmp, x) for x in ("feed", "sink", "cp"))
    _append(spark, feed, [_order("a"), _order("a"), _order("b")], ORDER_SCHEMA)
    orders.dedupe_orders(spark, feed, sink, cp)
    _append(spark, feed, [_order("a", status="shipped"), _order("c")], ORDER_SCHEMA)
    orders.dedupe_orders(spark, feed, sink, cp)
    ids = sorted(r["order_id"] for r in spark.read.parquet(sink).collect())
    assert ids == ["a", "b", "c"]


def test_dedupe_state_in_rocksdb_survives_a_restart(spark, tmp):
    feed, sink, cp = (os.path.join(tmp, x) for x in ("feed", "sink", "cp"))
    previous = spark.conf.get(STATE_STORE_PROVIDER_KEY)
    spark.conf.set(STATE_STORE_PROVIDER_KEY, ROCKSDB_STATE_STORE)
    try:
        _append(spark, feed, [_order("a"), _order("a"), _order("b")], ORDER_SCHEMA)
        orders.dedupe_orders(spark, feed, sink, cp)
        _append(spark, feed, [_order("b", status="shipped"), _order("c"), _order("a")], ORDER_SCHEMA)
        orders.dedupe_orders(spark, feed, sink, cp)
    finally:
        spark.conf.set(STATE_STORE_PROVIDER_KEY, previous)
    ids = sorted(r["order_id"] for r in spark.read.parquet(sink).collect())
    assert ids == ["a", "b", "c"]
    with open(os.path.join(cp, "offsets", "1")) as fh:
        assert "RocksDBStateStoreProvider" in fh.read()


def test_payments_before_their_order_wait_for_it(spark, tmp):
    ofeed, pfeed, sink, cp = (os.path.join(tmp, x) for x in ("o", "p", "sink", "cp"))
    _append(spark, pfeed, [("x", 1, "voucher", 1, 10.0), ("x", 2, "voucher", 1, 5.5),
                           ("ghost", 1, "boleto", 1, 99.0), ("y", 1, None, 1, None)], PAY_SCHEMA)
    _append(spark, ofeed, [_order("z")], ORDER_SCHEMA)
    joined.payment_mix(spark, ofeed, pfeed, sink, cp)
    assert joined.read_payment_mix(spark, sink).count() == 0
    _append(spark, ofeed, [_order("x"), _order("y")], ORDER_SCHEMA)
    _append(spark, pfeed, [("x", 3, "credit_card", 2, 20.0)], PAY_SCHEMA)
    joined.payment_mix(spark, ofeed, pfeed, sink, cp)
    joined.payment_mix(spark, ofeed, pfeed, sink, cp)
    mix = [tuple(r) for r in joined.read_payment_mix(spark, sink).collect()]
    assert [m[:3] for m in mix] == [("voucher", 2, 15.5), ("credit_card", 1, 20.0), (None, 1, 0.0)]
    assert sum(m[3] for m in mix) == pytest.approx(100.0)


def test_daily_orders_attach_lines_in_any_order(spark, tmp):
    ofeed, ifeed, sink, cp = (os.path.join(tmp, x) for x in ("o", "i", "sink", "cp"))
    _append(spark, ifeed, [("a", 1, "p", 1.0, 1.0), ("a", 2, "p", 1.0, 1.0)], ITEM_SCHEMA)
    _append(spark, ofeed, [_order("b", "2022-01-02 00:00:00")], ORDER_SCHEMA)
    joined.daily_orders(spark, ofeed, ifeed, sink, cp)
    _append(spark, ofeed, [_order("a", "2022-01-01 09:00:00"), _order("a", "2022-01-03T08:00:00"),
                           _order("c", "not-a-date")], ORDER_SCHEMA)
    _append(spark, ifeed, [("b", 1, "p", 1.0, 1.0), ("a", 3, "p", 1.0, 1.0)], ITEM_SCHEMA)
    joined.daily_orders(spark, ofeed, ifeed, sink, cp)
    out = {str(r["purchase_date"]): (r["orders"], r["lines"]) for r in joined.read_daily_orders(spark, sink).collect()}
    assert out == {"2022-01-01": (1, 3), "2022-01-02": (1, 1), "2022-01-03": (1, 3)}


def test_delivery_alerts_once_per_order_and_delay(spark, tmp):
    feed, sink, cp = (os.path.join(tmp, x) for x in ("feed", "sink", "cp"))
    late = _order("a", delivered="2022-01-20 12:00:00", promised="2022-01-10 00:00:00")
    on_time = _order("b", delivered="2022-01-12 00:00:00", promised="2022-01-10 00:00:00")
    _append(spark, feed, [late, late, on_time], ORDER_SCHEMA)
    orders.delivery_alerts(spark, feed, sink, cp)
    _append(spark, feed, [late], ORDER_SCHEMA)
    orders.delivery_alerts(spark, feed, sink, cp)
    rows = [tuple(r) for r in spark.read.parquet(sink).collect()]
    assert rows == [("a", 10.5)]


def test_latest_status_moves_forward(spark, tmp):
    feed, sink, cp = (os.path.join(tmp, x) for x in ("feed", "sink", "cp"))
    _append(spark, feed, [_order("a", status="shipped")], ORDER_SCHEMA)
    orders.latest_order_status(spark, feed, sink, cp)
    _append(spark, feed, [_order("a", status="delivered"), _order("b", status="created")], ORDER_SCHEMA)
    orders.latest_order_status(spark, feed, sink, cp)
    _append(spark, feed, [_order("a", status="approved")], ORDER_SCHEMA)
    orders.latest_order_status(spark, feed, sink, cp)
    out = {r["order_id"]: r["status"] for r in orders.read_latest_order_status(spark, sink).collect()}
    assert out == {"a": "delivered", "b": "created"}


def test_hourly_windows_drop_rows_beyond_the_allowance(spark, tmp):
    feed, sink, cp = (os.path.join(tmp, x) for x in ("feed", "sink", "cp"))
    _append(spark, feed, [_order("a", "2022-01-01 10:05:00"), _order("b", "2022-01-01 10:50:00"),
                          _order("c", "2022-01-01 15:00:00")], ORDER_SCHEMA)
    orders.hourly_orders(spark, feed, sink, cp, lateness="1 hour")
    _append(spark, feed, [_order("d", "2022-01-01 10:30:00"), _order("e", "2022-01-01 20:00:00")], ORDER_SCHEMA)
    orders.hourly_orders(spark, feed, sink, cp, lateness="1 hour")
    _append(spark, feed, [_order("f", "2022-01-01 23:00:00")], ORDER_SCHEMA)
    orders.hourly_orders(spark, feed, sink, cp, lateness="1 hour")
    out = {str(r["hour_start"]): r["orders"] for r in spark.read.parquet(sink).collect()}
    assert out["2022-01-01 10:00:00"] == 2
    assert "2022-01-01 15:00:00" in out


def test_daily_orders_take_the_last_day_of_the_calendar(spark, tmp):
    ofeed, ifeed, sink, cp = (os.path.join(tmp, x) for x in ("o", "i", "sink", "cp"))
    _append(spark, ofeed, [_order("x", ts="9999-12-31 10:00:00")], ORDER_SCHEMA)
    _append(spark, ifeed, [("x", 1, "p", 1.0, 1.0)], ITEM_SCHEMA)
    joined.daily_orders(spark, ofeed, ifeed, sink, cp)
    assert [(str(r[0]), r[1], r[2]) for r in joined.read_daily_orders(spark, sink).collect()] == [("9999-12-31", 1, 1)]


def _state_operators(spark, checkpoint):
    return {r["operatorName"] for r in spark.read.format("state-metadata").load(checkpoint).collect()}


def test_daily_orders_need_no_python_call_per_order(spark, tmp):
    ofeed, ifeed, sink, cp = (os.path.join(tmp, x) for x in ("o", "i", "sink", "cp"))
    for _ in range(2):
        _append(spark, ofeed, [_order("a"), _order("a")], ORDER_SCHEMA)
        _append(spark, ifeed, [("a", 1, "p", 1.0, 1.0)] * 2, ITEM_SCHEMA)
        joined.daily_orders(spark, ofeed, ifeed, sink, cp)
    assert [(str(r[0]), r[1], r[2]) for r in joined.read_daily_orders(spark, sink).collect()] == [("2022-01-01", 1, 4)]
    assert _state_operators(spark, cp) == {"dedupe", "symmetricHashJoin"}


def test_payment_mix_needs_no_python_call_per_order(spark, tmp):
    ofeed, pfeed, sink, cp = (os.path.join(tmp, x) for x in ("o", "p", "sink", "cp"))
    for _ in range(2):
        _append(spark, ofeed, [_order("a"), _order("a")], ORDER_SCHEMA)
        _append(spark, pfeed, [("a", 1, "voucher", 1, 2.5)] * 2, PAY_SCHEMA)
        joined.payment_mix(spark, ofeed, pfeed, sink, cp)
    assert [tuple(r) for r in joined.read_payment_mix(spark, sink).collect()] == [("voucher", 4, 10.0, 100.0)]
    assert _state_operators(spark, cp) == {"dedupe", "symmetricHashJoin"}
