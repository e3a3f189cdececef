"""Changes between document sets, and the overdue list. All orders are made up."""

import datetime as dt
import os
import random

from orderlake.operators.changes import apply_changes, document_changes
from orderlake.plans.store_ops import upsert_documents
from orderlake.sources.store import read_documents
from orderlake.streaming import orders
from tests.test_baskets import day, documents
from tests.test_streaming import ORDER_SCHEMA, _append, _order


def text(docs):
    return sorted(map(str, docs.collect()))


def test_changes_lead_from_the_old_documents_to_the_new(spark):
    lines = [("p", "c"), (None, "c")]
    old = [("kept", "u", day(0), lines), ("gone", None, None, []), ("late", "u", None, lines), ("less", "u", day(1), lines), (None, "u", day(1), [])]
    new = [("kept", "u", day(0), lines), ("new", "u", day(5), lines), ("late", "v", day(3), lines), ("less", "u", day(1), lines[:1]), (None, "v", day(1), [])]
    old, new = documents(spark, old), documents(spark, new)
    changes = document_changes(old, new)
    found = {r._id: (r.change, r.changed_fields, r.order is None) for r in changes.collect()}
    assert found == {
        "gone": ("removed", [], True),
        "new": ("added", [], False),
        "late": ("changed", ["customer.unique_id", "order.purchase_timestamp"], False),
        "less": ("changed", ["items"], False),
        None: ("changed", ["customer.unique_id"], False),
    }
    assert text(apply_changes(old, changes)) == text(new)
    assert document_changes(new, new).count() == 0


def test_overdue_list_does_not_depend_on_arrival(spark, tmp):
    rows = [
        _order("open", status="shipped", promised="2022-01-10 00:00:00"),
        _order("open", status="shipped", promised="2022-01-12 00:00:00"),
        _order("moved", status="shipped", promised="2022-01-05 00:00:00"),
        _order("moved", status="shipped", promised="2022-03-05 00:00:00"),
        _order("closed", status="shipped", promised="2022-01-05 00:00:00"),
        _order("closed", status="canceled", promised="2022-01-05 00:00:00"),
        _order("arrived", status="shipped", promised="2022-01-05 00:00:00"),
        _order("arrived", status="shipped", delivered="2022-01-20 00:00:00", promised="soon"),
        _order("unpromised", status="shipped", promised="soon"),
    ]
    for seed in range(3):
        random.Random(seed).shuffle(rows)
        feed, sink, checkpoint = (os.path.join(tmp, f"{name}{seed}") for name in ("feed", "sink", "checkpoint"))
        for part in (rows[:4], rows[4:7], rows[7:] + rows[:2]):  # each run restarts from the checkpoint
            _append(spark, feed, part, ORDER_SCHEMA)
            orders.watch_open_orders(spark, feed, sink, checkpoint)
        overdue = orders.read_overdue_orders(spark, sink, dt.datetime(2022, 2, 1, 12))
        assert [tuple(r) for r in overdue.collect()] == [("open", dt.datetime(2022, 1, 12), 20.5)]
