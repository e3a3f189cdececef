"""Jobs keep whole, exact results when one key holds most of the rows.

All documents are made up for the tests.
"""

import datetime as dt
import random

import pandas as pd
import pytest

from orderlake.operators import analytics
from orderlake.operators.documents import pick_one_per_id
from orderlake.schemas import DOCUMENT_SCHEMA


def _doc(i, person, bought):
    return (
        f"o{i:05d}",
        ("delivered", bought, None, None, None),
        (f"c{i}", person, None, None, "SP"),
        [],
        [],
    )


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(3)
    start = dt.datetime(2022, 1, 1)
    rows = []
    for i in range(6000):
        person = "hot" if i % 3 else f"p{rng.randrange(400)}"
        bought = start + dt.timedelta(minutes=rng.randrange(500_000))
        rows.append(_doc(i, person, bought))
    rows.append(_doc(99998, "hot", start))
    rows.append(_doc(99999, "hot", start))
    return rows, spark.createDataFrame(rows, DOCUMENT_SCHEMA).repartition(7)


def test_days_between_orders_across_partitions(skewed):
    rows, docs = skewed
    frame = pd.DataFrame([(r[0], r[2][1], r[1][1]) for r in rows], columns=["order_id", "person", "ts"])
    frame = frame.sort_values(["person", "ts", "order_id"])
    frame["prev"] = frame.groupby("person")["order_id"].shift(1)
    frame["prev_ts"] = frame.groupby("person")["ts"].shift(1)
    expected = {
        r.order_id: (r.person, r.prev, (r.ts - r.prev_ts).total_seconds() * 1000 / 86_400_000)
        for r in frame.itertuples() if isinstance(r.prev, str)
    }
    got = {
        r["order_id"]: (r["unique_id"], r["previous_order_id"], r["days_since_previous"])
        for r in analytics.days_between_orders(docs).collect()
    }
    assert got == expected


def test_one_document_per_id_with_a_hot_id(spark, skewed):
    rows, _ = skewed
    copies = [("same",) + r[1:] for r in rows[:3000]]
    docs = spark.createDataFrame(copies + rows[3000:], DOCUMENT_SCHEMA)
    kept = pick_one_per_id(docs).collect()
    assert len(kept) == 1 + len(rows) - 3000
    hot = [r for r in kept if r["_id"] == "same"][0]
    assert tuple(hot["order"]) == min(tuple(r[1]) for r in copies if r[1][3] is None)


def test_days_between_orders_at_the_end_of_the_calendar(spark):
    docs = spark.createDataFrame(
        [_doc(1, "p", dt.datetime(9999, 12, 30)), _doc(2, "p", dt.datetime(9999, 12, 31))], DOCUMENT_SCHEMA
    )
    rows = analytics.days_between_orders(docs).collect()
    assert [(r["order_id"], r["previous_order_id"], r["days_since_previous"]) for r in rows] == [
        ("o00002", "o00001", 1.0)
    ]
