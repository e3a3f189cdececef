"""Return times, people per period, demand and city spellings on made-up orders."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from orderlake.operators.cities import city_spellings
from orderlake.operators.demand import forecast_category_demand
from orderlake.operators.people import people_in_period, store_monthly_people, time_to_next_order
from orderlake.plans import jobs
from tests.test_baskets import day, documents


def test_return_curve_counts_those_who_may_still_return(spark):
    orders = [("1", "a", day(0)), ("2", "a", day(2)), ("3", "a", day(3)), ("4", "b", day(0)), ("5", "b", day(0)),
              ("6", "c", day(6)), ("7", "d", day(1)), ("8", "d", day(6)), ("9", None, day(10)), ("10", "e", None)]
    curve = time_to_next_order(documents(spark, [(*o, []) for o in orders])).orderBy("day").collect()
    # Waits: b 0 days, a 2, c open after 4, d 5.
    assert [tuple(r)[:3] for r in curve] == [(0, 4, 1), (2, 3, 1), (5, 1, 1)]
    assert [r.ordered_again_pct for r in curve] == pytest.approx([25, 50, 100])


def test_people_of_a_period_come_from_the_stored_months(spark, tmp):
    rng = random.Random(2)
    orders = [(str(i), rng.choice([None, *(f"u{n}" for n in range(3000))]), day(rng.randint(0, 300)), []) for i in range(9000)]
    store_monthly_people(documents(spark, orders), os.path.join(tmp, "months"))
    rows = people_in_period(spark, os.path.join(tmp, "months")).collect()
    months = sorted({f"{time:%Y-%m}" for _, _, time, _ in orders})
    assert {(r.from_month, r.to_month) for r in rows} == {(a, b) for a in months for b in months if a <= b}
    for r in rows:
        inside = [who for _, who, time, _ in orders if r.from_month <= f"{time:%Y-%m}" <= r.to_month]
        assert r.orders == len(inside)
        assert r.people_estimate == pytest.approx(len(set(inside) - {None}), rel=0.02)


def test_forecast_beats_the_mean_and_ignores_what_comes_later(spark, data_dir):
    docs = jobs._docs(spark, os.path.join(data_dir, "sf0.01"))
    rows = {(r.product_category, r.month): r for r in forecast_category_demand(docs).collect()}
    bought = F.col("order.purchase_timestamp")
    lines = docs.where(bought.isNotNull()).select(F.date_format(bought, "yyyy-MM").alias("month"), F.explode("items.product_category").alias("c"))
    counts = {(r.c, r.month): r["count"] for r in lines.groupBy("c", "month").count().collect()}
    before = sorted({m for _, m in counts if m < "2023-04"})
    assert len(before) == 27
    learned = {c for c, m in counts if m < "2023-04"}
    assert set(rows) == {(c, m) for c in learned for m in ("2023-04", "2023-05", "2023-06")}
    mean = {c: sum(counts.get((c, m), 0) for m in before) / len(before) for c in learned}
    assert all(r.actual == counts.get(key, 0) and r.forecast >= 0 for key, r in rows.items())
    error = sum((r.forecast - r.actual) ** 2 for r in rows.values())
    assert error < 0.7 * sum((mean[c] - r.actual) ** 2 for (c, _), r in rows.items())
    earlier = forecast_category_demand(docs.where(bought < "2023-04-01")).collect()
    assert {(r.product_category, r.month): r.forecast for r in earlier} == {k: r.forecast for k, r in rows.items()}
    assert forecast_category_demand(docs, "2020-01").count() == 0


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_spellings_equal_comparing_all_names(spark):
    rng = random.Random(5)
    names = {"".join(rng.choices("abé-", k=rng.randint(1, 9))) for _ in range(150)} | {"Ó", "Sao Paulo", "São Paulo", "São Paulo "}
    rows = [(rng.choice(["SP", "RJ", None]), rng.choice([*names, None]), f"c{rng.randint(0, 300)}") for _ in range(900)]
    cities = {}
    for state, city, account in rows:
        if state and city:
            cities.setdefault(state, {}).setdefault(city, set()).add(account)
    expected = {
        (state, a, b, distance(a, b), len(found[a]), len(found[b]))
        for state, found in cities.items() for a in found for b in found if a < b and distance(a, b) <= 2
    }
    got = city_spellings(spark.createDataFrame(rows, "state string, city string, customer_id string")).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_one_day_without_orders(spark):
    empty = documents(spark, [("1", "a", dt.datetime(2022, 1, 1), [])]).limit(0)
    assert time_to_next_order(empty).count() == 0
