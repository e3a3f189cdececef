"""Approximate jobs against exact brute-force answers on the same tables."""

import math
import os

import pytest
from pyspark.sql import functions as F

from orderlake.operators import kpis, sketches
from orderlake.operators.documents import build_documents
from orderlake.sources.raw import load_all_raw


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def docs(request, spark, data_dir):
    return build_documents(load_all_raw(spark, os.path.join(data_dir, request.param))).cache()


def test_distinct_people_within_bounds(docs):
    est = {r["state"]: (r["orders"], r["people_estimate"]) for r in sketches.approx_distinct_customers_by_state(docs).collect()}
    exact = {
        r["state"]: (r["orders"], r["people"])
        for r in docs.groupBy(F.col("customer.state").alias("state"))
        .agg(F.count(F.lit(1)).alias("orders"), F.count_distinct("customer.unique_id").alias("people"))
        .collect()
    }
    assert est.keys() == exact.keys()
    for state, (orders, people) in exact.items():
        assert est[state][0] == orders
        if people < 100:
            assert est[state][1] == people
        else:
            assert abs(est[state][1] - people) <= 0.05 * people


def _rank_ok(values, value, q):
    values = sorted(values)
    n = len(values)
    lo = sum(v < value for v in values)
    hi = sum(v <= value for v in values)
    return value in values and lo - 1 <= q * n + 0.01 * n and hi + 1 >= q * n - 0.01 * n


def test_delay_quantiles_rank_error(docs):
    delays = kpis.delivery_delays(docs).join(
        docs.select(F.col("_id").alias("order_id"), F.col("customer.state").alias("state")), "order_id"
    ).collect()
    groups = {("all", None): [r["delay_days"] for r in delays]}
    for r in delays:
        groups.setdefault(("state", r["state"]), []).append(r["delay_days"])
    out = sketches.delay_quantiles(docs).collect()
    assert {(r["scope"], r["state"]) for r in out} == set(groups)
    for r in out:
        values = groups[(r["scope"], r["state"])]
        assert r["orders"] == len(values)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(values, r[name], q)


def test_payment_quantiles_rank_error(docs):
    pays = kpis.unnest_payments(docs).where(F.col("payment_value").isNotNull()).collect()
    groups = {}
    for r in pays:
        groups.setdefault(r["payment_type"], []).append(r["payment_value"])
    out = sketches.payment_value_quantiles(docs).collect()
    assert {r["payment_type"] for r in out} == set(groups)
    for r in out:
        values = groups[r["payment_type"]]
        assert r["payments"] == len(values)
        assert _rank_ok(values, r["p50"], 0.5) and _rank_ok(values, r["p95"], 0.95)


def test_frequent_products_are_exactly_the_heavy_ones(docs):
    lines = kpis.item_revenue(docs).where(F.col("product_id").isNotNull())
    n = lines.count()
    exact = {r["product_id"]: r["c"] for r in lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    heavy = {p: c for p, c in exact.items() if c >= 0.01 * n}
    got = {r["product_id"]: r["line_count_estimate"] for r in sketches.frequent_products(docs).collect()}
    assert got == heavy


def test_sample_is_seeded_and_stratified(docs):
    a = sketches.sample_documents_by_state(docs, fraction=0.1, seed=3)
    b = sketches.sample_documents_by_state(docs.repartition(3), fraction=0.1, seed=3)
    assert sorted(r["_id"] for r in a.collect()) == sorted(r["_id"] for r in b.collect())
    sizes = {r["state"]: r["n"] for r in docs.groupBy(F.col("customer.state").alias("state")).agg(F.count(F.lit(1)).alias("n")).collect()}
    drawn = {r["state"]: r["n"] for r in a.groupBy(F.col("customer.state").alias("state")).agg(F.count(F.lit(1)).alias("n")).collect()}
    for state, n in sizes.items():
        k = drawn.get(state, 0)
        assert abs(k - 0.1 * n) <= 3 * math.sqrt(n * 0.1 * 0.9) + 1


def test_small_groups_are_counted_exactly(spark):
    # made-up people: group g holds g distinct ids, each seen twice
    ids = spark.range(1, 121).select(
        F.col("id").alias("g"), F.explode(F.sequence(F.lit(1), F.col("id") * 2)).alias("i")
    )
    docs = ids.select(
        F.struct(
            F.col("g").cast("string").alias("state"),
            F.concat_ws("-", F.col("g"), F.col("i") % F.col("g")).alias("unique_id"),
        ).alias("customer")
    )
    out = {r["state"]: r["people_estimate"] for r in sketches.approx_distinct_customers_by_state(docs).collect()}
    assert all(out[str(g)] == g for g in range(1, 100))
    assert all(abs(out[str(g)] - g) <= 0.05 * g for g in range(100, 121))
