"""Nesting, the flat joined rows and the one-document choice, against the flat
rows DuckDB computes over the same raw tables."""

import collections
import os

import duckdb
import pytest

from orderlake.operators import documents
from orderlake.plans import jobs
from orderlake.sources import raw

TABLES = ("shop_orders", "customers", "products", "order_items", "payments")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def con(folder):
    connection = duckdb.connect()
    for table in TABLES:
        path = os.path.join(folder, f"{table}.parquet")
        connection.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    yield connection
    connection.close()


def _nulls_first(record):
    return tuple((v is not None, v) for v in record)


def _lists(rows):
    """Group flat (order_id, *fields) rows into sorted lists per order id."""
    out = collections.defaultdict(list)
    for order_id, *fields in rows:
        out[order_id].append(tuple(fields))
    return {k: sorted(v, key=_nulls_first) for k, v in out.items()}


def _spark_lists(df, column):
    return {r["order_id"]: [tuple(x) for x in r[column]] for r in df.collect()}


@pytest.fixture(scope="module")
def flat_items(con):
    rows = con.execute(
        "SELECT order_id, order_item_id, product_id, product_category_name, price, freight_value "
        f"FROM ({documents.ITEMS_WITH_CATEGORY_SQL})"
    ).fetchall()
    return _lists(rows)


@pytest.fixture(scope="module")
def flat_payments(con):
    return _lists(con.execute(raw.SCAN_PAYMENTS_SQL).fetchall())


def test_nest_items_holds_every_line_sorted(spark, folder, flat_items):
    assert _spark_lists(jobs.nest_items(spark, folder), "items") == flat_items


def test_nest_payments_holds_every_payment_sorted(spark, folder, flat_payments):
    assert _spark_lists(jobs.nest_payments(spark, folder), "payments") == flat_payments


def test_clean_and_join_attaches_the_lists(spark, folder, con, flat_items, flat_payments):
    joined = con.execute(documents.ORDERS_WITH_CUSTOMERS_SQL).fetchall()
    expected = collections.Counter(
        (*row, tuple(flat_items.get(row[0], [])), tuple(flat_payments.get(row[0], []))) for row in joined
    )
    got = collections.Counter(
        (*r[:-2], tuple(tuple(x) for x in r["items"]), tuple(tuple(x) for x in r["payments"]))
        for r in jobs.clean_and_join(spark, folder).collect()
    )
    assert got == expected


def test_unique_documents_keep_one_whole_candidate_per_id(spark, folder):
    candidates = collections.defaultdict(set)
    for r in jobs.order_documents(spark, folder).collect():
        candidates[r["_id"]].add(str(r))
    kept = jobs.unique_documents(spark, folder).collect()
    assert len(kept) == len({r["_id"] for r in kept}) == len(candidates)
    assert all(str(r) in candidates[r["_id"]] for r in kept)
    assert sorted(map(str, kept)) == sorted(map(str, jobs.run_etl(spark, folder).collect()))


def test_nesting_fails_on_a_missing_integer(spark):
    # made-up rows: one payment without an instalment count, one line without a number
    pays = spark.createDataFrame(
        [("o1", 1, "voucher", 1, 5.0), ("o1", 2, "voucher", None, 5.0)],
        "order_id string, payment_sequential int, payment_type string, payment_installments int, payment_value double",
    )
    with pytest.raises(Exception, match="null payment_installments"):
        documents.nest_payments(pays).collect()
    lines = spark.createDataFrame(
        [("o1", None, "p1", "toys", 1.0, 0.0)],
        "order_id string, order_item_id int, product_id string, product_category_name string, "
        "price double, freight_value double",
    )
    with pytest.raises(Exception, match="null order_item_id"):
        documents.nest_items(lines).collect()
