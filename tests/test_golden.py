"""The six-order fixture end to end: documents, store and the five KPIs."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from orderlake.operators import kpis
from orderlake.operators.documents import build_documents, order_documents, rejected_documents
from orderlake.sources.raw import load_all_raw
from orderlake.sources.store import read_documents
from tests.fixtures import write_export, TABLES


def _docs(spark, folder):
    return build_documents(load_all_raw(spark, folder, fmt="csv"))


def _by_id(df):
    return {r["_id"]: r for r in df.collect()}


@pytest.fixture()
def export(tmp):
    return write_export(os.path.join(tmp, "export"))


def test_documents_hold_the_expected_values(spark, export):
    docs = _by_id(_docs(spark, export))
    assert sorted(docs) == ["o1", "o2", "o3", "o4", "o5", "o6"]
    o1 = docs["o1"]
    assert [i["order_item_id"] for i in o1["items"]] == [1, 2]
    assert [p["payment_type"] for p in o1["payments"]] == ["credit_card", "voucher"]
    assert (o1["customer"]["city"], o1["customer"]["state"], o1["customer"]["zip_code_prefix"]) == (
        "Sao Paulo", "SP", 1037)
    assert o1["order"]["purchase_timestamp"] == dt.datetime(2018, 1, 1, 10)
    assert docs["o2"]["order"]["approved_at"] is None
    assert docs["o3"]["items"][0]["product_category"] == "unknown"
    assert docs["o3"]["customer"]["city"] == "Santa Barbara D'Oeste"
    o4 = docs["o4"]
    assert o4["order"]["approved_at"] is None
    assert o4["items"][0]["product_category"] == "unknown"
    assert o4["customer"]["city"] is None
    o5 = docs["o5"]
    assert o5["customer"]["id"] == "c9"
    assert [o5["customer"][k] for k in ("unique_id", "zip_code_prefix", "city", "state")] == [None] * 4
    o6 = docs["o6"]
    assert o6["items"] == [] and o6["payments"] == []
    assert o6["customer"]["city"] == "Mogi-Guacu" and o6["customer"]["state"] is None


def test_kpis_on_the_fixture(spark, export):
    docs = _docs(spark, export)
    assert [tuple(r) for r in kpis.revenue_by_category(docs).collect()] == [
        ("toys", 165.5, 2), ("books", 85.0, 2), ("unknown", 77.0, 2)]
    assert [tuple(r) for r in kpis.revenue_by_state(docs).collect()] == [
        ("SP", 223.5), (None, 60.0), ("RJ", 44.0)]
    assert kpis.avg_delivery_delay(docs).collect()[0]["avg_delay"] == pytest.approx(1.0)
    assert kpis.repeat_customer_rate(docs).collect()[0][0] == pytest.approx(20.0)
    assert kpis.repeat_customer_rate_by_person(docs).collect()[0][0] == pytest.approx(200 / 3)
    mix = [tuple(r) for r in kpis.payment_mix(docs).collect()]
    assert [m[:3] for m in mix] == [("credit_card", 3, 199.5), ("voucher", 2, 95.0), ("boleto", 1, 33.0)]
    assert [m[3] for m in mix] == pytest.approx([50.0, 100 / 3, 100 / 6])


def test_limit_below_one_is_an_error(spark, export):
    docs = _docs(spark, export)
    with pytest.raises(ValueError):
        kpis.revenue_by_category(docs, limit=0)
    with pytest.raises(ValueError):
        kpis.revenue_by_state(docs, limit=-1)


def test_ties_break_by_category_name(spark, tmp):
    items = TABLES["order_items"].replace("o4,1,p9,40.00,4.00", "o4,1,p9,48.00,4.00")
    docs = _docs(spark, write_export(tmp, order_items=items))
    rows = [tuple(r) for r in kpis.revenue_by_category(docs).collect()]
    assert rows[1:] == [("books", 85.0, 2), ("unknown", 85.0, 2)]


def test_blank_price_adds_nothing_but_counts(spark, tmp):
    items = TABLES["order_items"].replace("o2,1,p1,50.00,5.50", "o2,1,p1,,5.50")
    docs = _docs(spark, write_export(tmp, order_items=items))
    toys = [r for r in kpis.revenue_by_category(docs).collect() if r[0] == "toys"][0]
    assert tuple(toys) == ("toys", 110.0, 2)


def test_repeated_product_fans_out(spark, tmp):
    products = TABLES["products"] + "p1,toys\n"
    docs = _docs(spark, write_export(tmp, products=products))
    toys = [r for r in kpis.revenue_by_category(docs).collect() if r[0] == "toys"][0]
    assert tuple(toys) == ("toys", 331.0, 4)


def test_repeated_account_keeps_one_document_per_id(spark, tmp):
    customers = TABLES["customers"] + "c1,u1,01037,sao paulo,sp\n"
    raw = load_all_raw(spark, write_export(tmp, customers=customers), fmt="csv")
    assert order_documents(raw).count() == 8
    assert build_documents(raw).count() == 6
    rejected = rejected_documents(order_documents(raw)).orderBy("_id").collect()
    assert [tuple(r) for r in rejected] == [("o1", 2, 1, 1), ("o2", 2, 1, 1)]


def test_null_keys_never_match(spark, tmp):
    orders = TABLES["shop_orders"] + "o7,,delivered,2018-05-01 00:00:00,,,\n"
    customers = TABLES["customers"] + ",u7,11111,nowhere,xx\n"
    docs = _by_id(_docs(spark, write_export(tmp, shop_orders=orders, customers=customers)))
    assert docs["o7"]["customer"]["unique_id"] is None


def test_columns_are_found_by_name(spark, tmp):
    orders = (
        "extra,order_status,order_id,customer_id,order_purchase_timestamp,order_approved_at,"
        "order_delivered_customer_date,order_estimated_delivery_date\n"
        'x,"a ""b""",o1,c1,NA,N/A,,2018-01-10 00:00:00\n'
    )
    raw = load_all_raw(spark, write_export(tmp, shop_orders=orders), fmt="csv")
    row = raw["orders"].collect()[0]
    assert row["order_id"] == "o1" and row["customer_id"] == "c1"
    assert row["order_status"] == 'a "b"'
    assert row["order_purchase_timestamp"] is None and row["order_approved_at"] is None


def test_delay_needs_both_dates(spark, tmp):
    orders = "\n".join(
        line for line in TABLES["shop_orders"].splitlines() if line.startswith(("order_id", "o3", "o6"))
    ) + "\n"
    docs = _docs(spark, write_export(tmp, shop_orders=orders))
    assert kpis.avg_delivery_delay(docs).count() == 0


def test_dashboard_matches_the_kpis(spark, export):
    docs = _docs(spark, export)
    report = {(r["kpi"], r["dimension"], r["metric"]): r["value"] for r in kpis.kpi_dashboard(docs).collect()}
    assert report[("revenue_by_category", "toys", "total_revenue")] == 165.5
    assert report[("revenue_by_category", "toys", "items_count")] == 2.0
    assert report[("revenue_by_state", None, "total_revenue")] == 60.0
    assert report[("avg_delivery_delay", None, "avg_delay")] == pytest.approx(1.0)
    assert report[("repeat_customer_rate", None, "repeat_customer_rate_pct")] == pytest.approx(20.0)
    assert report[("payment_mix", "voucher", "count")] == 2.0
    assert len(report) == 3 * 2 + 3 + 1 + 1 + 3 * 3


def test_unnesting_returns_the_non_orphan_children(spark, export):
    docs = _docs(spark, export)
    assert kpis.item_revenue(docs).count() == 6
    assert kpis.unnest_payments(docs).count() == 6
    assert kpis.item_revenue(docs).where(F.col("order_id") == "o9").count() == 0
