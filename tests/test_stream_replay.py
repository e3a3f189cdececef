"""The maintained KPI totals after a batch that stopped part-way and ran again."""

import os
import re

import pytest
from pyspark.sql import functions as F

from orderlake.operators.documents import build_documents, build_whole_documents
from orderlake.operators.kpis import kpi_dashboard
from orderlake.plans import store_ops
from orderlake.sources.raw import RAW_TABLE_FILES, load_all_raw
from orderlake.sources.store import read_documents
from orderlake.streaming import documents


@pytest.mark.parametrize("upserted", [False, True])
def test_totals_survive_a_stop_around_the_upsert(spark, tmp, data_dir, monkeypatch, upserted):
    source = os.path.join(data_dir, "sf0.001")
    paths = {table: os.path.join(tmp, table) for table in RAW_TABLE_FILES}
    for table, path in paths.items():
        spark.read.parquet(os.path.join(source, f"{RAW_TABLE_FILES[table]}.parquet")).write.parquet(path)
    store, landing, deltas, progress = (os.path.join(tmp, x) for x in ("store", "landing", "deltas", "progress"))
    real = documents.upsert_documents

    def stopped(*args):
        if upserted:
            real(*args)
        raise RuntimeError("stopped for the test")

    monkeypatch.setattr(documents, "upsert_documents", stopped)
    with pytest.raises(Exception, match="stopped for the test"):
        documents.maintain_documents(spark, paths, store, landing, progress, deltas=deltas)
    monkeypatch.setattr(documents, "upsert_documents", real)
    documents.maintain_documents(spark, paths, store, landing, progress, deltas=deltas)

    streamed = documents.dashboard_from_contributions(spark, deltas)
    expected = kpi_dashboard(read_documents(spark, store))

    def rounded(df):
        return sorted(str([round(v, 6) if isinstance(v, float) else v for v in row]) for row in df.collect())

    assert rounded(streamed) == rounded(expected)
    assert streamed.count() > 5


def test_folds_hold_every_earlier_batch_once(spark, tmp, monkeypatch):
    monkeypatch.setattr(documents, "FOLD", 2)
    assert documents._folded(7) == ["batch=0-3", "batch=4-5", "batch=6"]
    assert documents._folded(8) == ["batch=0-7"]
    assert documents._folded(0) == []
    for number in range(7):
        documents._fold(spark, tmp, number)
        row = f'{{"order_id": "order {number}", "order_status": "created"}}'
        documents._land(spark.createDataFrame([("orders", row)], "table string, row string"), f"{tmp}/batch={number}")
    for number in (6, 7):
        orders = documents._landed(spark, tmp, documents._folded(number), "orders")
        assert sorted(r.order_id for r in orders.collect()) == [f"order {n}" for n in range(number)]


def test_a_small_batch_reads_only_its_buckets(spark, tmp, data_dir, monkeypatch):
    source = os.path.join(data_dir, "sf0.001")
    paths = {table: os.path.join(tmp, table) for table in RAW_TABLE_FILES}
    tables = {t: spark.read.parquet(os.path.join(source, f"{f}.parquet")) for t, f in RAW_TABLE_FILES.items()}
    for table, path in paths.items():
        tables[table].write.parquet(path)
    places = [os.path.join(tmp, x) for x in ("store", "landing", "progress")]
    documents.maintain_documents(spark, paths, *places)
    whole = sorted(map(str, read_documents(spark, places[0]).collect()))
    assert whole == sorted(map(str, build_documents(load_all_raw(spark, source)).collect()))

    seen = {}

    def watched(bundle):
        seen.update(bundle)
        return build_documents(bundle)

    monkeypatch.setattr(documents, "build_documents", watched)
    again = tables["orders"].where("order_id is not null").limit(1)
    again.write.mode("append").parquet(paths["orders"])
    documents.maintain_documents(spark, paths, *places)
    for table in ("orders", "order_items", "payments", "customers"):
        plan = seen[table]._jdf.queryExecution().executedPlan().toString()
        assert re.search(r"PartitionFilters: \[[^]]*bucket#\d+ = \d+", plan), plan
    assert sorted(map(str, read_documents(spark, places[0]).collect())) == whole


def test_references_land_only_their_keys(spark, tmp):
    # The rows are made up for the test.
    order = '{"order_id": "o", "customer_id": "c", "order_status": "created", "order_purchase_timestamp": "2022-01-01"}'
    line = '{"order_id": "o", "product_id": "p", "order_item_id": 1, "price": 2.0, "freight_value": 1.0}'
    batch = spark.createDataFrame([("orders", order), ("order_items", line)], "table string, row string")
    documents._land(batch, f"{tmp}/batch=0")
    landed = {t: documents._landed(spark, tmp, ["batch=0"], t).first().asDict() for t in documents.BUCKET_KEYS if t[:5] == "order"}
    assert landed["orders"]["order_status"] == "created" and landed["order_items"]["price"] == 2.0
    held = {t: {k: v for k, v in row.items() if v is not None} for t, row in landed.items()}
    assert held["orders_by_customer"] == {"order_id": "o", "customer_id": "c"}
    assert held["orders_by_product"] == {"order_id": "o", "product_id": "p"}


def test_contributions_read_their_documents_once(spark, tmp, data_dir):
    store = os.path.join(tmp, "docs")
    build_documents(load_all_raw(spark, os.path.join(data_dir, "sf0.001"))).write.parquet(store)
    plan = documents.document_contributions(spark.read.parquet(store), 1)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1


def test_large_batches_rebuild_all_without_looking_for_changed_orders(spark, tmp, data_dir, monkeypatch):
    source = os.path.join(data_dir, "sf0.001")
    tables = {t: spark.read.parquet(os.path.join(source, f"{f}.parquet")) for t, f in RAW_TABLE_FILES.items()}
    paths = {table: os.path.join(tmp, table) for table in RAW_TABLE_FILES}
    store, landing, progress, deltas = (os.path.join(tmp, x) for x in ("store", "landing", "progress", "deltas"))

    def looked(*args):
        raise AssertionError("looked for changed orders")

    monkeypatch.setattr(documents, "_affected_ids", looked)
    for half in range(2):
        for table, rows in tables.items():
            part = F.pmod(F.xxhash64(*rows.columns), F.lit(2)) == half
            rows.where(part).write.mode("append").parquet(paths[table])
        documents.maintain_documents(spark, paths, store, landing, progress, deltas=deltas)
    stored = read_documents(spark, store)
    assert sorted(map(str, stored.collect())) == sorted(map(str, build_documents(load_all_raw(spark, source)).collect()))
    totals = documents.contribution_totals(spark, deltas).collect()
    whole = documents.document_contributions(stored, 1).collect()
    assert sorted(map(str, totals)) == sorted(map(str, whole))


def test_whole_documents_equal_the_batch_load(spark, data_dir):
    raw = load_all_raw(spark, os.path.join(data_dir, "sf0.001"))
    # Made up for the test: orders sent again by another or no account, and accounts listed twice.
    account = F.when(F.xxhash64("order_id") % 2 == 0, F.reverse("customer_id"))
    again = raw["orders"].withColumn("customer_id", account)
    raw["orders"] = raw["orders"].unionByName(again).unionByName(raw["orders"].withColumn("order_status", F.lit("a")))
    raw["customers"] = raw["customers"].unionByName(raw["customers"].withColumn("customer_city", F.lit("a")))
    whole, expected = build_whole_documents(raw), build_documents(raw)
    assert whole.schema == expected.schema
    assert sorted(map(str, whole.collect())) == sorted(map(str, expected.collect()))


def test_replaced_folders_are_not_carried_over(spark, tmp, data_dir, monkeypatch):
    store = os.path.join(tmp, "store")
    docs = build_documents(load_all_raw(spark, os.path.join(data_dir, "sf0.001")))
    store_ops.upsert_documents(spark, store, docs)
    read = []
    real = store_ops.read_partitions
    monkeypatch.setattr(store_ops, "read_partitions", lambda *args: read.append(args[2]) or real(*args))
    store_ops.upsert_documents(spark, store, docs)
    assert read[0] and read[-1] == []
    assert sorted(map(str, read_documents(spark, store).collect())) == sorted(map(str, docs.collect()))


def test_store_and_landing_are_written_with_zstd(spark, tmp):
    # The row is made up for the test.
    row = '{"order_id": "o", "order_status": "created"}'
    documents._land(spark.createDataFrame([("orders", row)], "table string, row string"), f"{tmp}/landing/batch=0")
    store_ops.upsert_documents(spark, f"{tmp}/store", documents._rebuilt(spark, f"{tmp}/landing", "batch=0", []))
    files = [f for place in ("landing", "store") for _, _, names in os.walk(f"{tmp}/{place}") for f in names]
    written = [f for f in files if f.endswith(".parquet") and not f.startswith(".")]
    assert len(written) >= 2 and all(f.endswith(".zstd.parquet") for f in written)
