"""Jobs runnable on an export folder: each takes ``(spark, raw_dir)``.

``raw_dir`` holds the five raw tables as ``shop_orders``, ``customers``,
``products``, ``order_items`` and ``payments`` Parquet files. Reports over
documents build them from the raw tables in the same lazy plan; jobs that are
about the store itself (reload, read, select, export, dashboard) write a
store under the session's checkpoint folder and read it back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import (
    analytics,
    baskets,
    cities,
    demand,
    documents,
    fulfilment,
    kpis,
    models,
    people,
    quality,
    sketches,
)
from orderlake.plans.etl import refresh_and_report as _refresh_and_report
from orderlake.plans.etl import run_etl as _run_etl
from orderlake.plans.store_ops import select_orders as _select_orders
from orderlake.session import literal_rows, scratch_path
from orderlake.sources import raw as raw_sources
from orderlake.sources.store import export_jsonl, read_documents as _read_documents, read_jsonl


def _raw(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    return raw_sources.load_all_raw(spark, raw_dir)


def _stored(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    return {
        name: raw_sources.read_raw(spark, raw_sources._table_path(raw_dir, name, "parquet"))
        for name in raw_sources.RAW_TABLE_FILES
    }


def _docs(spark: SparkSession, raw_dir: str) -> DataFrame:
    return documents.build_documents(_raw(spark, raw_dir))


def _lines(spark: SparkSession, raw_dir: str) -> DataFrame:
    return documents.documents_by_line(_raw(spark, raw_dir))


def _payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    return documents.documents_by_payment(_raw(spark, raw_dir))


def _stored_docs(spark: SparkSession, raw_dir: str) -> tuple[str, DataFrame]:
    store = scratch_path(spark, "documents")
    _run_etl(spark, raw_dir, store)
    return store, _read_documents(spark, store)


# --- scans -----------------------------------------------------------------

def scan_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    return raw_sources.scan_orders(spark, raw_dir)


def scan_order_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    return raw_sources.scan_order_items(spark, raw_dir)


def scan_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return raw_sources.scan_customers(spark, raw_dir)


def scan_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    return raw_sources.scan_products(spark, raw_dir)


def scan_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    return raw_sources.scan_payments(spark, raw_dir)


def load_all_raw(spark: SparkSession, raw_dir: str) -> DataFrame:
    return raw_sources.raw_row_counts(_raw(spark, raw_dir))


# --- cleaning, joins, nesting ----------------------------------------------

def parse_timestamps(spark: SparkSession, raw_dir: str) -> DataFrame:
    return documents.parsed_timestamps(raw_sources.scan_orders(spark, raw_dir))


def normalize_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return documents.normalize_customers(raw_sources.scan_customers(spark, raw_dir))


def orders_with_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = _raw(spark, raw_dir)
    return documents.orders_with_customers(raw["orders"], raw["customers"])


def items_with_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = _raw(spark, raw_dir)
    return documents.items_with_category(raw["order_items"], raw["products"])


def nest_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = _raw(spark, raw_dir)
    return documents.nest_items(documents.items_with_category(raw["order_items"], raw["products"]))


def nest_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    return documents.nest_payments(raw_sources.scan_payments(spark, raw_dir))


def orphan_children(spark: SparkSession, raw_dir: str) -> DataFrame:
    return documents.orphan_children(_raw(spark, raw_dir))


def clean_and_join(spark: SparkSession, raw_dir: str) -> DataFrame:
    return documents.clean_and_join(_raw(spark, raw_dir))


def order_documents(spark: SparkSession, raw_dir: str) -> DataFrame:
    return documents.order_documents(_raw(spark, raw_dir))


def unique_documents(spark: SparkSession, raw_dir: str) -> DataFrame:
    kept, rejected = documents.unique_documents(_raw(spark, raw_dir))
    rejected.write.parquet(scratch_path(spark, "rejected-documents"))
    return kept


def rejected_documents(spark: SparkSession, raw_dir: str) -> DataFrame:
    return documents.rejected_documents(documents.document_heads(_raw(spark, raw_dir)))


# --- quality -----------------------------------------------------------------

def validate_raw_tables(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.validate_raw_tables(_raw(spark, raw_dir), _stored(spark, raw_dir))


def missing_value_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.missing_value_profile(_stored(spark, raw_dir))


# --- fulfilment ----------------------------------------------------------------

def seller_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    return fulfilment.seller_performance(
        raw_sources.scan_seller_lines(spark, raw_dir), raw_sources.scan_order_handover(spark, raw_dir)
    )


def delivery_delay_by_seller(spark: SparkSession, raw_dir: str) -> DataFrame:
    return fulfilment.delivery_delay_by_seller(
        _docs(spark, raw_dir), raw_sources.scan_seller_lines(spark, raw_dir)
    )


def seller_record_at_purchase(spark: SparkSession, raw_dir: str) -> DataFrame:
    return fulfilment.seller_record_at_purchase(
        _docs(spark, raw_dir), raw_sources.scan_seller_lines(spark, raw_dir)
    )


def carrier_handover_lag(spark: SparkSession, raw_dir: str) -> DataFrame:
    return fulfilment.carrier_handover_lag(raw_sources.scan_order_handover(spark, raw_dir))


def order_backlog_by_day(spark: SparkSession, raw_dir: str) -> DataFrame:
    return fulfilment.order_backlog_by_day(raw_sources.scan_order_progress(spark, raw_dir))


# --- the store -----------------------------------------------------------------

def run_etl(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _stored_docs(spark, raw_dir)[1]


def read_documents(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _stored_docs(spark, raw_dir)[1]


def run_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    run = _run_etl(spark, raw_dir, scratch_path(spark, "documents"))
    row = (run.joined_rows, run.documents_built, run.documents_stored, run.documents_rejected)
    return literal_rows(
        spark,
        [row],
        "joined_rows bigint, documents_built bigint, documents_stored bigint, "
        "documents_rejected bigint",
    )


def select_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    store, _ = _stored_docs(spark, raw_dir)
    return _select_orders(
        spark,
        store,
        status="delivered",
        state="SP",
        purchased_from=dt.datetime(2022, 1, 1),
        purchased_until=dt.datetime(2022, 4, 1),
    )


def category_buyers(spark: SparkSession, raw_dir: str, category: str = "unknown") -> DataFrame:
    store, _ = _stored_docs(spark, raw_dir)
    return analytics.category_buyers(_select_orders(spark, store, category=category), category)


def reconcile_load(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.reconcile_load(_raw(spark, raw_dir), _stored_docs(spark, raw_dir)[1])


def export_documents_jsonl(spark: SparkSession, raw_dir: str) -> DataFrame:
    _, docs = _stored_docs(spark, raw_dir)
    path = scratch_path(spark, "documents-jsonl")
    export_jsonl(docs, path)
    return read_jsonl(spark, path)


def kpi_dashboard(spark: SparkSession, raw_dir: str) -> DataFrame:
    return kpis.kpi_dashboard(_stored_docs(spark, raw_dir)[1])


def refresh_and_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _refresh_and_report(spark, raw_dir, scratch_path(spark, "documents"))[1]


# --- KPIs ------------------------------------------------------------------------

def item_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    return kpis.item_revenue(_lines(spark, raw_dir))


def unnest_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    return kpis.unnest_payments(_payments(spark, raw_dir))


def delivery_delays(spark: SparkSession, raw_dir: str) -> DataFrame:
    return kpis.delivery_delays(_docs(spark, raw_dir))


def orders_per_customer(spark: SparkSession, raw_dir: str) -> DataFrame:
    return kpis.orders_per_customer(_docs(spark, raw_dir))


def revenue_by_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    return kpis.revenue_by_category(_lines(spark, raw_dir))


def revenue_by_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    return kpis.revenue_by_state(_lines(spark, raw_dir))


def avg_delivery_delay(spark: SparkSession, raw_dir: str) -> DataFrame:
    return kpis.avg_delivery_delay(_docs(spark, raw_dir))


def repeat_customer_rate(spark: SparkSession, raw_dir: str) -> DataFrame:
    return kpis.repeat_customer_rate(_docs(spark, raw_dir))


def repeat_customer_rate_by_person(spark: SparkSession, raw_dir: str) -> DataFrame:
    return kpis.repeat_customer_rate_by_person(_docs(spark, raw_dir))


def payment_mix(spark: SparkSession, raw_dir: str) -> DataFrame:
    return kpis.payment_mix(_payments(spark, raw_dir))


# --- reports ---------------------------------------------------------------------

def top_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.top_products(_lines(spark, raw_dir))


def revenue_by_city(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.revenue_by_city(_docs(spark, raw_dir))


def customer_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.customer_summary(_docs(spark, raw_dir))


def monthly_cohort_retention(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.monthly_cohort_retention(_docs(spark, raw_dir))


def days_between_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.days_between_orders(_docs(spark, raw_dir))


def revenue_rollup_state_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.revenue_rollup_state_category(_lines(spark, raw_dir))


def category_revenue_by_year(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.category_revenue_by_year(_lines(spark, raw_dir))


def top_categories_per_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.top_categories_per_state(_lines(spark, raw_dir))


def orders_by_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.orders_by_state(_docs(spark, raw_dir))


def orders_by_status(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.orders_by_status(_docs(spark, raw_dir))


def monthly_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.monthly_revenue(_docs(spark, raw_dir))


def category_monthly_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.category_monthly_revenue(_lines(spark, raw_dir))


def delay_by_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.delay_by_state(_docs(spark, raw_dir))


def late_delivery_rate_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.late_delivery_rate_by_month(_docs(spark, raw_dir))


def approval_lag_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.approval_lag_by_month(_docs(spark, raw_dir))


def basket_size_distribution(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.basket_size_distribution(_docs(spark, raw_dir))


def installments_by_payment_type(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.installments_by_payment_type(_payments(spark, raw_dir))


def payment_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.payment_reconciliation(_docs(spark, raw_dir))


def payments_by_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.payments_by_category(_docs(spark, raw_dir))


def city_spellings(spark: SparkSession, raw_dir: str) -> DataFrame:
    return cities.city_spellings(normalize_customers(spark, raw_dir))


# --- what and when people buy again -----------------------------------------------------

def products_bought_together(spark: SparkSession, raw_dir: str) -> DataFrame:
    return baskets.products_bought_together(_docs(spark, raw_dir))


def recommend_products(spark: SparkSession, raw_dir: str, limit: int = 10) -> DataFrame:
    return baskets.recommend_products(_docs(spark, raw_dir), raw_sources.scan_products(spark, raw_dir), limit)


def next_category_paths(spark: SparkSession, raw_dir: str, per_thousand: float = 1) -> DataFrame:
    return baskets.next_category_paths(_docs(spark, raw_dir), per_thousand)


def time_to_next_order(spark: SparkSession, raw_dir: str) -> DataFrame:
    return people.time_to_next_order(_docs(spark, raw_dir))


def people_in_period(spark: SparkSession, raw_dir: str) -> DataFrame:
    path = scratch_path(spark, "monthly-people")
    people.store_monthly_people(_docs(spark, raw_dir), path)
    return people.people_in_period(spark, path)


# --- sketches ----------------------------------------------------------------------

def approx_distinct_customers_by_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    return sketches.approx_distinct_customers_by_state(_docs(spark, raw_dir))


def delay_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    return sketches.delay_quantiles(_docs(spark, raw_dir))


def payment_value_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    return sketches.payment_value_quantiles(_payments(spark, raw_dir))


def frequent_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    return sketches.frequent_products(_lines(spark, raw_dir))


def sample_documents_by_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    return sketches.sample_documents_by_state(_stored_docs(spark, raw_dir)[1])


# --- models ------------------------------------------------------------------------

def customer_segments(spark: SparkSession, raw_dir: str) -> DataFrame:
    return models.customer_segments(_docs(spark, raw_dir))


def late_delivery_model(spark: SparkSession, raw_dir: str) -> DataFrame:
    return models.late_delivery_model(_docs(spark, raw_dir))


def delivery_time_model(spark: SparkSession, raw_dir: str) -> DataFrame:
    return models.delivery_time_model(_docs(spark, raw_dir))


def forecast_category_demand(spark: SparkSession, raw_dir: str, first_month: str = "2023-04") -> DataFrame:
    return demand.forecast_category_demand(_lines(spark, raw_dir), first_month)
