"""Readers for the raw order exports and the order document store."""

from orderlake.sources.raw import (
    RAW_TABLE_FILES,
    conform,
    load_all_raw,
    raw_row_counts,
    read_raw,
    scan_customers,
    scan_order_items,
    scan_orders,
    scan_payments,
    scan_products,
)
from orderlake.sources.store import (
    current_version,
    export_jsonl,
    read_documents,
    read_jsonl,
    write_documents,
)

__all__ = [
    "RAW_TABLE_FILES",
    "conform",
    "current_version",
    "export_jsonl",
    "load_all_raw",
    "raw_row_counts",
    "read_documents",
    "read_jsonl",
    "read_raw",
    "scan_customers",
    "scan_order_items",
    "scan_orders",
    "scan_payments",
    "scan_products",
    "write_documents",
]
