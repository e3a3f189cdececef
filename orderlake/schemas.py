"""Declared schemas of the raw tables and of the order document."""

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


ORDERS_SCHEMA = _struct(
    ("order_id", StringType()),
    ("customer_id", StringType()),
    ("order_status", StringType()),
    ("order_purchase_timestamp", StringType()),
    ("order_approved_at", StringType()),
    ("order_delivered_customer_date", StringType()),
    ("order_estimated_delivery_date", StringType()),
)

ORDER_ITEMS_SCHEMA = _struct(
    ("order_id", StringType()),
    ("order_item_id", IntegerType()),
    ("product_id", StringType()),
    ("price", DoubleType()),
    ("freight_value", DoubleType()),
)

CUSTOMERS_SCHEMA = _struct(
    ("customer_id", StringType()),
    ("customer_unique_id", StringType()),
    ("customer_zip_code_prefix", IntegerType()),
    ("customer_city", StringType()),
    ("customer_state", StringType()),
)

PRODUCTS_SCHEMA = _struct(
    ("product_id", StringType()),
    ("product_category_name", StringType()),
)

PAYMENTS_SCHEMA = _struct(
    ("order_id", StringType()),
    ("payment_sequential", IntegerType()),
    ("payment_type", StringType()),
    ("payment_installments", IntegerType()),
    ("payment_value", DoubleType()),
)

# Raw columns read only by the fulfilment reports, which the documents leave
# out: each line's seller and shipping deadline, each order's carrier
# hand-over time.
SELLER_LINES_SCHEMA = _struct(
    ("order_id", StringType()),
    ("seller_id", StringType()),
    ("shipping_limit_date", StringType()),
    ("price", DoubleType()),
    ("freight_value", DoubleType()),
)

ORDER_HANDOVER_SCHEMA = _struct(
    ("order_id", StringType()),
    ("order_purchase_timestamp", StringType()),
    ("order_approved_at", StringType()),
    ("order_delivered_carrier_date", StringType()),
)

# Everything the export says about an order's progress.
ORDER_PROGRESS_SCHEMA = StructType([*ORDERS_SCHEMA.fields, ORDER_HANDOVER_SCHEMA["order_delivered_carrier_date"]])

# Bundle names used throughout the ETL, mapped to their declared schemas.
RAW_SCHEMAS = {
    "orders": ORDERS_SCHEMA,
    "order_items": ORDER_ITEMS_SCHEMA,
    "customers": CUSTOMERS_SCHEMA,
    "products": PRODUCTS_SCHEMA,
    "payments": PAYMENTS_SCHEMA,
}

# The four order timestamps, kept as text by the scan and parsed by the ETL.
ORDER_TIMESTAMP_COLUMNS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

ORDER_STRUCT = _struct(
    ("status", StringType()),
    ("purchase_timestamp", TimestampNTZType()),
    ("approved_at", TimestampNTZType()),
    ("delivered_customer_date", TimestampNTZType()),
    ("estimated_delivery_date", TimestampNTZType()),
)

CUSTOMER_STRUCT = _struct(
    ("id", StringType()),
    ("unique_id", StringType()),
    ("zip_code_prefix", IntegerType()),
    ("city", StringType()),
    ("state", StringType()),
)

ITEM_STRUCT = _struct(
    ("order_item_id", IntegerType()),
    ("product_id", StringType()),
    ("product_category", StringType()),
    ("price", DoubleType()),
    ("freight_value", DoubleType()),
)

PAYMENT_STRUCT = _struct(
    ("payment_sequential", IntegerType()),
    ("payment_type", StringType()),
    ("payment_installments", IntegerType()),
    ("payment_value", DoubleType()),
)

# One row per order: the contract between the load and every KPI.
DOCUMENT_SCHEMA = StructType(
    [
        StructField("_id", StringType(), True),
        StructField("order", ORDER_STRUCT, True),
        StructField("customer", CUSTOMER_STRUCT, True),
        StructField("items", ArrayType(ITEM_STRUCT, True), True),
        StructField("payments", ArrayType(PAYMENT_STRUCT, True), True),
    ]
)

DOCUMENT_COLUMNS = [f.name for f in DOCUMENT_SCHEMA.fields]
