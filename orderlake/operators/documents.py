"""Build order documents from the five raw tables.

The plan, per order id:

* orders get their timestamps parsed and are left-joined to accounts on
  ``customer_id`` (a null id never matches; repeated rows fan out);
* lines are left-joined to the catalogue for their category, then collected
  into one sorted list per order; payments likewise;
* each list is attached with a left join on ``order_id``, so lines and
  payments of orders that are not in the export drop out.

Children are nested *before* they are attached: joining lines and payments
flat would multiply them by each other. Both nested tables come out of an
aggregation keyed on ``order_id``, so the attach joins reuse that hash
partitioning and add no shuffle of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from orderlake.functions.cleaning import null_missing_tokens, parse_timestamp, title_case
from orderlake.functions.duckdb_sql import DOCUMENT_CTES, money, tok
from orderlake.functions.money import money_sum
from orderlake.schemas import (
    DOCUMENT_SCHEMA,
    ITEM_STRUCT,
    ORDER_TIMESTAMP_COLUMNS,
    PAYMENT_STRUCT,
)

UNKNOWN_CATEGORY = "unknown"

_DOC_TIMESTAMP_NAMES = {
    "order_purchase_timestamp": "purchase_timestamp",
    "order_approved_at": "approved_at",
    "order_delivered_customer_date": "delivered_customer_date",
    "order_estimated_delivery_date": "estimated_delivery_date",
}


def _required(col: str, what: str) -> Column:
    """The column's value, failing the job when it is null."""
    return F.coalesce(
        F.col(col), F.raise_error(F.lit(f"null {col} in {what}: the load cannot continue"))
    )


def parse_order_timestamps(orders: DataFrame) -> DataFrame:
    """Orders with the four timestamp texts parsed to TIMESTAMP_NTZ."""
    return orders.withColumns({c: parse_timestamp(F.col(c)) for c in ORDER_TIMESTAMP_COLUMNS})


def parsed_timestamps(orders: DataFrame) -> DataFrame:
    """Order id and its four parsed timestamps, one row per order row."""
    parsed = parse_order_timestamps(orders)
    return parsed.select(
        "order_id", *[F.col(src).alias(dst) for src, dst in _DOC_TIMESTAMP_NAMES.items()]
    )


def normalize_customers(customers: DataFrame) -> DataFrame:
    """Accounts cleaned for documents: title-case city, upper-case state.

    Neither is trimmed. ``customers`` is a scanned table (tokens already null,
    zip prefix already an integer).
    """
    return customers.select(
        "customer_id",
        F.col("customer_unique_id").alias("unique_id"),
        F.col("customer_zip_code_prefix").alias("zip_code_prefix"),
        title_case(F.col("customer_city")).alias("city"),
        F.upper("customer_state").alias("state"),
    )


def orders_with_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders (timestamps parsed) left-joined to raw account attributes."""
    return parse_order_timestamps(orders).join(customers, "customer_id", "left").select(
        "order_id",
        "customer_id",
        "order_status",
        *ORDER_TIMESTAMP_COLUMNS,
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
    )


def items_with_category(items: DataFrame, products: DataFrame) -> DataFrame:
    """Every order line with its product's category, or ``'unknown'``.

    A product listed twice gives its lines twice. The join is left to
    Catalyst: it broadcasts the catalogue when its size is under the
    broadcast threshold, and otherwise sort-merges with adaptive skew
    splitting for best-selling products.
    """
    catalogue = products.select(
        "product_id", F.col("product_category_name").alias("_category")
    )
    return items.join(catalogue, "product_id", "left").select(
        "order_id",
        "order_item_id",
        "product_id",
        "price",
        "freight_value",
        F.coalesce(null_missing_tokens(F.col("_category")), F.lit(UNKNOWN_CATEGORY)).alias(
            "product_category_name"
        ),
    )


def _item_struct() -> Column:
    return F.struct(
        _required("order_item_id", "order lines").alias("order_item_id"),
        F.col("product_id"),
        F.col("product_category_name").alias("product_category"),
        F.col("price"),
        F.col("freight_value"),
    )


def _payment_struct() -> Column:
    return F.struct(
        _required("payment_sequential", "payments").alias("payment_sequential"),
        F.col("payment_type"),
        _required("payment_installments", "payments").alias("payment_installments"),
        F.col("payment_value"),
    )


def nest_items(items_cat: DataFrame) -> DataFrame:
    """One row per order id of the lines, with the sorted list of its lines.

    Fails the job when a line has no ``order_item_id``.
    """
    return items_cat.groupBy("order_id").agg(F.sort_array(F.collect_list(_item_struct())).alias("items"))


def nest_payments(payments: DataFrame) -> DataFrame:
    """One row per order id of the payments, with the sorted list of them.

    Fails the job when a payment has no sequence number or instalment count.
    """
    return payments.groupBy("order_id").agg(
        F.sort_array(F.collect_list(_payment_struct())).alias("payments")
    )


def _or_empty(name: str, empty: Column) -> Column:
    """The list, or an empty list when the order has no children."""
    return F.when(F.col(name).isNotNull(), F.col(name)).otherwise(empty)


def attach_children(orders: DataFrame, raw: dict[str, DataFrame]) -> DataFrame:
    """Left-join the nested lines and payments onto rows keyed by ``order_id``."""
    items = nest_items(items_with_category(raw["order_items"], raw["products"]))
    payments = nest_payments(raw["payments"])
    empty_items = F.array().cast(ArrayType(ITEM_STRUCT))
    empty_payments = F.array().cast(ArrayType(PAYMENT_STRUCT))
    return (
        orders.join(items, "order_id", "left")
        .join(payments, "order_id", "left")
        .withColumn("items", _or_empty("items", empty_items))
        .withColumn("payments", _or_empty("payments", empty_payments))
    )


def clean_and_join(raw: dict[str, DataFrame]) -> DataFrame:
    """One flat row per order row and account match, lists attached.

    Repeated orders or accounts multiply rows here; account text is not yet
    title- or upper-cased.
    """
    flat = orders_with_customers(raw["orders"], raw["customers"])
    return attach_children(flat, raw).select(*flat.columns, "items", "payments")


def _order_struct(prefix: str = "order_") -> Column:
    return F.struct(
        F.col(f"{prefix}status").alias("status"),
        *[F.col(src).alias(dst) for src, dst in _DOC_TIMESTAMP_NAMES.items()],
    )


def _customer_struct() -> Column:
    return F.struct(
        F.col("customer_id").alias("id"),
        F.col("customer_unique_id").alias("unique_id"),
        F.col("customer_zip_code_prefix").alias("zip_code_prefix"),
        title_case(F.col("customer_city")).alias("city"),
        F.upper("customer_state").alias("state"),
    )


def to_documents(flat: DataFrame) -> DataFrame:
    """Reshape flat joined rows into nested documents, row for row."""
    return flat.select(
        F.col("order_id").alias("_id"),
        _order_struct().alias("order"),
        _customer_struct().alias("customer"),
        "items",
        "payments",
    ).to(DOCUMENT_SCHEMA)


def order_documents(raw: dict[str, DataFrame]) -> DataFrame:
    """Candidate documents, before repeated ``_id`` values are removed."""
    return to_documents(clean_and_join(raw))


def _pick_key(order: Column, customer: Column) -> list[Column]:
    """Ordering that picks one candidate per ``_id``: delivered copies first
    (a re-sent order carries its delivery), then every field ascending.

    All order fields and the account id come before the account's attributes,
    so the order row and the account row can be chosen one after the other."""
    return [
        order["delivered_customer_date"].isNull().alias("k_undelivered"),
        order["status"].alias("k_status"),
        order["purchase_timestamp"].alias("k_purchase"),
        order["approved_at"].alias("k_approved"),
        order["delivered_customer_date"].alias("k_delivered"),
        order["estimated_delivery_date"].alias("k_estimated"),
        customer["id"].alias("k_customer_id"),
        customer["unique_id"].alias("k_unique_id"),
        customer["zip_code_prefix"].alias("k_zip"),
        customer["city"].alias("k_city"),
        customer["state"].alias("k_state"),
    ]


def pick_one_per_id(docs: DataFrame) -> DataFrame:
    """Keep exactly one whole document per ``_id``.

    A ``min`` over (ordering key, document) per ``_id`` is an ordinary
    aggregate, so copies are combined map-side before the shuffle and a
    heavily repeated ``_id`` never lands in one task as a whole.
    """
    key = _pick_key(F.col("order"), F.col("customer"))
    best = F.min(F.struct(*key, F.col("order"), F.col("customer"), F.col("items"), F.col("payments")))
    return docs.groupBy("_id").agg(best.alias("_best")).select(
        "_id", "_best.order", "_best.customer", "_best.items", "_best.payments"
    ).to(DOCUMENT_SCHEMA)


def document_heads(raw: dict[str, DataFrame]) -> DataFrame:
    """Candidate documents without their lists: ``_id``, order and customer.

    All candidates of an id share the same lines and payments, so they can be
    counted and compared without reading either.
    """
    return orders_with_customers(raw["orders"], raw["customers"]).select(
        F.col("order_id").alias("_id"), _order_struct().alias("order"), _customer_struct().alias("customer")
    )


def unique_documents(raw: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """The stored documents, and the report of the copies set aside for them."""
    return build_documents(raw), rejected_documents(document_heads(raw))


def rejected_documents(candidates: DataFrame) -> DataFrame:
    """Per repeated ``_id``: its copies, the rejected count and how many differ.

    ``candidates`` are whole candidate documents or just their heads.
    """
    versions = candidates.groupBy(*candidates.columns).agg(F.count(F.lit(1)).alias("n"))
    return (
        versions.groupBy("_id")
        .agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("distinct_versions"))
        .where(F.col("copies") > 1)
        .select(
            "_id",
            F.col("copies").cast("bigint"),
            (F.col("copies") - 1).cast("bigint").alias("rejected"),
            F.col("distinct_versions").cast("bigint"),
        )
    )


def _chosen_orders(orders: DataFrame) -> DataFrame:
    """One whole order row per order id, in the order of ``_pick_key``."""
    undelivered = F.col("order_delivered_customer_date").isNull().alias("undelivered")
    order = _order_struct().alias("order")
    return (
        parse_order_timestamps(orders)
        .groupBy("order_id")
        .agg(F.min(F.struct(undelivered, order, "customer_id")).alias("_best"))
        .select("order_id", "_best.order", "_best.customer_id")
    )


def _chosen_accounts(customers: DataFrame) -> DataFrame:
    """One whole cleaned account row per account id, in the order of ``_pick_key``."""
    fields = ["unique_id", "zip_code_prefix", "city", "state"]
    return (
        normalize_customers(customers)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min(F.struct(*fields)).alias("_best"))
        .select("customer_id", *[F.col(f"_best.{c}").alias(c) for c in fields])
    )


def build_documents(raw: dict[str, DataFrame]) -> DataFrame:
    """The stored documents: one per order id of the orders export.

    One order row and one account row are chosen before they are joined. This
    equals choosing among the candidate documents (see ``pick_one_per_id``),
    never builds the rejected ones, and tells Catalyst that an account matches
    at most once: reports that read no account field skip the accounts.
    """
    return _with_lists(_chosen_heads(raw), raw)


def build_whole_documents(raw: dict[str, DataFrame]) -> DataFrame:
    """The documents of ``build_documents``, for callers that need every field.

    Orders meet their accounts before one row per order id is chosen. The choice
    leaves them grouped by order id, as their lists are, so all orders are
    shuffled once less; but a report over them could not skip the accounts.
    """
    undelivered = F.col("order_delivered_customer_date").isNull().alias("undelivered")
    best = F.min(F.struct(undelivered, _order_struct().alias("order"), _chosen_customer_struct().alias("customer")))
    heads = (
        parse_order_timestamps(raw["orders"])
        .join(_chosen_accounts(raw["customers"]), "customer_id", "left")
        .groupBy("order_id")
        .agg(best.alias("_best"))
        .select("order_id", "_best.order", "_best.customer")
    )
    return _with_lists(heads, raw)


def _with_lists(heads: DataFrame, raw: dict[str, DataFrame]) -> DataFrame:
    return attach_children(heads, raw).select(
        F.col("order_id").alias("_id"), "order", "customer", "items", "payments"
    ).to(DOCUMENT_SCHEMA)


def documents_by_line(raw: dict[str, DataFrame]) -> DataFrame:
    """The stored documents with one row per order line, the only one in ``items``.

    Reports that unnest the lines give the same result as over ``build_documents``,
    but no list is gathered and sorted first, and an order of any size can be split.
    Documents without lines have no row; ``payments`` is left out.
    """
    lines = items_with_category(raw["order_items"], raw["products"])
    return _with_each(raw, lines.select("order_id", F.array(_item_struct()).alias("items")))


def documents_by_payment(raw: dict[str, DataFrame]) -> DataFrame:
    """Like ``documents_by_line`` for payments: one row each, the only one in ``payments``."""
    return _with_each(raw, raw["payments"].select("order_id", F.array(_payment_struct()).alias("payments")))


def _with_each(raw: dict[str, DataFrame], children: DataFrame) -> DataFrame:
    return _chosen_heads(raw).join(children, "order_id").withColumnRenamed("order_id", "_id")


def _chosen_customer_struct() -> Column:
    return F.struct(F.col("customer_id").alias("id"), "unique_id", "zip_code_prefix", "city", "state")


def _chosen_heads(raw: dict[str, DataFrame]) -> DataFrame:
    """The chosen ``order`` and ``customer`` of every order id."""
    heads = _chosen_orders(raw["orders"]).join(_chosen_accounts(raw["customers"]), "customer_id", "left")
    # Always met: the condition declares the column nullable, as it is in the store.
    customer = F.when(F.col("order").isNotNull(), _chosen_customer_struct())
    return heads.select("order_id", "order", customer.alias("customer"))


def orphan_children(raw: dict[str, DataFrame]) -> DataFrame:
    """Lines and payments whose order id is not in the orders export.

    One row per (source, order_id): the rows found and their amount (line
    revenue, or payment value), 0 when nothing adds.
    """
    order_ids = raw["orders"].select("order_id")
    lines = (
        raw["order_items"]
        .join(order_ids, "order_id", "left_anti")
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("rows"), money_sum(F.col("price"), F.col("freight_value")).alias("amount"))
        .select(F.lit("order_items").alias("source"), "order_id", "rows", "amount")
    )
    pays = (
        raw["payments"]
        .join(order_ids, "order_id", "left_anti")
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("rows"), money_sum(F.col("payment_value")).alias("amount"))
        .select(F.lit("payments").alias("source"), "order_id", "rows", "amount")
    )
    return lines.unionByName(pays)


# DuckDB statements of the flat steps over the stored tables.
PARSE_TIMESTAMPS_SQL = DOCUMENT_CTES + """
SELECT order_id, purchase_timestamp, approved_at, delivered_customer_date, estimated_delivery_date FROM o"""

NORMALIZE_CUSTOMERS_SQL = DOCUMENT_CTES + """
SELECT customer_id, unique_id, zip_code_prefix, city, state FROM c"""

ORDERS_WITH_CUSTOMERS_SQL = DOCUMENT_CTES + """
SELECT o.order_id, o.customer_id, o.status AS order_status,
       o.purchase_timestamp AS order_purchase_timestamp, o.approved_at AS order_approved_at,
       o.delivered_customer_date AS order_delivered_customer_date,
       o.estimated_delivery_date AS order_estimated_delivery_date,
       sc.customer_unique_id, sc.customer_zip_code_prefix, sc.customer_city, sc.customer_state
FROM o LEFT JOIN sc ON o.customer_id = sc.customer_id"""

ITEMS_WITH_CATEGORY_SQL = DOCUMENT_CTES + f"""
SELECT si.order_id, si.order_item_id, si.product_id, si.price, si.freight_value,
       COALESCE({tok('sp.product_category_name')}, 'unknown') AS product_category_name
FROM si LEFT JOIN sp ON si.product_id = sp.product_id"""

ORPHAN_CHILDREN_SQL = DOCUMENT_CTES + f"""
SELECT 'order_items' AS source, order_id, COUNT(*) AS rows, {money('price', 'freight_value')} AS amount
FROM si WHERE order_id NOT IN (SELECT order_id FROM so WHERE order_id IS NOT NULL) GROUP BY order_id
UNION ALL
SELECT 'payments', order_id, COUNT(*), {money('payment_value')}
FROM spay WHERE order_id NOT IN (SELECT order_id FROM so WHERE order_id IS NOT NULL) GROUP BY order_id"""

REJECTED_DOCUMENTS_SQL = DOCUMENT_CTES + """
SELECT order_id AS _id, COUNT(*) AS copies, COUNT(*) - 1 AS rejected,
       COUNT(DISTINCT (status, purchase_timestamp, approved_at, delivered_customer_date,
                       estimated_delivery_date, customer_id, unique_id, zip_code_prefix, city, state))
         AS distinct_versions
FROM joined GROUP BY order_id HAVING COUNT(*) > 1"""

RUN_COUNTS_SQL = DOCUMENT_CTES + """
SELECT (SELECT COUNT(*) FROM joined) AS joined_rows, (SELECT COUNT(*) FROM joined) AS documents_built,
       (SELECT COUNT(*) FROM doc) AS documents_stored,
       (SELECT COUNT(*) FROM joined) - (SELECT COUNT(*) FROM doc) AS documents_rejected"""
