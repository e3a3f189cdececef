"""Building blocks for DuckDB SQL that restates the jobs over the raw tables.

The statements are independent descriptions of the results, written flat
(joins and grouping, no nesting), over views named as the stored tables:
``shop_orders``, ``customers``, ``products``, ``order_items``, ``payments``.
"""

from orderlake.functions.cleaning import MISSING_TOKENS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


def tok(col: str) -> str:
    """Null a missing-value token."""
    return f"CASE WHEN {col} IN ({_TOKENS}) THEN NULL ELSE {col} END"


def ts(col: str) -> str:
    """Parse timestamp text the way the jobs do."""
    text = tok(col)
    return (
        f"CASE WHEN regexp_full_match({text}, '\\d{{4}}-\\d{{2}}-\\d{{2}}([ T]\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?)?') "
        f"THEN TRY_CAST(replace({text}, 'T', ' ') AS TIMESTAMP) END"
    )


def title(expr: str) -> str:
    """Title-case: upper-case the first character of each run of cased letters."""
    runs = f"regexp_extract_all({expr}, '[\\p{{Ll}}\\p{{Lu}}\\p{{Lt}}]+|[^\\p{{Ll}}\\p{{Lu}}\\p{{Lt}}]+')"
    return (
        f"CASE WHEN {expr} IS NOT NULL THEN array_to_string(list_transform({runs}, "
        f"lambda r: upper(r[1]) || lower(r[2:])), '') END"
    )


def zip_int(col: str) -> str:
    text = tok(col)
    return f"CASE WHEN regexp_full_match({text}, '[0-9]{{1,9}}') THEN CAST({text} AS INTEGER) END"


def money(*cols: str) -> str:
    """Exact sum of money columns as a double; 0 when nothing adds."""
    term = " + ".join(f"CAST({c} AS DECIMAL(18,2))" for c in cols)
    return f"CAST(COALESCE(SUM({term}), 0) AS DOUBLE)"


def ms(start: str, end: str) -> str:
    return f"(epoch_ms({end}) - epoch_ms({start}))"


def exact_mean(col: str) -> str:
    return f"(CAST(SUM(CAST({col} AS DECIMAL(38,0))) AS DOUBLE) / CAST(COUNT({col}) AS DOUBLE))"


SCANNED_ORDERS = f"""
  SELECT {tok('order_id')} AS order_id, {tok('customer_id')} AS customer_id,
         {tok('order_status')} AS order_status,
         {tok('order_purchase_timestamp')} AS order_purchase_timestamp,
         {tok('order_approved_at')} AS order_approved_at,
         {tok('order_delivered_customer_date')} AS order_delivered_customer_date,
         {tok('order_estimated_delivery_date')} AS order_estimated_delivery_date
  FROM shop_orders"""

SCANNED_CUSTOMERS = f"""
  SELECT {tok('customer_id')} AS customer_id, {tok('customer_unique_id')} AS customer_unique_id,
         {zip_int('customer_zip_code_prefix')} AS customer_zip_code_prefix,
         {tok('customer_city')} AS customer_city, {tok('customer_state')} AS customer_state
  FROM customers"""

SCANNED_ITEMS = f"""
  SELECT {tok('order_id')} AS order_id, order_item_id, {tok('product_id')} AS product_id,
         price, freight_value
  FROM order_items"""

SCANNED_PRODUCTS = f"""
  SELECT {tok('product_id')} AS product_id, {tok('product_category_name')} AS product_category_name
  FROM products"""

SCANNED_PAYMENTS = f"""
  SELECT {tok('order_id')} AS order_id, payment_sequential, {tok('payment_type')} AS payment_type,
         payment_installments, payment_value
  FROM payments"""

# Views of the stored documents, flat: one chosen order row per order id
# (``doc``), its lines (``line``) and its payments (``pay``).
DOCUMENT_CTES = f"""
WITH so AS ({SCANNED_ORDERS}),
sc AS ({SCANNED_CUSTOMERS}),
si AS ({SCANNED_ITEMS}),
sp AS ({SCANNED_PRODUCTS}),
spay AS ({SCANNED_PAYMENTS}),
o AS (
  SELECT order_id, customer_id, order_status AS status,
         {ts('order_purchase_timestamp')} AS purchase_timestamp,
         {ts('order_approved_at')} AS approved_at,
         {ts('order_delivered_customer_date')} AS delivered_customer_date,
         {ts('order_estimated_delivery_date')} AS estimated_delivery_date
  FROM so),
c AS (
  SELECT customer_id, customer_unique_id AS unique_id, customer_zip_code_prefix AS zip_code_prefix,
         {title('customer_city')} AS city, upper(customer_state) AS state
  FROM sc),
joined AS (
  SELECT o.*, c.unique_id, c.zip_code_prefix, c.city, c.state
  FROM o LEFT JOIN c ON o.customer_id = c.customer_id),
doc AS (
  SELECT * FROM joined
  QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY delivered_customer_date IS NULL, status NULLS FIRST, purchase_timestamp NULLS FIRST,
             approved_at NULLS FIRST, delivered_customer_date NULLS FIRST,
             estimated_delivery_date NULLS FIRST, customer_id NULLS FIRST, unique_id NULLS FIRST,
             zip_code_prefix NULLS FIRST, city NULLS FIRST, state NULLS FIRST) = 1),
line AS (
  SELECT si.order_id, si.order_item_id, si.product_id,
         COALESCE({tok('sp.product_category_name')}, 'unknown') AS product_category,
         si.price, si.freight_value, doc.state AS customer_state, doc.city AS customer_city,
         doc.purchase_timestamp
  FROM si JOIN doc ON si.order_id = doc.order_id
  LEFT JOIN sp ON si.product_id = sp.product_id),
pay AS (
  SELECT spay.* FROM spay JOIN doc ON spay.order_id = doc.order_id),
doc_lines AS (
  SELECT order_id, COUNT(*) AS n_items,
         COALESCE(SUM(CAST(price AS DECIMAL(18,2)) + CAST(freight_value AS DECIMAL(18,2))), 0) AS items_dec
  FROM line GROUP BY order_id),
doc_pays AS (
  SELECT order_id, COALESCE(SUM(CAST(payment_value AS DECIMAL(18,2))), 0) AS pays_dec
  FROM pay GROUP BY order_id),
docx AS (
  SELECT doc.*, COALESCE(l.n_items, 0) AS n_items, COALESCE(l.items_dec, 0) AS items_dec,
         COALESCE(p.pays_dec, 0) AS pays_dec
  FROM doc LEFT JOIN doc_lines l ON doc.order_id = l.order_id
  LEFT JOIN doc_pays p ON doc.order_id = p.order_id)
"""
