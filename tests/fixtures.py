"""The six-order fixture as CSV exports, and helpers to write variants.

All rows are made up for the tests.
"""

import os

ORDERS = """order_id,customer_id,order_status,order_purchase_timestamp,order_approved_at,order_delivered_customer_date,order_estimated_delivery_date
o1,c1,delivered,2018-01-01 10:00:00,2018-01-01 11:00:00,2018-01-08 12:00:00,2018-01-10 00:00:00
o2,c1,delivered,2018-02-01 09:00:00,,2018-02-14 06:00:00,2018-02-10 00:00:00
o3,c2,shipped,2018-02-15 08:30:00,2018-02-15 09:00:00,,2018-03-01 00:00:00
o4,c3,canceled,2018-03-01 00:00:00,not-a-date,,2018-03-20 00:00:00
o5,c9,delivered,2018-03-05 12:00:00,2018-03-05 12:30:00,2018-03-15 06:00:00,2018-03-15 00:00:00
o6,c4,unavailable,2018-04-01 00:00:00,,,
"""

ORDER_ITEMS = """order_id,order_item_id,product_id,price,freight_value
o1,2,p2,20.00,5.00
o1,1,p1,100.00,10.00
o2,1,p1,50.00,5.50
o3,1,p3,30.00,3.00
o4,1,p9,40.00,4.00
o5,1,p2,60.00,0.00
o9,1,p1,999.00,1.00
"""

CUSTOMERS = """customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state
c1,u1,01037,sao paulo,sp
c2,u2,13450,santa barbara d'oeste,SP
c3,u2,20040,,rj
c4,u4,13840,mogi-guacu,
c5,u5,30110,belo horizonte,mg
"""

PRODUCTS = """product_id,product_category_name
p1,toys
p2,books
p3,
p4,garden
"""

PAYMENTS = """order_id,payment_sequential,payment_type,payment_installments,payment_value
o1,1,credit_card,3,100.00
o1,2,voucher,1,35.00
o2,1,credit_card,1,55.50
o3,1,boleto,1,33.00
o4,1,credit_card,2,44.00
o5,1,voucher,1,60.00
o9,1,boleto,1,1000.00
"""

TABLES = {
    "shop_orders": ORDERS,
    "order_items": ORDER_ITEMS,
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "payments": PAYMENTS,
}


def write_export(folder: str, **changes: str) -> str:
    """Write the fixture as CSV files into ``folder``; ``changes`` replaces
    whole tables by stored name."""
    os.makedirs(folder, exist_ok=True)
    for name, text in {**TABLES, **changes}.items():
        with open(os.path.join(folder, f"{name}.csv"), "w", encoding="utf-8") as fh:
            fh.write(text)
    return folder


def header_only(table: str) -> str:
    return TABLES[table].splitlines()[0] + "\n"
