"""Independent SQL (DuckDB dialect) for the typed layer, used to cross-check the Spark jobs.

The raw tables are expected as views named ``raw_<feed>``. Statements are
assembled from named common table expressions; :func:`with_ctes` pulls in
every expression a statement depends on, in dependency order.
"""

from __future__ import annotations

import re

from basketflow.sources.feeds import FEEDS

INT_RE = r"^ *[+-]?[0-9]+ *$"
DEC_RE = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *$"
TS_RE = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})( ([0-9]{2}:[0-9]{2}:[0-9]{2})(\.([0-9]+))?)?$"
CLOCK_RE = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"


def clean(c: str) -> str:
    return f"nullif(trim({c}, ' '), '')"


def as_int(c: str) -> str:
    return f"(CASE WHEN regexp_matches({c}, '{INT_RE}') THEN TRY_CAST(trim({c}, ' ') AS INTEGER) END)"


def as_decimal(c: str, p: int, s: int) -> str:
    return f"(CASE WHEN regexp_matches({c}, '{DEC_RE}') THEN TRY_CAST(trim({c}, ' ') AS DECIMAL({p},{s})) END)"


def as_timestamp(c: str) -> str:
    day = f"regexp_extract({c}, '{TS_RE}', 1)"
    clock = f"regexp_extract({c}, '{TS_RE}', 3)"
    frac = f"regexp_extract({c}, '{TS_RE}', 5)"
    clock_ok = f"({clock} = '' OR regexp_matches({clock}, '{CLOCK_RE}'))"
    parsed = f"TRY_CAST({day} || ' ' || (CASE WHEN {clock} = '' THEN '00:00:00' ELSE {clock} END) AS TIMESTAMP)"
    return (
        f"(CASE WHEN regexp_matches({c}, '{TS_RE}') AND {clock_ok} THEN "
        f"{parsed} + (CASE WHEN substr({frac}, 1, 1) >= '5' THEN INTERVAL 1 SECOND ELSE INTERVAL 0 SECOND END) END)"
    )


def as_date(c: str) -> str:
    return f"(CASE WHEN {as_timestamp(c)} IS NOT NULL THEN TRY_CAST(regexp_extract({c}, '{TS_RE}', 1) AS DATE) END)"


def dedupe_sql(feed: str, key: str) -> str:
    others = [c for c in FEEDS[feed] if c != key]
    order = ", ".join(f"{c} ASC NULLS LAST" for c in others)
    return (
        f"SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order}) AS rn "
        f"FROM raw_{feed}) WHERE rn = 1"
    )


# Named common table expressions shared by the statements of every layer.
CTES: dict[str, str] = {
    "s_customers": f"""SELECT customer_id, customer_unique_id,
  {as_int('customer_zip_code_prefix')} AS customer_zip_code_prefix,
  {clean('customer_city')} AS customer_city, {clean('customer_state')} AS customer_state
FROM ({dedupe_sql('customers', 'customer_id')})""",
    "s_sellers": f"""SELECT seller_id, {as_int('seller_zip_code_prefix')} AS seller_zip_code_prefix,
  {clean('seller_city')} AS seller_city, {clean('seller_state')} AS seller_state
FROM ({dedupe_sql('sellers', 'seller_id')})""",
    "s_products": f"""SELECT product_id, {clean('product_category_name')} AS product_category_name,
  {as_int('product_name_lenght')} AS product_name_length,
  {as_int('product_description_lenght')} AS product_description_length,
  {as_int('product_photos_qty')} AS product_photos_qty, {as_int('product_weight_g')} AS product_weight_g,
  {as_int('product_length_cm')} AS product_length_cm, {as_int('product_height_cm')} AS product_height_cm,
  {as_int('product_width_cm')} AS product_width_cm
FROM ({dedupe_sql('products', 'product_id')})""",
    "s_category_translation": f"""SELECT * FROM (SELECT {clean('product_category_name')} AS product_category_name,
  {clean('product_category_name_english')} AS product_category_name_english
FROM ({dedupe_sql('category_translation', 'product_category_name')})) WHERE product_category_name IS NOT NULL""",
    "s_orders": f"""SELECT order_id, customer_id, {clean('order_status')} AS order_status,
  {as_timestamp('order_purchase_timestamp')} AS order_purchase_timestamp,
  {as_timestamp('order_approved_at')} AS order_approved_at,
  {as_timestamp('order_delivered_carrier_date')} AS order_delivered_carrier_date,
  {as_timestamp('order_delivered_customer_date')} AS order_delivered_customer_date,
  {as_date('order_estimated_delivery_date')} AS order_estimated_delivery_date
FROM ({dedupe_sql('orders', 'order_id')})""",
    "s_order_items": f"""SELECT * FROM (SELECT order_id, {as_int('order_item_id')} AS order_item_id, product_id, seller_id,
  {as_timestamp('shipping_limit_date')} AS shipping_limit_date,
  {as_decimal('price', 18, 2)} AS price, {as_decimal('freight_value', 18, 2)} AS freight_value
FROM raw_order_items) WHERE order_item_id IS NOT NULL""",
    "s_order_payments": f"""SELECT * FROM (SELECT order_id, {as_int('payment_sequential')} AS payment_sequential,
  {clean('payment_type')} AS payment_type, {as_int('payment_installments')} AS payment_installments,
  {as_decimal('payment_value', 18, 2)} AS payment_value
FROM raw_order_payments) WHERE payment_sequential IS NOT NULL""",
    "s_order_reviews": f"""SELECT review_id, order_id,
  CAST(CASE WHEN {as_int('review_score')} BETWEEN 0 AND 255 THEN {as_int('review_score')} END AS SMALLINT)
    AS review_score,
  {clean('review_comment_title')} AS review_comment_title,
  {clean('review_comment_message')} AS review_comment_message,
  {as_timestamp('review_creation_date')} AS review_creation_date,
  {as_timestamp('review_answer_timestamp')} AS review_answer_timestamp
FROM ({dedupe_sql('order_reviews', 'review_id')})""",
    "s_geolocation": f"""SELECT {as_int('geolocation_zip_code_prefix')} AS geolocation_zip_code_prefix,
  {as_decimal('geolocation_lat', 10, 7)} AS geolocation_lat, {as_decimal('geolocation_lng', 10, 7)} AS geolocation_lng,
  {clean('geolocation_city')} AS geolocation_city, {clean('geolocation_state')} AS geolocation_state
FROM raw_geolocation""",
}


def with_ctes(final: str, ctes: dict[str, str] = CTES) -> str:
    """``final`` prefixed by every CTE it references, directly or indirectly, in dependency order."""
    ordered: list[str] = []

    def visit(sql: str) -> None:
        for name, body in ctes.items():
            if name not in ordered and re.search(rf"\b{name}\b", sql):
                visit(body)
                if name not in ordered:
                    ordered.append(name)

    visit(final)
    if not ordered:
        return final
    return "WITH " + ",\n".join(f"{n} AS ({ctes[n]})" for n in ordered) + "\n" + final


TYPED_CUSTOMERS_SQL = with_ctes("SELECT * FROM s_customers")
TYPED_SELLERS_SQL = with_ctes("SELECT * FROM s_sellers")
TYPED_PRODUCTS_SQL = with_ctes("SELECT * FROM s_products")
TYPED_CATEGORY_TRANSLATION_SQL = with_ctes("SELECT * FROM s_category_translation")
TYPED_ORDERS_SQL = with_ctes("SELECT * FROM s_orders")
TYPED_ORDER_ITEMS_SQL = with_ctes("SELECT * FROM s_order_items")
TYPED_ORDER_PAYMENTS_SQL = with_ctes("SELECT * FROM s_order_payments")
TYPED_ORDER_REVIEWS_SQL = with_ctes("SELECT * FROM s_order_reviews")
TYPED_GEOLOCATION_SQL = with_ctes("SELECT * FROM s_geolocation")

_REJECTED_PARTS = [
    f"""SELECT 'raw_{feed}' AS feed, {key} AS raw_key, 'duplicate_key' AS reason FROM (
  SELECT {key}, row_number() OVER (PARTITION BY {key}) AS rn FROM raw_{feed}) WHERE rn > 1"""
    for feed, key in [
        ("customers", "customer_id"), ("sellers", "seller_id"), ("products", "product_id"),
        ("category_translation", "product_category_name"), ("orders", "order_id"), ("order_reviews", "review_id"),
    ]
] + [
    f"""SELECT 'raw_category_translation' AS feed, product_category_name AS raw_key, 'blank_category' AS reason
FROM ({dedupe_sql('category_translation', 'product_category_name')}) WHERE {clean('product_category_name')} IS NULL""",
    f"""SELECT 'raw_order_items' AS feed, coalesce(order_id, '') || '|' || coalesce(order_item_id, '') AS raw_key,
  'bad_item_number' AS reason FROM raw_order_items WHERE {as_int('order_item_id')} IS NULL""",
    f"""SELECT 'raw_order_payments' AS feed, coalesce(order_id, '') || '|' || coalesce(payment_sequential, '') AS raw_key,
  'bad_payment_sequence' AS reason FROM raw_order_payments WHERE {as_int('payment_sequential')} IS NULL""",
]
REJECTED_ROWS_SQL = "\nUNION ALL\n".join(_REJECTED_PARTS)

SILVER_ROW_COUNTS_SQL = with_ctes(
    "\nUNION ALL\n".join(
        f"SELECT 'silver_{t}' AS table_name, count(*) AS row_count FROM s_{t}"
        for t in ["customers", "sellers", "products", "category_translation", "orders", "order_items",
                  "order_payments", "order_reviews", "geolocation"]
    )
)

RAW_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT 'raw_{feed}' AS table_name, count(*) AS row_count FROM raw_{feed}" for feed in FEEDS
)

RAW_REVIEWS_SQL = "SELECT * FROM raw_order_reviews"
