"""Independent SQL (DuckDB dialect) for the quality checks, used to cross-check the Spark jobs."""

from __future__ import annotations

from basketflow.plans.silver_sql import as_decimal, as_int, as_timestamp, clean, with_ctes
from basketflow.sources.feeds import FEEDS

_M = "CAST({} AS DECIMAL(38,2))"


def _metric(name: str, expr: str, source: str) -> str:
    return f"SELECT '{name}' AS metric, {_M.format(expr)} AS value FROM {source}"


_DUPS = [
    ("dup_customers", "customer_id", "s_customers"),
    ("dup_orders", "order_id", "s_orders"),
    ("dup_products", "product_id", "s_products"),
    ("dup_order_items", "order_id, order_item_id", "s_order_items"),
]
_PARTS = [
    f"SELECT '{n}' AS metric, {_M.format('count(*)')} AS value FROM "
    f"(SELECT {k} FROM {t} GROUP BY {k} HAVING count(*) > 1)"
    for n, k, t in _DUPS
] + [
    _metric("orphan_order_items", "count(*)",
            "s_order_items i WHERE NOT EXISTS (SELECT 1 FROM s_orders o WHERE o.order_id = i.order_id)"),
    _metric("orphan_orders_customers", "count(*)",
            "s_orders o WHERE o.customer_id IS NOT NULL AND NOT EXISTS "
            "(SELECT 1 FROM s_customers c WHERE c.customer_id = o.customer_id)"),
    _metric("orphan_items_products", "count(*)",
            "s_order_items i WHERE i.product_id IS NOT NULL AND NOT EXISTS "
            "(SELECT 1 FROM s_products p WHERE p.product_id = i.product_id)"),
    _metric("orphan_items_sellers", "count(*)",
            "s_order_items i WHERE i.seller_id IS NOT NULL AND NOT EXISTS "
            "(SELECT 1 FROM s_sellers s WHERE s.seller_id = i.seller_id)"),
    _metric("orphan_payments_orders", "count(*)",
            "s_order_payments p WHERE NOT EXISTS (SELECT 1 FROM s_orders o WHERE o.order_id = p.order_id)"),
    _metric("orphan_reviews_orders", "count(*)",
            "s_order_reviews r WHERE r.order_id IS NOT NULL AND NOT EXISTS "
            "(SELECT 1 FROM s_orders o WHERE o.order_id = r.order_id)"),
    _metric("null_customer_id", "count(*) FILTER (WHERE customer_id IS NULL)", "s_customers"),
    _metric("null_customer_unique_id", "count(*) FILTER (WHERE customer_unique_id IS NULL)", "s_customers"),
    _metric("null_customer_state", "count(*) FILTER (WHERE customer_state IS NULL)", "s_customers"),
    _metric("null_order_id", "count(*) FILTER (WHERE order_id IS NULL)", "s_orders"),
    _metric("null_order_customer_id", "count(*) FILTER (WHERE customer_id IS NULL)", "s_orders"),
    _metric("null_purchase_ts", "count(*) FILTER (WHERE order_purchase_timestamp IS NULL)", "s_orders"),
    _metric("null_item_order_id", "count(*) FILTER (WHERE order_id IS NULL)", "s_order_items"),
    _metric("null_item_id", "count(*) FILTER (WHERE order_item_id IS NULL)", "s_order_items"),
    _metric("null_product_id", "count(*) FILTER (WHERE product_id IS NULL)", "s_order_items"),
    _metric("null_seller_id", "count(*) FILTER (WHERE seller_id IS NULL)", "s_order_items"),
    _metric("approved_before_purchase",
            "count(*) FILTER (WHERE order_approved_at < order_purchase_timestamp)", "s_orders"),
    _metric("customer_delivered_before_carrier",
            "count(*) FILTER (WHERE order_delivered_customer_date < order_delivered_carrier_date)", "s_orders"),
    _metric("delivered_before_purchase",
            "count(*) FILTER (WHERE order_delivered_customer_date < order_purchase_timestamp)", "s_orders"),
    _metric("estimated_before_purchase",
            "count(*) FILTER (WHERE order_estimated_delivery_date < CAST(order_purchase_timestamp AS DATE))",
            "s_orders"),
    _metric("null_price", "count(*) FILTER (WHERE price IS NULL)", "s_order_items"),
    _metric("negative_price", "count(*) FILTER (WHERE price < 0)", "s_order_items"),
    _metric("negative_freight", "count(*) FILTER (WHERE freight_value < 0)", "s_order_items"),
    _metric("null_payment_value", "count(*) FILTER (WHERE payment_value IS NULL)", "s_order_payments"),
    _metric("negative_payment_value", "count(*) FILTER (WHERE payment_value < 0)", "s_order_payments"),
    _metric("total_items_plus_freight", "coalesce(sum(coalesce(price, 0) + coalesce(freight_value, 0)), 0)",
            "s_order_items"),
    _metric("total_payments", "coalesce(sum(coalesce(payment_value, 0)), 0)", "s_order_payments"),
    _metric("null_review_score", "count(*) FILTER (WHERE review_score IS NULL)", "s_order_reviews"),
    _metric("invalid_lat_lng",
            "count(*) FILTER (WHERE abs(geolocation_lat) > 90 OR abs(geolocation_lng) > 180)", "s_geolocation"),
    _metric("null_geo_zip_prefix", "count(*) FILTER (WHERE geolocation_zip_code_prefix IS NULL)", "s_geolocation"),
]
SANITY_METRICS_SQL = with_ctes("\nUNION ALL\n".join(_PARTS))

_RAW_KEYS = [
    ("customers", "customer_id"), ("sellers", "seller_id"), ("products", "product_id"),
    ("category_translation", "product_category_name"), ("orders", "order_id"),
    ("order_items", "order_id, order_item_id"), ("order_payments", "order_id, payment_sequential"),
    ("order_reviews", "review_id"),
]
RAW_KEY_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT 'raw_{feed}' AS feed, sum(key_rows) AS rows, count(*) AS distinct_keys,
  count(*) FILTER (WHERE key_rows > 1) AS repeated_keys, sum(key_rows - variants) AS exact_repeat_rows,
  count(*) FILTER (WHERE variants > 1) AS conflicting_keys
FROM (SELECT {key}, sum(copies) AS key_rows, count(*) AS variants
      FROM (SELECT *, count(*) AS copies FROM raw_{feed} GROUP BY ALL) GROUP BY {key})"""
    for feed, key in _RAW_KEYS
)

STATUS_COUNTS_SQL = with_ctes(
    "SELECT order_status, count(*) AS cnt FROM s_orders GROUP BY order_status "
    "ORDER BY cnt DESC, order_status ASC NULLS FIRST"
)
SCORE_COUNTS_SQL = with_ctes(
    "SELECT review_score, count(*) AS cnt FROM s_order_reviews GROUP BY review_score ORDER BY review_score NULLS FIRST"
)
TOP_ITEM_OUTLIERS_SQL = with_ctes(
    """SELECT CAST(row_number() OVER (ORDER BY price DESC NULLS LAST, freight_value DESC NULLS LAST,
  order_id ASC NULLS FIRST, order_item_id ASC NULLS FIRST) AS INTEGER) AS position, *
FROM s_order_items WHERE price > 5000 OR freight_value > 5000
ORDER BY price DESC NULLS LAST, freight_value DESC NULLS LAST, order_id ASC NULLS FIRST,
  order_item_id ASC NULLS FIRST
LIMIT 20"""
)
TIMELINE_ANOMALIES_SQL = with_ctes(
    """SELECT * FROM (SELECT order_id, order_status,
  coalesce(order_approved_at < order_purchase_timestamp, false) AS approved_before_purchase,
  coalesce(order_delivered_customer_date < order_delivered_carrier_date, false) AS delivered_before_carrier,
  coalesce(order_delivered_customer_date < order_purchase_timestamp, false) AS delivered_before_purchase,
  coalesce(order_estimated_delivery_date < CAST(order_purchase_timestamp AS DATE), false)
    AS estimated_before_purchase
FROM s_orders)
WHERE approved_before_purchase OR delivered_before_carrier OR delivered_before_purchase
  OR estimated_before_purchase"""
)
UNTRANSLATED_CATEGORIES_SQL = with_ctes(
    """SELECT p.product_category_name, count(*) AS products,
  (SELECT count(*) FROM s_order_items i JOIN s_products q ON i.product_id = q.product_id
   WHERE q.product_category_name = p.product_category_name) AS item_lines
FROM s_products p
WHERE p.product_category_name IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM s_category_translation t
  WHERE t.product_category_name = p.product_category_name AND t.product_category_name_english IS NOT NULL)
GROUP BY p.product_category_name"""
)
ORDER_RECONCILIATION_SQL = with_ctes(
    """SELECT coalesce(i.order_id, p.order_id) AS order_id, i.items_total, p.payments_total,
  CAST(coalesce(p.payments_total, 0) - coalesce(i.items_total, 0) AS DECIMAL(38,2)) AS difference,
  CASE WHEN i.items_total IS NOT NULL AND p.payments_total IS NOT NULL AND i.items_total = p.payments_total
         THEN 'matched'
       WHEN p.payments_total IS NULL THEN 'unpaid'
       WHEN i.items_total IS NULL THEN 'no_items' ELSE 'mismatch' END AS status,
  EXISTS (SELECT 1 FROM s_orders o WHERE o.order_id = coalesce(i.order_id, p.order_id)) AS has_order
FROM (SELECT order_id, CAST(sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS DECIMAL(38,2)) AS items_total
      FROM s_order_items WHERE order_id IS NOT NULL GROUP BY order_id) i
FULL OUTER JOIN (SELECT order_id, CAST(sum(coalesce(payment_value, 0)) AS DECIMAL(38,2)) AS payments_total
      FROM s_order_payments WHERE order_id IS NOT NULL GROUP BY order_id) p ON i.order_id = p.order_id"""
)

_PARSED = {
    "customers": {"customer_zip_code_prefix": as_int},
    "sellers": {"seller_zip_code_prefix": as_int},
    "products": {c: as_int for c in FEEDS["products"][2:]},
    "orders": {**{c: as_timestamp for c in FEEDS["orders"][3:7]}, "order_estimated_delivery_date": as_timestamp},
    "order_items": {
        "order_item_id": as_int, "shipping_limit_date": as_timestamp,
        "price": lambda c: as_decimal(c, 18, 2), "freight_value": lambda c: as_decimal(c, 18, 2),
    },
    "order_payments": {
        "payment_sequential": as_int, "payment_installments": as_int, "payment_value": lambda c: as_decimal(c, 18, 2),
    },
    "order_reviews": {
        "review_score": lambda c: f"(CASE WHEN {as_int(c)} BETWEEN 0 AND 255 THEN 1 END)",
        "review_creation_date": as_timestamp, "review_answer_timestamp": as_timestamp,
    },
    "geolocation": {
        "geolocation_zip_code_prefix": as_int,
        "geolocation_lat": lambda c: as_decimal(c, 10, 7), "geolocation_lng": lambda c: as_decimal(c, 10, 7),
    },
}
UNPARSED_VALUES_SQL = "\nUNION ALL\n".join(
    f"""SELECT 'raw_{feed}' AS feed, '{c}' AS column_name, {c} AS raw_value, count(*) AS rows FROM raw_{feed}
WHERE {clean(c)} IS NOT NULL AND {parse(c)} IS NULL GROUP BY {c}"""
    for feed, columns in _PARSED.items()
    for c, parse in columns.items()
)
