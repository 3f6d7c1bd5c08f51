"""Independent SQL (DuckDB dialect) for the star schema, used to cross-check the Spark jobs."""

from __future__ import annotations

from basketflow.plans.silver_sql import CTES, with_ctes


def date_key(c: str) -> str:
    return f"(year(CAST({c} AS DATE)) * 10000 + month(CAST({c} AS DATE)) * 100 + day(CAST({c} AS DATE)))"


def key_date(k: str) -> str:
    return f"make_date(CAST({k} // 10000 AS BIGINT), CAST({k} // 100 % 100 AS BIGINT), CAST({k} % 100 AS BIGINT))"


def ratio(num: str, den: str) -> str:
    """``num / den`` rounded half away from zero to cents, in exact integer arithmetic; NULL unless den > 0."""
    cents = f"CAST(({num}) * 100 AS HUGEINT)"
    return (
        f"(CASE WHEN ({den}) > 0 THEN CAST(sign({cents}) * ((2 * abs({cents}) + ({den})) // (2 * ({den}))) * 0.01"
        f" AS DECIMAL(18,2)) END)"
    )


CTES.update(
    {
        "calendar_bounds": """SELECT
  coalesce(min(CAST(order_purchase_timestamp AS DATE)), DATE '2016-01-01') AS lo,
  CASE WHEN min(order_purchase_timestamp) IS NULL THEN DATE '2019-12-31'
       ELSE max(CAST(order_purchase_timestamp AS DATE)) END AS hi
FROM s_orders""",
        "dim_date": f"""SELECT {date_key('d')} AS date_key, CAST(d AS DATE) AS date,
  CAST(year(d) AS SMALLINT) AS year, CAST(quarter(d) AS SMALLINT) AS quarter, CAST(month(d) AS SMALLINT) AS month,
  strftime(d, '%B') AS month_name, CAST(day(d) AS SMALLINT) AS day, CAST(isodow(d) AS SMALLINT) AS day_of_week,
  strftime(d, '%A') AS day_name, isodow(d) >= 6 AS is_weekend
FROM (SELECT CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS d
      FROM calendar_bounds)""",
        "dim_customer": """SELECT CAST(row_number() OVER (ORDER BY customer_id) AS BIGINT) AS customer_key, *
FROM s_customers WHERE customer_id IS NOT NULL""",
        "dim_seller": """SELECT CAST(row_number() OVER (ORDER BY seller_id) AS BIGINT) AS seller_key, *
FROM s_sellers WHERE seller_id IS NOT NULL""",
        "english_names": """SELECT product_category_name, min(product_category_name_english) AS product_category_english
FROM s_category_translation GROUP BY product_category_name""",
        "dim_product": """SELECT CAST(row_number() OVER (ORDER BY p.product_id) AS BIGINT) AS product_key, p.product_id,
  p.product_category_name, e.product_category_english, p.product_weight_g, p.product_length_cm,
  p.product_height_cm, p.product_width_cm
FROM s_products p LEFT JOIN english_names e ON p.product_category_name = e.product_category_name
WHERE p.product_id IS NOT NULL""",
        "fact_orders": f"""SELECT o.order_id, c.customer_key,
  {date_key('o.order_purchase_timestamp')} AS purchase_date_key,
  {date_key('o.order_approved_at')} AS approved_date_key,
  {date_key('o.order_delivered_customer_date')} AS delivered_customer_date_key,
  {date_key('o.order_estimated_delivery_date')} AS estimated_delivery_date_key,
  o.order_status,
  coalesce(lower(o.order_status) = 'delivered', false) AS is_completed,
  coalesce(lower(o.order_status) IN ('canceled', 'unavailable'), false) AS is_canceled,
  CAST(date_diff('day', CAST(o.order_purchase_timestamp AS DATE), CAST(o.order_delivered_customer_date AS DATE))
    AS INTEGER) AS delivery_days,
  CAST(date_diff('hour', o.order_purchase_timestamp, o.order_approved_at) AS INTEGER) AS approval_hours
FROM s_orders o LEFT JOIN dim_customer c ON o.customer_id = c.customer_id""",
        "order_keys": """SELECT o.order_id, c.customer_key FROM s_orders o
LEFT JOIN dim_customer c ON o.customer_id = c.customer_id WHERE o.order_id IS NOT NULL""",
        "fact_order_items": f"""SELECT i.order_id, i.order_item_id, k.customer_key, p.product_key, s.seller_key,
  {date_key('i.shipping_limit_date')} AS ship_limit_date_key, i.price, i.freight_value,
  CAST(coalesce(i.price, 0) + coalesce(i.freight_value, 0) AS DECIMAL(19,2)) AS line_total
FROM s_order_items i LEFT JOIN order_keys k ON i.order_id = k.order_id
LEFT JOIN dim_product p ON i.product_id = p.product_id LEFT JOIN dim_seller s ON i.seller_id = s.seller_id""",
        "fact_payments": """SELECT p.order_id, p.payment_sequential, k.customer_key, p.payment_type,
  p.payment_installments, p.payment_value
FROM s_order_payments p LEFT JOIN order_keys k ON p.order_id = k.order_id""",
    }
)

CALENDAR_SQL = with_ctes("SELECT * FROM dim_date")
CUSTOMER_DIMENSION_SQL = with_ctes("SELECT * FROM dim_customer")
SELLER_DIMENSION_SQL = with_ctes("SELECT * FROM dim_seller")
PRODUCT_DIMENSION_SQL = with_ctes("SELECT * FROM dim_product")
ORDER_FACT_SQL = with_ctes("SELECT * FROM fact_orders")
ORDER_ITEM_FACT_SQL = with_ctes("SELECT * FROM fact_order_items")
PAYMENT_FACT_SQL = with_ctes("SELECT * FROM fact_payments")

GOLD_ROW_COUNTS_SQL = with_ctes(
    "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}"
        for t in ["dim_date", "dim_customer", "dim_seller", "dim_product", "fact_orders", "fact_order_items",
                  "fact_payments"]
    )
)

CLUSTERED_FACT_COUNTS_SQL = with_ctes(
    """SELECT 'fact_orders' AS table_name, count(*) AS row_count, 'customer_key,purchase_date_key' AS cluster_columns
FROM fact_orders UNION ALL
SELECT 'fact_order_items', count(*), 'customer_key,product_key' FROM fact_order_items"""
)

FACT_RECONCILIATION_SQL = with_ctes(
    """SELECT 'fact_orders' AS fact_table, (SELECT count(*) FROM s_orders) AS silver_rows,
  (SELECT count(*) FROM fact_orders) AS gold_rows, CAST(0 AS DECIMAL(38,2)) AS silver_total,
  CAST(0 AS DECIMAL(38,2)) AS gold_total, true AS matches
UNION ALL
SELECT 'fact_order_items', (SELECT count(*) FROM s_order_items), (SELECT count(*) FROM fact_order_items),
  (SELECT CAST(coalesce(sum(coalesce(price, 0) + coalesce(freight_value, 0)), 0) AS DECIMAL(38,2)) FROM s_order_items),
  (SELECT CAST(coalesce(sum(coalesce(price, 0) + coalesce(freight_value, 0)), 0) AS DECIMAL(38,2))
   FROM fact_order_items), true
UNION ALL
SELECT 'fact_payments', (SELECT count(*) FROM s_order_payments), (SELECT count(*) FROM fact_payments),
  (SELECT CAST(coalesce(sum(coalesce(payment_value, 0)), 0) AS DECIMAL(38,2)) FROM s_order_payments),
  (SELECT CAST(coalesce(sum(coalesce(payment_value, 0)), 0) AS DECIMAL(38,2)) FROM fact_payments), true"""
)

DATE_KEYS_OUTSIDE_CALENDAR_SQL = with_ctes(
    "\nUNION ALL\n".join(
        f"""SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_keys,
  count(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT date_key FROM dim_date)) AS outside_keys,
  CAST(min({c}) AS INTEGER) AS min_key, CAST(max({c}) AS INTEGER) AS max_key FROM {t}"""
        for t, c in [
            ("fact_orders", "purchase_date_key"), ("fact_orders", "approved_date_key"),
            ("fact_orders", "delivered_customer_date_key"), ("fact_orders", "estimated_delivery_date_key"),
            ("fact_order_items", "ship_limit_date_key"),
        ]
    )
)
