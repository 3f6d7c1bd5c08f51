"""Independent SQL (DuckDB dialect) for the dashboard reports, used to cross-check the Spark jobs."""

from __future__ import annotations

from basketflow.plans.rfm_sql import RFM_CTES
from basketflow.plans.gold_sql import key_date, ratio
from basketflow.plans.silver_sql import CTES, with_ctes

CTES.update(RFM_CTES)
CTES.update(
    {
        "seg_payments": """SELECT p.*, coalesce(s.segment_name, 'Unsegmented') AS segment_name FROM fact_payments p
LEFT JOIN segments s ON p.customer_key = s.customer_key""",
        "seg_orders": """SELECT o.*, coalesce(s.segment_name, 'Unsegmented') AS segment_name FROM fact_orders o
LEFT JOIN segments s ON o.customer_key = s.customer_key""",
        "item_category": """SELECT i.*, coalesce(p.product_category_english, p.product_category_name, 'unknown') AS category
FROM fact_order_items i LEFT JOIN dim_product p ON i.product_key = p.product_key""",
    }
)


def _kpis(group_expr: str, group_name: str, orders_source: str) -> str:
    return f"""WITH og AS (SELECT o.order_id, o.customer_key, {group_expr} AS g FROM {orders_source}),
oc AS (SELECT g, count(*) AS orders, count(DISTINCT customer_key) AS customers FROM og GROUP BY g),
rv AS (SELECT og.g, sum(p.payment_value) AS revenue FROM fact_payments p JOIN og ON p.order_id = og.order_id GROUP BY og.g),
ir AS (SELECT og.g, sum(i.line_total) AS item_revenue FROM fact_order_items i JOIN og ON i.order_id = og.order_id
       GROUP BY og.g)
SELECT oc.g AS {group_name}, CAST(coalesce(rv.revenue, 0) AS DECIMAL(38,2)) AS revenue, oc.orders, oc.customers,
  {ratio('coalesce(rv.revenue, 0)', 'oc.orders')} AS aov,
  {ratio('coalesce(rv.revenue, 0)', 'oc.customers')} AS revenue_per_customer,
  CAST(ir.item_revenue AS DECIMAL(38,2)) AS item_revenue
FROM oc LEFT JOIN rv ON oc.g IS NOT DISTINCT FROM rv.g LEFT JOIN ir ON oc.g IS NOT DISTINCT FROM ir.g"""


def _nest(sql_with: str) -> str:
    """Wrap a statement that has its own WITH so outer CTEs can still be prefixed."""
    return f"SELECT * FROM ({sql_with})"


KPIS_BY_MONTH_SQL = with_ctes(
    _nest(_kpis(f"strftime({key_date('o.purchase_date_key')}, '%Y-%m')", "month", "fact_orders o"))
)
KPIS_BY_STATE_SQL = with_ctes(
    _nest(_kpis("c.customer_state", "customer_state",
                "fact_orders o LEFT JOIN dim_customer c ON o.customer_key = c.customer_key"))
)
OVERVIEW_SQL = with_ctes(
    f"""SELECT CAST(r.revenue AS DECIMAL(38,2)) AS revenue, o.orders, o.customers,
  {ratio('r.revenue', 'o.orders')} AS aov, {ratio('r.revenue', 'o.customers')} AS revenue_per_customer,
  CAST(i.item_revenue AS DECIMAL(38,2)) AS item_revenue
FROM (SELECT coalesce(sum(payment_value), 0) AS revenue FROM fact_payments) r,
     (SELECT count(*) AS orders, count(DISTINCT customer_key) AS customers FROM fact_orders) o,
     (SELECT sum(line_total) AS item_revenue FROM fact_order_items) i"""
)
SEGMENT_REVENUE_SQL = with_ctes(
    "SELECT segment_name, CAST(coalesce(sum(payment_value), 0) AS DECIMAL(38,2)) AS revenue FROM seg_payments "
    "GROUP BY segment_name"
)
SEGMENT_SUMMARY_SQL = with_ctes(
    f"""SELECT names.segment_name,
  coalesce(c.customers, 0) AS customers, coalesce(o.orders, 0) AS orders,
  CAST(coalesce(r.revenue, 0) AS DECIMAL(38,2)) AS revenue,
  {ratio('coalesce(r.revenue, 0)', 'coalesce(o.orders, 0)')} AS aov
FROM (SELECT segment_name FROM snapshot UNION SELECT segment_name FROM seg_orders
      UNION SELECT segment_name FROM seg_payments) names
LEFT JOIN (SELECT segment_name, count(*) AS customers FROM snapshot GROUP BY segment_name
           UNION ALL SELECT 'Unsegmented', count(DISTINCT customer_key) FROM seg_orders
           WHERE segment_name = 'Unsegmented') c ON names.segment_name = c.segment_name
LEFT JOIN (SELECT segment_name, count(*) AS orders FROM seg_orders GROUP BY segment_name) o
  ON names.segment_name = o.segment_name
LEFT JOIN (SELECT segment_name, sum(payment_value) AS revenue FROM seg_payments GROUP BY segment_name) r
  ON names.segment_name = r.segment_name"""
)
_SEGMENT_COLUMNS = [
    ("champions", "Champions"), ("loyal", "Loyal"), ("promising", "Promising"), ("at_risk", "At Risk"),
    ("lost", "Lost"), ("needs_attention", "Needs Attention"), ("unsegmented", "Unsegmented"),
]
CATEGORY_SEGMENT_MATRIX_SQL = with_ctes(
    "SELECT category, "
    + ", ".join(
        f"CAST(coalesce(sum(line_total) FILTER (WHERE segment_name = '{label}'), 0) AS DECIMAL(38,2)) AS {col}"
        for col, label in _SEGMENT_COLUMNS
    )
    + """ FROM (SELECT ic.*, coalesce(s.segment_name, 'Unsegmented') AS segment_name FROM item_category ic
LEFT JOIN segments s ON ic.customer_key = s.customer_key) GROUP BY category"""
)
AT_RISK_TARGETS_SQL = with_ctes(
    """SELECT s.customer_key, c.customer_id, c.customer_unique_id, c.customer_city, c.customer_state,
  s.segment_name, s.recency_days, s.frequency_orders, s.monetary_value
FROM snapshot s LEFT JOIN dim_customer c ON s.customer_key = c.customer_key
WHERE s.segment_name IN ('At Risk', 'Lost')
ORDER BY s.monetary_value DESC NULLS LAST, s.customer_key"""
)
CATEGORY_REVENUE_SQL = with_ctes(
    """SELECT category, count(*) AS item_lines, count(DISTINCT order_id) AS orders,
  CAST(sum(line_total) AS DECIMAL(38,2)) AS item_revenue,
  CAST(sum(line_total) AS DOUBLE) / nullif((SELECT CAST(sum(line_total) AS DOUBLE) FROM item_category), 0) AS share
FROM item_category GROUP BY category"""
)
DELIVERY_BY_MONTH_SQL = with_ctes(
    f"""SELECT strftime({key_date('purchase_date_key')}, '%Y-%m') AS month, count(*) AS delivered_orders,
  avg(delivery_days) AS avg_delivery_days,
  count(*) FILTER (WHERE delivered_customer_date_key > estimated_delivery_date_key) AS late_orders,
  count(*) FILTER (WHERE delivered_customer_date_key > estimated_delivery_date_key) / count(*) AS late_share
FROM fact_orders
WHERE is_completed AND purchase_date_key IS NOT NULL AND delivered_customer_date_key IS NOT NULL
GROUP BY 1"""
)
PAYMENT_TYPES_SQL = with_ctes(
    """SELECT payment_type, count(*) AS payments, count(DISTINCT order_id) AS orders,
  CAST(coalesce(sum(payment_value), 0) AS DECIMAL(38,2)) AS total_value, avg(payment_installments) AS avg_installments
FROM fact_payments GROUP BY payment_type ORDER BY total_value DESC"""
)
SELLER_PERFORMANCE_SQL = with_ctes(
    """SELECT * FROM (WITH so AS (SELECT DISTINCT seller_id, order_id FROM s_order_items
               WHERE seller_id IS NOT NULL AND order_id IS NOT NULL)
SELECT v.seller_id, v.item_lines, v.orders, v.item_revenue,
  coalesce(l.late_orders, 0) AS late_orders, r.avg_review_score,
  EXISTS (SELECT 1 FROM s_sellers s WHERE s.seller_id = v.seller_id) AS known_seller
FROM (SELECT seller_id, count(*) AS item_lines, count(DISTINCT order_id) AS orders,
        CAST(sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS DECIMAL(38,2)) AS item_revenue
      FROM s_order_items WHERE seller_id IS NOT NULL GROUP BY seller_id) v
LEFT JOIN (SELECT so.seller_id, count(*) AS late_orders FROM so JOIN s_orders o ON so.order_id = o.order_id
           WHERE CAST(o.order_delivered_customer_date AS DATE) > o.order_estimated_delivery_date
           GROUP BY so.seller_id) l ON v.seller_id = l.seller_id
LEFT JOIN (SELECT so.seller_id, avg(r.review_score) AS avg_review_score FROM so
           JOIN s_order_reviews r ON so.order_id = r.order_id WHERE r.review_score BETWEEN 1 AND 5
           GROUP BY so.seller_id) r ON v.seller_id = r.seller_id)"""
)
ZIP_CENTROIDS_SQL = with_ctes(
    """SELECT geolocation_zip_code_prefix AS zip_code_prefix, count(*) AS rows,
  avg(CAST(geolocation_lat AS DOUBLE)) AS mean_lat, avg(CAST(geolocation_lng AS DOUBLE)) AS mean_lng,
  count(DISTINCT geolocation_city) AS city_spellings
FROM s_geolocation
WHERE geolocation_zip_code_prefix IS NOT NULL AND geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL
  AND abs(geolocation_lat) <= 90 AND abs(geolocation_lng) <= 180
GROUP BY 1"""
)
CUSTOMER_LOCATIONS_SQL = with_ctes(
    f"""SELECT c.customer_id, c.customer_zip_code_prefix, c.customer_state, z.mean_lat AS lat, z.mean_lng AS lng,
  z.mean_lat IS NOT NULL AS located
FROM s_customers c LEFT JOIN ({ZIP_CENTROIDS_SQL}) z ON c.customer_zip_code_prefix = z.zip_code_prefix"""
)

DELIVERY_LANES_SQL = with_ctes(
    """SELECT * FROM (
WITH of AS (SELECT o.order_id, c.customer_state, o.order_delivered_customer_date IS NOT NULL AS delivered,
              o.order_delivered_customer_date IS NOT NULL
              AND coalesce(CAST(o.order_delivered_customer_date AS DATE) > o.order_estimated_delivery_date, false) AS late
            FROM s_orders o LEFT JOIN (SELECT * FROM s_customers WHERE customer_id IS NOT NULL) c
              ON o.customer_id = c.customer_id WHERE o.order_id IS NOT NULL),
l AS (SELECT s.seller_state, f.customer_state, i.order_id, f.delivered, f.late FROM s_order_items i
      LEFT JOIN (SELECT * FROM s_sellers WHERE seller_id IS NOT NULL) s ON i.seller_id = s.seller_id
      LEFT JOIN of f ON i.order_id = f.order_id),
v AS (SELECT seller_state, customer_state, count(*) AS item_lines FROM l GROUP BY ALL),
d AS (SELECT seller_state, customer_state, count(*) AS orders, count(*) FILTER (WHERE delivered) AS delivered_orders,
        count(*) FILTER (WHERE late) AS late_orders
      FROM (SELECT DISTINCT seller_state, customer_state, order_id, delivered, late FROM l WHERE order_id IS NOT NULL)
      GROUP BY ALL)
SELECT v.seller_state, v.customer_state, v.item_lines, coalesce(d.orders, 0) AS orders,
  coalesce(d.delivered_orders, 0) AS delivered_orders, coalesce(d.late_orders, 0) AS late_orders,
  CASE WHEN coalesce(d.delivered_orders, 0) > 0 THEN d.late_orders / d.delivered_orders END AS late_share
FROM v LEFT JOIN d ON v.seller_state IS NOT DISTINCT FROM d.seller_state
  AND v.customer_state IS NOT DISTINCT FROM d.customer_state)"""
)
REVIEW_RESPONSE_SQL = with_ctes(
    """SELECT strftime(review_creation_date, '%Y-%m') AS month, count(*) AS reviews,
  count(*) FILTER (WHERE review_answer_timestamp IS NOT NULL AND review_creation_date IS NOT NULL) AS answered,
  avg(date_diff('day', CAST(review_creation_date AS DATE), CAST(review_answer_timestamp AS DATE)))
    FILTER (WHERE review_answer_timestamp IS NOT NULL AND review_creation_date IS NOT NULL) AS avg_days_to_answer,
  count(*) FILTER (WHERE review_answer_timestamp IS NOT NULL AND review_creation_date IS NOT NULL
    AND date_diff('day', CAST(review_creation_date AS DATE), CAST(review_answer_timestamp AS DATE)) <= 2)
    AS answered_within_2_days,
  CASE WHEN count(*) FILTER (WHERE review_answer_timestamp IS NOT NULL AND review_creation_date IS NOT NULL) > 0
    THEN count(*) FILTER (WHERE review_answer_timestamp IS NOT NULL AND review_creation_date IS NOT NULL
      AND date_diff('day', CAST(review_creation_date AS DATE), CAST(review_answer_timestamp AS DATE)) <= 2)
      / count(*) FILTER (WHERE review_answer_timestamp IS NOT NULL AND review_creation_date IS NOT NULL) END
    AS within_2_days_share
FROM s_order_reviews GROUP BY 1"""
)
