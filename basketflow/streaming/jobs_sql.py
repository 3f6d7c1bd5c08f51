"""Independent SQL (DuckDB dialect) for the final results of the stream jobs.

A stream job, once every row has arrived, must equal these batch statements
over the typed layer.
"""

from __future__ import annotations

from basketflow.plans.silver_sql import with_ctes

DAILY_ORDERS_SQL = with_ctes(
    """SELECT CAST(order_purchase_timestamp AS DATE) AS purchase_date, count(DISTINCT order_id) AS orders,
  count(*) FILTER (WHERE lower(order_status) = 'delivered') AS completed,
  count(*) FILTER (WHERE lower(order_status) IN ('canceled', 'unavailable')) AS canceled
FROM s_orders WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1"""
)
ITEM_REVENUE_BY_DAY_SQL = with_ctes(
    """SELECT CAST(shipping_limit_date AS DATE) AS ship_date, count(*) AS item_lines,
  CAST(sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS DECIMAL(38,2)) AS item_revenue
FROM s_order_items GROUP BY 1"""
)
REVIEW_SCORES_BY_DAY_SQL = with_ctes(
    """SELECT CAST(review_creation_date AS DATE) AS creation_date, count(*) AS reviews,
  count(*) FILTER (WHERE review_score BETWEEN 1 AND 5) AS scored,
  avg(review_score) FILTER (WHERE review_score BETWEEN 1 AND 5) AS avg_score,
  count(*) FILTER (WHERE review_score IN (1, 2)) AS low_scores
FROM s_order_reviews GROUP BY 1"""
)
