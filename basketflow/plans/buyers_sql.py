"""Independent SQL (DuckDB dialect) for buyer cohorts and churn features, used to cross-check the Spark jobs."""

from __future__ import annotations

from basketflow.plans.gold_sql import key_date
from basketflow.plans.reports_sql import CTES
from basketflow.plans.silver_sql import with_ctes

CTES.update(
    {
        "buyer_orders": f"""SELECT o.*, c.customer_unique_id, {key_date('o.purchase_date_key')} AS purchase_date
FROM fact_orders o JOIN dim_customer c ON o.customer_key = c.customer_key
WHERE c.customer_unique_id IS NOT NULL AND o.purchase_date_key IS NOT NULL AND NOT o.is_canceled""",
    }
)

COHORT_RETENTION_SQL = with_ctes(
    """SELECT * FROM (
WITH m AS (SELECT DISTINCT customer_unique_id, year(purchase_date) * 12 + month(purchase_date) - 1 AS mi
           FROM buyer_orders),
f AS (SELECT customer_unique_id, min(mi) AS cohort FROM m GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM f GROUP BY 1),
act AS (SELECT f.cohort, m.mi - f.cohort AS k, count(*) AS active FROM m JOIN f USING (customer_unique_id) GROUP BY 1, 2),
grid AS (SELECT cohort, cohort_size, unnest(range(0, (SELECT max(mi) FROM m) - cohort + 1)) AS k FROM sizes)
SELECT printf('%04d-%02d', grid.cohort // 12, grid.cohort % 12 + 1) AS cohort_month, CAST(grid.k AS INTEGER) AS month_offset,
  grid.cohort_size, coalesce(act.active, 0) AS active_buyers, coalesce(act.active, 0) / grid.cohort_size AS retention
FROM grid LEFT JOIN act ON grid.cohort = act.cohort AND grid.k = act.k)"""
)

REPEAT_PURCHASE_GAP_SQL = with_ctes(
    """SELECT * FROM (
WITH o AS (SELECT customer_unique_id, min(purchase_date) OVER (PARTITION BY customer_unique_id) AS first_date,
             date_diff('day', lag(purchase_date) OVER (PARTITION BY customer_unique_id ORDER BY purchase_date), purchase_date) AS gap
           FROM buyer_orders)
SELECT strftime(first_date, '%Y-%m') AS cohort_month, count(DISTINCT customer_unique_id) AS buyers,
  count(DISTINCT customer_unique_id) FILTER (WHERE gap IS NOT NULL) AS repeat_buyers, count(gap) AS gaps,
  avg(gap) AS mean_gap_days, median(gap) AS median_gap_days
FROM o GROUP BY 1)"""
)

CHURN_FEATURES_SQL = with_ctes(
    """SELECT * FROM (
WITH bo AS (SELECT * FROM buyer_orders WHERE purchase_date <= DATE '2023-06-30'),
pay AS (SELECT order_id, sum(payment_value) AS pay FROM fact_payments WHERE order_id IS NOT NULL GROUP BY 1),
rev AS (SELECT order_id, sum(review_score) AS ss, count(*) AS sn, count(*) FILTER (WHERE review_score <= 2) AS low
        FROM s_order_reviews WHERE review_score BETWEEN 1 AND 5 AND order_id IS NOT NULL GROUP BY 1),
per AS (SELECT bo.customer_unique_id, count(*) AS orders, min(purchase_date) AS first_purchase,
          max(purchase_date) AS last_purchase, CAST(coalesce(sum(pay.pay), 0) AS DECIMAL(38,2)) AS monetary,
          count(*) FILTER (WHERE is_completed) AS delivered_orders, avg(delivery_days) AS avg_delivery_days,
          count(*) FILTER (WHERE delivered_customer_date_key > estimated_delivery_date_key) AS late_orders,
          sum(rev.ss) / sum(rev.sn) AS avg_review_score, coalesce(sum(rev.low), 0) AS low_reviews
        FROM bo LEFT JOIN pay ON bo.order_id = pay.order_id LEFT JOIN rev ON bo.order_id = rev.order_id
        GROUP BY 1),
lines AS (SELECT bo.customer_unique_id, ic.category, count(*) AS n FROM item_category ic
          JOIN bo ON ic.order_id = bo.order_id GROUP BY 1, 2),
top AS (SELECT customer_unique_id, category FROM (
          SELECT *, row_number() OVER (PARTITION BY customer_unique_id ORDER BY n DESC, category ASC) AS rn
          FROM lines) WHERE rn = 1)
SELECT per.customer_unique_id, per.orders, per.first_purchase, per.last_purchase,
  CAST(date_diff('day', per.last_purchase, DATE '2023-06-30') AS INTEGER) AS recency_days, per.monetary,
  per.delivered_orders, per.avg_delivery_days, per.late_orders, per.avg_review_score, per.low_reviews,
  top.category AS top_category
FROM per LEFT JOIN top ON per.customer_unique_id = top.customer_unique_id)"""
)

APPROX_BUYERS_EXACT_SQL = with_ctes(
    f"""SELECT strftime({key_date('o.purchase_date_key')}, '%Y-%m') AS month, count(*) AS orders,
  CAST(count(DISTINCT c.customer_unique_id) AS DOUBLE) AS approx_buyers
FROM fact_orders o LEFT JOIN dim_customer c ON o.customer_key = c.customer_key
WHERE o.purchase_date_key IS NOT NULL GROUP BY 1"""
)

CATEGORY_AFFINITY_SQL = with_ctes(
    """SELECT * FROM (
WITH b AS (SELECT DISTINCT bo.customer_unique_id AS buyer, ic.category FROM item_category ic
           JOIN buyer_orders bo ON ic.order_id = bo.order_id JOIN dim_product p ON ic.product_key = p.product_key
           WHERE coalesce(p.product_category_english, p.product_category_name) IS NOT NULL),
n AS (SELECT category, count(*) AS buyers FROM b GROUP BY 1),
both_ AS (SELECT x.category AS a, y.category AS b, count(*) AS buyers FROM b x JOIN b y
          ON x.buyer = y.buyer AND x.category < y.category GROUP BY 1, 2)
SELECT both_.a AS category_a, both_.b AS category_b, na.buyers AS buyers_a, nb.buyers AS buyers_b,
  both_.buyers AS buyers_both,
  both_.buyers * (SELECT count(DISTINCT buyer) FROM b) / (na.buyers * nb.buyers) AS lift
FROM both_ JOIN n na ON both_.a = na.category JOIN n nb ON both_.b = nb.category)"""
)
