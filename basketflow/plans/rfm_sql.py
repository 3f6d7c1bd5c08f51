"""Independent SQL (DuckDB dialect) for the RFM snapshots, used to cross-check the Spark jobs."""

from __future__ import annotations

from basketflow.plans.gold_sql import key_date, ratio
from basketflow.plans.silver_sql import CTES, with_ctes

SEGMENT_CASE = """CASE
  WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champions'
  WHEN r_score >= 4 AND f_score >= 3 THEN 'Loyal'
  WHEN r_score >= 4 AND f_score <= 2 THEN 'Promising'
  WHEN r_score <= 2 AND (f_score >= 4 OR m_score >= 4) THEN 'At Risk'
  WHEN r_score = 1 AND f_score <= 2 THEN 'Lost'
  ELSE 'Needs Attention' END"""


def snapshot_sql(customer: str, orders: str, as_of: str | None, best_is_5: bool) -> str:
    """Snapshot over ``orders`` (a relation with ``customer`` and the order-fact columns)."""
    as_of_expr = as_of or f"(SELECT {key_date('max(purchase_date_key)')} FROM fact_orders)"
    until = f" AND {key_date('o.purchase_date_key')} <= {as_of}" if as_of else ""
    score = (lambda t: f"CAST(6 - {t} AS SMALLINT)") if best_is_5 else (lambda t: f"CAST({t} AS SMALLINT)")
    return f"""SELECT snapshot_date, {customer}, recency_days, frequency_orders, monetary_value, aov,
  r_score, f_score, m_score, CAST(r_score * 100 + f_score * 10 + m_score AS INTEGER) AS rfm_code,
  {SEGMENT_CASE} AS segment_name
FROM (
  SELECT *, {score('rt')} AS r_score, {score('ft')} AS f_score, {score('mt')} AS m_score FROM (
    SELECT *,
      ntile(5) OVER (ORDER BY recency_days ASC, {customer} ASC) AS rt,
      ntile(5) OVER (ORDER BY frequency_orders DESC, {customer} ASC) AS ft,
      ntile(5) OVER (ORDER BY monetary_value DESC NULLS LAST, {customer} ASC) AS mt
    FROM (
      SELECT {as_of_expr} AS snapshot_date, {customer},
        CAST(date_diff('day', last_purchase, {as_of_expr}) AS INTEGER) AS recency_days,
        frequency_orders, monetary_value, {ratio('monetary_value', 'frequency_orders')} AS aov
      FROM (
        SELECT o.{customer}, max({key_date('o.purchase_date_key')}) AS last_purchase,
          CAST(count(o.order_id) AS INTEGER) AS frequency_orders,
          CAST(sum(p.pay) AS DECIMAL(18,2)) AS monetary_value
        FROM {orders} o LEFT JOIN order_payments p ON o.order_id = p.order_id
        WHERE o.purchase_date_key IS NOT NULL AND NOT o.is_canceled AND o.{customer} IS NOT NULL{until}
        GROUP BY o.{customer}))))"""


RFM_CTES = {
        "order_payments": """SELECT order_id, sum(payment_value) AS pay FROM fact_payments
WHERE order_id IS NOT NULL GROUP BY order_id""",
        "snapshot": snapshot_sql("customer_key", "fact_orders", None, False),
        "person_orders": """SELECT o.*, c.customer_unique_id FROM fact_orders o
LEFT JOIN dim_customer c ON o.customer_key = c.customer_key""",
        "segments": "SELECT customer_key, segment_name FROM snapshot",
}
CTES.update(RFM_CTES)

SEGMENTATION_SNAPSHOT_SQL = with_ctes("SELECT * FROM snapshot")
CORRECTED_SNAPSHOT_SQL = with_ctes(snapshot_sql("customer_key", "fact_orders", None, True))
PAST_SNAPSHOT_SQL = with_ctes(snapshot_sql("customer_key", "fact_orders", "DATE '2023-06-30'", False))
PERSON_SNAPSHOT_SQL = with_ctes(snapshot_sql("customer_unique_id", "person_orders", None, False))
SEGMENT_COUNTS_SQL = with_ctes(
    "SELECT segment_name, count(*) AS customers FROM snapshot GROUP BY segment_name "
    "ORDER BY customers DESC, segment_name"
)
SEGMENT_SHARES_SQL = with_ctes(
    "SELECT segment_name, count(*) AS customers, count(*) / (SELECT count(*) FROM snapshot) AS share "
    "FROM snapshot GROUP BY segment_name"
)
TILE_BOUNDS_SQL = with_ctes(
    "\nUNION ALL\n".join(
        f"""SELECT '{dim}' AS dimension, {score} AS score, count(*) AS customers,
  CAST(min({value}) AS DECIMAL(18,2)) AS min_value, CAST(max({value}) AS DECIMAL(18,2)) AS max_value
FROM snapshot GROUP BY {score}"""
        for dim, score, value in [
            ("recency", "r_score", "recency_days"), ("frequency", "f_score", "frequency_orders"),
            ("monetary", "m_score", "monetary_value"),
        ]
    )
)
SEGMENT_TRANSITIONS_SQL = with_ctes(
    f"""SELECT coalesce(a.segment_name, 'none') AS from_segment, coalesce(b.segment_name, 'none') AS to_segment,
  count(*) AS customers
FROM ({snapshot_sql("customer_key", "fact_orders", "DATE '2023-06-30'", False)}) a
FULL OUTER JOIN ({snapshot_sql("customer_key", "fact_orders", "DATE '2023-12-31'", False)}) b
  ON a.customer_key = b.customer_key
GROUP BY 1, 2"""
)

# Month-end history: every month end from the first to the last purchase,
# each scored on its own as a past snapshot.
MONTH_END_HISTORY_SQL = with_ctes(
    f"""SELECT snapshot_date, customer_key, recency_days, frequency_orders, monetary_value, aov,
  r_score, f_score, m_score, CAST(r_score * 100 + f_score * 10 + m_score AS INTEGER) AS rfm_code,
  {SEGMENT_CASE} AS segment_name
FROM (
  SELECT *,
    CAST(ntile(5) OVER (PARTITION BY snapshot_date ORDER BY recency_days, customer_key) AS SMALLINT) AS r_score,
    CAST(ntile(5) OVER (PARTITION BY snapshot_date ORDER BY frequency_orders DESC, customer_key) AS SMALLINT)
      AS f_score,
    CAST(ntile(5) OVER (PARTITION BY snapshot_date ORDER BY monetary_value DESC NULLS LAST, customer_key)
      AS SMALLINT) AS m_score
  FROM (
    SELECT d AS snapshot_date, customer_key, CAST(date_diff('day', max(pd), d) AS INTEGER) AS recency_days,
      CAST(count(order_id) AS INTEGER) AS frequency_orders, CAST(sum(pay) AS DECIMAL(18,2)) AS monetary_value,
      {ratio('CAST(sum(pay) AS DECIMAL(18,2))', 'count(order_id)')} AS aov
    FROM (SELECT last_day(make_date(CAST(i // 12 AS BIGINT), CAST(i % 12 + 1 AS BIGINT), 1)) AS d
          FROM (SELECT unnest(range(
            (SELECT min(year({key_date('purchase_date_key')}) * 12 + month({key_date('purchase_date_key')}) - 1)
             FROM fact_orders),
            (SELECT max(year({key_date('purchase_date_key')}) * 12 + month({key_date('purchase_date_key')}) - 1)
             FROM fact_orders) + 1)) AS i))
    JOIN (SELECT o.customer_key, o.order_id, {key_date('o.purchase_date_key')} AS pd, p.pay
          FROM fact_orders o LEFT JOIN order_payments p ON o.order_id = p.order_id
          WHERE o.purchase_date_key IS NOT NULL AND NOT o.is_canceled AND o.customer_key IS NOT NULL) ON pd <= d
    WHERE d <= (SELECT {key_date('max(purchase_date_key)')} FROM fact_orders)
    GROUP BY d, customer_key))"""
)
