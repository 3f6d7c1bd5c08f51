"""Independent SQL (DuckDB dialect) for the contract checks, used to cross-check the Spark jobs."""

from __future__ import annotations

from basketflow.plans import specs
from basketflow.plans.reports_sql import CTES as REPORT_CTES
from basketflow.plans.silver_sql import with_ctes

# Physical table name to the expression holding it in the cross-check statements.
_RELATION = {
    **{name: f"s_{feed}" for feed, name in specs.SILVER_NAMES.items()},
    **{t: t for t in ["dim_date", "dim_customer", "dim_seller", "dim_product", "fact_orders", "fact_order_items",
                      "fact_payments"]},
    specs.SNAPSHOT_TABLE: "snapshot",
}


NOT_NULL_COUNTS_SQL = with_ctes(
    "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows "
        f"FROM {_RELATION[t]}"
        for t, cols in specs.REQUIRED.items()
        for c in cols
    ),
    REPORT_CTES,
)
UNIQUE_KEY_COUNTS_SQL = with_ctes(
    "\nUNION ALL\n".join(
        f"""SELECT '{t}' AS table_name, '{",".join(k)}' AS key_columns, count(*) FILTER (WHERE n > 1) AS repeated_keys,
  coalesce(sum(n - 1), 0) AS surplus_rows FROM (SELECT {", ".join(k)}, count(*) AS n FROM {_RELATION[t]} GROUP BY ALL)"""
        for t, k in specs.KEYS
    ),
    REPORT_CTES,
)
FOREIGN_KEY_COUNTS_SQL = with_ctes(
    "\nUNION ALL\n".join(
        f"""SELECT '{child}' AS child_table, '{col}' AS child_column, '{parent}' AS parent_table,
  count(*) AS missing_rows FROM {child} c
WHERE c.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pcol} = c.{col})"""
        for child, col, parent, pcol in specs.REFERENCES
    ),
    REPORT_CTES,
)
_COLUMNS = {
    "silver_customers": ["customer_id", "customer_unique_id", "customer_city", "customer_state"],
    "silver_sellers": ["seller_id", "seller_city", "seller_state"],
    "silver_products": ["product_id", "product_category_name"],
    "silver_category_translation": ["product_category_name", "product_category_name_english"],
    "silver_orders": ["order_id", "customer_id", "order_status"],
    "silver_order_items": ["order_id", "product_id", "seller_id"],
    "silver_order_payments": ["order_id", "payment_type"],
    "silver_order_reviews": ["review_id", "order_id", "review_comment_title", "review_comment_message"],
    "silver_geolocation": ["geolocation_city", "geolocation_state"],
    "dim_date": ["month_name", "day_name"],
    "dim_customer": ["customer_id", "customer_unique_id", "customer_city", "customer_state"],
    "dim_seller": ["seller_id", "seller_city", "seller_state"],
    "dim_product": ["product_id", "product_category_name", "product_category_english"],
    "fact_orders": ["order_id", "order_status"],
    "fact_order_items": ["order_id"],
    "fact_payments": ["order_id", "payment_type"],
    specs.SNAPSHOT_TABLE: ["segment_name"],
}
LENGTH_COUNTS_SQL = with_ctes(
    "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, {specs.width_of(t, c)} AS max_length, "
        f"count(*) FILTER (WHERE length({c}) > {specs.width_of(t, c)}) AS too_long_rows FROM {_RELATION[t]}"
        for t, cols in _COLUMNS.items()
        for c in cols
    ),
    REPORT_CTES,
)
