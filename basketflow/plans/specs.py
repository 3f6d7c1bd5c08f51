"""Declared table contracts: keys, required columns, text widths and references.

The typed and star tables are plain Parquet, which enforces none of this, so
the contract checks in :mod:`basketflow.plans.contracts` measure every rule
and report violations instead.
"""

from __future__ import annotations

# Physical table names of the typed layer, star schema and segmentation.
SILVER_NAMES = {
    "customers": "silver_customers",
    "sellers": "silver_sellers",
    "products": "silver_products",
    "category_translation": "silver_category_translation",
    "orders": "silver_orders",
    "order_items": "silver_order_items",
    "order_payments": "silver_order_payments",
    "order_reviews": "silver_order_reviews",
    "geolocation": "silver_geolocation",
}
SNAPSHOT_TABLE = "customer_segmentation_snapshot"

# Primary and unique keys, one entry per key.
KEYS: list[tuple[str, list[str]]] = [
    ("silver_customers", ["customer_id"]),
    ("silver_sellers", ["seller_id"]),
    ("silver_products", ["product_id"]),
    ("silver_category_translation", ["product_category_name"]),
    ("silver_orders", ["order_id"]),
    ("silver_order_items", ["order_id", "order_item_id"]),
    ("silver_order_payments", ["order_id", "payment_sequential"]),
    ("silver_order_reviews", ["review_id"]),
    ("dim_date", ["date_key"]),
    ("dim_customer", ["customer_key"]),
    ("dim_customer", ["customer_id"]),
    ("dim_seller", ["seller_key"]),
    ("dim_seller", ["seller_id"]),
    ("dim_product", ["product_key"]),
    ("dim_product", ["product_id"]),
    ("fact_orders", ["order_id"]),
    ("fact_order_items", ["order_id", "order_item_id"]),
    ("fact_payments", ["order_id", "payment_sequential"]),
    (SNAPSHOT_TABLE, ["snapshot_date", "customer_key"]),
]

# Columns that must never be NULL.
REQUIRED: dict[str, list[str]] = {
    "silver_customers": ["customer_id"],
    "silver_sellers": ["seller_id"],
    "silver_products": ["product_id"],
    "silver_category_translation": ["product_category_name"],
    "silver_orders": ["order_id"],
    "silver_order_items": ["order_id", "order_item_id"],
    "silver_order_payments": ["order_id", "payment_sequential"],
    "silver_order_reviews": ["review_id"],
    "dim_date": [
        "date_key", "date", "year", "quarter", "month", "month_name", "day", "day_of_week", "day_name", "is_weekend",
    ],
    "dim_customer": ["customer_key", "customer_id"],
    "dim_seller": ["seller_key", "seller_id"],
    "dim_product": ["product_key", "product_id"],
    "fact_orders": ["order_id", "is_completed", "is_canceled"],
    "fact_order_items": ["order_id", "order_item_id"],
    "fact_payments": ["order_id", "payment_sequential"],
    SNAPSHOT_TABLE: ["snapshot_date", "customer_key"],
}

# Declared text widths in characters, per column name; a table may override.
ID_COLUMNS = ["customer_id", "customer_unique_id", "seller_id", "product_id", "order_id", "review_id"]
WIDTHS: dict[str, int] = {
    **{c: 32 for c in ID_COLUMNS},
    "customer_city": 200,
    "seller_city": 200,
    "geolocation_city": 200,
    "product_category_name": 200,
    "product_category_name_english": 200,
    "product_category_english": 200,
    "customer_state": 2,
    "seller_state": 2,
    "geolocation_state": 2,
    "order_status": 50,
    "payment_type": 50,
    "review_comment_title": 500,
    "review_comment_message": 2000,
    "month_name": 20,
    "day_name": 20,
    "segment_name": 50,
}
WIDTH_OVERRIDES: dict[tuple[str, str], int] = {("dim_customer", "customer_state"): 3}

# References from facts to dimensions: (child, column, parent, parent column).
REFERENCES: list[tuple[str, str, str, str]] = [
    ("fact_orders", "customer_key", "dim_customer", "customer_key"),
    ("fact_orders", "purchase_date_key", "dim_date", "date_key"),
    ("fact_order_items", "customer_key", "dim_customer", "customer_key"),
    ("fact_order_items", "product_key", "dim_product", "product_key"),
    ("fact_order_items", "seller_key", "dim_seller", "seller_key"),
    ("fact_payments", "customer_key", "dim_customer", "customer_key"),
]


def width_of(table: str, column: str) -> int | None:
    return WIDTH_OVERRIDES.get((table, column), WIDTHS.get(column))

# Declared schemas of the typed and star tables (DDL strings).
SCHEMAS: dict[str, dict[str, str]] = {
    "silver": {
        "customers": "customer_id string, customer_unique_id string, customer_zip_code_prefix int, "
        "customer_city string, customer_state string",
        "sellers": "seller_id string, seller_zip_code_prefix int, seller_city string, seller_state string",
        "products": "product_id string, product_category_name string, product_name_length int, "
        "product_description_length int, product_photos_qty int, product_weight_g int, product_length_cm int, "
        "product_height_cm int, product_width_cm int",
        "category_translation": "product_category_name string, product_category_name_english string",
        "orders": "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, "
        "order_approved_at timestamp_ntz, order_delivered_carrier_date timestamp_ntz, "
        "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date date",
        "order_items": "order_id string, order_item_id int, product_id string, seller_id string, "
        "shipping_limit_date timestamp_ntz, price decimal(18,2), freight_value decimal(18,2)",
        "order_payments": "order_id string, payment_sequential int, payment_type string, payment_installments int, "
        "payment_value decimal(18,2)",
        "order_reviews": "review_id string, order_id string, review_score smallint, review_comment_title string, "
        "review_comment_message string, review_creation_date timestamp_ntz, review_answer_timestamp timestamp_ntz",
        "geolocation": "geolocation_zip_code_prefix int, geolocation_lat decimal(10,7), geolocation_lng decimal(10,7), "
        "geolocation_city string, geolocation_state string",
    },
    "gold": {
        "dim_date": "date_key int, date date, year smallint, quarter smallint, month smallint, month_name string, "
        "day smallint, day_of_week smallint, day_name string, is_weekend boolean",
        "dim_customer": "customer_key bigint, customer_id string, customer_unique_id string, "
        "customer_zip_code_prefix int, customer_city string, customer_state string",
        "dim_seller": "seller_key bigint, seller_id string, seller_zip_code_prefix int, seller_city string, "
        "seller_state string",
        "dim_product": "product_key bigint, product_id string, product_category_name string, "
        "product_category_english string, product_weight_g int, product_length_cm int, product_height_cm int, "
        "product_width_cm int",
        "fact_orders": "order_id string, customer_key bigint, purchase_date_key int, approved_date_key int, "
        "delivered_customer_date_key int, estimated_delivery_date_key int, order_status string, "
        "is_completed boolean, is_canceled boolean, delivery_days int, approval_hours int",
        "fact_order_items": "order_id string, order_item_id int, customer_key bigint, product_key bigint, "
        "seller_key bigint, ship_limit_date_key int, price decimal(18,2), freight_value decimal(18,2), "
        "line_total decimal(19,2)",
        "fact_payments": "order_id string, payment_sequential int, customer_key bigint, payment_type string, "
        "payment_installments int, payment_value decimal(18,2)",
    },
}
