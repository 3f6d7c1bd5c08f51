"""The typed (silver) layer: one function per raw feed.

Shared rules: text is cleaned (U+0020 stripped at both ends, empty becomes
NULL, case kept); ids pass through untouched; integers, money, coordinates
and timestamps are parsed by :mod:`basketflow.functions.parsing`. Feeds with a
business key are deduplicated on the raw key before cleaning, keeping the
row that sorts first by the other raw columns (see :mod:`basketflow.operators.dedupe`).
Items and payments are not deduplicated; lines whose number does not parse
are dropped. Key violations are reported by the contract checks, not fixed here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.functions.parsing import (
    clean_text,
    try_date,
    try_decimal,
    try_int,
    try_money,
    try_small_int,
    try_timestamp,
)
from basketflow.operators.dedupe import dedupe, dedupe_losers
from basketflow.operators.relational import stack
from basketflow.sources.feeds import Feeds, raw_table_name, read_feeds

SILVER_TABLES = [
    "customers", "sellers", "products", "category_translation", "orders",
    "order_items", "order_payments", "order_reviews", "geolocation",
]


def silver_customers(raw: DataFrame) -> DataFrame:
    return type_customers(dedupe(raw, ["customer_id"]))


def type_customers(d: DataFrame) -> DataFrame:
    return d.select(
        "customer_id",
        "customer_unique_id",
        try_int("customer_zip_code_prefix").alias("customer_zip_code_prefix"),
        clean_text("customer_city").alias("customer_city"),
        clean_text("customer_state").alias("customer_state"),
    )


def silver_sellers(raw: DataFrame) -> DataFrame:
    return type_sellers(dedupe(raw, ["seller_id"]))


def type_sellers(d: DataFrame) -> DataFrame:
    return d.select(
        "seller_id",
        try_int("seller_zip_code_prefix").alias("seller_zip_code_prefix"),
        clean_text("seller_city").alias("seller_city"),
        clean_text("seller_state").alias("seller_state"),
    )


def silver_products(raw: DataFrame) -> DataFrame:
    return type_products(dedupe(raw, ["product_id"]))


def type_products(d: DataFrame) -> DataFrame:
    return d.select(
        "product_id",
        clean_text("product_category_name").alias("product_category_name"),
        try_int("product_name_lenght").alias("product_name_length"),
        try_int("product_description_lenght").alias("product_description_length"),
        try_int("product_photos_qty").alias("product_photos_qty"),
        try_int("product_weight_g").alias("product_weight_g"),
        try_int("product_length_cm").alias("product_length_cm"),
        try_int("product_height_cm").alias("product_height_cm"),
        try_int("product_width_cm").alias("product_width_cm"),
    )


def type_category_translation(d: DataFrame) -> DataFrame:
    """Cleaned names; rows whose cleaned category is blank are dropped."""
    typed = d.select(
        clean_text("product_category_name").alias("product_category_name"),
        clean_text("product_category_name_english").alias("product_category_name_english"),
    )
    return typed.filter(F.col("product_category_name").isNotNull())


def silver_category_translation(raw: DataFrame) -> DataFrame:
    """Deduped on the raw name, so ``' a'`` and ``'a'`` both survive; blank names dropped."""
    return type_category_translation(dedupe(raw, ["product_category_name"]))


def silver_orders(raw: DataFrame) -> DataFrame:
    return type_orders(dedupe(raw, ["order_id"]))


def order_columns() -> list:
    """Typed order columns as expressions over the raw orders feed."""
    return [
        F.col("order_id"),
        F.col("customer_id"),
        clean_text("order_status").alias("order_status"),
        try_timestamp("order_purchase_timestamp").alias("order_purchase_timestamp"),
        try_timestamp("order_approved_at").alias("order_approved_at"),
        try_timestamp("order_delivered_carrier_date").alias("order_delivered_carrier_date"),
        try_timestamp("order_delivered_customer_date").alias("order_delivered_customer_date"),
        try_date("order_estimated_delivery_date").alias("order_estimated_delivery_date"),
    ]


def type_orders(d: DataFrame) -> DataFrame:
    """The typing projection of the orders feed (no dedupe)."""
    return d.select(*order_columns())


def silver_order_items(raw: DataFrame) -> DataFrame:
    typed = raw.select(
        "order_id",
        try_int("order_item_id").alias("order_item_id"),
        "product_id",
        "seller_id",
        try_timestamp("shipping_limit_date").alias("shipping_limit_date"),
        try_money("price").alias("price"),
        try_money("freight_value").alias("freight_value"),
    )
    return typed.filter(F.col("order_item_id").isNotNull())


def silver_order_payments(raw: DataFrame) -> DataFrame:
    typed = raw.select(
        "order_id",
        try_int("payment_sequential").alias("payment_sequential"),
        clean_text("payment_type").alias("payment_type"),
        try_int("payment_installments").alias("payment_installments"),
        try_money("payment_value").alias("payment_value"),
    )
    return typed.filter(F.col("payment_sequential").isNotNull())


def silver_order_reviews(raw: DataFrame) -> DataFrame:
    """Deduped on ``review_id`` alone: a review filed for two orders keeps one order."""
    return type_reviews(dedupe(raw, ["review_id"]))


def review_columns() -> list:
    """Typed review columns as expressions over the raw reviews feed."""
    return [
        F.col("review_id"),
        F.col("order_id"),
        try_small_int("review_score", 0, 255).alias("review_score"),
        clean_text("review_comment_title").alias("review_comment_title"),
        clean_text("review_comment_message").alias("review_comment_message"),
        try_timestamp("review_creation_date").alias("review_creation_date"),
        try_timestamp("review_answer_timestamp").alias("review_answer_timestamp"),
    ]


def type_reviews(d: DataFrame) -> DataFrame:
    """The typing projection of the reviews feed (no dedupe)."""
    return d.select(*review_columns())


def silver_geolocation(raw: DataFrame) -> DataFrame:
    """Every row kept; out-of-range coordinates stay (a check reports them)."""
    return raw.select(
        try_int("geolocation_zip_code_prefix").alias("geolocation_zip_code_prefix"),
        try_decimal("geolocation_lat", 10, 7).alias("geolocation_lat"),
        try_decimal("geolocation_lng", 10, 7).alias("geolocation_lng"),
        clean_text("geolocation_city").alias("geolocation_city"),
        clean_text("geolocation_state").alias("geolocation_state"),
    )


SILVER_BUILDERS = {
    "customers": silver_customers,
    "sellers": silver_sellers,
    "products": silver_products,
    "category_translation": silver_category_translation,
    "orders": silver_orders,
    "order_items": silver_order_items,
    "order_payments": silver_order_payments,
    "order_reviews": silver_order_reviews,
    "geolocation": silver_geolocation,
}

# Typing of each deduplicated feed's surviving raw rows.
SURVIVOR_TYPERS = {
    "customers": type_customers,
    "sellers": type_sellers,
    "products": type_products,
    "category_translation": type_category_translation,
    "orders": type_orders,
    "order_reviews": type_reviews,
}

# Feeds deduplicated on a raw key, and that key.
DEDUPED_FEEDS = {
    "customers": "customer_id",
    "sellers": "seller_id",
    "products": "product_id",
    "category_translation": "product_category_name",
    "orders": "order_id",
    "order_reviews": "review_id",
}


def rejected_rows(feeds: Feeds) -> DataFrame:
    """Raw rows the typed load discards: ``feed``, ``raw_key``, ``reason``.

    Reasons: ``duplicate_key`` (lost the dedupe), ``bad_item_number``,
    ``bad_payment_sequence`` and ``blank_category``. Per feed, raw rows equal
    typed rows plus rejected rows.
    """
    parts = []
    for feed, key in DEDUPED_FEEDS.items():
        losers = dedupe_losers(feeds[feed], [key])
        parts.append(
            losers.select(
                F.lit(raw_table_name(feed)).alias("feed"),
                F.col(key).alias("raw_key"),
                F.lit("duplicate_key").alias("reason"),
            )
        )
    blank = (
        dedupe(feeds["category_translation"], ["product_category_name"])
        .filter(clean_text("product_category_name").isNull())
        .select(
            F.lit(raw_table_name("category_translation")).alias("feed"),
            F.col("product_category_name").alias("raw_key"),
            F.lit("blank_category").alias("reason"),
        )
    )
    parts.append(blank)
    for feed, number, reason in [
        ("order_items", "order_item_id", "bad_item_number"),
        ("order_payments", "payment_sequential", "bad_payment_sequence"),
    ]:
        raw = feeds[feed]
        parts.append(
            raw.filter(try_int(number).isNull()).select(
                F.lit(raw_table_name(feed)).alias("feed"),
                F.concat(F.coalesce("order_id", F.lit("")), F.lit("|"), F.coalesce(number, F.lit(""))).alias(
                    "raw_key"
                ),
                F.lit(reason).alias("reason"),
            )
        )
    return stack(parts)


class Silver:
    """The typed layer over a set of raw feeds; each table is built on first use.

    Tables are attributes (``silver.orders``); nothing is computed until a
    table is used, so a job touching two tables never types the other seven.
    """

    def __init__(self, feeds: Feeds):
        self.feeds = feeds
        self._tables: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self._build(name)
        return self._tables[name]

    def _build(self, name: str) -> DataFrame:
        return SILVER_BUILDERS[name](self.feeds[name])

    def __getattr__(self, name: str) -> DataFrame:
        if name in SILVER_BUILDERS:
            return self.table(name)
        raise AttributeError(name)

    def __getitem__(self, name: str) -> DataFrame:
        return self.table(name)


class GivenSilver(Silver):
    """A typed layer made of already built tables."""

    def __init__(self, tables: dict[str, DataFrame]):
        super().__init__(feeds=None)
        self._tables = dict(tables)


class StoredSilver(Silver):
    """The typed layer read back from a warehouse layer."""

    def __init__(self, warehouse, layer: str = "silver"):
        super().__init__(feeds=None)
        self.warehouse = warehouse
        self.layer = layer

    def _build(self, name: str) -> DataFrame:
        return self.warehouse.read(self.layer, name)


def silver_from_folder(spark: SparkSession, folder: str) -> Silver:
    """The typed layer over the raw Parquet feeds in ``folder``."""
    return Silver(read_feeds(spark, folder))


# Jobs over a folder of raw feeds, one per typed table.

def customers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Typed customers: one row per raw customer id."""
    return silver_from_folder(spark, folder).customers


def sellers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Typed sellers: one row per raw seller id."""
    return silver_from_folder(spark, folder).sellers


def products_job(spark: SparkSession, folder: str) -> DataFrame:
    """Typed products: one row per raw product id, misspelt columns renamed."""
    return silver_from_folder(spark, folder).products


def category_translation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Typed category translations, blank categories dropped."""
    return silver_from_folder(spark, folder).category_translation


def orders_job(spark: SparkSession, folder: str) -> DataFrame:
    """Typed orders: one row per raw order id, four timestamps and a date parsed."""
    return silver_from_folder(spark, folder).orders


def order_items_job(spark: SparkSession, folder: str) -> DataFrame:
    """Typed order lines, lines with an unparseable item number dropped."""
    return silver_from_folder(spark, folder).order_items


def order_payments_job(spark: SparkSession, folder: str) -> DataFrame:
    """Typed payments, payments with an unparseable sequence dropped."""
    return silver_from_folder(spark, folder).order_payments


def order_reviews_job(spark: SparkSession, folder: str) -> DataFrame:
    """Typed reviews: one row per raw review id."""
    return silver_from_folder(spark, folder).order_reviews


def geolocation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Typed geolocation rows, repeats kept."""
    return silver_from_folder(spark, folder).geolocation


def rejected_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows the typed load discards, written as a quarantine table and read back."""
    from basketflow.sources.warehouse import default_warehouse

    wh = default_warehouse(spark)
    return wh.write(rejected_rows(read_feeds(spark, folder)), "quarantine", "silver_rejected_rows")
