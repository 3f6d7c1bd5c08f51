"""The nine raw marketplace feeds: names, column order and readers.

Every raw column is nullable text, so nothing is inferred at the boundary.
Column order is the feed's own (``lenght`` spellings included).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Raw feed columns in file order, per feed.
FEEDS: dict[str, list[str]] = {
    "customers": [
        "customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state",
    ],
    "sellers": ["seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"],
    "products": [
        "product_id", "product_category_name", "product_name_lenght", "product_description_lenght",
        "product_photos_qty", "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm",
    ],
    "category_translation": ["product_category_name", "product_category_name_english"],
    "orders": [
        "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
        "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date",
    ],
    "order_items": [
        "order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value",
    ],
    "order_payments": [
        "order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value",
    ],
    "order_reviews": [
        "review_id", "order_id", "review_score", "review_comment_title", "review_comment_message",
        "review_creation_date", "review_answer_timestamp",
    ],
    "geolocation": [
        "geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng", "geolocation_city",
        "geolocation_state",
    ],
}

# The raw key of each feed: the dedupe key, or the declared key of feeds kept whole.
RAW_KEYS: dict[str, list[str]] = {
    "customers": ["customer_id"],
    "sellers": ["seller_id"],
    "products": ["product_id"],
    "category_translation": ["product_category_name"],
    "orders": ["order_id"],
    "order_items": ["order_id", "order_item_id"],
    "order_payments": ["order_id", "payment_sequential"],
    "order_reviews": ["review_id"],
}


def raw_table_name(feed: str) -> str:
    return f"raw_{feed}"


def feed_schema(feed: str) -> T.StructType:
    """All-text schema of a feed, columns in file order."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in FEEDS[feed]])


def read_feed(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """Read one raw feed stored as Parquet (``<folder>/raw_<feed>.parquet``) with the declared schema."""
    path = f"{folder.rstrip('/')}/{raw_table_name(feed)}.parquet"
    return spark.read.schema(feed_schema(feed)).parquet(path)


class Feeds:
    """Lazily opened raw feeds of one folder; each feed is read on first use."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, feed: str) -> DataFrame:
        if feed not in FEEDS:
            raise KeyError(feed)
        if feed not in self._frames:
            self._frames[feed] = read_feed(self.spark, self.folder, feed)
        return self._frames[feed]

    def __contains__(self, feed: str) -> bool:
        return feed in FEEDS

    def keys(self):
        return FEEDS.keys()


class FrameFeeds(Feeds):
    """Raw feeds given as DataFrames (for example freshly loaded CSV or a stream batch)."""

    def __init__(self, frames: dict[str, DataFrame]):
        self._frames = dict(frames)

    def __getitem__(self, feed: str) -> DataFrame:
        return self._frames[feed]


def read_feeds(spark: SparkSession, folder: str) -> Feeds:
    """Open the nine raw feeds stored as Parquet in ``folder``."""
    return Feeds(spark, folder)
