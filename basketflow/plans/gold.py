"""The star schema (gold): calendar, customer, seller and product dimensions and three facts.

Dimension keys are consecutive (1, 2, 3...) in ascending business-id order,
numbered exactly by :mod:`basketflow.operators.ranking` without a
single-partition window. Fact date keys are computed arithmetically
(``yyyymmdd``), never looked up, so approval, delivery, estimate and
ship-limit dates outside the purchase calendar keep their keys. Facts keep
every typed row, orphans included; unknown references get NULL keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.functions.calendar import calendar_columns, date_key, days_between, hours_between
from basketflow.functions.measures import status_flags, sum_or_zero
from basketflow.operators.ranking import with_surrogate_key
from basketflow.operators.relational import bounded_broadcast, lookup
from basketflow.plans.silver import Silver, silver_from_folder

# Calendar used when there is no purchase date at all.
DEFAULT_CALENDAR = (dt.date(2016, 1, 1), dt.date(2019, 12, 31))

# Translation rows above which the category lookup is shuffled instead of broadcast.
TRANSLATION_BROADCAST_ROWS = 100_000

GOLD_TABLES = [
    "dim_date", "dim_customer", "dim_seller", "dim_product", "fact_orders", "fact_order_items", "fact_payments",
]

# Typed table, business id and key of the dimensions that have one.
KEYED_BY = {
    "dim_customer": ("customers", "customer_id", "customer_key"),
    "dim_seller": ("sellers", "seller_id", "seller_key"),
    "dim_product": ("products", "product_id", "product_key"),
}


def calendar_bounds(orders: DataFrame) -> tuple[dt.date, dt.date]:
    """First and last purchase date of any order, or the default range if there is none."""
    purchase_day = F.to_date("order_purchase_timestamp")
    lo, hi = orders.agg(F.min(purchase_day), F.max(purchase_day)).first()
    return DEFAULT_CALENDAR if lo is None else (lo, hi)


def dim_date(orders: DataFrame, week_start: str = "monday") -> DataFrame:
    """One row per day from the first to the last purchase date, days without orders included."""
    lo, hi = calendar_bounds(orders)
    spark = orders.sparkSession
    days = spark.range(1).select(F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("date"))
    return days.select(*calendar_columns("date", week_start))


def dim_customer(customers: DataFrame) -> DataFrame:
    return with_surrogate_key(customers, "customer_id", "customer_key")


def dim_seller(sellers: DataFrame) -> DataFrame:
    return with_surrogate_key(sellers, "seller_id", "seller_key")


def english_categories(translation: DataFrame) -> DataFrame:
    """One English name per category: the smallest non-NULL one when several rows match."""
    return translation.groupBy("product_category_name").agg(
        F.min("product_category_name_english").alias("product_category_english")
    )


def with_english_category(products: DataFrame, translation: DataFrame) -> DataFrame:
    english = bounded_broadcast(english_categories(translation), TRANSLATION_BROADCAST_ROWS)
    return lookup(products, english, "product_category_name", ["product_category_english"])


def dim_product(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Products with a key and the English category; name, description and photo counts dropped."""
    slim = products.select(
        "product_id", "product_category_name", "product_weight_g", "product_length_cm",
        "product_height_cm", "product_width_cm",
    )
    keyed = with_surrogate_key(with_english_category(slim, translation), "product_id", "product_key")
    return keyed.select(
        "product_key", "product_id", "product_category_name", "product_category_english",
        "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm",
    )


def fact_orders(orders: DataFrame, dim_customer_df: DataFrame) -> DataFrame:
    """One row per typed order with its customer key, date keys, flags and durations."""
    completed, canceled = status_flags("order_status")
    with_key = lookup(orders, dim_customer_df, "customer_id", ["customer_key"])
    return with_key.select(
        "order_id",
        "customer_key",
        date_key("order_purchase_timestamp").alias("purchase_date_key"),
        date_key("order_approved_at").alias("approved_date_key"),
        date_key("order_delivered_customer_date").alias("delivered_customer_date_key"),
        date_key("order_estimated_delivery_date").alias("estimated_delivery_date_key"),
        "order_status",
        completed.alias("is_completed"),
        canceled.alias("is_canceled"),
        days_between("order_purchase_timestamp", "order_delivered_customer_date").alias("delivery_days"),
        hours_between("order_purchase_timestamp", "order_approved_at").alias("approval_hours"),
    )


def order_customer_keys(fact_orders_df: DataFrame) -> DataFrame:
    """``order_id`` to ``customer_key`` for every order with a non-NULL id (unique per order), as the order fact has it."""
    return fact_orders_df.filter(F.col("order_id").isNotNull()).select("order_id", "customer_key")


def line_total() -> Column:
    return sum_or_zero("price", "freight_value").cast("decimal(19,2)")


def fact_order_items(
    items: DataFrame,
    fact_orders_df: DataFrame,
    dim_product_df: DataFrame,
    dim_seller_df: DataFrame,
) -> DataFrame:
    """One row per typed item line, repeats and orphans kept, with resolved keys and line total."""
    through_order = lookup(items, order_customer_keys(fact_orders_df), "order_id", ["customer_key"])
    with_product = lookup(through_order, dim_product_df, "product_id", ["product_key"])
    with_seller = lookup(with_product, dim_seller_df, "seller_id", ["seller_key"])
    return with_seller.select(
        "order_id",
        "order_item_id",
        "customer_key",
        "product_key",
        "seller_key",
        date_key("shipping_limit_date").alias("ship_limit_date_key"),
        "price",
        "freight_value",
        line_total().alias("line_total"),
    )


def fact_payments(payments: DataFrame, fact_orders_df: DataFrame) -> DataFrame:
    """One row per typed payment, repeats and orphans kept, with the paying customer's key."""
    with_key = lookup(payments, order_customer_keys(fact_orders_df), "order_id", ["customer_key"])
    return with_key.select(
        "order_id", "payment_sequential", "customer_key", "payment_type", "payment_installments", "payment_value",
    )


class Star:
    """The star schema over a typed layer; each table is built on first use.

    Dimension keys are materialized once per ``Star`` and shared by every
    fact built from it. Reports that show no keys don't need them ``numbered``:
    the business ids then serve as keys, and nothing is ranked.
    """

    def __init__(
        self,
        silver: Silver,
        week_start: str = "monday",
        tables: dict[str, DataFrame] | None = None,
        numbered: bool = True,
    ):
        self.silver = silver
        self.numbered = numbered
        self.week_start = week_start
        self._tables: dict[str, DataFrame] = dict(tables or {})

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self._build(name)
        return self._tables[name]

    def _build(self, name: str) -> DataFrame:
        s = self.silver
        if name in KEYED_BY and not self.numbered:
            return self._keyed_by_id(name)
        if name == "dim_date":
            return dim_date(s.orders, self.week_start)
        if name == "dim_customer":
            return dim_customer(s.customers)
        if name == "dim_seller":
            return dim_seller(s.sellers)
        if name == "dim_product":
            return dim_product(s.products, s.category_translation)
        if name == "fact_orders":
            return fact_orders(s.orders, self.dim_customer)
        if name == "fact_order_items":
            return fact_order_items(s.order_items, self.fact_orders, self.dim_product, self.dim_seller)
        if name == "fact_payments":
            return fact_payments(s.order_payments, self.fact_orders)
        raise KeyError(name)

    def _keyed_by_id(self, name: str) -> DataFrame:
        feed, business_id, key = KEYED_BY[name]
        rows = self.silver[feed].filter(F.col(business_id).isNotNull())
        if name == "dim_product":
            rows = with_english_category(rows, self.silver.category_translation)
        return rows.withColumn(key, F.col(business_id))

    def order_amounts(self) -> tuple[DataFrame, DataFrame]:
        """``order_id`` with ``payment_value`` per payment, and with ``line_total`` per item line; no keys are looked up."""
        payments, items = self.silver.order_payments, self.silver.order_items
        return payments.select("order_id", "payment_value"), items.select("order_id", line_total().alias("line_total"))

    def __getattr__(self, name: str) -> DataFrame:
        if name in GOLD_TABLES:
            return self.table(name)
        raise AttributeError(name)

    def __getitem__(self, name: str) -> DataFrame:
        return self.table(name)


class StoredStar(Star):
    """The star schema read back from a warehouse layer."""

    def __init__(self, warehouse, layer: str = "gold"):
        super().__init__(silver=None)
        self.warehouse = warehouse
        self.layer = layer

    def _build(self, name: str) -> DataFrame:
        return self.warehouse.read(self.layer, name)

    def order_amounts(self) -> tuple[DataFrame, DataFrame]:
        return self.fact_payments.select("order_id", "payment_value"), self.fact_order_items.select("order_id", "line_total")


def star_from_folder(spark: SparkSession, folder: str, numbered: bool = True) -> Star:
    """The star schema over the raw Parquet feeds in ``folder``."""
    return Star(silver_from_folder(spark, folder), numbered=numbered)


def dim_date_job(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar from the first to the last purchase date."""
    return star_from_folder(spark, folder).dim_date


def dim_customer_job(spark: SparkSession, folder: str) -> DataFrame:
    """Customer dimension with consecutive keys."""
    return star_from_folder(spark, folder).dim_customer


def dim_seller_job(spark: SparkSession, folder: str) -> DataFrame:
    """Seller dimension with consecutive keys."""
    return star_from_folder(spark, folder).dim_seller


def dim_product_job(spark: SparkSession, folder: str) -> DataFrame:
    """Product dimension with consecutive keys and English categories."""
    return star_from_folder(spark, folder).dim_product


def fact_orders_job(spark: SparkSession, folder: str) -> DataFrame:
    """Order fact."""
    return star_from_folder(spark, folder).fact_orders


def fact_order_items_job(spark: SparkSession, folder: str) -> DataFrame:
    """Order item fact."""
    return star_from_folder(spark, folder).fact_order_items


def fact_payments_job(spark: SparkSession, folder: str) -> DataFrame:
    """Payment fact."""
    return star_from_folder(spark, folder).fact_payments
