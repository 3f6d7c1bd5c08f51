"""Approximate reports that stay cheap at any scale.

Distinct buyers use HyperLogLog++ (``approx_count_distinct``), quantiles use
Greenwald-Khanna summaries (``percentile_approx``), and top sellers use
Spark's mergeable frequent-items sketch (``approx_top_k``). All
three keep bounded state per group or task and merge partial results across
the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.functions.calendar import date_from_key, month_text
from basketflow.plans.gold import Star, star_from_folder
from basketflow.plans.rfm import orders_by_person
from basketflow.plans.silver import silver_from_folder

# Relative standard deviation of the distinct-count sketch (1% keeps 5% error at 5 sigma).
DISTINCT_RSD = 0.01
# Probabilities reported by the quantile summary.
QUANTILES = [0.25, 0.5, 0.75, 0.9, 0.99]
# Accuracy of the quantile summary: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Sellers that the frequent-items sketch tracks at most.
TRACKED_SELLERS = 20_000


def approx_buyers_by_month(star: Star) -> DataFrame:
    """Orders and approximate distinct buyers (person ids) per purchase month."""
    orders = orders_by_person(star.fact_orders, star.dim_customer).filter(F.col("purchase_date_key").isNotNull())
    return orders.groupBy(month_text(date_from_key("purchase_date_key")).alias("month")).agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.approx_count_distinct("customer_unique_id", DISTINCT_RSD).cast("double").alias("approx_buyers"),
    )


def payment_quantiles(payments: DataFrame) -> DataFrame:
    """Approximate payment-value quantiles per stored payment type (NULL is one group)."""
    valued = payments.filter(F.col("payment_value").isNotNull())
    per_type = valued.groupBy("payment_type").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.percentile_approx("payment_value", QUANTILES, QUANTILE_ACCURACY).alias("values"),
    )
    probs = F.array(*[F.lit(p) for p in QUANTILES])
    return per_type.select(
        "payment_type", "n", F.explode(F.arrays_zip(probs.alias("p"), F.col("values").alias("value"))).alias("q")
    ).select("payment_type", F.col("q.p").cast("double").alias("p"), "n", F.col("q.value").cast("decimal(18,2)").alias("value"))


def approx_top_sellers(items: DataFrame, top: int = 20, tracked: int = TRACKED_SELLERS) -> DataFrame:
    """Up to ``top`` sellers with the most item lines, from a one-pass bounded-memory sketch."""
    sellers = items.filter(F.col("seller_id").isNotNull())
    return sellers.agg(F.call_function("approx_top_k", "seller_id", F.lit(top), F.lit(tracked)).alias("found")).select(F.inline("found")).select(
        F.col("item").alias("seller_id"), F.col("count").cast("long").alias("approx_lines")
    )


# Jobs over a folder of raw feeds.

def approx_customers_by_month_job(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct buyers per purchase month."""
    return approx_buyers_by_month(star_from_folder(spark, folder, numbered=False))


def approx_payment_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate payment-value quantiles per payment type."""
    return payment_quantiles(silver_from_folder(spark, folder).order_payments)


def approx_top_sellers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate top sellers by item lines."""
    return approx_top_sellers(silver_from_folder(spark, folder).order_items)
