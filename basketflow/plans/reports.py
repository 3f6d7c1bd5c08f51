"""Dashboard reports over the star schema and the segmentation snapshot.

Shared measures: revenue is the sum of payment values (NULLs ignored, 0 when
there are none); orders are order-fact rows of any status; customers are
distinct non-NULL customer keys of those orders; average order value and
revenue per customer are ratios of totals rounded half up to cents (NULL
when the divisor is 0); item revenue is the sum of item line totals.

Each fact is aggregated on its own (per order or per group) before any join,
so payments are never multiplied by items or orders, and every join below is
between pre-aggregated, much smaller sides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.functions.calendar import date_from_key, month_text
from basketflow.functions.measures import safe_ratio, sum_or_zero
from basketflow.operators.relational import bounded_broadcast, lookup, scalar
from basketflow.plans.gold import Star, star_from_folder
from basketflow.plans.rfm import AT_RISK, LOST, SEGMENTS, segment_of, snapshot_from_star
from basketflow.plans.silver import Silver, silver_from_folder

UNSEGMENTED = "Unsegmented"
UNKNOWN_CATEGORY = "unknown"

# Segment pivot columns of the category matrix, in column order.
SEGMENT_COLUMNS = {
    "champions": "Champions",
    "loyal": "Loyal",
    "promising": "Promising",
    "at_risk": "At Risk",
    "lost": "Lost",
    "needs_attention": "Needs Attention",
    "unsegmented": UNSEGMENTED,
}

# Zip prefixes above which the centroid lookup is shuffled instead of broadcast.
ZIP_BROADCAST_ROWS = 1_000_000


def revenue_total(c: str = "payment_value") -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,2)")


def with_segment(df: DataFrame, segments: DataFrame) -> DataFrame:
    """Add ``segment_name`` by ``customer_key``; unmatched and NULL keys are Unsegmented."""
    joined = lookup(df, segments, "customer_key", ["segment_name"])
    return joined.withColumn("segment_name", F.coalesce("segment_name", F.lit(UNSEGMENTED)))


def kpis(star: Star, groups: Sequence[str]) -> DataFrame:
    """The six measures per value of each of ``groups`` (``month`` of purchase, ``customer_state``), in one pass.

    Payments and items follow their order; those without an order are left
    out. A row belongs to the group named in ``grouped_by``; its other group
    columns are NULL.
    """
    orders = star.fact_orders.select(
        "order_id", "customer_key", month_text(date_from_key("purchase_date_key")).alias("month")
    )
    if "customer_state" in groups:
        orders = lookup(orders, star.dim_customer, "customer_key", ["customer_state"])
    payments, items = star.order_amounts()
    for amounts, column, total in (
        (payments, "payment_value", "order_revenue"), (items, "line_total", "order_item_revenue"),
    ):
        per_order = amounts.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.sum(column).alias(total))
        orders = lookup(orders, per_order, "order_id", [total])
    grouped = orders.groupingSets([[g] for g in groups], *groups).agg(
        F.coalesce(*[F.when(F.grouping(g) == 0, F.lit(g)) for g in groups]).alias("grouped_by"),
        revenue_total("order_revenue").alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_key").alias("customers"),
        F.sum("order_item_revenue").cast("decimal(38,2)").alias("item_revenue"),
    )
    return grouped.select(
        "grouped_by",
        *groups,
        "revenue",
        "orders",
        "customers",
        safe_ratio("revenue", "orders").alias("aov"),
        safe_ratio("revenue", "customers").alias("revenue_per_customer"),
        "item_revenue",
    )


def kpis_of(measures: DataFrame, group: str) -> DataFrame:
    """The rows of :func:`kpis` that belong to one group."""
    columns = ["revenue", "orders", "customers", "aov", "revenue_per_customer", "item_revenue"]
    return measures.filter(F.col("grouped_by") == group).select(group, *columns)


def overview_kpis(star: Star) -> DataFrame:
    """One row: revenue, orders, customers, AOV, revenue per customer and item revenue."""
    payments, item_lines = star.order_amounts()
    revenue = payments.agg(revenue_total().alias("revenue"))
    orders = star.fact_orders.agg(
        F.count(F.lit(1)).alias("orders"), F.count_distinct("customer_key").alias("customers")
    )
    items = item_lines.agg(F.sum("line_total").cast("decimal(38,2)").alias("item_revenue"))
    rev = scalar(revenue, "revenue")
    counts = orders.first()
    item_revenue = scalar(items, "item_revenue")
    spark = star.fact_orders.sparkSession
    one = spark.createDataFrame(
        [(rev, counts["orders"], counts["customers"], item_revenue)],
        "revenue decimal(38,2), orders long, customers long, item_revenue decimal(38,2)",
    )
    return one.select(
        "revenue",
        "orders",
        "customers",
        safe_ratio("revenue", "orders").alias("aov"),
        safe_ratio("revenue", "customers").alias("revenue_per_customer"),
        "item_revenue",
    )


def revenue_by_segment(star: Star, segments: DataFrame) -> DataFrame:
    """Payment revenue per segment; payments of unscored or unknown customers are Unsegmented."""
    paid = with_segment(star.fact_payments.select("customer_key", "payment_value"), segments)
    return paid.groupBy("segment_name").agg(revenue_total().alias("revenue"))


def segment_summary(star: Star, snapshot_rows: DataFrame, segments: DataFrame) -> DataFrame:
    """Customers, orders, revenue and AOV per segment, each fact aggregated separately."""
    orders = with_segment(star.fact_orders.select("order_id", "customer_key"), segments)
    order_counts = orders.groupBy("segment_name").agg(F.count(F.lit(1)).alias("orders"))
    unsegmented_customers = (
        orders.filter(F.col("segment_name") == UNSEGMENTED)
        .agg(F.count_distinct("customer_key").alias("customers"))
        .select(F.lit(UNSEGMENTED).alias("segment_name"), "customers")
    )
    scored = snapshot_rows.groupBy("segment_name").agg(F.count(F.lit(1)).alias("customers"))
    customers = scored.unionByName(unsegmented_customers)
    revenue = revenue_by_segment(star, segments)
    present = (
        customers.filter((F.col("segment_name") != UNSEGMENTED) | (F.col("customers") > 0))
        .select("segment_name")
        .unionByName(order_counts.select("segment_name"))
        .unionByName(revenue.select("segment_name"))
        .distinct()
    )
    out = present.join(customers, "segment_name", "left").join(order_counts, "segment_name", "left")
    out = out.join(revenue, "segment_name", "left")
    rev = F.coalesce("revenue", F.lit(0)).cast("decimal(38,2)")
    n_orders = F.coalesce("orders", F.lit(0)).cast("long")
    return out.select(
        "segment_name",
        F.coalesce("customers", F.lit(0)).cast("long").alias("customers"),
        n_orders.alias("orders"),
        rev.alias("revenue"),
        safe_ratio(rev, n_orders).alias("aov"),
    )


def item_categories(star: Star) -> DataFrame:
    """Item facts with ``category``: English name, else original name, else ``unknown``."""
    products = star.dim_product.select(
        "product_key",
        F.coalesce("product_category_english", "product_category_name", F.lit(UNKNOWN_CATEGORY)).alias("category"),
    )
    with_cat = lookup(star.fact_order_items, products, "product_key", ["category"])
    return with_cat.withColumn("category", F.coalesce("category", F.lit(UNKNOWN_CATEGORY)))


def category_segment_matrix(star: Star, segments: DataFrame) -> DataFrame:
    """Item revenue with categories as rows and segments as columns (0.00 when none)."""
    rows = with_segment(item_categories(star).select("customer_key", "category", "line_total"), segments)
    cells = [
        F.coalesce(F.sum(F.when(F.col("segment_name") == label, F.col("line_total"))), F.lit(0))
        .cast("decimal(38,2)")
        .alias(column)
        for column, label in SEGMENT_COLUMNS.items()
    ]
    return rows.groupBy("category").agg(*cells)


def item_revenue_by_category(star: Star) -> DataFrame:
    """Item lines, orders, revenue and revenue share per category."""
    per = item_categories(star).groupBy("category").agg(
        F.count(F.lit(1)).alias("item_lines"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("line_total").cast("decimal(38,2)").alias("item_revenue"),
    )
    total = scalar(per.agg(F.sum("item_revenue").alias("t")), "t")
    share = F.col("item_revenue").cast("double") / F.lit(float(total)) if total else F.lit(None).cast("double")
    return per.select(
        "category", F.col("item_lines").cast("long"), F.col("orders").cast("long"), "item_revenue",
        share.alias("share"),
    )


def at_risk_targets(snapshot_rows: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """At Risk and Lost customers with their measures and contact location."""
    targets = snapshot_rows.filter(F.col("segment_name").isin(AT_RISK, LOST))
    located = lookup(
        targets, dim_customer, "customer_key",
        ["customer_id", "customer_unique_id", "customer_city", "customer_state"],
    )
    return located.select(
        "customer_key", "customer_id", "customer_unique_id", "customer_city", "customer_state",
        "segment_name", "recency_days", "frequency_orders", "monetary_value",
    ).orderBy(F.col("monetary_value").desc_nulls_last(), F.col("customer_key").asc())


def delivery_performance_by_month(fact_orders: DataFrame) -> DataFrame:
    """Delivered orders, mean delivery days and late share per purchase month."""
    delivered = fact_orders.filter(
        F.col("is_completed")
        & F.col("purchase_date_key").isNotNull()
        & F.col("delivered_customer_date_key").isNotNull()
    )
    late = F.coalesce(F.col("delivered_customer_date_key") > F.col("estimated_delivery_date_key"), F.lit(False))
    per = delivered.groupBy(month_text(date_from_key("purchase_date_key")).alias("month")).agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.avg("delivery_days").cast("double").alias("avg_delivery_days"),
        F.count_if(late).alias("late_orders"),
    )
    return per.select(
        "month",
        F.col("delivered_orders").cast("long"),
        "avg_delivery_days",
        F.col("late_orders").cast("long"),
        (F.col("late_orders") / F.col("delivered_orders")).cast("double").alias("late_share"),
    )


def payment_type_summary(fact_payments: DataFrame) -> DataFrame:
    """Payments, orders, total value and mean installments per stored payment type."""
    return (
        fact_payments.groupBy("payment_type")
        .agg(
            F.count(F.lit(1)).cast("long").alias("payments"),
            F.count_distinct("order_id").cast("long").alias("orders"),
            revenue_total().alias("total_value"),
            F.avg("payment_installments").cast("double").alias("avg_installments"),
        )
        .orderBy(F.col("total_value").desc(), F.col("payment_type").asc_nulls_first())
    )


def late_orders(orders: DataFrame) -> DataFrame:
    """Typed orders delivered after their estimated date (one row per order id)."""
    late = F.to_date("order_delivered_customer_date") > F.col("order_estimated_delivery_date")
    return orders.filter(F.col("order_id").isNotNull() & F.coalesce(late, F.lit(False))).select("order_id")


def seller_performance(silver: Silver) -> DataFrame:
    """Per seller of the item lines: volume, revenue, late orders and mean review score."""
    items = silver.order_items.filter(F.col("seller_id").isNotNull())
    volume = items.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("item_lines"),
        F.count_distinct("order_id").alias("orders"),
        F.sum(sum_or_zero("price", "freight_value")).cast("decimal(38,2)").alias("item_revenue"),
    )
    seller_orders = items.filter(F.col("order_id").isNotNull()).select("seller_id", "order_id").distinct()
    late = (
        seller_orders.join(late_orders(silver.orders), "order_id")
        .groupBy("seller_id")
        .agg(F.count(F.lit(1)).alias("late_orders"))
    )
    scored = silver.order_reviews.filter(F.col("review_score").between(1, 5) & F.col("order_id").isNotNull())
    per_order = scored.groupBy("order_id").agg(
        F.sum("review_score").alias("score_sum"), F.count(F.lit(1)).alias("score_n")
    )
    reviews = (
        seller_orders.join(per_order, "order_id")
        .groupBy("seller_id")
        .agg(F.sum("score_sum").alias("score_sum"), F.sum("score_n").alias("score_n"))
    )
    known = silver.sellers.filter(F.col("seller_id").isNotNull()).select("seller_id").distinct()
    known = known.withColumn("known_seller", F.lit(True))
    out = volume.join(late, "seller_id", "left").join(reviews, "seller_id", "left").join(known, "seller_id", "left")
    return out.select(
        "seller_id",
        F.col("item_lines").cast("long"),
        F.col("orders").cast("long"),
        "item_revenue",
        F.coalesce("late_orders", F.lit(0)).cast("long").alias("late_orders"),
        (F.col("score_sum") / F.col("score_n")).cast("double").alias("avg_review_score"),
        F.coalesce("known_seller", F.lit(False)).alias("known_seller"),
    )


def zip_centroids(geolocation: DataFrame) -> DataFrame:
    """Per zip prefix: valid rows, mean coordinates and distinct city spellings."""
    valid = geolocation.filter(
        F.col("geolocation_zip_code_prefix").isNotNull()
        & F.col("geolocation_lat").isNotNull()
        & F.col("geolocation_lng").isNotNull()
        & (F.abs("geolocation_lat") <= 90)
        & (F.abs("geolocation_lng") <= 180)
    )
    return valid.groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix")).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.avg(F.col("geolocation_lat").cast("double")).alias("mean_lat"),
        F.avg(F.col("geolocation_lng").cast("double")).alias("mean_lng"),
        F.count_distinct("geolocation_city").cast("long").alias("city_spellings"),
    )


def customer_locations(customers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Each typed customer placed at its zip prefix's centroid.

    Centroids are one row per zip prefix, a set bounded by the zip universe,
    so they are broadcast after a size check and the hot zip prefix never
    concentrates customers in one shuffle partition.
    """
    centroids = zip_centroids(geolocation).select(
        "zip_code_prefix", F.col("mean_lat").alias("lat"), F.col("mean_lng").alias("lng")
    )
    placed = lookup(
        customers, bounded_broadcast(centroids, ZIP_BROADCAST_ROWS), "customer_zip_code_prefix", ["lat", "lng"],
        dim_on="zip_code_prefix",
    )
    return placed.select(
        "customer_id", "customer_zip_code_prefix", "customer_state", "lat", "lng",
        F.col("lat").isNotNull().alias("located"),
    )


# Jobs over a folder of raw feeds.

def _star_and_segments(spark: SparkSession, folder: str, numbered: bool = False):
    star = star_from_folder(spark, folder, numbered)
    snapshot = snapshot_from_star(star)
    return star, snapshot, segment_of(snapshot)


def overview_kpis_job(spark: SparkSession, folder: str) -> DataFrame:
    """Headline numbers over the whole star schema."""
    return overview_kpis(star_from_folder(spark, folder, numbered=False))


def kpis_by_month_job(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard measures per purchase month."""
    return kpis_of(kpis(star_from_folder(spark, folder, numbered=False), ["month"]), "month")


def kpis_by_customer_state_job(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard measures per customer state."""
    star = star_from_folder(spark, folder, numbered=False)
    return kpis_of(kpis(star, ["customer_state"]), "customer_state")


def revenue_by_segment_job(spark: SparkSession, folder: str) -> DataFrame:
    """Payment revenue per segment."""
    star, _, segments = _star_and_segments(spark, folder)
    return revenue_by_segment(star, segments)


def segment_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Customers, orders, revenue and AOV per segment."""
    star, snapshot, segments = _star_and_segments(spark, folder)
    return segment_summary(star, snapshot, segments)


def category_segment_matrix_job(spark: SparkSession, folder: str) -> DataFrame:
    """Item revenue by category and segment."""
    star, _, segments = _star_and_segments(spark, folder)
    return category_segment_matrix(star, segments)


def at_risk_targets_job(spark: SparkSession, folder: str) -> DataFrame:
    """At Risk and Lost customers to win back."""
    star, snapshot, _ = _star_and_segments(spark, folder, numbered=True)
    return at_risk_targets(snapshot, star.dim_customer)


def item_revenue_by_category_job(spark: SparkSession, folder: str) -> DataFrame:
    """Item revenue per product category."""
    return item_revenue_by_category(star_from_folder(spark, folder, numbered=False))


def delivery_performance_by_month_job(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery speed and lateness per purchase month."""
    return delivery_performance_by_month(star_from_folder(spark, folder, numbered=False).fact_orders)


def payment_type_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Payments per payment type."""
    return payment_type_summary(silver_from_folder(spark, folder).order_payments)


def seller_performance_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per-seller volume, revenue, lateness and review score."""
    return seller_performance(silver_from_folder(spark, folder))


def geolocation_zip_centroids_job(spark: SparkSession, folder: str) -> DataFrame:
    """Centroid and city spellings per zip prefix."""
    return zip_centroids(silver_from_folder(spark, folder).geolocation)


def customer_locations_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer placed on the map by zip centroid."""
    s = silver_from_folder(spark, folder)
    return customer_locations(s.customers, s.geolocation)


def delivery_lanes(silver: Silver) -> DataFrame:
    """Per (seller state, customer state) lane: item lines, orders, delivered orders and late share.

    Item lines take the seller's state from the typed sellers and the buyer's
    state through their order; unknown states form NULL lanes. Late means the
    order was delivered after its estimated date.
    """
    sellers = silver.sellers.filter(F.col("seller_id").isNotNull()).select("seller_id", "seller_state")
    orders = silver.orders.filter(F.col("order_id").isNotNull())
    buyers = lookup(orders, silver.customers.filter(F.col("customer_id").isNotNull()), "customer_id",
                    ["customer_state"])
    delivered = F.col("order_delivered_customer_date").isNotNull()
    late = F.coalesce(F.to_date("order_delivered_customer_date") > F.col("order_estimated_delivery_date"), F.lit(False))
    order_facts = buyers.select(
        "order_id", "customer_state", delivered.alias("delivered"), (delivered & late).alias("late")
    )
    lines = lookup(silver.order_items, sellers, "seller_id", ["seller_state"])
    lines = lookup(lines, order_facts, "order_id", ["customer_state", "delivered", "late"])
    lane = ["seller_state", "customer_state"]
    per_lane_orders = lines.filter(F.col("order_id").isNotNull()).select(*lane, "order_id", "delivered", "late").distinct()
    volume = lines.groupBy(*lane).agg(F.count(F.lit(1)).cast("long").alias("item_lines"))
    deliveries = per_lane_orders.groupBy(*lane).agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.count_if(F.col("delivered")).cast("long").alias("delivered_orders"),
        F.count_if(F.col("late")).cast("long").alias("late_orders"),
    )
    cond = volume["seller_state"].eqNullSafe(deliveries["seller_state"]) & volume["customer_state"].eqNullSafe(
        deliveries["customer_state"]
    )
    out = volume.join(deliveries, cond, "left").select(
        volume["seller_state"], volume["customer_state"], "item_lines",
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.coalesce("delivered_orders", F.lit(0)).cast("long").alias("delivered_orders"),
        F.coalesce("late_orders", F.lit(0)).cast("long").alias("late_orders"),
    )
    return out.withColumn(
        "late_share",
        F.when(F.col("delivered_orders") > 0, F.col("late_orders") / F.col("delivered_orders")).cast("double"),
    )


def review_response_time(reviews: DataFrame) -> DataFrame:
    """Per review creation month: reviews, answered reviews, mean days to answer and share answered within two days."""
    answered = F.col("review_answer_timestamp").isNotNull() & F.col("review_creation_date").isNotNull()
    days = F.datediff(F.to_date("review_answer_timestamp"), F.to_date("review_creation_date"))
    per = reviews.groupBy(month_text("review_creation_date").alias("month")).agg(
        F.count(F.lit(1)).cast("long").alias("reviews"),
        F.count_if(answered).cast("long").alias("answered"),
        F.avg(F.when(answered, days)).cast("double").alias("avg_days_to_answer"),
        F.count_if(answered & (days <= 2)).cast("long").alias("answered_within_2_days"),
    )
    return per.withColumn(
        "within_2_days_share",
        F.when(F.col("answered") > 0, F.col("answered_within_2_days") / F.col("answered")).cast("double"),
    )


def delivery_lanes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lateness per seller-state to customer-state lane."""
    return delivery_lanes(silver_from_folder(spark, folder))


def review_response_time_job(spark: SparkSession, folder: str) -> DataFrame:
    """How fast reviews are answered, per creation month."""
    return review_response_time(silver_from_folder(spark, folder).order_reviews)
