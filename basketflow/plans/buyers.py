"""Buyer analytics on the person id (``customer_unique_id``): cohorts and churn.

A buyer is a non-NULL person id; its orders are the order facts whose
customer record maps to it, not canceled and with a purchase date. Per-buyer
aggregations are map-side combined, so the hot reseller (one person with many
orders) never concentrates raw rows in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketflow.functions.calendar import date_from_key
from basketflow.operators.relational import lookup, scalar
from basketflow.plans.gold import Star, star_from_folder
from basketflow.plans.reports import item_categories
from basketflow.plans.rfm import EXAMPLE_AS_OF, latest_purchase_date, orders_by_person, rfm_base, rfm_metrics
from basketflow.plans.silver import Silver
from basketflow.sources.warehouse import checkpoint_dir

# Days after the cutoff in which a buyer must order again not to count as churned.
CHURN_HORIZON_DAYS = 180


def buyer_orders(star: Star) -> DataFrame:
    """Qualifying orders with ``customer_unique_id`` and ``purchase_date``."""
    by_person = orders_by_person(star.fact_orders, star.dim_customer)
    return (
        by_person.filter(
            F.col("customer_unique_id").isNotNull() & F.col("purchase_date_key").isNotNull() & ~F.col("is_canceled")
        )
        .withColumn("purchase_date", date_from_key("purchase_date_key"))
    )


def _month_index(d) -> F.Column:
    return F.year(d) * 12 + F.month(d) - 1


def _month_label(index) -> F.Column:
    return F.format_string("%04d-%02d", F.floor(index / 12).cast("int"), (index % 12 + 1).cast("int"))


def cohort_retention(star: Star) -> DataFrame:
    """Per first-purchase month and month offset: cohort size, active buyers and retention."""
    months = buyer_orders(star).select("customer_unique_id", _month_index("purchase_date").alias("m")).distinct()
    first = months.groupBy("customer_unique_id").agg(F.min("m").alias("cohort"))
    activity = (
        months.join(first, "customer_unique_id")
        .groupBy("cohort", (F.col("m") - F.col("cohort")).alias("month_offset"))
        .agg(F.count(F.lit(1)).alias("active_buyers"))
    )
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    last = scalar(months.agg(F.max("m").alias("last")), "last")
    spark = star.fact_orders.sparkSession
    if last is None:
        return spark.createDataFrame(
            [], "cohort_month string, month_offset int, cohort_size bigint, active_buyers bigint, retention double"
        )
    grid = sizes.select(
        "cohort", "cohort_size", F.explode(F.sequence(F.lit(0), F.lit(last) - F.col("cohort"))).alias("month_offset")
    )
    out = grid.join(activity, ["cohort", "month_offset"], "left")
    active = F.coalesce("active_buyers", F.lit(0)).cast("long")
    return out.select(
        _month_label(F.col("cohort")).alias("cohort_month"),
        F.col("month_offset").cast("int"),
        F.col("cohort_size").cast("long"),
        active.alias("active_buyers"),
        (active / F.col("cohort_size")).cast("double").alias("retention"),
    )


def repeat_purchase_gap(star: Star) -> DataFrame:
    """Per first-purchase month: buyers, repeat buyers and the days between a buyer's consecutive orders.

    A buyer's orders of one day are counted first, so no buyer has more rows than the calendar has days.
    """
    days = buyer_orders(star).groupBy("customer_unique_id", "purchase_date").agg(F.count(F.lit(1)).alias("n"))
    buyer = Window.partitionBy("customer_unique_id")
    days = days.select(
        _month_index(F.min("purchase_date").over(buyer)).alias("cohort"),
        (F.sum("n").over(buyer) > 1).cast("long").alias("repeat"),
        F.date_diff("purchase_date", F.lag("purchase_date").over(buyer.orderBy("purchase_date"))).alias("gap"),
        "n",
    )
    # A day's first order follows the day before it (no gap on a buyer's first day), its others follow at once.
    gaps = F.array(
        F.struct("gap", F.lit(1).cast("long").alias("times")), F.struct(F.lit(0).alias("gap"), (F.col("n") - 1).alias("times"))
    )
    counted = (
        days.select("cohort", "repeat", F.inline(gaps))
        .filter(F.col("times") > 0)
        .groupBy("cohort", "gap")
        .agg(F.sum("times").alias("times"), F.sum("repeat").alias("repeat"))
    )
    first_day = F.col("gap").isNull()
    total = F.sum(F.when(~first_day, F.col("times")))
    return counted.groupBy("cohort").agg(
        F.sum(F.when(first_day, F.col("times"))).alias("buyers"),
        F.sum(F.when(first_day, F.col("repeat"))).alias("repeat_buyers"),
        F.coalesce(total, F.lit(0)).cast("long").alias("gaps"),
        (F.sum(F.col("gap") * F.col("times")) / total).cast("double").alias("mean_gap_days"),
        F.percentile("gap", 0.5, F.col("times")).cast("double").alias("median_gap_days"),
    ).select(_month_label(F.col("cohort")).alias("cohort_month"), "buyers", "repeat_buyers", "gaps", "mean_gap_days", "median_gap_days")


def churn_features(star: Star, silver: Silver, cutoff: dt.date = EXAMPLE_AS_OF) -> DataFrame:
    """Per buyer with an order on or before ``cutoff``: activity, spend, delivery, reviews, top category."""
    orders = buyer_orders(star).filter(F.col("purchase_date") <= F.lit(cutoff))
    keyed = orders.filter(F.col("order_id").isNotNull())
    pay = (
        star.fact_payments.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.sum("payment_value").alias("order_payments"))
    )
    scored = silver.order_reviews.filter(F.col("review_score").between(1, 5) & F.col("order_id").isNotNull())
    reviews = scored.groupBy("order_id").agg(
        F.sum("review_score").alias("score_sum"),
        F.count(F.lit(1)).alias("score_n"),
        F.count_if(F.col("review_score") <= 2).alias("low_n"),
    )
    enriched = lookup(orders, pay, "order_id", ["order_payments"])
    enriched = lookup(enriched, reviews, "order_id", ["score_sum", "score_n", "low_n"])
    late = F.coalesce(F.col("delivered_customer_date_key") > F.col("estimated_delivery_date_key"), F.lit(False))
    per_buyer = enriched.groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.min("purchase_date").alias("first_purchase"),
        F.max("purchase_date").alias("last_purchase"),
        F.coalesce(F.sum("order_payments"), F.lit(0)).cast("decimal(38,2)").alias("monetary"),
        F.count_if(F.col("is_completed")).alias("delivered_orders"),
        F.avg("delivery_days").cast("double").alias("avg_delivery_days"),
        F.count_if(late).alias("late_orders"),
        F.sum("score_sum").alias("score_sum"),
        F.sum("score_n").alias("score_n"),
        F.coalesce(F.sum("low_n"), F.lit(0)).alias("low_reviews"),
    )
    lines = (
        item_categories(star)
        .filter(F.col("order_id").isNotNull())
        .join(keyed.select("order_id", "customer_unique_id"), "order_id")
        .groupBy("customer_unique_id", "category")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    top = lines.groupBy("customer_unique_id").agg(
        F.min(F.struct((-F.col("lines")).alias("neg_lines"), F.col("category"))).getField("category").alias(
            "top_category"
        )
    )
    out = per_buyer.join(top, "customer_unique_id", "left")
    return out.select(
        "customer_unique_id",
        F.col("orders").cast("long"),
        "first_purchase",
        "last_purchase",
        F.datediff(F.lit(cutoff), F.col("last_purchase")).cast("int").alias("recency_days"),
        "monetary",
        F.col("delivered_orders").cast("long"),
        "avg_delivery_days",
        F.col("late_orders").cast("long"),
        (F.col("score_sum") / F.col("score_n")).cast("double").alias("avg_review_score"),
        F.col("low_reviews").cast("long"),
        "top_category",
    )


def churn_labels(star: Star, cutoff: dt.date = EXAMPLE_AS_OF, horizon_days: int = CHURN_HORIZON_DAYS) -> DataFrame:
    """Buyers with a qualifying order in the ``horizon_days`` after ``cutoff`` (``returned`` true)."""
    start, end = cutoff + dt.timedelta(days=1), cutoff + dt.timedelta(days=horizon_days)
    window = buyer_orders(star).filter(F.col("purchase_date").between(F.lit(start), F.lit(end)))
    return window.select("customer_unique_id").distinct().withColumn("returned", F.lit(True))


def is_holdout(uid: F.Column) -> F.Column:
    """Buyers whose id starts with hex digit c..f are held out from training."""
    return F.lower(F.substring(uid, 1, 1)).isin("c", "d", "e", "f")


FEATURE_COLUMNS = [
    "orders", "recency_days", "tenure_days", "log_monetary", "delivered_orders", "avg_delivery_days_filled",
    "has_delivery", "late_orders", "late_share", "avg_review_filled", "has_review", "low_reviews",
]


def churn_model_scores(star: Star, silver: Silver, cutoff: dt.date = EXAMPLE_AS_OF) -> DataFrame:
    """Train a logistic-regression churn model and score held-out buyers.

    Features come only from orders on or before ``cutoff``; the label is the
    absence of an order in the following 180 days. Buyers whose id starts
    with 0..b train the model; c..f are scored.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    features = churn_features(star, silver, cutoff)
    labelled = lookup(features, churn_labels(star, cutoff), "customer_unique_id", ["returned"])
    prepared = labelled.select(
        "customer_unique_id",
        F.when(F.col("returned"), 0.0).otherwise(1.0).alias("label"),
        F.col("orders").cast("double").alias("orders"),
        F.col("recency_days").cast("double").alias("recency_days"),
        F.datediff(F.lit(cutoff), F.col("first_purchase")).cast("double").alias("tenure_days"),
        F.log1p(F.greatest(F.col("monetary").cast("double"), F.lit(0.0))).alias("log_monetary"),
        F.col("delivered_orders").cast("double").alias("delivered_orders"),
        F.coalesce("avg_delivery_days", F.lit(0.0)).alias("avg_delivery_days_filled"),
        F.col("avg_delivery_days").isNotNull().cast("double").alias("has_delivery"),
        F.col("late_orders").cast("double").alias("late_orders"),
        (F.col("late_orders") / F.col("orders")).cast("double").alias("late_share"),
        F.coalesce("avg_review_score", F.lit(0.0)).alias("avg_review_filled"),
        F.col("avg_review_score").isNotNull().cast("double").alias("has_review"),
        F.col("low_reviews").cast("double").alias("low_reviews"),
    )
    # Training and scoring read the features several times; they are worked out once.
    checkpoint_dir(prepared.sparkSession)
    prepared = prepared.checkpoint(eager=True)
    train = prepared.filter(~is_holdout(F.col("customer_unique_id")))
    holdout = prepared.filter(is_holdout(F.col("customer_unique_id")))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features", handleInvalid="keep"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001),
        ]
    )
    model = pipeline.fit(train).stages[-1]
    # A fitted model keeps its training summary, and with it the session, which can't always be sent to tasks.
    log_odds = F.lit(float(model.intercept))
    for name, weight in zip(FEATURE_COLUMNS, model.coefficients):
        log_odds += F.col(name) * float(weight)
    return holdout.select(
        "customer_unique_id",
        (1 / (1 + F.exp(-log_odds))).alias("churn_probability"),
        (F.col("label") == 1.0).alias("churned"),
    )


def category_affinity(star: Star) -> DataFrame:
    """Pairs of categories that the same buyers buy from, with how much more often than chance (``lift``).

    A buyer counts once per category, however many orders it places. Buyers
    with the same set of categories are counted together before pairs are
    made, so pairs grow with the different sets, not with the buyers.
    """
    products = star.dim_product.select(
        "product_key", F.coalesce("product_category_english", "product_category_name").alias("category")
    ).filter(F.col("category").isNotNull())
    lines = lookup(star.fact_order_items.select("order_id", "product_key"), products, "product_key", ["category"])
    buyer_of = buyer_orders(star).filter(F.col("order_id").isNotNull()).select("order_id", "customer_unique_id")
    bought = lookup(lines.filter(F.col("category").isNotNull()), buyer_of, "order_id", ["customer_unique_id"])
    per_buyer = bought.filter(F.col("customer_unique_id").isNotNull()).groupBy("customer_unique_id").agg(
        F.array_sort(F.collect_set("category")).alias("categories")
    )
    sets = per_buyer.groupBy("categories").agg(F.count(F.lit(1)).alias("buyers"))
    # A category paired with itself holds its buyers.
    first = sets.select("categories", "buyers", F.explode("categories").alias("category_a"))
    pairs = first.select("category_a", F.explode("categories").alias("category_b"), "buyers")
    counted = pairs.filter("category_a <= category_b").groupBy("category_a", "category_b").agg(
        F.sum("buyers").alias("buyers_both")
    )
    alone = counted.filter("category_a = category_b").select("category_a", F.col("buyers_both").alias("buyers"))
    total = scalar(sets.agg(F.sum("buyers").alias("n")), "n") or 0
    result = counted.filter("category_a < category_b")
    for side in ("a", "b"):
        own = alone.toDF(f"category_{side}", f"buyers_{side}")
        result = lookup(result, own, f"category_{side}", [f"buyers_{side}"])
    lift = F.col("buyers_both").cast("double") * total / (F.col("buyers_a").cast("double") * F.col("buyers_b"))
    return result.select("category_a", "category_b", "buyers_a", "buyers_b", "buyers_both", lift.alias("lift"))


CLUSTERS = 5
# Random starts, of which the one with the least spread is kept.
CLUSTER_STARTS = 5


def customer_clusters(star: Star) -> DataFrame:
    """Five natural groups of buyers by recency, frequency and monetary value, numbered from the most recent buyers on.

    k-means over scaled recency and the logarithms of frequency and amount.
    Buyers with equal values are one weighted point, so they share a group.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    as_of = latest_purchase_date(star.fact_orders)
    person = "customer_unique_id"
    schema = f"{person} string, recency_days int, frequency_orders int, monetary_value decimal(18,2), cluster int"
    if as_of is None:
        return star.fact_orders.sparkSession.createDataFrame([], schema)
    by_person = orders_by_person(star.fact_orders, star.dim_customer)
    buyers = rfm_metrics(rfm_base(by_person, star.fact_payments, customer=person), as_of)
    spent = F.greatest(F.coalesce("monetary_value", F.lit(0)), F.lit(0)).cast("double")
    values = {"r": F.col("recency_days").cast("double"), "f": F.log1p("frequency_orders"), "m": F.log1p(spent)}
    checkpoint_dir(buyers.sparkSession)
    measured = buyers.select(person, "recency_days", "frequency_orders", "monetary_value", *[
        v.alias(k) for k, v in values.items()
    ]).checkpoint(eager=True)
    scale = measured.agg(*[f(k) for k in values for f in (F.avg, F.stddev_pop)]).first()
    scaled = [
        (F.col(k) - scale[2 * i]) / scale[2 * i + 1] if scale[2 * i + 1] else F.lit(0.0) for i, k in enumerate(values)
    ]
    points = measured.groupBy(*values).agg(F.count(F.lit(1)).cast("double").alias("weight"))
    points = points.withColumn("features", array_to_vector(F.array(*scaled))).checkpoint(eager=True)
    if points.isEmpty():
        return star.fact_orders.sparkSession.createDataFrame([], schema)
    starts = (
        KMeans(k=CLUSTERS, weightCol="weight", maxIter=100, tol=1e-6, seed=seed, initMode="random" if seed else "k-means||")
        for seed in range(CLUSTER_STARTS)
    )
    model = min((start.fit(points) for start in starts), key=lambda m: m.summary.trainingCost)
    recent_first = sorted(range(len(model.clusterCenters())), key=lambda c: tuple(model.clusterCenters()[c]))
    number = F.array(*[F.lit(recent_first.index(c) + 1) for c in range(len(recent_first))])
    grouped = model.transform(points).select(*values, F.get(number, F.col("prediction")).alias("cluster"))
    return measured.join(grouped, list(values)).select(
        person, F.col("recency_days").cast("int"), "frequency_orders", "monetary_value", "cluster"
    )


# Jobs over a folder of raw feeds.

def repeat_purchase_gap_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Days between consecutive orders of a buyer, per month of its first purchase."""
    return repeat_purchase_gap(star_from_folder(spark, sf_dir, numbered=False))


def cohort_retention_job(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly cohort retention of buyers."""
    return cohort_retention(star_from_folder(spark, folder, numbered=False))


def churn_features_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per-buyer churn features at the example cutoff."""
    star = star_from_folder(spark, folder, numbered=False)
    return churn_features(star, star.silver)


def churn_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Churn probabilities of held-out buyers."""
    star = star_from_folder(spark, folder, numbered=False)
    return churn_model_scores(star, star.silver)


def category_affinity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Categories bought by the same buyers."""
    return category_affinity(star_from_folder(spark, folder, numbered=False))


def customer_clusters_job(spark: SparkSession, folder: str) -> DataFrame:
    """Natural groups of buyers."""
    return customer_clusters(star_from_folder(spark, folder, numbered=False))
