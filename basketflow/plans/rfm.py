"""Recency, frequency and monetary (RFM) segmentation snapshots.

Per customer, over dated orders that are not canceled: the last purchase
date, the number of orders and the sum of their payments. Each measure is cut
into exact quintiles over all scored customers (NTILE semantics: earlier
quintiles take one extra row when the count does not divide), with ties
broken by the customer id ascending. The quintiles are computed with
:func:`basketflow.operators.ranking.with_ntiles`, never in one partition.

Two score orders exist. ``"reference"`` keeps the established convention:
the most recent, most frequent and highest-spending customers land in
quintile 1 and score 1, while the labels reward scores of 4 and 5, so the
best customers are labelled Lost. ``"best_is_5"`` scores ``6 - quintile``,
so the labels reward good customers; use it for new work.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketflow.functions.calendar import date_from_key
from basketflow.functions.measures import first_matching_label, safe_ratio
from basketflow.operators.ranking import ntile_limits, with_global_row_number, with_ntiles
from basketflow.operators.relational import lookup, scalar
from basketflow.plans.gold import Star, star_from_folder

SCORE_ORDERS = ("reference", "best_is_5")

# Segment labels, in rule order.
CHAMPIONS = "Champions"
LOYAL = "Loyal"
PROMISING = "Promising"
AT_RISK = "At Risk"
LOST = "Lost"
NEEDS_ATTENTION = "Needs Attention"
SEGMENTS = [CHAMPIONS, LOYAL, PROMISING, AT_RISK, LOST, NEEDS_ATTENTION]

SNAPSHOT_COLUMNS = [
    "snapshot_date", "customer_key", "recency_days", "frequency_orders", "monetary_value", "aov",
    "r_score", "f_score", "m_score", "rfm_code", "segment_name",
]


def segment_rules(r: Column, f: Column, m: Column) -> list[tuple[Column, str]]:
    """The labelling rules; the first that holds wins, otherwise Needs Attention."""
    return [
        ((r >= 4) & (f >= 4) & (m >= 4), CHAMPIONS),
        ((r >= 4) & (f >= 3), LOYAL),
        ((r >= 4) & (f <= 2), PROMISING),
        ((r <= 2) & ((f >= 4) | (m >= 4)), AT_RISK),
        ((r == 1) & (f <= 2), LOST),
    ]


def segment_label(r: Column, f: Column, m: Column) -> Column:
    return first_matching_label(segment_rules(r, f, m), NEEDS_ATTENTION)


def purchase_dates(fact_orders: DataFrame) -> DataFrame:
    """Orders with a purchase date, the date recovered from its key."""
    return fact_orders.filter(F.col("purchase_date_key").isNotNull()).withColumn(
        "purchase_date", date_from_key("purchase_date_key")
    )


def key_to_date(key: int | None) -> dt.date | None:
    """The date of a ``yyyymmdd`` key held on the driver."""
    if key is None:
        return None
    return dt.date(key // 10000, key // 100 % 100, key % 100)


def latest_purchase_date(fact_orders: DataFrame) -> dt.date | None:
    """The as-of date: the latest purchase date over all orders, any status."""
    return key_to_date(scalar(fact_orders.agg(F.max("purchase_date_key").alias("k")), "k"))


def order_payment_totals(fact_payments: DataFrame) -> DataFrame:
    """Payments summed per order (map-side combined), so orders are never multiplied by payments."""
    return (
        fact_payments.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.sum("payment_value").alias("order_payments"))
    )


def rfm_base(
    fact_orders: DataFrame,
    fact_payments: DataFrame,
    customer: str = "customer_key",
    until: dt.date | None = None,
) -> DataFrame:
    """Per customer: last purchase date, orders and payment total over dated, non-canceled orders.

    ``customer`` names the grouping column of ``fact_orders``; rows where it
    is NULL are left out. With ``until``, orders after that date are ignored.
    """
    orders = purchase_dates(fact_orders).filter(~F.col("is_canceled")).filter(F.col(customer).isNotNull())
    if until is not None:
        orders = orders.filter(F.col("purchase_date") <= F.lit(until))
    paid = lookup(orders, order_payment_totals(fact_payments), "order_id", ["order_payments"])
    return paid.groupBy(customer).agg(
        F.max("purchase_date").alias("last_purchase_date"),
        F.count("order_id").cast("int").alias("frequency_orders"),
        F.sum("order_payments").cast("decimal(18,2)").alias("monetary_value"),
    )


def rfm_metrics(base: DataFrame, as_of: dt.date) -> DataFrame:
    return base.select(
        "*",
        F.datediff(F.lit(as_of), F.col("last_purchase_date")).alias("recency_days"),
        safe_ratio("monetary_value", "frequency_orders").alias("aov"),
    )


def rfm_scores(metrics: DataFrame, customer: str = "customer_key", score_order: str = "reference") -> DataFrame:
    """Adds ``r_score``, ``f_score`` and ``m_score`` (exact quintiles, ties by ``customer``)."""
    if score_order not in SCORE_ORDERS:
        raise ValueError(f"score_order must be one of {SCORE_ORDERS}")
    # The largest frequencies and amounts come first; amounts count in cents.
    measures = {
        "r_tile": F.col("recency_days"),
        "f_tile": -F.col("frequency_orders"),
        "m_tile": -F.col("monetary_value") * 100,
    }
    if dict(metrics.dtypes)[customer] == "string":  # ties go by place in id order
        placed = with_global_row_number(metrics, [F.col(customer).asc()], "_place")
        scored = with_ntiles(placed, 5, measures, "_place").drop("_place")
    else:
        scored = with_ntiles(metrics, 5, measures, customer)

    def score(tile: str) -> Column:
        value = F.col(tile) if score_order == "reference" else 6 - F.col(tile)
        return value.cast("smallint")

    return scored.select(
        "*", score("r_tile").alias("r_score"), score("f_tile").alias("f_score"), score("m_tile").alias("m_score")
    ).drop("r_tile", "f_tile", "m_tile")


def rfm_labels(scores: DataFrame) -> DataFrame:
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    return scores.select(
        "*",
        (r * 100 + f * 10 + m).cast("int").alias("rfm_code"),
        segment_label(r, f, m).alias("segment_name"),
    )


def rfm_snapshot(
    fact_orders: DataFrame,
    fact_payments: DataFrame,
    as_of: dt.date | None = None,
    score_order: str = "reference",
    customer: str = "customer_key",
) -> DataFrame:
    """The segmentation snapshot, one row per scored customer, stamped with the as-of date.

    Without ``as_of`` the snapshot is taken at the latest purchase date of any
    order; with it, later orders are ignored.
    """
    until = as_of
    if as_of is None:
        as_of = latest_purchase_date(fact_orders)
    spark = fact_orders.sparkSession
    columns = [c if c != "customer_key" else customer for c in SNAPSHOT_COLUMNS]
    if as_of is None:
        return spark.createDataFrame([], snapshot_schema(customer))
    base = rfm_base(fact_orders, fact_payments, customer=customer, until=until)
    labelled = rfm_labels(rfm_scores(rfm_metrics(base, as_of), customer=customer, score_order=score_order))
    return labelled.withColumn("snapshot_date", F.lit(as_of)).select(
        *[F.col(c).cast("int") if c == "recency_days" else F.col(c) for c in columns]
    )


def snapshot_schema(customer: str = "customer_key") -> str:
    key_type = "bigint" if customer == "customer_key" else "string"
    return (
        f"snapshot_date date, {customer} {key_type}, recency_days int, frequency_orders int, "
        "monetary_value decimal(18,2), aov decimal(18,2), r_score smallint, f_score smallint, "
        "m_score smallint, rfm_code int, segment_name string"
    )


def orders_by_person(fact_orders: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Orders with the buyer's person id (``customer_unique_id``) of their customer record."""
    return lookup(fact_orders, dim_customer, "customer_key", ["customer_unique_id"])


def month_ends(first: dt.date, last: dt.date) -> list[dt.date]:
    """Month-end dates d with ``first <= d <= last``."""
    out = []
    year, month = first.year, first.month
    while True:
        nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
        end = nxt - dt.timedelta(days=1)
        if end > last:
            return out
        if end >= first:
            out.append(end)
        year, month = nxt.year, nxt.month


def purchase_span(fact_orders: DataFrame) -> tuple[dt.date, dt.date] | None:
    lo, hi = fact_orders.agg(F.min("purchase_date_key"), F.max("purchase_date_key")).first()
    if lo is None:
        return None
    return key_to_date(lo), key_to_date(hi)


def segment_of(
    snapshot: DataFrame, customer: str = "customer_key", snapshot_date: dt.date | None = None
) -> DataFrame:
    """``customer`` to ``segment_name`` on ``snapshot_date`` (default: the latest date present)."""
    if snapshot_date is None:
        snapshot_date = scalar(snapshot.agg(F.max("snapshot_date").alias("d")), "d")
    return snapshot.filter(F.col("snapshot_date") == F.lit(snapshot_date)).select(customer, "segment_name")


def segment_distribution(snapshot: DataFrame, snapshot_date: dt.date | None = None) -> DataFrame:
    """Customers per segment on ``snapshot_date`` (default: the latest), largest first."""
    latest = segment_of(snapshot, snapshot_date=snapshot_date)
    return (
        latest.groupBy("segment_name")
        .agg(F.count(F.lit(1)).alias("customers"))
        .orderBy(F.col("customers").desc(), F.col("segment_name").asc())
    )


def segment_share(snapshot: DataFrame) -> DataFrame:
    """Each segment's customers and share of the latest snapshot's rows."""
    counts = segment_of(snapshot).groupBy("segment_name").agg(F.count(F.lit(1)).alias("customers"))
    total = scalar(counts.agg(F.sum("customers").alias("t")), "t") or 0
    share = F.col("customers") / F.lit(total) if total else F.lit(None).cast("double")
    return counts.select("segment_name", "customers", share.cast("double").alias("share"))


def tile_bounds(snapshot: DataFrame) -> DataFrame:
    """Per dimension and score: customers and the value range among them."""
    latest = scalar(snapshot.agg(F.max("snapshot_date").alias("d")), "d")
    rows = snapshot.filter(F.col("snapshot_date") == F.lit(latest))
    stacked = rows.select(
        F.explode(
            F.array(
                F.struct(F.lit("recency").alias("dimension"), F.col("r_score").alias("score"),
                         F.col("recency_days").cast("decimal(18,2)").alias("value")),
                F.struct(F.lit("frequency").alias("dimension"), F.col("f_score").alias("score"),
                         F.col("frequency_orders").cast("decimal(18,2)").alias("value")),
                F.struct(F.lit("monetary").alias("dimension"), F.col("m_score").alias("score"),
                         F.col("monetary_value").cast("decimal(18,2)").alias("value")),
            )
        ).alias("x")
    ).select("x.*")
    return stacked.groupBy("dimension", "score").agg(
        F.count(F.lit(1)).alias("customers"),
        F.min("value").cast("decimal(18,2)").alias("min_value"),
        F.max("value").cast("decimal(18,2)").alias("max_value"),
    )


def segment_transitions(snapshots: DataFrame, from_date: dt.date, to_date: dt.date) -> DataFrame:
    """Customers per (from_segment, to_segment) between two snapshot dates; ``'none'`` when absent."""
    before = snapshots.filter(F.col("snapshot_date") == F.lit(from_date)).select(
        "customer_key", F.col("segment_name").alias("from_segment")
    )
    after = snapshots.filter(F.col("snapshot_date") == F.lit(to_date)).select(
        "customer_key", F.col("segment_name").alias("to_segment")
    )
    moved = before.join(after, "customer_key", "full_outer")
    return moved.groupBy(
        F.coalesce("from_segment", F.lit("none")).alias("from_segment"),
        F.coalesce("to_segment", F.lit("none")).alias("to_segment"),
    ).agg(F.count(F.lit(1)).alias("customers"))


# Jobs over a folder of raw feeds.

def snapshot_from_star(star: Star, as_of=None, score_order="reference") -> DataFrame:
    return rfm_snapshot(star.fact_orders, star.fact_payments, as_of=as_of, score_order=score_order)


def rfm_snapshot_job(spark: SparkSession, folder: str) -> DataFrame:
    """Latest segmentation snapshot, written partitioned by snapshot date and read back."""
    from basketflow.sources.warehouse import default_warehouse

    snap = snapshot_from_star(star_from_folder(spark, folder))
    wh = default_warehouse(spark)
    stored = wh.write(snap, "gold", "customer_segmentation_snapshot", partition_by=["snapshot_date"])
    return stored.select(*SNAPSHOT_COLUMNS)


def rfm_snapshot_best_is_5_job(spark: SparkSession, folder: str) -> DataFrame:
    """Latest snapshot with the corrected score order (best customers score 5)."""
    return snapshot_from_star(star_from_folder(spark, folder), score_order="best_is_5")


# The past date used by the as-of snapshot and churn jobs.
EXAMPLE_AS_OF = dt.date(2023, 6, 30)


def rfm_snapshot_as_of_job(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot at a past date, ignoring orders placed after it."""
    return snapshot_from_star(star_from_folder(spark, folder), as_of=EXAMPLE_AS_OF)


def rfm_by_unique_customer_job(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot keyed by the buyer's person id, so repeat buyers are recognised."""
    star = star_from_folder(spark, folder)
    as_of = latest_purchase_date(star.fact_orders)
    by_person = orders_by_person(star.fact_orders, star.dim_customer)
    if as_of is None:
        return spark.createDataFrame([], snapshot_schema("customer_unique_id"))
    base = rfm_base(by_person, star.fact_payments, customer="customer_unique_id")
    labelled = rfm_labels(rfm_scores(rfm_metrics(base, as_of), customer="customer_unique_id"))
    columns = [c if c != "customer_key" else "customer_unique_id" for c in SNAPSHOT_COLUMNS]
    return labelled.withColumn("snapshot_date", F.lit(as_of)).select(
        *[F.col(c).cast("int") if c == "recency_days" else F.col(c) for c in columns]
    )


def _month_index(d: Column) -> Column:
    return F.year(d) * 12 + F.month(d) - 1


def _month_end(index: Column) -> Column:
    return F.last_day(F.make_date(F.floor(index / 12).cast("int"), (index % 12 + 1).cast("int"), F.lit(1)))


def month_end_snapshots(fact_orders: DataFrame, fact_payments: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Snapshots at every month end from ``first`` to ``last`` in one pass.

    Equal to :func:`rfm_snapshot` with ``as_of`` set to each month end: an
    order counts from the month end of its purchase month on. A customer's
    totals, last purchase and place among all others stay the same from one
    month with orders to the next, so each such span is one row, and the rows
    are ranked as spans. Only the result is expanded to month ends, where a
    score follows from comparing places with those at which quintiles end.
    """
    orders = purchase_dates(fact_orders).filter(~F.col("is_canceled")).filter(F.col("customer_key").isNotNull())
    orders = orders.filter(F.col("purchase_date") <= F.lit(last))
    paid = lookup(orders, order_payment_totals(fact_payments), "order_id", ["order_payments"])
    first_m = first.year * 12 + first.month - 1
    # Orders from before the first month count from that month on.
    month = F.greatest(_month_index("purchase_date"), F.lit(first_m))
    monthly = paid.groupBy("customer_key", month.alias("m")).agg(
        F.max("purchase_date").alias("month_last"),
        F.count("order_id").alias("month_orders"),
        F.sum("order_payments").alias("month_payments"),
    )
    last_m = last.year * 12 + last.month - 1
    in_order = Window.partitionBy("customer_key").orderBy("m")
    running = in_order.rowsBetween(Window.unboundedPreceding, 0)
    spans = monthly.select(
        "customer_key",
        "m",
        F.coalesce(F.lead("m").over(in_order) - 1, F.lit(last_m)).alias("last_m"),
        F.max("month_last").over(running).alias("last_purchase_date"),
        F.sum("month_orders").over(running).cast("int").alias("frequency_orders"),
        F.sum("month_payments").over(running).cast("decimal(18,2)").alias("monetary_value"),
    )
    # On any date, the latest purchase has the least recency.
    orders_by = {
        "r_score": F.col("last_purchase_date").desc(),
        "f_score": F.col("frequency_orders").desc(),
        "m_score": F.col("monetary_value").desc_nulls_last(),
    }
    places = [f"_{score}" for score in orders_by]
    for place, order in zip(places, orders_by.values()):
        spans = with_global_row_number(spans, [order, F.col("customer_key").asc(), F.col("m").asc()], place)
    limits = ntile_limits(spans, places, "m", "last_m", 5)
    dated = spans.withColumn("period", F.explode(F.sequence("m", "last_m"))).join(F.broadcast(limits), "period")
    scores = {
        score: sum(((F.col(f"_{score}") > F.col(f"limit_{i}_{j}")).cast("int") for j in range(1, 5)), F.lit(1))
        for i, score in enumerate(orders_by)
    }
    metrics = dated.select(
        _month_end(F.col("period")).alias("snapshot_date"),
        "customer_key",
        "frequency_orders",
        "monetary_value",
        safe_ratio("monetary_value", "frequency_orders").alias("aov"),
        "last_purchase_date",
        *[tile.cast("smallint").alias(score) for score, tile in scores.items()],
    ).withColumn("recency_days", F.datediff("snapshot_date", "last_purchase_date"))
    return rfm_labels(metrics).select(
        *[F.col(c).cast("int") if c == "recency_days" else F.col(c) for c in SNAPSHOT_COLUMNS]
    )


def snapshot_history(star: Star, first: dt.date, last: dt.date, warehouse, name: str = "segmentation_history"):
    """Write the month-end snapshots from ``first`` to ``last`` into a table partitioned by date.

    Only the partitions of those dates are replaced, so a rerun or a restart
    after a stop leaves no duplicates and keeps other dates.
    """
    snaps = month_end_snapshots(star.fact_orders, star.fact_payments, first, last)
    warehouse.write(snaps, "gold", name, partition_by=["snapshot_date"], replace_partitions_only=True)
    stored = warehouse.read("gold", name)
    return stored.filter(F.col("snapshot_date").between(F.lit(first), F.lit(last))).select(*SNAPSHOT_COLUMNS)


def rfm_snapshot_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Month-end snapshots across the whole purchase span, side by side by date."""
    from basketflow.sources.warehouse import default_warehouse

    star = star_from_folder(spark, folder)
    span = purchase_span(star.fact_orders)
    dates = month_ends(*span) if span else []
    if not dates:
        return spark.createDataFrame([], snapshot_schema())
    return snapshot_history(star, dates[0], dates[-1], default_warehouse(spark))


# The two dates compared by the transition report.
TRANSITION_DATES = (dt.date(2023, 6, 30), dt.date(2023, 12, 31))


def segment_transitions_job(spark: SparkSession, folder: str) -> DataFrame:
    """How customers moved between segments from mid-2023 to the end of 2023."""
    from basketflow.sources.warehouse import default_warehouse

    star = star_from_folder(spark, folder)
    snapshots = {d: rfm_snapshot(star.fact_orders, star.fact_payments, as_of=d) for d in TRANSITION_DATES}
    both = snapshots[TRANSITION_DATES[0]].unionByName(snapshots[TRANSITION_DATES[1]])
    return segment_transitions(both, *TRANSITION_DATES)


def segment_distribution_job(spark: SparkSession, folder: str) -> DataFrame:
    """Customers per segment in the latest snapshot, largest first."""
    return segment_distribution(snapshot_from_star(star_from_folder(spark, folder)))


def segment_share_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each segment's share of scored customers."""
    return segment_share(snapshot_from_star(star_from_folder(spark, folder)))


def rfm_tile_bounds_job(spark: SparkSession, folder: str) -> DataFrame:
    """Value range and size of each score."""
    return tile_bounds(snapshot_from_star(star_from_folder(spark, folder)))
