"""The stream jobs over raw feed files arriving in a folder.

Each job reads the folder as a file stream with the feed's all-text schema,
runs with ``trigger(availableNow=True)`` (process what has arrived, then
stop) and keeps its progress in ``checkpoint``; running it again later picks
up only the new files. Sinks are idempotent keyed replaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.functions.measures import status_flags, sum_or_zero
from basketflow.functions.parsing import try_int, try_money, try_timestamp
from basketflow.operators.dedupe import dedupe
from basketflow.plans.incremental import merge_orders, replace_rows
from basketflow.plans.silver import order_columns, review_columns
from basketflow.sources.feeds import feed_schema
from basketflow.sources.keyed import KeyedTable
from basketflow.streaming.changes import add_to_totals, survivor_changes


def raw_stream(spark: SparkSession, source: str, feed: str, files_per_batch: int | None = None) -> DataFrame:
    """A feed's Parquet files in ``source`` read as a stream of all-text rows."""
    reader = spark.readStream.schema(feed_schema(feed))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _run(query_writer, checkpoint: str) -> None:
    query = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def upsert_orders(
    spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch: int | None = None
) -> None:
    """Keep the typed orders table at ``table`` equal to the typed layer of every row arrived so far.

    Each micro-batch is merged with the content policy, so the survivor of an
    order never depends on arrival order or batch boundaries.
    """
    stream = raw_stream(spark, source, "orders", files_per_batch)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_orders(batch.sparkSession, table, batch, policy="content")

    _run(stream.writeStream.foreachBatch(merge), checkpoint)


def _replace_sink(table: str, keys: list[str], keep=None):
    def sink(batch: DataFrame, batch_id: int) -> None:
        replace_rows(batch.sparkSession, table, batch, keys, keep=keep)

    return sink


def _run_daily_totals(stream: DataFrame, key: str, day: str, measure, shape, table: str, checkpoint: str) -> None:
    """Keep ``table`` equal to totals per ``day`` over the stream's survivors by ``key``.

    ``measure`` makes totals per day from signed rows, ``shape`` the table's columns (and ``_rows``, the
    number of survivors) from totals. Survivors and totals are stored beside the stream's progress.
    The survivors are stored last: a batch stopped before that finds the same changes when it comes
    again, and one stopped after it finds none.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        survivors = KeyedTable(spark, f"{checkpoint}/survivors", [key])
        best = dedupe(batch, [key]).persist()
        changes = survivor_changes(best, survivors, key).persist()
        change = measure(changes).coalesce(1).persist()  # one row per day, read several times below
        try:
            totals = add_to_totals(KeyedTable(spark, f"{checkpoint}/totals", [day]), day, change, batch_id)
            replace_rows(spark, table, shape(totals), [day], keep=F.col("_rows") > 0)
            survivors.merge(changes.filter("sign = 1").drop("sign"))
        finally:
            for kept in (change, changes, best):
                kept.unpersist()

    _run(stream.writeStream.foreachBatch(sink), checkpoint)


def daily_orders(
    spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch: int | None = None
) -> None:
    """Orders, completed and canceled per purchase date, with re-sent orders replacing their earlier version."""
    completed, canceled = status_flags("order_status")
    sign = F.col("sign")

    def measure(changes: DataFrame) -> DataFrame:
        typed = changes.select(*order_columns(), "sign")
        dated = typed.filter(F.col("order_purchase_timestamp").isNotNull())
        return dated.groupBy(F.to_date("order_purchase_timestamp").alias("purchase_date")).agg(
            F.sum(F.when(F.col("order_id").isNotNull(), sign).otherwise(0)).cast("long").alias("orders"),
            F.sum(F.when(completed, sign).otherwise(0)).cast("long").alias("completed"),
            F.sum(F.when(canceled, sign).otherwise(0)).cast("long").alias("canceled"),
            F.sum(sign).cast("long").alias("_rows"),
        )

    stream = raw_stream(spark, source, "orders", files_per_batch)
    _run_daily_totals(stream, "order_id", "purchase_date", measure, lambda totals: totals, table, checkpoint)


def item_revenue_by_day(
    spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch: int | None = None
) -> None:
    """Item lines and revenue per shipping-limit date; every typed line counts, late or not."""
    raw = raw_stream(spark, source, "order_items", files_per_batch)
    typed = raw.filter(try_int("order_item_id").isNotNull()).select(
        F.to_date(try_timestamp("shipping_limit_date")).alias("ship_date"),
        try_money("price").alias("price"),
        try_money("freight_value").alias("freight_value"),
    )
    daily = typed.groupBy("ship_date").agg(
        F.count(F.lit(1)).cast("long").alias("item_lines"),
        F.sum(sum_or_zero("price", "freight_value")).cast("decimal(38,2)").alias("item_revenue"),
    )
    _run(daily.writeStream.outputMode("update").foreachBatch(_replace_sink(table, ["ship_date"])), checkpoint)


def review_scores_by_day(
    spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch: int | None = None
) -> None:
    """Reviews, scored reviews, mean score and low scores per creation date, deduplicated on review id."""
    sign = F.col("sign")
    scored = F.col("review_score").between(1, 5)

    def measure(changes: DataFrame) -> DataFrame:
        typed = changes.select(*review_columns(), "sign")
        return typed.groupBy(F.to_date("review_creation_date").alias("creation_date")).agg(
            F.sum(sign).cast("long").alias("reviews"),
            F.sum(F.when(scored, sign).otherwise(0)).cast("long").alias("scored"),
            F.sum(F.when(scored, sign * F.col("review_score")).otherwise(0)).cast("long").alias("score_sum"),
            F.sum(F.when(F.col("review_score").isin(1, 2), sign).otherwise(0)).cast("long").alias("low_scores"),
        )

    def shape(totals: DataFrame) -> DataFrame:
        return totals.select(
            "creation_date", "reviews", "scored",
            F.when(F.col("scored") > 0, F.col("score_sum") / F.col("scored")).cast("double").alias("avg_score"),
            "low_scores", F.col("reviews").alias("_rows"),
        )

    stream = raw_stream(spark, source, "order_reviews", files_per_batch)
    _run_daily_totals(stream, "review_id", "creation_date", measure, shape, table, checkpoint)
