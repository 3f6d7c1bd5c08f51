"""Incremental upserts: stored tables that follow arriving batches.

New rows are typed, deduplicated and appended to the stored table (see
:mod:`basketflow.sources.keyed`), so the work of a merge follows the batch.
Two merge policies exist for orders:

* ``"replace"``: an order present in the batch takes the batch's surviving
  row entirely; other orders keep their stored row.
* ``"content"``: the survivor is the row that sorts first by the raw columns
  (the typed layer's dedupe order), so the table never depends on arrival
  order or batch boundaries.

Both are idempotent: merging the same batch twice changes nothing, which
makes replays after a failure safe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.operators.dedupe import dedupe
from basketflow.plans import specs
from basketflow.plans.gold import StoredStar
from basketflow.plans.silver import (
    DEDUPED_FEEDS,
    SILVER_BUILDERS,
    SILVER_TABLES,
    SURVIVOR_TYPERS,
    StoredSilver,
    order_columns,
)
from basketflow.sources.feeds import FEEDS, Feeds, feed_schema
from basketflow.sources.keyed import KeyedTable
from basketflow.sources.warehouse import Warehouse

ORDER_KEY = "order_id"
POLICIES = ("replace", "content")


def merge_orders(spark: SparkSession, table_path: str, batch_raw: DataFrame, policy: str = "replace") -> None:
    """Upsert raw order rows into the stored typed orders table at ``table_path``."""
    if policy not in POLICIES:
        raise ValueError(f"policy must be one of {POLICIES}")
    survivors = dedupe(batch_raw.select(*FEEDS["orders"]), [ORDER_KEY])
    # The raw row stays beside the typed one, because the content policy compares raw columns.
    rows = survivors.select(*order_columns(), F.struct(*FEEDS["orders"]).alias("raw"))
    order = [f"raw.{c}" for c in FEEDS["orders"] if c != ORDER_KEY] if policy == "content" else []
    KeyedTable(spark, table_path, [ORDER_KEY], order).merge(rows)


def read_typed_orders(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored typed orders (typed columns only)."""
    return KeyedTable(spark, table_path).read().drop("raw")


def replace_rows(
    spark: SparkSession, table_path: str, updates: DataFrame, keys: list[str], keep: Column | None = None
) -> None:
    """Replace the stored rows whose ``keys`` appear in ``updates`` (NULL-safe).

    Keys whose new row doesn't satisfy ``keep`` (default: all do) are gone
    from :func:`read_table`.
    """
    live = F.lit(True) if keep is None else F.coalesce(keep, F.lit(False))
    KeyedTable(spark, table_path, keys).merge(updates.withColumn("_live", live))


def read_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The rows of a table kept by :func:`replace_rows`."""
    return KeyedTable(spark, table_path).read().filter("_live").drop("_live")


def merge_feed_survivors(spark: SparkSession, table_path: str, feed: str, key: str, batch_raw: DataFrame) -> None:
    """Merge new raw rows of a deduplicated feed into its stored survivors, whichever batch they came with."""
    order = [c for c in FEEDS[feed] if c != key]
    KeyedTable(spark, table_path, [key], order).merge(dedupe(batch_raw.select(*FEEDS[feed]), [key]))


def append_batch(spark: SparkSession, table_path: str, batch_raw: DataFrame, batch_id: int) -> None:
    """Store a keyless feed's batch under its own ``batch`` partition (a replay rewrites only it)."""
    staged = batch_raw.withColumn("batch", F.lit(batch_id))
    staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(
        table_path
    )


def refresh_from_new_rows(warehouse: Warehouse, new_feeds: Feeds, batch_id: int) -> DataFrame:
    """Fold newly arrived raw rows into the typed layer, then renew the star and the segmentation.

    Deduplicated feeds append their new rows to the stored survivors; items,
    payments and geolocation store them as a batch of their own. The typed
    tables equal a full rebuild over all rows received. The star schema and
    the snapshot are rebuilt from them, because consecutive keys in id order
    and quintiles over all customers are whole-table results.
    Returns ``table_name, row_count`` of the refreshed typed and star tables.
    """
    from basketflow.plans.loads import load_gold
    from basketflow.plans.rfm import snapshot_from_star

    spark = warehouse.spark
    state = f"{warehouse.root}/incremental"
    counts = []
    for feed in SILVER_TABLES:
        path = f"{state}/{feed}"
        if feed in DEDUPED_FEEDS:
            merge_feed_survivors(spark, path, feed, DEDUPED_FEEDS[feed], new_feeds[feed])
            typed = SURVIVOR_TYPERS[feed](KeyedTable(spark, path).read())
        else:
            append_batch(spark, path, new_feeds[feed], batch_id)
            typed = SILVER_BUILDERS[feed](spark.read.schema(feed_schema(feed)).parquet(path))
        warehouse.save("silver", feed, lambda: typed)
        counts.append((specs.SILVER_NAMES[feed], warehouse.figures["silver", feed]["rows"]))
    star_counts = load_gold(StoredSilver(warehouse), warehouse)
    gold = StoredStar(warehouse)
    warehouse.save("gold", specs.SNAPSHOT_TABLE, lambda: snapshot_from_star(gold), partition_by=["snapshot_date"])
    return spark.createDataFrame(counts, star_counts.schema).union(star_counts)
