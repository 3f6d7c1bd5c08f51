"""Erasing buyers from every stored table on request.

A buyer is a ``customer_unique_id``. With it go its customer records, the
orders of those records, and the items, payments and reviews of those orders.

An index tells which files of a raw table hold a key, so a request reads and
rewrites only the files that hold rows to erase; all others are taken over
unread. The typed tables, the star schema, the segmentation and the reports
are then built anew from the remaining rows, and the whole is published at
once. Repeating a request finds nothing to erase and changes nothing.

The files replaced still hold the erased rows. The erasure is complete when an
operator has removed the files that :meth:`Releases.not_in_force` names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.operators.relational import bounded_broadcast, stack
from basketflow.plans.loads import build_release, stored_feeds
from basketflow.sources.feeds import FEEDS, raw_table_name
from basketflow.sources.releases import Release, Releases

# Columns of the raw tables by which rows are erased.
ERASED_BY = {
    "customers": ["customer_unique_id", "customer_id"],
    "orders": ["customer_id", "order_id"],
    "order_items": ["order_id"],
    "order_payments": ["order_id"],
    "order_reviews": ["order_id"],
}

# Parts of an index; a request reads only those that its keys fall into.
INDEX_PARTS = 64

COUNTS = "table_name string, rows_before long, rows_removed long, rows_left long"


def _hashed(column: str, value: Column) -> Column:
    return F.xxhash64(F.lit(column), value)


def _index(rows: DataFrame, feed: str) -> DataFrame:
    """``hash, file, part``: the files in which each key of a raw table occurs, each file by the hash of its name."""
    hashes = F.array(*[F.when(F.col(c).isNotNull(), _hashed(c, F.col(c))) for c in ERASED_BY[feed]])
    found = rows.select(F.explode(F.array_compact(hashes)).alias("hash"), F.xxhash64("_metadata.file_name").alias("file"))
    part = F.pmod("hash", F.lit(INDEX_PARTS)).cast("int")
    return found.distinct().withColumn("part", part).repartition("part")


def _named(spark: SparkSession, files: list[str]) -> DataFrame:
    """``path, file``: files as an index refers to them. Names of Spark's files are unique."""
    names = spark.createDataFrame([(f, f.rsplit("/", 1)[1]) for f in files], "path string, name string")
    return names.select("path", F.xxhash64("name").alias("file"))


def _files_with(index: DataFrame, files: list[str], keys: dict[str, DataFrame]) -> list[str]:
    """Those ``files`` of a table in which any of the keys (column name to one-column frame) occurs."""
    hashes = stack(ids.select(_hashed(column, F.col(column)).alias("hash")) for column, ids in keys.items()).distinct()
    parts = [r[0] for r in hashes.select(F.pmod("hash", F.lit(INDEX_PARTS)).cast("int")).distinct().collect()]
    touched = index.filter(F.col("part").isin(parts)).join(bounded_broadcast(hashes), "hash", "left_semi")
    found = _named(index.sparkSession, files).join(touched.select("file").distinct(), "file", "left_semi")
    return sorted(r[0] for r in found.select("path").collect())


def _without(rows: DataFrame, keys: dict[str, DataFrame]) -> DataFrame:
    for column, ids in keys.items():
        rows = rows.join(bounded_broadcast(ids), column, "left_anti").select(rows.columns)
    return rows


def erase_buyers(releases: Releases, requested: DataFrame) -> DataFrame:
    """Erase the buyers in ``requested`` (``customer_unique_id``) and publish what is left.

    Returns ``table_name, rows_before, rows_removed, rows_left`` of the five
    raw tables that hold buyers. A run after a stop goes on where it was.
    """
    current = releases.published()
    spark = current.spark
    persons = requested.select("customer_unique_id").filter("customer_unique_id is not null").distinct()

    def read_only(feed: str, paths: list[str]) -> DataFrame:
        table = current.read("bronze", raw_table_name(feed))
        return spark.read.schema(table.schema).parquet(*paths) if paths else table.limit(0)

    def index(feed: str) -> DataFrame:
        name = raw_table_name(feed)
        return current.save("index", name, lambda: _index(current.read("bronze", name), feed), partition_by=["part"])

    def files_with(feed: str, keys: dict[str, DataFrame]) -> list[str]:
        return _files_with(index(feed), current.files_of("bronze", raw_table_name(feed)), keys)

    def related(feed: str, keys: dict[str, DataFrame], wanted: str) -> DataFrame:
        """The ``wanted`` ids of a table's rows that hold any of the keys."""
        (column, ids), = keys.items()
        rows = read_only(feed, files_with(feed, keys)).join(bounded_broadcast(ids), column, "left_semi")
        return rows.select(wanted).filter(F.col(wanted).isNotNull()).distinct()

    by_person = {"customer_unique_id": persons}
    records = related("customers", by_person, "customer_id").checkpoint(eager=True)
    orders = related("orders", {"customer_id": records}, "order_id").checkpoint(eager=True)
    erased = {"customer_unique_id": persons, "customer_id": records, "order_id": orders}

    touched = {}
    for feed, columns in ERASED_BY.items():
        touched[feed] = files_with(feed, {c: erased[c] for c in columns})
    before = {feed: current.noted("bronze", raw_table_name(feed))["rows"] for feed in ERASED_BY}
    left = dict(before)
    if any(touched.values()):
        mark = persons.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("customer_unique_id"))).first()
        release = releases.open(f"{current.number} without {mark[0]} buyers {mark[1]}")
        for feed in FEEDS:
            _take_over(current, release, feed, touched.get(feed, []), {c: erased[c] for c in ERASED_BY.get(feed, [])})
            if feed in ERASED_BY:
                left[feed] = release.noted("bronze", raw_table_name(feed))["rows"]
        build_release(stored_feeds(release), release)
        releases.publish(release)
    rows = [(raw_table_name(f), n, n - left[f], left[f]) for f, n in before.items()]
    return spark.createDataFrame(rows, COUNTS)


def _take_over(current: Release, release: Release, feed: str, touched: list[str], keys: dict[str, DataFrame]) -> None:
    """Bring a raw table and its index to the new release, rewriting only the files touched."""
    name, spark = raw_table_name(feed), current.spark
    table = current.read("bronze", name)
    rows = current.noted("bronze", name)["rows"]
    kept = sorted(set(current.files_of("bronze", name)) - set(touched))
    remaining = table.limit(0)
    if touched:
        old = spark.read.schema(table.schema).parquet(*touched)
        remaining = _without(old, keys)
        rows -= old.count()
    stored = release.take_over("bronze", name, rows, kept, lambda: remaining)
    if keys:
        def renewed() -> DataFrame:
            files = release.own_files("bronze", name)
            added = _index(spark.read.schema(stored.schema).parquet(*files), feed)
            still = current.read("index", name).join(F.broadcast(_named(spark, touched)), "file", "left_anti")
            return still.unionByName(added).repartition("part")

        release.save("index", name, renewed, partition_by=["part"])
