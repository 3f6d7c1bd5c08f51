"""Layer loads and the whole-warehouse refresh.

Every load replaces its tables, and each layer is read back from storage
before the next one builds on it, which also cuts lineage. Row counts and the
NULL and length checks are observed while a table is written, so they cost no
pass of their own.

The refresh builds a new release of the warehouse beside the published one
(see :mod:`basketflow.sources.releases`): a run stopped at any point goes on
there when started again, and readers never see half of a release.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.functions.measures import sum_or_zero
from basketflow.operators.layout import z_ordered
from basketflow.operators.relational import scalar, stack
from basketflow.plans import specs
from basketflow.plans.contracts import (
    checked_tables,
    foreign_key_counts,
    observed_checks,
    observed_counts,
    unique_key_counts,
)
from basketflow.plans.gold import GOLD_TABLES, Star, StoredStar
from basketflow.plans.quality import sanity_checks
from basketflow.plans.silver import SILVER_TABLES, Silver, StoredSilver
from basketflow.sources.csv import read_feed_csv
from basketflow.sources.feeds import FEEDS, FrameFeeds, Feeds, raw_table_name
from basketflow.sources.files import fingerprint
from basketflow.sources.releases import Release, Releases
from basketflow.sources.warehouse import Warehouse

DIMENSIONS = ["dim_date", "dim_customer", "dim_seller", "dim_product"]

# Fact layouts: each fact is clustered for lookups on these columns.
FACT_CLUSTERS = {
    "fact_orders": ["customer_key", "purchase_date_key"],
    "fact_order_items": ["customer_key", "product_key"],
}

# Tables written at the same time.
AT_ONCE = 4


def together(spark: SparkSession, steps: list[Callable[[], object]]) -> None:
    """Runs steps that don't need each other's tables side by side, so that one uses the cores another leaves idle.

    If one fails, the others still finish before the failure is raised.
    """
    with ThreadPoolExecutor(AT_ONCE) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
    for step in running:
        step.result()


def _row_counts(warehouse: Warehouse, layer: str, names: dict[str, str]) -> DataFrame:
    """``table_name, row_count`` of saved tables (stored name to reported name)."""
    rows = [(shown, warehouse.figures[layer, name]["rows"]) for name, shown in names.items()]
    return warehouse.spark.createDataFrame(rows, "table_name string, row_count long")


def load_bronze(spark: SparkSession, csv_files: dict[str, str], warehouse: Warehouse) -> DataFrame:
    """Load each raw feed's CSV (``feed -> path``) as all-text and replace its raw table.

    Returns ``table_name, row_count`` per raw table, counted as it is stored.
    A malformed row fails the load.
    """
    for feed in FEEDS:
        warehouse.save("bronze", raw_table_name(feed), lambda: read_feed_csv(spark, csv_files[feed], feed))
    return _row_counts(warehouse, "bronze", {raw_table_name(feed): raw_table_name(feed) for feed in FEEDS})


def store_feeds(feeds: Feeds, warehouse: Warehouse) -> None:
    """Replace the raw tables with feeds that were read elsewhere."""
    for feed in FEEDS:
        warehouse.save("bronze", raw_table_name(feed), lambda: feeds[feed])


def stored_feeds(warehouse: Warehouse) -> Feeds:
    """The raw tables of a warehouse's bronze layer."""
    return FrameFeeds({feed: warehouse.read("bronze", raw_table_name(feed)) for feed in FEEDS})


def load_silver(feeds: Feeds, warehouse: Warehouse) -> DataFrame:
    """Type all nine feeds, replace the typed tables and return their row counts."""
    silver = Silver(feeds)

    def save(name: str) -> None:
        checks = observed_checks(specs.SILVER_NAMES[name], silver[name].columns)
        warehouse.save("silver", name, lambda: silver[name], checks)

    together(warehouse.spark, [partial(save, name) for name in SILVER_TABLES])
    return _row_counts(warehouse, "silver", {name: specs.SILVER_NAMES[name] for name in SILVER_TABLES})


def key_bounds(star: Star) -> dict[str, tuple[int, int]]:
    """Least and greatest value of the facts' cluster columns, read off the dimensions.

    Dimension keys are consecutive, and the calendar ends with the last purchase.
    """
    days = star.dim_date.agg(F.min("date_key"), F.max("date_key")).first()
    counts = {key: star[dim].count() for key, dim in (("customer_key", "dim_customer"), ("product_key", "dim_product"))}
    return {"purchase_date_key": tuple(days), **{key: (1, n) for key, n in counts.items()}}


def load_star(silver: Silver, warehouse: Warehouse) -> Star:
    """Build and replace the star schema; returns it as stored.

    Dimensions are written first and the facts are built from the stored
    dimensions, so every key is resolved against exactly what was written.
    Items and payments take their customer from the stored order fact.
    Facts are clustered for lookups by customer, purchase date and product.
    """
    stored = StoredStar(warehouse)
    dimensions = Star(silver)

    def save_dimension(name: str) -> None:
        checks = observed_checks(name, [c.split()[0] for c in specs.SCHEMAS["gold"][name].split(", ")])
        warehouse.save("gold", name, lambda: dimensions[name], checks)

    together(warehouse.spark, [partial(save_dimension, name) for name in DIMENSIONS])
    bounds = key_bounds(stored)

    def save_fact(name: str, written: list[str]) -> None:
        fact = Star(silver, tables={table: stored[table] for table in written})[name]

        def build() -> DataFrame:
            return z_ordered(fact, FACT_CLUSTERS[name], bounds=bounds) if name in FACT_CLUSTERS else fact

        warehouse.save("gold", name, build, observed_checks(name, fact.columns))

    save_fact("fact_orders", DIMENSIONS)
    facts = [partial(save_fact, name, [*DIMENSIONS, "fact_orders"]) for name in ("fact_order_items", "fact_payments")]
    together(warehouse.spark, facts)
    return stored


def load_gold(silver: Silver, warehouse: Warehouse) -> DataFrame:
    """Build and replace the star schema, record its contract checks and return row counts.

    Contract violations are written to the ``checks`` layer and do not stop
    the load.
    """
    star = load_star(silver, warehouse)
    save_contract_checks({name: star[name] for name in GOLD_TABLES}, warehouse)
    return _row_counts(warehouse, "gold", {name: name for name in GOLD_TABLES})


def save_contract_checks(tables: dict[str, DataFrame], warehouse: Warehouse, typed_keys: DataFrame | None = None) -> None:
    """Check keys and references of stored ``tables``; NULLs and lengths were counted when they were saved.

    ``typed_keys`` has the key counts of the typed tables, if they are known.
    """
    stored_as = {specs.SILVER_NAMES.get(name, name): (layer, name) for layer, name in list(warehouse.figures)}
    figures = {table: warehouse.figures[stored_as[table]] for table in tables}
    nulls, lengths = observed_counts(warehouse.spark, figures)
    warehouse.save("checks", "contract_not_null", lambda: nulls)
    warehouse.save("checks", "contract_length", lambda: lengths)

    def key_counts() -> DataFrame:
        if typed_keys is None:
            return unique_key_counts(tables)
        typed = specs.SILVER_NAMES.values()
        return typed_keys.unionByName(unique_key_counts({name: t for name, t in tables.items() if name not in typed}))

    together(warehouse.spark, [
        lambda: warehouse.save("checks", "contract_unique", key_counts),
        lambda: warehouse.save("checks", "contract_foreign_key", lambda: foreign_key_counts(tables)),
    ])


def write_clustered_facts(star: Star, warehouse: Warehouse) -> DataFrame:
    """Write the order and item facts clustered for lookups; ``table_name, row_count, cluster_columns``."""
    parts = []
    bounds = key_bounds(star)
    for name, columns in FACT_CLUSTERS.items():
        stored = warehouse.write_clustered(star[name], "gold", name, columns, bounds=bounds)
        parts.append(
            stored.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count", F.lit(",".join(columns)).alias("cluster_columns")
            )
        )
    return stack(parts)


def gold_silver_reconciliation(silver: Silver, star: Star) -> DataFrame:
    """Row counts and money totals of each fact against its typed source."""

    def totals(df: DataFrame, amount) -> DataFrame:
        return df.agg(
            F.count(F.lit(1)).cast("long").alias("rows"),
            F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(38,2)").alias("total"),
        )

    pairs = [
        ("fact_orders", totals(silver.orders, F.lit(0)), totals(star.fact_orders, F.lit(0))),
        (
            "fact_order_items",
            totals(silver.order_items, sum_or_zero("price", "freight_value")),
            totals(star.fact_order_items, sum_or_zero("price", "freight_value")),
        ),
        (
            "fact_payments",
            totals(silver.order_payments, sum_or_zero("payment_value")),
            totals(star.fact_payments, sum_or_zero("payment_value")),
        ),
    ]
    rows = []
    for name, s, g in pairs:
        s_row, g_row = s.first(), g.first()
        rows.append(
            (name, s_row["rows"], g_row["rows"], s_row["total"], g_row["total"],
             s_row["rows"] == g_row["rows"] and s_row["total"] == g_row["total"])
        )
    spark = silver.orders.sparkSession
    return spark.createDataFrame(
        rows,
        "fact_table string, silver_rows bigint, gold_rows bigint, silver_total decimal(38,2), "
        "gold_total decimal(38,2), matches boolean",
    )


# Fact date-key columns checked against the calendar.
FACT_DATE_KEYS = [
    ("fact_orders", "purchase_date_key"),
    ("fact_orders", "approved_date_key"),
    ("fact_orders", "delivered_customer_date_key"),
    ("fact_orders", "estimated_delivery_date_key"),
    ("fact_order_items", "ship_limit_date_key"),
]


def date_keys_outside_calendar(star: Star) -> DataFrame:
    """Per fact date-key column: NULL keys, keys outside the calendar, and the key range.

    The calendar holds every day between its first and last date, so a key is
    in it exactly when it lies between the calendar's bounds; no join needed.
    """
    bounds = star.dim_date.agg(F.min("date_key").alias("lo"), F.max("date_key").alias("hi"))
    lo, hi = scalar(bounds, "lo"), scalar(bounds, "hi")
    parts = []
    for table, column in FACT_DATE_KEYS:
        c = F.col(column)
        outside = c.isNotNull() & ~c.between(lo, hi) if lo is not None else c.isNotNull()
        parts.append(
            star[table].agg(
                F.count_if(c.isNull()).cast("long").alias("null_keys"),
                F.count_if(outside).cast("long").alias("outside_keys"),
                F.min(c).cast("int").alias("min_key"),
                F.max(c).cast("int").alias("max_key"),
            ).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "null_keys",
                     "outside_keys", "min_key", "max_key")
        )
    return stack(parts)


def build_release(feeds: Feeds, release: Warehouse) -> None:
    """Typed layer, checks, star schema, segmentation and reports, each read from the layer before."""
    from basketflow.plans import reports
    from basketflow.plans.rfm import segment_distribution, segment_of, snapshot_from_star

    load_silver(feeds, release)
    silver = StoredSilver(release)
    typed = {table: silver[name] for name, table in specs.SILVER_NAMES.items()}
    typed_keys = release.save("checks", "typed_keys", lambda: unique_key_counts(typed))
    release.save("checks", "silver_sanity_checks", lambda: sanity_checks(silver, typed_keys))
    gold = load_star(silver, release)
    snapshot = release.save(
        "gold", specs.SNAPSHOT_TABLE, lambda: snapshot_from_star(gold),
        observed_checks(specs.SNAPSHOT_TABLE, ["segment_name"]), partition_by=["snapshot_date"],
    )
    segments = segment_of(snapshot)

    def save_kpis() -> None:
        measures = release.save("reports", "kpis", lambda: reports.kpis(gold, ["month", "customer_state"]))
        release.save("reports", "kpis_by_month", lambda: reports.kpis_of(measures, "month"))
        release.save("reports", "kpis_by_customer_state", lambda: reports.kpis_of(measures, "customer_state"))

    report_tables = {
        "overview_kpis": lambda: reports.overview_kpis(gold),
        "revenue_by_segment": lambda: reports.revenue_by_segment(gold, segments),
        "segment_summary": lambda: reports.segment_summary(gold, snapshot, segments),
        "category_segment_matrix": lambda: reports.category_segment_matrix(gold, segments),
        "at_risk_targets": lambda: reports.at_risk_targets(snapshot, gold.dim_customer),
        "item_revenue_by_category": lambda: reports.item_revenue_by_category(gold),
        "segment_distribution": lambda: segment_distribution(snapshot),
    }
    together(release.spark, [
        lambda: save_contract_checks(checked_tables(silver, gold, snapshot), release, typed_keys),
        save_kpis,
        *[partial(release.save, "reports", name, build) for name, build in report_tables.items()],
    ])


def refresh_warehouse(feeds: Feeds, releases: Releases, inputs: str, anew: bool = False) -> Release:
    """Build a release from raw feeds and publish it.

    ``inputs`` identifies the feeds' state (see :func:`basketflow.sources.files.fingerprint`).
    A run after a stop goes on with the release it had begun, and a run on
    unchanged input finds everything done, unless ``anew`` asks for a new release.
    """
    release = releases.open(inputs, anew)
    build_release(feeds, release)
    releases.publish(release)
    return release


def warehouse_from_csv(spark: SparkSession, csv_files: dict[str, str], releases: Releases, anew: bool = False) -> Release:
    """From the nine CSV feeds (``feed -> path``) to segments and reports in one run, then publish.

    Rows of a file may end in LF or CRLF. Stops and reruns are as in :func:`refresh_warehouse`.
    """
    release = releases.open(fingerprint(spark, csv_files.values()), anew)
    load_bronze(spark, csv_files, release)
    build_release(stored_feeds(release), release)
    releases.publish(release)
    return release


# Jobs over a folder of raw feeds.

def _warehouse(spark: SparkSession) -> Warehouse:
    from basketflow.sources.warehouse import default_warehouse

    return default_warehouse(spark)


def silver_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Type all raw feeds into the typed layer and report row counts."""
    from basketflow.sources.feeds import read_feeds

    return load_silver(read_feeds(spark, folder), _warehouse(spark))


def gold_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build the star schema from the typed layer and report row counts."""
    from basketflow.plans.silver import silver_from_folder

    return load_gold(silver_from_folder(spark, folder), _warehouse(spark))


def clustered_fact_write_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the order and item facts clustered for lookups."""
    from basketflow.plans.gold import star_from_folder

    return write_clustered_facts(star_from_folder(spark, folder), _warehouse(spark))


def gold_silver_reconciliation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Facts against the typed layer: row counts and totals."""
    from basketflow.plans.gold import star_from_folder

    star = star_from_folder(spark, folder)
    return gold_silver_reconciliation(star.silver, star)


def date_keys_outside_calendar_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fact date keys outside the purchase calendar."""
    from basketflow.plans.gold import star_from_folder

    return date_keys_outside_calendar(star_from_folder(spark, folder))


def warehouse_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole warehouse from raw feeds to reports; returns the segment distribution."""
    from basketflow.sources.feeds import read_feeds

    inputs = fingerprint(spark, [f"{folder.rstrip('/')}/{raw_table_name(feed)}.parquet" for feed in FEEDS])
    release = refresh_warehouse(read_feeds(spark, folder), Releases(spark, _warehouse(spark).root), inputs)
    return release.read("reports", "segment_distribution").orderBy(F.desc("customers"), "segment_name")
