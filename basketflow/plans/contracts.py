"""Contract checks over the typed layer, the star schema and the snapshot.

Each check is one aggregation per table (all of a table's counters share a
single scan) and returns violation counts; nothing here stops a write.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.operators.relational import scalar, stack
from basketflow.plans import specs


def _unpivot(agg: DataFrame, ids: dict[str, str], value_name: str, names: list[str], id_name: str) -> DataFrame:
    """One-row aggregate of counters to one row per counter."""
    long = agg.unpivot([], names, id_name, value_name)
    return long.select(*[F.lit(v).alias(k) for k, v in ids.items()], id_name, value_name)


def not_null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, column_name, null_rows`` for every required column."""
    parts = []
    for table, columns in specs.REQUIRED.items():
        if table not in tables:
            continue
        agg = tables[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        parts.append(_unpivot(agg, {"table_name": table}, "null_rows", columns, "column_name"))
    return stack(parts).select("table_name", "column_name", F.col("null_rows").cast("long"))


def unique_key_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, key_columns, repeated_keys, surplus_rows`` for every key.

    A NULL key part counts as a value. Counting per key is map-side combined.
    """
    parts = []
    for table, key in specs.KEYS:
        if table not in tables:
            continue
        per_key = tables[table].groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            per_key.agg(
                F.count_if(F.col("n") > 1).alias("repeated_keys"),
                F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("surplus_rows"),
            ).select(
                F.lit(table).alias("table_name"),
                F.lit(",".join(key)).alias("key_columns"),
                F.col("repeated_keys").cast("long"),
                F.col("surplus_rows").cast("long"),
            )
        )
    return stack(parts)


def foreign_key_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``child_table, child_column, parent_table, missing_rows``; NULL references are allowed.

    The calendar covers every day between its first and last date, so a date
    key belongs to it exactly when it lies between the calendar's bounds; that
    check needs no join. Other references are anti-joins.
    """
    parts = []
    for child, column, parent, parent_column in specs.REFERENCES:
        refs = tables[child].filter(F.col(column).isNotNull()).select(F.col(column).alias("ref"))
        if parent == "dim_date":
            bounds = tables[parent].agg(F.min(parent_column).alias("lo"), F.max(parent_column).alias("hi"))
            lo, hi = scalar(bounds, "lo"), scalar(bounds, "hi")
            missing = refs.filter(~F.col("ref").between(lo, hi)) if lo is not None else refs
        else:
            keys = tables[parent].select(F.col(parent_column).alias("pk")).filter(F.col("pk").isNotNull())
            missing = refs.join(keys, refs["ref"] == keys["pk"], "left_anti")
        parts.append(
            missing.agg(F.count(F.lit(1)).alias("missing_rows")).select(
                F.lit(child).alias("child_table"),
                F.lit(column).alias("child_column"),
                F.lit(parent).alias("parent_table"),
                F.col("missing_rows").cast("long"),
            )
        )
    return stack(parts)


def length_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, column_name, max_length, too_long_rows`` for every declared-width text column."""
    parts = []
    for table, df in tables.items():
        checked = [c for c in df.columns if specs.width_of(table, c) is not None]
        if not checked:
            continue
        agg = df.agg(*[F.count_if(F.length(c) > specs.width_of(table, c)).alias(c) for c in checked])
        long = _unpivot(agg, {"table_name": table}, "too_long_rows", checked, "column_name")
        widths = F.create_map(*[x for c in checked for x in (F.lit(c), F.lit(specs.width_of(table, c)))])
        parts.append(
            long.select(
                "table_name",
                "column_name",
                F.element_at(widths, F.col("column_name")).cast("int").alias("max_length"),
                F.col("too_long_rows").cast("long"),
            )
        )
    return stack(parts)


def observed_checks(table: str, columns: Sequence[str]) -> dict[str, Column]:
    """NULL and length counters of a table's columns, to be observed while it is written."""
    nulls = {f"null {c}": F.count_if(F.col(c).isNull()) for c in specs.REQUIRED.get(table, [])}
    widths = {c: specs.width_of(table, c) for c in columns}
    return nulls | {f"long {c}": F.count_if(F.length(c) > w) for c, w in widths.items() if w is not None}


def observed_counts(spark: SparkSession, figures: dict[str, dict[str, int]]) -> tuple[DataFrame, DataFrame]:
    """The results of :func:`not_null_counts` and :func:`length_counts` from observed counters by table."""
    nulls, long = [], []
    for table, counters in figures.items():
        for counter, count in counters.items():
            kind, _, column = counter.partition(" ")
            if kind == "null":
                nulls.append((table, column, count))
            elif kind == "long":
                long.append((table, column, specs.width_of(table, column), count))
    return (
        spark.createDataFrame(nulls, "table_name string, column_name string, null_rows long"),
        spark.createDataFrame(long, "table_name string, column_name string, max_length int, too_long_rows long"),
    )


def checked_tables(silver, star, snapshot: DataFrame | None = None) -> dict[str, DataFrame]:
    """The typed, star and snapshot tables under their physical names."""
    tables = {name: silver[feed] for feed, name in specs.SILVER_NAMES.items()}
    for name in ["dim_date", "dim_customer", "dim_seller", "dim_product", "fact_orders", "fact_order_items",
                 "fact_payments"]:
        tables[name] = star[name]
    if snapshot is not None:
        tables[specs.SNAPSHOT_TABLE] = snapshot
    return tables


def _job(check: Callable[[dict[str, DataFrame]], DataFrame], with_snapshot: bool):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        from basketflow.plans.gold import Star
        from basketflow.plans.rfm import snapshot_from_star
        from basketflow.plans.silver import silver_from_folder

        silver = silver_from_folder(spark, folder)
        star = Star(silver)
        snapshot = snapshot_from_star(star) if with_snapshot else None
        return check(checked_tables(silver, star, snapshot))

    return run


def not_null_job(spark: SparkSession, folder: str) -> DataFrame:
    """NULL counts of required columns in the typed, star and snapshot tables."""
    return _job(not_null_counts, True)(spark, folder)


def unique_job(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated primary and unique keys in the typed, star and snapshot tables."""
    return _job(unique_key_counts, True)(spark, folder)


def foreign_key_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fact references missing from their dimension."""
    return _job(foreign_key_counts, False)(spark, folder)


def length_job(spark: SparkSession, folder: str) -> DataFrame:
    """Text values longer than their declared width."""
    return _job(length_counts, True)(spark, folder)
