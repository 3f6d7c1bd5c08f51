"""Changes that a batch of a stream makes to stored survivors and to totals over them.

For each key, a stored table keeps the row that sorts first by the non-key
columns, ascending with NULLs last, the same rule as the batch dedupe. When a
batch brings a better row, the old survivor counts with sign -1 and the new one
with sign +1. Sums of measures weighted by ``sign`` therefore always equal the
measures over the current survivors, whatever the arrival order and however
late a row comes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketflow.operators.dedupe import dedupe
from basketflow.sources.keyed import KeyedTable


def _content(row: str, columns: list[str]) -> Column:
    """What orders whole rows like the dedupe: each column ascending, NULLs last."""
    fields = [f for c in columns for f in (F.col(f"{row}.{c}").isNull(), F.col(f"{row}.{c}"))]
    return F.struct(*[f.alias(f"_{i}") for i, f in enumerate(fields)])


def survivor_changes(batch: DataFrame, survivors: KeyedTable, key: str) -> DataFrame:
    """The batch's columns plus ``sign``: +1 for new survivors, -1 for the stored ones that they replace."""
    best = dedupe(batch, [key])
    if survivors.empty:
        return best.withColumn("sign", F.lit(1))
    columns = batch.columns
    others = [c for c in columns if c != key]
    new = best.select(F.struct(*columns).alias("new"))
    old = survivors.find(best).select(F.struct(*columns).alias("old"))
    pairs = new.join(old, F.col(f"new.{key}").eqNullSafe(F.col(f"old.{key}")), "left")
    better = pairs.filter(F.col("old").isNull() | (_content("new", others) < _content("old", others)))
    signed = [F.struct(F.col(row).alias("row"), F.lit(sign).alias("sign")) for row, sign in (("old", -1), ("new", 1))]
    return better.select(F.inline(F.array(*signed))).filter(F.col("row").isNotNull()).select("row.*", "sign")


def add_to_totals(totals: KeyedTable, key: str, change: DataFrame, batch_id: int) -> DataFrame:
    """Adds ``change`` (one row per key) to the stored totals and returns the new totals of its keys.

    The totals before the batch stay beside the new ones, so a batch that comes again is not counted twice.
    """
    measures = [c for c in change.columns if c != key]
    parts = change.select(key, *measures, *[F.lit(0).cast("long").alias(f"_before_{m}") for m in measures])
    if not totals.empty:
        again = F.col("_batch") == batch_id
        before = {m: F.when(again, F.col(f"_before_{m}")).otherwise(F.col(m)) for m in measures}
        stored = totals.find(change)
        parts = parts.unionByName(
            stored.select(key, *[b.alias(m) for m, b in before.items()], *[b.alias(f"_before_{m}") for m, b in before.items()])
        )
    sums = parts.groupBy(key).agg(*[F.sum(c).alias(c) for c in parts.columns if c != key])
    totals.merge(sums.withColumn("_batch", F.lit(batch_id).cast("long")))
    return totals.find(change).select(key, *measures)
