"""Keep one whole row per key, chosen by content.

The survivor of a key is the row that sorts first by the remaining columns
in their given order, each ascending with NULLs last. The choice depends only
on the rows, never on file order, partitioning or arrival order.

``row_number() == 1`` over a key window is planned as a window group limit:
each map task keeps only its best row per key before the shuffle, so a key
holding a third of all rows sends one row per task, not a third of the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketflow.operators.expand import repeat_rows


def content_order(df: DataFrame, keys: Sequence[str]) -> list[Column]:
    """Ascending, NULLs-last order over every column that is not a key, in column order."""
    return [F.col(c).asc_nulls_last() for c in df.columns if c not in set(keys)]


def dedupe(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column] | None = None) -> DataFrame:
    """One row per distinct ``keys`` value (a NULL key is one value), the first by ``order_by``.

    ``order_by`` defaults to :func:`content_order`.
    """
    order = list(order_by) if order_by is not None else content_order(df, keys)
    if not order:
        return df.dropDuplicates(list(keys))
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*order)
    return df.withColumn("_dedupe_rank", F.row_number().over(w)).filter("_dedupe_rank = 1").drop("_dedupe_rank")


def dedupe_losers(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows :func:`dedupe` discards, as ``keys`` only: ``count - 1`` rows per key value.

    Counting per key is a partial (map-side combined) aggregation, and the
    surplus copies are generated in bounded chunks spread over many tasks, so
    a hot key neither lands in one task nor passes through the driver.
    """
    counts = df.groupBy(*keys).agg((F.count(F.lit(1)) - 1).alias("_surplus")).filter("_surplus > 0")
    return repeat_rows(counts, "_surplus").drop("_surplus")
