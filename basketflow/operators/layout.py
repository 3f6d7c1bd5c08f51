"""Multi-column clustering of files for data skipping (z-order).

Sorting by one column makes Parquet min/max statistics selective for that
column only. Interleaving the bits of several columns' scaled values gives a
z-order value; range-partitioning and sorting on it makes every file and row
group cover a compact box in all the columns at once, so a filter on any one
of them skips most of the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BITS = 16


def z_value(
    df: DataFrame,
    columns: Sequence[str],
    bits: int = DEFAULT_BITS,
    bounds: dict[str, tuple[int, int]] | None = None,
) -> Column:
    """Bit-interleaved z-order value of ``columns``, each scaled to ``bits`` bits by its bounds.

    NULLs sort first. ``bounds`` holds the least and greatest value of each
    column, as far as they are known; finding the others evaluates ``df`` once.
    """
    k = len(columns)
    if k * bits > 62:
        raise ValueError("too many bits for a 64-bit z-order value")
    known = dict(bounds or {})
    unknown = [c for c in columns if c not in known]
    if unknown:
        found = df.agg(*[f(c) for c in unknown for f in (F.min, F.max)]).first()
        known.update({c: (found[2 * i], found[2 * i + 1]) for i, c in enumerate(unknown)})
    top = (1 << bits) - 1
    scaled = []
    for c in columns:
        lo, hi = known[c]
        if lo is None:
            scaled.append(F.lit(0).cast("long"))
            continue
        span = max(float(hi) - float(lo), 1.0)
        value = F.floor((F.col(c).cast("double") - float(lo)) * ((top - 1) / span)).cast("long") + 1
        scaled.append(F.coalesce(value, F.lit(0).cast("long")))
    # Eight bits at a time are looked up with their gaps. Bit by bit, the expression outgrows what the JVM compiles.
    gaps = F.array(*[F.lit(sum((v >> b & 1) << b * k for b in range(8))).cast("long") for v in range(256)])
    z = F.lit(0).cast("long")
    for b in range(0, bits, 8):
        mask = (1 << min(8, bits - b)) - 1
        for i, s in enumerate(scaled):
            byte = F.shiftright(s, b).bitwiseAND(F.lit(mask)).cast("int")
            z = z.bitwiseOR(F.shiftleft(F.get(gaps, byte), b * k + i))
    return z


def z_ordered(
    df: DataFrame,
    columns: Sequence[str],
    partitions: int | None = None,
    bounds: dict[str, tuple[int, int]] | None = None,
) -> DataFrame:
    """``df`` range-partitioned and sorted by the z-order value of ``columns`` (same columns out)."""
    keyed = df.withColumn("_z", z_value(df, columns, bounds=bounds))
    spread = keyed.repartitionByRange(partitions, "_z") if partitions else keyed.repartitionByRange("_z")
    return spread.sortWithinPartitions("_z").drop("_z")
