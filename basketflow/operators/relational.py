"""Joins, scalars and stacking used by the jobs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows above which a side is never broadcast, however small it looks.
DEFAULT_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast only if it holds at most ``max_rows`` rows.

    The size is checked by counting (one small job), so a side that grows
    with the data falls back to a shuffle join instead of overwhelming
    executors.
    """
    limited = df.limit(max_rows + 1).count()
    return F.broadcast(df) if limited <= max_rows else df


def lookup(
    df: DataFrame,
    dim: DataFrame,
    on: str | Sequence[str],
    columns: Sequence[str],
    dim_on: str | Sequence[str] | None = None,
) -> DataFrame:
    """Many-to-one left join bringing ``columns`` of ``dim``; a miss keeps the row with NULLs.

    ``dim`` must be unique on its key. ``dim_on`` names the dimension's key
    columns when they differ from ``on``.
    """
    left_keys = [on] if isinstance(on, str) else list(on)
    right_keys = left_keys if dim_on is None else ([dim_on] if isinstance(dim_on, str) else list(dim_on))
    renamed = dim.select(
        *[F.col(r).alias(f"_lk_{i}") for i, r in enumerate(right_keys)],
        *[F.col(c) for c in columns],
    )
    cond = reduce(
        lambda a, b: a & b,
        [df[lk] == renamed[f"_lk_{i}"] for i, lk in enumerate(left_keys)],
    )
    joined = df.join(renamed, cond, "left")
    return joined.drop(*[f"_lk_{i}" for i in range(len(right_keys))])


def orphans(
    child: DataFrame,
    parent: DataFrame,
    on: str,
    parent_on: str | None = None,
    skip_null: bool = True,
) -> DataFrame:
    """Child rows whose ``on`` value has no parent row.

    With ``skip_null`` a NULL reference is allowed; without it, a NULL
    reference counts as an orphan (it can never match).
    """
    pkey = parent.select(F.col(parent_on or on).alias("_parent_key")).filter(F.col("_parent_key").isNotNull())
    candidates = child.filter(F.col(on).isNotNull()) if skip_null else child
    return candidates.join(pkey, candidates[on] == pkey["_parent_key"], "left_anti")


def scalar(df: DataFrame, column: str = None):
    """The single value of a one-row aggregate (for bounds and as-of dates).

    Only ever used on aggregates that return exactly one row.
    """
    rows = df.take(2)
    if len(rows) != 1:
        raise ValueError(f"expected exactly one row, got {len(rows)}")
    return rows[0][column] if column else rows[0][0]


def stack(frames: Iterable[DataFrame]) -> DataFrame:
    """Stack frames with the same columns (UNION ALL, duplicates kept)."""
    return reduce(lambda a, b: a.unionByName(b), frames)
