"""Exact global ranking without a single-partition window.

An unpartitioned window sends every row to one task. Instead, rows are
range-partitioned on the full sort order (a unique tie-breaker included, so
ties split across partitions), sorted within each partition and materialized
with a reliable checkpoint: range bounds are sampled, and the materialized
copy fixes them so the counts and the numbering see the same partitions.
Per-partition row counts (one number per partition) become offsets, and a
row's global number is its partition's offset plus its position inside the
partition. Tiles need no numbers: :func:`with_ntiles` finds the rows at which
tiles end by counting, and sorts nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketflow.operators.relational import bounded_broadcast
from basketflow.sources.warehouse import checkpoint_dir

_LOW_BITS = (1 << 33) - 1

# Parts that one counting pass divides a range of values into.
CELLS = 2048


def _materialized_in_order(df: DataFrame, order_by: Sequence[Column], partitions: int | None) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    spread = df.repartitionByRange(partitions, *order_by) if partitions else df.repartitionByRange(*order_by)
    return spread.sortWithinPartitions(*order_by).checkpoint(eager=True)


def with_global_row_number(
    df: DataFrame,
    order_by: Sequence[Column],
    name: str = "row_number",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: 1, 2, 3... over the whole DataFrame in ``order_by`` order.

    ``order_by`` must make the order total (end with a unique column) for the
    result to be deterministic. Returns the materialized rows plus the number.
    """
    numbered, _ = _numbered(df, order_by, name, partitions)
    return numbered


def _numbered(df: DataFrame, order_by: Sequence[Column], name: str, partitions: int | None):
    staged = _materialized_in_order(df, order_by, partitions)
    counts = staged.groupBy(F.spark_partition_id().alias("pid")).count().collect()
    size = staged.rdd.getNumPartitions()
    per_partition = [0] * size
    for row in counts:
        per_partition[row["pid"]] = row["count"]
    offsets = [0] + list(accumulate(per_partition))[:-1]
    offset_array = F.array(*[F.lit(o).cast("long") for o in offsets])
    # monotonically_increasing_id packs (partition id, position in partition)
    # into one long; on the materialized rows both are fixed.
    mid = F.monotonically_increasing_id()
    position = mid.bitwiseAND(F.lit(_LOW_BITS))
    partition = F.shiftright(mid, 33).cast("int")
    numbered = staged.withColumn(name, F.element_at(offset_array, partition + 1) + position + 1)
    return numbered, sum(per_partition)


def ntile_of(row_number: Column, total: Column | int, buckets: int) -> Column:
    """NTILE bucket (1..buckets) of a 1-based row number among ``total`` rows.

    Like SQL NTILE, earlier buckets take one extra row when ``total`` does not
    divide evenly.
    """
    n = F.lit(total) if isinstance(total, int) else total
    i = row_number - 1
    q = F.floor(n / buckets).cast("long")
    r = (n % buckets).cast("long")
    big = r * (q + 1)
    return (
        F.when(i < big, F.floor(i / (q + 1)) + 1)
        .otherwise(r + F.floor((i - big) / F.greatest(q, F.lit(1))) + 1)
        .cast("int")
    )


def _values_at(df: DataFrame, wanted: Sequence[tuple[str, Column, int, int, int]]) -> list[int]:
    """For each ``(column, condition, least, greatest, rank)``: the value of that rank among the matching rows.

    A pass counts the rows in up to ``CELLS`` equal parts of each range and
    keeps the part that holds the rank, until it is a single value.
    """
    ranges = [(least, greatest, rank) for _, _, least, greatest, rank in wanted]
    while True:
        cells = []
        for i, ((column, condition, *_), (low, high, _)) in enumerate(zip(wanted, ranges)):
            if low < high:
                cell = F.expr(f"({column} - {low}) div {(high - low) // CELLS + 1}").alias("cell")
                cells.append(F.when(condition & F.col(column).between(low, high), F.struct(F.lit(i).alias("i"), cell)))
        if not cells:
            return [low for low, _, _ in ranges]
        counted = df.select(F.explode(F.array_compact(F.array(*cells))).alias("c")).groupBy("c.i", "c.cell").count()
        done = set()
        for i, cell, count in sorted(map(tuple, counted.collect())):
            low, high, rank = ranges[i]
            if i in done:
                continue
            if rank > count:
                ranges[i] = low, high, rank - count
                continue
            width = (high - low) // CELLS + 1
            ranges[i] = low + cell * width, min(low + (cell + 1) * width - 1, high), rank
            done.add(i)


def with_ntiles(df: DataFrame, buckets: int, measures: dict[str, Column], key: str) -> DataFrame:
    """Add one NTILE(buckets) column per measure, ordered by the measure and then by ``key``.

    Measures are whole numbers, ascending with NULL last; ``key`` is a whole
    number too, unique and never NULL. No row is sorted or moved: the last row
    of each tile is found by counting (see :func:`_values_at`), and a row's
    tile follows from comparing it with those few rows.
    """
    checkpoint_dir(df.sparkSession)
    codes = {name: f"_code_{i}" for i, name in enumerate(measures)}
    rows = df.withColumns({codes[name]: m.cast("long") for name, m in measures.items()}).checkpoint(eager=True)
    seen = rows.agg(F.count(F.lit(1)), *[f(c) for c in [key, *codes.values()] for f in (F.min, F.max)]).first()
    total, (first_key, last_key), bounds = seen[0], seen[1:3], {}
    for i, code in enumerate(codes.values()):
        low, high = seen[3 + 2 * i], seen[4 + 2 * i]
        bounds[code] = (0, 1) if low is None else (low, high + 1)  # the upper end stands for NULL
    rows = rows.withColumns({code: F.coalesce(code, F.lit(high)) for code, (_, high) in bounds.items()})
    # Rank of the last row of each tile but the last; earlier tiles take the rows left over.
    ends = [total // buckets * j + min(j, total % buckets) for j in range(1, buckets)] if total else []
    ends = sorted({e for e in ends if 0 < e < total})
    limits = [(code, end) for code in codes.values() for end in ends]
    values = _values_at(rows, [(code, F.lit(True), *bounds[code], end) for code, end in limits])
    before = [F.count_if(F.col(code) < value) for (code, _), value in zip(limits, values)]
    smaller = rows.agg(*before).first() if before else []
    keys = _values_at(
        rows,
        [
            (key, F.col(code) == value, first_key, last_key, end - count)
            for (code, end), value, count in zip(limits, values, smaller)
        ],
    )
    tiles = {name: F.lit(1) for name in measures}
    names = {code: name for name, code in codes.items()}
    for (code, _), value, last in zip(limits, values, keys):
        after = (F.col(code) > value) | ((F.col(code) == value) & (F.col(key) > last))
        tiles[names[code]] = tiles[names[code]] + after.cast("int")
    return rows.withColumns(tiles).drop(*codes.values())


def ntile_limits(spans: DataFrame, places: Sequence[str], start: str, end: str, buckets: int) -> DataFrame:
    """Per ``period``, the places at which NTILE(buckets) ends each tile but the last, for several orders at once.

    A row of ``spans`` counts in every period (a whole number) from ``start`` to
    ``end``. ``places`` name its numbers 1, 2, 3... in each order over all rows.
    The limits of ``places[i]`` are the columns ``limit_<i>_1``, ``limit_<i>_2``...

    Rows are counted in up to ``CELLS`` equal stretches of each order first, so
    only the rows of a stretch in which a tile ends are ever expanded to periods.
    """
    width = spans.count() // CELLS + 1
    placed = spans.select(
        F.col(start).alias("_start"), F.col(end).alias("_end"), F.posexplode(F.array(*places)).alias("_order", "_place")
    ).withColumn("_cell", F.expr(f"_place div {width}"))
    alike = placed.groupBy("_order", "_cell", "_start", "_end").agg(F.count(F.lit(1)).alias("_rows"))
    cells = (
        alike.select("_order", "_cell", "_rows", F.explode(F.sequence("_start", "_end")).alias("period"))
        .groupBy("_order", "period", "_cell")
        .agg(F.sum("_rows").alias("_rows"))
    )
    whole = Window.partitionBy("_order", "period")
    up_to = whole.orderBy("_cell").rowsBetween(Window.unboundedPreceding, 0)
    size = F.sum("_rows").over(whole)
    counted = cells.select("*", size.alias("_size"), (F.sum("_rows").over(up_to) - F.col("_rows")).alias("_before"))
    tiles = counted.select("*", F.explode(F.sequence(F.lit(1), F.lit(buckets - 1))).alias("_tile"))
    # Rank of the tile's last row in its period, less the rows of earlier cells.
    rank = F.expr(f"_size div {buckets} * _tile + least(_tile, _size % {buckets}) - _before")
    ends = tiles.withColumn("_rank", rank).filter(F.col("_rank").between(1, F.col("_rows")))
    ends = ends.select("_order", "_cell", "period", "_tile", "_rank")
    near = placed.join(F.broadcast(ends), ["_order", "_cell"]).filter(F.col("period").between(F.col("_start"), F.col("_end")))
    number = F.row_number().over(Window.partitionBy("_order", "period", "_tile").orderBy("_place"))
    last = near.withColumn("_number", number).filter("_number = _rank")
    return last.groupBy("period").agg(
        *[
            F.max(F.when((F.col("_order") == i) & (F.col("_tile") == j), F.col("_place"))).alias(f"limit_{i}_{j}")
            for i in range(len(places))
            for j in range(1, buckets)
        ]
    )


def with_surrogate_key(df: DataFrame, business_key: str, name: str, partitions: int | None = None) -> DataFrame:
    """Put a consecutive key 1, 2, 3... first, numbering rows by ascending ``business_key``.

    Rows with a NULL business key are left out; keys restart on every load.
    """
    keyed = df.filter(F.col(business_key).isNotNull())
    numbered = with_global_row_number(keyed, [F.col(business_key).asc()], name=name, partitions=partitions)
    return numbered.select(F.col(name).cast("long").alias(name), *[F.col(c) for c in df.columns])


def with_row_number_within(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    name: str = "row_number",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: 1, 2, 3... within each ``group_by`` group in ``order_by`` order.

    Rows are numbered globally in (group, order) order; each group's first
    number comes from a per-group minimum (a map-side combined aggregate with
    one row per group), so a large group is never sorted in one task.
    """
    groups = [F.col(g) for g in group_by]
    numbered = with_global_row_number(df, [*(g.asc() for g in groups), *order_by], f"_{name}_global", partitions)
    starts = numbered.groupBy(*[F.col(g).alias(f"_{name}_g{i}") for i, g in enumerate(group_by)]).agg(
        F.min(f"_{name}_global").alias(f"_{name}_start")
    )
    cond = None
    for i, g in enumerate(group_by):
        c = F.col(g).eqNullSafe(F.col(f"_{name}_g{i}"))
        cond = c if cond is None else cond & c
    joined = numbered.join(starts, cond, "inner")
    return joined.select(
        *[F.col(c) for c in df.columns],
        (F.col(f"_{name}_global") - F.col(f"_{name}_start") + 1).alias(name),
    )


def with_ntile_within(
    df: DataFrame,
    group_by: Sequence[str],
    buckets: int,
    order_by: Sequence[Column],
    name: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = NTILE(buckets) within each ``group_by`` group in ``order_by`` order.

    One global numbering over (group, order) and one small per-group
    aggregate (first number and size) give each row its place in its group;
    no group is ever sorted in a single task.
    """
    glob = f"_{name}_global"
    numbered, _ = _numbered(df, [*(F.col(g).asc() for g in group_by), *order_by], glob, partitions)
    per_group = numbered.groupBy(*[F.col(g).alias(f"_{name}_g{i}") for i, g in enumerate(group_by)]).agg(
        F.min(glob).alias(f"_{name}_start"), F.count(F.lit(1)).alias(f"_{name}_size")
    )
    cond = None
    for i, g in enumerate(group_by):
        c = F.col(g).eqNullSafe(F.col(f"_{name}_g{i}"))
        cond = c if cond is None else cond & c
    joined = numbered.join(bounded_broadcast(per_group), cond, "inner")
    position = F.col(glob) - F.col(f"_{name}_start") + 1
    return joined.select(
        *[F.col(c) for c in df.columns], ntile_of(position, F.col(f"_{name}_size"), buckets).alias(name)
    )
