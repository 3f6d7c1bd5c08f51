"""Nearest vectors by cosine, found by counting collisions on random projections.

Vectors are scaled to length one and projected on random directions. For each direction an
index keeps the vectors in the order of their projections. A query opens a window around its
own projection in every one of these orders. Two vectors at distance r lie in the same window
of half-width ``WIDTH`` * r with the same chance at every r, so a vector that is nearer than r
collides with the query in most directions. Those that collide often enough are compared with
the query itself. Windows then widen, always around the query, until the ``k``-th best vector
compared lies within the distance that the windows stand for. Each of the true nearest is
missed with a chance of ``MISS`` at most (about that many missing in all).

Vectors are dealt to indexes of bounded size; every index answers all queries, which reach it
in batches, and the best answers of all indexes are kept. With n vectors the queries travel
n / ``MOST_ROWS`` times. An index needs about 2 KB of memory per vector of 64 numbers.

Null and zero vectors and those with null, infinite or NaN components neither ask nor answer.
Vectors of different lengths never meet. Every row has its own place: rows that repeat an
id ask on their own and answer each other. Rows without an id take no part.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, sqrt
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketflow.llm.texts import documents_of, map_batches, stored

DIRECTIONS = 64
WIDTH = 1.2
MISS = 0.03
FIRST_RADIUS = 0.25
MOST_ROWS = 100_000

_collides = 2 * NormalDist().cdf(WIDTH) - 1
#: Collisions that all but ``MISS`` of the vectors within the radius have.
ENOUGH = int(DIRECTIONS * _collides + NormalDist().inv_cdf(MISS) * sqrt(DIRECTIONS * _collides * (1 - _collides)))


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length one; the largest component goes first, so that no square overflows."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


class CollisionIndex:
    """Vectors in the order of their projections on each of a number of random directions."""

    def __init__(self, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray):
        self.rows, self.ids, self.vectors = rows, ids, unit(vectors)
        shape = (vectors.shape[1], DIRECTIONS)
        self._directions = np.random.default_rng(shape[0]).standard_normal(shape)
        projected = (self.vectors @ self._directions).T
        self._order = np.argsort(projected, axis=1)
        self._sorted = np.take_along_axis(projected, self._order, axis=1)

    def search(self, row: int, vector: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of the nearest ``k`` vectors of other rows, nearest first, ties by id."""
        vector = unit(vector[None])[0]
        centres = vector @ self._directions
        low = high = np.array([np.searchsorted(s, c) for s, c in zip(self._sorted, centres)])
        collisions = np.zeros(len(self.rows), np.int64)
        cosines = np.full(len(self.rows), -np.inf)
        waiting = self.rows != row
        k = min(k, int(waiting.sum()))
        radius = FIRST_RADIUS
        while k:
            reach = WIDTH * radius
            lower = np.array([np.searchsorted(s, c) for s, c in zip(self._sorted, centres - reach)])
            higher = np.array([np.searchsorted(s, c, "right") for s, c in zip(self._sorted, centres + reach)])
            added = [o[a:b] for o, a, b in zip(self._order, lower, low)]
            added += [o[a:b] for o, a, b in zip(self._order, high, higher)]
            low, high = lower, higher
            collisions += np.bincount(np.concatenate(added), minlength=len(collisions))
            found = np.flatnonzero(waiting & (collisions >= ENOUGH))
            waiting[found] = False
            cosines[found] = self.vectors[found] @ vector
            worst = np.partition(cosines, -k)[-k]
            distance = sqrt(max(2 - 2 * worst, 0)) if worst > -np.inf else np.inf
            if distance <= radius or radius > 2:  # 2 is the largest distance there is
                break
            radius = min(2 * radius, distance * (1 + 1e-9))
        else:
            return np.zeros(0, np.int64), np.zeros(0)
        # Equal vectors must tie, so the last sums add each row in the same order.
        near = np.flatnonzero(cosines >= worst - 1e-9) if worst > -np.inf else np.flatnonzero(self.rows != row)
        exact = (self.vectors[near] * vector).sum(axis=1)
        best = np.lexsort((self.ids[near], -exact))[:k]
        return near[best], exact[best]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _answers(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[list]:
    """Answers the queries of a partition in which each index's vectors come before its queries."""
    key, parts, index = None, [], None
    for batch in batches:
        keys = np.stack([batch.column("shard").to_numpy(), batch.column("length").to_numpy()])
        asks = batch.column("asks").to_numpy(zero_copy_only=False)
        changes = np.flatnonzero((np.diff(keys) != 0).any(axis=0) | np.diff(asks)) + 1
        for first, last in zip([0, *changes], [*changes, batch.num_rows]):
            if last == first:
                continue
            if key != tuple(keys[:, first]):
                key, parts, index = tuple(keys[:, first]), [], None
            piece = batch.slice(first, last - first)
            rows, ids = piece.column("row").to_numpy(), piece.column("vec_id").to_numpy()
            vectors = _matrix(piece.column("vector"))
            if not asks[first]:
                parts.append((rows, ids, vectors))
                continue
            if not parts and index is None:
                continue  # no vector of this length here
            if index is None:
                index, parts = CollisionIndex(*map(np.concatenate, zip(*parts))), []
            answers = [index.search(row, vector, k) for row, vector in zip(rows, vectors)]
            counts = [len(near) for near, _ in answers]
            near, cosines = map(np.concatenate, zip(*answers))
            yield [np.repeat(rows, counts), np.repeat(ids, counts), index.ids[near], cosines]


def nearest(vectors: DataFrame, asks: Column, k: int = 5) -> DataFrame:
    """The ``k`` nearest rows for each row for which ``asks`` holds: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id`` and ``embedding``. ``score`` is the cosine; equal scores rank by ``vec_id``.
    """
    vector = F.col("embedding").cast("array<double>")
    usable = vectors.select("vec_id", vector.alias("vector"), F.coalesce(asks, F.lit(False)).alias("asks")).where(
        "vec_id is not null and exists(vector, x -> x != 0)"
        " and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('inf'))"
    )
    kept = stored(usable.withColumn("row", F.monotonically_increasing_id()), "vectors")
    spark = kept.sparkSession
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), ceil(kept.count() / MOST_ROWS))
    columns = ["shard", F.size("vector").alias("length"), "asks", "row", "vec_id", "vector"]
    indexed = kept.withColumns({"shard": F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int"), "asks": F.lit(False)})
    queries = kept.where("asks").withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    # One index per task: dealing by the shard's hash would give some tasks several.
    dealt = indexed.select(*columns).union(queries.select(*columns)).repartitionById(shards, F.col("shard"))
    found = map_batches(
        dealt.sortWithinPartitions("shard", "length", "asks"), "row long, query_id long, vec_id long, score double",
        lambda batches: _answers(batches, k),
    )
    order = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest vectors for every 50th id."""
    return nearest(documents_of(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
