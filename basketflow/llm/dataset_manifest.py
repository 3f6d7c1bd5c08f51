"""Merkle manifest of a corpus: one root for all documents, and a witness that ties each to it.

Every document is a leaf. The leaves of a source, in order of ``doc_id``, form a tree in
which three neighbours become one node; the roots of the sources, in order of their names,
form a last tree. A witness holds the digests beside the path from a leaf to the root, so
one document can be checked without the others.

Leaves are appended one by one in order. A leaf's witness is open until the tree is: each
node that completes beside its path extends it. Tasks append aligned blocks of leaves, each
to a tree of its own; the roots of the blocks are then appended in the same way, level by
level, until each tree has one root. No task holds more than one block at a time.

Null fields are marked as such, so a null text and an empty one differ. Rows without a
source form a source of their own, before all others. Rows that share a ``doc_id``, or have
none, are leaves of their own too, ordered by their digests. An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketflow.llm.texts import stored
from basketflow.operators.ranking import with_global_row_number
from basketflow.operators.relational import bounded_broadcast

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
RUN = 3  # neighbours that become one node
HEIGHT = 7  # levels that one task builds
BLOCK = RUN**HEIGHT
BROADCAST_ROWS = 100_000  # a row has about half a kilobyte


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 of the fields; each counts as its length in bytes, a colon and its value, or ``-`` if null."""
    marked = [
        F.coalesce(F.concat(F.octet_length(f.cast("string")).cast("string"), F.lit(":"), f.cast("string")), F.lit("-"))
        for f in fields
    ]
    return F.unhex(F.sha2(F.concat(*marked), 256))


def node_digest(children: Iterable[bytes]) -> bytes:
    return hashlib.sha256(b"".join(children).hex().encode()).digest()


class GrowingTree:
    """Takes digests in order and extends the witnesses below each open node as its neighbours complete."""

    def __init__(self):
        self._open: list[list[tuple[bytes, list[bytearray]]]] = [[]]

    def append(self, digest: bytes) -> bytearray:
        """Adds a leaf; returns its witness, which grows with the tree."""
        witness = bytearray()
        self._add(0, digest, [witness])
        return witness

    def _add(self, level: int, digest: bytes, witnesses: list[bytearray]) -> None:
        if level == len(self._open):
            self._open.append([])
        run = self._open[level]
        before = b"".join(sibling for sibling, _ in run)
        for witness in witnesses:
            witness += before
        for _, earlier in run:
            for witness in earlier:
                witness += digest
        run.append((digest, witnesses))
        if len(run) == RUN:
            self._join(level)

    def _join(self, level: int) -> None:
        run, self._open[level] = self._open[level], []
        self._add(level + 1, node_digest(d for d, _ in run), [w for _, witnesses in run for w in witnesses])

    def close(self, height: int | None = None) -> bytes:
        """Completes the open runs up to ``height``, or until one node is left; returns its digest."""
        level = 0
        while level != height and (height is not None or level + 1 < len(self._open) or len(self._open[level]) > 1):
            if self._open[level]:
                self._join(level)
            level += 1
        return self._open[level][0][0]


def _grow_block(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("place")
    tree = GrowingTree()
    witnesses = [tree.append(digest) for digest in rows["digest"].to_pylist()]
    root = tree.close(HEIGHT if rows["size"][0].as_py() > BLOCK else None)
    made = {
        "witness": pa.array(map(bytes, witnesses), pa.binary()),
        "block_root": pa.array([root] + [None] * (rows.num_rows - 1), pa.binary()),
    }
    for name, values in made.items():
        rows = rows.append_column(name, values)
    return rows


def _with_witnesses(nodes: DataFrame) -> DataFrame:
    """Adds ``witness`` and ``root`` of its tree to each node (``tree, place, size, digest``, other columns)."""
    block = F.expr(f"place div {BLOCK}")
    schema = StructType([*nodes.schema.fields]).add("witness", "binary").add("block_root", "binary")
    grown = stored(nodes.groupBy("tree", block).applyInArrow(_grow_block, schema), "manifest")
    blocks = grown.where("block_root is not null").select(
        "tree", block.alias("place"), F.expr(f"(size + {BLOCK - 1}) div {BLOCK}").alias("size"),
        F.col("block_root").alias("digest"),
    )
    if blocks.where("size > 1").isEmpty():
        above = blocks.select(
            "tree", F.col("place").alias("block"), F.lit(b"").alias("above"), F.col("digest").alias("root")
        )
    else:
        above = _with_witnesses(blocks).select(
            "tree", F.col("place").alias("block"), F.col("witness").alias("above"), "root"
        )
    joined = grown.withColumn("block", block).join(bounded_broadcast(above, BROADCAST_ROWS), ["tree", "block"])
    return joined.withColumn("witness", F.concat("witness", "above")).drop("block", "above", "block_root")


def with_witnesses(leaves: DataFrame) -> DataFrame:
    """Adds what ties each leaf to the root of all.

    ``leaves`` has ``doc_id``, ``source``, ``leaf`` (from ``leaf_digest``) and any other
    columns, which must not bear the names added here: ``place`` and ``size`` (the leaf's
    place in its source, from 0, and the number of leaves there), ``subroot``,
    ``source_place`` and ``n_sources`` (likewise for the tree of sources), ``witness`` (the
    digests beside the path to the root, in order) and ``root``.
    """
    named = leaves.withColumn("tree", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
    numbered = with_global_row_number(named, [F.col("tree"), F.col("doc_id").asc_nulls_first(), F.col("leaf")], "place")
    first = numbered.groupBy("tree").agg(F.min("place").alias("first"), F.count("*").alias("size"))
    placed = numbered.join(bounded_broadcast(first, BROADCAST_ROWS), "tree")
    nodes = placed.withColumn("place", F.col("place") - F.col("first")).withColumnRenamed("leaf", "digest").drop("first")
    grown = _with_witnesses(nodes).withColumnsRenamed({"digest": "leaf", "root": "subroot"})

    subroots = grown.where("place = 0").select("tree", "subroot")
    sources = with_global_row_number(subroots, [F.col("tree")], "place")
    tops = sources.select(
        F.col("tree").alias("source_tree"), F.lit("").alias("tree"), (F.col("place") - 1).alias("place"),
        F.lit(sources.count()).cast("long").alias("size"), F.col("subroot").alias("digest"),
    )
    above = _with_witnesses(tops).select(
        F.col("source_tree").alias("tree"), F.col("place").alias("source_place"), F.col("size").alias("n_sources"),
        F.col("witness").alias("above"), "root",
    )
    tied = grown.join(bounded_broadcast(above, BROADCAST_ROWS), "tree")
    return tied.withColumn("witness", F.concat("witness", "above")).drop("tree", "above")


def fold(digest: bytes, witness: bytes, trees: Iterable[tuple[int, int]]) -> bytes:
    """The root that follows from a leaf and its witness; ``trees`` holds the place and size in each tree passed."""
    used = 0
    for place, size in trees:
        while size > 1:
            left = place % RUN
            siblings = min(RUN, size - place + left) - 1
            middle, end = used + 32 * left, used + 32 * siblings
            digest = node_digest((witness[used:middle], digest, witness[middle:end]))
            used, place, size = end, place // RUN, -(-size // RUN)
    return digest


def folded_root(leaf: str) -> Column:
    """The root that follows from the digest in column ``leaf`` and the witness of its row."""

    @F.pandas_udf("binary")
    def folded(
        digests: pd.Series, witnesses: pd.Series, place: pd.Series, size: pd.Series, source: pd.Series, n: pd.Series
    ) -> pd.Series:
        rows = zip(digests, witnesses, zip(place, size), zip(source, n))
        return pd.Series([fold(digest, witness, trees) for digest, witness, *trees in rows], dtype=object)

    return folded(leaf, "witness", "place", "size", "source_place", "n_sources")


def manifest(documents: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``source``, ``leaf`` and the columns of ``with_witnesses``."""
    return with_witnesses(documents.select("doc_id", "source", leaf_digest(*map(F.col, FIELDS)).alias("leaf")))
