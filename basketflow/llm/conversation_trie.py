"""Prefix trie of conversations: what they share from the first turn on, and the tokens that sharing saves.

A node stands for one sequence of first turns; the root stands for the empty one. A node's id
combines the hashes of its turns with their places, so it needs no sequential pass.

Figures of a node's whole subtree come from a centroid decomposition of the trie. Spark
first splits the trie into components: connected nodes that similar numbers of conversations
pass through (within a factor of ``SPREAD``) and that lie within ``SLICE`` turns. So no
component has more than ``SPREAD`` branches, however many conversations share a turn. Inside
a component the node that halves it is found, the total of its subtree is added to it and to
all nodes above it up to the component's top, and the parts that are left are split again.
The totals of finished components count as part of the node above them. Nodes of a single
conversation share nothing and need no sums.

Turns are taken in order of ``turn``, null first, ties by role and text; a null role or text
counts as empty. Repeated rows are turns of their own. Rows without a ``conv_id`` are left
out. No conversations, no nodes.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketflow.llm.texts import map_batches, stored
from basketflow.operators.ranking import with_row_number_within

SPREAD = 1000
SLICE = 1000


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, depth, role, text`` with each turn's place in its conversation, from 1."""
    turns = conversations.where("conv_id is not null").select(
        "conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    )
    order = [F.col("turn").asc_nulls_first(), F.col("role").asc(), F.col("text").asc()]
    return with_row_number_within(turns, ["conv_id"], order, "depth").select("conv_id", "depth", "role", "text")


def _joined(one: str, other: str) -> Column:
    return F.struct(*[F.col(f"{one}.{c}").bitwiseXOR(F.col(f"{other}.{c}")).alias(c) for c in "ab"])


def _running(column: str, window: Window) -> Column:
    """All hashes of the window up to each row, combined."""
    return F.struct(*[F.coalesce(F.bit_xor(f"{column}.{c}").over(window), F.lit(0)).alias(c) for c in "ab"])


def _paths(turns: DataFrame, members: DataFrame) -> DataFrame:
    """The nodes that each conversation passes: ``conv_id, depth, node, parent, length``."""
    seeds = [F.xxhash64(F.lit(seed), "depth", "role", "text").alias(c) for c, seed in (("a", 1), ("b", 2))]
    hashed = turns.select(
        "conv_id", "depth", F.struct(*seeds).alias("own"), F.char_length("text").alias("length"),
        F.expr(f"depth div {SLICE}").alias("slice"),
    )
    # Long conversations are hashed in slices, which then start from what came before.
    slices = hashed.groupBy("conv_id", "slice").agg(*[F.bit_xor(f"own.{c}").alias(c) for c in "ab"])
    earlier = Window.partitionBy("conv_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    before = slices.withColumn("all", F.struct("a", "b")).select("conv_id", "slice", _running("all", earlier).alias("before"))
    within = Window.partitionBy("conv_id", "slice").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    passed = hashed.withColumn("node", _running("own", within)).join(before, ["conv_id", "slice"])
    below = passed.withColumn("node", _joined("node", "before")).select(
        "conv_id", "depth", "node", _joined("node", "own").alias("parent"), "length"
    )
    root = F.expr("named_struct('a', 0L, 'b', 0L)")
    top = members.select("conv_id", F.lit(0).alias("depth"), root.alias("node"), F.lit(0).alias("length"))
    return below.unionByName(top, allowMissingColumns=True)


def _ends(paths: DataFrame) -> DataFrame:
    """``node, ends_sha256``: a hash over the sorted ids of the conversations that end at each node."""
    last = paths.groupBy("conv_id").agg(F.max(F.struct("depth", "node")).alias("last"))
    ends = last.select("last.node.a", "last.node.b", "conv_id")

    def join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            lists: dict = {}
            for a, b, conv in zip(*(c.to_pylist() for c in batch.columns)):
                lists.setdefault((a, b), []).append(conv)
            a, b = zip(*lists) if lists else ((), ())
            yield a, b, [ids[0] for ids in lists.values()], [",".join(map(str, ids)) for ids in lists.values()]

    def hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        node, digest = None, None
        for batch in batches:
            done = []
            for a, b, _, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if node == (a, b):
                    digest.update(b",")
                else:
                    if node:
                        done.append((*node, digest.hexdigest()))
                    node, digest = (a, b), hashlib.sha256()
                digest.update(ids.encode())
            if done:
                yield tuple(zip(*done))
        if node:
            yield [[node[0]], [node[1]], [digest.hexdigest()]]

    # A node at which very many conversations end is spread over tasks until its ids are joined.
    spread = ends.repartitionByRange("a", "b", "conv_id").sortWithinPartitions("a", "b", "conv_id")
    lists = map_batches(spread, "a long, b long, first long, ids string", join_ids)
    dealt = lists.repartition("a", "b").sortWithinPartitions("a", "b", "first")
    hashed = map_batches(dealt, "a long, b long, ends_sha256 string", hash_lists)
    return hashed.select(F.struct("a", "b").alias("node"), "ends_sha256")


def _nodes(paths: DataFrame) -> DataFrame:
    """One row per node with its own figures, its parent's ``conv_id`` and the ``top`` of its component."""
    counted = paths.groupBy("node", "parent", "depth", "length").agg(
        F.count("*").alias("n_convs"), F.min("conv_id").alias("first_conv")
    )
    nodes = stored(counted, "trie-nodes")
    children = nodes.groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("lone_children")
    )
    sizes = nodes.select("node", "n_convs", "first_conv")
    slice_ = F.expr(f"depth div {SLICE}")
    # The last node of a slice also opens the next one, whose first node needs its parent.
    opens_next = F.when((F.col("depth") + 1) % SLICE == 0, F.array(slice_, slice_ + 1)).otherwise(F.array(slice_))
    # Each conversation's path shows the nodes above: its order within a slice gives parents and tops.
    path = paths.select("conv_id", "depth", "length", "node", "parent").join(sizes, "node").withColumns({
        "slice": F.explode(opens_next), "band": F.floor(F.log(float(SPREAD), F.col("n_convs") + 0.5)).cast("int"),
    })
    own = F.col("slice") == slice_
    along = Window.partitionBy("conv_id", "slice").orderBy("depth")
    component = Window.partitionBy("conv_id", "slice", "band")
    placed = path.withColumns({
        "parent_conv_id": F.lag("first_conv").over(along),
        "top": F.min(F.when(own, F.struct("depth", "node"))).over(component)["node"],
    })
    one_each = placed.where(own & (F.col("conv_id") == F.col("first_conv"))).drop("first_conv")
    return one_each.join(children, "node", "left").fillna(0, ["n_children", "lone_children"])


def subtree_totals(parents: Sequence[int], columns: Sequence[Sequence[int]]) -> list[list[int]]:
    """Sums of each column over the subtree of every node, by centroid decomposition.

    ``parents`` holds places; every node comes after its parent, and the first one has none.
    """
    totals = [[0] * len(parents) for _ in columns]
    parts = [range(len(parents))]
    while parts:
        part = parts.pop()
        size = dict.fromkeys(part, 1)
        for node in part[:0:-1]:
            size[parents[node]] += size[node]
        centre = max(node for node in part if 2 * size[node] >= len(part))
        branch, rest = {}, defaultdict(list)  # the child of the centre that a node lies under; None above the centre
        for node in part:
            if node != centre:
                branch[node] = node if parents[node] == centre else branch.get(parents[node])
                rest[branch[node]].append(node)
        subtree = [centre, *(node for node, child in branch.items() if child is not None)]
        sums = [sum(column[node] for node in subtree) for column in columns]
        node = centre
        while True:
            for total, added in zip(totals, sums):
                total[node] += added
            if node == part[0]:
                break
            node = parents[node]
        parts += rest.values()
    return totals


def _roll_up(component: pa.Table) -> pa.Table:
    component = component.sort_by("depth")
    place = {(n["a"], n["b"]): i for i, n in enumerate(component["node"].to_pylist())}
    parents = [-1] + [place[p["a"], p["b"]] for p in component["parent"].to_pylist()[1:]]
    names = ["n_leaves", "saved_tokens"]
    sums = subtree_totals(parents, [component[name].to_pylist() for name in names])
    for name, values in zip(names, sums):
        component = component.set_column(component.schema.get_field_index(name), name, pa.array(values, pa.int64()))
    return component


def _with_subtree_figures(nodes: DataFrame) -> DataFrame:
    """Turns the own ``n_leaves`` and ``saved_tokens`` of shared nodes into those of their subtrees."""
    rounds = sorted(nodes.select("slice", "band").distinct().collect(), key=lambda r: (-r["slice"], r["band"]))
    done: list[DataFrame] = []
    for slice_, band in rounds:
        part = nodes.where((F.col("slice") == slice_) & (F.col("band") == band))
        for finished in done:
            tops = finished.where("node = top and parent is not null").groupBy(F.col("parent").alias("node"))
            part = part.join(tops.agg(F.sum("n_leaves").alias("l"), F.sum("saved_tokens").alias("s")), "node", "left")
            part = part.withColumns({
                "n_leaves": F.col("n_leaves") + F.coalesce("l", F.lit(0)),
                "saved_tokens": F.col("saved_tokens") + F.coalesce("s", F.lit(0)),
            }).select(nodes.columns)
        done.append(stored(part.groupBy("top").applyInArrow(_roll_up, nodes.schema), "trie-sums"))
    result = nodes.where("false")
    for finished in done:
        result = result.union(finished)
    return result


def prefix_trie(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie over ``turns`` (as from ``ordered_turns``).

    ``members`` names all conversations by ``conv_id``, each once; by default those that have turns.
    Returns ``conv_id`` (the least that passes the node; with ``depth`` it names the node),
    ``depth``, ``parent_conv_id``, ``n_convs`` (conversations that pass), ``n_children``,
    ``n_leaves`` (childless nodes of the subtree), ``saved_tokens`` (characters of turns in
    the subtree that needn't be stored again) and ``ends_sha256``.
    """
    members = turns.select("conv_id").distinct() if members is None else members
    paths = stored(_paths(turns, members), "trie-paths")
    own = {
        "n_leaves": F.when(F.col("n_children") == 0, 1).otherwise(F.col("lone_children")).cast("long"),
        "saved_tokens": ((F.col("n_convs") - 1) * F.col("length")).cast("long"),
    }
    nodes = stored(_nodes(paths).withColumns(own), "trie-nodes")
    lone = nodes.where("n_convs = 1").withColumn("n_leaves", F.lit(1).cast("long"))
    summed = lone.union(_with_subtree_figures(nodes.where("n_convs > 1")))
    ends = F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    longs = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    return summed.join(_ends(paths), "node", "left").select(*[F.col(c).cast("long").alias(c) for c in longs], ends)
