"""The manifest against a plain tree over the same rows."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from basketflow.llm import dataset_manifest
from basketflow.llm.dataset_manifest import FIELDS, fold, folded_root, leaf_digest, manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    values = (None if row[f] is None else str(row[f]) for f in FIELDS)
    return digest(*("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def tree(nodes):
    """The root, and for every node its siblings on the way there."""
    paths, owners = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for first in range(0, len(nodes), 3):
            run = range(first, min(first + 3, len(nodes)))
            for i in run:
                for leaf in owners[i]:
                    paths[leaf] += [nodes[j] for j in run if j != i]
        owners = [sum(owners[i : i + 3], []) for i in range(0, len(nodes), 3)]
        nodes = [digest(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], paths


def expected(rows):
    by_source = {}
    for row in rows:
        by_source.setdefault(row["source"], []).append(row)
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for name in names:
        ordered = sorted(by_source[name], key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, leaf_of(r)))
        trees[name] = [leaf_of(r) for r in ordered], *tree([leaf_of(r) for r in ordered])
    root, above = tree([trees[name][1] for name in names])
    return sorted(
        (leaf, subroot, root, "".join(path + top))
        for (leaves, subroot, paths), top in zip(trees.values(), above)
        for leaf, path in zip(leaves, paths)
    )


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, block int"


def sample(spark, sizes):
    rng = random.Random(3)
    texts = [None, "", "a\nb", "é"]
    rows = [(i, rng.choice(texts), "en", s, i) for s, n in sizes.items() for i in range(n)]
    rows += [(None, "no id", None, "b", None), (None, "no id", None, "b", None), (1, "same id", "en", "b", 7)]
    return spark.createDataFrame([(*r, 0) for r in rows], SCHEMA).repartition(3)


@pytest.mark.parametrize("height", [2, 7])
def test_digests_equal_a_plain_tree(spark, monkeypatch, height):
    # Smaller blocks, so that small tables need several levels of them. Tasks see them through the pickled function.
    monkeypatch.setattr(dataset_manifest, "HEIGHT", height)
    monkeypatch.setattr(dataset_manifest, "BLOCK", 3**height)
    grow = dataset_manifest._grow_block

    def grow_block(rows):
        dataset_manifest.HEIGHT, dataset_manifest.BLOCK = height, 3**height
        return grow(rows)

    monkeypatch.setattr(dataset_manifest, "_grow_block", grow_block)
    documents = sample(spark, {None: 1, "b": 40, "ä": 9, "a": 10, "": 28})
    digests = [F.lower(F.hex(c)) for c in ("leaf", "subroot", "root", "witness")]
    rows = manifest(documents).select(*digests).collect()
    assert sorted(map(tuple, rows)) == expected([r.asDict() for r in documents.collect()])


def test_changed_documents_miss_the_root(spark):
    documents = sample(spark, {"a": 30, "b": 5})
    changed = F.when(F.col("doc_id") % 3 == 0, F.lit("other")).otherwise(F.col("text"))
    leaves = documents.select(
        "doc_id", "source", leaf_digest(*map(F.col, FIELDS)).alias("leaf"),
        leaf_digest(*map(F.col, FIELDS[:-1]), changed).alias("received"),
    )
    rows = dataset_manifest.with_witnesses(leaves).withColumn("folded", folded_root("received")).collect()
    assert len(rows) == 38
    for row in rows:
        assert (row.folded == row.root) == (row.leaf == row.received) == (row.doc_id is None or row.doc_id % 3 != 0)


def test_one_leaf_and_no_rows(spark):
    documents = sample(spark, {}).where("text = 'same id'")
    row = manifest(documents).first()
    assert row.root == row.subroot == row.leaf == fold(row.leaf, row.witness, [(0, 1), (0, 1)]) and row.witness == b""
    assert manifest(documents.where("doc_id < 0")).count() == 0
