"""Nearest vectors against a comparison with all of them."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketflow.llm.nearest_vectors import nearest, nearest_vectors_job

SCHEMA = "vec_id long, embedding array<float>, rank string"


def by_query(df):
    found = {}
    for row in df.orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append((row["rank"], row.vec_id, row.score))
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_recall_and_scores(spark, folder):
    folder = f"{os.environ['TEST_DATA_DIR']}/{folder}"
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
    rows = [r for r in rows if r.embedding and None not in r.embedding and np.isfinite(r.embedding).all() and any(r.embedding)]
    vectors = np.array([r.embedding for r in rows])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    ids = np.array([r.vec_id for r in rows])
    found = by_query(nearest_vectors_job(spark, folder))
    assert set(found) == {i for i in ids if i % 50 == 0}
    hits = total = 0
    for place in np.flatnonzero(ids % 50 == 0):
        scores = vectors @ vectors[place]
        scores[place] = -9
        best = set(ids[np.argsort(-scores, kind="stable")[:5]])
        answers = found[ids[place]]
        assert [r for r, _, _ in answers[:5]] == sorted(r for r, _, _ in answers[:5])
        for _, vec_id, score in answers:
            assert np.isclose(scores[ids == vec_id], score, atol=1e-12).any() or (ids == ids[place]).sum() > 1
        hits += len(best & {v for _, v, _ in answers})
        total += len(best)
    assert hits / total >= 0.95


def test_ties_and_unusable_vectors(spark):
    rows = [
        (0, [1.0, 0.0]), (9, [2.0, 0.0]), (3, [3.0, 0.0]), (4, [-1.0, 0.0]), (4, [0.0, 5.0]), (None, [1.0, 0.0]),
        (5, None), (6, [0.0, 0.0]), (7, [float("nan"), 1.0]), (8, [float("inf"), 1.0]), (10, [None, 1.0]), (11, []),
        (12, [1.0, 0.0, 0.0]),
    ]
    df = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(3)
    found = by_query(nearest(df, F.col("vec_id").isin(0, 5, 6, 11, 12)))
    assert {q: [(r, v, round(s, 9)) for r, v, s in a] for q, a in found.items()} == {
        0: [(1, 3, 1.0), (2, 9, 1.0), (3, 4, 0.0), (4, 4, -1.0)]
    }
    assert nearest(df.where("vec_id < 0"), F.lit(True)).count() == 0


def test_rows_that_share_an_id_ask_and_answer(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0], ""), (1, [1.0, 1.0], ""), (2, [0.0, 1.0], "")], SCHEMA)
    rows = nearest(df, F.lit(True), k=1).orderBy("query_id", "vec_id").collect()
    assert sorted((r.query_id, r.vec_id) for r in rows) == [(1, 1), (1, 1), (2, 1)]
