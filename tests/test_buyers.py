import os

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from basketflow.plans import buyers
from tests.conftest import data_root


def auc(pairs):
    """Area under the ROC curve of (score, positive) pairs, ties counted half."""
    pos = [s for s, y in pairs if y]
    neg = [s for s, y in pairs if not y]
    wins = 0.0
    for p in pos:
        for n in neg:
            wins += 1.0 if p > n else 0.5 if p == n else 0.0
    return wins / (len(pos) * len(neg))


def test_churn_model_held_out_auc(spark):
    out = buyers.churn_model_job(spark, os.path.join(data_root(), "sf0.01")).collect()
    assert out, "held-out buyers expected"
    assert all(r["customer_unique_id"][0].lower() in "cdef" for r in out)
    assert all(0.0 <= r["churn_probability"] <= 1.0 for r in out)
    assert auc([(r["churn_probability"], r["churned"]) for r in out]) >= 0.70


def test_churn_model_scores_after_an_observed_write(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("rows")).collect()
    assert seen.get == {"rows": 3}
    assert buyers.churn_model_job(spark, os.path.join(data_root(), "sf0.001")).collect()


def test_churn_features_are_worked_out_once(spark):
    scores = buyers.churn_model_job(spark, os.path.join(data_root(), "sf0.001"))
    assert "Join" not in scores._jdf.queryExecution().optimizedPlan().toString()


def spread(points, cluster):
    groups = [points[cluster == c] for c in np.unique(cluster)]
    return sum(((g - g.mean(axis=0)) ** 2).sum() for g in groups)


def plain_k_means(points, rng):
    centres = points[rng.choice(len(points), 5, replace=False)]
    cluster = None
    while True:
        nearest = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
        if cluster is not None and (nearest == cluster).all():
            return spread(points, cluster)
        cluster = nearest
        centres = np.array([points[cluster == c].mean(axis=0) if (cluster == c).any() else centres[c] for c in range(5)])


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_clusters_are_as_tight_as_the_best_of_many_starts(spark, folder):
    rows = buyers.customer_clusters_job(spark, os.path.join(data_root(), folder)).collect()
    points = np.array([
        (r.recency_days, np.log1p(r.frequency_orders), np.log1p(max(float(r.monetary_value or 0), 0))) for r in rows
    ])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    cluster = np.array([r.cluster for r in rows])
    assert set(cluster) == {1, 2, 3, 4, 5}
    assert len({(*p, c) for p, c in zip(map(tuple, points), cluster)}) == len(set(map(tuple, points)))
    rng = np.random.default_rng(2)
    assert spread(points, cluster) <= 1.1 * min(plain_k_means(points, rng) for _ in range(20))
