"""Exact clustering against a plain version that compares every vector in every round."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripcraft.llm.centroids import cluster, drifts, rescan, stepped


def plainly(x, centroids, rounds):
    for step in range(rounds + 1):
        away = ((x[:, None] - centroids[None]) ** 2).sum(2)
        owner = away.argmin(1)
        if step < rounds:
            centroids = np.array([x[owner == k].sum(0) // (owner == k).sum() if (owner == k).any() else c
                                  for k, c in enumerate(centroids)])
    return owner, away.min(1), centroids


@pytest.mark.parametrize("spread", [3, 400])
def test_equals_full_comparison(spark, spread):
    # A small spread gives many ties and equal vectors.
    rng = np.random.default_rng(spread)
    x = rng.integers(-spread, spread, (700, 5))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, vector array<long>")
    found, centroids = cluster(rows.repartition(5), F.col("vec_id"), clusters=6, rounds=7)
    owner, distance, expected = plainly(x, x[:6].copy(), 7)
    assert (centroids == expected).all()
    assert sorted(map(tuple, found.collect())) == [(i, owner[i], distance[i]) for i in range(len(x))]


def test_only_vectors_whose_gap_expired_are_compared():
    x = np.array([[0], [1], [49], [99], [100]])
    centroids = np.array([[0], [100]])
    heaps, owner = [[(-np.inf, i) for i in range(5)], []], np.zeros(5, np.int64)
    assert len(rescan(x, heaps, owner, centroids, np.zeros(2))) == 5 and owner.tolist() == [0, 0, 0, 1, 1]
    moved = centroids + [[0], [-4]]
    assert rescan(x, heaps, owner, moved, drifts(centroids, moved)).tolist() == [2]
    assert owner.tolist() == [0, 0, 1, 1, 1]


def test_odd_vectors(spark):
    rows = spark.createDataFrame(
        [(1, [0.5, -0.0001]), (1, [0.5, -0.0001]), (None, [9.0, 9.0]), (2, None), (3, [1.0, None]),
         (4, [1.0, float("nan")]), (5, [1.0, float("inf")]), (6, [1e30, 0.0])], "vec_id long, vector array<double>")
    steps = rows.withColumn("vector", stepped(F.col("vector")))
    found, centroids = cluster(steps, F.col("vec_id"), clusters=8)
    assert sorted(map(tuple, found.collect()), key=str) == [(1, 0, 0), (1, 0, 0), (None, 2, 0)]
    assert centroids.tolist() == [[512, -1], [512, -1], [9216, 9216]]
    assert cluster(steps.where("false"), F.col("vec_id"))[0].count() == 0
