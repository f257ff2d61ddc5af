"""k-means with bounds against plain k-means on the same integers."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from barwise.llm import clusters


def plain(x, places, rounds):
    for turn in range(rounds + 1):
        squares = ((x[:, None] - places[None]) ** 2).sum(axis=2)
        nearest = squares.argmin(axis=1)
        if turn < rounds:
            places = np.array([x[nearest == i].sum(axis=0) // (nearest == i).sum() if (nearest == i).any() else p
                               for i, p in enumerate(places)])
    return nearest, squares.min(axis=1), places


@pytest.mark.parametrize("spread, k", [(3, 12), (200, 12), (1 << 25, 7), (200, 1)])
def test_equals_plain_k_means(spark, spread, k):
    """Small spreads bring many ties, repeated vectors and empty clusters."""
    rng = np.random.default_rng(spread)
    x = rng.integers(-spread, spread, (600, 4)) + rng.integers(0, 3, (600, 1)) * spread // 3
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id long, vector array<int>").repartition(3)
    found, places = clusters.cluster_vectors(table, x[:k], 4)
    nearest, squares, expected = plain(x, x[:k], 4)
    rows = found.orderBy("id").collect()
    assert [r.cluster for r in rows] == nearest.tolist()
    assert [r.distance for r in rows] == squares.tolist()
    assert places.tolist() == expected.tolist()


def test_bounds_spare_distances():
    rng = np.random.default_rng(1)
    x = rng.normal(0, 10, (2000, 8)).astype(np.int64) + rng.integers(0, 20, (2000, 1)) * 100
    state = np.zeros(len(x), [("nearest", "i4"), ("second", "i4"), ("upper", "f8"), ("lower", "f8")])
    state["upper"] = np.inf
    first = clusters.Centroids(x[:40])
    state = first.assign(x, state)
    compared = []
    again = clusters.Centroids(x[:40] + 1, x[:40])
    again._search = lambda x, state, squares: compared.append(len(x)) or state
    again.assign(x, state)
    assert sum(compared) < len(x) / 2


def test_vectors_that_take_no_part(spark):
    rows = [([1.0, -0.001],), ([1.0],), (None,), ([float("nan"), 1.0],), ([1.0, None],), ([float("-inf"), 0.0],), ([1e30, 0.0],), ([],)]
    found = spark.createDataFrame(rows, "v array<float>").select(clusters.integer_vectors(F.col("v"), 2, 256)).collect()
    assert [r[0] for r in found] == [[256, -1]] + [None] * 7


def test_seeds_and_empty_table(spark):
    rows = [(1, [1, 1]), (1, [0, 5]), (None, [2, 2])]
    table = spark.createDataFrame(rows, "id long, vector array<int>")
    assert sorted(clusters.hashed_seeds(table, 5, 2).tolist()) == [[0, 5], [1, 1], [2, 2]]
    assert clusters.hashed_seeds(table.filter("false"), 5, 2).shape[0] == 0
