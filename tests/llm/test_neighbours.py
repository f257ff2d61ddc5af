"""Neighbour search against all inner products."""

import numpy as np
import pytest

from barwise.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain(rows, query, k):
    own = np.array(query[1], float)
    scores = [(-float(np.array(v, float) @ own), i) for i, v, _ in rows if i != query[0]]
    return sorted(scores)[:k]


def test_recall_and_scores_over_several_shards(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_VECTORS", 700)
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(12, 24))
    points = (centres[draw.integers(0, 12, 2500)] + 0.5 * draw.normal(size=(2500, 24))) * draw.uniform(0.5, 2, (2500, 1))
    points = np.concatenate([points, np.repeat(points[:3], 100, axis=0)]).astype(np.float32)
    rows = [(i, list(map(float, p)), 1) for i, p in enumerate(points)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    got = neighbours.nearest_neighbours(vectors.filter("vec_id % 40 = 0"), vectors, k=20).collect()
    hits = total = 0
    for query in rows[::40]:
        own = sorted((r["rank"], r.vec_id, r.score) for r in got if r.query_id == query[0])
        assert [r for r, *_ in own] == list(range(1, 21))
        assert [(-s, i) for _, i, s in own] == sorted((-s, i) for _, i, s in own)
        expected = dict((i, -s) for s, i in plain(rows, query, 20))
        hits += sum(i in expected for _, i, _ in own)
        total += 20
        assert all(s == pytest.approx(expected[i], abs=1e-12) for _, i, s in own if i in expected)
    assert hits / total >= 0.95


def test_small_and_odd_tables(spark):
    rows = [(1, [1.0, 0.0], 1), (2, [1.0, 0.0], 1), (3, [0.5, 0.5], 1), (4, None, 1), (5, [0.0, 0.0], 1), (6, [None, 1.0], 1),
            (7, [float("nan"), 1.0], 1), (8, [float("inf"), 1.0], 1), (9, [-1.0, 0.0], None), (10, [], 1), (11, [1.0], 1),
            (None, [1.0, 0.0], 1)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    got = neighbours.nearest_neighbours(vectors, vectors, k=20).collect()
    assert {q: [r.vec_id for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == q] for q in (1, 2, 3, 9)} == {
        1: [2, 3, 9], 2: [1, 3, 9], 3: [1, 2, 9], 9: [3, 1, 2]}
    assert {r.query_id for r in got} == {1, 2, 3, 9}
    assert neighbours.nearest_neighbours(vectors.limit(0), vectors.limit(0)).count() == 0
