"""Model quality and law tests: clustering, silhouettes, classifiers, folds."""

from __future__ import annotations

import datetime as dt
import sys
import tempfile
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from barwise.operators import regimes as rg
from barwise.plans import regimes as pr
from table_checks import tables_dir

D0 = dt.date(2015, 1, 1)


def blobs(spark, n=300, symbols=("AAA", "BBB")):
    """Three well-separated blobs whose mean return orders them."""
    rng = np.random.default_rng(1)
    rows = []
    for s in symbols:
        for i in range(n):
            c = i % 3
            centre = np.array([c - 1.0, 1.0 - c, 2.0 * c, -c]) * 5
            z = centre + rng.normal(0, 0.3, 4)
            rows.append((s, D0 + dt.timedelta(days=i), float(c - 1) * 0.01 + float(rng.normal(0, 1e-4)),
                         *map(float, z), c))
    return spark.createDataFrame(rows, "symbol string, date date, return_1d double, z_a double, z_b double, "
                                       "z_c double, z_d double, truth int")


def test_kmeans_recovers_planted_regimes_in_return_order(spark):
    df = blobs(spark)
    zcols = ["z_a", "z_b", "z_c", "z_d"]
    model = rg.fit_regime_model(df, zcols, k=3)
    out = rg.assign_fitted(df, model, zcols).toPandas()
    assert (out.regime == out.truth).all()
    assert set(out.regime_label) == {"Bear", "Sideways", "Bull"}
    sizes = model.groupBy("symbol").agg(F.sum("size").alias("n")).collect()
    assert {r.n for r in sizes} == {300}


def test_kmeans_centroid_is_mean_of_its_rows(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(400, 4))
    c, labels = rg.kmeans_fit(x, 3, seed=42)
    for j in range(3):
        assert np.allclose(c[j], x[labels == j].mean(axis=0))
    d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
    assert (d[np.arange(len(x)), labels] <= d.min(axis=1) + 1e-12).all()


def brute_silhouette(x, labels):
    n = len(x)
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    s = np.zeros(n)
    for i in range(n):
        own = labels == labels[i]
        if own.sum() == 1:
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in set(labels) if c != labels[i])
        s[i] = (b - a) / max(a, b) if max(a, b) > 0 else 0.0
    return s.mean()


def test_silhouette_keeps_few_distances_at_once():
    rng = np.random.default_rng(9)
    x, labels = rng.normal(size=(3000, 4)), rng.integers(0, 3, 3000)
    tracemalloc.start()
    rg.silhouette_values(x, labels)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 8e6  # 256 rows at once, with the differences of all four coordinates, take 37 MB


def test_exact_silhouette_matches_brute_force(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(250, 4))
    labels = rng.integers(0, 3, 250)
    labels[0] = 7  # a one-point cluster scores 0
    assert rg.silhouette_values(x, labels, block=64) == pytest.approx(brute_silhouette(x, labels), rel=1e-12)


def test_approx_silhouette_within_bound(spark):
    td = tables_dir("sf0.01")
    exact = {r.symbol: r for r in pr.regime_silhouette(spark, td).collect()}
    ranked = pr.ranked_stand_in_regimes(spark, td)
    approx = rg.approx_silhouette(ranked, pr.Z_COLUMNS, "regime", queries_per_symbol=600, chunk_rows=256)
    for r in approx.collect():
        e = exact[r.symbol]
        assert (r.points, r.clusters) == (e.points, e.clusters)
        assert abs(r.silhouette - e.silhouette) <= max(0.02, 0.05 * abs(e.silhouette))


def planted_matrix(spark, n=600):
    rng = np.random.default_rng(2)
    rows = []
    for s in ("AAA", "BBB"):
        x = rng.normal(size=(n, 13))
        y = np.where(x[:, 6] > 0.4, 1, np.where(x[:, 6] < -0.4, -1, 0))
        for i in range(n):
            rows.append((s, D0 + dt.timedelta(days=i), int(y[i]), list(map(float, x[i]))))
    return spark.createDataFrame(rows, "symbol string, date date, target int, features array<double>")


def test_detected_regimes_are_ordered_by_mean_return(spark):
    out = pr.detect_market_regimes(spark, tables_dir("sf0.001")).toPandas()
    feats = pr.feature_rows(spark, tables_dir("sf0.001")).count()
    assert len(out) == feats
    for _, g in out.groupby("symbol"):
        means = g.groupby("regime").return_1d.mean().sort_index()
        assert list(means) == sorted(means)
        assert set(g.regime_label) <= {"Bear", "Sideways", "Bull"}
