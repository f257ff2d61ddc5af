"""Market regimes: standardise features, cluster bars, rank and name clusters.

Per-symbol statistics (means, deviations, cluster means) are window
aggregates over ``partitionBy(symbol)``, so they reuse the partitioning of
the feature table instead of joining a grouped result back.

The k-means fit and the exact silhouette are per-symbol computations over a
series of at most one row per trading day.  They run as grouped pandas
functions (``applyInPandas``): Spark shuffles rows by symbol and each task
runs the small numeric kernel on one symbol's rows, so thousands of symbols
fit in parallel.  A fitted model is a small DataFrame with one row per
symbol, joined back like any dimension table.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise.functions.windows import KEY, TIME, key_schema, param, running, series_window, spread_by_key, whole
from barwise.session import checkpoint_root

# The four regime features (default) and the names of ranked regimes.
REGIME_FEATURES = ("return_1d", "vol_21d", "rsi_14", "macd_hist")
REGIME_NAMES = ("Bear", "Sideways", "Bull")

# Fixed centroids in z units of the regime features, standing in for a fit.
STAND_IN_CENTROIDS = (
    (-1.0, 1.0, -1.0, -0.5),
    (0.0, -0.5, 0.0, 0.0),
    (1.0, 0.0, 1.0, 0.5),
)


def z_name(feature: str) -> str:
    return f"z_{feature}"


def standardize(df: DataFrame, features: Sequence[str] = REGIME_FEATURES,
                keys: Sequence[str] = (KEY,), prefix: str = "z_") -> DataFrame:
    """Z-score each feature with its per-series mean and population deviation.

    A deviation of 0 is replaced by 1, so a constant feature becomes all 0.
    """
    w = whole(keys)
    cols = {}
    for f in features:
        x = F.col(f)
        sd = F.stddev_pop(x).over(w)
        scale = F.when(sd == 0, F.lit(1.0)).otherwise(sd)
        cols[f"{prefix}{f}"] = (x - F.avg(x).over(w)) / scale
    return df.withColumns(cols)


def centroid_array(centroids: Sequence[Sequence[float]]) -> Column:
    """A literal array<array<double>> of centroids."""
    return F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centroids])


def nearest_centroid(zcols: Sequence[str] | Column, centroids: Column) -> Column:
    """Index of the centroid at the smallest Euclidean distance.

    ``zcols`` names the coordinates, or is an array of them. Ties go to the lower index;
    NULL when any coordinate is NULL.
    """
    if isinstance(zcols, Column):
        dists = F.transform(centroids, lambda c: F.sqrt(F.aggregate(
            F.zip_with(zcols, c, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda total, d: total + d)))
        known = ~F.exists(zcols, lambda x: x.isNull())
        return F.when(known, (F.array_position(dists, F.array_min(dists)) - 1).cast("int"))

    def dist(c):
        return F.sqrt(sum((F.col(z) - c[i]) * (F.col(z) - c[i]) for i, z in enumerate(zcols)))

    dists = F.transform(centroids, dist)
    any_null = F.lit(False)
    for z in zcols:
        any_null = any_null | F.col(z).isNull()
    return F.when(~any_null, (F.array_position(dists, F.array_min(dists)) - 1).cast("int"))


def assign_nearest(df: DataFrame, centroids=STAND_IN_CENTROIDS,
                   zcols: Sequence[str] | None = None, out: str = "cluster") -> DataFrame:
    """Assign each row to the nearest of the given centroids (z units)."""
    zcols = list(zcols or [z_name(f) for f in REGIME_FEATURES])
    arr = centroids if isinstance(centroids, Column) else centroid_array(centroids)
    return df.withColumn(out, nearest_centroid(zcols, arr))


def regime_names(n: int, names: Sequence[str] = REGIME_NAMES) -> list[str]:
    if n > len(names):
        raise ValueError(f"{n} regimes need {n} names; only {len(names)} given")
    return list(names[:n])


def label_of(regime: Column, names: Sequence[str] = REGIME_NAMES) -> Column:
    """Regime number to name (0 -> first name, ...)."""
    return F.try_element_at(F.array(*[F.lit(n) for n in names]), regime + 1)


def rank_regimes(df: DataFrame, cluster: str = "cluster", rank_by: str = "return_1d",
                 names: Sequence[str] = REGIME_NAMES, keys: Sequence[str] = (KEY,)) -> DataFrame:
    """Renumber clusters by ascending mean of ``rank_by``, ties by lower id.

    ``regime`` counts from 0 and ``regime_label`` names it; rows with a NULL
    cluster keep NULL.  With fewer clusters present only the first names are
    used.
    """
    mean = F.avg(rank_by).over(Window.partitionBy(*keys, cluster))
    order = Window.partitionBy(*keys).orderBy(F.col(cluster).isNull(), mean, F.col(cluster))
    regime = F.when(F.col(cluster).isNotNull(), F.dense_rank().over(order) - 1).cast("int")
    df = df.withColumn("regime", regime)
    return df.withColumn("regime_label", label_of(F.col("regime"), names))


def regime_distribution(df: DataFrame, keys: Sequence[str] = (KEY,)) -> DataFrame:
    """Rows per regime name and their share of the labelled rows."""
    counts = (df.where(F.col("regime_label").isNotNull())
              .groupBy(*keys, "regime_label").agg(F.count(F.lit(1)).alias("bars")))
    total = F.sum("bars").over(Window.partitionBy(*keys))
    return counts.withColumn("share", F.col("bars") / total)


def regime_return_stats(df: DataFrame, returns: str = "return_1d",
                        keys: Sequence[str] = (KEY,)) -> DataFrame:
    """Mean, sample deviation and count of returns per regime, and their plain
    ratio (not annualised, no risk-free rate)."""
    out = (df.where(F.col("regime_label").isNotNull())
           .groupBy(*keys, "regime_label")
           .agg(F.avg(returns).alias("mean_return"),
                F.stddev_samp(returns).alias("volatility"),
                F.count(F.lit(1)).alias("days")))
    return out.withColumn("sharpe_approx", F.try_divide(F.col("mean_return"), F.col("volatility")))


def regime_segments(df: DataFrame, label: str = "regime_label",
                    keys: Sequence[str] = (KEY,)) -> DataFrame:
    """Maximal runs of one non-NULL label, as dated spans.

    A run ends on the date of the first bar after it (whatever that bar's
    label) or on the series' last date when it reaches the end.
    """
    w = series_window(keys)
    new_run = F.coalesce(~F.col(label).eqNullSafe(F.lag(label, 1).over(w)), F.lit(True))
    runs = (df.select(*keys, TIME, label)
            .withColumn("__next", F.lead(TIME, 1).over(w))
            .withColumn("__run", F.sum(new_run.cast("int")).over(running(w))))
    out = (runs.where(F.col(label).isNotNull())
           .groupBy(*keys, "__run")
           .agg(F.min(TIME).alias("start_date"),
                F.max_by("__next", TIME).alias("__end"),
                F.max(TIME).alias("__last"),
                F.first(label).alias("regime_label"),
                F.count(F.lit(1)).alias("bars")))
    return out.select(*keys, "start_date", F.coalesce("__end", "__last").alias("end_date"),
                      "regime_label", "bars")


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared Euclidean distance of every row of ``a`` to every row of ``b``, added up one coordinate at a time."""
    total, d = np.zeros((len(a), len(b))), np.empty((len(a), len(b)))
    for x, y in zip(a.T, np.ascontiguousarray(b.T)):
        np.subtract(x[:, None], y, out=d)
        d *= d
        total += d
    return total


# --- k-means per symbol -------------------------------------------------------

def kmeans_fit(x: np.ndarray, k: int, seed: int = 42, max_iter: int = 300):
    """Lloyd's k-means with one k-means++ start; stops when assignments settle.

    Returns ``(centroids, labels)``.  An emptied cluster keeps its centre.
    """
    rng = np.random.default_rng(seed)
    n = len(x)
    first = int(rng.integers(n))
    centers = [x[first]]
    d2 = ((x - x[first]) ** 2).sum(axis=1)
    for _ in range(1, k):
        total = d2.sum()
        idx = int(rng.choice(n, p=d2 / total)) if total > 0 else int(rng.integers(n))
        centers.append(x[idx])
        d2 = np.minimum(d2, ((x - x[idx]) ** 2).sum(axis=1))
    c = np.array(centers, dtype=float)
    labels = None
    for _ in range(max_iter):
        new = squared_distances(x, c).argmin(axis=1)
        if labels is not None and np.array_equal(new, labels):
            break
        labels = new
        for j in range(k):
            members = labels == j
            if members.any():
                c[j] = x[members].mean(axis=0)
    return c, labels


def fit_regime_model(z: DataFrame, zcols: Sequence[str] | Column, k: int | Column = 3, seed: int | Column = 42,
                     max_iter: int = 300, rank_by: str = "return_1d", keys: Sequence[str] = (KEY,)) -> DataFrame:
    """Per-series k-means on standardized columns (or an array of them).

    Returns one row per series and ``regime``: the ``centroid`` (in ``zcols``
    order) and the rows assigned (``size``).  Clusters are numbered by ascending
    mean of ``rank_by`` over their rows, ties by the lower original index; empty
    clusters rank last.  Series with fewer than ``k`` rows give no rows.
    """
    point = zcols if isinstance(zcols, Column) else F.array(*zcols)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(TIME)
        n = int(pdf["k"].iloc[0])
        if len(pdf) < n:
            return pd.DataFrame(columns=[*keys, "regime", "centroid", "size"])
        centers, labels = kmeans_fit(np.stack(pdf["point"]), n, int(pdf["seed"].iloc[0]), max_iter)
        ranks_by = pdf["rank_by"].to_numpy(dtype=float)
        sizes = np.bincount(labels, minlength=n)
        means = [ranks_by[labels == j].mean() if sizes[j] else np.inf for j in range(n)]
        order = sorted(range(n), key=lambda j: (means[j], j))
        return pd.DataFrame({
            **{key: pdf[key].iloc[0] for key in keys},
            "regime": np.arange(n, dtype="int32"),
            "centroid": [centers[j].tolist() for j in order],
            "size": [int(sizes[j]) for j in order],
        })

    rows = z.select(*keys, TIME, F.col(rank_by).alias("rank_by"), point.alias("point"), param(k).alias("k"),
                    param(seed).alias("seed")).where(~F.exists("point", lambda x: x.isNull() | F.isnan(x)))
    return spread_by_key(rows, keys).groupBy(*keys).applyInPandas(
        fit, f"{key_schema(z, keys)}, regime int, centroid array<double>, size long")


def assign_fitted(df: DataFrame, model: DataFrame, zcols: Sequence[str] | Column,
                  names: Sequence[str] = REGIME_NAMES, keys: Sequence[str] = (KEY,)) -> DataFrame:
    """Label rows with their series' nearest fitted centroid.

    The model has one row per series and regime; it is folded to one row per
    series (an ordered array of centroids) and joined on the keys.
    """
    packed = (model.groupBy(*keys)
              .agg(F.sort_array(F.collect_list(F.struct("regime", "centroid"))).alias("__m"))
              .select(*keys, F.transform("__m", lambda e: e["centroid"]).alias("__centroids")))
    out = df.join(packed, list(keys), "left")
    out = out.withColumn("regime", nearest_centroid(zcols, F.col("__centroids")))
    return out.withColumn("regime_label", label_of(F.col("regime"), names)).drop("__centroids")


def fit_pooled_regimes(z: DataFrame, zcols: Sequence[str], k: int = 3, seed: int = 42, max_iter: int = 300,
                       tol: float = 1e-3, rank_by: str = "return_1d") -> tuple[DataFrame, DataFrame]:
    """One k-means for the rows of all symbols: the rows with their regime, and the centres.

    The fit runs over all partitions. Regimes are numbered by the ascending mean of
    ``rank_by`` over all their rows. ``centres``: ``regime, centroid, size``.
    """
    points = z.withColumn("__point", array_to_vector(F.array(*zcols)))
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="__point", predictionCol="__cluster").fit(points)
    found = model.transform(points).drop("__point")
    order = Window.partitionBy(F.lit(0)).orderBy("__mean", "__cluster")  # one row per cluster
    centres = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in model.clusterCenters()])
    ranked = (found.groupBy("__cluster").agg(F.avg(rank_by).alias("__mean"), F.count(F.lit(1)).alias("size"))
              .withColumn("regime", (F.row_number().over(order) - 1).cast("int"))
              .withColumn("centroid", centres[F.col("__cluster")])).checkpoint()
    rows = found.join(F.broadcast(ranked.select("__cluster", "regime")), "__cluster").drop("__cluster")
    return rows.withColumn("regime_label", label_of(F.col("regime"))), ranked.select("regime", "centroid", "size")


# --- silhouette ---------------------------------------------------------------

SILHOUETTE_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("points", T.LongType()),
    T.StructField("clusters", T.IntegerType()),
    T.StructField("silhouette", T.DoubleType()),
])


def silhouette_values(x: np.ndarray, labels: np.ndarray, block: int = 32) -> float | None:
    """Mean silhouette with Euclidean distances, computed in row blocks.

    Memory stays at ``block x n`` distances; every pair is counted.
    """
    ids, inv = np.unique(labels, return_inverse=True)
    k = len(ids)
    if k < 2:
        return None
    n = len(x)
    onehot = np.zeros((n, k))
    onehot[np.arange(n), inv] = 1.0
    sizes = onehot.sum(axis=0)
    total = 0.0
    for lo in range(0, n, block):
        xb = x[lo:lo + block]
        d = squared_distances(xb, x)
        np.sqrt(d, out=d)
        sums = d @ onehot
        own = inv[lo:lo + block]
        rows = np.arange(len(xb))
        own_n = sizes[own]
        a = np.where(own_n > 1, sums[rows, own] / np.maximum(own_n - 1, 1), 0.0)
        means = sums / sizes
        means[rows, own] = np.inf
        b = means.min(axis=1)
        m = np.maximum(a, b)
        s = np.where((own_n > 1) & (m > 0), (b - a) / np.where(m > 0, m, 1.0), 0.0)
        total += s.sum()
    return total / n


def exact_silhouette(df: DataFrame, zcols: Sequence[str], cluster: str = "cluster") -> DataFrame:
    """Exact mean silhouette per symbol over every pair of its points."""
    zcols = list(zcols)

    def score(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.dropna(subset=[cluster, *zcols])
        x = pdf[zcols].to_numpy(dtype=float)
        labels = pdf[cluster].to_numpy()
        val = silhouette_values(x, labels) if len(pdf) else None
        return pd.DataFrame({"symbol": [pdf["symbol"].iloc[0]] if len(pdf) else [],
                             "points": [len(pdf)] if len(pdf) else [],
                             "clusters": [len(np.unique(labels))] if len(pdf) else [],
                             "silhouette": [val] if len(pdf) else []})

    return spread_by_key(df.select(KEY, cluster, *zcols)).groupBy(KEY).applyInPandas(score, SILHOUETTE_SCHEMA)


def approx_silhouette(df: DataFrame, zcols: Sequence[str], cluster: str = "cluster",
                      queries_per_symbol: int = 4000, chunk_rows: int = 4096) -> DataFrame:
    """Mean silhouette per symbol, estimated from a sample of query points.

    Every point's silhouette needs its mean distance to each cluster, which is
    quadratic over a series.  Here only a hash-chosen sample of about
    ``queries_per_symbol`` points per symbol (all of them in a shorter
    series) are scored, each against every point of its symbol, so the work
    is linear in the series length.  The sampling error of the mean is about
    ``std(s) / sqrt(queries)``, under 0.005 for the default.

    Points are split into chunks of about ``chunk_rows`` rows; the query
    sample is copied to every chunk of its symbol, and a cogrouped pandas
    kernel sums distances per (query, cluster) within one chunk.  Partial sums
    are then added up by a grouped aggregation, so no task holds a whole
    series.  ``points`` and ``clusters`` are exact.
    """
    zcols = list(zcols)
    pts = df.where(F.col(cluster).isNotNull()).select(KEY, TIME, F.col(cluster).alias("c"), *zcols)
    u = F.xxhash64(KEY, TIME).bitwiseAND(F.lit((1 << 52) - 1)).cast("double") / float(1 << 52)
    counts = pts.groupBy(KEY).agg(F.count(F.lit(1)).alias("__n"),
                                  F.count_distinct("c").alias("__k"))
    # Both sides of the cogroup and the counts read the points: materialise
    # them once in the shared checkpoint folder instead of recomputing.
    checkpoint_root(df.sparkSession)
    pts = (pts.join(counts, KEY)
           .withColumn("__chunks", F.ceil(F.col("__n") / float(chunk_rows)).cast("int"))
           .withColumn("__u", u)).checkpoint()
    counts = pts.select(KEY, "__n", "__k").distinct()
    ref = pts.withColumn("chunk", F.floor(F.col("__u") * F.col("__chunks")).cast("int"))
    qry = (pts.where(F.col("__u") < F.lit(float(queries_per_symbol)) / F.col("__n"))
           .withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("__chunks") - 1))))
    cols = [KEY, "chunk", TIME, "c", *zcols]
    out_schema = T.StructType([
        T.StructField("symbol", T.StringType()), T.StructField("qdate", T.DateType()),
        T.StructField("qc", T.LongType()), T.StructField("c", T.LongType()),
        T.StructField("dsum", T.DoubleType()), T.StructField("cnt", T.LongType()),
    ])

    def partial_sums(refs: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if refs.empty or queries.empty:
            return pd.DataFrame(columns=[f.name for f in out_schema.fields])
        xr = refs[zcols].to_numpy(dtype=float)
        xq = queries[zcols].to_numpy(dtype=float)
        ids, inv = np.unique(refs["c"].to_numpy(), return_inverse=True)
        onehot = np.zeros((len(xr), len(ids)))
        onehot[np.arange(len(xr)), inv] = 1.0
        sums = np.vstack([
            np.sqrt(squared_distances(xq[lo:lo + 32], xr)) @ onehot
            for lo in range(0, len(xq), 32)])
        cnt = onehot.sum(axis=0)
        nq, nk = sums.shape
        return pd.DataFrame({
            "symbol": refs["symbol"].iloc[0],
            "qdate": np.repeat(queries[TIME].to_numpy(), nk),
            "qc": np.repeat(queries["c"].to_numpy(), nk).astype("int64"),
            "c": np.tile(ids, nq).astype("int64"),
            "dsum": sums.reshape(-1),
            "cnt": np.tile(cnt, nq).astype("int64"),
        })

    fresh = [F.col(c).alias(c) for c in cols]
    parts = (ref.select(*fresh).groupBy(KEY, "chunk")
             .cogroup(qry.select(*fresh).groupBy(KEY, "chunk"))
             .applyInPandas(partial_sums, out_schema))
    per_cluster = (parts.groupBy(KEY, "qdate", "qc", "c")
                   .agg(F.sum("dsum").alias("dsum"), F.sum("cnt").alias("cnt")))
    own = F.col("c") == F.col("qc")
    # The query itself is among the points of its own cluster, at distance 0.
    per_query = per_cluster.groupBy(KEY, "qdate").agg(
        F.max(F.when(own, F.col("cnt"))).alias("own_n"),
        F.max(F.when(own & (F.col("cnt") > 1), F.col("dsum") / (F.col("cnt") - 1))).alias("a"),
        F.min(F.when(~own, F.col("dsum") / F.col("cnt"))).alias("b"))
    m = F.greatest("a", "b")
    s = F.when((F.col("own_n") > 1) & F.col("b").isNotNull() & (m > 0),
               (F.col("b") - F.col("a")) / m).otherwise(F.lit(0.0))
    est = per_query.groupBy(KEY).agg(F.avg(s).alias("__sil"))
    return (counts.join(est, KEY, "left")
            .select(KEY, F.col("__n").alias("points"), F.col("__k").cast("int").alias("clusters"),
                    F.when(F.col("__k") >= 2, F.col("__sil")).alias("silhouette")))
