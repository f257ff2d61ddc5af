"""Regime jobs: standardised features, cluster assignment, ranking, reports.

Deterministic jobs use fixed stand-in centroids so that ranking,
distributions, return statistics and silhouettes have checkable results;
``fit_regime_centroids`` and ``detect_market_regimes`` fit k-means per symbol.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.functions.windows import spread_by_key
from barwise.operators import indicators as ind
from barwise.operators import regimes as rg
from barwise.plans.common import load_bars, replace_table
from barwise.plans.features import FEATURE_TABLE_SQL
from barwise.session import checkpoint_root, work_path

Z_COLUMNS = tuple(rg.z_name(f) for f in rg.REGIME_FEATURES)

STANDARDIZED_SQL = f"""
SELECT symbol, date,
{','.join(f'''
  (f.{c} - avg(f.{c}) OVER w) / CASE WHEN stddev_pop(f.{c}) OVER w = 0 THEN 1 ELSE stddev_pop(f.{c}) OVER w END AS z_{c}'''
          for c in rg.REGIME_FEATURES)}
FROM ({FEATURE_TABLE_SQL}) f WINDOW w AS (PARTITION BY symbol)
"""


def _dist_sql(c) -> str:
    return "sqrt(" + " + ".join(f"(z.{z} - ({v})) * (z.{z} - ({v}))" for z, v in zip(Z_COLUMNS, c)) + ")"


NEAREST_REGIME_SQL = f"""
SELECT symbol, date,
  CAST(CASE WHEN d0 IS NULL OR d1 IS NULL OR d2 IS NULL THEN NULL
            WHEN d0 <= d1 AND d0 <= d2 THEN 0 WHEN d1 <= d2 THEN 1 ELSE 2 END AS INTEGER) AS cluster
FROM (
  SELECT z.symbol, z.date,
    {_dist_sql(rg.STAND_IN_CENTROIDS[0])} AS d0,
    {_dist_sql(rg.STAND_IN_CENTROIDS[1])} AS d1,
    {_dist_sql(rg.STAND_IN_CENTROIDS[2])} AS d2
  FROM ({STANDARDIZED_SQL}) z
)
"""

RANKED_REGIMES_SQL = f"""
WITH c AS (
  SELECT n.symbol, n.date, f.return_1d, n.cluster
  FROM ({NEAREST_REGIME_SQL}) n JOIN ({FEATURE_TABLE_SQL}) f USING (symbol, date)
), m AS (
  SELECT *, avg(return_1d) OVER (PARTITION BY symbol, cluster) AS cm FROM c
), r AS (
  SELECT *, CASE WHEN cluster IS NOT NULL THEN
    CAST(dense_rank() OVER (PARTITION BY symbol ORDER BY cluster IS NULL, cm, cluster) - 1 AS INTEGER) END AS regime
  FROM m
)
SELECT symbol, date, return_1d, cluster, regime,
  CASE regime WHEN 0 THEN 'Bear' WHEN 1 THEN 'Sideways' WHEN 2 THEN 'Bull' END AS regime_label
FROM r
"""

REGIME_DISTRIBUTION_SQL = f"""
SELECT symbol, regime_label, count(*) AS bars,
       count(*) / sum(count(*)) OVER (PARTITION BY symbol) AS share
FROM ({RANKED_REGIMES_SQL}) WHERE regime_label IS NOT NULL GROUP BY 1, 2
"""

REGIME_RETURN_STATS_SQL = f"""
SELECT symbol, regime_label, avg(return_1d) AS mean_return, stddev_samp(return_1d) AS volatility,
       count(*) AS days, avg(return_1d) / NULLIF(stddev_samp(return_1d), 0) AS sharpe_approx
FROM ({RANKED_REGIMES_SQL}) WHERE regime_label IS NOT NULL GROUP BY 1, 2
"""

# Exact silhouette over every pair of points of a symbol (a self-join).
SILHOUETTE_SQL = f"""
WITH p AS (
  SELECT r.symbol, r.date, r.regime AS c, {', '.join(f'z.{z}' for z in Z_COLUMNS)}
  FROM ({RANKED_REGIMES_SQL}) r JOIN ({STANDARDIZED_SQL}) z USING (symbol, date)
  WHERE r.regime IS NOT NULL
), d AS (
  SELECT a.symbol, a.date, a.c AS ca, b.c AS cb,
         sum(sqrt({' + '.join(f'(a.{z} - b.{z}) * (a.{z} - b.{z})' for z in Z_COLUMNS)})) AS s,
         count(*) AS n
  FROM p a JOIN p b ON a.symbol = b.symbol AND a.date <> b.date
  GROUP BY 1, 2, 3, 4
), pt AS (
  SELECT symbol, date, max(CASE WHEN ca = cb THEN s / n END) AS a, min(CASE WHEN ca <> cb THEN s / n END) AS b
  FROM d GROUP BY 1, 2
), sc AS (
  SELECT p.symbol, p.c,
         CASE WHEN pt.a IS NULL OR pt.b IS NULL OR greatest(pt.a, pt.b) = 0 THEN 0.0
              ELSE (pt.b - pt.a) / greatest(pt.a, pt.b) END AS s
  FROM p LEFT JOIN pt USING (symbol, date)
)
SELECT symbol, count(*) AS points, CAST(count(DISTINCT c) AS INTEGER) AS clusters,
       CASE WHEN count(DISTINCT c) >= 2 THEN avg(s) END AS silhouette
FROM sc GROUP BY symbol
"""


def feature_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ind.build_features(load_bars(spark, tables_dir))


def standardized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows with the four z columns appended."""
    return rg.standardize(feature_rows(spark, tables_dir))


def ranked_stand_in_regimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows with z columns, stand-in clusters and ranked regimes, in another stage than the features."""
    return rg.rank_regimes(rg.assign_nearest(rg.standardize(spread_by_key(
        ind.build_features(load_bars(spark, tables_dir), split=True)))))


def standardize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-symbol z-scores of the four regime features."""
    return standardized(spark, tables_dir).select("symbol", "date", *Z_COLUMNS)


def assign_nearest_regime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest of three fixed centroids for each feature row."""
    return rg.assign_nearest(standardized(spark, tables_dir)).select("symbol", "date", "cluster")


def rank_regimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters renumbered by mean daily return and named."""
    return ranked_stand_in_regimes(spark, tables_dir).select(
        "symbol", "date", "return_1d", "cluster", "regime", "regime_label")


def regime_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows per regime name and their share."""
    return rg.regime_distribution(ranked_stand_in_regimes(spark, tables_dir))


def regime_return_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, volatility, count and plain ratio of daily returns per regime."""
    return rg.regime_return_stats(ranked_stand_in_regimes(spark, tables_dir))


def regime_silhouette(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact silhouette of each symbol's ranked regimes."""
    return rg.exact_silhouette(ranked_stand_in_regimes(spark, tables_dir), Z_COLUMNS, "regime")


def approx_regime_silhouette(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silhouette of each symbol's ranked regimes estimated from a bounded sample of query points."""
    return rg.approx_silhouette(ranked_stand_in_regimes(spark, tables_dir), Z_COLUMNS, "regime")


def fitted_centroids(z: DataFrame, k: int = 3, seed: int = 42) -> DataFrame:
    """Per-symbol k-means model on the z columns of standardised feature rows."""
    return rg.fit_regime_model(z, Z_COLUMNS, k=k, seed=seed)


def fit_regime_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three k-means regime centres per symbol with their sizes."""
    model = fitted_centroids(standardized(spark, tables_dir))
    return model.select("symbol", "regime",
                        *[F.col("centroid")[i].alias(f"c_{f}") for i, f in enumerate(rg.REGIME_FEATURES)],
                        "size")


def detect_market_regimes(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Label every feature row with its fitted regime (Bear, Sideways, Bull).

    The standardised rows are checkpointed once, so the fit and the
    assignment read the same materialised rows.  Writes the regime table
    partitioned by symbol and a per-symbol silhouette report beside it.
    """
    checkpoint_root(spark)
    z = standardized(spark, tables_dir).checkpoint()
    model = fitted_centroids(z)
    labelled = rg.assign_fitted(z, model, Z_COLUMNS)
    out_path = out_path or work_path(spark, "regimes")
    cols = [*ind.FEATURE_TABLE_COLUMNS, "regime", "regime_label"]
    stored = replace_table(labelled.select(*cols), f"{out_path}/regimes")
    scored = stored.join(z.select("symbol", "date", *Z_COLUMNS), ["symbol", "date"])
    rg.exact_silhouette(scored, Z_COLUMNS, "regime").write.mode("overwrite").parquet(f"{out_path}/silhouette")
    return stored


def pooled_regime_model(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Regimes from one model for all symbols, so that a name means the same for each.

    Writes the three shared centres to ``<out_path>/centres`` and the regime table,
    partitioned by symbol, to ``<out_path>/regimes``. Fewer than three feature rows in
    all give no regimes.
    """
    checkpoint_root(spark)
    out_path = out_path or work_path(spark, "pooled-regimes")
    z = standardized(spark, tables_dir).select("symbol", "date", "return_1d", *Z_COLUMNS).checkpoint()
    columns = "symbol string, date date, regime int, regime_label string"
    if z.limit(3).count() < 3:
        return spark.createDataFrame([], columns)
    rows, centres = rg.fit_pooled_regimes(z, Z_COLUMNS)
    centres.write.mode("overwrite").parquet(f"{out_path}/centres")
    return replace_table(rows.select("symbol", "date", "regime", "regime_label").repartition("symbol"), f"{out_path}/regimes")
