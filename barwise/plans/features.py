"""Indicator jobs over each symbol's clean bars, and the feature table.

Every job reads the vendor downloads, cleans them and computes windows per
symbol.  ``INDICATORS_SQL`` states all indicators for DuckDB; its EMA
columns come from a recursive CTE that follows the plain recurrence row by
row, independent of the block formula the Spark jobs use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.operators import indicators as ind
from barwise.plans.bars import CLEAN_BARS_SQL
from barwise.plans.common import load_bars, read_table, replace_table
from barwise.session import checkpoint_root, work_path
from barwise.sources.raw_bars import clean_bars

# All indicators on whole series, before the complete-row filter.
INDICATORS_SQL = f"""
WITH RECURSIVE clean AS ({CLEAN_BARS_SQL}),
s AS (
  SELECT symbol, date, open, high, low, close, volume,
         row_number() OVER w - 1 AS i,
         close - lag(close) OVER w AS d,
         lag(close, 1) OVER w AS c1, lag(close, 5) OVER w AS c5, lag(close, 10) OVER w AS c10,
         lag(close, 21) OVER w AS c21, lead(close, 5) OVER w AS f5
  FROM clean WINDOW w AS (PARTITION BY symbol ORDER BY date)
),
e AS (
  SELECT symbol, i, close AS e12, close AS e26, CAST(0.0 AS DOUBLE) AS sig,
         CAST(NULL AS DOUBLE) AS g, CAST(NULL AS DOUBLE) AS l
  FROM s WHERE i = 0
  UNION ALL
  SELECT s.symbol, s.i,
         (1 - 2.0 / 13) * e.e12 + (2.0 / 13) * s.close,
         (1 - 2.0 / 27) * e.e26 + (2.0 / 27) * s.close,
         (1 - 2.0 / 10) * e.sig + (2.0 / 10) * (((1 - 2.0 / 13) * e.e12 + (2.0 / 13) * s.close)
                                              - ((1 - 2.0 / 27) * e.e26 + (2.0 / 27) * s.close)),
         CASE WHEN e.g IS NULL THEN greatest(s.d, 0) ELSE (1 - 1.0 / 14) * e.g + (1.0 / 14) * greatest(s.d, 0) END,
         CASE WHEN e.l IS NULL THEN greatest(-s.d, 0) ELSE (1 - 1.0 / 14) * e.l + (1.0 / 14) * greatest(-s.d, 0) END
  FROM e JOIN s ON s.symbol = e.symbol AND s.i = e.i + 1
),
r AS (
  SELECT s.*, e.e12, e.e26, e.sig, e.g, e.l,
         CASE WHEN close / NULLIF(c1, 0) > 0 THEN ln(close / NULLIF(c1, 0)) END AS return_1d,
         CASE WHEN close / NULLIF(c5, 0) > 0 THEN ln(close / NULLIF(c5, 0)) END AS return_5d,
         CASE WHEN close / NULLIF(c21, 0) > 0 THEN ln(close / NULLIF(c21, 0)) END AS return_21d,
         (close / NULLIF(c10, 0) - 1) * 100 AS roc_10,
         CASE WHEN f5 / NULLIF(close, 0) > 0 THEN ln(f5 / NULLIF(close, 0)) END AS target_return
  FROM s JOIN e USING (symbol, i)
),
v AS (
  SELECT r.*,
    CASE WHEN count(return_1d) OVER w21 = 21 THEN stddev_samp(return_1d) OVER w21 * sqrt(252) END AS vol_21d,
    CASE WHEN count(return_1d) OVER w63 = 63 THEN stddev_samp(return_1d) OVER w63 * sqrt(252) END AS vol_63d,
    CASE WHEN count(close) OVER w50 = 50 THEN avg(close) OVER w50 END AS sma_50,
    CASE WHEN count(close) OVER w200 = 200 THEN avg(close) OVER w200 END AS sma_200,
    CASE WHEN count(volume) OVER w21 = 21 THEN
      (CAST(volume AS DOUBLE) - avg(CAST(volume AS DOUBLE)) OVER w21)
      / NULLIF(stddev_samp(CAST(volume AS DOUBLE)) OVER w21, 0) END AS volume_zscore
  FROM r
  WINDOW w21 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 20 PRECEDING AND CURRENT ROW),
         w63 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 62 PRECEDING AND CURRENT ROW),
         w50 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW),
         w200 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 199 PRECEDING AND CURRENT ROW)
)
SELECT symbol, date, open, high, low, close, volume,
       return_1d, return_5d, return_21d, vol_21d, vol_63d,
       vol_21d / NULLIF(vol_63d, 0) AS vol_ratio,
       CASE WHEN i >= 14 THEN (CASE WHEN l = 0 AND g > 0 THEN 100.0 ELSE 100 * g / NULLIF(g + l, 0) END) END AS rsi_14,
       roc_10, sma_50, sma_200,
       sma_50 / NULLIF(sma_200, 0) AS sma_ratio_50_200,
       close / NULLIF(sma_50, 0) AS price_to_sma50,
       e12 AS ema_12, e12 - e26 AS macd_line, sig AS macd_signal, (e12 - e26) - sig AS macd_hist,
       volume_zscore, target_return,
       CAST(CASE WHEN target_return > 0 THEN 1 ELSE 0 END AS INTEGER) AS target_label
FROM v
"""

LOG_RETURNS_SQL = f"SELECT symbol, date, return_1d, return_5d, return_21d FROM ({INDICATORS_SQL})"
ROLLING_VOLATILITY_SQL = f"SELECT symbol, date, vol_21d, vol_63d FROM ({INDICATORS_SQL})"
VOLATILITY_RATIO_SQL = f"SELECT symbol, date, vol_ratio FROM ({INDICATORS_SQL})"
EMA_12_SQL = f"SELECT symbol, date, ema_12 FROM ({INDICATORS_SQL})"
RSI_14_SQL = f"SELECT symbol, date, rsi_14 FROM ({INDICATORS_SQL})"
RATE_OF_CHANGE_SQL = f"SELECT symbol, date, roc_10 FROM ({INDICATORS_SQL})"
MOVING_AVERAGES_SQL = f"SELECT symbol, date, sma_50, sma_200 FROM ({INDICATORS_SQL})"
SMA_RATIO_SQL = f"SELECT symbol, date, sma_ratio_50_200 FROM ({INDICATORS_SQL})"
PRICE_TO_SMA_SQL = f"SELECT symbol, date, price_to_sma50 FROM ({INDICATORS_SQL})"
MACD_SQL = f"SELECT symbol, date, macd_line, macd_signal, macd_hist FROM ({INDICATORS_SQL})"
VOLUME_ZSCORE_SQL = f"SELECT symbol, date, volume_zscore FROM ({INDICATORS_SQL})"
FORWARD_TARGET_SQL = f"SELECT symbol, date, target_return, target_label FROM ({INDICATORS_SQL})"

FEATURE_TABLE_SQL = f"""
SELECT {', '.join(ind.FEATURE_TABLE_COLUMNS)} FROM ({INDICATORS_SQL})
WHERE {' AND '.join(f'{c} IS NOT NULL' for c in ind.FEATURE_TABLE_COLUMNS)}
"""

MARKET_CONTEXT_SQL = f"""
SELECT date, count(*) AS symbols, median(return_1d) AS market_return, median(vol_21d) AS market_vol,
       avg(CASE WHEN price_to_sma50 > 1 THEN 1.0 WHEN price_to_sma50 IS NOT NULL THEN 0.0 END) AS breadth
FROM ({INDICATORS_SQL}) GROUP BY date
"""


def log_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log returns of each symbol's close over 1, 5 and 21 bars."""
    return ind.log_returns(load_bars(spark, tables_dir)).select(
        "symbol", "date", "return_1d", "return_5d", "return_21d")


def rolling_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annualised 21- and 63-bar volatility of daily log returns."""
    df = ind.rolling_volatility(ind.log_returns(load_bars(spark, tables_dir), horizons=(1,)))
    return df.select("symbol", "date", "vol_21d", "vol_63d")


def volatility_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Short over long annualised volatility per bar."""
    df = ind.rolling_volatility(ind.log_returns(load_bars(spark, tables_dir), horizons=(1,)))
    return ind.volatility_ratio(df).select("symbol", "date", "vol_ratio")


def exponential_moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Span-12 EMA of the close, seeded with the first close."""
    return ind.ema_of_close(load_bars(spark, tables_dir), 12).select("symbol", "date", "ema_12")


def rsi_14(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fourteen-bar relative strength index."""
    return ind.rsi(load_bars(spark, tables_dir), 14).select("symbol", "date", "rsi_14")


def rate_of_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-bar rate of change of the close, in percent."""
    return ind.rate_of_change(load_bars(spark, tables_dir), 10).select("symbol", "date", "roc_10")


def moving_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """50- and 200-bar simple moving averages of the close."""
    return ind.moving_averages(load_bars(spark, tables_dir)).select("symbol", "date", "sma_50", "sma_200")


def sma_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Golden-cross level sma_50 / sma_200."""
    df = ind.sma_ratio(ind.moving_averages(load_bars(spark, tables_dir)))
    return df.select("symbol", "date", "sma_ratio_50_200")


def price_to_sma(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Close relative to its 50-bar mean."""
    df = ind.price_to_sma(ind.moving_averages(load_bars(spark, tables_dir), windows=(50,)))
    return df.select("symbol", "date", "price_to_sma50")


def macd_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MACD line, signal line and histogram."""
    return ind.macd(load_bars(spark, tables_dir)).select(
        "symbol", "date", "macd_line", "macd_signal", "macd_hist")


def volume_zscore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Z-score of each bar's volume against the 21 bars ending at it."""
    return ind.volume_zscore(load_bars(spark, tables_dir)).select("symbol", "date", "volume_zscore")


def forward_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-bar forward log return and its up/down label."""
    return ind.forward_target(load_bars(spark, tables_dir), 5).select(
        "symbol", "date", "target_return", "target_label")


def market_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole market on each date: median return and volatility, and the share of symbols above their 50-bar mean."""
    df = ind.rolling_volatility(ind.log_returns(load_bars(spark, tables_dir), horizons=(1,)))
    df = ind.price_to_sma(ind.moving_averages(df, windows=(50,)))
    return df.groupBy("date").agg(
        F.count(F.lit(1)).alias("symbols"), F.median("return_1d").alias("market_return"), F.median("vol_21d").alias("market_vol"),
        F.avg((F.col("price_to_sma50") > 1).cast("double")).alias("breadth"))


def feature_table(spark: SparkSession, tables_dir: str, horizon: int = 5) -> DataFrame:
    """The complete-row feature table, as a lazy plan (no write)."""
    return ind.build_features(load_bars(spark, tables_dir), horizon)


def build_feature_table(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Build, write (partitioned by symbol) and return the feature table.

    A report of rows kept and dropped per symbol is written beside it.
    Returns the table read back from storage, which cuts the long window
    lineage for the stages that follow.
    """
    out_path = out_path or work_path(spark, "features")
    checkpoint_root(spark)
    bars = load_bars(spark, tables_dir).checkpoint()
    stored = replace_table(ind.build_features(bars), f"{out_path}/features")
    kept = stored.groupBy("symbol").agg(F.count(F.lit(1)).alias("rows_kept"))
    total = bars.groupBy("symbol").agg(F.count(F.lit(1)).alias("bars"))
    (total.join(kept, "symbol", "left")
     .select("symbol", "bars", F.coalesce("rows_kept", F.lit(0)).alias("rows_kept"),
             (F.col("bars") - F.coalesce("rows_kept", F.lit(0))).alias("rows_dropped"))
     .write.mode("overwrite").parquet(f"{out_path}/row_report"))
    return stored
