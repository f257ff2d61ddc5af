"""Jobs that turn vendor downloads into the clean bar table and report on it.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame.  The SQL
constants state the same results for DuckDB over the same tables; the test
suite checks the jobs against them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwise.plans.common import read_table, replace_table
from barwise.session import work_path
from barwise.sources import raw_bars as rb
from barwise.sources.run_configs import select_bars as select_config_bars

# A delivered row is complete when all prices and the volume are numbers and
# the raw close is not 0.
COMPLETE_ROW_SQL = """
    open IS NOT NULL AND NOT isnan(open) AND high IS NOT NULL AND NOT isnan(high)
    AND low IS NOT NULL AND NOT isnan(low) AND close IS NOT NULL AND NOT isnan(close)
    AND adj_close IS NOT NULL AND NOT isnan(adj_close) AND volume IS NOT NULL AND close <> 0
"""

# Latest complete delivery per (ticker, bar_date), adjusted and clamped.
CLEAN_BARS_SQL = f"""
WITH complete AS (
  SELECT * FROM raw_bars WHERE {COMPLETE_ROW_SQL}
), ranked AS (
  SELECT *, adj_close / close AS factor,
         row_number() OVER (PARTITION BY ticker, bar_date
                            ORDER BY fetched_at DESC, fetch_id DESC) AS rn
  FROM complete
)
SELECT ticker AS symbol, bar_date AS date,
       open * factor AS open, high * factor AS high, low * factor AS low,
       least(greatest(adj_close, low * factor), high * factor) AS close,
       CAST(volume AS BIGINT) AS volume
FROM ranked WHERE rn = 1
"""

ADJUSTED_PRICES_SQL = """
WITH d AS (
  SELECT DISTINCT fetch_id, ticker, bar_date, open, high, low, close, adj_close, volume FROM raw_bars
  WHERE close IS NOT NULL AND NOT isnan(close) AND close <> 0
    AND adj_close IS NOT NULL AND NOT isnan(adj_close)
)
SELECT fetch_id, ticker, bar_date, adj_close / close AS factor,
       CASE WHEN isnan(open * (adj_close / close)) THEN NULL ELSE open * (adj_close / close) END AS open,
       CASE WHEN isnan(high * (adj_close / close)) THEN NULL ELSE high * (adj_close / close) END AS high,
       CASE WHEN isnan(low * (adj_close / close)) THEN NULL ELSE low * (adj_close / close) END AS low,
       adj_close AS close, volume
FROM d
"""

CLAMPED_CLOSE_SQL = f"""
WITH d AS (
  SELECT DISTINCT fetch_id, ticker, bar_date, low, high, close FROM raw_bars WHERE {COMPLETE_ROW_SQL}
)
SELECT fetch_id, ticker, bar_date, low, high, close,
       least(greatest(close, low), high) AS clamped_close,
       least(greatest(close, low), high) <> close AS was_clamped
FROM d
"""

INCOMPLETE_BAR_COUNTS_SQL = f"""
WITH d AS (
  SELECT ticker, bar_date, fetch_id,
         max(CASE WHEN {COMPLETE_ROW_SQL} THEN 1 ELSE 0 END) AS ok
  FROM raw_bars GROUP BY 1, 2, 3
)
SELECT ticker AS symbol, CAST(count(*) AS BIGINT) AS raw_rows,
       CAST(sum(1 - ok) AS BIGINT) AS incomplete_rows,
       CAST(count(DISTINCT bar_date) - count(DISTINCT CASE WHEN ok = 1 THEN bar_date END) AS BIGINT) AS dates_lost
FROM d GROUP BY ticker
"""

BAR_COVERAGE_SQL = f"""
WITH clean AS ({CLEAN_BARS_SQL}),
tickers AS (SELECT ticker FROM bar_fetches UNION SELECT ticker FROM raw_bars),
req AS (SELECT ticker, count(*) AS n FROM bar_fetches GROUP BY ticker),
span AS (SELECT symbol, count(*) AS n, min(date) AS first_date, max(date) AS last_date
         FROM clean GROUP BY symbol),
redel AS (SELECT ticker, count(*) AS n FROM (
            SELECT ticker, bar_date FROM raw_bars GROUP BY 1, 2 HAVING count(DISTINCT fetch_id) > 1)
          GROUP BY ticker)
SELECT t.ticker AS symbol, CAST(coalesce(req.n, 0) AS BIGINT) AS requests,
       CAST(coalesce(span.n, 0) AS BIGINT) AS bars, span.first_date, span.last_date,
       CAST(coalesce(redel.n, 0) AS BIGINT) AS redelivered_dates,
       coalesce(span.n, 0) > 0 AS has_bars
FROM tickers t LEFT JOIN req ON req.ticker = t.ticker
LEFT JOIN span ON span.symbol = t.ticker LEFT JOIN redel ON redel.ticker = t.ticker
"""

SELECTED_BARS_SQL = f"""
WITH clean AS ({CLEAN_BARS_SQL})
SELECT c.config_id, b.symbol, b.date, b.open, b.high, b.low, b.close, b.volume
FROM run_configs c JOIN clean b
  ON (c.ticker IS NULL OR c.ticker = b.symbol)
 AND b.date >= c.start_date AND (c.end_date IS NULL OR b.date < c.end_date)
"""


def load_clean_bars(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Merge every download into one adjusted, cleaned bar history per symbol.

    Writes the clean bar table partitioned by symbol, with two reports beside
    it: incomplete rows dropped per ticker and requested tickers left with no
    bars.  Returns the table read back from storage, so later stages start
    from the written copy instead of recomputing the merge.
    """
    raw = read_table(spark, tables_dir, "raw_bars")
    fetches = read_table(spark, tables_dir, "bar_fetches")
    out_path = out_path or work_path(spark, "clean_bars")
    bars = replace_table(rb.clean_bars(raw).select(*rb.BAR_COLUMNS).repartition("symbol"), f"{out_path}/bars")
    rb.incomplete_bar_counts(raw).write.mode("overwrite").parquet(f"{out_path}/incomplete_counts")
    rb.requested_without_bars(raw, fetches, bars) \
        .write.mode("overwrite").parquet(f"{out_path}/requested_without_bars")
    return bars


def adjust_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered bar restated on its split- and dividend-adjusted basis."""
    return rb.adjust_prices(read_table(spark, tables_dir, "raw_bars"))


def clamp_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every complete delivered close forced into its low-high range, flagged."""
    return rb.clamp_close(read_table(spark, tables_dir, "raw_bars"))


def incomplete_bar_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker, rows dropped as incomplete and trading dates left without a bar."""
    return rb.incomplete_bar_counts(read_table(spark, tables_dir, "raw_bars"))


def bar_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean-bar count and date span of every requested or delivered ticker."""
    return rb.bar_coverage(read_table(spark, tables_dir, "raw_bars"),
                           read_table(spark, tables_dir, "bar_fetches"))


def select_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean bars each run setting asks for."""
    bars = rb.clean_bars(read_table(spark, tables_dir, "raw_bars"))
    configs = read_table(spark, tables_dir, "run_configs")
    return select_config_bars(bars.select(*rb.BAR_COLUMNS), configs)
