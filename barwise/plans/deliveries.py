"""Jobs that compare the deliveries of one bar: bad prints set aside, returns free of adjustment seams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise.functions.windows import KEY, TIME, series_window, spread_by_key
from barwise.plans.bars import COMPLETE_ROW_SQL
from barwise.plans.common import read_table, replace_table
from barwise.session import work_path
from barwise.sources import raw_bars as rb

BAD_PRINTS_SQL = f"""
WITH d AS (
  SELECT DISTINCT fetch_id, bar_date, ticker, low, high, close, fetched_at, close > 2 * high OR close < low / 2 AS bad
  FROM raw_bars WHERE {COMPLETE_ROW_SQL}
)
SELECT fetch_id, bar_date, ticker AS symbol, low, high, close,
       fetch_id = (SELECT fetch_id FROM d k WHERE k.ticker = d.ticker AND k.bar_date = d.bar_date
                   ORDER BY fetched_at DESC, fetch_id DESC LIMIT 1) AS was_kept,
       (SELECT fetch_id FROM d k WHERE k.ticker = d.ticker AND k.bar_date = d.bar_date AND NOT k.bad
        ORDER BY fetched_at DESC, fetch_id DESC LIMIT 1) AS replacement_fetch_id
FROM d WHERE bad
"""

SEAM_FREE_HISTORY_SQL = f"""
WITH u AS (
  SELECT DISTINCT fetch_id, ticker AS symbol, bar_date AS date, adj_close, volume, fetched_at
  FROM raw_bars WHERE {COMPLETE_ROW_SQL} AND adj_close > 0
), kept AS (
  SELECT *, lag(date) OVER w AS previous, lag(adj_close) OVER w AS previous_close FROM (
    SELECT * FROM u QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC, fetch_id DESC) = 1)
  WINDOW w AS (PARTITION BY symbol ORDER BY date)
), links AS (
  SELECT k.symbol, k.date, ln(a.adj_close / b.adj_close) AS linked_return
  FROM kept k JOIN u a ON a.symbol = k.symbol AND a.date = k.date
  JOIN u b ON b.symbol = k.symbol AND b.date = k.previous AND b.fetch_id = a.fetch_id
  QUALIFY row_number() OVER (PARTITION BY k.symbol, k.date ORDER BY a.fetched_at DESC, a.fetch_id DESC) = 1
), r AS (
  SELECT k.*, coalesce(linked_return, ln(adj_close / previous_close)) AS return_1d,
         CASE WHEN previous IS NOT NULL THEN linked_return IS NOT NULL END AS linked
  FROM kept k LEFT JOIN links USING (symbol, date)
)
SELECT symbol, date,
       last_value(adj_close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
       * exp(-coalesce(sum(return_1d) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 0))
         AS close,
       CAST(volume AS BIGINT) AS volume, return_1d, linked
FROM r
"""


def is_bad_print() -> Column:
    """A close more than twice the bar's high or less than half its low."""
    return F.coalesce((F.col("close") > 2 * F.col("high")) | (F.col("close") < F.col("low") / 2), F.lit(False))


def bad_prints(raw: DataFrame) -> DataFrame:
    """Complete deliveries that are bad prints, whether cleaning keeps them, and the sound delivery to use instead.

    Each date's deliveries are reduced to the latest and the latest sound one before they
    move; only the bad prints themselves are joined to these.
    """
    rows = rb.raw_rows(raw).where(rb.is_complete())
    order = F.struct("fetched_at", "fetch_id")
    latest = rows.groupBy("ticker", "bar_date").agg(
        F.max(order)["fetch_id"].alias("__kept"), F.max(F.when(~is_bad_print(), order))["fetch_id"].alias("replacement_fetch_id"))
    bad = rows.where(is_bad_print()).dropDuplicates(["fetch_id", "bar_date"])
    return bad.join(latest, ["ticker", "bar_date"]).select(
        "fetch_id", "bar_date", F.col("ticker").alias("symbol"), "low", "high", "close",
        (F.col("fetch_id") == F.col("__kept")).alias("was_kept"), "replacement_fetch_id")


def quarantine_bad_prints(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Set bad prints aside and rebuild the clean bars from the other deliveries.

    Writes the bad prints to ``<out_path>/quarantine`` and the clean bars, partitioned by
    symbol, to ``<out_path>/bars``.
    """
    raw = read_table(spark, tables_dir, "raw_bars")
    out_path = out_path or work_path(spark, "quarantine")
    found = bad_prints(raw)
    found.write.mode("overwrite").parquet(f"{out_path}/quarantine")
    replace_table(rb.clean_bars(raw.where(~is_bad_print())).select(*rb.BAR_COLUMNS).repartition("symbol"), f"{out_path}/bars")
    return spark.read.schema(found.schema).parquet(f"{out_path}/quarantine")


def seam_free_bars(raw: DataFrame) -> DataFrame:
    """Closes and returns per symbol and date that don't jump where differently adjusted downloads meet.

    A return is taken within one download, the latest that holds both the date and the one
    before it (``linked``); only where none does, between the latest rows of both dates.
    Closes are chained backwards from the last one.

    A download's own previous bar is found by a window over that download. The latest of
    these dates is the symbol's previous date exactly if a download links the two, so one
    row per date is left before anything is ordered by symbol.

    Rows are spread by download and then by date, into parts that Spark does not merge, so
    that a task's share stays small in large tables.
    """
    download = Window.partitionBy("ticker", "fetch_id").orderBy("bar_date")
    rows = (rb.distinct_rows(spread_by_key(rb.raw_rows(raw), ("fetch_id",))).where(rb.is_complete() & (F.col("adj_close") > 0))
            .withColumns({"__before": F.lag("bar_date").over(download), "__from": F.lag("adj_close").over(download)}))
    days = spread_by_key(rows, ("ticker", "bar_date")).groupBy(F.col("ticker").alias(KEY), F.col("bar_date").alias(TIME)).agg(
        F.max(F.struct("fetched_at", "fetch_id", "adj_close", "volume")).alias("__kept"),
        F.max(F.when(F.col("__before").isNotNull(),
                     F.struct("__before", "fetched_at", "fetch_id", "adj_close", "__from"))).alias("__link"))
    forward = series_window()
    backward = Window.partitionBy(KEY).orderBy(F.desc(TIME))
    close, previous = F.col("__kept.adj_close"), F.lag(TIME).over(forward)
    days = spread_by_key(days).withColumns({
        "linked": F.when(previous.isNotNull(), F.coalesce(F.col("__link.__before") == previous, F.lit(False))),
        "__previous_close": F.lag(close).over(forward)})
    days = days.withColumn("return_1d", F.when(F.col("linked"), F.log(F.col("__link.adj_close") / F.col("__link.__from")))
                           .otherwise(F.log(close / F.col("__previous_close"))))
    later = F.sum("return_1d").over(backward.rowsBetween(Window.unboundedPreceding, -1))
    last = F.first(close).over(backward.rowsBetween(Window.unboundedPreceding, 0))
    return days.select(KEY, TIME, (last * F.exp(-F.coalesce(later, F.lit(0.0)))).alias("close"),
                       F.col("__kept.volume").cast("bigint").alias("volume"), "return_1d", "linked")


def seam_free_history(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Each symbol's adjusted history without false jumps between downloads.

    Writes the history, partitioned by symbol, to ``<out_path>/history`` and the number of
    dates that no download links to the one before to ``<out_path>/unlinked``.
    """
    out_path = out_path or work_path(spark, "seam-free")
    stored = replace_table(seam_free_bars(read_table(spark, tables_dir, "raw_bars")), f"{out_path}/history")
    (stored.groupBy(KEY).agg(F.count_if(~F.col("linked")).alias("unlinked_dates"))
     .write.mode("overwrite").parquet(f"{out_path}/unlinked"))
    return stored
