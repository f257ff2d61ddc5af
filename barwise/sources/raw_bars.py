"""Vendor downloads to clean daily bars.

A vendor table holds one row per bar per download.  The same
``(ticker, bar_date)`` arrives in many downloads with overlapping ranges and
possibly restated values, some rows are exact copies, and some fields are
NULL or NaN.  The operators here reduce that to one split- and
dividend-adjusted bar per symbol and day, keeping the latest complete
delivery.

Scale notes: the choice of delivery is a grouped ``max`` over a struct that
orders by ``(fetched_at, fetch_id)``.  It aggregates partially before the
shuffle, so a heavily re-downloaded symbol (the benchmark) is reduced to at
most one row per bar and map task before it moves.  No step windows or
collects over raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.functions.windows import nan_to_null, ratio, spread_by_key

RAW_COLUMNS = ("fetch_id", "ticker", "bar_date", "open", "high", "low", "close",
               "adj_close", "volume", "fetched_at")
PRICE_COLUMNS = ("open", "high", "low", "close", "adj_close")
BAR_COLUMNS = ("symbol", "date", "open", "high", "low", "close", "volume")


def require_columns(df: DataFrame, columns, what: str = "input") -> None:
    """Fail when the plan is built if a required column is missing."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required column(s): {', '.join(missing)}")


def is_complete() -> F.Column:
    """A delivered row is usable when every price and the volume are numbers
    (non-NULL, not NaN) and the raw close is not 0."""
    cond = F.col("volume").isNotNull() & (F.col("close") != 0)
    for c in PRICE_COLUMNS:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return F.coalesce(cond, F.lit(False))


def raw_rows(raw: DataFrame) -> DataFrame:
    """Project the vendor columns the cleaning needs (pruned at the scan)."""
    require_columns(raw, RAW_COLUMNS, "raw bars")
    return raw.select(*RAW_COLUMNS)


def distinct_rows(raw: DataFrame) -> DataFrame:
    """Delivered rows with exact copies counted once.

    Rows equal in ``(fetch_id, bar_date)`` are copies, so those two columns
    identify a delivered row.
    """
    return raw_rows(raw).dropDuplicates(["fetch_id", "bar_date"])


def adjust_prices(raw: DataFrame) -> DataFrame:
    """Restate open, high, low and close on the adjusted basis.

    ``factor = adj_close / close``; open, high and low are multiplied by it and
    close becomes ``adj_close``.  Volume is not adjusted.  Only rows whose
    close and adjusted close are numbers and whose close is not 0 are kept;
    NaN prices come out as NULL.  No clamping, no choice between downloads.
    """
    rows = distinct_rows(raw)
    usable = (F.col("close").isNotNull() & ~F.isnan("close") & (F.col("close") != 0)
              & F.col("adj_close").isNotNull() & ~F.isnan("adj_close"))
    factor = F.col("adj_close") / F.col("close")
    return (rows.where(usable)
            .select("fetch_id", "ticker", "bar_date",
                    factor.alias("factor"),
                    nan_to_null(F.col("open") * factor).alias("open"),
                    nan_to_null(F.col("high") * factor).alias("high"),
                    nan_to_null(F.col("low") * factor).alias("low"),
                    F.col("adj_close").alias("close"),
                    "volume"))


def clamp_close(raw: DataFrame) -> DataFrame:
    """Force each complete delivered close into its bar's [low, high] range.

    Works on unadjusted prices and flags the rows that needed it.  When
    ``low > high`` the result is ``high``.
    """
    rows = distinct_rows(raw).where(is_complete())
    clamped = F.least(F.greatest(F.col("close"), F.col("low")), F.col("high"))
    return rows.select("fetch_id", "ticker", "bar_date", "low", "high", "close",
                       clamped.alias("clamped_close"),
                       (clamped != F.col("close")).alias("was_clamped"))


def latest_complete_delivery(raw: DataFrame) -> DataFrame:
    """The complete row with the latest ``fetched_at`` per ``(ticker, bar_date)``;
    ties go to the larger ``fetch_id``.

    Keeps the provenance columns ``fetched_at`` and ``fetch_id`` so that the
    result can be merged again with later deliveries (see the bar store).
    """
    rows = raw_rows(raw).where(is_complete())
    best = F.max(F.struct("fetched_at", "fetch_id", "open", "high", "low", "close",
                          "adj_close", "volume")).alias("b")
    return (rows.groupBy("ticker", "bar_date").agg(best)
            .select(F.col("ticker").alias("symbol"), F.col("bar_date").alias("date"), "b.*"))


def restate(best: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Adjust a chosen delivery and clamp its close into the adjusted range.

    The columns ``keep`` are carried along unchanged.
    """
    factor = F.col("adj_close") / F.col("close")
    low = F.col("low") * factor
    high = F.col("high") * factor
    return best.select(
        "symbol", "date",
        (F.col("open") * factor).alias("open"),
        high.alias("high"),
        low.alias("low"),
        F.least(F.greatest(F.col("adj_close"), low), high).alias("close"),
        F.col("volume").cast("bigint").alias("volume"),
        *keep,
    )


def clean_bars(raw: DataFrame) -> DataFrame:
    """One adjusted, clamped bar per symbol and date from all downloads.

    Dates outside a requested range and non-trading days are kept as
    delivered.  The result is unique on ``(symbol, date)``.
    """
    return restate(latest_complete_delivery(raw))


def incomplete_bar_counts(raw: DataFrame) -> DataFrame:
    """Per ticker: distinct delivered rows, those dropped as incomplete, and
    dates for which no delivered row is complete.

    Hardly any rows are copies, so each task keeps nearly all it reads in memory. The rows
    are spread by bar once, for both steps, into parts that Spark does not merge.
    """
    rows = (spread_by_key(raw_rows(raw).select("ticker", "bar_date", "fetch_id", is_complete().cast("int").alias("ok")),
                          ("ticker", "bar_date"))
            .groupBy("ticker", "bar_date", "fetch_id").agg(F.max("ok").alias("ok")))
    per_date = (rows.groupBy("ticker", "bar_date")
                .agg(F.count(F.lit(1)).alias("n"),
                     F.sum(1 - F.col("ok")).alias("bad"),
                     F.max("ok").alias("any_ok")))
    return (per_date.groupBy("ticker")
            .agg(F.sum("n").cast("bigint").alias("raw_rows"),
                 F.sum("bad").cast("bigint").alias("incomplete_rows"),
                 F.sum(1 - F.col("any_ok")).cast("bigint").alias("dates_lost"))
            .withColumnRenamed("ticker", "symbol"))


def bar_coverage(raw: DataFrame, fetches: DataFrame, bars: DataFrame | None = None) -> DataFrame:
    """Clean-bar coverage of every requested or delivered ticker.

    ``has_bars`` false is the "no data" condition; it is reported, not raised.
    ``redelivered_dates`` counts dates delivered by more than one download.
    """
    require_columns(fetches, ("fetch_id", "ticker"), "bar fetches")
    bars = clean_bars(raw) if bars is None else bars
    requests = fetches.groupBy(F.col("ticker").alias("symbol")).agg(F.count(F.lit(1)).alias("requests"))
    span = bars.groupBy("symbol").agg(F.count(F.lit(1)).alias("bars"),
                                      F.min("date").alias("first_date"),
                                      F.max("date").alias("last_date"))
    redelivered = (raw_rows(raw).groupBy("ticker", "bar_date")
                   .agg(F.min("fetch_id").alias("lo"), F.max("fetch_id").alias("hi"))
                   .groupBy(F.col("ticker").alias("symbol"))
                   .agg(F.count_if(F.col("lo") != F.col("hi")).alias("redelivered_dates")))
    out = (requests.join(span, "symbol", "full_outer")
           .join(redelivered, "symbol", "full_outer"))
    return out.select(
        "symbol",
        F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests"),
        F.coalesce("bars", F.lit(0)).cast("bigint").alias("bars"),
        "first_date", "last_date",
        F.coalesce("redelivered_dates", F.lit(0)).cast("bigint").alias("redelivered_dates"),
        (F.coalesce("bars", F.lit(0)) > 0).alias("has_bars"),
    )


def requested_without_bars(raw: DataFrame, fetches: DataFrame, bars: DataFrame | None = None) -> DataFrame:
    """Requested tickers that end with no clean bars (an anti join)."""
    bars = clean_bars(raw) if bars is None else bars
    asked = fetches.select(F.col("ticker").alias("symbol")).distinct()
    return asked.join(bars.select("symbol").distinct(), "symbol", "left_anti")
