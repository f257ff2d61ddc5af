"""Technical indicators over each symbol's clean bar series.

Every function takes a DataFrame with ``symbol, date`` and the bar columns
and returns it with indicator columns appended.  All of them are window
expressions over ``partitionBy(symbol).orderBy(date)``; Catalyst merges the
windows that share a spec, so a whole feature table is one hash exchange on
the symbol followed by sorts and window operators.  Clean bars are unique per
``(symbol, date)``, so a series holds at most one row per trading day and
the per-symbol partitions stay small however many symbols or downloads the
tables hold.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.functions.windows import (KEY, Step, deviation_steps, drop_helpers, drop_parts, ema, emas, in_step, log_ratio,
                                       longer_deviations, longer_sums, new_stage, ratio, running, series_window, smoothed_window,
                                       sum_steps, with_positions)

SQRT_252 = math.sqrt(252.0)

# The twelve indicators of the feature table, in table order.
INDICATOR_COLUMNS = (
    "return_1d", "return_5d", "return_21d", "vol_21d", "vol_63d", "vol_ratio",
    "rsi_14", "roc_10", "sma_ratio_50_200", "price_to_sma50", "macd_hist", "volume_zscore",
)
TARGET_COLUMNS = ("target_return", "target_label")
FEATURE_TABLE_COLUMNS = ("symbol", "date", "open", "high", "low", "close", "volume",
                         *INDICATOR_COLUMNS, *TARGET_COLUMNS)
FEATURE_TABLE_SCHEMA = ", ".join(
    f"{c} " + {"symbol": "string", "date": "date", "volume": "long", "target_label": "int"}.get(c, "double")
    for c in FEATURE_TABLE_COLUMNS)


def log_returns(df: DataFrame, horizons=(1, 5, 21), price: str = "close", keys: Sequence[str] = (KEY,)) -> DataFrame:
    """``return_{h}d = ln(close / close h bars earlier)``; NULL for the first h bars."""
    w = series_window(keys)
    return df.withColumns({f"return_{h}d": log_ratio(F.col(price), F.lag(price, h).over(w))
                           for h in horizons})


def rolling_volatility(df: DataFrame, windows=(21, 63), returns: str = "return_1d",
                       bars_per_year: int = 252, keys: Sequence[str] = (KEY,)) -> DataFrame:
    """Annualised sample standard deviation of daily returns over n bars.

    Needs ``return_1d``; NULL until n returns exist (zero-based row n).
    """
    scale = math.sqrt(bars_per_year)
    df = longer_deviations(df, returns, {n: f"vol_{n}d" for n in windows}, series_window(keys))
    return df.withColumns({f"vol_{n}d": F.col(f"vol_{n}d") * scale for n in windows})


def volatility_ratio(df: DataFrame) -> DataFrame:
    """``vol_ratio = vol_21d / vol_63d``; NULL when the long volatility is 0."""
    return df.withColumn("vol_ratio", ratio(F.col("vol_21d"), F.col("vol_63d")))


def rsi(df: DataFrame, period: int = 14, price: str = "close", out: str | None = None,
        keep_helpers: bool = False, keys: Sequence[str] = (KEY,)) -> DataFrame:
    """Relative strength index smoothed from the first price change.

    Gains and losses of the close difference are each smoothed with
    ``alpha = 1 / period`` (seeded with the first difference) and are NULL
    until ``period`` values have entered.  ``rsi = 100 * gain / (gain + loss)``:
    100 with gains only, NULL before the first price change.  An unchanged
    close shrinks both averages alike, so the value of the last change holds
    however long the close stays flat.
    """
    out = out or f"rsi_{period}"
    df = _changes(df, price, out, keys)
    df = emas(df, _change_averages(out, period), keys=keys)
    df = _rsi_value(df, period, out, keys)
    return df if keep_helpers else drop_helpers(df)


def _changes(df: DataFrame, price: str, out: str, keys: Sequence[str]) -> DataFrame:
    """Gain and loss of each bar against the one before it."""
    diff = F.col(price) - F.lag(price, 1).over(series_window(keys))
    return df.withColumns({f"__{out}_gain": F.when(diff.isNotNull(), F.greatest(diff, F.lit(0.0))),
                           f"__{out}_loss": F.when(diff.isNotNull(), F.greatest(-diff, F.lit(0.0)))})


def _change_averages(out: str, period: int) -> dict:
    return {f"__{out}_{c}_s": (f"__{out}_{c}", 1.0 / period, 0) for c in ("gain", "loss")}


def _rsi_value(df: DataFrame, period: int, out: str, keys: Sequence[str]) -> DataFrame:
    g, l = f"__{out}_gain", f"__{out}_loss"
    gain, loss = F.col(g + "_s"), F.col(l + "_s")
    value = F.when((loss == 0) & (gain > 0), F.lit(100.0)).otherwise(ratio(gain * 100.0, gain + loss))
    at_change = F.when(F.col(g) + F.col(l) > 0, value)
    so_far = running(smoothed_window(1.0 / period, keys))
    df = df.withColumn(out, F.when(F.count(g).over(so_far) >= period, F.last(at_change, ignorenulls=True).over(so_far)))
    return df.drop(g, l, g + "_s", l + "_s")


def rate_of_change(df: DataFrame, n: int = 10, price: str = "close", keys: Sequence[str] = (KEY,)) -> DataFrame:
    """``roc_n = 100 * (close / close n bars earlier - 1)``."""
    w = series_window(keys)
    return df.withColumn(f"roc_{n}", (ratio(F.col(price), F.lag(price, n).over(w)) - 1.0) * 100.0)


def moving_averages(df: DataFrame, windows=(50, 200), price: str = "close",
                    keys: Sequence[str] = (KEY,)) -> DataFrame:
    """Simple moving averages of the close; NULL until n bars exist."""
    df = longer_sums(df, price, {n: f"sma_{n}" for n in windows}, series_window(keys))
    return df.withColumns({f"sma_{n}": F.col(f"sma_{n}") / n for n in windows})


def sma_ratio(df: DataFrame) -> DataFrame:
    """Golden-cross level ``sma_50 / sma_200`` (needs :func:`moving_averages`)."""
    return df.withColumn("sma_ratio_50_200", ratio(F.col("sma_50"), F.col("sma_200")))


def price_to_sma(df: DataFrame, price: str = "close") -> DataFrame:
    """``close / sma_50`` (needs :func:`moving_averages`)."""
    return df.withColumn("price_to_sma50", ratio(F.col(price), F.col("sma_50")))


def ema_of_close(df: DataFrame, span: int = 12, price: str = "close") -> DataFrame:
    """Exponential moving average of the close, seeded with the first close."""
    return drop_helpers(ema(df, price, f"ema_{span}", span=span))


def macd(df: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9,
         price: str = "close", keep_helpers: bool = False,
         keys: Sequence[str] = (KEY,)) -> DataFrame:
    """MACD line (EMA fast - EMA slow), its EMA signal line and the histogram.

    No warm-up mask: all three are 0 at the first bar.
    """
    df = emas(df, _trend_averages(fast, slow, price), keys=keys)
    df = _macd_lines(df, signal, keys)
    return df if keep_helpers else drop_helpers(df)


def _trend_averages(fast: int, slow: int, price: str) -> dict:
    return {"__ema_fast": (price, 2.0 / (fast + 1.0), 0), "__ema_slow": (price, 2.0 / (slow + 1.0), 0)}


def _macd_lines(df: DataFrame, signal: int, keys: Sequence[str]) -> DataFrame:
    df = df.withColumn("macd_line", F.col("__ema_fast") - F.col("__ema_slow")).drop("__ema_fast", "__ema_slow")
    df = ema(df, "macd_line", "macd_signal", span=signal, keys=keys)
    return df.withColumn("macd_hist", F.col("macd_line") - F.col("macd_signal"))


def volume_zscore(df: DataFrame, n: int = 21, volume: str = "volume",
                  keys: Sequence[str] = (KEY,)) -> DataFrame:
    """``(volume - mean) / sample std`` over the current bar and the n-1 before.

    NULL for the first n-1 bars and when all n volumes are equal.
    """
    df = in_step(df.withColumn("__volume", F.col(volume).cast("double")), *_volume_steps(n, keys))
    return drop_parts(_volume_zscore(df))


def _volume_steps(n: int, keys: Sequence[str]) -> tuple[list[Step], list[Step]]:
    """Sum and deviation of ``__volume``; the sum of whole numbers is exact, so their mean is too."""
    w = series_window(keys)
    total, mean = sum_steps("__volume", {n: "__volume_mean"}, w, first=7), lambda df: df.withColumn("__volume_mean", F.col("__volume_mean") / n)
    return [*total, mean], deviation_steps("__volume", {n: "__volume_std"}, w)


def _volume_zscore(df: DataFrame) -> DataFrame:
    z = ratio(F.col("__volume") - F.col("__volume_mean"), F.col("__volume_std"))
    return df.withColumn("volume_zscore", z).drop("__volume", "__volume_mean", "__volume_std")


def forward_target(df: DataFrame, horizon: int = 5, price: str = "close",
                   keys: Sequence[str] = (KEY,)) -> DataFrame:
    """``target_return = ln(close h bars later / close)`` and its up label.

    ``target_label`` is 1 when the return is positive, else 0 (also when it
    is NULL at the end of the series).
    """
    w = series_window(keys)
    r = log_ratio(F.lead(price, horizon).over(w), F.col(price))
    return (df.withColumn("target_return", r)
            .withColumn("target_label", F.when(F.col("target_return") > 0, 1).otherwise(0).cast("int")))


def all_indicators(bars: DataFrame, horizon: int = 5, keys: Sequence[str] = (KEY,), split: bool = False) -> DataFrame:
    """Every indicator and the forward target on whole series (no row drop).

    The date-ordered windows come first, share one sort and are taken in step, so
    that few passes serve all of them; the averages behind RSI and MACD follow
    together on the shared EMA block order, which costs one more sort, and with ``split`` a stage of their own.
    """
    w = series_window(keys)
    df = with_positions(bars.withColumn("__volume", F.col("volume").cast("double")), keys)
    df = log_returns(df, keys=keys)
    df = rate_of_change(df, keys=keys)
    df = _changes(df, "close", "rsi_14", keys)
    df = forward_target(df, horizon, keys=keys)
    df = in_step(df, sum_steps("close", {50: "sma_50", 200: "sma_200"}, w), *_volume_steps(21, keys),
                 [lambda df: df, *deviation_steps("return_1d", {21: "vol_21d", 63: "vol_63d"}, w)])
    df = drop_parts(_volume_zscore(df)).withColumns(
        {f"sma_{n}": F.col(f"sma_{n}") / n for n in (50, 200)} | {f"vol_{n}d": F.col(f"vol_{n}d") * SQRT_252 for n in (21, 63)})
    df = volatility_ratio(price_to_sma(sma_ratio(df)).drop("sma_50", "sma_200"))
    df = emas(new_stage(df, keys) if split else df, _change_averages("rsi_14", 14) | _trend_averages(12, 26, "close"), keys=keys)
    df = _rsi_value(df, 14, "rsi_14", keys)
    return drop_helpers(_macd_lines(df, 9, keys))


def build_features(bars: DataFrame, horizon: int = 5, keys: Sequence[str] = (KEY,), split: bool = False) -> DataFrame:
    """The complete-row feature table regimes and models train on.

    Indicators are computed on each whole series first, then every row with
    a NULL column is dropped, so the smoothed columns have seen the dropped
    warm-up bars.  A series of n bars without interior gaps keeps n - 204 rows.
    Keys besides the symbol come first.
    """
    more = [k for k in keys if k not in FEATURE_TABLE_COLUMNS]
    return all_indicators(bars, horizon, keys, split).select(*more, *FEATURE_TABLE_COLUMNS).dropna()


def feature_columns(df: DataFrame) -> list[str]:
    """Feature names of a table: everything but keys, OHLCV and targets."""
    skip = {"symbol", "date", "open", "high", "low", "close", "volume", *TARGET_COLUMNS}
    return [c for c in df.columns if c not in skip]
