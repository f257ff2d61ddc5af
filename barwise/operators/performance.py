"""Risk and performance figures of backtest results, one row per series.

Each figure is an aggregate over a series; the running peaks that drawdowns
need are window columns computed first on the same partitioning, so a report
costs one window pass and one aggregation with no extra exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.functions.windows import KEY, TIME, running, series_window

Param = Column | float | int

REPORT_COLUMNS = (
    "strategy_total_return_pct", "strategy_ann_return_pct", "strategy_sharpe", "strategy_calmar",
    "strategy_max_drawdown_pct", "strategy_win_rate_pct", "strategy_ann_volatility_pct",
    "bh_total_return_pct", "bh_ann_return_pct", "bh_sharpe", "bh_max_drawdown_pct",
)


def _lit(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def _agg(v) -> Column:
    """A setting used outside a row-level expression of an aggregation: a
    per-group setting column is constant within the group, so take its first."""
    return F.first(v) if isinstance(v, Column) else F.lit(v)


def annualised_return(x: Column, bars_per_year: Param = 252) -> Column:
    """``prod(1 + x) ** (bars_per_year / n) - 1``; 0 for no values, NULL when
    the product is negative."""
    n = F.count(x)
    growth = F.product(1.0 + x)
    return (F.when(n == 0, F.lit(0.0))
            .when(growth < 0, F.lit(None).cast("double"))
            .otherwise(F.pow(growth, _agg(bars_per_year).cast("double") / n) - 1.0))


def sharpe_ratio(x: Column, risk_free: Param = 0.04, bars_per_year: Param = 252) -> Column:
    """``sqrt(bpy) * mean(x - rf / bpy) / sample std(x)``; 0 for a zero
    deviation, NULL with fewer than 2 values."""
    bpy = _lit(bars_per_year).cast("double")
    sd = F.stddev_samp(x)
    val = F.sqrt(_agg(bars_per_year).cast("double")) * F.avg(x - _lit(risk_free) / bpy) / sd
    return F.when(F.count(x) < 2, F.lit(None).cast("double")).when(sd == 0, F.lit(0.0)).otherwise(val)


def win_rate(x: Column) -> Column:
    """Positive values over non-zero values; NULL when all are zero."""
    return F.try_divide(F.count_if(x > 0).cast("double"), F.count_if(x != 0).cast("double"))


def annualised_volatility(x: Column, bars_per_year: Param = 252) -> Column:
    return F.stddev_samp(x) * F.sqrt(_agg(bars_per_year).cast("double"))


def with_drawdown_fractions(df: DataFrame, keys: Sequence[str] = (KEY,)) -> DataFrame:
    """Drawdown fractions of both curves from their running peaks."""
    w = running(series_window(keys))
    return df.withColumns({
        "__dd_s": (F.col("equity_curve") - F.max("equity_curve").over(w)) / F.max("equity_curve").over(w),
        "__dd_b": (F.col("buy_hold_curve") - F.max("buy_hold_curve").over(w)) / F.max("buy_hold_curve").over(w),
    })


def performance_figures(results: DataFrame, keys: Sequence[str] = (KEY,), *,
                        capital: Param = 10_000.0, risk_free: Param = 0.04,
                        bars_per_year: Param = 252, params: Sequence[str] = ()) -> DataFrame:
    """Unrounded strategy and buy-and-hold figures per series.

    ``params`` names per-group setting columns (constant within a group) to
    carry through; ``capital``, ``risk_free`` and ``bars_per_year`` may refer
    to them as Columns.
    """
    df = with_drawdown_fractions(results, keys)
    r = F.col("strategy_return")
    b = F.col("return_1d")
    carried = [F.first(p).alias(p) for p in params]
    agg = df.groupBy(*keys).agg(
        *carried,
        F.max_by("equity_curve", TIME).alias("__last_equity"),
        F.max_by("buy_hold_curve", TIME).alias("__last_bh"),
        F.count(F.lit(1)).alias("bars"),
        annualised_return(r, bars_per_year).alias("strategy_ann_return"),
        annualised_return(b, bars_per_year).alias("bh_ann_return"),
        sharpe_ratio(r, risk_free, bars_per_year).alias("strategy_sharpe"),
        sharpe_ratio(b, risk_free, bars_per_year).alias("bh_sharpe"),
        F.min("__dd_s").alias("strategy_max_drawdown"),
        F.min("__dd_b").alias("bh_max_drawdown"),
        win_rate(r).alias("win_rate"),
        annualised_volatility(r, bars_per_year).alias("ann_volatility"),
    )
    cap = _lit(capital)
    calmar = F.when(F.col("strategy_max_drawdown") != 0,
                    F.col("strategy_ann_return") / F.abs(F.col("strategy_max_drawdown")))
    return (agg.withColumn("strategy_total_return", F.col("__last_equity") / cap - 1.0)
            .withColumn("bh_total_return", F.col("__last_bh") / cap - 1.0)
            .withColumn("calmar", calmar)
            .drop("__last_equity", "__last_bh"))


def performance_report(results: DataFrame, keys: Sequence[str] = (KEY,), **kw) -> DataFrame:
    """The eleven published figures, rounded half-to-even as published:
    percentages to 2 decimals, Sharpe and Calmar to 3."""
    f = performance_figures(results, keys, **kw)

    def pct(c: str) -> Column:
        return F.bround(F.col(c) * 100.0, 2)

    return f.select(
        *keys,
        pct("strategy_total_return").alias("strategy_total_return_pct"),
        pct("strategy_ann_return").alias("strategy_ann_return_pct"),
        F.bround("strategy_sharpe", 3).alias("strategy_sharpe"),
        F.bround("calmar", 3).alias("strategy_calmar"),
        pct("strategy_max_drawdown").alias("strategy_max_drawdown_pct"),
        pct("win_rate").alias("strategy_win_rate_pct"),
        pct("ann_volatility").alias("strategy_ann_volatility_pct"),
        pct("bh_total_return").alias("bh_total_return_pct"),
        pct("bh_ann_return").alias("bh_ann_return_pct"),
        F.bround("bh_sharpe", 3).alias("bh_sharpe"),
        pct("bh_max_drawdown").alias("bh_max_drawdown_pct"),
    )
