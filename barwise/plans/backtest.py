"""Positions-to-metrics backtest jobs on rule-based stand-in signals.

Regime labels and trade signals normally come from fitted models.  These
jobs replace them with simple price rules, so every downstream step
(positions, costs, returns, equity, drawdowns, risk figures) has a fixed,
checkable result:

* ``return_1d = ln(close / previous close)``
* regime: with ``x = close / close 21 bars earlier``, Bull above 1.015, Bear
  below 0.985, else Sideways
* signal: with ``y = close / close 5 bars earlier``, 1 above 1.002, -1 below
  0.998, else 0; NULL where ``volume % 17 = 0``, which exercises forward fill
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.functions.windows import log_ratio, ratio, series_window
from barwise.operators import performance as perf
from barwise.operators import positions as pos
from barwise.plans.bars import CLEAN_BARS_SQL
from barwise.plans.common import load_bars, read_table, replace_table
from barwise.session import checkpoint_root, work_path
from barwise.sources.run_configs import normalised_configs, select_bars

RESULT_COLUMNS = ("symbol", "date", "return_1d", "regime_label", "signal", "confirmed_signal",
                  "position", "trade_cost", "strategy_return", "equity_curve", "buy_hold_curve")


def stand_ins(bars: DataFrame) -> DataFrame:
    """Rule-based regime labels and signals on each whole series."""
    w = series_window()
    x = ratio(F.col("close"), F.lag("close", 21).over(w))
    y = ratio(F.col("close"), F.lag("close", 5).over(w))
    regime = (F.when(x.isNull(), F.lit(None).cast("string"))
              .when(x > 1.015, "Bull").when(x < 0.985, "Bear").otherwise("Sideways"))
    signal = (F.when(y.isNull() | (F.col("volume") % 17 == 0), F.lit(None).cast("int"))
              .when(y > 1.002, 1).when(y < 0.998, -1).otherwise(0))
    return bars.withColumns({
        "return_1d": log_ratio(F.col("close"), F.lag("close", 1).over(w)),
        "regime_label": regime,
        "signal": signal.cast("int"),
    })


def stand_in_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stand-in signals through the default backtest, every column kept."""
    return pos.backtest(stand_ins(load_bars(spark, tables_dir)))


# --- oracle SQL ------------------------------------------------------------

STAND_IN_RESULTS_SQL = f"""
WITH clean AS ({CLEAN_BARS_SQL}),
s AS (
  SELECT symbol, date, close, volume,
         CASE WHEN close / NULLIF(lag(close) OVER w, 0) > 0 THEN ln(close / NULLIF(lag(close) OVER w, 0)) END AS return_1d,
         close / NULLIF(lag(close, 21) OVER w, 0) AS x,
         close / NULLIF(lag(close, 5) OVER w, 0) AS y
  FROM clean WINDOW w AS (PARTITION BY symbol ORDER BY date)
),
st AS (
  SELECT symbol, date, return_1d,
         CASE WHEN x IS NULL THEN NULL WHEN x > 1.015 THEN 'Bull' WHEN x < 0.985 THEN 'Bear' ELSE 'Sideways' END AS regime_label,
         CAST(CASE WHEN y IS NULL OR volume % 17 = 0 THEN NULL WHEN y > 1.002 THEN 1 WHEN y < 0.998 THEN -1 ELSE 0 END AS INTEGER) AS signal
  FROM s
),
f AS (
  SELECT *, last_value(signal IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY date ROWS UNBOUNDED PRECEDING) AS filled_signal
  FROM st
),
c AS (
  SELECT *,
         CAST(CASE WHEN filled_signal = lag(filled_signal) OVER (PARTITION BY symbol ORDER BY date) THEN filled_signal ELSE 0 END AS INTEGER) AS confirmed_signal,
         CAST(CASE regime_label WHEN 'Bull' THEN 1.0 WHEN 'Sideways' THEN 0.5 WHEN 'Bear' THEN 0.0 ELSE 0.0 END AS DOUBLE) AS regime_factor
  FROM f
),
p AS (
  SELECT *, coalesce(greatest(confirmed_signal * regime_factor, CAST(0 AS DOUBLE)), CAST(0 AS DOUBLE)) AS position_long,
            coalesce(confirmed_signal * regime_factor, CAST(0 AS DOUBLE)) AS position_short
  FROM c
),
o AS (
  SELECT *, position_long AS position_before,
         CASE WHEN regime_label = 'Bear' THEN CAST(0 AS DOUBLE) ELSE position_long END AS position
  FROM p
),
tc AS (
  SELECT *, coalesce(abs(position - lag(position) OVER (PARTITION BY symbol ORDER BY date)) * CAST(0.001 AS DOUBLE), CAST(0 AS DOUBLE)) AS trade_cost
  FROM o
),
sr AS (
  SELECT *, coalesce(lag(position) OVER w * return_1d - coalesce(lag(trade_cost) OVER w, CAST(0 AS DOUBLE)), CAST(0 AS DOUBLE)) AS strategy_return
  FROM tc WINDOW w AS (PARTITION BY symbol ORDER BY date)
)
SELECT *,
       10000 * product(1 + strategy_return) OVER w AS equity_curve,
       10000 * product(1 + coalesce(return_1d, 0)) OVER w AS buy_hold_curve
FROM sr WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS UNBOUNDED PRECEDING)
"""

BACKTEST_RESULTS_SQL = f"SELECT {', '.join(RESULT_COLUMNS)} FROM ({STAND_IN_RESULTS_SQL})"
FORWARD_FILL_SQL = f"SELECT symbol, date, signal, filled_signal FROM ({STAND_IN_RESULTS_SQL})"
CONFIRMED_SIGNAL_SQL = f"SELECT symbol, date, filled_signal, confirmed_signal FROM ({STAND_IN_RESULTS_SQL})"
REGIME_ALLOCATION_SQL = f"SELECT symbol, date, regime_label, regime_factor FROM ({STAND_IN_RESULTS_SQL})"
POSITIONS_SQL = f"""SELECT symbol, date, confirmed_signal, regime_factor, position_long, position_short
FROM ({STAND_IN_RESULTS_SQL})"""
POSITION_DISTRIBUTION_SQL = f"""SELECT symbol, position_long AS position, count(*) AS bars
FROM ({STAND_IN_RESULTS_SQL}) GROUP BY 1, 2"""
BEAR_OVERRIDE_SQL = f"SELECT symbol, date, regime_label, position_before, position FROM ({STAND_IN_RESULTS_SQL})"
TRANSACTION_COSTS_SQL = f"SELECT symbol, date, position, trade_cost FROM ({STAND_IN_RESULTS_SQL})"
TOTAL_COSTS_SQL = f"""SELECT symbol, sum(trade_cost) AS total_cost, count(*) FILTER (WHERE trade_cost > 0) AS trades
FROM ({STAND_IN_RESULTS_SQL}) GROUP BY 1"""
STRATEGY_RETURNS_SQL = f"""SELECT symbol, date, return_1d, position, trade_cost, strategy_return
FROM ({STAND_IN_RESULTS_SQL})"""
EQUITY_CURVE_SQL = f"SELECT symbol, date, equity_curve FROM ({STAND_IN_RESULTS_SQL})"
BUY_HOLD_CURVE_SQL = f"SELECT symbol, date, buy_hold_curve FROM ({STAND_IN_RESULTS_SQL})"
DRAWDOWN_SERIES_SQL = f"""
SELECT symbol, date,
  100 * (equity_curve - max(equity_curve) OVER w) / max(equity_curve) OVER w AS strategy_drawdown_pct,
  100 * (buy_hold_curve - max(buy_hold_curve) OVER w) / max(buy_hold_curve) OVER w AS bh_drawdown_pct
FROM ({STAND_IN_RESULTS_SQL}) WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS UNBOUNDED PRECEDING)
"""
ROLLING_SHARPE_SQL = f"""
SELECT symbol, date,
  CASE WHEN count(strategy_return) OVER w = 63
       THEN avg(strategy_return) OVER w / NULLIF(stddev_samp(strategy_return) OVER w, 0) * sqrt(252) END AS rolling_sharpe
FROM ({STAND_IN_RESULTS_SQL}) WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 62 PRECEDING AND CURRENT ROW)
"""

# Unrounded per-symbol figures, shared by the figure queries and the report.
FIGURES_SQL = f"""
WITH res AS (
  SELECT *,
    (equity_curve - max(equity_curve) OVER w) / max(equity_curve) OVER w AS dd_s,
    (buy_hold_curve - max(buy_hold_curve) OVER w) / max(buy_hold_curve) OVER w AS dd_b
  FROM ({STAND_IN_RESULTS_SQL}) WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS UNBOUNDED PRECEDING)
), a AS (
  SELECT symbol,
    arg_max(equity_curve, date) / 10000 - 1 AS strategy_total_return,
    arg_max(buy_hold_curve, date) / 10000 - 1 AS bh_total_return,
    CASE WHEN count(strategy_return) = 0 THEN 0.0 WHEN product(1 + strategy_return) < 0 THEN NULL
         ELSE pow(product(1 + strategy_return), CAST(252 AS DOUBLE) / count(strategy_return)) - 1 END AS strategy_ann_return,
    CASE WHEN count(return_1d) = 0 THEN 0.0 WHEN product(1 + return_1d) < 0 THEN NULL
         ELSE pow(product(1 + return_1d), CAST(252 AS DOUBLE) / count(return_1d)) - 1 END AS bh_ann_return,
    CASE WHEN count(strategy_return) < 2 THEN NULL WHEN stddev_samp(strategy_return) = 0 THEN 0.0
         ELSE sqrt(CAST(252 AS DOUBLE)) * avg(strategy_return - CAST(0.04 AS DOUBLE) / 252) / stddev_samp(strategy_return) END AS strategy_sharpe,
    CASE WHEN count(return_1d) < 2 THEN NULL WHEN stddev_samp(return_1d) = 0 THEN 0.0
         ELSE sqrt(CAST(252 AS DOUBLE)) * avg(return_1d - CAST(0.04 AS DOUBLE) / 252) / stddev_samp(return_1d) END AS bh_sharpe,
    min(dd_s) AS strategy_max_drawdown,
    min(dd_b) AS bh_max_drawdown,
    CAST(count(*) FILTER (WHERE strategy_return > 0) AS DOUBLE)
      / NULLIF(count(*) FILTER (WHERE strategy_return <> 0), 0) AS win_rate,
    stddev_samp(strategy_return) * sqrt(CAST(252 AS DOUBLE)) AS ann_volatility
  FROM res GROUP BY symbol
)
SELECT *, CASE WHEN strategy_max_drawdown <> 0 THEN strategy_ann_return / abs(strategy_max_drawdown) END AS calmar
FROM a
"""

TOTAL_RETURN_SQL = f"SELECT symbol, strategy_total_return, bh_total_return FROM ({FIGURES_SQL})"
ANNUALISED_RETURN_SQL = f"""SELECT symbol, strategy_ann_return, bh_ann_return FROM ({FIGURES_SQL})"""
SHARPE_RATIO_SQL = f"SELECT symbol, strategy_sharpe, bh_sharpe FROM ({FIGURES_SQL})"
MAX_DRAWDOWN_SQL = f"SELECT symbol, strategy_max_drawdown, bh_max_drawdown FROM ({FIGURES_SQL})"
CALMAR_RATIO_SQL = f"SELECT symbol, calmar FROM ({FIGURES_SQL})"
WIN_RATE_SQL = f"SELECT symbol, win_rate FROM ({FIGURES_SQL})"
ANNUALISED_VOLATILITY_SQL = f"SELECT symbol, ann_volatility FROM ({FIGURES_SQL})"
PERFORMANCE_REPORT_SQL = f"""
SELECT symbol,
  round_even(strategy_total_return * 100, 2) AS strategy_total_return_pct,
  round_even(strategy_ann_return * 100, 2) AS strategy_ann_return_pct,
  round_even(strategy_sharpe, 3) AS strategy_sharpe,
  round_even(calmar, 3) AS strategy_calmar,
  round_even(strategy_max_drawdown * 100, 2) AS strategy_max_drawdown_pct,
  round_even(win_rate * 100, 2) AS strategy_win_rate_pct,
  round_even(ann_volatility * 100, 2) AS strategy_ann_volatility_pct,
  round_even(bh_total_return * 100, 2) AS bh_total_return_pct,
  round_even(bh_ann_return * 100, 2) AS bh_ann_return_pct,
  round_even(bh_sharpe, 3) AS bh_sharpe,
  round_even(bh_max_drawdown * 100, 2) AS bh_max_drawdown_pct
FROM ({FIGURES_SQL})
"""

BUY_HOLD_SUMMARY_SQL = f"""
WITH clean AS ({CLEAN_BARS_SQL}),
r AS (
  SELECT symbol, date,
         CASE WHEN close / NULLIF(lag(close) OVER w, 0) > 0 THEN ln(close / NULLIF(lag(close) OVER w, 0)) END AS return_1d
  FROM clean WINDOW w AS (PARTITION BY symbol ORDER BY date)
), c AS (
  SELECT *, 10000 * product(1 + coalesce(return_1d, 0)) OVER w AS curve
  FROM r WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS UNBOUNDED PRECEDING)
), d AS (
  SELECT *, (curve - max(curve) OVER w) / max(curve) OVER w AS dd
  FROM c WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS UNBOUNDED PRECEDING)
)
SELECT symbol, count(*) AS bars,
  product(1 + coalesce(return_1d, 0)) - 1 AS total_return,
  CASE WHEN count(return_1d) < 2 THEN NULL WHEN stddev_samp(return_1d) = 0 THEN 0.0
       ELSE sqrt(CAST(252 AS DOUBLE)) * avg(return_1d - CAST(0.04 AS DOUBLE) / 252) / stddev_samp(return_1d) END AS sharpe,
  min(dd) AS max_drawdown
FROM d GROUP BY symbol
"""

REGIME_SEGMENTS_SQL = f"""
WITH res AS (SELECT symbol, date, regime_label FROM ({STAND_IN_RESULTS_SQL})),
f AS (
  SELECT *, lead(date) OVER w AS next_date,
         CASE WHEN regime_label IS NOT DISTINCT FROM lag(regime_label) OVER w THEN 0 ELSE 1 END AS new_run
  FROM res WINDOW w AS (PARTITION BY symbol ORDER BY date)
),
g AS (
  SELECT *, sum(new_run) OVER (PARTITION BY symbol ORDER BY date ROWS UNBOUNDED PRECEDING) AS run FROM f
)
SELECT symbol, min(date) AS start_date, coalesce(arg_max(next_date, date), max(date)) AS end_date,
       any_value(regime_label) AS regime_label, count(*) AS bars
FROM g WHERE regime_label IS NOT NULL GROUP BY symbol, run
"""


# --- jobs ------------------------------------------------------------------

def backtest_from_signals(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Stand-in regimes and signals to positions, returns and equity curves.

    Writes the results table partitioned by symbol and returns it.
    """
    out_path = out_path or work_path(spark, "results")
    return replace_table(stand_in_results(spark, tables_dir).select(*RESULT_COLUMNS), out_path)


def forward_fill_signal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last known stand-in signal carried forward."""
    df = pos.forward_fill_signal(stand_ins(load_bars(spark, tables_dir)))
    return df.select("symbol", "date", "signal", "filled_signal")


def confirm_signal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signals acted on only after holding for two consecutive bars."""
    df = pos.confirm_signal(pos.forward_fill_signal(stand_ins(load_bars(spark, tables_dir))), 2)
    return df.select("symbol", "date", "filled_signal", "confirmed_signal")


def regime_allocation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capital fraction per bar from its stand-in regime name."""
    df = pos.regime_allocation(stand_ins(load_bars(spark, tables_dir)))
    return df.select("symbol", "date", "regime_label", "regime_factor")


def generate_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions long only and with shorting, before any Bear override."""
    base = stand_ins(load_bars(spark, tables_dir))
    df = pos.generate_positions(base, allow_short=False).withColumnRenamed("position", "position_long")
    p = F.col("confirmed_signal") * F.col("regime_factor")
    df = df.withColumn("position_short", F.coalesce(p, F.lit(0.0)))
    return df.select("symbol", "date", "confirmed_signal", "regime_factor", "position_long", "position_short")


def position_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars per long-only position size, before the Bear override."""
    df = pos.generate_positions(stand_ins(load_bars(spark, tables_dir)))
    return df.groupBy("symbol", "position").agg(F.count(F.lit(1)).alias("bars"))


def bear_bar_counts(results: DataFrame) -> DataFrame:
    """Number of bars labelled exactly 'Bear' per symbol."""
    return results.groupBy("symbol").agg(F.count_if(F.col("regime_label") == "Bear").alias("bear_bars"))


def bear_override(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Positions forced flat on Bear bars; the Bear bar count per symbol is
    written as a report beside the job's output."""
    df = pos.generate_positions(stand_ins(load_bars(spark, tables_dir)))
    df = pos.bear_override(df.withColumn("position_before", F.col("position")))
    checkpoint_root(spark)
    out = df.select("symbol", "date", "regime_label", "position_before", "position").checkpoint()
    bear_bar_counts(out).write.mode("overwrite").parquet(out_path or work_path(spark, "bear_bars"))
    return out


def transaction_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost charged per bar for the change in position."""
    return stand_in_results(spark, tables_dir).select("symbol", "date", "position", "trade_cost")


def total_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total transaction cost and number of trades per symbol."""
    return (stand_in_results(spark, tables_dir).groupBy("symbol")
            .agg(F.sum("trade_cost").alias("total_cost"),
                 F.count_if(F.col("trade_cost") > 0).alias("trades")))


def strategy_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily strategy return net of yesterday's cost."""
    return stand_in_results(spark, tables_dir).select(
        "symbol", "date", "return_1d", "position", "trade_cost", "strategy_return")


def equity_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compounded strategy equity from 10,000."""
    return stand_in_results(spark, tables_dir).select("symbol", "date", "equity_curve")


def buy_hold_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compounded buy-and-hold equity from 10,000."""
    return stand_in_results(spark, tables_dir).select("symbol", "date", "buy_hold_curve")


def drawdown_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent drawdown of both curves, bar by bar."""
    return pos.drawdowns(stand_in_results(spark, tables_dir)).select(
        "symbol", "date", "strategy_drawdown_pct", "bh_drawdown_pct")


def rolling_sharpe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rolling 63-bar annualised Sharpe ratio of strategy returns."""
    return pos.rolling_sharpe(stand_in_results(spark, tables_dir)).select("symbol", "date", "rolling_sharpe")


def _figures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return perf.performance_figures(stand_in_results(spark, tables_dir))


def total_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total return of the strategy and of buy-and-hold per symbol."""
    return _figures(spark, tables_dir).select("symbol", "strategy_total_return", "bh_total_return")


def annualised_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Geometric annualised returns per symbol."""
    return _figures(spark, tables_dir).select("symbol", "strategy_ann_return", "bh_ann_return")


def sharpe_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annualised Sharpe ratios with a 4% risk-free rate."""
    return _figures(spark, tables_dir).select("symbol", "strategy_sharpe", "bh_sharpe")


def max_drawdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Worst peak-to-trough loss of both curves."""
    return _figures(spark, tables_dir).select("symbol", "strategy_max_drawdown", "bh_max_drawdown")


def calmar_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annualised return over the size of the worst drawdown."""
    return _figures(spark, tables_dir).select("symbol", "calmar")


def win_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of non-zero strategy returns that are gains."""
    return _figures(spark, tables_dir).select("symbol", "win_rate")


def annualised_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annualised volatility of strategy returns."""
    return _figures(spark, tables_dir).select("symbol", "ann_volatility")


def strategy_performance_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eleven published performance figures per symbol, rounded."""
    return perf.performance_report(stand_in_results(spark, tables_dir))


def buy_hold_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buy-and-hold total return, Sharpe ratio and worst drawdown per symbol."""
    bars = load_bars(spark, tables_dir)
    w = series_window()
    df = bars.withColumn("return_1d", log_ratio(F.col("close"), F.lag("close", 1).over(w)))
    df = df.withColumn("strategy_return", F.lit(0.0))
    df = pos.equity_curves(df)
    f = perf.performance_figures(df)
    return f.select("symbol", "bars", F.col("bh_total_return").alias("total_return"),
                    F.col("bh_sharpe").alias("sharpe"), F.col("bh_max_drawdown").alias("max_drawdown"))


def regime_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated runs of the stand-in regime labels."""
    from barwise.operators.regimes import regime_segments as segments
    return segments(stand_ins(load_bars(spark, tables_dir)))


def config_sweep_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The backtest for every run setting and each of its symbols.

    Stand-ins are computed on each whole series; each setting keeps its bars
    in ``[start_date, end_date)`` and runs the chain with its own allocation,
    shorting, Bear exit, cost, confirmation, capital, bars per year and
    risk-free rate.  Settings are a small broadcast dimension, so the bar
    side keeps its hash partitioning on the symbol and every window and
    aggregate keyed by ``(config_id, symbol)`` reuses it without a new
    exchange.
    """
    configs = normalised_configs(read_table(spark, tables_dir, "run_configs"))
    params = ("allocation", "allow_short", "bear_exit", "cost_per_trade", "confirmation_bars",
              "initial_capital", "bars_per_year", "risk_free_rate")
    base = stand_ins(load_bars(spark, tables_dir))
    df = select_bars(base, configs, keep=params)
    keys = ("config_id", "symbol")
    res = pos.backtest(df, allocation=F.col("allocation"), allow_short=F.col("allow_short"),
                       confirmation_bars=F.col("confirmation_bars"), bear_exit=F.col("bear_exit"),
                       cost_per_trade=F.col("cost_per_trade"), capital=F.col("initial_capital"),
                       keys=keys)
    return perf.performance_report(res, keys, capital=F.col("initial_capital"),
                                   risk_free=F.col("risk_free_rate"),
                                   bars_per_year=F.col("bars_per_year"),
                                   params=("initial_capital", "risk_free_rate", "bars_per_year"))


# Default allocation as a DuckDB list of structs.
_DEFAULT_ALLOCATION_SQL = ("[{'regime_label': 'Bull', 'fraction': 1.0::DOUBLE}, "
                           "{'regime_label': 'Sideways', 'fraction': 0.5::DOUBLE}, "
                           "{'regime_label': 'Bear', 'fraction': 0.0::DOUBLE}]")

CONFIG_SWEEP_SQL = f"""
WITH st AS (
  SELECT symbol, date, return_1d, regime_label, signal FROM ({STAND_IN_RESULTS_SQL})
), cfg AS (
  SELECT config_id, ticker, start_date, end_date, allow_short, bear_exit, cost_per_trade,
         confirmation_bars, initial_capital, bars_per_year, risk_free_rate,
         coalesce(allocation, {_DEFAULT_ALLOCATION_SQL}) AS allocation
  FROM run_configs
), sel AS (
  SELECT c.*, st.symbol, st.date, st.return_1d, st.regime_label, st.signal
  FROM cfg c JOIN st ON (c.ticker IS NULL OR c.ticker = st.symbol)
   AND st.date >= c.start_date AND (c.end_date IS NULL OR st.date < c.end_date)
), f AS (
  SELECT *, last_value(signal IGNORE NULLS) OVER (PARTITION BY config_id, symbol ORDER BY date
                                                  ROWS UNBOUNDED PRECEDING) AS filled
  FROM sel
), g AS (
  SELECT *, CASE WHEN filled IS NOT DISTINCT FROM lag(filled) OVER (PARTITION BY config_id, symbol ORDER BY date)
                 THEN 0 ELSE 1 END AS new_run
  FROM f
), h AS (
  SELECT *, sum(new_run) OVER (PARTITION BY config_id, symbol ORDER BY date ROWS UNBOUNDED PRECEDING) AS run
  FROM g
), c AS (
  SELECT *,
    CASE WHEN confirmation_bars <= 1 THEN filled
         WHEN filled IS NOT NULL AND row_number() OVER (PARTITION BY config_id, symbol, run ORDER BY date) >= confirmation_bars
         THEN filled ELSE 0 END AS confirmed,
    coalesce(list_extract(list_filter(allocation, lambda e: e.regime_label = regime_label), -1).fraction, 0.0) AS factor
  FROM h
), p AS (
  SELECT *, CASE WHEN bear_exit AND regime_label = 'Bear' THEN CAST(0 AS DOUBLE)
                 ELSE coalesce(CASE WHEN allow_short THEN confirmed * factor ELSE greatest(confirmed * factor, 0.0) END, 0.0)
            END AS position
  FROM c
), tc AS (
  SELECT *, coalesce(abs(position - lag(position) OVER w) * cost_per_trade, 0.0) AS trade_cost
  FROM p WINDOW w AS (PARTITION BY config_id, symbol ORDER BY date)
), sr AS (
  SELECT *, coalesce(lag(position) OVER w * return_1d - coalesce(lag(trade_cost) OVER w, 0.0), 0.0) AS strategy_return
  FROM tc WINDOW w AS (PARTITION BY config_id, symbol ORDER BY date)
), eq AS (
  SELECT *, initial_capital * product(1 + strategy_return) OVER w AS equity_curve,
            initial_capital * product(1 + coalesce(return_1d, 0)) OVER w AS buy_hold_curve
  FROM sr WINDOW w AS (PARTITION BY config_id, symbol ORDER BY date ROWS UNBOUNDED PRECEDING)
), res AS (
  SELECT *,
    (equity_curve - max(equity_curve) OVER w) / max(equity_curve) OVER w AS dd_s,
    (buy_hold_curve - max(buy_hold_curve) OVER w) / max(buy_hold_curve) OVER w AS dd_b
  FROM eq WINDOW w AS (PARTITION BY config_id, symbol ORDER BY date ROWS UNBOUNDED PRECEDING)
), a AS (
  SELECT config_id, symbol,
    arg_max(equity_curve, date) / any_value(initial_capital) - 1 AS tr_s,
    arg_max(buy_hold_curve, date) / any_value(initial_capital) - 1 AS tr_b,
    CASE WHEN count(strategy_return) = 0 THEN 0.0 WHEN product(1 + strategy_return) < 0 THEN NULL
         ELSE pow(product(1 + strategy_return), CAST(any_value(bars_per_year) AS DOUBLE) / count(strategy_return)) - 1 END AS ar_s,
    CASE WHEN count(return_1d) = 0 THEN 0.0 WHEN product(1 + return_1d) < 0 THEN NULL
         ELSE pow(product(1 + return_1d), CAST(any_value(bars_per_year) AS DOUBLE) / count(return_1d)) - 1 END AS ar_b,
    CASE WHEN count(strategy_return) < 2 THEN NULL WHEN stddev_samp(strategy_return) = 0 THEN 0.0
         ELSE sqrt(CAST(any_value(bars_per_year) AS DOUBLE))
              * avg(strategy_return - risk_free_rate / CAST(bars_per_year AS DOUBLE)) / stddev_samp(strategy_return) END AS sh_s,
    CASE WHEN count(return_1d) < 2 THEN NULL WHEN stddev_samp(return_1d) = 0 THEN 0.0
         ELSE sqrt(CAST(any_value(bars_per_year) AS DOUBLE))
              * avg(return_1d - risk_free_rate / CAST(bars_per_year AS DOUBLE)) / stddev_samp(return_1d) END AS sh_b,
    min(dd_s) AS md_s, min(dd_b) AS md_b,
    CAST(count(*) FILTER (WHERE strategy_return > 0) AS DOUBLE)
      / NULLIF(count(*) FILTER (WHERE strategy_return <> 0), 0) AS wr,
    stddev_samp(strategy_return) * sqrt(CAST(any_value(bars_per_year) AS DOUBLE)) AS vol
  FROM res GROUP BY config_id, symbol
)
SELECT config_id, symbol,
  round_even(tr_s * 100, 2) AS strategy_total_return_pct,
  round_even(ar_s * 100, 2) AS strategy_ann_return_pct,
  round_even(sh_s, 3) AS strategy_sharpe,
  round_even(CASE WHEN md_s <> 0 THEN ar_s / abs(md_s) END, 3) AS strategy_calmar,
  round_even(md_s * 100, 2) AS strategy_max_drawdown_pct,
  round_even(wr * 100, 2) AS strategy_win_rate_pct,
  round_even(vol * 100, 2) AS strategy_ann_volatility_pct,
  round_even(tr_b * 100, 2) AS bh_total_return_pct,
  round_even(ar_b * 100, 2) AS bh_ann_return_pct,
  round_even(sh_b, 3) AS bh_sharpe,
  round_even(md_b * 100, 2) AS bh_max_drawdown_pct
FROM a
"""
