"""Backtests that go beyond one symbol's own rules: a portfolio of all, and steadier regimes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise.functions.windows import KEY, TIME, running, series_window, spread_by_key
from barwise.operators import performance as perf
from barwise.operators import positions as pos
from barwise.plans.backtest import BACKTEST_RESULTS_SQL, stand_in_results, stand_ins
from barwise.plans.common import load_bars
from barwise.session import work_path

PORTFOLIO_SQL = f"""
WITH r AS ({BACKTEST_RESULTS_SQL}),
span AS (SELECT symbol, min(date) AS first_date, max(date) AS last_date FROM r GROUP BY symbol),
d AS (SELECT date, coalesce(sum(strategy_return), 0) AS s, coalesce(sum(return_1d), 0) AS b FROM r GROUP BY date),
m AS (SELECT d.date, count(*) AS members FROM d JOIN span ON d.date BETWEEN first_date AND last_date GROUP BY d.date)
SELECT date, members, s / members AS strategy_return, b / members AS buy_hold_return,
       10000 * product(1 + s / members) OVER w AS equity_curve, 10000 * product(1 + b / members) OVER w AS buy_hold_curve
FROM d JOIN m USING (date) WINDOW w AS (ORDER BY date ROWS UNBOUNDED PRECEDING)
"""


def equal_weight_portfolio(results: DataFrame, capital: float = 10_000.0) -> DataFrame:
    """Daily members, returns and equity of all symbols held in equal parts.

    A symbol is a member from its first to its last bar; one without a bar or a return on
    a day adds 0 and still counts. Rows are summed by date first, so the one series that
    the running members and equity go over has a row per trading day, however many symbols
    there are. ``portfolio`` and ``return_1d`` let the performance report read the result.
    """
    span = Window.partitionBy(KEY)
    days = (results.withColumns({"__first": F.min(TIME).over(span), "__last": F.max(TIME).over(span)})
            .groupBy(TIME).agg(
                F.sum(F.coalesce("strategy_return", F.lit(0.0))).alias("__strategy"),
                F.sum(F.coalesce("return_1d", F.lit(0.0))).alias("__hold"),
                F.count_if(F.col("__first") == F.col(TIME)).alias("__joined"),
                F.count_if(F.col("__last") == F.col(TIME)).alias("__left"))
            .withColumn("portfolio", F.lit("all")))
    so_far = running(series_window(("portfolio",)))
    days = days.withColumn("members", F.sum("__joined").over(so_far) - F.sum("__left").over(so_far) + F.col("__left"))
    days = days.withColumns({"strategy_return": F.col("__strategy") / F.col("members"),
                             "return_1d": F.col("__hold") / F.col("members")})
    return pos.equity_curves(days, capital, keys=("portfolio",)).drop("__strategy", "__hold", "__joined", "__left")


def portfolio_backtest(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """All symbols traded as one equally weighted portfolio, against holding them all.

    The portfolio's eleven performance figures are written to ``<out_path>/report``.
    """
    out_path = out_path or work_path(spark, "portfolio")
    equal_weight_portfolio(stand_in_results(spark, tables_dir)).write.mode("overwrite").parquet(f"{out_path}/days")
    days = spark.read.parquet(f"{out_path}/days")
    perf.performance_report(days, ("portfolio",)).write.mode("overwrite").parquet(f"{out_path}/report")
    return days.select(TIME, "members", "strategy_return", F.col("return_1d").alias("buy_hold_return"),
                       "equity_curve", "buy_hold_curve")


def hold_regimes(df: DataFrame, bars: int = 5, label: str = "regime_label", out: str = "held_label") -> DataFrame:
    """Follow a regime only once it has lasted ``bars`` bars, and keep it until the next one has."""
    w = series_window()
    last = w.rowsBetween(-(bars - 1), 0)
    steady = (F.count(label).over(last) == bars) & (F.min(label).over(last) == F.max(label).over(last))
    return df.withColumn("__steady", F.when(steady, F.col(label))).withColumn(
        out, F.last("__steady", ignorenulls=True).over(running(w))).drop("__steady")


def regime_persistence_backtest(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Switches, costs, Sharpe ratio and worst drawdown with regimes as they come and as held.

    Both runs go through one backtest, keyed by symbol and kind of label. The held labels
    of every bar are written to ``<out_path>/labels``.
    """
    out_path = out_path or work_path(spark, "held-regimes")
    columns = (KEY, TIME, "return_1d", "signal", "regime_label", "held_label")
    (hold_regimes(stand_ins(load_bars(spark, tables_dir))).select(*columns)
     .write.mode("overwrite").parquet(f"{out_path}/labels"))
    labels = spark.read.parquet(f"{out_path}/labels")
    return compare_held_regimes(labels)


def compare_held_regimes(labels: DataFrame) -> DataFrame:
    """Backtest ``regime_label`` and ``held_label`` of the same bars and put the figures side by side.

    Every step is by symbol, so the rows are spread once, before they double, into parts that Spark does not merge.
    """
    keys = (KEY, "held")
    both = spread_by_key(labels).select(KEY, TIME, "return_1d", "signal", F.explode(F.array(
        F.struct(F.lit(False).alias("held"), F.col("regime_label")),
        F.struct(F.lit(True).alias("held"), F.col("held_label").alias("regime_label")))).alias("v")).select("*", "v.*").drop("v")
    results = pos.backtest(both, keys=keys).withColumn(
        "switched", F.col("regime_label") != F.lag("regime_label").over(series_window(keys)))
    results = perf.with_drawdown_fractions(results, keys)
    figures = results.groupBy(*keys).agg(
        F.count_if("switched").alias("switches"), F.sum("trade_cost").alias("total_cost"),
        perf.sharpe_ratio(F.col("strategy_return")).alias("sharpe"), F.min("__dd_s").alias("max_drawdown"))
    names = ("switches", "total_cost", "sharpe", "max_drawdown")
    return figures.groupBy(KEY).agg(*[
        F.max(F.when(F.col("held") == held, F.col(c))).alias(f"held_{c}" if held else c) for c in names for held in (False, True)])
