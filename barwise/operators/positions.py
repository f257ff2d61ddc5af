"""Signals to cost-adjusted positions.

Parameters may be Python values or Columns; a Column lets one plan carry a
different setting per row group (for example one run setting per
``config_id``), with the series keys extended accordingly.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.windows import KEY, TIME, running, series_window
from barwise.sources.run_configs import DEFAULT_ALLOCATION, allocation_lookup

Param = Column | float | int | bool


def _lit(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def allocation_array(allocation: Mapping[str, float] | Sequence | Column | None) -> Column:
    """An array<struct<regime_label, fraction>> column from a mapping."""
    if isinstance(allocation, Column):
        return allocation
    items = DEFAULT_ALLOCATION if allocation is None else (
        allocation.items() if isinstance(allocation, Mapping) else allocation)
    return F.array(*[F.struct(F.lit(k).alias("regime_label"), F.lit(float(v)).alias("fraction"))
                     for k, v in items])


def forward_fill_signal(df: DataFrame, signal: str = "signal", out: str = "filled_signal",
                        keys: Sequence[str] = (KEY,)) -> DataFrame:
    """Carry the last known signal forward; leading gaps stay NULL."""
    w = running(series_window(keys))
    return df.withColumn(out, F.last(signal, ignorenulls=True).over(w))


def confirm_signal(df: DataFrame, bars: Param = 2, filled: str = "filled_signal",
                   out: str = "confirmed_signal", keys: Sequence[str] = (KEY,)) -> DataFrame:
    """Act on a filled signal only once it has held for ``bars`` consecutive bars.

    Otherwise 0 (flat): the old position is not held.  A NULL in the
    comparison or a missing earlier bar gives 0; with ``bars <= 1`` the filled
    signal passes through.  Implemented as the length of the current run of
    equal filled values, so the number of bars may vary per row group.
    """
    w = series_window(keys)
    s = F.col(filled)
    changed = F.coalesce(~s.eqNullSafe(F.lag(filled, 1).over(w)), F.lit(True))
    run_id, run_len = f"__{out}_run", f"__{out}_len"
    df = df.withColumn(run_id, F.sum(changed.cast("int")).over(running(w)))
    df = df.withColumn(run_len, F.row_number().over(Window.partitionBy(*keys, run_id).orderBy(TIME)))
    n = _lit(bars)
    confirmed = F.when(n <= 1, s).when(s.isNotNull() & (F.col(run_len) >= n), s).otherwise(F.lit(0))
    return df.withColumn(out, confirmed.cast("int")).drop(run_id, run_len)


def regime_allocation(df: DataFrame, allocation=None, label: str = "regime_label",
                      out: str = "regime_factor") -> DataFrame:
    """Capital fraction per regime name; unknown or NULL names give 0."""
    return df.withColumn(out, allocation_lookup(allocation_array(allocation), F.col(label)))


def generate_positions(df: DataFrame, allocation=None, allow_short: Param = False,
                       confirmation_bars: Param = 2, signal: str = "signal",
                       keys: Sequence[str] = (KEY,)) -> DataFrame:
    """Confirmed signal times regime allocation, floored at 0 unless shorting.

    Adds ``filled_signal``, ``confirmed_signal``, ``regime_factor`` and
    ``position``; a NULL product gives 0.
    """
    df = forward_fill_signal(df, signal, keys=keys)
    df = confirm_signal(df, confirmation_bars, keys=keys)
    df = regime_allocation(df, allocation)
    p = F.col("confirmed_signal") * F.col("regime_factor")
    pos = F.when(_lit(allow_short), p).otherwise(F.greatest(p, F.lit(0.0)))
    return df.withColumn("position", F.coalesce(F.when(p.isNotNull(), pos), F.lit(0.0)))


def bear_override(df: DataFrame, bear_exit: Param = True, label: str = "regime_label",
                  position: str = "position") -> DataFrame:
    """Force the position flat on every bar labelled exactly 'Bear'."""
    flat = _lit(bear_exit) & F.coalesce(F.col(label) == "Bear", F.lit(False))
    return df.withColumn(position, F.when(flat, F.lit(0.0)).otherwise(F.col(position)))


def transaction_costs(df: DataFrame, cost_per_trade: Param = 0.001, position: str = "position",
                      keys: Sequence[str] = (KEY,)) -> DataFrame:
    """``|position change| * cost`` per bar; 0 at the first bar of a series."""
    w = series_window(keys)
    change = F.abs(F.col(position) - F.lag(position, 1).over(w))
    return df.withColumn("trade_cost", F.coalesce(change * _lit(cost_per_trade), F.lit(0.0)))


def strategy_returns(df: DataFrame, return_col: str = "return_1d", position: str = "position",
                     cost: str | None = "trade_cost", keys: Sequence[str] = (KEY,)) -> DataFrame:
    """Yesterday's position times today's return, less yesterday's cost.

    A NULL result (first bar, NULL return) becomes 0, which also waives that
    bar's cost.
    """
    w = series_window(keys)
    r = F.lag(position, 1).over(w) * F.col(return_col)
    if cost is not None and cost in df.columns:
        r = r - F.coalesce(F.lag(cost, 1).over(w), F.lit(0.0))
    return df.withColumn("strategy_return", F.coalesce(r, F.lit(0.0)))


def equity_curves(df: DataFrame, capital: Param = 10_000.0, return_col: str = "return_1d",
                  keys: Sequence[str] = (KEY,)) -> DataFrame:
    """Compounded strategy and buy-and-hold equity from the starting capital.

    The asset's returns are compounded as if simple, a NULL counting as 0.
    """
    w = running(series_window(keys))
    cap = _lit(capital)
    return df.withColumns({
        "equity_curve": cap * F.product(1.0 + F.col("strategy_return")).over(w),
        "buy_hold_curve": cap * F.product(1.0 + F.coalesce(F.col(return_col), F.lit(0.0))).over(w),
    })


def drawdowns(df: DataFrame, keys: Sequence[str] = (KEY,)) -> DataFrame:
    """Percent drawdown of both curves from their running peaks (<= 0)."""
    w = running(series_window(keys))

    def dd(c: str) -> Column:
        peak = F.max(c).over(w)
        return 100.0 * (F.col(c) - peak) / peak

    return df.withColumns({"strategy_drawdown_pct": dd("equity_curve"),
                           "bh_drawdown_pct": dd("buy_hold_curve")})


def rolling_sharpe(df: DataFrame, n: int = 63, bars_per_year: int = 252,
                   keys: Sequence[str] = (KEY,)) -> DataFrame:
    """Rolling mean / sample std of strategy returns times sqrt(bars per year).

    No risk-free rate; NULL for the first n-1 bars and for a zero deviation.
    """
    w = series_window(keys).rowsBetween(-(n - 1), 0)
    r = F.col("strategy_return")
    full = F.count(r).over(w) == n
    val = F.try_divide(F.avg(r).over(w), F.stddev_samp(r).over(w)) * (bars_per_year ** 0.5)
    return df.withColumn("rolling_sharpe", F.when(full, val))


def backtest(df: DataFrame, *, allocation=None, allow_short: Param = False,
             confirmation_bars: Param = 2, bear_exit: Param = True,
             cost_per_trade: Param = 0.001, capital: Param = 10_000.0,
             keys: Sequence[str] = (KEY,)) -> DataFrame:
    """Signals and regime labels to positions, costs, returns and equity.

    Needs ``signal``, ``regime_label`` and ``return_1d``.  Adds
    ``filled_signal, confirmed_signal, regime_factor, position_before,
    position, trade_cost, strategy_return, equity_curve, buy_hold_curve``.
    """
    df = generate_positions(df, allocation, allow_short, confirmation_bars, keys=keys)
    df = df.withColumn("position_before", F.col("position"))
    df = bear_override(df, bear_exit)
    df = transaction_costs(df, cost_per_trade, keys=keys)
    df = strategy_returns(df, keys=keys)
    return equity_curves(df, capital, keys=keys)
