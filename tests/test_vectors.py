"""Hand-computed vectors and properties on small series built in the tests."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from barwise.functions.windows import ema
from barwise.operators import indicators as ind
from barwise.operators import labels as lb
from barwise.operators import performance as perf
from barwise.operators import positions as pos
from barwise.operators import regimes as rg
from barwise.sources import raw_bars as rb

D0 = dt.date(2020, 1, 1)


def days(n):
    return [D0 + dt.timedelta(days=i) for i in range(n)]


def series(spark, closes, symbol="AAA", volumes=None, extra=None):
    volumes = volumes or [1000 + (i * 37) % 101 for i in range(len(closes))]
    closes = [float(c) for c in closes]
    rows = [(symbol, d, c, c * 1.01, c * 0.99, c, int(v)) for d, c, v in zip(days(len(closes)), closes, volumes)]
    df = spark.createDataFrame(rows, "symbol string, date date, open double, high double, low double, "
                                     "close double, volume bigint")
    return df


def col(df, name, order="date"):
    return [r[name] for r in df.orderBy(order).select(name).collect()]


def test_ema_hand_vector(spark):
    df = ema(series(spark, [10.0, 12.0, 11.0, 15.0]), "close", "e", alpha=0.5)
    assert col(df, "e") == [10.0, 11.0, 11.0, 13.0]


def test_rsi_hand_vector(spark):
    got = col(ind.rsi(series(spark, [10.0, 12.0, 11.0, 15.0]), period=2, out="r"), "r")
    assert got[:2] == [None, None]
    assert got[2] == pytest.approx(66.666667, abs=1e-6)
    assert got[3] == pytest.approx(90.909091, abs=1e-6)


def test_long_ema_follows_the_recurrence_across_blocks(spark):
    rng = np.random.default_rng(3)
    closes = list(100 * np.exp(np.cumsum(rng.normal(0, 0.01, 20_000))))
    df = ind.macd(ind.ema_of_close(series(spark, closes), 12))
    got = df.orderBy("date").select("ema_12", "macd_signal").toPandas()
    a12, a26, a9 = 2 / 13, 2 / 27, 2 / 10
    e12 = e26 = closes[0]
    sig = 0.0
    for i, c in enumerate(closes):
        if i:
            e12 = (1 - a12) * e12 + a12 * c
            e26 = (1 - a26) * e26 + a26 * c
            sig = (1 - a9) * sig + a9 * (e12 - e26)
        if i % 997 == 0 or i == len(closes) - 1:
            assert got.ema_12[i] == pytest.approx(e12, rel=1e-12)
            assert got.macd_signal[i] == pytest.approx(sig, rel=1e-9, abs=1e-12)
    assert np.isfinite(got.ema_12).all()


def test_rsi_holds_through_a_long_flat_stretch(spark):
    closes = [10.0, 12.0, 11.0, 11.5] + [11.5] * 1500 + [11.0, 11.25]
    gain = loss = None
    expected = [None]
    for i, change in enumerate(np.diff(closes), 1):
        up, down = max(change, 0.0), max(-change, 0.0)
        gain = up if gain is None else gain * 13 / 14 + up / 14
        loss = down if loss is None else loss * 13 / 14 + down / 14
        expected.append(100 * gain / (gain + loss) if i >= 14 else None)
    got = col(ind.rsi(series(spark, closes)), "rsi_14")
    assert got[:14] == expected[:14]
    assert got[14:] == pytest.approx(expected[14:], rel=1e-9)


def test_constant_close_gives_null_rsi_and_ratio_and_no_feature_rows(spark):
    df = ind.all_indicators(series(spark, [50.0] * 260, volumes=[100] * 260))
    rows = df.select("rsi_14", "vol_ratio", "volume_zscore").collect()
    assert all(r.rsi_14 is None and r.vol_ratio is None and r.volume_zscore is None for r in rows)
    assert ind.build_features(series(spark, [50.0] * 260)).count() == 0


def test_rising_close_has_rsi_100_and_no_drawdown(spark):
    closes = [100.0 * 1.001 ** i for i in range(300)]
    df = ind.rsi(series(spark, closes))
    assert set(col(df, "rsi_14")[14:]) == {100.0}
    b = ind.log_returns(series(spark, closes), horizons=(1,)).withColumn("strategy_return", F.lit(0.0))
    f = perf.performance_figures(pos.equity_curves(b)).first()
    assert f.bh_max_drawdown == 0.0


def test_feature_rows_of_long_series(spark):
    rng = np.random.default_rng(5)
    for n, expect in [(204, 0), (205, 1), (400, 196)]:
        closes = list(100 * np.exp(np.cumsum(rng.normal(0, 0.01, n))))
        assert ind.build_features(series(spark, closes)).count() == expect


def test_symbols_do_not_affect_each_other(spark):
    rng = np.random.default_rng(7)
    a = list(100 * np.exp(np.cumsum(rng.normal(0, 0.01, 300))))
    b = list(5 * np.exp(np.cumsum(rng.normal(0, 0.02, 300))))
    both = series(spark, a, "AAA").unionByName(series(spark, b, "BBB"))
    alone = ind.build_features(series(spark, a, "AAA")).toPandas().sort_values("date").reset_index(drop=True)
    mixed = (ind.build_features(both).where("symbol = 'AAA'").toPandas()
             .sort_values("date").reset_index(drop=True))
    assert alone.drop(columns=["date"]).round(12).equals(mixed.drop(columns=["date"]).round(12))


def test_future_bar_does_not_change_past_indicators(spark):
    rng = np.random.default_rng(9)
    a = list(100 * np.exp(np.cumsum(rng.normal(0, 0.01, 300))))
    changed = a[:-1] + [a[-1] * 1.5]
    cols = [c for c in ind.INDICATOR_COLUMNS]
    x = ind.all_indicators(series(spark, a)).orderBy("date").select(*cols).toPandas()
    y = ind.all_indicators(series(spark, changed)).orderBy("date").select(*cols).toPandas()
    assert x.iloc[:-1].equals(y.iloc[:-1])


def test_dirty_rows_are_cleaned(spark):
    nan = float("nan")
    ts = dt.datetime(2021, 1, 1)
    later = dt.datetime(2021, 2, 1)
    # Made-up vendor rows: copies, NULL and NaN fields, a close above its high,
    # a restated bar and a 2-for-1 split on the adjusted close.
    rows = [
        (1, "AAA", dt.date(2020, 1, 2), 10.0, 11.0, 9.0, 10.5, 10.5, 100, 0.0, ts),
        (1, "AAA", dt.date(2020, 1, 2), 10.0, 11.0, 9.0, 10.5, 10.5, 100, 0.0, ts),
        (1, "AAA", dt.date(2020, 1, 3), 10.0, 11.0, 9.0, 12.0, 12.0, 100, 0.0, ts),
        (1, "AAA", dt.date(2020, 1, 6), None, 11.0, 9.0, 10.0, 10.0, 100, 0.0, ts),
        (1, "AAA", dt.date(2020, 1, 7), 10.0, nan, 9.0, 10.0, 10.0, 100, 0.0, ts),
        (2, "AAA", dt.date(2020, 1, 3), 10.0, 11.0, 9.0, 10.8, 10.8, 200, 0.0, later),
        (3, "BBB", dt.date(2020, 1, 2), 200.0, 210.0, 190.0, 200.0, 100.0, 50, 0.0, ts),
    ]
    raw = spark.createDataFrame(rows, "fetch_id bigint, ticker string, bar_date date, open double, high double, "
                                      "low double, close double, adj_close double, volume bigint, "
                                      "dividends double, fetched_at timestamp").withColumn("extra", F.lit(1))
    out = {(r.symbol, r.date): r for r in rb.clean_bars(raw).collect()}
    assert set(out) == {("AAA", dt.date(2020, 1, 2)), ("AAA", dt.date(2020, 1, 3)), ("BBB", dt.date(2020, 1, 2))}
    assert out[("AAA", dt.date(2020, 1, 3))].close == 10.8 and out[("AAA", dt.date(2020, 1, 3))].volume == 200
    bbb = out[("BBB", dt.date(2020, 1, 2))]
    assert (bbb.open, bbb.high, bbb.low, bbb.close, bbb.volume) == (100.0, 105.0, 95.0, 100.0, 50)
    clamped = {(r.fetch_id, r.bar_date): r for r in rb.clamp_close(raw).collect()}
    assert clamped[(1, dt.date(2020, 1, 3))].clamped_close == 11.0
    assert clamped[(1, dt.date(2020, 1, 3))].was_clamped
    counts = {r.symbol: r for r in rb.incomplete_bar_counts(raw).collect()}
    assert (counts["AAA"].raw_rows, counts["AAA"].incomplete_rows, counts["AAA"].dates_lost) == (5, 2, 2)
    with pytest.raises(ValueError):
        rb.clean_bars(raw.drop("adj_close"))


def test_labels_hand_vector(spark):
    out = lb.ternary_labels(series(spark, [100.0, 101.0, 101.1, 100.0]), horizon=1)
    assert col(out, "target") == [1, 0, -1]


def test_labels_from_returns_need_a_return_column(spark):
    df = series(spark, [1.0, 2.0]).select("symbol", "date")
    with pytest.raises(ValueError):
        lb.ternary_labels(df)


def test_walk_forward_fold_boundaries(spark):
    df = series(spark, [100.0 + (i % 7) for i in range(3313)]).withColumn("target", F.lit(0))
    folds = lb.walk_forward_folds(df).orderBy("fold").collect()
    assert [f.train_rows for f in folds] == [553, 1105, 1657, 2209, 2761]
    assert {f.test_rows for f in folds} == {552}


def test_balanced_weights_hand_vector(spark):
    targets = [1] * 6 + [0] * 3 + [-1] * 1
    df = series(spark, [1.0] * 10).withColumn("i", F.row_number().over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("date")))
    df = df.withColumn("target", F.element_at(F.array(*[F.lit(t) for t in targets]), F.col("i")))
    w = {r.target: r.weight for r in lb.balanced_class_weights(df).where("fold = 0").collect()}
    assert w[1] == pytest.approx(0.555556, abs=1e-6)
    assert w[0] == pytest.approx(1.111111, abs=1e-6)
    assert w[-1] == pytest.approx(3.333333, abs=1e-6)


def test_cv_summary_hand_vector(spark):
    acc = spark.createDataFrame([("S", i + 1, c / 552) for i, c in enumerate([230, 242, 201, 197, 262])],
                                "symbol string, fold int, accuracy double")
    r = lb.cv_summary(acc).first()
    assert r.mean_accuracy == pytest.approx(0.410145, abs=1e-6)
    assert r.std_accuracy == pytest.approx(0.044620, abs=1e-6)


def positions_table(spark):
    rows = [(None, "Bull", 0.01), (1, "Bull", -0.02), (1, "Bull", 0.01), (None, "Sideways", 0.02),
            (-1, "Bear", -0.04), (-1, "Sideways", 0.01), (0, None, 0.0), (1, "Bull", 0.03)]
    return spark.createDataFrame([("S", d, s, lab, r) for d, (s, lab, r) in zip(days(8), rows)],
                                 "symbol string, date date, signal int, regime_label string, return_1d double")


def test_positions_to_equity_hand_table(spark):
    res = pos.backtest(positions_table(spark)).orderBy("date").toPandas()
    assert list(res.confirmed_signal) == [0, 0, 1, 1, 0, -1, 0, 0]
    assert list(res.position) == [0, 0, 1, 0.5, 0, 0, 0, 0]
    assert np.allclose(res.trade_cost, [0, 0, 0.001, 0.0005, 0.0005, 0, 0, 0])
    assert np.allclose(res.strategy_return, [0, 0, 0, 0.019, -0.0205, -0.0005, 0, 0])
    assert np.allclose(res.equity_curve, [10000, 10000, 10000, 10190, 9981.105, 9976.1144475,
                                          9976.1144475, 9976.1144475])
    f = perf.performance_figures(pos.backtest(positions_table(spark))).first()
    assert f.win_rate == pytest.approx(1 / 3)
    assert f.strategy_max_drawdown == pytest.approx(-0.02098975, abs=1e-8)
    assert res.trade_cost.sum() == pytest.approx(0.002)
    short = pos.backtest(positions_table(spark), allow_short=True, bear_exit=False).orderBy("date").toPandas()
    assert short.position[5] == -0.5


def test_fill_and_confirm_laws(spark):
    sig = [None, 1, 1, None, -1, -1, 0, 1]
    df = spark.createDataFrame([("S", d, s) for d, s in zip(days(8), sig)], "symbol string, date date, signal int")
    out = pos.confirm_signal(pos.forward_fill_signal(df), 2).orderBy("date")
    assert col(out, "filled_signal")[:5] == [None, 1, 1, 1, -1]
    assert col(out, "confirmed_signal") == [0, 0, 1, 1, 0, -1, 0, 0]
    assert col(pos.confirm_signal(pos.forward_fill_signal(df), 1), "confirmed_signal")[0] is None


def test_regime_segments_hand_vector(spark):
    labels = ["Bull", "Bull", "Bull", "Sideways", "Bear", "Sideways", None, "Bull"]
    df = spark.createDataFrame([("S", d, x) for d, x in zip(days(8), labels)],
                               "symbol string, date date, regime_label string")
    segs = rg.regime_segments(df).orderBy("start_date").collect()
    got = [(s.regime_label, (s.start_date - D0).days, (s.end_date - D0).days) for s in segs]
    assert got == [("Bull", 0, 3), ("Sideways", 3, 4), ("Bear", 4, 5), ("Sideways", 5, 6), ("Bull", 7, 7)]


def test_always_flat_strategy(spark):
    df = positions_table(spark).withColumn("signal", F.lit(0))
    f = perf.performance_figures(pos.backtest(df)).first()
    assert f.strategy_sharpe == 0.0 and f.calmar is None and f.win_rate is None
    rows = pos.rolling_sharpe(pos.backtest(df), n=3).collect()
    assert all(r.rolling_sharpe is None for r in rows)


def test_allocation_lookup_takes_last_entry_and_defaults_to_zero(spark):
    df = positions_table(spark)
    alloc = [("Bull", 0.2), ("Bull", 1.5), ("Crash", 9.0)]
    out = pos.regime_allocation(df, alloc).orderBy("date")
    assert col(out, "regime_factor") == [1.5, 1.5, 1.5, 0.0, 0.0, 0.0, 0.0, 1.5]


def test_rsi_bounded(spark):
    rng = np.random.default_rng(11)
    closes = list(100 * np.exp(np.cumsum(rng.normal(0, 0.02, 500))))
    vals = [v for v in col(ind.rsi(series(spark, closes)), "rsi_14") if v is not None]
    assert vals and all(0 <= v <= 100 for v in vals) and not any(math.isnan(v) for v in vals)
