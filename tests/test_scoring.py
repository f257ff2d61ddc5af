"""Saved models, pooled regimes, held regimes, rebuilt stores and stage exports."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from barwise.plans import backtest, portfolio, regimes
from table_checks import assert_frames_match, duck_df, tables_dir

TABLES = "sf0.001"


def disagreements(a, b, column):
    joined = a.alias("a").join(b.alias("b"), ["symbol", "date"])
    return joined.count(), joined.where(~F.col(f"a.{column}").eqNullSafe(F.col(f"b.{column}"))).count()


def test_pooled_regimes_mean_the_same_for_every_symbol(spark):
    found = regimes.pooled_regime_model(spark, tables_dir(TABLES))
    z = regimes.standardized(spark, tables_dir(TABLES))
    assert found.count() == z.count()
    rows = z.join(found, ["symbol", "date"]).toPandas()
    assert rows.groupby("regime").return_1d.mean().is_monotonic_increasing
    columns = list(regimes.Z_COLUMNS)
    centres = rows.groupby("regime")[columns].mean()
    distance = {r: ((rows[columns] - centres.loc[r]) ** 2).sum(axis=1) ** 0.5 for r in centres.index}
    own = sum(distance[r].where(rows.regime == r, 0) for r in centres.index)
    assert all((own <= distance[r] + 0.01).all() for r in centres.index)


def held(spark, labels):
    rows = [("A", dt.date(2020, 1, 1) + dt.timedelta(days=i), 0.01, 1, label) for i, label in enumerate(labels)]
    df = spark.createDataFrame(rows, "symbol string, date date, return_1d double, signal int, regime_label string")
    return portfolio.compare_held_regimes(portfolio.hold_regimes(df)).first()


def test_short_regimes_are_not_followed(spark):
    row = held(spark, ["Bull"] * 5 + ["Bear"] * 4 + ["Bull"])
    assert (row.switches, row.held_switches) == (2, 0)
    row = held(spark, ["Bull"] * 5 + ["Bear"] * 5)
    assert (row.switches, row.held_switches) == (1, 1)
    assert held(spark, [None, "Bull", None]).held_total_cost == 0


def test_unfiltered_regimes_give_the_usual_figures(spark):
    found = portfolio.regime_persistence_backtest(spark, tables_dir(TABLES))
    costs = backtest.total_costs(spark, tables_dir(TABLES)).select("symbol", "total_cost")
    assert_frames_match(found.select("symbol", "total_cost"), costs.toPandas(), ["symbol"])
    worst = backtest.max_drawdown(spark, tables_dir(TABLES)).select("symbol", F.col("strategy_max_drawdown").alias("max_drawdown"))
    assert_frames_match(found.select("symbol", "max_drawdown"), worst.toPandas(), ["symbol"])
