"""Physical plan checks: JVM-only expressions, shuffles and pushed filters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from barwise.plans import backtest as bt
from barwise.plans import bars as pb
from barwise.plans import deliveries
from barwise.plans import features as pf
from barwise.plans import portfolio
from barwise.plans.common import load_bars
from barwise.sources import raw_bars as rb
from barwise.sources.raw_bars import PRICE_COLUMNS
from table_checks import tables_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_indicators_and_backtest_stay_in_the_jvm(spark):
    td = tables_dir("sf0.001")
    for df in (pb.bar_coverage(spark, td), pf.feature_table(spark, td),
               bt.strategy_performance_report(spark, td), bt.config_sweep_report(spark, td)):
        plan = plan_of(df)
        assert not any(node in plan for node in PYTHON_NODES), plan


def test_feature_table_shuffles_raw_rows_once_and_bars_once(spark):
    plan = plan_of(pf.feature_table(spark, tables_dir("sf0.001")))
    exchanges = [line for line in plan.split("\n") if "Exchange" in line and "hashpartitioning" in line]
    assert len(exchanges) == 2, exchanges
    assert any("hashpartitioning(ticker" in e for e in exchanges)
    assert any("hashpartitioning(symbol" in e for e in exchanges)


def test_indicators_share_their_passes_over_the_rows(spark):
    assert plan_of(pf.feature_table(spark, tables_dir("sf0.001"))).count("Window [") <= 13


def test_backtest_report_reuses_the_symbol_partitioning(spark):
    plan = plan_of(bt.strategy_performance_report(spark, tables_dir("sf0.001")))
    exchanges = [line for line in plan.split("\n") if "Exchange" in line]
    assert len(exchanges) == 2, exchanges


def test_setting_filters_reach_the_scan(spark):
    wanted = (F.col("symbol") == "ZVBX") & F.col("date").between(dt.date(2015, 1, 1), dt.date(2023, 12, 31))
    df = load_bars(spark, tables_dir("sf0.001")).where(wanted)
    text = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in text.split("\n") if "FileScan parquet" in line][0]
    assert "PushedFilters" in scan and "ticker" in scan and "bar_date" in scan


def test_cleaning_reads_only_needed_columns(spark):
    plan = plan_of(pb.load_clean_bars.__globals__["rb"].clean_bars(
        spark.read.parquet(f"{tables_dir('sf0.001')}/raw_bars.parquet")))
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    assert "dividends" not in scan


def test_settings_meet_only_bars_of_their_symbol(spark):
    for df in (pb.select_bars(spark, tables_dir("sf0.001")), bt.config_sweep_report(spark, tables_dir("sf0.001"))):
        plan = plan_of(df)
        assert "HashJoin" in plan and "NestedLoop" not in plan and "Cartesian" not in plan


def merged_exchanges(df) -> list[str]:
    """Shuffles whose parts Spark may merge by their compressed size, so that a task's rows grow with the table."""
    return [line for line in plan_of(df).split("\n") if "Exchange hashpartitioning" in line and "REPARTITION_BY_NUM" not in line]


def made_up_deliveries(spark):
    """Five complete bars of one download, made up for the test."""
    prices = ", ".join(f"{c} double" for c in PRICE_COLUMNS)
    return spark.createDataFrame(
        [(7, "A", dt.date(2024, 1, d), *[float(d)] * len(PRICE_COLUMNS), 100, dt.datetime(2024, 2, 1)) for d in range(1, 6)],
        f"fetch_id long, ticker string, bar_date date, {prices}, volume long, fetched_at timestamp")


def test_counting_incomplete_bars_keeps_raw_rows_spread(spark):
    counts = merged_exchanges(rb.incomplete_bar_counts(made_up_deliveries(spark)))
    assert len(counts) == 1 and "bar_date" not in counts[0] and "fetch_id" not in counts[0], counts


def test_loading_clean_bars_counts_in_spread_rows(spark, monkeypatch, tmp_path):
    made_up_deliveries(spark).write.parquet(f"{tmp_path}/raw_bars.parquet")
    spark.createDataFrame([(7, "A"), (8, "B")], "fetch_id long, ticker string").write.parquet(f"{tmp_path}/bar_fetches.parquet")
    counted, count = [], rb.incomplete_bar_counts
    monkeypatch.setattr(rb, "incomplete_bar_counts", lambda raw: counted.append(count(raw)) or counted[-1])
    assert pb.load_clean_bars(spark, str(tmp_path), f"{tmp_path}/out").count() == 5
    assert len(counted) == 1 and not any("fetch_id" in line for line in merged_exchanges(counted[0]))
    assert [tuple(r) for r in spark.read.parquet(f"{tmp_path}/out/incomplete_counts").collect()] == [("A", 5, 0, 0)]


def test_seam_free_history_keeps_deliveries_spread(spark):
    assert not merged_exchanges(deliveries.seam_free_bars(made_up_deliveries(spark)))


def test_comparing_held_regimes_keeps_bars_spread(spark):
    labels = spark.createDataFrame(
        [("A", dt.date(2024, 1, d), 0.01, 1, "Bull", "Bull") for d in range(1, 6)],
        "symbol string, date date, return_1d double, signal int, regime_label string, held_label string")
    assert not merged_exchanges(portfolio.compare_held_regimes(labels))
