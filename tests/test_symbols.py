"""Jobs over symbols made of digits, series that are too short, and runs into a folder that is in use."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from barwise.plans import backtest, bars, features, regimes
from table_checks import tables_dir


def made_up_tables(spark, folder, symbols):
    """Series of made-up prices that rise and fall; ``SHORT`` ends after 30 bars."""
    days = spark.range(260).withColumn("ticker", F.explode(F.array(*map(F.lit, symbols)))).where("ticker <> 'SHORT' OR id < 30")
    price = F.round(50 + 10 * F.sin(F.col("id") / 9) + F.pmod(F.hash("id", "ticker"), F.lit(100)) / 50, 2)
    rows = days.select(
        F.lit(1).cast("long").alias("fetch_id"), "ticker", F.expr("date_add(DATE'2020-01-01', int(id))").alias("bar_date"),
        price.alias("open"), (price + 1).alias("high"), (price - 1).alias("low"), price.alias("close"), price.alias("adj_close"),
        (1000 + F.col("id") % 17).alias("volume"), F.lit(0.0).alias("dividends"), F.expr("TIMESTAMP'2021-01-01'").alias("fetched_at"))
    rows.write.parquet(f"{folder}/raw_bars.parquet")
    given = tables_dir("sf0.001")
    spark.read.parquet(f"{given}/bar_fetches.parquet").write.parquet(f"{folder}/bar_fetches.parquet")
    spark.read.parquet(f"{given}/run_configs.parquet").where("config_id = 1").withColumns(
        {"ticker": F.lit("0700"), "end_date": F.lit(None).cast("date")}).write.parquet(f"{folder}/run_configs.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return [made_up_tables(spark, tmp_path_factory.mktemp("tables"), s) for s in (("0700", "7203", "SHORT"), ("0700",), ("SHORT",))]


@pytest.mark.parametrize("job, short", [
    (bars.load_clean_bars, True), (features.build_feature_table, False), (regimes.detect_market_regimes, False),
    (backtest.backtest_from_signals, True)])
def test_symbols_stay_text_and_old_ones_go(spark, tables, tmp_path, job, short):
    out = str(tmp_path / "out")
    for folder, expected in zip(tables, ({"0700", "7203"}, {"0700"}, set()), strict=True):
        has_short = short and folder != tables[1]
        found = {r.symbol for r in job(spark, folder, out).select("symbol").distinct().collect()}
        assert found == expected | ({"SHORT"} if has_short else set())
