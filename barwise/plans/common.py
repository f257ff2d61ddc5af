"""Table access shared by the jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from barwise.functions.windows import spread_by_key
from barwise.session import table_path
from barwise.sources.raw_bars import clean_bars


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a tables folder (``<tables_dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(tables_dir, name))


def replace_table(df: DataFrame, path: str, by: Sequence[str] = ("symbol",)) -> DataFrame:
    """Write ``df`` as a table split by ``by`` in place of all that ``path`` held, and read it back.

    The schema is declared, so symbols made of digits stay text and a table may be empty.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*by).parquet(path))
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def load_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean bars of every symbol, hash-partitioned by symbol.

    Cleaning aggregates on ``(ticker, bar_date)``, which spreads even a
    heavily re-downloaded symbol over many tasks.  The clean bars (at most
    one per symbol and day) are then partitioned by symbol once; every
    series window, per-symbol aggregate and ``(symbol, date)`` join that
    follows reuses this partitioning instead of shuffling again.
    """
    return spread_by_key(clean_bars(read_table(spark, tables_dir, "raw_bars")))
