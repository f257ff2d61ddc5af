"""Reading corpus tables and keeping intermediate results on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwise.session import work_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One corpus table, read by Spark so that any store Spark knows will do."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def kept(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and continue from the files.

    Cuts the lineage, so a lost executor costs a re-read and not a recomputation, and
    a result that several later steps use is computed once.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
