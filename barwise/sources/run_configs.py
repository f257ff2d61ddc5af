"""Strategy run settings and the bars each setting asks for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.sources.raw_bars import require_columns

# Capital fraction deployed per regime name when a setting gives none.
DEFAULT_ALLOCATION = (("Bull", 1.0), ("Sideways", 0.5), ("Bear", 0.0))


def normalised_configs(configs: DataFrame) -> DataFrame:
    """Run settings with the model type lower-cased and a default allocation."""
    require_columns(configs, ("config_id", "ticker", "start_date", "end_date"), "run configs")
    default = F.array(*[F.struct(F.lit(k).alias("regime_label"), F.lit(v).alias("fraction"))
                        for k, v in DEFAULT_ALLOCATION])
    out = configs
    if "model_type" in configs.columns:
        out = out.withColumn("model_type", F.lower(F.trim("model_type")))
    if "allocation" in configs.columns:
        out = out.withColumn("allocation", F.coalesce("allocation", default))
    return out


def allocation_lookup(allocation: Column, label: Column) -> Column:
    """Capital fraction of ``label`` in an array of (regime_label, fraction).

    Names match exactly; a later entry for the same name wins, as in a
    mapping built from the list; an unlisted or NULL label gives 0.
    """
    hits = F.filter(allocation, lambda e: e["regime_label"] == label)
    return F.coalesce(F.try_element_at(hits, F.lit(-1))["fraction"], F.lit(0.0))


def select_bars(bars: DataFrame, configs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Bars each run setting asks for: its ticker (or every symbol when the
    ticker is NULL) within ``[start_date, end_date)`` (open-ended when the end
    is NULL).  Symbols match exactly.

    A bar is looked up twice, under its symbol and under "every symbol", so a
    hash join meets only the settings that want its symbol.  Spark broadcasts
    the settings where they are small, which keeps the bars' partitioning, and
    shuffles both sides otherwise.
    """
    cfg = configs.select("config_id", F.col("ticker").alias("__ticker"), "start_date", "end_date", *keep)
    asked = bars.withColumn("__asked", F.explode(F.array_distinct(F.array("symbol", F.lit(None).cast("string")))))
    wanted = (F.col("__asked").eqNullSafe(F.col("__ticker")) & (F.col("date") >= F.col("start_date"))
              & (F.col("end_date").isNull() | (F.col("date") < F.col("end_date"))))
    return asked.join(cfg, wanted).select("config_id", *[F.col(c) for c in bars.columns], *keep)
