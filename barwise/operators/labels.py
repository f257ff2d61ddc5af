"""Buy/hold/sell labels, walk-forward folds, class weights, training rows.

Offsets count rows of the table they run on: labels on feature rows skip
over bars the feature table dropped.  Folds are cut by row number within a
symbol's labelled rows, so every fold trains strictly on earlier dates.
Training-set statistics of all folds come from running counts, without
copying rows once per fold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.windows import KEY, TIME, running, series_window, whole

# The thirteen model features, in matrix order; ``regime`` enters as a number.
MODEL_FEATURES = ("return_1d", "return_5d", "return_21d", "vol_21d", "vol_63d", "vol_ratio",
                  "rsi_14", "roc_10", "macd_hist", "sma_ratio_50_200", "price_to_sma50",
                  "volume_zscore", "regime")
CLASSES = (-1, 0, 1)


def classify(fwd: Column, threshold: float | Column) -> Column:
    """+1 above the threshold, -1 below its negative, else 0 (strict)."""
    thr = threshold if isinstance(threshold, Column) else F.lit(threshold)
    return F.when(fwd > thr, 1).when(fwd < -thr, -1).otherwise(0).cast("int")


def ternary_labels(df: DataFrame, horizon: int | Column = 5, threshold: float | Column = 0.002,
                   price: str = "close", keys: Sequence[str] = (KEY,), horizons: Sequence[int] = ()) -> DataFrame:
    """Forward simple return over ``horizon`` rows and its class.

    With a close column ``fwd_return = close h rows later / close - 1``;
    without one, the sum of ``returns`` over the next ``horizon`` rows (all
    must exist).  Rows without a forward return are dropped.

    Where the horizon is a column, ``horizons`` lists the values it takes, since Spark
    looks ahead by constant numbers of rows only.
    """
    w = series_window(keys)
    if price in df.columns:
        later = (F.lead(price, horizon).over(w) if isinstance(horizon, int) else
                 F.coalesce(*[F.when(horizon == h, F.lead(price, h).over(w)) for h in horizons]))
        fwd = later / F.col(price) - 1.0
    elif "returns" in df.columns:
        frame = w.rowsBetween(1, horizon)
        fwd = F.when(F.count("returns").over(frame) == horizon, F.sum("returns").over(frame))
    else:
        raise ValueError(f"labels need a '{price}' or a 'returns' column")
    return (df.withColumn("fwd_return", fwd)
            .where(F.col("fwd_return").isNotNull())
            .withColumn("target", classify(F.col("fwd_return"), threshold)))


def label_distribution(labelled: DataFrame, keys: Sequence[str] = (KEY,)) -> DataFrame:
    """Labelled rows per class and their share."""
    counts = labelled.groupBy(*keys, "target").agg(F.count(F.lit(1)).alias("rows"))
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy(*keys)))


def with_folds(labelled: DataFrame, k: int = 5, keys: Sequence[str] = (KEY,)) -> DataFrame:
    """Row number ``i``, row count ``n``, fold size ``m = n div (k+1)`` and the
    test fold (1..k) of each labelled row; NULL for rows in no test part."""
    w = series_window(keys)
    df = (labelled.withColumn("__i", F.row_number().over(w) - 1)
          .withColumn("__n", F.count(F.lit(1)).over(whole(keys)))
          .withColumn("__m", F.floor(F.col("__n") / (k + 1))))
    start = F.col("__n") - k * F.col("__m")
    fold = F.floor((F.col("__i") - start) / F.col("__m")) + 1
    return df.withColumn("fold", F.when((F.col("__m") > 0) & (F.col("__i") >= start), fold).cast("int"))


def walk_forward_folds(labelled: DataFrame, k: int = 5, keys: Sequence[str] = (KEY,)) -> DataFrame:
    """Expanding-window folds: fold i tests ``m`` rows and trains on all
    earlier rows, with no gap.  One row per (symbol, fold)."""
    w = series_window(keys)
    df = (with_folds(labelled, k, keys)
          .withColumn("__prev", F.lag(TIME, 1).over(w))
          .withColumn("__first", F.first(TIME).over(w)))
    return (df.where(F.col("fold").isNotNull())
            .groupBy(*keys, "fold")
            .agg(F.min("__i").cast("bigint").alias("train_rows"),
                 F.count(F.lit(1)).alias("test_rows"),
                 F.min("__first").alias("train_first_date"),
                 F.min_by("__prev", "__i").alias("train_last_date"),
                 F.min(TIME).alias("test_first_date"),
                 F.max(TIME).alias("test_last_date")))


def balanced_class_weights(labelled: DataFrame, k: int = 5, keys: Sequence[str] = (KEY,)) -> DataFrame:
    """Class weights ``n / (c * rows)`` per training set.

    Fold 0 is all labelled rows; fold i the rows before its test part.
    Running class counts are read at each fold's last training row, so no
    row is copied per fold.
    """
    w = series_window(keys)
    df = with_folds(labelled, k, keys)
    counts = {c: F.sum((F.col("target") == c).cast("long")).over(running(w)) for c in CLASSES}
    df = df.withColumns({f"__c{c + 1}": v for c, v in counts.items()})
    start = F.col("__n") - k * F.col("__m")
    # The last training row of fold i is row start + (i - 1) * m - 1.
    train_fold = F.when((F.col("__m") > 0) & (F.col("__i") + 1 >= start)
                        & ((F.col("__i") + 1 - start) % F.col("__m") == 0)
                        & ((F.col("__i") + 1 - start) / F.col("__m") < k),
                        ((F.col("__i") + 1 - start) / F.col("__m")).cast("int") + 1)
    # The last row of a series ends fold 0 and no other, so one pass finds all ends.
    end = F.when(F.col("__i") == F.col("__n") - 1, F.lit(0)).otherwise(train_fold)
    cut = df.withColumn("__tf", end).where(F.col("__tf").isNotNull())
    long = cut.select(*keys, F.col("__tf").alias("fold"), F.col("__i"),
                      F.explode(F.array(*[F.struct(F.lit(c).alias("target"),
                                                   F.col(f"__c{c + 1}").alias("rows"))
                                          for c in CLASSES])).alias("e"))
    long = long.select(*keys, "fold", "__i", "e.target", "e.rows").where(F.col("rows") > 0)
    wf = Window.partitionBy(*keys, "fold")
    n = F.sum("rows").over(wf)
    c = F.count(F.lit(1)).over(wf)
    return long.select(*keys, "fold", F.col("target").cast("int").alias("target"),
                       F.col("rows").cast("bigint").alias("rows"),
                       (n / (c * F.col("rows"))).alias("weight"))


def standardize_matrix(df: DataFrame, features: Sequence[str] = MODEL_FEATURES,
                       keys: Sequence[str] = (KEY,)) -> DataFrame:
    """Drop rows with a NULL feature and z-score each feature per symbol
    (population deviation, 0 replaced by 1) into one ``features`` array."""
    df = df.dropna(subset=list(features))
    w = whole(keys)
    zs = []
    for f in features:
        x = F.col(f).cast("double")
        sd = F.stddev_pop(x).over(w)
        zs.append((x - F.avg(x).over(w)) / F.when(sd == 0, F.lit(1.0)).otherwise(sd))
    return df.withColumn("features", F.array(*zs))


def fold_accuracy(predictions: DataFrame, keys: Sequence[str] = (KEY,)) -> DataFrame:
    """Test rows, correct predictions and accuracy per (symbol, fold)."""
    hit = (F.col("prediction") == F.col("target")).cast("long")
    return (predictions.groupBy(*keys, "fold")
            .agg(F.count(F.lit(1)).alias("test_rows"), F.sum(hit).alias("correct"))
            .withColumn("accuracy", F.col("correct") / F.col("test_rows")))


def cv_summary(accuracies: DataFrame, keys: Sequence[str] = (KEY,)) -> DataFrame:
    """Number of folds, mean and population deviation of fold accuracies."""
    return accuracies.groupBy(*keys).agg(F.count(F.lit(1)).cast("int").alias("folds"),
                                         F.avg("accuracy").alias("mean_accuracy"),
                                         F.stddev_pop("accuracy").alias("std_accuracy"))


def classification_report(predictions: DataFrame, keys: Sequence[str] = (KEY,)) -> DataFrame:
    """Per-class precision, recall, F1 and support, plus accuracy, macro and
    weighted averages, per symbol.

    Classes are those present in the target or the prediction; undefined
    ratios are 0.  ``label`` is the class as text or the summary row's name.
    """
    cells = predictions.groupBy(*keys, "target", "prediction").agg(F.count(F.lit(1)).alias("n"))
    per_class = (cells.select(*keys, F.explode(F.array(
        F.struct(F.col("target").alias("cls"), F.col("n").alias("actual"), F.lit(0).cast("long").alias("predicted"),
                 F.when(F.col("target") == F.col("prediction"), F.col("n")).otherwise(F.lit(0)).cast("long").alias("correct")),
        F.struct(F.col("prediction").alias("cls"), F.lit(0).cast("long").alias("actual"), F.col("n").alias("predicted"),
                 F.lit(0).cast("long").alias("correct")))).alias("e"))
        .groupBy(*keys, "e.cls")
        .agg(F.sum("e.actual").alias("actual"), F.sum("e.predicted").alias("predicted"),
             F.sum("e.correct").alias("correct")))
    p = F.coalesce(F.try_divide(F.col("correct").cast("double"), F.col("predicted").cast("double")), F.lit(0.0))
    r = F.coalesce(F.try_divide(F.col("correct").cast("double"), F.col("actual").cast("double")), F.lit(0.0))
    classes = (per_class.withColumn("precision", p).withColumn("recall", r)
               .withColumn("f1", F.when(F.col("precision") + F.col("recall") > 0,
                                        2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")))
                           .otherwise(F.lit(0.0))))
    totals = classes.groupBy(*keys).agg(
        F.sum("actual").alias("rows"), F.sum("correct").alias("hits"),
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        (F.sum(F.col("precision") * F.col("actual")) / F.sum("actual")).alias("wp"),
        (F.sum(F.col("recall") * F.col("actual")) / F.sum("actual")).alias("wr"),
        (F.sum(F.col("f1") * F.col("actual")) / F.sum("actual")).alias("wf"))
    null = F.lit(None).cast("double")
    class_rows = classes.select(*keys, F.col("cls").cast("string").alias("label"), "precision", "recall", "f1",
                                F.col("actual").cast("bigint").alias("support"))
    extra = totals.select(*keys, F.explode(F.array(
        F.struct(F.lit("accuracy").alias("label"), null.alias("precision"), null.alias("recall"),
                 (F.col("hits") / F.col("rows")).alias("f1"), F.col("rows").alias("support")),
        F.struct(F.lit("macro avg").alias("label"), F.col("mp").alias("precision"), F.col("mr").alias("recall"),
                 F.col("mf").alias("f1"), F.col("rows").alias("support")),
        F.struct(F.lit("weighted avg").alias("label"), F.col("wp").alias("precision"), F.col("wr").alias("recall"),
                 F.col("wf").alias("f1"), F.col("rows").alias("support")))).alias("e"))
    extra = extra.select(*keys, "e.label", "e.precision", "e.recall", "e.f1",
                         F.col("e.support").cast("bigint").alias("support"))
    return class_rows.unionByName(extra)
