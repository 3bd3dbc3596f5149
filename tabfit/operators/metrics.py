"""Classification and distribution metrics as DataFrame aggregations.

Class spines (every label x prediction cell, every split x class) are small
literal tables of the fixed class domain, so empty cells appear with 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def confusion(preds: DataFrame, k: int) -> DataFrame:
    """Counts per (label, pred) over 0..k-1 x 0..k-1, zero cells included."""
    spark = preds.sparkSession
    counts = preds.groupBy("label", "pred").agg(F.count(F.lit(1)).alias("n"))
    cells = spark.createDataFrame([(i, j) for i in range(k) for j in range(k)], "label bigint, pred bigint")
    return cells.join(counts, ["label", "pred"], "left").select(
        "label", "pred", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def confusion_shares(cm: DataFrame) -> DataFrame:
    """share = n / (sum of n over the same true label); null for a label with no rows."""
    tot = F.sum("n").over(Window.partitionBy("label"))
    return cm.select("label", "pred", F.when(tot > 0, F.col("n") / tot).alias("share"))


def macro_prf(preds: DataFrame) -> DataFrame:
    """Accuracy and unweighted means of per-class precision, recall and F1.

    Classes counted are those seen as a label or as a prediction; a ratio with
    a zero denominator counts as 0.
    """
    pairs = preds.groupBy("label", "pred").agg(F.count(F.lit(1)).alias("n"))
    tp = pairs.filter(F.col("label") == F.col("pred")).select(F.col("label").alias("c"), F.col("n").alias("tp"))
    by_true = pairs.groupBy(F.col("label").alias("c")).agg(F.sum("n").alias("n_true"))
    by_pred = pairs.groupBy(F.col("pred").alias("c")).agg(F.sum("n").alias("n_pred"))
    classes = by_true.select("c").union(by_pred.select("c")).distinct()
    per = classes.join(tp, "c", "left").join(by_true, "c", "left").join(by_pred, "c", "left").fillna(0, ["tp", "n_true", "n_pred"])
    p = F.when(F.col("n_pred") > 0, F.col("tp") / F.col("n_pred")).otherwise(0.0)
    r = F.when(F.col("n_true") > 0, F.col("tp") / F.col("n_true")).otherwise(0.0)
    per = per.select("tp", p.alias("p"), r.alias("r"))
    f1 = F.when((F.col("p") + F.col("r")) > 0, 2 * F.col("p") * F.col("r") / (F.col("p") + F.col("r"))).otherwise(0.0)
    s = per.agg(F.sum("tp").alias("tp"), F.avg("p").alias("macro_precision"), F.avg("r").alias("macro_recall"),
                F.avg(f1).alias("macro_f1"))
    n = preds.agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    # both sides are single-row summaries; a constant key pairs them
    return n.withColumn("_k", F.lit(1)).join(s.withColumn("_k", F.lit(1)), "_k").select(
        "n", (F.col("tp") / F.col("n")).alias("accuracy"), "macro_precision", "macro_recall", "macro_f1")


def class_counts(feats: DataFrame, names: DataFrame, splits: list[str], k: int) -> DataFrame:
    """Rows per split and class (empty classes included), split totals, and the grand total."""
    spark = feats.sparkSession
    counts = feats.groupBy("split", "label").agg(F.count(F.lit(1)).alias("n"))
    cells = spark.createDataFrame([(s, c) for s in splits for c in range(k)], "split string, label bigint")
    per = cells.join(counts, ["split", "label"], "left").join(F.broadcast(names.select("label", "name")), "label", "left")
    per = per.select("split", "label", "name", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
    sp = spark.createDataFrame([(s,) for s in splits], "split string")
    tot = sp.join(counts.groupBy("split").agg(F.sum("n").alias("n")), "split", "left").select(
        "split", F.lit(None).cast("bigint").alias("label"), F.lit(None).cast("string").alias("name"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
    grand = feats.agg(F.count(F.lit(1)).cast("bigint").alias("n")).select(
        F.lit(None).cast("string").alias("split"), F.lit(None).cast("bigint").alias("label"),
        F.lit(None).cast("string").alias("name"), "n")
    return per.unionByName(tot).unionByName(grand)


def box_stats(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Quartiles (linear interpolation), IQR whiskers and outlier count per key."""
    q = df.groupBy(*keys).agg(F.percentile(value, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q"))
    q = q.select(*keys, F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))
    j = df.join(q, keys)
    iqr = F.col("q3") - F.col("q1")
    lo = F.col("q1") - 1.5 * iqr
    hi = F.col("q3") + 1.5 * iqr
    v = F.col(value)
    return j.groupBy(*keys, "q1", "median", "q3").agg(
        F.min(F.when(v >= lo, v)).alias("whisker_lo"),
        F.max(F.when(v <= hi, v)).alias("whisker_hi"),
        F.count(F.when((v < lo) | (v > hi), 1)).cast("bigint").alias("n_outliers"),
    ).select(*keys, "q1", "median", "q3", "whisker_lo", "whisker_hi", "n_outliers")
