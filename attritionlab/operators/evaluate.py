"""Evaluation of a yes/no score: hard classes, confusion metrics, cutoff sweeps, ROC, KS and
gain/lift tables.

Inputs are a DataFrame with a key, a numeric ``score`` and a 0/1 ``label``. Every operator is
one or two aggregations; where a running total over all rows is needed (ROC, buckets), the
range-bounded helpers of :mod:`attritionlab.operators.ordering` keep it distributed. Results
are sized by the cutoff grid, distinct scores or buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attritionlab.functions.columns import binary_search_index, safe_divide
from attritionlab.operators.ordering import global_cumsum, score_ntile

SCORE = "score"
LABEL = "label"


def classify(df: DataFrame, cutoff: float, score: str = SCORE, positive: str = "Yes",
             negative: str = "No", out: str = "predicted") -> DataFrame:
    """Adds the predicted class: positive when the score reaches the cutoff (>=)."""
    return df.withColumn(out, F.when(F.col(score) >= F.lit(cutoff), F.lit(positive))
                         .otherwise(F.lit(negative)))


def confusion_metrics(df: DataFrame, cutoff: float, score: str = SCORE, label: str = LABEL) -> DataFrame:
    """One row: tp, fp, fn, tn, accuracy, sensitivity, specificity at ``cutoff``."""
    pos = F.col(score) >= F.lit(cutoff)
    y = F.col(label) == 1
    agg = df.agg(F.count_if(pos & y).cast("bigint").alias("tp"),
                 F.count_if(pos & ~y).cast("bigint").alias("fp"),
                 F.count_if(~pos & y).cast("bigint").alias("fn"),
                 F.count_if(~pos & ~y).cast("bigint").alias("tn"))
    return agg.select(
        "tp", "fp", "fn", "tn",
        safe_divide(F.col("tp") + F.col("tn"), F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn"))
        .alias("accuracy"),
        safe_divide(F.col("tp"), F.col("tp") + F.col("fn")).alias("sensitivity"),
        safe_divide(F.col("tn"), F.col("tn") + F.col("fp")).alias("specificity"))


def cutoff_grid(points: int = 100, low: float = 0.01, high: float = 0.80) -> list[float]:
    """Evenly spaced cutoffs from ``low`` to ``high``, both ends included."""
    step = high - low
    return [low + i * step / (points - 1) for i in range(points)]


def cutoff_sweep(df: DataFrame, points: int = 100, low: float = 0.01, high: float = 0.80,
                 score: str = SCORE, label: str = LABEL) -> DataFrame:
    """Sensitivity, specificity and accuracy at each cutoff of the grid.

    Each row is counted once, in the grid interval its score falls in (a binary search over
    the cutoffs), so the whole sweep is one aggregate of at most ``points + 1`` groups
    followed by running totals over the grid.
    """
    spark = df.sparkSession
    grid = cutoff_grid(points, low, high)
    idx = binary_search_index(F.col(score), grid)
    counts = df.groupBy(idx.alias("j")).agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) != 1).alias("_neg"))
    # j counts the cutoffs at or below the score, so a row is positive at cutoff i when
    # j > i. One extra grid row (j = points) holds the scores above every cutoff.
    slots = spark.createDataFrame(
        [(i, c) for i, c in enumerate(grid)] + [(points, None)], "j int, cutoff double")
    per = slots.join(counts, "j", "left").fillna(0, ["_pos", "_neg"])
    upto = Window.orderBy("j").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    per = per.select(
        "j", "cutoff",
        F.sum("_pos").over(everything).alias("P"), F.sum("_neg").over(everything).alias("N"),
        F.sum("_pos").over(upto).alias("_pos_upto"), F.sum("_neg").over(upto).alias("_neg_upto"))
    tp = F.col("P") - F.col("_pos_upto")
    tn = F.col("_neg_upto")
    return per.filter(F.col("j") < points).select(
        F.col("j").alias("i"), "cutoff",
        safe_divide(tp, F.col("P")).alias("sensitivity"),
        safe_divide(tn, F.col("N")).alias("specificity"),
        safe_divide(tp + tn, F.col("P") + F.col("N")).alias("accuracy"))


def balanced_cutoff(sweep: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Cutoffs where |sensitivity - specificity| < tolerance; ``chosen`` marks the smallest
    gap, then the lowest cutoff."""
    gap = F.abs(F.col("sensitivity") - F.col("specificity"))
    cand = sweep.select("i", "cutoff", gap.alias("gap")).filter(F.col("gap") < F.lit(tolerance))
    first = F.row_number().over(Window.orderBy("gap", "cutoff", "i"))
    return cand.withColumn("chosen", first == 1).select("i", "cutoff", "gap", "chosen")


def label_totals(df: DataFrame, label: str = LABEL) -> tuple[int, int]:
    """(positives, negatives) of the label column."""
    row = df.agg(F.count_if(F.col(label) == 1).alias("P"),
                 F.count_if(F.col(label) != 1).alias("N")).first()
    return int(row["P"]), int(row["N"])


def roc_curve(df: DataFrame, score: str = SCORE, label: str = LABEL) -> DataFrame:
    """TPR and FPR at every distinct score t (positive when score >= t), plus the (0, 0)
    point with a null threshold. Rows are grouped by score first; running totals in
    descending score order are range-bounded, not a single-task window."""
    pos, neg = label_totals(df, label)
    per_score = df.filter(F.col(score).isNotNull()).groupBy(F.col(score).alias("threshold")).agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) != 1).alias("_neg"))
    cum = global_cumsum(per_score, [("threshold", False)], ["_pos", "_neg"])
    curve = cum.select(
        "threshold",
        safe_divide(F.col("cum__pos"), F.lit(pos)).alias("tpr"),
        safe_divide(F.col("cum__neg"), F.lit(neg)).alias("fpr"))
    origin = df.sparkSession.createDataFrame(
        [(None, 0.0 if pos else None, 0.0 if neg else None)],
        "threshold double, tpr double, fpr double")
    return curve.unionByName(origin)


def ks_statistic(df: DataFrame, cutoff: float, score: str = SCORE, label: str = LABEL) -> DataFrame:
    """One row: ks_score = max(tpr - fpr) over the ROC points (signed), the smallest
    threshold attaining it (null for the origin) and ks_hard = sensitivity + specificity - 1
    at ``cutoff``."""
    roc = roc_curve(df, score, label).withColumn("_d", F.col("tpr") - F.col("fpr"))
    best = roc.agg(F.max("_d")).first()[0]
    threshold = None
    if best is not None:
        threshold = roc.filter(F.col("_d") == F.lit(best)).agg(F.min("threshold")).first()[0]
    hard = confusion_metrics(df, cutoff, score, label).first()
    ks_hard = (None if hard["sensitivity"] is None or hard["specificity"] is None
               else hard["sensitivity"] + hard["specificity"] - 1)
    return df.sparkSession.createDataFrame(
        [(best, threshold, ks_hard)], "ks_score double, threshold double, ks_hard double")


def ks_by_group(df: DataFrame, group: str, score: str = SCORE, label: str = LABEL) -> DataFrame:
    """(group, ks): the largest tpr - fpr of each group's scores, null if it lacks a class.

    Running counts are taken over all groups and scores at once, so a group may span many tasks."""
    positive = F.col(label).cast("bigint")
    counted = df.where(F.col(label).isNotNull()).groupBy(group, score).agg(
        F.sum(positive).alias("_pos"), F.sum(1 - positive).alias("_neg"))
    placed = global_cumsum(counted, [(group, True), (score, False)], ["_pos", "_neg"])
    totals = placed.groupBy(F.col(group).alias("_group")).agg(
        F.sum("_pos").alias("_all_pos"), F.sum("_neg").alias("_all_neg"),
        F.min(F.col("cum__pos") - F.col("_pos")).alias("_pos_before"),
        F.min(F.col("cum__neg") - F.col("_neg")).alias("_neg_before"))
    apart = (safe_divide(F.col("cum__pos") - F.col("_pos_before"), F.col("_all_pos"))
             - safe_divide(F.col("cum__neg") - F.col("_neg_before"), F.col("_all_neg")))
    return placed.join(totals, F.col(group).eqNullSafe(F.col("_group"))).groupBy(group).agg(
        F.max(apart).alias("ks"))


def bucket_scores(df: DataFrame, key: str, groups: int = 10, score: str = SCORE) -> DataFrame:
    """Adds ``bucket``: equal-count buckets by score descending, ties by key."""
    return score_ntile(df, score, key, groups)


def gain_lift(df: DataFrame, key: str, groups: int = 10, score: str = SCORE,
              label: str = LABEL) -> DataFrame:
    """Per bucket: total, totalresp, Cumresp, Gain (percent of all responders reached) and
    Cumlift (Gain over the nominal population share). Null labels count only in total."""
    b = bucket_scores(df, key, groups, score)
    per = b.groupBy("bucket").agg(
        F.count(F.lit(1)).cast("bigint").alias("total"),
        F.coalesce(F.sum(F.col(label).cast("bigint")), F.lit(0)).cast("bigint").alias("totalresp"))
    run = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    allw = Window.partitionBy()
    out = per.withColumn("Cumresp", F.sum("totalresp").over(run).cast("bigint"))
    gain = F.lit(100.0) * safe_divide(F.col("Cumresp"), F.sum("totalresp").over(allw))
    out = out.withColumn("Gain", gain)
    return out.withColumn("Cumlift", F.col("Gain") / (F.col("bucket") * F.lit(100.0 / groups))).select(
        "bucket", "total", "totalresp", "Cumresp", "Gain", "Cumlift")


def cumulative_share(df: DataFrame, key: str, groups: int = 10, score: str = SCORE,
                     label: str = LABEL) -> DataFrame:
    """Per bucket: leavers, running leavers, their share of all leavers and the running
    share of the population."""
    b = bucket_scores(df, key, groups, score)
    per = b.groupBy("bucket").agg(
        F.coalesce(F.sum(F.col(label).cast("bigint")), F.lit(0)).cast("bigint").alias("leavers"),
        F.count(F.lit(1)).alias("_rows"))
    run = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    allw = Window.partitionBy()
    return per.select(
        "bucket", "leavers",
        F.sum("leavers").over(run).cast("bigint").alias("cum_leavers"),
        safe_divide(F.sum("leavers").over(run), F.sum("leavers").over(allw)).alias("cum_share"),
        safe_divide(F.sum("_rows").over(run), F.sum("_rows").over(allw)).alias("cum_population_share"))


def evaluation_summary(df: DataFrame, key: str, cutoff: float, groups: int = 10,
                       score: str = SCORE, label: str = LABEL) -> DataFrame:
    """Long (metric, value) table: confusion metrics at ``cutoff``, KS both ways and the
    gain and lift of every bucket."""
    conf = confusion_metrics(df, cutoff, score, label)
    metrics = ["tp", "fp", "fn", "tn", "accuracy", "sensitivity", "specificity"]
    conf_long = conf.selectExpr(
        "stack(7, " + ", ".join(f"'{m}', CAST({m} AS DOUBLE)" for m in metrics) + ") AS (metric, value)")
    ks = ks_statistic(df, cutoff, score, label).selectExpr(
        "stack(2, 'ks_score', ks_score, 'ks_hard', ks_hard) AS (metric, value)")
    gl = gain_lift(df, key, groups, score, label).select(
        F.inline(F.array(
            F.struct(F.concat(F.lit("gain_bucket_"), F.col("bucket").cast("string")).alias("metric"),
                     F.col("Gain").alias("value")),
            F.struct(F.concat(F.lit("lift_bucket_"), F.col("bucket").cast("string")).alias("metric"),
                     F.col("Cumlift").alias("value")))))
    cut = df.sparkSession.createDataFrame([("cutoff", float(cutoff))], "metric string, value double")
    return cut.unionByName(conf_long).unionByName(ks).unionByName(gl)


__all__: Sequence[str] = [
    "classify", "confusion_metrics", "cutoff_grid", "cutoff_sweep", "balanced_cutoff",
    "roc_curve", "ks_statistic", "gain_lift", "cumulative_share", "evaluation_summary"]
