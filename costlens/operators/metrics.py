"""Classifier quality from (score, label) rows, exactly and at any size.

Rows are first aggregated to one row per distinct score, then running totals
in score order (:func:`costlens.operators.stats.running_totals`) give every
threshold's true and false positives. ROC area counts ties as one half;
average precision steps through distinct scores from the top.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.operators.stats import running_totals


def score_counts(rows: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """One row per distinct score: positives and negatives at exactly that score."""
    return rows.where(F.col(score).isNotNull() & F.col(label).isNotNull()).groupBy(
        F.col(score).alias("score")
    ).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("long").alias("pos"),
        F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).cast("long").alias("neg"),
    )


def roc_points(rows: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Per distinct score (descending): cumulative TP and FP at threshold ``score >= s``."""
    counts = score_counts(rows, score, label)
    return running_totals(counts, "score", ["pos", "neg"], descending=True).withColumnsRenamed(
        {"cum_pos": "tp", "cum_neg": "fp"}
    )


def _with_totals(pts: DataFrame) -> DataFrame:
    """Attach the class totals P and N (one small aggregate, read as literals)."""
    t = pts.agg(F.sum("pos"), F.sum("neg")).first()
    return pts.withColumns({"P": F.lit(int(t[0] or 0)).cast("long"), "N": F.lit(int(t[1] or 0)).cast("long")})


def roc_curve(rows: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """threshold, fpr, tpr for every distinct score; rates are null when a class is absent."""
    pts = roc_points(rows, score, label)
    j = _with_totals(pts)
    return j.select(
        F.col("score").alias("threshold"),
        F.when(F.col("N") > 0, F.col("fp") / F.col("N")).alias("fpr"),
        F.when(F.col("P") > 0, F.col("tp") / F.col("P")).alias("tpr"),
    )


def classifier_metrics(rows: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """One row: rows, positives, positive_rate, roc_auc and average_precision.

    Both areas are null when only one class is present.
    """
    pts = roc_points(rows, score, label)
    # Negatives scored strictly below this score = N - fp (fp counts >= score).
    j = _with_totals(pts)
    below = F.col("N") - F.col("fp")
    auc_part = F.col("pos") * (below + 0.5 * F.col("neg"))
    precision = F.col("tp") / (F.col("tp") + F.col("fp"))
    ap_part = (F.col("pos") / F.col("P")) * precision
    agg = j.agg(
        F.first("P").alias("P"), F.first("N").alias("N"),
        F.sum(auc_part).alias("_auc"), F.sum(ap_part).alias("_ap"),
    )
    both = (F.col("P") > 0) & (F.col("N") > 0)
    out = agg.select(
        (F.col("P") + F.col("N")).cast("long").alias("rows"),
        F.col("P").cast("long").alias("positives"),
        (F.col("P") / (F.col("P") + F.col("N"))).alias("positive_rate"),
        F.when(both, F.col("_auc") / (F.col("P") * F.col("N"))).alias("roc_auc"),
        F.when(both, F.col("_ap")).alias("average_precision"),
    )
    empty = rows.sparkSession.range(1).select(
        F.lit(0).cast("long").alias("rows"), F.lit(0).cast("long").alias("positives"),
        F.lit(None).cast("double").alias("positive_rate"), F.lit(None).cast("double").alias("roc_auc"),
        F.lit(None).cast("double").alias("average_precision"),
    )
    return out.unionByName(empty).orderBy(F.col("rows").desc()).limit(1)
