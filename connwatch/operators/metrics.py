"""Hold-out metrics from (label, prediction) pairs.

Everything derives from the confusion counts, one row per (label, prediction)
pair that occurs. Those are computed with one partial aggregate over the
scored rows; the rest works on that table, whose size is bounded by the
number of classes squared, not by the data.

For class c with n_c true rows, p_c predictions and tp_c correct ones over N:
accuracy = sum tp_c / N; weighted precision = sum (n_c / N)(tp_c / p_c), a
term being 0 when p_c is 0; weighted F1 = sum (n_c / N) 2 tp_c / (n_c + p_c).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def confusion_counts(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    return scored.groupBy(
        F.col(label).cast("double").alias("label"), F.col(prediction).cast("double").alias("prediction")
    ).agg(F.count(F.lit(1)).alias("rows"))


def metrics_from_confusion(conf: DataFrame) -> DataFrame:
    """One row: total, correct, accuracy, weighted_precision, weighted_f1."""
    per_label = conf.groupBy(F.col("label").alias("c")).agg(
        F.sum("rows").alias("n_c"),
        F.sum(F.when(F.col("label") == F.col("prediction"), F.col("rows")).otherwise(0)).alias("tp_c"),
    )
    per_pred = conf.groupBy(F.col("prediction").alias("c")).agg(F.sum("rows").alias("p_c"))
    classes = per_label.join(per_pred, "c", "left").fillna(0, subset=["p_c"])
    agg = classes.agg(
        F.sum("n_c").cast("bigint").alias("total"),
        F.sum("tp_c").cast("bigint").alias("correct"),
        F.sum(F.when(F.col("p_c") > 0, F.col("n_c") * F.col("tp_c") / F.col("p_c")).otherwise(0.0)).alias("wp"),
        F.sum(F.col("n_c") * 2.0 * F.col("tp_c") / (F.col("n_c") + F.col("p_c"))).alias("wf"),
    )
    return agg.select(
        "total",
        "correct",
        (F.col("correct") / F.col("total")).alias("accuracy"),
        (F.col("wp") / F.col("total")).alias("weighted_precision"),
        (F.col("wf") / F.col("total")).alias("weighted_f1"),
    )


def eval_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    return metrics_from_confusion(confusion_counts(scored, label, prediction))
