"""How far the features of two sets of connections differ.

Both measures compare shares of rows, so the sets may differ in size. All
features are counted by value in one aggregate, which combines before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from connwatch.operators.running import running_sums
from connwatch.schema import CATEGORICAL, FEATURES


def _value_counts(trained: DataFrame, received: DataFrame) -> DataFrame:
    """How many rows of each set have each value of each feature."""
    sides = trained.select(*FEATURES, F.lit(1).alias("t"), F.lit(0).alias("r")).union(
        received.select(*FEATURES, F.lit(0), F.lit(1)))
    values = F.array(*(F.struct(
        F.lit(c).alias("feature"), (F.lit(None) if c in CATEGORICAL else F.col(c)).cast("double").alias("number"),
        (F.col(c) if c in CATEGORICAL else F.lit(None)).cast("string").alias("text")) for c in FEATURES))
    return sides.select("t", "r", F.inline(values)).groupBy("feature", "number", "text").agg(
        F.sum("t").alias("t"), F.sum("r").alias("r"))


def feature_drift(trained: DataFrame, received: DataFrame, work: str) -> DataFrame:
    """Per feature its ``distance`` between the two sets and the ``unseen_share`` of ``received``.

    For a numeric feature, distance is the largest difference between the shares
    of rows up to any value (Kolmogorov-Smirnov). For a categorical one it is half
    the sum of the differences of the values' shares, and unseen_share is the
    share of received rows whose value no trained row has. Both are null if a set
    is empty. Features must not be null. ``work`` is a new folder for intermediate tables.
    """
    spark = trained.sparkSession
    _value_counts(trained, received).write.parquet(f"{work}/counts")
    counts = spark.read.parquet(f"{work}/counts")
    totals = counts.groupBy("feature").agg(F.sum("t").alias("all_t"), F.sum("r").alias("all_r"))
    trained_share, received_share = F.col("t") / F.nullif("all_t", F.lit(0)), F.col("r") / F.nullif("all_r", F.lit(0))
    apart = F.abs(trained_share - received_share)

    numbers = counts.where("text IS NULL").select("feature", "number", "t", "r")
    numeric = running_sums(numbers, ["feature"], "number", ["t", "r"], f"{work}/ranges").join(totals, "feature").groupBy(
        "feature").agg(F.max(apart).alias("distance"), F.lit(None).cast("double").alias("unseen_share"))
    unseen = F.sum(F.when(F.col("t") == 0, received_share).otherwise(0.0))
    texts = counts.where("text IS NOT NULL").join(totals, "feature").groupBy("feature").agg(
        (F.sum(apart) / 2).alias("distance"), unseen.alias("unseen_share"))
    # The sums' rounding must not push a distance above 1 or below the unseen share.
    known = F.col("distance").isNotNull()  # greatest and least pass over nulls
    texts = texts.select(
        "feature", F.when(known, F.least(F.greatest("distance", "unseen_share"), F.lit(1.0))).alias("distance"),
        F.when(known, F.least("unseen_share", F.lit(1.0))).alias("unseen_share"))
    features = spark.range(1).select(F.explode(F.array(*map(F.lit, FEATURES))).alias("feature"))
    return features.join(numeric.union(texts), "feature", "left")
