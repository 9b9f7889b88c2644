"""Hold-out records seen in training, and the choice of a forest's settings."""

from __future__ import annotations

from pyspark.sql import functions as F

from connwatch.operators import models
from connwatch.plans import assessment, training
from connwatch.schema import CATEGORICAL, FEATURES
from connwatch.sources import Tables


def _features(row):
    return tuple(row[c] if c in CATEGORICAL else row[c] + 0.0 for c in FEATURES)


def test_tuning_publishes_the_best_setting(spark, small, work):
    report = assessment.model_tuning(spark, small, work, [(3, 2), (3, 4), (5, 2)]).collect()
    train = training.training_rows(Tables(spark, small).record_log()).where("side = 'train'")
    assert {r.validated for r in report} == {train.count()}
    best, = (r for r in report if r.chosen)
    assert (best.weighted_f1, -best.trees, -best.depth) == max((r.weighted_f1, -r.trees, -r.depth) for r in report)
    forest = models.load_version(spark, work, models.latest_version(spark, work).version).stages[-1]
    assert (forest.getNumTrees, forest.getOrDefault("maxDepth")) == (best.trees, best.depth)
    # Equal records share a fold, whatever the sign of their zeros.
    pair = spark.createDataFrame([(0.0,), (-0.0,)], "x double").select(
        *(F.lit("tcp").alias(c) if c in CATEGORICAL else F.col("x").alias(c) for c in FEATURES))
    assert pair.select(F.xxhash64(assessment.same_features())).distinct().count() == 1
