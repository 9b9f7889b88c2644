"""Classifiers, metrics and class balancing on small hand-made data."""

from __future__ import annotations

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F
from connwatch.operators.metrics import confusion_counts, eval_metrics
from connwatch.operators.sampling import _shard_shares, balance_classes, centroid_undersample, sharded_undersample


def test_metrics_golden_example(spark):
    pairs = [(0.0, 0.0)] * 3 + [(0.0, 1.0), (1.0, 1.0), (1.0, 1.0), (1.0, 0.0), (2.0, 0.0)]
    df = spark.createDataFrame(pairs, "label double, prediction double")
    m = eval_metrics(df).first()
    assert (m.total, m.correct) == (8, 5)
    assert m.accuracy == pytest.approx(0.625)
    assert m.weighted_precision == pytest.approx(0.55)
    assert m.weighted_f1 == pytest.approx(0.583333, abs=1e-6)
    for metric, value in [("weightedPrecision", m.weighted_precision), ("weightedFMeasure", m.weighted_f1)]:
        ev = MulticlassClassificationEvaluator(metricName=metric)
        assert ev.evaluate(df) == pytest.approx(value)
    conf = {(r.label, r.prediction): r.rows for r in confusion_counts(df).collect()}
    assert conf[(0.0, 0.0)] == 3 and sum(conf.values()) == 8


def test_kmeans_golden_centres(spark):
    df = spark.createDataFrame([(Vectors.dense(p),) for p in [[0, 0], [0, 2], [10, 10], [10, 12]]], ["features"])
    centres = sorted(tuple(r.features) for r in centroid_undersample(df, 2).collect())
    assert centres == [(0.0, 1.0), (10.0, 11.0)]
    mean = centroid_undersample(df, 1).first().features
    assert mean == [5.0, 6.0]


def test_shard_shares_sum_to_k():
    shares = _shard_shares({0: 10, 1: 7, 2: 3}, 9)
    assert sum(shares.values()) == 9
    assert all(shares[s] <= n for s, n in {0: 10, 1: 7, 2: 3}.items())


def _vectors(spark, normal=12, attack=4):
    rows = [(i, 0.0, Vectors.dense([float(i % 5), float(i % 3)])) for i in range(normal)]
    rows += [(100 + i, 1.0 + i % 2, Vectors.dense([20.0 + i, 1.0])) for i in range(attack)]
    return spark.createDataFrame(rows, ["record_id", "label", "features"])


def test_sharded_undersample_laws(spark):
    vec = _vectors(spark, normal=40, attack=6)
    normal = vec.where("label = 0")
    out = sharded_undersample(normal, 6, shards=3).collect()
    assert len(out) <= 6
    assert sum(r.members for r in out) == 40
    bounds = normal.select(F.min(F.col("record_id"))).first()
    assert bounds is not None
    for r in out:
        assert 0.0 <= r.features[0] <= 4.0 and 0.0 <= r.features[1] <= 2.0
    assert len({r.centroid_id for r in out}) == len(out)


def test_balance_classes_keeps_attacks(spark):
    vec = _vectors(spark, normal=12, attack=4)
    out = balance_classes(vec).collect()
    attacks = [r for r in out if r.label != 0]
    normals = [r for r in out if r.label == 0]
    assert len(attacks) == 4 and len(normals) <= 4
    assert all(r.record_id is None for r in normals)
    # Normal rows not the majority: returned unchanged.
    same = balance_classes(_vectors(spark, normal=3, attack=4)).count()
    assert same == 7
