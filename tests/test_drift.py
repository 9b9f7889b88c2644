"""Feature drift and the running sums under it, against plain Python."""

from __future__ import annotations

import random

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from connwatch.operators.drift import feature_drift
from connwatch.schema import CATEGORICAL, FEATURES, feature_fields


def _connections(spark, n, seed, shift=0.0):
    """Connections made up for the test."""
    draw = random.Random(seed)
    rows = [tuple(draw.choice(["tcp", "TCP", " tcp", f"s{seed}"]) if c in CATEGORICAL else
                  float(draw.randint(-5, 5)) + shift for c in FEATURES) for _ in range(n)]
    return rows, spark.createDataFrame(rows, StructType(feature_fields()))


def test_drift_matches_brute_force(spark, work):
    (a, trained), (b, received) = _connections(spark, 300, 1), _connections(spark, 170, 2, 1.0)
    out = {r.feature: r for r in feature_drift(trained, received, work).collect()}
    assert list(sorted(out)) == sorted(FEATURES)
    for i, c in enumerate(FEATURES):
        x, y = [r[i] for r in a], [r[i] for r in b]
        if c in CATEGORICAL:
            distance = sum(abs(x.count(v) / len(x) - y.count(v) / len(y)) for v in {*x, *y}) / 2
            assert abs(out[c].unseen_share - sum(v not in x for v in y) / len(y)) < 1e-12
            assert out[c].unseen_share <= out[c].distance <= 1
        else:
            distance = max(abs(sum(v <= at for v in x) / len(x) - sum(v <= at for v in y) / len(y)) for at in {*x, *y})
            assert out[c].unseen_share is None
        assert abs(out[c].distance - distance) < 1e-12


def test_drift_of_an_empty_side_is_null(spark, work):
    _, rows = _connections(spark, 5, 1)
    for i, sides in enumerate([(rows, rows.limit(0)), (rows.limit(0), rows), (rows.limit(0), rows.limit(0))]):
        out = feature_drift(*sides, f"{work}/{i}")
        assert out.count() == len(FEATURES)
        assert out.where(F.col("distance").isNotNull() | F.col("unseen_share").isNotNull()).count() == 0
