"""Sharded centres account for every row, however few are asked for."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.sql import Row
from pyspark.sql import functions as F

from connwatch.operators import clustering, sampling
from connwatch.operators.sampling import centroid_undersample, sharded_undersample


@pytest.mark.parametrize("k", [0, 1, 2, 6])
def test_members_sum_to_the_rows(spark, k):
    rows = spark.range(40).select(F.col("id").alias("record_id"), array_to_vector(F.array(
        (F.col("id") % 9).cast("double"), (F.col("id") % 4).cast("double"))).alias("features"))
    centres = sharded_undersample(rows, k).collect()
    assert sum(r.members for r in centres) == (40 if k else 0)
    assert len(centres) <= k


def test_exact_centres_start_at_distinct_points(spark):
    rows = spark.range(60).select(array_to_vector(F.array((F.col("id") % 12).cast("double"))).alias("features"))
    assert {r.features[0] for r in centroid_undersample(rows, 12).collect()} == set(map(float, range(12)))


def _rows(spark, n: int):
    """Points in clusters of different size, one slot with a heavy tail as byte counts have."""
    draw = np.random.default_rng(3)
    x = np.column_stack([np.round(draw.pareto(1.2, n) * 100), draw.normal(size=n) + 10 * draw.integers(0, 5, n), draw.normal(size=n)])
    return x, spark.createDataFrame([(i, Vectors.dense(v)) for i, v in enumerate(x.tolist())], ["record_id", "features"]).repartition(4)


def _cost(x, centres) -> float:
    c = np.array([r.features for r in centres])
    return float(np.maximum((x * x).sum(1)[:, None] + (c * c).sum(1) - 2 * x @ c.T, 0).min(1).sum())


def test_shards_of_neighbours_come_close_to_one_clustering(spark):
    x, rows = _rows(spark, 4000)
    whole = sampling._kmeans_numpy(x, np.ones(len(x)), 1500, 1, 30)[0]
    drawn, near = (sampling.sharded_undersample(rows, 1500, 8, neighbours=n).collect() for n in (False, True))
    assert len(near) <= 1500 and sum(r.members for r in near) == len(x)
    assert _cost(x, near) < min(1.3 * _cost(x, [Row(features=c) for c in whole]), _cost(x, drawn))


@pytest.mark.parametrize("k", [1, 3])
def test_few_centres_of_many_rows(spark, k, monkeypatch):
    monkeypatch.setattr(sampling, "SHARD_ROWS", 500)  # so that rows are summed up first
    monkeypatch.setattr(sampling, "SUMMARY", 40)
    x, rows = _rows(spark, 6000)
    found = sampling.sharded_undersample(rows, k, neighbours=True).collect()
    assert len(found) == k and sum(r.members for r in found) == len(x)
    mean = sum(np.array(r.features) * r.members for r in found) / len(x)
    assert mean == pytest.approx(x.mean(0), rel=0.02, abs=0.02)


def test_clustering_ends_at_the_nearest_centres():
    draw = np.random.default_rng(5)
    x, weight = draw.normal(size=(600, 3)), draw.integers(1, 4, 600).astype(float)
    centres, assign = sampling._kmeans_numpy(x, weight, 400, 1, 100)
    distance = ((x[:, None] - centres) ** 2).sum(2)
    assert distance[np.arange(600), assign] == pytest.approx(distance.min(1))
    for c in np.unique(assign):
        assert centres[c] == pytest.approx(np.average(x[assign == c], axis=0, weights=weight[assign == c]))


def _plain_kmeans(x, c, turns: int):
    for _ in range(turns):
        own = ((x[:, None] - c) ** 2).sum(2).argmin(1)
        c = np.array([x[own == i].mean(0) if (own == i).any() else c[i] for i in range(len(c))])
    return c


@pytest.mark.parametrize("k", [40, 600])
def test_many_centres_are_those_of_comparing_every_row_with_every_centre(spark, k, monkeypatch):
    monkeypatch.setattr(sampling, "FEW_CENTRES", 10)
    monkeypatch.setattr(sampling, "KMEANS_MAX_ITER", 2)
    monkeypatch.setattr(clustering, "CELL_ROWS", 50)
    started = []
    monkeypatch.setattr(clustering, "_up_to", lambda points, k, first=clustering._up_to: started.append((points, first(points, k))) or started[-1][1])
    x, rows = _rows(spark, 900)
    found = centroid_undersample(rows, k).collect()
    points, chosen = started[0]
    expected = _plain_kmeans(x, np.array([r.x for r in points.where(chosen).collect()]), 2)
    assert sorted(r.centroid_id for r in found) == list(range(k))
    assert np.array(sorted(r.features for r in found)) == pytest.approx(np.array(sorted(expected.tolist())))


def test_no_more_centres_than_distinct_rows(spark, monkeypatch):
    monkeypatch.setattr(sampling, "FEW_CENTRES", 10)
    rows = spark.range(300).select(array_to_vector(F.array((F.col("id") % 25).cast("double"), F.lit(0.0))).alias("features"))
    assert sorted(r.features[0] for r in centroid_undersample(rows, 60).collect()) == list(map(float, range(25)))
