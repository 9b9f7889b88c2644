"""Vector links and best matches against all pairs computed by numpy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from connwatch.llm.top_scores import top_scores
from connwatch.llm.vector_links import linked_vectors

VECTORS = "vec_id long, embedding array<float>, label int, low string, id string"
ODD = [None, [], [0.0] * 8, [1.0, None] + [0.5] * 6, [float("nan")] + [1.0] * 7, [float("inf")] + [1.0] * 7, [1.0, 2.0], [2.0, 4.0]]


@pytest.fixture(scope="module")
def vectors() -> list[tuple]:
    """Clusters of different width with repeated vectors, in three labels, and odd rows."""
    draw = np.random.default_rng(4)
    rows = []
    for size, spread in [(1, 0)] * 300 + [(2, 0.1), (9, 0.2), (40, 0.12), (30, 0.0), (1200, 0.13)]:
        centre, label = draw.normal(size=8), int(draw.integers(3))
        rows += [((centre + spread * draw.normal(size=8)) * draw.uniform(0.5, 2), label) for _ in range(size)]
    rows = [([float(np.float32(x)) for x in v], label if i % 50 else None) for i, (v, label) in enumerate(rows)]
    rows += [(v, 1) for v in ODD] + rows[:20]
    order = draw.permutation(len(rows))
    return [(i, *rows[j], "x", "y") for i, j in enumerate(order.tolist())]


def usable(vector) -> bool:
    return bool(vector) and all(x is not None and np.isfinite(x) for x in vector)


def test_links_equal_all_pairs(spark, vectors):
    n = len(vectors)
    linked = np.zeros((n, n), bool)
    for label in range(3):
        for length in (2, 8):
            own = [i for i, v, own_label, *_ in vectors if own_label == label and usable(v) and any(v) and len(v) == length]
            if own:
                unit = np.array([vectors[i][1] for i in own])
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                linked[np.ix_(own, own)] = unit @ unit.T >= 0.93
    np.fill_diagonal(linked, False)
    component = np.arange(n)
    while True:
        least = np.minimum(component, np.where(linked, component, n).min(1))
        if (least == component).all():
            break
        component = least
    got = sorted(linked_vectors(spark.createDataFrame(vectors, VECTORS).repartition(6)).collect())
    assert [r.vec_id for r in got] == list(range(n))
    assert [r.n_links for r in got] == linked.sum(1).tolist()
    assert [r.component_id for r in got] == component.tolist()
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_best_matches_equal_all_scores(spark, vectors):
    got: dict[int, list] = {}
    for r in top_scores(spark.createDataFrame(vectors, VECTORS).repartition(5), F.col("vec_id") % 20 == 0, 7).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    codes = {i: np.floor(64 * np.array(v, float)).astype(int) for i, v, *_ in vectors if usable(v)}
    for query in [i for i in codes if i % 20 == 0]:
        scores = sorted((-int(codes[query] @ c), i) for i, c in codes.items() if i != query and len(c) == len(codes[query]))[:7]
        assert sorted(got.pop(query, [])) == [(k + 1, i, -s) for k, (s, i) in enumerate(scores)]
    assert not got


def test_fewer_vectors_than_asked_for_and_none(spark):
    few = spark.createDataFrame([(20, [1.0, 0.0], 1, "", ""), (3, [1e6, 0.5], 1, "", ""), (2, [1e6, 0.0], 1, "", "")], VECTORS)
    assert [tuple(r) for r in top_scores(few, F.col("vec_id") % 20 == 0).orderBy("rank").collect()] == [
        (20, 1, 2, 64 * 64_000_000), (20, 2, 3, 64 * 64_000_000)]
    assert top_scores(few.limit(0), F.lit(True)).collect() == linked_vectors(few.limit(0)).collect() == []
