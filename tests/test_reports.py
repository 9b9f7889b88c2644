"""Reports on features and models, against what plain Spark aggregates or the fitted rows say."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from connwatch.plans import encoding, streams
from connwatch.schema import FEATURES, LABEL
from connwatch.sources import Tables


def test_cardinality_is_near_the_exact_count(spark, odd):
    rows = Tables(spark, odd).conn_records()
    report = {r.column_name: r for r in encoding.feature_cardinality_approx(spark, odd).collect()}
    assert set(report) == {*FEATURES, LABEL}
    exact = rows.agg(*(F.count_distinct(c).alias(c) for c in report)).first()
    nulls = rows.agg(*(F.count_if(F.col(c).isNull()).alias(c) for c in report)).first()
    for c, r in report.items():
        assert r.nulls == nulls[c]
        assert r.approx_distinct == pytest.approx(exact[c], rel=0.05)


def test_selected_slots_are_the_ten_best_of_the_scores(spark, small):
    scores = encoding.chi_square_scores(spark, small).collect()
    best = sorted(sorted(scores, key=lambda r: (r.p_value, -r.statistic, r.slot))[:10], key=lambda r: r.slot)
    full = {r.record_id: r.features for r in encoding.onehot_features(spark, small).collect()}
    selected = encoding.chi_square_select(spark, small).collect()
    assert len(selected) == len(full)
    assert all(list(r.selected) == [full[r.record_id][s.slot] for s in best] for r in selected)


def test_debug_view_counts_every_row(spark, small, capsys):
    counts = streams.debug_sink(spark, small, rows=2)
    feed = Tables(spark, small).feed_messages().where("topic = 'netconn.v1'")
    assert counts.agg(F.sum("input_rows")).first()[0] == feed.count()
    assert "Batch 0" in capsys.readouterr().out
