"""Laws of the labelled-export queries that have no fixed output."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from connwatch.plans import labelled

CLOCK = dt.datetime(2026, 10, 5, 12, 0, tzinfo=dt.timezone.utc)


def test_ids_are_distinct_and_stable(spark, odd):
    first = labelled.assign_ids(spark, odd)
    n = first.count()
    assert first.select("id").distinct().count() == n
    assert first.where(F.col("id").isNull()).count() == 0
    again = labelled.assign_ids(spark, odd)
    assert first.exceptAll(again).count() == 0


def test_one_clock_per_run(spark, small):
    stamped = labelled.stamp_time(spark, small, CLOCK)
    times = stamped.select("trans_time").distinct().collect()
    assert len(times) == 1
    assert times[0][0] == CLOCK.replace(tzinfo=None)


def test_preview_is_the_first_rows_by_id(spark, small):
    rows = labelled.preview(spark, small).collect()
    ids = [r.record_id for r in rows]
    assert ids == sorted(ids) and len(ids) == 20
    smallest = labelled.labelled_scan(spark, small).orderBy("record_id").limit(20).select("record_id").collect()
    assert ids == [r.record_id for r in smallest]
