"""Offsets, the ledger and start positions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from connwatch.sources import Tables
from connwatch.sources.stream import landing_batches


def test_landing_batches_are_consecutive_per_partition(spark, medium):
    feed = Tables(spark, medium).feed_messages()
    tagged = landing_batches(feed, 4)
    spans = tagged.groupBy("topic", "partition", "landing_batch").agg(
        F.min("offset").alias("lo"), F.max("offset").alias("hi")).collect()
    by_part = {}
    for r in spans:
        by_part.setdefault((r.topic, r.partition), []).append((r.landing_batch, r.lo, r.hi))
    for batches in by_part.values():
        batches.sort()
        for (_, _, hi), (_, lo, _) in zip(batches, batches[1:]):
            assert hi < lo
    assert tagged.count() == feed.count()
