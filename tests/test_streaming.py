"""Streams: restarts, replays and micro-batching never change what ends up in the tables."""

from __future__ import annotations

import json
import time

from pyspark.sql import functions as F

from connwatch.operators.messages import prepare
from connwatch.plans import messages, streams
from connwatch.sources import Tables


def _same(a, b, drop=("model_version",)):
    cols = [c for c in a.columns if c not in drop]
    return a.select(cols).exceptAll(b.select(cols)).count() == 0 and b.select(cols).exceptAll(a.select(cols)).count() == 0


def test_detector_restart_and_replay(spark, small, work):
    one = streams.run_detection(spark, small, f"{work}/one", [range(streams.LANDING_BATCHES)])
    kept = streams.run_detection(spark, small, f"{work}/kept", [range(0, 2), range(2, streams.LANDING_BATCHES)])
    lost = streams.run_detection(spark, small, f"{work}/lost", [range(0, 2), range(2, streams.LANDING_BATCHES)],
                                 lose_checkpoint=True)
    base = one.detected().cache()
    assert base.count() > 0
    for other in (kept, lost):
        assert _same(base, other.detected())
        assert _same(one.rejected(), other.rejected(), drop=())
        assert _same(one.alerts(), other.alerts(), drop=("model_version",))
        assert _same(one.ledger().drop("committed_at"), other.ledger().drop("committed_at"), drop=())
    # Laws: one table per key, table agrees with the prediction, no rejected message stored.
    assert base.groupBy("id", "trans_time").count().where("count > 1").count() == 0
    assert base.where("(table_name = 'normal') <> (xattack = 0)").count() == 0
    feed = Tables(spark, small).feed_messages().where(F.col("topic") == "netconn.v1")
    valid_ids = prepare(feed).where("reason IS NULL").select("id").distinct()
    assert base.select("id").distinct().exceptAll(valid_ids).count() == 0
    # The ledger ends one past the highest offset of every partition.
    led = {r.partition: r.next_offset for r in one.ledger().collect()}
    top = {r.partition: r.max_offset for r in messages.max_offsets(spark, small).where("topic = 'netconn.v1'").collect()}
    assert led == {p: m + 1 for p, m in top.items()}


def test_backlog_is_worked_off_in_bounded_batches(spark, small, work):
    most = 300
    rows = sorted(streams.backlog_detection(spark, small, most=most, work=work).collect(), key=lambda r: (r.partition, r.batch))
    committed = {r.partition: r.start_offset for r in messages.starting_offsets(spark, small).collect()}
    offsets = {}
    for r in Tables(spark, small).feed_messages().where("topic = 'netconn.v1'").select("partition", "offset").distinct().collect():
        offsets.setdefault(r.partition, []).append(r.offset)
    sizes, reached = {}, {}
    for r in rows:
        first = committed[r.partition] if committed[r.partition] >= 0 else min(offsets[r.partition])
        assert r.start_offset == reached.get(r.partition, first)
        assert r.scored + r.rejected == sum(r.start_offset <= o < r.next_offset for o in offsets[r.partition])
        reached[r.partition] = r.next_offset
        sizes[r.batch] = sizes.get(r.batch, 0) + r.scored + r.rejected
    assert sorted(sizes) == list(range(len(sizes))) and len(sizes) > 1 and max(sizes.values()) <= most
    assert reached == {p: max(o) + 1 for p, o in offsets.items() if max(o) >= committed[p]}


def test_stream_scoring_equals_batch(spark, small):
    batch = streams.score_batch(spark, small)
    stream = streams.score_stream(spark, small)
    assert batch.count() > 0
    assert _same(batch, stream)


def test_checkpoint_resume_delivers_each_row_once(spark, small):
    resumed = streams.checkpoint_resume(spark, small)
    direct = Tables(spark, small).feed_messages().where("topic = 'netconn.v1'").select(*streams.envelope_text())
    assert _same(resumed, direct, drop=())


def test_stream_sink_equals_batch_decode(spark, small):
    assert _same(streams.stream_sink(spark, small), messages.decode_messages(spark, small), drop=())


def test_model_refresh_laws(spark, small):
    out = streams.model_refresh(spark, small).orderBy("batch_id").collect()
    versions = [r.model_version for r in out]
    assert versions == sorted(versions) and len(set(versions)) == 2
    feed = Tables(spark, small).feed_messages().where(F.col("topic") == "netconn.v1")
    valid = prepare(feed).where("reason IS NULL").select("topic", "partition", "offset").distinct().count()
    assert sum(r.records for r in out) == valid
