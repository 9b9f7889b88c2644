"""The keyed tables: latest write wins, replays overwrite themselves, compaction is stable."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from connwatch.operators.keyed import resolve_latest
from connwatch.schema import STORED_SCHEMA
from connwatch.sources.store import KeyedStore

T0 = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)


def _row(seq, table, key, when, code, written):
    values = {f.name: None for f in STORED_SCHEMA.fields}
    values.update(write_seq=seq, table_name=table, id=key, trans_time=when, xattack=code,
                  label_source="predicted", model_version="v1", written_at=written, duration=float(seq))
    return tuple(values[f.name] for f in STORED_SCHEMA.fields)


def _log(spark, rows):
    return spark.createDataFrame(rows, STORED_SCHEMA)


def test_latest_write_wins_across_tables(spark):
    t1, t2 = T0, T0 + dt.timedelta(hours=1)
    rows = [
        _row(1, "normal", "a", t1, 0.0, t1),
        _row(2, "anomaly", "a", t1, 3.0, t2),   # rescored: moves to the other table
        _row(2, "anomaly", "a", t1, 3.0, t2),   # replayed copy of that write
        _row(1, "normal", "a", t2, 0.0, t1),    # same id, new time: a second record
        _row(3, "normal", "A", t1, 0.0, t2),    # keys are case-sensitive
    ]
    out = {(r.id, r.trans_time): r for r in resolve_latest(_log(spark, rows)).collect()}
    assert len(out) == 3
    first = out[("a", t1.replace(tzinfo=None))]
    assert (first.table_name, first.write_seq, first.xattack) == ("anomaly", 2, 3.0)
    again = resolve_latest(resolve_latest(_log(spark, rows)))
    assert again.count() == 3


def test_replayed_write_replaces_itself(spark, work):
    store = KeyedStore(spark, work)
    rows = _log(spark, [_row(1, "normal", "a", T0, 0.0, T0), _row(1, "anomaly", "b", T0, 2.0, T0)])
    batch = rows.withColumn("write_id", F.lit("run-0000000001"))
    store.write(batch, records=batch)
    store.write(batch, records=batch)
    assert store.log().count() == 2
    assert store.current().count() == 2


def test_compaction_is_stable(spark, work):
    store = KeyedStore(spark, work)
    rows = [_row(1, "normal", "a", T0, 0.0, T0), _row(2, "anomaly", "a", T0, 1.0, T0)]
    log = _log(spark, rows).withColumn("write_id", F.concat(F.lit("seq="), F.col("write_seq")))
    store.write(log, records=log)
    before = sorted(map(tuple, store.current().select("id", "table_name", "write_seq").collect()))
    store.compact()
    after = sorted(map(tuple, store.current().select("id", "table_name", "write_seq").collect()))
    store.compact()
    twice = sorted(map(tuple, store.current().select("id", "table_name", "write_seq").collect()))
    assert before == after == twice == [("a", "anomaly", 2)]
    # A write after the snapshot stays visible, whatever its clock says.
    late = _log(spark, [_row(5, "normal", "a", T0, 0.0, T0)]).withColumn("write_id", F.lit("late"))
    store.write(late, records=late)
    assert store.current().first().write_seq == 5


def _write(store, spark, write_id, *rows):
    part = _log(spark, list(rows)).withColumn("write_id", F.lit(write_id))
    store.write(spark.createDataFrame([(write_id,)], "write_id string"), records=part)


def _current(store):
    return sorted((tuple(r) for r in store.current().select("id", "trans_time", "write_seq").collect()), key=str)


def test_compaction_writes_only_changed_days(spark, work):
    store = KeyedStore(spark, work)
    days = [T0 + dt.timedelta(days=i) for i in range(3)]
    _write(store, spark, "one", *(_row(1, "normal", x, d, 0.0, T0) for d in days for x in "ab"), _row(1, "normal", "a", None, 0.0, T0))
    first = store.compact()
    before = store.snapshot(first).collect()
    _write(store, spark, "two", _row(2, "anomaly", "a", days[1], 3.0, T0), _row(2, "normal", "c", days[1], 0.0, T0))
    wanted = _current(store)
    second = store.compact()
    assert _current(store) == wanted and len(wanted) == 8
    rewritten = {d: name for d, name in store._days_of(second).items() if name == second}
    assert len(rewritten) == 1 and len(store._days_of(second)) == 4
    # A reader of the old snapshot isn't disturbed, and the day written anew is all that new readers don't need.
    assert sorted(map(str, store.snapshot(first).collect())) == sorted(map(str, before))
    assert [r.path for r in store.replaced_folders().collect()] == [f"{work}/snapshots/snapshot={first}/day={next(iter(rewritten))}"]
    assert store.snapshot(store.compact()).count() == 8


def test_row_beaten_by_a_write_since_repeated_comes_back(spark, work):
    store = KeyedStore(spark, work)
    _write(store, spark, "one", _row(1, "normal", "a", T0, 0.0, T0), _row(1, "normal", "b", T0, 0.0, T0))
    _write(store, spark, "two", _row(2, "anomaly", "a", T0, 3.0, T0))
    store.compact()
    _write(store, spark, "two", _row(2, "anomaly", "c", T0, 3.0, T0))
    at = T0.replace(tzinfo=None)
    wanted = [("a", at, 1), ("b", at, 1), ("c", at, 2)]
    assert _current(store) == wanted
    assert store.replaced_folders().count() == 0  # the snapshot in use still holds the replaced attempt
    store.compact()
    assert _current(store) == wanted
    assert sum("/data/part=records/attempt=" in r.path for r in store.replaced_folders().collect()) == 1
    _write(store, spark, "one")
    _write(store, spark, "two")
    store.compact()
    assert _current(store) == []


def test_write_committed_during_compaction_survives(spark, work, monkeypatch):
    from connwatch.sources import store as module

    store = KeyedStore(spark, work)
    first = _log(spark, [_row(1, "normal", "a", T0, 0.0, T0)]).withColumn("write_id", F.lit("one"))
    second = _log(spark, [_row(1, "normal", "b", T0, 0.0, T0)]).withColumn("write_id", F.lit("two"))
    store.write(first, records=first)
    resolve = module.resolve_latest

    def write_meanwhile(*args):
        monkeypatch.setattr(module, "resolve_latest", resolve)
        store.write(second, records=second)
        return resolve(*args)

    monkeypatch.setattr(module, "resolve_latest", write_meanwhile)
    assert store.snapshot(store.compact()).count() == 1
    assert sorted(r.id for r in store.current().collect()) == ["a", "b"]


def test_a_write_may_hold_alerts_only(spark, work):
    store = KeyedStore(spark, work)
    alerts = spark.createDataFrame([("w", "a", 3.0, "smurf")], "write_id string, id string, xattack double, attack_type string")
    store.write(alerts, alerts=alerts)
    assert [(r.id, r.xattack, r.attack_type) for r in store.alerts().collect()] == [("a", 3.0, "smurf")]
    assert store.log() is None
