"""Scalar functions and message decoding on small hand-made rows."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from connwatch.functions.scalars import alert_text, label_class, parse_event_time, parse_number, parse_numbers, split_side
from connwatch.operators.messages import decode, prepare
from connwatch.schema import FEATURES, NUMERIC


def _one_col(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(fn(F.col("s"))).collect()]


def test_parse_number(spark):
    got = _one_col(spark, [" 12 ", "1e2", "NaN", "-Infinity", "infinity", "x", "", "n/a", "1,5", "-1", None,
                           "1.5d", "inf", "\t7\n", ".5", "+3"], parse_number)
    assert got[:2] == [12.0, 100.0]
    assert math.isnan(got[2])
    assert got[3] == -math.inf and got[4] == math.inf
    assert got[5:11] == [None, None, None, None, -1.0, None]
    assert got[11:] == [None, None, 7.0, 0.5, 3.0]


def test_numbers_parsed_together_are_those_parsed_singly(spark):
    rows = [["1", "-2.5"], ["1,5", "2"], ["1", None], ["", "1"], ["1", ""], [" 1 ", "2\n"], ["1,", "007"], ["1.5d", "3"], ["1e2", "x"]]
    df = spark.createDataFrame([(r,) for r in rows], "t array<string>")
    for r in df.select(parse_numbers(F.col("t")).alias("all"), F.transform("t", parse_number).alias("each")).collect():
        assert r.all == r.each


def test_parse_event_time(spark):
    got = _one_col(spark, ["2026-10-01T00:02:23.385Z", "2026-10-01T02:03:49+02:00", "2026-10-01 05:00:00",
                           "not-a-time", None, "2026"], parse_event_time)
    utc = dt.timezone.utc
    as_utc = [g.replace(tzinfo=None) if g else None for g in got]
    spark_tz = spark.conf.get("spark.sql.session.timeZone")
    assert spark_tz == "UTC"
    assert as_utc[0] == dt.datetime(2026, 10, 1, 0, 2, 23, 385000)
    assert as_utc[1] == dt.datetime(2026, 10, 1, 0, 3, 49)
    assert as_utc[2] == dt.datetime(2026, 10, 1, 5, 0, 0)
    assert as_utc[3:] == [None, None, None]
    assert utc is not None


def test_label_class(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (None,), (float("nan"),), (-1.0,), (41.0,)], "x double")
    assert [r[0] for r in df.select(label_class(F.col("x"))).collect()] == [
        "normal", "anomaly", "reject", "reject", "anomaly", "anomaly"]


def test_split_is_portable_and_repeatable(spark):
    df = spark.range(0, 2000).repartition(7)
    a = {r[0]: r[1] for r in df.select("id", split_side(F.col("id"))).collect()}
    b = {r[0]: r[1] for r in df.repartition(3).select("id", split_side(F.col("id"))).collect()}
    assert a == b
    share = sum(v == "train" for v in a.values()) / len(a)
    assert 0.65 < share < 0.75


def test_alert_text(spark):
    df = spark.createDataFrame([("a", "syn_storm")], "id string, name string")
    assert df.select(alert_text(F.col("id"), F.col("name"))).first()[0] == "Id: a\nAttack type: syn_storm"


def _envelopes(spark, payloads):
    rows = [("netconn.v1", 0, i, dt.datetime(2026, 10, 1, 0, 0, i), 0, None,
             None if p is None else p.encode("utf-8")) for i, p in enumerate(payloads)]
    return spark.createDataFrame(
        rows, "topic string, partition int, offset bigint, timestamp timestamp, timestampType int, "
        "key binary, value binary")


def _message(**overrides):
    fields = {c: "0" for c in FEATURES}
    fields.update(protocol_type="tcp", service="http", flag="SF", id="c01", trans_time="2026-10-01T00:00:00Z")
    fields.update(overrides)
    return "{" + ",".join(f'"{k}":"{v}"' for k, v in fields.items()) + "}"


def test_decode_corrupt_and_field_rules(spark):
    # Payloads made up for the test: valid, truncated, empty, null, an array, a bare number, misspelt id.
    payloads = [_message(), '{"id":"c02","dur', "", None, "[1,2]", '{"id":"c03","duration":1.5,"extra":"x"}',
                '{"ID":"c04"}']
    out = decode(_envelopes(spark, payloads)).orderBy("offset").collect()
    assert [r.is_corrupt for r in out] == [False, True, True, True, True, False, False]
    assert out[0].id == "c01" and out[0].protocol_type == "tcp"
    assert out[1].id is None
    assert out[5].duration == "1.5" and out[5].id == "c03"
    assert out[6].id is None


def test_prepare_reasons(spark):
    # Payloads made up for the test, one per rule, in rule order.
    payloads = [
        _message(),
        "{bad",
        _message(id="  "),
        _message(src_bytes="n/a"),
        _message(flag="x").replace('"flag":"x",', ""),
        _message(trans_time="not-a-time", protocol_type="QUIC"),
        _message(dst_bytes="NaN"),
    ]
    out = prepare(_envelopes(spark, payloads)).orderBy("offset").collect()
    assert [r.reason for r in out] == [None, "corrupt", "missing_id", "bad_number", "missing_category", None,
                                      "bad_number"]
    # A message without a usable time falls back to the envelope time.
    assert out[5].event_time == out[5].timestamp
    assert all(isinstance(out[0][c], float) for c in NUMERIC)


def test_only_one_object_is_a_valid_payload(spark):
    """Payloads made up for this test: the first two are valid, the others aren't one JSON object."""
    good = ['{"id": "a"}', ' {"id": "a", "extra": [1, {"b": 2}]}\n']
    bad = ['{"id":"a"} trailing', '{"id":"a"} {"id":"b"}', '{"id":"a"},{"id":"b"}', "{'id':'a'}", '{"id":"a"', "[]", "5", "", " ", None]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(good + bad)], "n int, value string")
    got = [(r.is_corrupt, r.id) for r in decode(rows).orderBy("n").collect()]
    assert got == [(False, "a")] * len(good) + [(True, None)] * len(bad)


def test_infinity_has_no_plus_sign(spark):
    texts = spark.createDataFrame([("Infinity",), ("-Infinity",), ("+Infinity",)], "t string")
    assert [r[0] for r in texts.select(parse_number(F.col("t"))).collect()] == [float("inf"), float("-inf"), None]
    ids = spark.range(2000).select(F.col("id").cast("string").alias("id"))
    sides = ids.select(split_side(F.col("id"), train_fraction=0.7).alias("a"), split_side(F.col("id"), train_fraction=0.704).alias("b"))
    assert sides.where("a = 'test' AND b = 'train'").count() > 0  # those of bucket 70


def test_bare_numbers_keep_their_spelling(spark):
    """Payloads made up for this test."""
    long = "x1, " * 20_000
    payloads = [
        ('{"id": "a:1, 2", "duration": 1.50, "hot":1e2 ,"flag": "\\\\", "count": -0}', ("a:1, 2", "1.50", "1e2", "\\", "-0", False)),
        ('{"id": "say \\": 5,", "duration": 12345678901234567890.10, "x": [1, {"y": 2}], "count": 7}',
         ('say ": 5,', "12345678901234567890.10", None, None, "7", False)),
        ('{"id": "' + long + '", "duration": 3.00}', (long, "3.00", None, None, None, False)),
        ('{"id": "a", "duration": 01}', (None, None, None, None, None, True)),
        ('{"id": "a", "duration": 1.}', (None, None, None, None, None, True)),
        ('{"id": "a", "duration": 1} 5', (None, None, None, None, None, True)),
        ("5", (None, None, None, None, None, True)),
    ]
    rows = spark.createDataFrame([(i, p.encode(), None) for i, (p, _) in enumerate(payloads)], "i int, value binary, timestamp timestamp")
    got = decode(rows).orderBy("i").select("id", "duration", "hot", "flag", "count", "is_corrupt").collect()
    assert [tuple(r) for r in got] == [wanted for _, wanted in payloads]
