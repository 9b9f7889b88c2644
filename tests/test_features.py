"""Encoding, vocabulary and chi-square on small hand-made tables."""

from __future__ import annotations

import math
import re

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import ChiSquareTest
from pyspark.sql import functions as F

from connwatch.operators import chisq
from connwatch.operators.features import fit_encoding, string_index_table
from connwatch.operators.records import clean_rows
from connwatch.schema import CATEGORICAL, FEATURES, NUMERIC


def _rows(spark, cats, labels=None, numeric=0.0):
    labels = labels or [0.0] * len(cats)
    data = []
    for i, (cat, lab) in enumerate(zip(cats, labels)):
        row = {c: numeric for c in NUMERIC}
        row.update(protocol_type=cat, service="http", flag="SF")
        data.append((i, *[row[c] for c in FEATURES], lab))
    schema = "record_id long, " + ", ".join(
        f"{c} {'string' if c in CATEGORICAL else 'double'}" for c in FEATURES) + ", label double"
    return spark.createDataFrame(data, schema)


def test_vocabulary_orders_by_frequency_then_value(spark):
    df = _rows(spark, ["b", "b", "a", "a", "c"])
    voc = {(r.column_name, r.value): r.idx for r in string_index_table(df).collect()}
    assert voc[("protocol_type", "a")] == 0
    assert voc[("protocol_type", "b")] == 1
    assert voc[("protocol_type", "c")] == 2


def test_vocabulary_keeps_spelling_and_skips_null(spark):
    df = _rows(spark, ["tcp", " tcp", "TCP", "", None, "tcp"])
    voc = {r.value: r.frequency for r in string_index_table(df).where("column_name = 'protocol_type'").collect()}
    assert voc == {"tcp": 2, " tcp": 1, "TCP": 1, "": 1}


def test_one_hot_drops_last_value_in_plain_mode(spark):
    df = _rows(spark, ["b", "b", "a", "a", "c"])
    enc = fit_encoding(df, one_hot=True, unseen="error")
    assert len(enc.slot_names()) == len(NUMERIC) + 2 + 0 + 0
    names = enc.slot_names()
    assert names[1:3] == ["protocol_type-a", "protocol_type-b"]


def test_unseen_values_encode_as_zeros_in_job_mode(spark):
    train = _rows(spark, ["b", "b", "a", "a", "c"])
    enc = fit_encoding(train, one_hot=True, unseen="zeros")
    assert enc.slot_names()[1:4] == ["protocol_type-a", "protocol_type-b", "protocol_type-c"]
    test = _rows(spark, ["a", "c", "z"])
    vecs = [r[0] for r in enc.transform(test).select(vector_to_array("features")).orderBy("record_id").collect()]
    assert [v[1:4] for v in vecs] == [[1.0, 0.0, 0.0], [0.0, 0.0, 1.0], [0.0, 0.0, 0.0]]


def test_unseen_value_fails_in_plain_mode(spark):
    enc = fit_encoding(_rows(spark, ["a", "b"]), one_hot=True, unseen="error")
    with pytest.raises(Exception):
        enc.transform(_rows(spark, ["zz"])).collect()


def test_chi_square_two_by_two(spark):
    # Category a: 30 normal, 10 attack; category b: 10 normal, 30 attack.
    cats = ["a"] * 40 + ["b"] * 40
    labels = [0.0] * 30 + [1.0] * 10 + [0.0] * 10 + [1.0] * 30
    df = _rows(spark, cats, labels)
    enc = fit_encoding(df, one_hot=True, unseen="error")
    scores = {r.slot: r for r in chisq.chi_square_scores(df, enc, "label").collect()}
    a_slot = enc.slot_names().index("protocol_type-a")
    assert scores[a_slot].statistic == pytest.approx(20.0)
    assert scores[a_slot].degrees_of_freedom == 1
    assert scores[a_slot].p_value == pytest.approx(7.744216e-06, rel=1e-5)
    # Constant numeric slots score zero with no degrees of freedom.
    assert scores[0].statistic == 0.0 and scores[0].degrees_of_freedom == 0 and scores[0].p_value == 1.0


def test_chi_square_matches_mllib(spark, small):
    from connwatch.sources import Tables

    rows = clean_rows(Tables(spark, small).conn_records()).withColumn("label", F.col("xattack"))
    enc = fit_encoding(rows, one_hot=True, unseen="error")
    ours = {r.slot: r for r in chisq.chi_square_scores(rows, enc, "label").collect()}
    vectors = enc.transform(rows).select("features", "label")
    res = ChiSquareTest.test(vectors, "features", "label", flatten=True).collect()
    for r in res:
        mine = ours[r.featureIndex]
        assert mine.degrees_of_freedom == r.degreesOfFreedom
        assert mine.statistic == pytest.approx(r.statistic, rel=1e-9, abs=1e-9)
        if r.pValue > 1e-12:
            assert mine.p_value == pytest.approx(r.pValue, rel=1e-6, abs=1e-12)


def test_upper_tail_known_values():
    assert chisq.chi_square_upper_tail(3.841458820694124, 1) == pytest.approx(0.05, rel=1e-9)
    assert chisq.chi_square_upper_tail(18.307038053275146, 10) == pytest.approx(0.05, rel=1e-9)
    assert chisq.chi_square_upper_tail(0.0, 5) == 1.0
    # Wilson-Hilferty: z = (2 / (9k)) / sqrt(2 / (9k)) at x = k, so Q = 1 - Phi(0.0014907) = 0.4994053.
    assert math.isclose(chisq.chi_square_upper_tail(1e5, 100000), 0.4994053, rel_tol=1e-5)


def test_select_slots_keeps_ascending_order(spark):
    df = spark.createDataFrame([(Vectors.dense([1.0, 2.0, 3.0, 4.0]),)], ["features"])
    out = chisq.select_slots(df, [3, 0]).first().selected
    assert out == [1.0, 4.0]


def test_filter_for_clean_rows_is_compiled(spark, capsys):
    usual = {c: "tcp" if c in CATEGORICAL else 1.0 for c in FEATURES} | {"xattack": 2.0}
    odd = [{"src_bytes": None}, {"src_bytes": float("nan")}, {"count": float("-inf")}, {"service": None},
           {"xattack": None}, {"xattack": -1.0}, {"xattack": 0.5}, {"xattack": float("inf")}]
    kinds = ", ".join(f"{c} {'string' if c in CATEGORICAL else 'double'}" for c in usual)
    rows = spark.createDataFrame([tuple((usual | change).values()) for change in [{}, {"count": -3.0}, *odd]], kinds)
    assert sorted(r["count"] for r in clean_rows(rows).collect()) == [-3.0, 1.0]
    clean_rows(rows).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000  # Java interprets longer methods
