"""Sources: the attack dictionary document, case-insensitive columns and CSV import."""

from __future__ import annotations

import math
import os

import pytest
from connwatch.schema import CSV_SCHEMA
from connwatch.sources.tables import read_attack_dictionary, read_csv_export, select_columns


def test_dictionary_later_duplicate_wins(spark):
    # A catalog document made up for the test, with code 1.0 listed twice.
    body = '{"0.0": "normal", "1.0": "first name", "2.0": " Spaced ", "1.0": "second name"}'
    catalog = spark.createDataFrame([("attacks.json", body)], "doc_name string, body string")
    out = {r.xattack: r.attack_type for r in read_attack_dictionary(catalog).collect()}
    assert out == {0.0: "normal", 1.0: "second name", 2.0: " Spaced "}


def test_columns_resolve_ignoring_case(spark, small):
    from connwatch.sources import Tables

    df = Tables(spark, small).conn_records()
    picked = select_columns(df, ["record_id", "xAttack", "Protocol_Type"])
    assert picked.columns == ["record_id", "xattack", "protocol_type"]
    with pytest.raises(KeyError):
        select_columns(df, ["no_such_column"])


def test_csv_export_binds_columns_by_position(spark, work):
    header = ",".join(f.name.upper() for f in CSV_SCHEMA.fields)
    # Two rows made up for the test: one clean, one with unparsable numbers and a missing label.
    values = ["0", "tcp", "http", "SF"] + ["1"] * 37 + ["5"]
    bad = ["x", " TCP", "", "S0"] + ["n/a"] * 37 + [""]
    path = f"{work}/export_a.csv"
    with open(path, "w") as fh:
        fh.write(header + "\n" + ",".join(values) + "\n" + ",".join(bad) + "\n")
    df = read_csv_export(spark, path, f"{work}/lines")
    rows = df.orderBy("xattack").collect()
    assert df.columns[:5] == ["import_name", "line_no", "duration", "protocol_type", "service"]
    assert len(rows) == 2
    clean = [r for r in rows if r.xattack == 5.0][0]
    assert clean.duration == 0.0 and clean.protocol_type == "tcp" and clean.import_name == "export_a.csv"
    dirty = [r for r in rows if r.xattack is None][0]
    assert dirty.duration is None and dirty.src_bytes is None


def _csv(path, records):
    """A CSV file made up for the test: the records' service and label, 1 everywhere else."""
    lines = [",".join(["1", "tcp", service, "SF"] + ["1"] * 37 + [label]) for service, label in records]
    with open(path, "w") as fh:
        fh.write("\n".join([",".join(f.name for f in CSV_SCHEMA.fields)] + lines) + "\n")


def test_csv_lines_are_numbered_across_blocks(spark, work):
    os.mkdir(f"{work}/in")
    for name, n in (("a.csv", 400), ("b.csv", 90)):
        _csv(f"{work}/in/{name}", [(f"s{i}", "0") for i in range(n)])
    block = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        rows = read_csv_export(spark, f"{work}/in", f"{work}/lines").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    assert spark.read.parquet(f"{work}/lines").select("import_name", "block").distinct().count() > 5
    assert len(rows) == 490
    assert all(r.service == f"s{r.line_no - 2}" for r in rows)


def test_csv_fields_keep_null_empty_quotes_and_spaces(spark, work):
    _csv(f"{work}/a.csv", [("", "NaN"), ('""', "1"), ('"say ""hi"", you"', "2"), (" x ", "3"), ("\\", "")])
    rows = read_csv_export(spark, f"{work}/a.csv", f"{work}/lines").orderBy("line_no").collect()
    assert [r.service for r in rows] == [None, "", 'say "hi", you', " x ", "\\"]
    assert math.isnan(rows[0].xattack) and [r.xattack for r in rows[1:]] == [1.0, 2.0, 3.0, None]
