"""Compare a Spark result with the same result stated in SQL and run by DuckDB."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["conn_records", "feed_messages", "record_log", "attack_catalog", "offset_commits"]


def duckdb_result(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows of ``sql`` over the tables, nulls kept apart from NaN."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if v is None:
        return ("null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", round(v, 6))
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        seq = v.tolist() if hasattr(v, "tolist") else v
        return ("seq", tuple(_norm(x) for x in seq))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("bytes", bytes(v))
    if isinstance(v, pd.Timestamp):
        ts = v.tz_convert("UTC").tz_localize(None) if v.tzinfo is not None else v
        return ("ts", ts.isoformat())
    if hasattr(v, "isoformat") and not isinstance(v, str):
        ts = pd.Timestamp(v)
        ts = ts.tz_convert("UTC").tz_localize(None) if ts.tzinfo is not None else ts
        return ("ts", ts.isoformat())
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", round(float(v), 6))
    try:
        if pd.isna(v):
            return ("null",)
    except (TypeError, ValueError):
        pass
    return ("str", str(v))


def rows_of(rows: list[tuple]) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in rec) for rec in rows), key=repr)


def spark_rows(df) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in df.collect()]
    return sorted(rows, key=repr)


def assert_same(spark_df, tables_dir: str, sql: str) -> None:
    columns, raw = duckdb_result(tables_dir, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in columns], (spark_df.columns, columns)
    got = spark_rows(spark_df)
    expected = rows_of(raw)
    assert len(got) == len(expected), (len(got), len(expected))
    for g, e in zip(got, expected):
        assert g == e, (g, e)
