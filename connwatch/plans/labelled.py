"""Reports over the labelled connection export.

Each function takes a session and the folder holding the tables and returns
a DataFrame. The ``*_SQL`` constants state the same results in plain SQL over
the tables (registered under their names); the tests compare both.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connwatch.functions.scalars import split_side, stable_id
from connwatch.operators import records
from connwatch.schema import FEATURES, LABEL
from connwatch.sources import Tables

_FEATURE_LIST = ", ".join(FEATURES)

LABELLED_SCAN_SQL = "SELECT * FROM conn_records"

PROJECT_FEATURES_SQL = f"SELECT record_id, {_FEATURE_LIST}, xattack AS label FROM conn_records"

SPLIT_BY_CLASS_SQL = """
SELECT record_id, xattack,
       CASE WHEN xattack IS NULL OR isnan(xattack) THEN 'reject'
            WHEN xattack = 0 THEN 'normal' ELSE 'anomaly' END AS class
FROM conn_records
"""

CLASS_COUNTS_SQL = """
SELECT xattack <> 0 AS is_attack, count(*) AS records
FROM conn_records
WHERE xattack IS NOT NULL AND NOT isnan(xattack)
GROUP BY 1
"""

PREVIEW_SQL = "SELECT * FROM conn_records ORDER BY record_id LIMIT 20"

ATTACK_DICTIONARY_SQL = """
SELECT CAST(key AS DOUBLE) AS xattack, arg_max(value ->> '$', id) AS attack_type
FROM attack_catalog, json_each(body)
GROUP BY 1
"""

ATTACK_LOOKUP_SQL = f"""
WITH d AS ({ATTACK_DICTIONARY_SQL})
SELECT r.record_id, r.xattack, coalesce(d.attack_type, 'unknown') AS attack_type
FROM conn_records r LEFT JOIN d ON r.xattack = d.xattack
"""

ATTACK_TYPE_COUNTS_SQL = f"""
WITH l AS ({ATTACK_LOOKUP_SQL})
SELECT attack_type, count(*) AS records FROM l GROUP BY 1
"""

TRAIN_TEST_SPLIT_SQL = """
SELECT record_id,
       CASE WHEN CAST('0x' || substr(md5('42:' || CAST(record_id AS VARCHAR)), 1, 8) AS BIGINT) % 100 < 70
            THEN 'train' ELSE 'test' END AS side
FROM conn_records
"""

def labelled_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The export as the import receives it: declared schema, values unchanged."""
    return Tables(spark, tables_dir).conn_records()


def project_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """record_id, the 41 features in declared order, and the label renamed ``label``."""
    return records.project_features(Tables(spark, tables_dir).conn_records(), keys=["record_id"])


def split_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's class by its label: normal, anomaly or reject."""
    df = Tables(spark, tables_dir).conn_records().select("record_id", LABEL)
    return records.split_by_class(df)


def class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normal and attack row counts, the target size for class balancing."""
    return records.class_counts(Tables(spark, tables_dir).conn_records())


def preview(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The n records with the smallest record_id, every column, untruncated."""
    return records.preview(Tables(spark, tables_dir).conn_records(), ["record_id"], n)


def attack_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The attack catalog as (xattack, attack_type) rows."""
    return Tables(spark, tables_dir).attack_dictionary()


def attack_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record's attack name by its code; unknown codes, null and NaN are 'unknown'."""
    t = Tables(spark, tables_dir)
    df = t.conn_records().select("record_id", LABEL)
    return records.attack_lookup(df, t.attack_dictionary())


def attack_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per attack name over the whole export."""
    t = Tables(spark, tables_dir)
    return records.attack_type_counts(t.conn_records().select(LABEL), t.attack_dictionary())


def assign_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A stable, distinct string id per record, from its file and line (never its features)."""
    df = Tables(spark, tables_dir).conn_records()
    return df.select("record_id", stable_id(F.col("import_name"), F.col("line_no")).alias("id"))


def stamp_time(spark: SparkSession, tables_dir: str, clock: dt.datetime | None = None) -> DataFrame:
    """Every record stamped with one run clock, read once when the run starts."""
    clock = clock or dt.datetime.now(dt.timezone.utc)
    df = Tables(spark, tables_dir).conn_records()
    return df.select("record_id", F.lit(clock).cast("timestamp").alias("trans_time"))


def train_test_split(spark: SparkSession, tables_dir: str, seed: int = 42,
                     train_fraction: float = 0.7) -> DataFrame:
    """Each record's side, by a seeded hash of its id: the same on every run."""
    df = Tables(spark, tables_dir).conn_records()
    return df.select("record_id", split_side(F.col("record_id"), seed, train_fraction).alias("side"))
