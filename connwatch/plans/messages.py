"""Batch jobs over delivered message envelopes: decoding, validation and offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connwatch.operators import offsets
from connwatch.operators.parallel import one_per_key, spread
from connwatch.operators.messages import cast_numbers, decode, prepare
from connwatch.schema import FEATURES, NUMERIC
from connwatch.session import new_work_dir
from connwatch.sources import Tables

DEFAULT_TOPIC = "netconn.v1"
POSITION = ["topic", "partition", "offset"]

MAX_OFFSETS_SQL = """
SELECT topic, "partition", max("offset") AS max_offset FROM feed_messages GROUP BY 1, 2
"""

END_OFFSETS_SQL = """
SELECT topic, "partition", max("offset") + 1 AS next_offset FROM feed_messages GROUP BY 1, 2
"""

REPLAY_DEDUP_SQL = """
SELECT topic, "partition", "offset", max(timestamp) AS timestamp, max(timestampType) AS timestampType,
       max(key) AS key, max(value) AS value, count(*) AS deliveries
FROM feed_messages GROUP BY 1, 2, 3
"""

_LEDGER_SQL = """
SELECT topic, "partition", arg_max("offset", (committed_at, "offset")) + 1 AS next_offset
FROM offset_commits GROUP BY 1, 2
"""

STARTING_OFFSETS_SQL = f"""
WITH l AS ({_LEDGER_SQL}),
p AS (SELECT DISTINCT topic, "partition" FROM feed_messages WHERE topic = 'netconn.v1'
      UNION SELECT topic, "partition" FROM l WHERE topic = 'netconn.v1')
SELECT p.topic, p."partition", CAST(coalesce(l.next_offset, -2) AS BIGINT) AS start_offset
FROM p LEFT JOIN l ON p.topic = l.topic AND p."partition" = l."partition"
"""

RESUME_FROM_OFFSETS_SQL = f"""
WITH l AS ({_LEDGER_SQL})
SELECT f.topic, f."partition", f."offset", f.timestamp, f.timestampType,
       decode(f.key) AS key, decode(f.value) AS value
FROM feed_messages f LEFT JOIN l ON f.topic = l.topic AND f."partition" = l."partition"
WHERE f.topic = 'netconn.v1' AND f."offset" >= coalesce(l.next_offset, 0)
"""

STREAM_SOURCE_SQL = """
SELECT topic, "partition", "offset", timestamp, timestampType, decode(key) AS key,
       decode(value) AS value
FROM feed_messages WHERE topic = 'netconn.v1'
"""


def _feed(spark: SparkSession, tables_dir: str, topic: str | None) -> DataFrame:
    df = Tables(spark, tables_dir).feed_messages()
    return spread(df if topic is None else df.where(F.col("topic") == topic))


def decode_messages(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Every delivered message of the topic, decoded into flat text fields."""
    dec = decode(_feed(spark, tables_dir, topic))
    return dec.select(*POSITION, F.col("timestamp").alias("envelope_time"), "is_corrupt", "id", "trans_time",
                      *FEATURES)


def cast_numeric(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The 38 numeric fields of every delivered message as doubles, bad text null."""
    return cast_numbers(decode(_feed(spark, tables_dir, topic))).select(*POSITION, *NUMERIC)


def reject_quarantine(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Write the topic's invalid positions to a table of their own: the first failed rule and the raw payload.

    Copies of a position are identical, so positions are de-duplicated before
    decoding, each in the task its position falls to, so a heavily redelivered
    partition does not land whole in one task.
    """
    feed = Tables(spark, tables_dir).feed_messages().where(F.col("topic") == topic)
    positions = one_per_key(feed, POSITION)
    bad = prepare(positions).where(F.col("reason").isNotNull())
    quarantine = new_work_dir(spark, "quarantine")
    bad.select(*POSITION, "reason", "raw_value").write.parquet(quarantine)
    return spark.read.parquet(quarantine)


def rejects_by_reason(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Invalid positions per partition and reason: which sensors' partitions send bad messages."""
    rejects = reject_quarantine(spark, tables_dir, topic)
    return rejects.groupBy("topic", "partition", "reason").agg(F.count(F.lit(1)).alias("positions"))


def replay_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per log position with how often it was delivered."""
    df = _feed(spark, tables_dir, None)
    return df.groupBy(*POSITION).agg(
        F.max("timestamp").alias("timestamp"),
        F.max("timestampType").alias("timestampType"),
        F.max("key").alias("key"),
        F.max("value").alias("value"),
        F.count(F.lit(1)).alias("deliveries"),
    )


def max_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The highest delivered offset per topic partition."""
    return offsets.max_offsets(Tables(spark, tables_dir).feed_messages())


def end_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each partition's exclusive end offset, treating the whole feed as one batch."""
    return offsets.end_offsets(Tables(spark, tables_dir).feed_messages())


def starting_offsets(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Start offset per partition of the topic from the commit ledger; -2 means earliest."""
    t = Tables(spark, tables_dir)
    ledger = offsets.ledger_from_commits(t.offset_commits(), topic)
    return offsets.starting_offsets(t.feed_messages(), ledger, topic)
