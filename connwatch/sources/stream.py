"""Message-bus envelopes as a Structured Streaming source.

In production the connection feed is a Kafka topic (``read_kafka_stream``;
the Kafka connector must be on the classpath and is not exercised by the
tests). Archived or mirrored envelopes land as Parquet files and are read
with the file source (``read_envelope_stream``), which keeps its progress in
the query checkpoint exactly as the Kafka source does.

``stage_landing`` replays a stored envelope table into a landing folder in
consecutive offset ranges per partition, the order a consumer reads them,
so a stream over the folder sees the log as the bus would deliver it.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connwatch.operators import parallel
from connwatch.operators.parallel import spread
from connwatch.operators.running import running_sums
from connwatch.schema import ENVELOPE_SCHEMA


def read_envelope_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                         schema=ENVELOPE_SCHEMA, max_bytes_per_trigger: str | None = None) -> DataFrame:
    """Stream the envelope files under ``path`` (oldest first).

    A micro-batch takes at most so many files, or files of about so many bytes
    (``"1g"``), so that a backlog is worked off in several.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(path)


def read_kafka_stream(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest",
                      max_offsets_per_trigger: int | None = None, fail_on_data_loss: bool = True) -> DataFrame:
    """Subscribe to one Kafka topic; the envelope columns match the file form.

    ``starting_offsets`` is "earliest", "latest" or a JSON map from
    ``operators.offsets.kafka_starting_offsets_json``; an existing checkpoint
    takes priority over it, as Spark's Kafka source does. If messages that were
    never read are gone, the stream fails unless ``fail_on_data_loss`` is off.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", str(fail_on_data_loss).lower())
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select("topic", "partition", "offset", "timestamp", "timestampType", "key", "value")


def landing_batches(envelopes: DataFrame, batches: int) -> DataFrame:
    """Add ``landing_batch``: consecutive offset ranges per (topic, partition), 0 .. batches - 1.

    Each partition's offsets are cut into ``batches`` equal ranges, so every
    batch continues where the previous one stopped in every partition. The
    per-partition maxima (one row per partition) are broadcast.
    """
    bounds = envelopes.groupBy("topic", "partition").agg(
        F.min("offset").alias("_lo"), (F.max("offset") + 1).alias("_hi")
    )
    joined = envelopes.join(F.broadcast(bounds), ["topic", "partition"])
    span = F.greatest(F.col("_hi") - F.col("_lo"), F.lit(1))
    b = F.floor((F.col("offset") - F.col("_lo")) * F.lit(batches) / span).cast("int")
    return joined.withColumn("landing_batch", F.least(b, F.lit(batches - 1))).drop("_lo", "_hi")


def stage_landing(envelopes: DataFrame, path: str, batches: int = 4, only: range | None = None) -> None:
    """Append envelope files to ``path``, one write per landing batch, in batch order.

    ``only`` limits the writes to some batches (to deliver a log in phases).
    Writes happen in order, so a file stream over ``path`` sees older batches
    first.
    """
    tagged = landing_batches(spread(envelopes), batches).cache()
    for b in (only if only is not None else range(batches)):
        part = tagged.where(F.col("landing_batch") == b).drop("landing_batch")
        part.write.mode("append").parquet(path)
    tagged.unpersist()


def stage_bounded(envelopes: DataFrame, path: str, most: int | None, work: str) -> int:
    """Write one topic's envelopes to ``path`` in deliveries of at most ``most`` positions (default: a fifth), in log order.

    Returns the number of files in each delivery. A stream that takes so many at a time
    has bounded micro-batches. A position's repeats share its delivery. ``work`` is a new
    folder for the numbering.
    """
    at = F.struct("partition", "offset")
    placed = running_sums(envelopes.select(at.alias("at"), F.lit(1).alias("place")).distinct(), [], "at", ["place"], f"{work}/places")
    total = placed.agg(F.max("place")).first()[0] or 0
    most = most or max(1, -(-total // 5))
    files = math.ceil(most / parallel.TASK_ROWS)
    numbered = placed.select("at.*", F.floor((F.col("place") - 1) / most).alias("delivery"))
    envelopes.join(numbered, ["partition", "offset"]).write.partitionBy("delivery").parquet(f"{work}/numbered")
    for delivery in range(-(-total // most)):
        part = envelopes.sparkSession.read.schema(envelopes.schema).parquet(f"{work}/numbered/delivery={delivery}")
        part.select(envelopes.columns).repartition(files).write.mode("append").parquet(path)
    return files
