"""Streaming jobs: the envelope stream, sinks, offsets and the detector.

Each job reads the stored connection feed as a stream with the file source;
``availableNow`` processes what has arrived and stops. Jobs that show a stop and
a restart have the feed delivered in parts: it is replayed into a landing folder
(``stage_landing``) in consecutive offset ranges per partition, the order a
consumer would receive it.
Against a live bus, pass a Kafka stream (``sources.stream.read_kafka_stream``)
and a processing-time trigger instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from connwatch.operators import drift, models, offsets
from connwatch.operators.parallel import one_per_key
from connwatch.operators.messages import decode, prepare
from connwatch.plans import training
from connwatch.plans.modelling import model_input
from connwatch.schema import FEATURES
from connwatch.session import new_work_dir
from connwatch.sources import Tables
from connwatch.sources.store import overwrite_partitions
from connwatch.sources.stream import read_envelope_stream, stage_bounded, stage_landing
from connwatch.streaming.detector import Detector, one_row, score_messages
from connwatch.streaming.sinks import console_sink, file_sink, latest_updates, running_max_offsets, run_until_drained

DEFAULT_TOPIC = "netconn.v1"
LANDING_BATCHES = 4

# What a stream over the topic delivers: every envelope row of the topic, key and value as text.
TOPIC_ENVELOPES_SQL = """
SELECT topic, "partition", "offset", timestamp, timestampType, decode(key) AS key, decode(value) AS value
FROM feed_messages WHERE topic = 'netconn.v1'
"""

RUNNING_OFFSETS_SQL = """
SELECT topic, "partition", max("offset") AS max_offset FROM feed_messages WHERE topic = 'netconn.v1' GROUP BY 1, 2
"""
POSITION = ["topic", "partition", "offset"]


def envelope_text() -> list:
    """Envelope columns with key and value as UTF-8 text."""
    return ["topic", "partition", "offset", "timestamp", "timestampType",
            F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value")]


def _deliver(spark: SparkSession, tables_dir: str, work: str, phase: range) -> str:
    """The folder to stream from after ``phase`` arrived; the whole feed is streamed from where it is stored."""
    if phase == range(LANDING_BATCHES):
        return f"{tables_dir}/feed_messages.*"  # as a pattern, so that it may be one file or a folder of files
    stage_landing(Tables(spark, tables_dir).feed_messages(), f"{work}/landing", LANDING_BATCHES, phase)
    return f"{work}/landing"


def _envelopes(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    return read_envelope_stream(spark, path, files_per_batch)


def _file_sink(stream: DataFrame, path: str, checkpoint: str, name: str) -> StreamingQuery:
    return run_until_drained(file_sink(stream, path, checkpoint, name))


# ------------------------------------------------------------------ envelope streams

def stream_source(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The topic's envelopes as the stream delivers them, key and value as text."""
    work = new_work_dir(spark, "stream-source")
    landing = _deliver(spark, tables_dir, work, range(LANDING_BATCHES))
    stream = _envelopes(spark, landing).where(F.col("topic") == topic).select(*envelope_text())
    _file_sink(stream, f"{work}/out", f"{work}/checkpoint", "envelope_source")
    return spark.read.parquet(f"{work}/out")


def checkpoint_resume(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Stop a stream after part of the log and restart it from its checkpoint; rows arrive once."""
    work = new_work_dir(spark, "checkpoint-resume")
    half = LANDING_BATCHES // 2
    feed = Tables(spark, tables_dir).feed_messages()
    landing = f"{work}/landing"
    for phase in (range(0, half), range(half, LANDING_BATCHES)):
        stage_landing(feed, landing, LANDING_BATCHES, phase)
        stream = _envelopes(spark, landing).where(F.col("topic") == topic).select(*envelope_text())
        _file_sink(stream, f"{work}/out", f"{work}/checkpoint", "resumable_source")
    return spark.read.parquet(f"{work}/out")


def stream_sink(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC,
                query_name: str = "decoded_messages", table: str | None = None) -> DataFrame:
    """Decoded messages written by a named append query; restarts and empty batches add nothing."""
    work = new_work_dir(spark, "stream-sink")
    target = table or f"{work}/decoded"
    feed = Tables(spark, tables_dir).feed_messages()
    landing = f"{work}/landing"
    half = LANDING_BATCHES // 2
    # Two deliveries, then a restart with nothing new (an empty run).
    for phase in (range(0, half), range(half, LANDING_BATCHES), range(0)):
        stage_landing(feed, landing, LANDING_BATCHES, phase)
        stream = decode(_envelopes(spark, landing).where(F.col("topic") == topic)).select(
            *POSITION, F.col("timestamp").alias("envelope_time"), "is_corrupt", "id", "trans_time", *FEATURES
        )
        _file_sink(stream, target, f"{work}/checkpoint", query_name)
    return spark.read.parquet(target)


def resume_from_offsets(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The topic's stream from the offsets an earlier run committed (next after the last processed)."""
    work = new_work_dir(spark, "resume")
    t = Tables(spark, tables_dir)
    landing = _deliver(spark, tables_dir, work, range(LANDING_BATCHES))
    ledger = offsets.ledger_from_commits(t.offset_commits(), topic).cache()
    stream = offsets.after_ledger(_envelopes(spark, landing), ledger, topic).select(*envelope_text())
    _file_sink(stream, f"{work}/out", f"{work}/checkpoint", "resumed_source")
    return spark.read.parquet(f"{work}/out")


def running_offsets(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Highest offset per partition kept as streaming state and emitted in update mode.

    Every update is appended with its batch id; the final value per partition
    is its last update.
    """
    work = new_work_dir(spark, "running-offsets")
    landing = _deliver(spark, tables_dir, work, range(LANDING_BATCHES))
    updates = f"{work}/updates"
    stream = _envelopes(spark, landing).where(F.col("topic") == topic)
    run_until_drained(running_max_offsets(stream, updates, f"{work}/checkpoint"))
    return latest_updates(spark.read.parquet(updates))


def debug_sink(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC, rows: int = 100) -> DataFrame:
    """Print each micro-batch (up to ``rows`` rows, untruncated); returns rows seen per batch."""
    work = new_work_dir(spark, "debug")
    landing = _deliver(spark, tables_dir, work, range(LANDING_BATCHES))
    stream = _envelopes(spark, landing).where(F.col("topic") == topic).select(*envelope_text())
    run_until_drained(console_sink(stream, f"{work}/counts", f"{work}/checkpoint", rows=rows))
    return spark.read.parquet(f"{work}/counts").select(F.col("batch_id").cast("bigint"), "input_rows")


# ------------------------------------------------------------------ scoring

def _bayes_version(spark: SparkSession, tables_dir: str, model_root: str) -> models.PublishedVersion:
    """Fit naive Bayes on the export's training side and publish it as a version."""
    return _fit_bayes(spark, tables_dir, model_root)[0]


def _fit_bayes(spark: SparkSession, tables_dir: str, model_root: str):
    # Fitting makes several passes over these rows.
    train = model_input(spark, tables_dir, no_negative=True).where(F.col("side") == "train").cache()
    model = models.fit_model(train, "naive_bayes")
    train.unpersist()
    return models.publish(spark, model, model_root, "naive_bayes"), model


def score_columns() -> list:
    return POSITION + ["id", F.col("event_time").alias("trans_time"), "prediction", "model_version"]


def score_batch(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC,
                model_root: str | None = None) -> DataFrame:
    """Score every valid message position of the topic with a naive Bayes version, as a batch."""
    root = model_root or new_work_dir(spark, "models")
    # The model just published is scored from memory; it is the saved version.
    version, model = _fit_bayes(spark, tables_dir, root)
    feed = Tables(spark, tables_dir).feed_messages().where(F.col("topic") == topic)
    valid = prepare(one_per_key(feed, POSITION)).where(F.col("reason").isNull())
    return score_messages(model, valid, version.version).select(*score_columns())


def _scored_stream(spark: SparkSession, tables_dir: str, work: str, model_root: str, topic: str,
                   version: str | None, phases: list[range], between=None) -> str:
    """Score the landing stream per micro-batch into ``work``/scored; returns that path.

    With ``version`` None each batch takes the newest published version, read
    before the batch writes anything and recorded with it. ``between`` runs
    after each phase but the last (e.g. to publish a new version).
    """
    out = f"{work}/scored"
    loaded: dict = {}

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        delivered = batch.where(F.col("topic") == topic)
        rows = delivered.count()
        if not rows:
            return
        # Only this batch's own version folder is read; a retried batch finds it.
        try:
            used = spark.read.parquet(f"{work}/versions/batch_id={batch_id}").first()
        except AnalysisException:
            used = None
        chosen = used["model_version"] if used else (version or models.latest_version(spark, model_root).version)
        if not used:
            entry = spark.createDataFrame([(batch_id, chosen)], "batch_id bigint, model_version string")
            overwrite_partitions(entry, f"{work}/versions", ["batch_id"])
        if chosen not in loaded:
            loaded[chosen] = models.load_version(spark, model_root, chosen)
        valid = prepare(one_per_key(delivered, POSITION, rows)).where(F.col("reason").isNull())
        scored = score_messages(loaded[chosen], valid, chosen).select(*score_columns())
        overwrite_partitions(scored.withColumn("batch_id", F.lit(batch_id)), out, ["batch_id"])

    for i, phase in enumerate(phases):
        stream = _envelopes(spark, _deliver(spark, tables_dir, work, phase))
        run_until_drained(
            stream.writeStream.queryName("message_scorer").option("checkpointLocation", f"{work}/checkpoint")
            .trigger(availableNow=True).foreachBatch(run_batch).start()
        )
        if between is not None and i < len(phases) - 1:
            between()
    return out


def score_stream(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The scoring of ``score_batch`` done per micro-batch; a position scored twice counts once."""
    work = new_work_dir(spark, "score-stream")
    root = f"{work}/models"
    version = _bayes_version(spark, tables_dir, root)
    out = _scored_stream(spark, tables_dir, work, root, topic, version.version, [range(LANDING_BATCHES)])
    scored = spark.read.parquet(out)
    return scored.groupBy(*POSITION).agg(
        F.min_by(F.struct("id", "trans_time", "prediction", "model_version"), "batch_id").alias("s")
    ).select(*POSITION, "s.*")


def model_refresh(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Score the stream while a new version is published between deliveries; one row per batch.

    Each batch records its version before writing, so batch_id -> version
    never goes back; a position delivered in two batches counts for the
    first one that scored it.
    """
    work = new_work_dir(spark, "refresh")
    root = f"{work}/models"
    _bayes_version(spark, tables_dir, root)
    half = LANDING_BATCHES // 2
    out = _scored_stream(
        spark, tables_dir, work, root, topic, None, [range(0, half), range(half, LANDING_BATCHES)],
        between=lambda: _bayes_version(spark, tables_dir, root),
    )
    scored = spark.read.parquet(out)
    first = scored.groupBy(*POSITION).agg(F.min("batch_id").alias("batch_id"))
    counts = first.groupBy("batch_id").agg(F.count(F.lit(1)).alias("records"))
    versions = spark.read.parquet(f"{work}/versions")
    return counts.join(versions, "batch_id").select(
        F.col("batch_id").cast("bigint"), "model_version", "records"
    )


# ------------------------------------------------------------------ detection

def _detector(spark: SparkSession, tables_dir: str, work: str, version: str | None = None,
              topic: str = DEFAULT_TOPIC) -> Detector:
    t = Tables(spark, tables_dir)
    return Detector(spark, f"{work}/store", f"{work}/models", t.attack_dictionary().cache(), topic, version)


def _train_forest(spark: SparkSession, tables_dir: str, work: str) -> str:
    return training.training_job(spark, tables_dir, f"{work}/models").first()["model_version"]


def run_detection(spark: SparkSession, tables_dir: str, work: str, phases: list[range],
                  lose_checkpoint: bool = False, topic: str = DEFAULT_TOPIC) -> Detector:
    """Train a version, then run the detector over the feed delivered in ``phases``.

    Between phases the stream stops; it restarts from its checkpoint, or with
    ``lose_checkpoint`` from a fresh checkpoint and the ledger.
    """
    version = _train_forest(spark, tables_dir, work)
    det = _detector(spark, tables_dir, work, version, topic)
    for i, phase in enumerate(phases):
        landing = _deliver(spark, tables_dir, work, phase)
        checkpoint = f"{work}/checkpoint-{i}" if lose_checkpoint else f"{work}/checkpoint"
        run_until_drained(det.start(_envelopes(spark, landing), checkpoint))
    return det


def detection_job(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Detect over the whole feed: the detector's rows of the normal and anomaly tables."""
    work = new_work_dir(spark, "detection")
    return run_detection(spark, tables_dir, work, [range(LANDING_BATCHES)], topic=topic).detected()


def detection_restart(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC,
                      lose_checkpoint: bool = False) -> DataFrame:
    """Detect over the feed in two deliveries with a stop in between; ends as one run would."""
    work = new_work_dir(spark, "detection-restart")
    half = LANDING_BATCHES // 2
    det = run_detection(spark, tables_dir, work, [range(0, half), range(half, LANDING_BATCHES)],
                        lose_checkpoint, topic)
    return det.detected()


def offset_ledger(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The ledger a complete detection run leaves: next offset per partition of the topic."""
    work = new_work_dir(spark, "ledger")
    det = run_detection(spark, tables_dir, work, [range(LANDING_BATCHES)], topic=topic)
    return det.ledger().select("topic", "partition", "next_offset", "committed_at")


def backlog_detection(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC, most: int | None = None,
                      work: str | None = None) -> DataFrame:
    """Catch up after an outage: detect from the committed offsets on, in micro-batches of at most ``most`` positions.

    A micro-batch starts every five seconds, or when the last one ends if that is
    later. One row per micro-batch and partition tells what it covered.
    """
    work, t = work or new_work_dir(spark, "backlog"), Tables(spark, tables_dir)
    det = _detector(spark, tables_dir, work, _train_forest(spark, tables_dir, work), topic)
    feed = t.feed_messages().where(F.col("topic") == topic)
    committed = offsets.ledger_from_commits(t.offset_commits(), topic)
    # The store takes over the earlier detector's ledger, so the new one starts where that stopped.
    det.store.commit(one_row(spark, write_id="earlier-ledger"), "0", committed.withColumn("write_id", F.lit("earlier-ledger")))
    files = stage_bounded(offsets.after_ledger(feed, committed, topic), f"{work}/landing", most, work)
    query = det.start(_envelopes(spark, f"{work}/landing", files), f"{work}/checkpoint", {"processingTime": "5 seconds"})
    query.processAllAvailable()
    query.stop()
    lowest = feed.groupBy("partition").agg(F.min("offset").alias("lowest"))
    first = lowest.join(committed, "partition", "left").select("partition", F.coalesce("next_offset", "lowest").alias("start_offset"))
    return det.batches(first)


def detection_alerts(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The alerts table that a detection run over the whole feed leaves: one row per position scored as an attack."""
    work = new_work_dir(spark, "detection-alerts")
    return run_detection(spark, tables_dir, work, [range(LANDING_BATCHES)], topic=topic).alerts()


def detection_rejects(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The rejects table that a detection run over the whole feed leaves: one row per invalid position."""
    work = new_work_dir(spark, "detection-rejects")
    return run_detection(spark, tables_dir, work, [range(LANDING_BATCHES)], topic=topic).rejected()


def detection_backfill(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC,
                       start: dt.datetime | None = None, end: dt.datetime | None = None,
                       version: str | None = None, work: str | None = None) -> DataFrame:
    """Re-detect stored envelopes with envelope time in [start, end) as one batch.

    The batch goes through the detector's own batch step, so the rows, rejects
    and alerts are those the stream would write; the stream's ledger stays as it
    is. ``work`` is the folder of an earlier run whose store and models are used,
    ``version`` one of its models; by default a new forest is trained. A write is
    named by version, topic and range, so that running it twice changes nothing.
    """
    work = work or new_work_dir(spark, "backfill")
    version = version or _train_forest(spark, tables_dir, work)
    det = _detector(spark, tables_dir, work, version, topic)
    feed = Tables(spark, tables_dir).feed_messages()
    if start is not None:
        feed = feed.where(F.col("timestamp") >= F.lit(start))
    if end is not None:
        feed = feed.where(F.col("timestamp") < F.lit(end))
    det.process_batch(feed, f"backfill-{version}-{topic}-{start}-{end}", commit_offsets=False)
    rows = det.detected()
    lo = F.unix_micros(F.lit(start).cast("timestamp")) if start is not None else None
    if start is not None or end is not None:
        # Only keys whose winning message lies in the range.
        current = det.store.current().where(F.col("label_source") == "predicted")
        if lo is not None:
            current = current.where(F.col("write_seq") >= lo)
        if end is not None:
            current = current.where(F.col("write_seq") < F.unix_micros(F.lit(end).cast("timestamp")))
        rows = current.select(*rows.columns)
    return rows


def gap_backfill(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC, work: str | None = None) -> DataFrame:
    """Find the connections that earlier detector runs never stored, then detect and store them.

    ``work`` is the folder of an earlier run whose store and models are used; by
    default the store takes over the write history and a forest is trained.
    """
    if work is None:
        work = new_work_dir(spark, "gap-backfill")
        _train_forest(spark, tables_dir, work)
        log = Tables(spark, tables_dir).record_log().withColumn("write_id", F.concat(F.lit("seq="), F.col("write_seq")))
        _detector(spark, tables_dir, work).store.write(log, records=log)
    found = _detector(spark, tables_dir, work, topic=topic).fill_gaps(Tables(spark, tables_dir).feed_messages())
    return found.select("id", "trans_time", F.col("src_partition").alias("partition"), F.col("src_offset").alias("offset"),
                        "table_name", "xattack", "model_version")


def feature_drift(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """How far each feature of the received messages differs from the rows the model learned from.

    High values say that the model needs new training data.
    """
    t = Tables(spark, tables_dir)
    trained = training.training_rows(t.record_log()).where(F.col("side") == "train")
    feed = t.feed_messages().where(F.col("topic") == topic)
    received = prepare(one_per_key(feed, POSITION)).where(F.col("reason").isNull())
    return drift.feature_drift(trained, received, new_work_dir(spark, "drift"))
