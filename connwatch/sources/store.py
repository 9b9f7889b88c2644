"""The keyed normal and anomaly tables as an append-only write log on files.

Layout under the store root::

    data/part=<records|rejects|alerts>/attempt=<attempt>/table_name=<normal|anomaly>/part-*.parquet
    commits/part-*.parquet                 (write_id, attempt, committed_at; next offsets)
    snapshots/snapshot=<snapshot>/day=<day>/table_name=<normal|anomaly>/part-*.parquet
    snapshot_days/<snapshot>/              (day, snapshot): the snapshot whose folder has the rows of each day
    snapshot_writes/<snapshot>/            (write_id, attempt) that the snapshot holds
    snapshot_index/part-*.parquet          (snapshot, created_at)

A write (one import file, one micro-batch) has a ``write_id``. One call of
``write`` may carry several; the records, rejects and alerts of all of them are
one partitioned write to the folders of one attempt. Only then are the writes
committed, in one more file that also holds the offsets they reached: a write's
data and its offsets become visible together. Readers take each write's latest
committed attempt, so repeating a write (an import of a corrected file, a replayed
micro-batch) replaces all of its rows, and an attempt that broke off is never
seen. Nothing is updated in place; the current rows are resolved at read time
(latest ``write_seq`` per key, see ``operators.keyed``).

Records are stored in order of id, newest first. A snapshot's files hold ranges of
ids within a day of ``trans_time``, so that a search for an id skips the others by
their statistics.

Compaction resolves the writes committed when it starts. As a key has one
``trans_time``, only days that were written to since the last snapshot can differ
from it: only these are written anew, the others stay where they lie. The lists of
days and of writes follow, and at last the entry in the index that shows the new
snapshot to readers. They take the newest one as it stands, but for the days written
to since, which they resolve. No file is ever removed: ``replaced_folders`` lists
what new readers don't need any more.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from connwatch.operators.keyed import resolve_latest
from connwatch.schema import STORE_KEY, STORED_SCHEMA

# Latest write per key: source time, then log position, then the time of the write.
ORDER = ["write_seq", "src_partition", "src_offset", "written_at"]
WRITE = ["write_id", "attempt"]
# Columns that rejects and alerts have and records lack.
MESSAGE_COLUMNS = {"topic": "string", "partition": "integer", "offset": "long", "reason": "string", "raw_value": "string",
                   "attack_type": "string", "text": "string"}
# All columns that a stored row may have.
ROWS = T.StructType(list(STORED_SCHEMA.fields))
for _name, _kind in {"write_id": "string", "src_partition": "integer", "src_offset": "long", "record_id": "long", "import_name": "string",
                     "line_no": "long", **MESSAGE_COLUMNS, "attempt": "string"}.items():
    ROWS.add(_name, _kind)
# The day of a record's key; a null time counts as day 0.
DAY = "coalesce(CAST(unix_micros(trans_time) DIV 86400000000 AS INT), 0)"
COMMITS = "write_id string, attempt string, committed_at timestamp, topic string, partition int, next_offset bigint, write_seq bigint, rows bigint"


def _read_or_none(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame | None:
    """The table in ``path``, if there is one; with a ``schema``, no file is opened to find it out."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException:
        return None


def _stamp() -> str:
    """A name that sorts by time."""
    return f"{dt.datetime.now(dt.timezone.utc).strftime('%Y%m%dT%H%M%S%f')}-{uuid.uuid4().hex[:6]}"


def overwrite_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Write ``df`` replacing only the partitions it contains (dynamic overwrite)."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


class KeyedStore:
    """The normal and anomaly tables, their rejects, alerts and offset ledger."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # ------------------------------------------------------------ writes
    def write(self, write_ids: DataFrame, records: DataFrame | None = None, rejects: DataFrame | None = None,
              alerts: DataFrame | None = None, ledger: DataFrame | None = None) -> None:
        """Replace all that the writes in ``write_ids`` (column ``write_id``) hold.

        Every part carries ``write_id``; records also ``table_name``, the key and
        ``write_seq``.
        """
        rows = None
        for name, part in {"records": records, "rejects": rejects, "alerts": alerts}.items():
            if part is not None:
                part = part.withColumn("part", F.lit(name))
                rows = part if rows is None else rows.unionByName(part, allowMissingColumns=True)
        self.commit(write_ids, self.write_rows(rows), ledger)

    def write_rows(self, rows: DataFrame) -> str:
        """Write rows of all parts, told apart by ``part``, in one job; nobody sees them before their attempt, returned here, is committed."""
        attempt = _stamp()
        unknown = set(rows.columns) - set(ROWS.names) - {"part"}
        if unknown:
            raise ValueError(f"the store has no columns {sorted(unknown)}")
        if "table_name" not in rows.columns:  # only records have one
            rows = rows.withColumn("table_name", F.lit(None).cast("string"))
        rows = rows.withColumn("attempt", F.lit(attempt)).select(
            "part", *(F.col(f.name).cast(f.dataType).alias(f.name) for f in ROWS.fields if f.name in (*rows.columns, "attempt", "table_name")))
        folders = ["part", "attempt", "table_name"]
        order = [c for c in STORE_KEY if c in rows.columns]
        rows = rows.sortWithinPartitions(*folders, *(F.col(c).desc() if c == "trans_time" else c for c in order))
        rows.write.mode("append").partitionBy(*folders).parquet(f"{self.root}/data")
        return attempt

    def commit(self, write_ids: DataFrame, attempt: str, ledger: DataFrame | None = None) -> None:
        """Make an attempt's rows visible, and with them the offsets in ``ledger``."""
        committed = write_ids.select("write_id").distinct()
        if ledger is not None:
            committed = committed.unionByName(ledger.drop("committed_at"), allowMissingColumns=True)
        committed.withColumns({"attempt": F.lit(attempt), "committed_at": F.current_timestamp()}).repartition(1).write.mode(
            "append").parquet(f"{self.root}/commits")

    def attempt_rows(self, attempt: str) -> DataFrame:
        """All that ``write_rows`` wrote under one attempt."""
        return self.spark.read.schema(ROWS).option("basePath", f"{self.root}/data").parquet(f"{self.root}/data/part=*/attempt={attempt}")

    # ------------------------------------------------------------ reads
    def commits(self) -> DataFrame | None:
        """The latest committed attempt of every write."""
        commits = _read_or_none(self.spark, f"{self.root}/commits", COMMITS)
        return None if commits is None else commits.groupBy("write_id").agg(F.max("attempt").alias("attempt"))

    def _data(self, part: str) -> DataFrame | None:
        rows = _read_or_none(self.spark, f"{self.root}/data/part={part}", ROWS)
        return rows.drop(*MESSAGE_COLUMNS) if rows is not None and part == "records" else rows

    def _committed(self, rows: DataFrame | None) -> DataFrame | None:
        commits = self.commits()
        return None if rows is None or commits is None else rows.join(commits, WRITE, "left_semi")

    def log(self) -> DataFrame | None:
        return self._committed(self._data("records"))

    def rejects(self) -> DataFrame | None:
        return self._committed(self._data("rejects"))

    def alerts(self) -> DataFrame | None:
        return self._committed(self._data("alerts"))

    def ledger(self) -> DataFrame | None:
        """The offsets that writes reached, with what else was committed with them; None if none were."""
        commits = _read_or_none(self.spark, f"{self.root}/commits", COMMITS)
        rows = self._committed(commits)
        rows = None if rows is None else rows.where("next_offset IS NOT NULL OR rows IS NOT NULL")
        return None if rows is None or rows.isEmpty() else rows

    def latest_snapshot(self) -> str | None:
        index = _read_or_none(self.spark, f"{self.root}/snapshot_index")
        row = None if index is None else index.agg(F.max("snapshot")).first()
        return row[0] if row else None

    def _days_of(self, name: str | None) -> dict[int, str]:
        """Where the rows of each day of a snapshot lie; there are as many as days in the history."""
        return {} if name is None else dict(self.spark.read.parquet(f"{self.root}/snapshot_days/{name}").select("day", "snapshot").collect())

    def _stored_days(self, days: dict[int, str]) -> DataFrame:
        schema = T.StructType([f for f in ROWS.fields if f.name not in MESSAGE_COLUMNS])
        if not days:
            return self.spark.createDataFrame([], schema)
        folders = [f"{self.root}/snapshots/snapshot={name}/day={day}" for day, name in days.items()]
        return self.spark.read.schema(schema).option("basePath", f"{self.root}/snapshots").parquet(*folders).select(*schema.names)

    def snapshot(self, name: str) -> DataFrame:
        return self._stored_days(self._days_of(name))

    def _since_snapshot(self, commits: DataFrame | None) -> tuple[dict[int, str], DataFrame | None]:
        """The days of the newest snapshot that still hold for ``commits``, and the unresolved rows of all other days, if any."""
        log, name = self._data("records"), self.latest_snapshot()
        if log is None or commits is None:
            return {}, None
        if name is None:
            return {}, log.join(commits, WRITE, "left_semi")
        held = self.spark.read.parquet(f"{self.root}/snapshot_writes/{name}")

        def rows_and_days(writes: DataFrame) -> tuple[DataFrame | None, set[int]]:
            first = writes.agg(F.min("attempt")).first()[0]
            if first is None:
                return None, set()
            rows = log.where(F.col("attempt") >= first).join(writes, WRITE, "left_semi")  # folders of older attempts aren't read
            return rows, {r[0] for r in rows.select(F.expr(DAY)).distinct().collect()}

        later, written = rows_and_days(commits.join(held, WRITE, "left_anti"))
        _, repeated = rows_and_days(held.join(commits, WRITE, "left_anti"))
        days = self._days_of(name)
        changed = [self._stored_days({d: n for d, n in days.items() if d in written - repeated})]
        if later is not None:
            changed.append(later)
        if repeated:
            # Rows that lost against a write since repeated may win now; only the log has them.
            changed.append(log.join(commits.join(held, WRITE, "left_semi"), WRITE, "left_semi").where(F.expr(DAY).isin(*repeated)))
        rows = reduce(DataFrame.unionByName, changed) if written or repeated else None
        return {d: n for d, n in days.items() if d not in written | repeated}, rows

    def current(self) -> DataFrame | None:
        """One row per key: the winning write, with ``table_name`` telling where it lives."""
        days, rows = self._since_snapshot(self.commits())
        resolved = None if rows is None else resolve_latest(rows, STORE_KEY, ORDER)
        if resolved is None:
            return self._stored_days(days) if days or self.latest_snapshot() else None
        return self._stored_days(days).unionByName(resolved) if days else resolved

    def table(self, name: str) -> DataFrame | None:
        cur = self.current()
        return None if cur is None else cur.where(F.col("table_name") == name)

    # ------------------------------------------------------------ compaction
    def compact(self) -> str:
        """Make a snapshot of all writes committed so far, writing only the days that changed since the last one."""
        name, commits = _stamp(), self.commits()
        if commits is None:
            raise ValueError("nothing to compact")
        # What is committed later isn't in this list, so it stays for the next compaction.
        commits.write.parquet(f"{self.root}/snapshot_writes/{name}")
        days, rows = self._since_snapshot(self.spark.read.parquet(f"{self.root}/snapshot_writes/{name}"))
        if rows is not None:
            folder = f"{self.root}/snapshots/snapshot={name}"
            ordered = resolve_latest(rows, STORE_KEY, ORDER).withColumn("day", F.expr(DAY)).repartitionByRange("day", "table_name", "id")
            ordered.sortWithinPartitions("day", "table_name", "id", F.col("trans_time").desc()).write.partitionBy(
                "day", "table_name").parquet(folder)
            written = _read_or_none(self.spark, folder, "id string, day int")
            days |= {} if written is None else {r.day: name for r in written.select("day").distinct().collect()}
        self.spark.createDataFrame(list(days.items()), "day int, snapshot string").coalesce(1).write.parquet(f"{self.root}/snapshot_days/{name}")
        entry = self.spark.createDataFrame([(name,)], "snapshot string").withColumn("created_at", F.current_timestamp())
        entry.coalesce(1).write.mode("append").parquet(f"{self.root}/snapshot_index")
        return name

    def replaced_folders(self) -> DataFrame:
        """Folders (``path``) that nobody who starts to read now needs; delete them when no earlier query runs any more.

        These are attempts whose writes were all repeated, once no snapshot in use holds
        them, and days of snapshots that were written anew since.
        """
        name, root = self.latest_snapshot(), F.lit(self.root)
        paths = self.spark.createDataFrame([], "path string")
        commits = _read_or_none(self.spark, f"{self.root}/commits", COMMITS)
        if commits is not None:
            needed = self.commits().select("attempt")
            if name is not None:
                needed = needed.union(self.spark.read.parquet(f"{self.root}/snapshot_writes/{name}").select("attempt"))
            old = self.spark.read.schema("part string, attempt string").parquet(f"{self.root}/data").distinct()
            old = old.join(commits, "attempt", "left_semi").join(needed, "attempt", "left_anti")
            paths = paths.union(old.select(F.concat(root, F.lit("/data/part="), "part", F.lit("/attempt="), "attempt")))
        if name is not None:
            listed = self.spark.read.parquet(f"{self.root}/snapshot_days/*").distinct()
            old = listed.join(self.spark.read.parquet(f"{self.root}/snapshot_days/{name}"), ["day", "snapshot"], "left_anti")
            paths = paths.union(old.select(F.concat(root, F.lit("/snapshots/snapshot="), "snapshot", F.lit("/day="), F.col("day").cast("string"))))
        return paths
