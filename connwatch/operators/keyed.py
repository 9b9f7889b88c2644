"""The keyed normal and anomaly tables, resolved from their write history.

The tables are append-only logs of writes. A record's key is
``(id, trans_time)`` across both tables; its current row is the write with the
highest ``write_seq`` (ties broken by the remaining ordering columns and then
by the row's own values, so the choice is deterministic). Resolution happens
at read time, and compaction rewrites the logs as a resolved snapshot.

Resolution is one aggregate: ``max(struct(order..., row...))`` per key. It
combines map-side before the shuffle, so a key written millions of times
sends one row per task, not all of its writes to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from connwatch.schema import STORE_KEY


def resolve_latest(log: DataFrame, key: list[str] | None = None,
                   order: list[str] | None = None) -> DataFrame:
    """One row per key: the write that sorts last by ``order`` (default ``write_seq``)."""
    key = key or STORE_KEY
    order = order or ["write_seq"]
    rest = [c for c in log.columns if c not in key and c not in order]
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                      *[F.col(c) for c in rest])
    winner = log.groupBy(*key).agg(F.max(packed).alias("_w"))
    cols = [F.col(k) for k in key] + [
        F.col(f"_w._o{order.index(c)}").alias(c) if c in order else F.col(f"_w.{c}").alias(c)
        for c in log.columns if c not in key
    ]
    return winner.select(*cols).select(*log.columns)


def current_table(log: DataFrame, table: str, **kw) -> DataFrame:
    """The current rows of one table: keys whose winning write went to ``table``."""
    if table not in ("normal", "anomaly"):
        raise ValueError("table must be 'normal' or 'anomaly'")
    resolved = resolve_latest(log, **kw)
    return resolved.where(F.col("table_name") == table).drop("table_name")


def union_tables(normal: DataFrame, anomaly: DataFrame, columns: list[str]) -> DataFrame:
    """Union all of the two tables by column name, keeping every row."""
    return normal.select(*columns).unionByName(anomaly.select(*columns))
