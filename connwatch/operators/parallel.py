"""Spreading CPU-heavy row work over the cluster.

A table stored in few files scans as few tasks, and since its columns compress well,
one file split may hold millions of rows, which take gigabytes once they are decoded,
sorted or cached. When such work follows (JSON and number parsing, model fitting and
scoring), the rows are first dealt round-robin over tasks of bounded size. Their number
depends on the number of rows, not on the cluster, so a forest, whose samples follow
the partitions, is the same on any.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

# Tasks at least, and rows that one task gets at most.
TASKS, TASK_ROWS = 16, 100_000
# Fewer rows than this aren't worth another task where each task writes files of its own.
FEW_ROWS = 5_000


def spread(df: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """``df`` dealt over tasks of at most ``TASK_ROWS`` rows.

    The rows of ``source`` are counted to find out how many tasks that takes: give the
    stored table if ``df`` is costly to compute and has no more rows than that.
    """
    if df.isStreaming:
        return df
    rows = (df if source is None else source).count()
    return df.repartition(max(TASKS, math.ceil(rows / TASK_ROWS)))


def one_per_key(df: DataFrame, key: list[str], rows: int | None = None) -> DataFrame:
    """One row of ``df`` for each ``key``, where rows of one key are copies.

    Rows are dealt by key over tasks of about ``TASK_ROWS`` rows at most, so that copies
    meet in one shuffle and what a task sorts doesn't grow with the table. They are counted, unless ``rows`` tells
    how many there are.
    """
    rows = df.count() if rows is None else rows
    tasks = max(min(TASKS, math.ceil(rows / FEW_ROWS)), math.ceil(rows / TASK_ROWS), 1)
    return df.repartition(tasks, *key).dropDuplicates(key)
