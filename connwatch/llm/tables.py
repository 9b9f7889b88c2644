"""Small helpers that every operator here shares: staged tables and columns added by numpy code."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from connwatch.llm.words import slices
from connwatch.session import new_work_dir


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the session's shared checkpoint folder and read again.

    It is computed once however often it is used, and a lost executor costs
    only the task that reads it. The folder stays, since results are lazy.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Let joins drop rows by a Bloom filter of at most 8 MB before they are shuffled, however small the tables.
FILTER_FIRST = {
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "1g",
}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """The session with other SQL settings for what runs inside."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _append(compute: Callable[[pa.Array], list[pa.Array]], keep: list[str], text: str, names: list[str],
            batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rest = batch.select(keep)
        for low, part in slices(batch.column(text)):
            yield pa.RecordBatch.from_arrays([*rest.slice(low, len(part)).columns, *compute(part)], [*keep, *names])


def with_computed(df: DataFrame, text: str, compute: Callable[[pa.Array], list[pa.Array]],
                  columns: list[T.StructField], keep: list[str]) -> DataFrame:
    """The ``keep`` columns of ``df`` and those that ``compute`` makes of an Arrow part of the ``text`` column."""
    df = df.select(*dict.fromkeys([*keep, text]))
    schema = T.StructType([*(df.schema[name] for name in keep), *columns])
    return df.mapInArrow(partial(_append, compute, keep, text, [column.name for column in columns]), schema)
