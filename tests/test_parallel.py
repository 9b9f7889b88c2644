"""Tasks get a bounded number of rows, however the table is stored."""

from __future__ import annotations

from pyspark.sql import functions as F

from connwatch.operators import parallel
from connwatch.operators.messages import cast_numbers
from connwatch.schema import FEATURES
from connwatch.sources.stream import stage_bounded, stage_landing


def _largest(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_rows_of_a_task_are_bounded(spark, work, monkeypatch):
    monkeypatch.setattr(parallel, "TASK_ROWS", 50)
    spark.range(0, 4000, 1, 20).write.parquet(work + "/many-files")  # small files share a task when they are scanned
    stored = spark.read.parquet(work + "/many-files")
    assert _largest(parallel.spread(stored)) <= 60
    assert _largest(parallel.spread(stored.distinct(), stored)) <= 60
    assert parallel.spread(stored).agg(F.sum("id")).first()[0] == 3999 * 2000


def test_delivered_files_are_bounded(spark, work, monkeypatch):
    monkeypatch.setattr(parallel, "TASK_ROWS", 50)
    feed = spark.range(0, 2000, 1, 1).select(F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"))
    stage_landing(feed, work + "/landing", 2)
    files = spark.read.parquet(work + "/landing").groupBy(F.input_file_name()).count()
    assert files.agg(F.max("count"), F.sum("count")).first()[1] == 2000
    assert files.agg(F.max("count")).first()[0] <= 60


def test_number_parsing_is_planned_once(spark, capsys):
    text = cast_numbers(spark.range(1).select(*(F.lit(" 1.5 ").alias(c) for c in FEATURES), F.rand().cast("string").alias("other")))
    assert text.select("src_bytes").first()[0] == 1.5
    rows = spark.createDataFrame([tuple("7" for _ in FEATURES)], FEATURES)
    cast_numbers(rows).explain()
    assert capsys.readouterr().out.count("infinity") <= 2


def test_repeats_are_dropped_in_bounded_tasks_after_one_shuffle(spark, monkeypatch, capsys):
    monkeypatch.setattr(parallel, "TASK_ROWS", 50)
    rows = spark.range(0, 4000, 1, 2).select((F.col("id") % 2000).alias("key"), F.lit("text").alias("value"))
    kept = parallel.one_per_key(rows, ["key"])
    assert kept.count() == kept.select("key").distinct().count() == 2000
    assert _largest(kept) <= 60
    kept.explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_files_of_a_large_delivery_are_bounded(spark, work, monkeypatch):
    monkeypatch.setattr(parallel, "TASK_ROWS", 50)
    feed = spark.range(0, 1000, 1, 1).select(F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"))
    files = stage_bounded(feed, work + "/landing", 400, work)
    assert files == 8
    sizes = spark.read.parquet(work + "/landing").groupBy(F.input_file_name()).agg(F.count("*").alias("n"), F.max("offset").alias("last")).collect()
    assert len(sizes) == 3 * files and sum(r.n for r in sizes) == 1000 and max(r.n for r in sizes) <= 60
    assert sum(r.last < 400 for r in sizes) == files  # the first delivery has the first positions
