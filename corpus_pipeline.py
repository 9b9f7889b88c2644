"""Prepares a corpus of documents for language-model training, stage by stage.

``run(spark, tables_folder)`` takes the documents through ``STAGES``. Each stage is
a function of (spark, docs, tables_folder); its result is written as Parquet and
read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from connwatch.llm.line_windows import without_repeated_lines
from connwatch.llm.mixing import mixed
from connwatch.llm.near_copies import without_near_copies
from connwatch.llm.packing import packed_sequences
from connwatch.llm.tables import staged
from connwatch.llm.tokens import read_vocabulary, with_token_counts
from connwatch.llm.toxicity import without_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that classifiers trained on the labelled ones find toxic."""
    return without_toxic(docs, spark.read.parquet(f"{tables}/labels.parquet"))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut passages of three lines or more that an earlier document has."""
    return without_repeated_lines(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without_near_copies(docs)


def mix_by_source(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Repeat or drop documents so that sources have their share of the words."""
    return mixed(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Lay out the documents' tokens in training sequences."""
    return packed_sequences(with_token_counts(docs, read_vocabulary(), ["doc_id"]))


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_repeated_lines),
    ("near dedup", remove_near_copies),
    ("mixing", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """The packed sequences of ``documents`` under ``tables`` after all stages."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
