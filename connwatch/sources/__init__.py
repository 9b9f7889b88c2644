"""Sources: stored tables, the labelled export, the attack catalog and message streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from connwatch.sources.tables import read_attack_dictionary, read_export, read_table


class Tables:
    """The project's tables under one root folder, read by name."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.{self.fmt}"

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name, self.fmt)

    def conn_records(self) -> DataFrame:
        return read_export(self.spark, self.root, self.fmt)

    def feed_messages(self) -> DataFrame:
        return self.read("feed_messages")

    def record_log(self) -> DataFrame:
        return self.read("record_log")

    def attack_catalog(self) -> DataFrame:
        return self.read("attack_catalog")

    def offset_commits(self) -> DataFrame:
        return self.read("offset_commits")

    def attack_dictionary(self) -> DataFrame:
        return read_attack_dictionary(self.attack_catalog())
