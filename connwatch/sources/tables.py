"""Batch sources: stored tables, the labelled CSV export and the attack catalog.

Tables are read by name under a root folder, as Parquet by default; any other
format Spark can read (ORC, Delta, a JDBC table) is reached by passing
``fmt`` and ``options`` through. Only Parquet is exercised by the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from connwatch.schema import CSV_SCHEMA, EXPORT_SCHEMA, LABEL

# Quotes inside text are doubled. The null marker stands for a field with nothing
# between its commas; it can't be the empty string, which "" means.
_CSV_OPTIONS = {"escape": '"', "nullValue": "\u0000", "emptyValue": "", "mode": "PERMISSIVE"}


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet",
               options: dict | None = None) -> DataFrame:
    """Read one stored table ``name`` under ``root``."""
    reader = spark.read.format(fmt).options(**(options or {}))
    path = f"{root.rstrip('/')}/{name}.{fmt}" if fmt in ("parquet", "orc") else f"{root}/{name}"
    return reader.load(path)


def read_export(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """The labelled connection export (``conn_records``) with its declared schema.

    The stored columns are bound by position onto the declared export schema, so
    a file whose column names differ in case, or that carries the label as
    ``xAttack``, still reads as the import expects.
    """
    raw = read_table(spark, root, "conn_records", fmt)
    if len(raw.columns) != len(EXPORT_SCHEMA.fields):
        raise ValueError(
            f"export has {len(raw.columns)} columns, the declared schema {len(EXPORT_SCHEMA.fields)}"
        )
    # Columns already named and typed as declared are selected as they are;
    # only the others are cast and renamed.
    return raw.select(
        [
            F.col(src)
            if src == field.name and raw.schema[src].dataType == field.dataType
            else F.col(src).cast(field.dataType).alias(field.name)
            for src, field in zip(raw.columns, EXPORT_SCHEMA.fields)
        ]
    )


def read_csv_export(spark: SparkSession, path: str, work: str) -> DataFrame:
    """Read labelled CSV files with the file name (``import_name``) and ``line_no`` of every row.

    The first line of a file is its header. Columns are bound by position to the
    declared schema and nothing is inferred. An empty field is null, a quoted one
    empty text; a record is one line, blank lines aside. File names must differ.

    Large files are read in blocks, so a row's line number is its place in its
    block plus the lines of the blocks before. The parsed rows are kept in the new
    folder ``work``, because blocks may be cut differently when read again.
    """
    text = F.col("value")
    record = F.when(F.trim(text) != "", F.from_csv(text, CSV_SCHEMA.simpleString(), _CSV_OPTIONS))
    spark.read.text(path).select(
        F.col("_metadata.file_name").alias("import_name"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"), record.alias("record"),
    ).write.parquet(work)
    lines = spark.read.parquet(work)
    blocks = lines.groupBy("import_name", "block").agg(F.min("place").alias("first"), F.count("*").alias("lines"))
    earlier = Window.partitionBy("import_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("before", F.coalesce(F.sum("lines").over(earlier), F.lit(0)))
    line_no = F.col("before") + F.col("place") - F.col("first") + 1
    return lines.join(blocks, ["import_name", "block"]).select(
        "import_name", line_no.alias("line_no"), "record").where("line_no > 1 AND record IS NOT NULL").select(
        "import_name", "line_no", "record.*")


def select_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Select columns by name, ignoring case: ``xAttack`` finds ``xattack``."""
    lower = {c.lower(): c for c in df.columns}
    missing = [n for n in names if n.lower() not in lower]
    if missing:
        raise KeyError(f"unknown columns {missing}")
    return df.select([F.col(lower[n.lower()]).alias(lower[n.lower()]) for n in names])


def read_attack_dictionary(catalog: DataFrame) -> DataFrame:
    """One row per attack code of the catalog document: ``xattack``, ``attack_type``.

    The catalog holds a JSON object from codes printed as decimals (``"1.0"``)
    to names. It is parsed as a map, so a repeated code keeps its later entry,
    and exploded into rows on the executors.
    """
    entries = catalog.select(
        F.posexplode(F.from_json("body", T.MapType(T.StringType(), T.StringType()))).alias(
            "pos", "code", "attack_type"
        )
    )
    latest = entries.groupBy(F.col("code").try_cast("double").alias(LABEL)).agg(
        F.max_by("attack_type", "pos").alias("attack_type")
    )
    return latest.where(F.col(LABEL).isNotNull())
