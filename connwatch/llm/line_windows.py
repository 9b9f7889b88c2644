"""Removal of repeated passages by overlapping windows of three lines.

A window is three consecutive lines, lines without words left out; lines are
equal if their words are, A to Z counting as a to z. Each sentence counts as a line
of its own, so that a passage is found whatever lines it stands in. The first
document and place that has a window keeps it; lines covered by its later
occurrences go. Overlapping occurrences merge, so that a repeated passage of any
length goes as one. What stays is left as it is, byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from connwatch.llm.tables import staged, with_computed
from connwatch.llm.words import line_breaks, line_hashes, mix, text_bytes

WINDOW = 3


def _windows(texts: pa.Array) -> list[pa.Array]:
    """For each text, its windows' hashes, their first lines and the lines after their last."""
    lines, numbers, bounds = line_hashes(*text_bytes(texts))
    joined = lines[:max(0, len(lines) - WINDOW + 1)]
    for j in range(1, WINDOW):
        joined = mix(joined) + lines[j:j + len(joined)]
    counts = np.maximum(np.diff(bounds) - WINDOW + 1, 0)
    offsets = np.append(0, np.cumsum(counts))
    wanted = np.arange(offsets[-1]) + np.repeat(bounds[:-1] - offsets[:-1], counts)
    columns = mix(joined[wanted]).view(np.int64), numbers[wanted], numbers[wanted + WINDOW - 1] + 1
    return [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(x, pa.int64())) for x in columns]


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash`` and the merged line ranges ``covered`` by later occurrences of windows."""
    lists = [T.StructField(name, T.ArrayType(T.LongType())) for name in ("window", "start", "end")]
    texts = docs.where("text IS NOT NULL").select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    windows = with_computed(texts, "text", _windows, lists, ["doc_id", "text_hash"])
    windows = staged(windows.select("doc_id", "text_hash", F.inline(F.arrays_zip("window", "start", "end"))), "windows")
    place = F.struct("doc_id", "text_hash", "start", "end")
    # Stored before the join, so that Spark can split the occurrences of a very common window over tasks.
    repeated = staged(windows.groupBy("window").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last"), "repeated")
    same_text = F.col("first.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("first.text_hash") == F.col("text_hash"))
    start = F.when(same_text, F.greatest("start", "first.end")).otherwise(F.col("start"))
    later = windows.join(repeated.select("window", "first"), "window").select(
        "doc_id", "text_hash", start.alias("start"), "end").where("start < end")

    text = Window.partitionBy("doc_id", "text_hash")
    in_order = text.orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    merged = later.withColumn("apart", F.coalesce(F.col("start") > reached, F.lit(True)).cast("long"))
    merged = merged.withColumn("run", F.sum("apart").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    ranges = merged.groupBy("doc_id", "text_hash", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return ranges.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("start", "end")).alias("covered"))


def _cut(text: str, covered: list[dict]) -> tuple[str, int]:
    """The text without the covered lines and sentences, and how many whole lines went."""
    data = text.encode()
    raw = np.frombuffer(data, np.uint8)
    breaks = line_breaks(raw, np.array([0, len(raw)]))
    line = np.append(0, np.cumsum(raw[breaks] == 10))
    kept = np.ones(len(line), bool)
    for own in covered:
        kept[own["start"]:own["end"]] = False
    edges = np.flatnonzero(np.diff(kept, prepend=True, append=True))  # where runs of covered lines begin and end
    left, place = [], 0
    for low, high in zip(edges[::2].tolist(), edges[1::2].tolist()):
        # The break before a run goes with it if the one after it has to stay: a line's end, or the text's.
        within = low > 0 and (high == len(line) or raw[breaks[low - 1]] != 10 and raw[breaks[high - 1]] == 10)
        left.append(data[place:breaks[low - 1] + (not within) if low else 0])
        place = len(data) if high == len(line) else int(breaks[high - 1]) + (not within)
    left.append(data[place:])
    return b"".join(left).decode(), int(line[-1]) + 1 - len(np.unique(line[kept]))


def _without_covered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows with the lines in ``_covered`` cut from ``text``, and their number in its place."""
    for batch in batches:
        place, covered = batch.schema.get_field_index("text"), batch.column("_covered")
        touched = covered.is_valid()
        cut = [_cut(*row) for row in zip(batch.column(place).filter(touched).to_pylist(), covered.filter(touched).to_pylist())]
        texts = pc.replace_with_mask(batch.column(place), touched, pa.array([text for text, _ in cut], batch.schema.field(place).type))
        removed = pc.replace_with_mask(pa.array(np.zeros(len(batch), np.int64)), touched, pa.array([n for _, n in cut], pa.int64()))
        batch = batch.set_column(place, "text", texts)
        yield batch.set_column(batch.schema.get_field_index("_covered"), "_covered", removed)


def without_repeated_lines(docs: DataFrame, removed: str | None = None) -> DataFrame:
    """``docs`` with later occurrences of repeated windows cut from ``text``; ``n_chars``, if there, is set anew.

    First means smallest doc_id (null before all), then place in the text. A run
    of one line keeps its first window. Every row stays, with empty text if all
    its lines went; null stays null. Rows equal in doc_id and text are one
    document and are cut alike. Texts of fewer than three lines and sentences have
    no window.
    ``removed`` names a column to add with the number of lines cut.
    """
    found = repeated_lines(docs).select(F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_hash"),
                                        F.col("covered").alias("_covered"))
    marked = docs.join(found, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.xxhash64("text") == F.col("_hash")), "left").select(
        *docs.columns, "_covered")
    cut = marked.mapInArrow(_without_covered, T.StructType([*docs.schema.fields, T.StructField("_covered", T.LongType())]))
    if removed:
        cut = cut.withColumn(removed, F.col("_covered"))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(*docs.columns, *([removed] if removed and removed not in docs.columns else []))
