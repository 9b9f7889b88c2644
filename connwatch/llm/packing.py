"""Best-fit packing of documents into training sequences of several permitted lengths."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from connwatch.llm.tables import staged

LENGTHS = (512, 1024, 2048, 4096, 8192)
OVERHEAD = 64
PIECES = 50_000

_SCHEMA = "sequence_id long, sequence_length int, position int, doc_id long, start long, n_tokens int"


def pack(sizes: list[int], lengths: tuple[int, ...], overhead: int) -> tuple[list[int], list[int], list[int]]:
    """For each piece its bin and place there, and for each bin its final length. Sizes must fall.

    A piece goes to the open bin with the least room that holds it. If there is
    none, a bin opens at the length whose cost (its tokens and ``overhead``) is
    least for each token it would hold: its room is filled on trial with the
    largest pieces still to come. In the end each bin shrinks to the shortest
    length that holds its contents.
    """
    coming = np.bincount(sizes, minlength=lengths[-1] + 1).tolist()
    available = sum(1 << size for size, n in enumerate(coming) if n)
    by_room: dict[int, list[int]] = {}
    rooms = 0  # a bit for each room that some open bin has
    capacity, used, bins, places = [], [], [], []
    for size in sizes:
        coming[size] -= 1
        if not coming[size]:
            available &= ~(1 << size)
        if fitting := rooms >> size:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
        else:
            best = None
            for length in lengths:
                if length < size:
                    continue
                left = limit = length - size
                while limit > 0 and (fitting := available & ((2 << limit) - 1)):
                    largest = fitting.bit_length() - 1
                    left -= largest * min(left // largest, coming[largest])
                    limit = min(left, largest - 1)
                cost = (length + overhead) / (length - left)
                if best is None or cost < best[0]:
                    best = cost, length
            chosen, room = len(capacity), best[1]
            capacity.append(room)
            used.append(0)
        bins.append(chosen)
        places.append(used[chosen])
        used[chosen] += size
        if room > size:
            by_room.setdefault(room - size, []).append(chosen)
            rooms |= 1 << (room - size)
    return bins, places, [next(length for length in lengths if length >= n) for n in used]


def _pack_partition(lengths: tuple[int, ...], overhead: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    batches = [batch for batch in batches if len(batch)]
    if not batches:
        return
    pieces = pa.Table.from_batches(batches).sort_by([("n_tokens", "descending"), ("doc_id", "ascending"), ("start", "ascending")])
    bins, places, finals = pack(pieces["n_tokens"].to_pylist(), lengths, overhead)
    base = TaskContext.get().partitionId() << 32
    bins = np.array(bins)
    packed = pa.table([base + bins, np.array(finals, np.int32)[bins], np.array(places, np.int32), pieces["doc_id"],
                       pieces["start"], pieces["n_tokens"]], [x.split()[0] for x in _SCHEMA.split(", ")])
    yield from packed.combine_chunks().to_batches(10_000)


def packed_sequences(documents: DataFrame, lengths: tuple[int, ...] = LENGTHS, overhead: int = OVERHEAD) -> DataFrame:
    """Where every token of ``documents`` (``doc_id``, ``n_tokens``) goes.

    One row for each piece of a document: sequence_id, sequence_length (one of
    ``lengths``), position in the sequence, doc_id, start in the document,
    n_tokens. Documents longer than the longest length are cut into pieces of
    that length and a rest. Each row of ``documents`` is packed, so repeated
    doc_ids are packed repeatedly. Those of no tokens have no row.

    Pieces are dealt evenly to tasks of about ``PIECES``, each of which packs its
    own; only the last bins of a task can stay less full for it.
    """
    longest = max(lengths)
    documents = staged(documents.where("n_tokens > 0").select(F.col("doc_id").cast("long").alias("doc_id"), "n_tokens"), "lengths")
    count = documents.agg(F.sum(F.ceil(F.col("n_tokens") / longest))).first()[0] or 0
    start = F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_tokens").cast("long") - 1, F.lit(longest).cast("long")))
    pieces = documents.withColumn("start", start).select(
        "doc_id", "start", F.least(F.col("n_tokens") - F.col("start"), F.lit(longest)).cast("int").alias("n_tokens"))
    return pieces.repartition(max(1, math.ceil(count / PIECES))).mapInArrow(
        partial(_pack_partition, tuple(sorted(lengths)), overhead), _SCHEMA)
