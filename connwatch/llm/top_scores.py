"""Exact nearest vectors by integer inner product, found by distributed histogram selection.

All queries are scored against all vectors, block by block. Histograms of the
scores tell which interval holds each query's kth score; the interval is refined
by further passes until it is a single score. A last pass keeps what is above it
and, of equal scores, the smallest ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from connwatch.llm.tables import staged
from connwatch.llm.vectors import matrices, usable

SCALE = 64
BINS = 128
QUERY_BLOCK, VECTOR_BLOCK = 512, 4096


def _packed(size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of rows as (length, ids, codes, low): ids, codes and intervals as bytes."""
    for batch in batches:
        ids, low = batch.column(0).to_numpy(), batch.column(2).to_numpy()
        for rows, matrix in matrices(batch.column(1)):
            codes = np.floor(SCALE * matrix)
            for i in range(0, len(rows), size):
                own = rows[i:i + size]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([matrix.shape[1]], pa.int32())]
                    + [pa.array([x.tobytes()], pa.binary()) for x in (ids[own], codes[i:i + size], low[own])],
                    ["length", "ids", "codes", "low"])


def _scored(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Query ids, their intervals' lower ends, vector ids and all scores, for each pair of blocks; own rows score lowest."""
    for batch in batches:
        for row in zip(*(column for column in batch.columns)):
            queries, codes, low, ids, others = (x.as_buffer() for x in row)
            queries, low, ids = (np.frombuffer(x, np.int64) for x in (queries, low, ids))
            codes, others = (np.frombuffer(x).reshape(len(n), -1) for x, n in ((codes, queries), (others, ids)))
            if codes.shape[1] * np.abs(codes).max() * np.abs(others).max() < 2**53:
                scores = (codes @ others.T).astype(np.int64)
            else:
                scores = codes.astype(np.int64) @ others.astype(np.int64).T
            scores[queries[:, None] == ids] = np.iinfo(np.int64).min
            yield queries, low, ids, scores


def _histograms(k: int, width: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(query_id, bin, n) of scores from the interval's lower end up; bins below a block's own kth score are left out.

    What lies above the interval counts in the bin after its last.
    """
    for queries, low, ids, scores in _scored(batches):
        bins = np.minimum((scores - np.maximum(low, -2**62)[:, None]) // width, BINS)
        bins[scores == np.iinfo(np.int64).min] = -1
        least = np.zeros((len(queries), 1), np.int64)
        if len(ids) > k:
            least = np.maximum(np.partition(bins, len(ids) - k, 1)[:, len(ids) - k, None], 0)
        row, column = np.nonzero(bins >= least)
        found, n = np.unique(row * (BINS + 1) + bins[row, column], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(queries[found // (BINS + 1)]), pa.array(found % (BINS + 1)), pa.array(n)],
                                         ["query_id", "bin", "n"])


def _best(k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(query_id, vec_id, score) from the kth score up, of equal scores at most the k smallest ids of each block."""
    for queries, low, ids, scores in _scored(batches):
        row, column = np.nonzero((scores >= low[:, None]) & (scores > np.iinfo(np.int64).min))
        score = scores[row, column]
        order = np.lexsort([ids[column], -score, row])
        row, column, score = row[order], column[order], score[order]
        first = np.searchsorted(row, row)
        kept = np.arange(len(row)) - first < k
        yield pa.RecordBatch.from_arrays([pa.array(queries[row[kept]]), pa.array(ids[column[kept]]), pa.array(score[kept])],
                                         ["query_id", "vec_id", "score"])


def top_scores(vectors: DataFrame, queries: Column, k: int = 20) -> DataFrame:
    """The ``k`` best rows of ``vectors`` (``vec_id``, ``embedding``) for each row where ``queries`` holds.

    Columns: query_id, rank (from 1), vec_id, score: the inner product of the
    components times 64, rounded down. Ties go to the smaller vec_id. A query
    doesn't find rows of its own vec_id. Rows without vec_id, null and empty
    vectors and those with null or non-finite components take no part; vectors
    of different lengths don't match.
    """
    known = vectors.where(usable("embedding") & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    asked = staged(known.where(queries).dropDuplicates(["vec_id"]), "queries")
    norm = F.aggregate("embedding", F.lit(0.0), lambda n, x: n + F.pow(F.floor(SCALE * x), F.lit(2.0)))
    bound = min(int(known.agg(F.max(norm)).first()[0] or 0) + 1, 2**61)

    low = F.lit(-bound).cast("long")
    packed = staged(known.repartition(known.sparkSession.sparkContext.defaultParallelism).withColumn("low", low).mapInArrow(
        partial(_packed, VECTOR_BLOCK), "length int, ids binary, codes binary, low binary"), "blocks")
    # Each task has a few blocks of vectors and all blocks of queries.
    parts = max(1, packed.count())
    others = packed.select("length", F.pmod(F.xxhash64("ids"), F.lit(parts)).alias("part"), F.col("ids").alias("other_ids"),
                           F.col("codes").alias("other_codes")).repartition(parts, "length", "part")

    def pairs(intervals: DataFrame) -> DataFrame:
        blocks = intervals.mapInArrow(partial(_packed, QUERY_BLOCK), "length int, ids binary, codes binary, low binary")
        blocks = blocks.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
        return others.join(blocks.repartition(parts, "length", "part"), ["length", "part"]).select(
            "ids", "codes", "low", "other_ids", "other_codes")

    state = asked.withColumn("low", low)
    width = 2 * bound + 1
    while width > 1:
        width = -(-width // BINS)
        counts = pairs(state).mapInArrow(partial(_histograms, k, width), "query_id long, bin long, n long")
        counts = counts.groupBy("query_id", "bin").agg(F.sum("n").alias("n"))
        above = F.sum("n").over(Window.partitionBy("query_id").orderBy(F.col("bin").desc()))
        reached = counts.withColumn("above", above).where(F.col("above") >= k).groupBy("query_id").agg(F.max("bin").alias("bin"))
        state = staged(state.join(reached, F.col("vec_id") == F.col("query_id"), "left").select(
            "vec_id", "embedding", (F.col("low") + F.coalesce("bin", F.lit(0)) * width).alias("low")), "intervals")
    found = pairs(state).mapInArrow(partial(_best, k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
