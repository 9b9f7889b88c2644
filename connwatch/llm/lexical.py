"""Exact ranked search: the best documents for each item by the terms they share.

Items are dealt into tiles with a vocabulary of their own. All documents are counted
over a tile's vocabulary once. Then dense blocks are multiplied: items by terms,
holding term weights, times terms by documents, holding how much a term's frequency
counts in each document. All numbers are whole; a product's columns are so few
that no sum of doubles reaches 2^53, and the products add up as 64-bit integers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from connwatch.llm.tables import staged, with_computed
from connwatch.llm.words import slices, term_hashes

TERMS = 1 << 17  # terms of the items in a tile, each counted once an item
ROWS, COLUMNS = 512, 4096
IMPACT = 10**6  # no term counts as much in any document


def _term_counts(texts: pa.Array) -> list[pa.Array]:
    """Each text's distinct terms and how often it has them."""
    terms, bounds = term_hashes(texts)
    found = [np.unique(terms[low:high], return_counts=True) for low, high in zip(bounds[:-1], bounds[1:])]
    return [pa.array([x[i].view(np.int64) for x in found], pa.list_(pa.int64())) for i in (0, 1)]


def _counted(vocabulary: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, length, places, counts): all terms of each text that has any, and how often it has which of the vocabulary."""
    for batch in batches:
        for low, texts in slices(batch.column(1)):
            terms, bounds = term_hashes(texts)
            place = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
            known = vocabulary[place] == terms
            text = np.repeat(np.arange(len(texts)), np.diff(bounds))[known]
            pairs, counts = np.unique(text * len(vocabulary) + place[known], return_counts=True)
            edges = np.searchsorted(pairs, np.arange(len(texts) + 1) * len(vocabulary))
            full = np.flatnonzero(np.diff(bounds))
            places = (pairs % len(vocabulary)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(low, len(texts)).take(pa.array(full)), pa.array(np.diff(bounds)[full]),
                *(pa.array([x[edges[i]:edges[i + 1]].tobytes() for i in full], pa.binary()) for x in (places, counts))],
                ["doc_id", "length", "places", "counts"])


def _holders(terms: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(place, documents): how many documents of this task have each term."""
    total = np.zeros(terms, np.int64)
    for batch in batches:
        total += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int32), minlength=terms)
    held = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["place", "documents"])


def _products(weights: np.ndarray, impacts: np.ndarray) -> np.ndarray:
    """``weights`` times ``impacts``, exactly."""
    total = np.zeros((len(weights), impacts.shape[1]), np.int64)
    low = 0
    while low < weights.shape[1]:
        sums = np.cumsum(weights[:, low:low + COLUMNS], 1).max(0) * IMPACT
        columns = int(np.searchsorted(sums, 2.0**53))
        own = slice(low, low + max(1, columns))
        if columns:
            total += (weights[:, own] @ impacts[own]).astype(np.int64)
        else:  # an item that repeats one term so often that a single column is too much
            total += weights[:, own].astype(np.int64) @ impacts[own].astype(np.int64)
        low = own.stop
    return total


def _best(items: np.ndarray, weights: np.ndarray, documents: int, length: int, k: int,
          batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(item_id, doc_id, score) of the task's ``k`` best documents for each item."""
    # Of each kept row its item's place, minus its score and its doc_id, which sort best first.
    kept = np.zeros((3, 0), np.int64)
    least = np.ones(len(items), np.int64)
    for batch in batches:
        for low in range(0, len(batch), ROWS):
            doc_ids, lengths, places, counts = batch.slice(low, ROWS).columns
            sizes = np.array([len(x.as_buffer()) // 4 for x in places])
            places = np.frombuffer(b"".join(places.to_pylist()), np.int32)
            counts = np.frombuffer(b"".join(counts.to_pylist()), np.int64)
            factor = 100 - 25 + 25 * lengths.to_numpy() * documents // length
            occurring, column = np.unique(places, return_inverse=True)
            impacts = np.zeros((len(occurring), len(sizes)))
            document = np.repeat(np.arange(len(sizes)), sizes)
            impacts[column, document] = 1_000_000_000 * counts // (1000 * counts + 12 * factor[document])
            scores = _products(weights[:, occurring], impacts)
            if len(sizes) > k:
                least = np.maximum(least, np.partition(scores, len(sizes) - k, 1)[:, len(sizes) - k])
            item, document = np.nonzero(scores >= least[:, None])
            kept = np.concatenate([kept, [item, -scores[item, document], doc_ids.to_numpy()[document]]], 1)
            kept = kept[:, np.lexsort(kept[::-1])]
            kept = kept[:, np.arange(kept.shape[1]) - np.searchsorted(kept[0], kept[0]) < k]
            full = np.flatnonzero(np.bincount(kept[0], minlength=len(items)) == k)
            least[full] = np.maximum(least[full], -kept[1, np.searchsorted(kept[0], full, "right") - 1])
    yield pa.RecordBatch.from_arrays([pa.array(items[kept[0]]), pa.array(kept[2]), pa.array(-kept[1])], ["item_id", "doc_id", "score"])


def _tile_scores(docs: DataFrame, tile: pa.Table, k: int) -> DataFrame:
    """Each task's best documents for the items of one tile (item_id, term, n)."""
    vocabulary, column = np.unique(tile["term"].to_numpy().view(np.uint64), return_inverse=True)
    items, row = np.unique(tile["item_id"].to_numpy(), return_inverse=True)
    counted = staged(docs.mapInArrow(partial(_counted, vocabulary), "doc_id long, length long, places binary, counts binary"), "term-counts")
    documents, length = counted.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    holders = counted.select("places").mapInArrow(partial(_holders, len(vocabulary)), "place long, documents long")
    holders = holders.groupBy("place").agg(F.sum("documents").alias("documents")).toArrow()
    frequency = np.zeros(len(vocabulary), np.int64)
    frequency[holders["place"].to_numpy()] = holders["documents"].to_numpy()
    weights = np.zeros((len(items), len(vocabulary)))
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in frequency.tolist()])
    weights[row, column] = tile["n"].to_numpy() * weight[column]
    return counted.where("doc_id IS NOT NULL").mapInArrow(
        partial(_best, items, weights, documents, length, k), "item_id long, doc_id long, score long")


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best documents (``doc_id``, ``text``) for each of ``items`` (``item_id``, ``text``).

    Columns: item_id, rank (from 1), doc_id, score. A shared term gives more the
    rarer it is among the documents, the more often the item has it, and, up to a
    limit, the more often the document has it for its length. Ties go to the
    smaller doc_id; documents that share no term aren't listed. Texts may be null
    or empty. Rows of equal item_id are one item, rows of equal doc_id are
    documents of their own; rows without doc_id count in the statistics only,
    items without item_id not at all.

    Items are searched for in tiles of about ``TERMS`` terms, each of which takes
    one pass over the documents; its vocabulary and weights go to every task.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = items.where("item_id IS NOT NULL").select(F.col("item_id").cast("long").alias("item_id"), "text")
    lists = [T.StructField(name, T.ArrayType(T.LongType())) for name in ("term", "n")]
    terms = with_computed(items, "text", _term_counts, lists, ["item_id"]).select("item_id", F.inline(F.arrays_zip("term", "n")))
    terms = staged(terms.groupBy("item_id", "term").agg(F.sum("n").alias("n")), "item-terms")
    tiles = math.ceil(terms.count() / TERMS)
    found = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for tile in range(tiles):
        own = terms.where(F.pmod(F.xxhash64("item_id"), F.lit(tiles)) == tile).toArrow()
        if len(own):
            found = found.union(_tile_scores(docs, own, k))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.col("score").desc(), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
