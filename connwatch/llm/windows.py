"""Packing of documents in their order into windows of one size, cut where it costs least.

The documents' tokens form one sequence. It may be cut after a document at no
cost, after a sentence at a small one, and elsewhere, for texts without sentences,
at a high one. Dynamic programming finds the cuts that minimise these penalties
plus the padding of the windows: the best way to end a window at a place is the
least of all ways to begin it within reach, which a monotone queue holds ready.
Windows of some shorter lengths need no padding either.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from connwatch.llm.subwords import word_tokens
from connwatch.llm.words import slices

SIZE = 2048
UNPADDED = (512, 1024)
SENTENCE, ANYWHERE = 16, 256
STEP = 256  # tokens between possible cuts where no sentence ends
END = 1
BLOCK = 2_000_000

_SCHEMA = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"


def best_cuts(places: np.ndarray, penalties: np.ndarray, size: int, unpadded: tuple[int, ...]) -> np.ndarray:
    """The places to cut at, the first and the last among them; gaps between ``places`` must not exceed ``size``."""
    shorter: dict[int, list[int]] = {}
    for length in unpadded:
        begin = np.searchsorted(places, places - length)
        for j in np.flatnonzero(places[begin] == places - length).tolist():
            shorter.setdefault(j, []).append(int(begin[j]))
    at, cost = places.tolist(), penalties.tolist()
    total, before = [0], [0]  # the least cost up to each place, and the place where its last window begins
    ahead = [at[0]]  # the same with the padding that a place saves by lying further on
    queue, head = [0], 0
    for j in range(1, len(at)):
        place = at[j]
        while at[queue[head]] < place - size:
            head += 1
        begin = queue[head]
        least = ahead[begin] + size - place
        for i in shorter.get(j, ()):
            if total[i] < least:
                least, begin = total[i], i
        least += cost[j]
        before.append(begin)
        total.append(least)
        least += place
        ahead.append(least)
        while len(queue) > head and ahead[queue[-1]] >= least:
            queue.pop()
        queue.append(j)
    cuts = [len(at) - 1]
    while cuts[-1]:
        cuts.append(before[cuts[-1]])
    return places[cuts[::-1]]


def _possible_cuts(sentences: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where a block may be cut, and at what penalty."""
    kind = np.zeros(ends[-1] + 1, np.uint8)
    kind[sentences] = kind[0] = 1
    kind[ends] = 2
    places = np.flatnonzero(kind)
    gaps = np.diff(places)
    for i in np.flatnonzero(gaps > STEP).tolist():
        kind[places[i] + STEP:places[i + 1]:STEP] = 3
    places = np.flatnonzero(kind)
    return places, np.array([0, SENTENCE, 0, ANYWHERE])[kind[places]]


def _cut_partition(tokenizer: bytes, size: int, unpadded: tuple[int, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    encode, sequence = word_tokens(tokenizer), TaskContext.get().partitionId() << 32
    names = [x.split()[0] for x in _SCHEMA.split(", ")]
    # What isn't given out yet: ids, ends of sentences, and of each document its doc_id, begin (below 0 if a part is out) and end.
    ids, sentences, begins, ends = np.zeros(0, "<u4"), *(np.zeros(0, np.int64) for _ in range(3))
    docs = pa.array([], pa.int64())

    def windows(last: bool) -> Iterator[pa.RecordBatch]:
        nonlocal ids, sentences, begins, ends, docs, sequence
        cuts = best_cuts(*_possible_cuts(sentences, ends), size, unpadded)
        if not last:
            cuts = cuts[:-3]  # the last windows depend on where this block ends; they are cut anew with the next one
        points = np.union1d(cuts, ends[ends < cuts[-1]])
        first = points[:-1]
        doc, window = np.searchsorted(ends, first, "right"), np.searchsorted(cuts, first, "right") - 1
        for low in range(0, len(first), 2000):
            own = slice(low, low + 2000)
            edges = points[low:low + len(first[own]) + 1]
            pieces = pa.Array.from_buffers(pa.binary(), len(edges) - 1, [
                None, pa.py_buffer((4 * (edges - edges[0])).astype(np.int32)), pa.py_buffer(ids[edges[0]:edges[-1]].tobytes())])
            yield pa.RecordBatch.from_arrays([
                docs.take(pa.array(doc[own])), pa.array(first[own] - begins[doc[own]]), pieces, pa.array((ends - begins)[doc[own]]),
                pa.array(sequence + window[own]), pa.array(first[own] - cuts[window[own]])], names)
        sequence += len(cuts) - 1
        left, done = ends > cuts[-1], cuts[-1]
        docs, begins, ends = docs.filter(pa.array(left)), begins[left] - done, ends[left] - done
        ids, sentences = ids[done:], sentences[sentences > done] - done

    for batch in batches:
        for low, texts in slices(batch.column(1)):
            found, counts, stops = encode(texts)
            after = np.cumsum(counts)
            found = np.insert(found, after, END)
            stops += np.searchsorted(after, stops)  # each text before has one more id by now
            after += np.arange(1, len(after) + 1)
            ids, sentences = np.concatenate([ids, found]), np.concatenate([sentences, len(ids) + stops])
            begins = np.concatenate([begins, len(ids) - len(found) + np.append(0, after[:-1])])
            ends = np.concatenate([ends, len(ids) - len(found) + after])
            docs = pa.concat_arrays([docs, batch.column(0).slice(low, len(texts))])
            if len(ids) > BLOCK:
                yield from windows(False)
    if len(ids):
        yield from windows(True)


def windows_in_order(docs: DataFrame, tokenizer: bytes, size: int = SIZE, unpadded: tuple[int, ...] = UNPADDED) -> DataFrame:
    """Where every token of ``docs`` (``doc_id``, ``text``) goes, and the tokens themselves.

    One row for each piece of a document: doc_id, start (tokens of the document
    before the piece), ids (its tokens, 32 bits each, little-endian), doc_tokens (of
    the whole document, with the id ``END`` that closes it), sequence_id (the
    window) and offset (where in it). Windows hold up to ``size`` tokens; shorter
    ones are to be padded to it unless their length is one of ``unpadded``. Null
    and empty texts are the closing id alone. Every row is a document, with or
    without doc_id, repeated or not.

    Documents keep the order in which they are stored, so nothing is sorted or
    shuffled; only the last window of each task is filled as it comes out. A task
    holds about ``BLOCK`` tokens at a time, and one text at least.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(partial(_cut_partition, tokenizer, size, unpadded), _SCHEMA)
