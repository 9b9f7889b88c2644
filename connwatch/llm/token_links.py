"""Alignment of two tokenizers' tokens over whole texts, and how often their tokens meet.

Both tokenizers encode every text in full. Where a token of each ends at the same
byte and both next tokens begin with a space, the text is split into windows. The
same words make the same windows all over a corpus, so a window is aligned once
and remembered by its ids. Within it, every shared end closes a group; each token of
a group is linked with all of the other tokenizer's tokens there.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from connwatch.llm.subwords import GROUP, Memo, spread
from connwatch.llm.tables import staged, with_computed
from connwatch.llm.words import slices, text_bytes

PAIRS = 2_000_000  # id pairs whose counts a task gets at a time
PART = 1 << 20  # bytes of text aligned at a time
_B = 1 << 31  # marks ids of the second tokenizer in a window's key
_WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
# White space beyond ASCII, by first bytes (some other characters share them) and by last two bytes.
_WIDE_FIRST = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])
_WIDE_LAST = np.isin(np.arange(256), [*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF])
_WIDE_BEFORE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xC2])


def _byte_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable ones themselves, others numbered from 256."""
    own = [b for b in range(256) if chr(b) in ByteLevel.alphabet()]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in own)}


class Aligner:
    """Both tokenizers, the bytes of their tokens, and the windows aligned lately."""

    def __init__(self, a: bytes, b: bytes):
        self.a, self.b = Tokenizer.from_buffer(a), sentencepiece.SentencePieceProcessor(model_proto=b)
        self.a.encode_special_tokens = True  # their strings in a text are text
        byte = _byte_characters()
        names = self.a.get_vocab()
        self.bytes_a = [b""] * (max(names.values()) + 1)
        for name, i in names.items():
            self.bytes_a[i] = bytes(byte[c] for c in name) if all(c in byte for c in name) else name.encode()
        self.bytes_b = [bytes([int(name[3:5], 16)]) if self.b.is_byte(i) else name.replace("▁", " ").encode()
                        for i, name in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.size_a, self.size_b = (np.array(list(map(len, x))) for x in (self.bytes_a, self.bytes_b))
        self.space_a, self.space_b = (np.array([y.startswith(b" ") for y in x]) for x in (self.bytes_a, self.bytes_b))
        self.spelt_a, self.spelt_b = pa.array(self.bytes_a, pa.large_binary()), pa.array(self.bytes_b, pa.large_binary())
        self.written = pa.array([f"{i}{mark}" for i in range(max(len(self.bytes_a), len(self.bytes_b))) for mark in ",|;"], pa.large_string())
        self.encoded, self.windows = Memo(self._encode), Memo(self._align)

    def _encode(self, words: list[str]) -> list[tuple[bytes, bytes]]:
        """The ids of words with the space before them; none if the tokens don't spell the word.

        Words are encoded many at a time, those with further white space one by one.
        """
        plain, single = [], []
        for word in words:
            (plain if word[1:].split() == [word[1:]] else single).append(word)
        found, left = self._encode_groups([plain[i:i + GROUP] for i in range(0, len(plain), GROUP)])
        found |= self._encode_groups([[word] for word in single + left])[0]
        return [found.get(word, (b"", b"")) for word in words]

    def _encode_groups(self, groups: list[list[str]]) -> tuple[dict[str, tuple[bytes, bytes]], list[str]]:
        """The ids of the words of each group, told apart by the tokens' bytes, and the words of groups where that fails."""
        texts = ["".join(group) for group in groups]
        lists = ([x.ids for x in self.a.encode_batch_fast(texts, add_special_tokens=False)],
                 self.b.encode([text[1:] for text in texts], num_threads=1))  # which puts a space before each
        _, offsets = text_bytes(pa.array(texts, pa.string()))
        sides, right = [], np.ones(len(groups), bool)
        for ids, spelt, size in zip(lists, (self.spelt_a, self.spelt_b), (self.size_a, self.size_b)):
            group = np.repeat(np.arange(len(groups)), list(map(len, ids)))
            ids = np.fromiter(chain.from_iterable(ids), "<u4", len(group))
            right &= np.bincount(group, size[ids], len(groups)) == np.diff(offsets)
            sides.append((group, ids, spelt, size))
        while True:
            words = [word for group, same in zip(groups, right.tolist()) if same for word in group]
            data, stops = text_bytes(pa.array(words, pa.string()))
            parts, wrong = [], []
            for group, ids, spelt, size in sides:
                group, ids = group[right[group]], ids[right[group]]
                ends = np.append(0, np.cumsum(size[ids]))
                cuts = np.searchsorted(ends, stops)
                differ = np.flatnonzero(np.frombuffer(spelt.take(pa.array(ids)).buffers()[2] or b"", np.uint8) != data)
                wrong += [differ, stops[ends[cuts] != stops]]
                joined, cuts = ids.tobytes(), (4 * cuts).tolist()
                parts.append([joined[low:high] for low, high in zip(cuts, cuts[1:])])
            wrong = np.concatenate(wrong)
            if not len(wrong):
                return dict(zip(words, zip(*parts))), [word for group, same in zip(groups, right.tolist()) if not same for word in group]
            kept = np.flatnonzero(right)
            right[kept[np.searchsorted(np.cumsum(np.diff(offsets)[kept]), wrong, "right")]] = False

    def _align(self, keys: list[bytes]) -> Iterator[tuple[str, int, bytes]]:
        """Of each window its groups as text, their number, and the id pairs linked, repeated ones as often as they are."""
        if not keys:
            return iter(())
        ids, tokens = np.frombuffer(b"".join(keys), "<u4"), np.fromiter(map(len, keys), np.int64, len(keys)) // 4
        second = ids >= _B
        window = np.repeat(np.arange(len(keys)), tokens)
        own = ids.astype(np.int64) & (_B - 1)
        sides = [np.flatnonzero(~second), np.flatnonzero(second)]
        ends = [np.cumsum(size[own[at]]) for size, at in zip((self.size_a, self.size_b), sides)]
        closed = np.zeros(ends[0][-1] + 1, np.uint8)
        closed[ends[0]] = 1
        closed[ends[1]] += 1
        last = [closed[end] == 2 for end in ends]  # of the tokens of each side, those that end a group
        sizes_a, sizes_b = (np.diff(np.flatnonzero(x), prepend=-1) for x in last)

        # The tokens group by group, each as its number and the mark after it.
        group = [np.cumsum(x) - x for x in last]
        before_a, before_b = np.cumsum(sizes_a) - sizes_a, np.cumsum(sizes_b) - sizes_b
        places = np.arange(len(group[0])) + before_b[group[0]], np.arange(len(group[1])) + (before_a + sizes_a)[group[1]]
        written = np.empty(len(ids), np.int64)
        written[places[0]] = own[sides[0]] * 3 + last[0]
        written[places[1]] = own[sides[1]] * 3 + 2 * last[1]
        text = self.written.take(pa.array(written))
        text_ends = np.frombuffer(text.buffers()[1], np.int64)[np.cumsum(tokens)]
        text = text.buffers()[2].to_pybytes().decode()

        n = sizes_b[group[0]]
        pairs = np.repeat(own[sides[0]] << 16, n) | own[sides[1]][np.arange(n.sum()) + np.repeat(before_b[group[0]] - np.cumsum(n) + n, n)]
        pair_ends = 4 * np.append(0, np.cumsum(np.bincount(window[sides[0]], n, len(keys)).astype(np.int64)))
        groups = np.bincount(window[sides[0]], last[0], len(keys)).astype(np.int64)
        pairs, text_ends, pair_ends = pairs.astype("<u4").tobytes(), text_ends.tolist(), pair_ends.tolist()
        texts = (text[low:high - 1] for low, high in zip([0, *text_ends], text_ends))
        return zip(texts, groups.tolist(), (pairs[low:high] for low, high in zip(pair_ends, pair_ends[1:])))

    def _tokens(self, texts: pa.Array) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
        """For each tokenizer all ids, and how many each text has.

        Words are encoded once. Neither tokenizer joins what a single space
        separates; runs of white space stay within what is encoded as one word.
        """
        data, offsets = text_bytes(pc.binary_join_element_wise(" ", texts.fill_null(""), ""))
        at = np.flatnonzero(data[1:-1] == 32) + 1
        before, after = data[at - 1], data[at + 1]
        wide = _WIDE_FIRST[after] | _WIDE_LAST[before] & _WIDE_BEFORE[data[at - 2]]
        begins = np.zeros(len(data) + 1, bool)
        begins[at[~(_WHITE[before] | _WHITE[after] | wide)]] = begins[offsets] = True
        starts = np.flatnonzero(begins)
        words = pa.Array.from_buffers(pa.large_string(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(data)]).dictionary_encode()
        codes, bounds = words.indices.to_numpy(), np.searchsorted(starts, offsets)
        found, sides = self.encoded(words.dictionary.to_numpy(zero_copy_only=False).tolist()), []
        text = np.repeat(np.arange(len(texts)), np.diff(bounds))
        lost = np.bincount(text, np.array([not a for a, _ in found])[codes], len(texts)) > 0
        lost |= np.diff(offsets) == 1
        codes, text = codes[~lost[text]], text[~lost[text]]
        for side in zip(*found):
            sizes = np.fromiter(map(len, side), np.int64, len(side)) // 4
            sides.append((spread(codes, sizes, np.frombuffer(b"".join(side), "<u4")),
                          np.bincount(text, sizes[codes], len(texts)).astype(np.int64)))
        return tuple(sides)

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        """The columns of ``aligned_tokens`` that follow from the texts."""
        (a, n_a), (b, n_b) = self._tokens(texts)
        # Where tokens with a space before them begin, and where texts do, for both tokenizers.
        begins_a, begins_b = (np.cumsum(sizes) - sizes for sizes in (self.size_a[a], self.size_b[b]))
        firsts_a, firsts_b = ((np.cumsum(n) - n)[n > 0] for n in (n_a, n_b))
        kind = np.zeros(int(max(begins_a[-1], begins_b[-1])) + 1 if len(a) else 0, np.uint8)
        kind[begins_a[self.space_a[a]]] = 1
        kind[begins_b[self.space_b[b]]] += 1
        kind[begins_a[firsts_a]] = 2
        edges_a, edges_b = np.flatnonzero(kind[begins_a] == 2), np.flatnonzero(kind[begins_b] == 2)
        sizes_a, sizes_b = (np.diff(edges, append=len(ids)) for edges, ids in ((edges_a, a), (edges_b, b)))
        keys = np.empty(len(a) + len(b), "<u4")
        keys[np.arange(len(a)) + np.repeat(edges_b, sizes_a)] = a
        keys[np.arange(len(b)) + np.repeat(edges_a + sizes_a, sizes_b)] = b | np.uint32(_B)
        offsets = 4 * np.append(edges_a + edges_b, len(keys))
        windows = pa.Array.from_buffers(pa.large_binary(), len(edges_a), [None, pa.py_buffer(offsets), pa.py_buffer(keys)]).dictionary_encode()
        codes = windows.indices.to_numpy()
        names, groups, pairs = zip(*self.windows(windows.dictionary.to_numpy(zero_copy_only=False).tolist())) if len(edges_a) else ((),) * 3

        ends = np.searchsorted(edges_a, np.append(0, np.cumsum(n_a)))
        text = np.repeat(np.arange(len(texts)), np.diff(ends))
        listed = codes.tolist()
        joined = [";".join(map(names.__getitem__, listed[low:high])) for low, high in zip(ends[:-1].tolist(), ends[1:].tolist())]
        n_groups = np.bincount(text, np.array(groups, np.int64)[codes], len(texts)).astype(np.int64)
        sizes = np.fromiter(map(len, pairs), np.int64, len(pairs)) // 4
        linked = np.repeat(text, sizes[codes]) << 32 | spread(codes, sizes, np.frombuffer(b"".join(pairs), "<u4"))
        linked, times = np.unique(linked, return_counts=True)
        cuts = np.searchsorted(linked, np.arange(len(texts) + 1) << 32)
        n_links = np.bincount(linked >> 32, times, len(texts)).astype(np.int64)
        lists = [[x[low:high].tobytes() for low, high in zip(cuts[:-1], cuts[1:])] for x in (linked.astype("<u4"), times)]
        return [*map(pa.array, (n_a, n_b, n_groups, n_links)), pa.array(joined, pa.string()), *(pa.array(x, pa.binary()) for x in lists)]


@lru_cache(1)
def _aligner(a: bytes, b: bytes) -> Aligner:
    return Aligner(a, b)


def _aligned(a: bytes, b: bytes, texts: pa.Array) -> list[pa.Array]:
    parts = [_aligner(a, b)(part) for _, part in slices(texts, PART)]
    return [pa.concat_arrays(columns) for columns in zip(*parts)]


def aligned_tokens(docs: DataFrame, a: bytes, b: bytes, keep: list[str]) -> DataFrame:
    """The ``keep`` columns of ``docs`` and how the tokens of two tokenizers align over each whole ``text``.

    ``a`` is the file of a byte-level tokenizer, ``b`` that of a sentencepiece
    model, which adds a space before a text; the first one gets the same text.
    Columns: n_a, n_b (tokens), n_groups, n_links, groups (``a1,a2|b1;a3|b2,b3``:
    the ids of each group in order), pairs and times (the distinct linked id pairs,
    32 bits each, the first tokenizer's id in the upper half, and how often each
    is linked, 64 bits each). Texts that are null or empty, or that the tokens of
    either don't spell, have no tokens.
    """
    numbers = [T.StructField(name, T.LongType()) for name in ("n_a", "n_b", "n_groups", "n_links")]
    return with_computed(docs, "text", partial(_aligned, a, b), [
        *numbers, T.StructField("groups", T.StringType()), T.StructField("pairs", T.BinaryType()), T.StructField("times", T.BinaryType())], keep)


def _holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(pair, documents): how many of a batch's documents have each pair."""
    for batch in batches:
        pairs, n = np.unique(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<u4"), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(n)], ["pair", "documents"])


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair``, in how many ``documents`` it is linked, and whether that is the ``best`` of its first id."""
    counts = staged(aligned.select("pairs").mapInArrow(_holders, "pair long, documents long").groupBy("pair").agg(
        F.sum("documents").alias("documents")), "pair-counts")
    first = F.shiftright("pair", 16)
    most = counts.groupBy(first.alias("first")).agg(F.max("documents").alias("most"))
    return counts.join(most, first == F.col("first")).select("pair", "documents", (F.col("documents") == F.col("most")).alias("best"))


def _added(pairs: np.ndarray, documents: np.ndarray, best: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row with the counts of the given pairs added to its ``n_best`` and ``count_sum``."""
    for batch in batches:
        own = [np.frombuffer(b"".join(batch.column(name).to_pylist()), kind) for name, kind in (("pairs", "<u4"), ("times", "<i8"))]
        row = np.repeat(np.arange(len(batch)), [len(x.as_buffer()) // 4 for x in batch.column("pairs")])
        place = np.minimum(np.searchsorted(pairs, own[0]), len(pairs) - 1)
        times = np.where(pairs[place] == own[0], own[1], 0)
        for name, factor in (("n_best", best), ("count_sum", documents)):
            total = batch.column(name).to_numpy().copy()
            np.add.at(total, row, times * factor[place])
            batch = batch.set_column(batch.schema.get_field_index(name), name, pa.array(total))
        yield batch


def with_pair_counts(aligned: DataFrame) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum`` of each row in place of its pairs.

    An id pair's count is the number of documents that hold it linked. count_sum
    adds up the counts of a document's links, n_best counts those whose pair has
    the highest count of all pairs with that first id. ``aligned`` is read twice, so
    it should be a stored table. The counts reach the tasks ``PAIRS`` at a time,
    in as many passes as the corpus has pairs for.
    """
    counts = staged(pair_counts(aligned), "pair-counts")
    zero = F.lit(0).cast("long")
    result = aligned.withColumns({"n_best": zero, "count_sum": zero})
    parts = -(-counts.count() // PAIRS)
    for part in range(parts):
        own = counts.where(F.pmod(F.xxhash64("pair"), F.lit(parts)) == part).orderBy("pair").toArrow()
        if len(own):
            pairs, documents, best = (own[name].to_numpy() for name in ("pair", "documents", "best"))
            result = result.mapInArrow(partial(_added, pairs.astype("<u4"), documents, best), result.schema)
    return result.drop("pairs", "times")
