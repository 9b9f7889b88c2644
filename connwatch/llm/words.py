"""Words, shingles and their 64-bit hashes over whole Arrow text columns.

A word is a run of bytes other than the space and the five ASCII controls 9 to
13; A to Z count as a to z. All work is numpy over the column's byte buffer, so
its cost per byte doesn't depend on how the bytes are cut into texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

STEP = 1 << 20  # bytes hashed at a time
SENTENCE = 25  # bytes; shorter sentences, such as "Mr." or "No!", count as part of the next one

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_FOLD = np.arange(256)
_FOLD[ord("A"):ord("Z") + 1] += 32
_BYTE = np.random.default_rng(11).integers(1, 2**64, 256, np.uint64)[_FOLD]
_BYTE[_SPACE] = 0
# A term is a run of letters, digits and bytes above 127.
_TERM_BYTE = np.where((np.arange(256) > 127) | np.isin(np.arange(256), list(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")), _BYTE, np.uint64(0))
_POWERS = np.cumprod(np.full(1 << 16, 0x9E3779B97F4A7C15, np.uint64))
_FACTOR = np.uint64(0xD6E8FEB86659FD93)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    h = (h ^ (h >> np.uint64(32))) * _FACTOR
    h = (h ^ (h >> np.uint64(29))) * _FACTOR
    return h ^ (h >> np.uint64(32))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and where each text starts (and the last one ends); null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    if len(column) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(column: pa.Array, size: int = 4 << 20) -> Iterator[tuple[int, pa.Array]]:
    """The column in parts of about ``size`` bytes of text each (one text at least), with their first row."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets = text_bytes(column)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + size, "right")) - 1)
        yield low, column.slice(low, high - low)
        low = high


def _first_bytes(data: np.ndarray, offsets: np.ndarray, codes: np.ndarray = _BYTE) -> np.ndarray:
    """Where words start: after a byte of code 0 or at the start of a text."""
    inside = codes[data] != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]
    return np.flatnonzero(begins)


def word_counts(column: pa.Array) -> np.ndarray:
    """The number of words of each text."""
    data, offsets = text_bytes(column)
    return np.diff(np.searchsorted(_first_bytes(data, offsets), offsets))


def _hashed(data: np.ndarray, starts: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """The hash of each span of bytes from a start to the next one; bytes of code 0 at its end don't count."""
    hashes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + STEP)))
        low = starts[first]
        high = starts[last] if last < len(starts) else len(data)
        own = starts[first:last] - low
        place = np.arange(high - low) - np.repeat(own, np.diff(own, append=high - low))
        hashes[first:last] = np.add.reduceat(codes[data[low:high]] * _POWERS[place & 0xFFFF], own)
        first = last
    return mix(hashes)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and for each text the index of its first word (and the end of the last)."""
    starts = _first_bytes(data, offsets)
    return _hashed(data, starts, _BYTE), np.searchsorted(starts, offsets)


def term_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The same for terms, which white space, control characters and ASCII punctuation separate."""
    data, offsets = text_bytes(column)
    starts = _first_bytes(data, offsets, _TERM_BYTE)
    return _hashed(data, starts, _TERM_BYTE), np.searchsorted(starts, offsets)


def line_breaks(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where lines end, and the white space after each sentence of ``SENTENCE`` bytes or more."""
    ends = np.flatnonzero(data == 10)
    stop = (data[:-1] == ord(".")) | (data[:-1] == ord("!")) | (data[:-1] == ord("?"))
    after = np.flatnonzero(stop & _SPACE[data[1:]] & (data[1:] != 10)) + 1
    after = after[~np.isin(after, offsets)]
    starts = np.sort(np.concatenate([ends + 1, after + 1, offsets]))
    return np.union1d(ends, after[after - starts[np.searchsorted(starts, after, "right") - 1] >= SENTENCE])


def line_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash of the words of every line that has any, its number in its text, and each text's first such line.

    Sentences count as lines.
    """
    starts = _first_bytes(data, offsets)
    words = _hashed(data, starts, _BYTE)
    breaks = line_breaks(data, offsets)
    before = np.searchsorted(breaks, offsets)
    text = np.searchsorted(offsets, starts, "right") - 1
    number = np.searchsorted(breaks, starts) - before[text]
    firsts = np.flatnonzero((np.diff(number, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
    if not len(firsts):
        return np.zeros(0, np.uint64), firsts, np.zeros(len(offsets), np.int64)
    place = np.arange(len(words)) - np.repeat(firsts, np.diff(firsts, append=len(words)))
    hashes = mix(np.add.reduceat(words * _POWERS[place & 0xFFFF], firsts))
    return hashes, number[firsts], np.searchsorted(text[firsts], np.arange(len(offsets)))


def shingle_sets(column: pa.Array, size: int = 5) -> list[np.ndarray]:
    """Each text's distinct ``size``-word shingles as sorted hashes.

    A text of fewer words has its whole word sequence as its only shingle; a
    text without words (or null) has none.
    """
    words, bounds = word_hashes(*text_bytes(column))
    joined = words[:max(0, len(words) - size + 1)].copy()
    for j in range(1, size):
        joined = joined * _POWERS[0] + words[j:j + len(joined)]
    joined = mix(joined)
    sets = []
    for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if high - low >= size:
            sets.append(np.unique(joined[low:high - size + 1]))
        elif high > low:
            short = np.uint64(high - low)
            for w in words[low:high]:
                short = mix(np.array([short]) * _POWERS[1] + w)[0]
            sets.append(np.array([short]))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
