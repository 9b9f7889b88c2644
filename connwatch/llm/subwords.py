"""Subword tokens of whole Arrow text columns, every distinct word encoded only once.

Neither vocabulary joins letters across the places where words are cut here, so a
word has the same tokens wherever it stands.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core

KNOWN = 250_000
GROUP = 64
MARKS = ".,;:!?%$&*"
SENTENCE_END = r"""[.!?…。！？؟।]["'”’»)\]]*$"""


def read_tokenizer(name: str, folder: str | None = None) -> bytes:
    """The bytes of a tokenizer's file; the folder defaults to the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


class Memo:
    """What ``compute`` makes of keys, remembered for the keys used lately.

    When ``KNOWN`` keys are known, they become the older half; those used again move on.
    """

    def __init__(self, compute: Callable[[list], Iterable]):
        self.compute, self.known, self.older = compute, {}, {}

    def __call__(self, keys: list) -> list:
        if len(self.known) > KNOWN:
            self.known, self.older = {}, self.known
        found = list(map(self.known.get, keys))
        missing = [i for i, value in enumerate(found) if value is None]
        new = {keys[i]: None for i in missing}
        if self.older:
            moved = {key: self.older[key] for key in new if key in self.older}
            self.known.update(moved)
            new = [key for key in new if key not in moved]
        self.known.update(zip(new, self.compute(list(new))))
        for i in missing:
            found[i] = self.known[keys[i]]
        return found


def spread(codes: np.ndarray, sizes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The runs of ``values`` that ``codes`` name, one after another; run i has ``sizes[i]`` values."""
    n = sizes[codes]
    shift = (np.cumsum(sizes) - sizes)[codes] - (np.cumsum(n) - n)
    return values[np.arange(n.sum()) + np.repeat(shift, n)]


class WordTokens:
    """Tokens of a vocabulary of lower-case words with marked ends, which ignores white space."""

    def __init__(self, tokenizer: bytes):
        self.tokenizer = Tokenizer.from_buffer(tokenizer)
        self.ends = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self.encoded, self.parts = Memo(self._encode), Memo(self._encode_parts)

    def _encode(self, words: list[str]) -> list[bytes]:
        """The ids of each word; marks behind letters are tokens of their own, so that the word without them may be known."""
        parts = []
        for word in words:
            head = word.rstrip(MARKS)
            if not head[-1:].isalpha():
                head = word
            parts += head.lower() if head.isascii() and head.isalpha() else head, word[len(head):]
        encoded = self.parts(parts)
        return list(map(bytes.__add__, encoded[::2], encoded[1::2]))

    def _encode_parts(self, parts: list[str]) -> list[bytes]:
        """The ids of each part; words of letters only are encoded many at a time and told apart by their marked ends."""
        found = {}
        plain = [part for part in parts if part.isalpha()]
        groups = [plain[i:i + GROUP] for i in range(0, len(plain), GROUP)]
        for group, encoding in zip(groups, self.tokenizer.encode_batch_fast([" ".join(g) for g in groups], add_special_tokens=False)):
            ids = np.array(encoding.ids, "<u4")
            stops = (np.flatnonzero(self.ends[ids]) + 1).tolist()
            if len(stops) == len(group):
                data = ids.tobytes()
                found.update((part, data[4 * a:4 * b]) for part, a, b in zip(group, [0, *stops], stops))
        rest = [part for part in parts if part not in found]
        for part, encoding in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
            found[part] = np.array(encoding.ids, "<u4").tobytes()
        return [found[part] for part in parts]

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids, how many each text has, and the places after the last id of each sentence."""
        chunks = pc.ascii_split_whitespace(texts.fill_null(""))
        words = chunks.flatten().dictionary_encode()
        encoded = self.encoded(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        codes = words.indices.to_numpy()
        after = np.append(0, np.cumsum(sizes[codes]))
        ends = pc.match_substring_regex(words.dictionary, SENTENCE_END).to_numpy(zero_copy_only=False).astype(bool)
        bounds = np.append(0, np.cumsum(chunks.value_lengths().to_numpy()))
        return spread(codes, sizes, np.frombuffer(b"".join(encoded), "<u4")), np.diff(after[bounds]), after[1:][ends[codes]]


@lru_cache(2)
def word_tokens(tokenizer: bytes) -> WordTokens:
    return WordTokens(tokenizer)
