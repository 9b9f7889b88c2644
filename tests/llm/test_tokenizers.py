"""Ordered windows, aligned tokens and ranked search against plain Python on invented texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from connwatch.llm.lexical import _products, ranked_documents
from connwatch.llm.subwords import read_tokenizer
from connwatch.llm.tables import staged
from connwatch.llm.token_links import _aligner, aligned_tokens, with_pair_counts
from connwatch.llm.windows import best_cuts, windows_in_order

DOCS = "doc_id long, text string, start long, n string, ids string"
ODD = ["", None, " ", " \n\t ", "  two  spaces ", "one\nline. Two", "a b é 　x   y—z — w", "<|endoftext|> </s>. <|ENDOFTEXT|>", "a▁b", "x\x00y",
       "\U0001f600\U0001f600 ab", "H̱ello क़a É.é½ K Ⅷ 12.5%", "don't 'start' I'VE x's (one.) \"two.\"", "z" * 9000, "same same", "same same"]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    pick = random.Random(6)
    words = ["".join(pick.choices("abcdefghéß", k=pick.randint(1, 9))) for _ in range(700)]
    made = [" ".join(pick.choice(words) + pick.choice(["", "", "", ",", ".", "!\n"]) for _ in range(pick.randint(1, 600))) for _ in range(150)]
    return [*ODD, *made, " ".join(pick.choices(words, k=20_000))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, 0, "x", "y") for i, t in enumerate(texts)], DOCS)


def test_windows_hold_every_token_once_and_in_order(docs, texts):
    tokenizer = read_tokenizer("word_bpe_49k.json")
    encode = Tokenizer.from_buffer(tokenizer).encode
    pieces = windows_in_order(docs.coalesce(1), tokenizer).collect()
    found, windows = {}, {}
    for r in pieces:
        own = found.setdefault(r.doc_id, [])
        assert (r.start, r.offset) == (len(own), windows.get(r.sequence_id, 0))
        own += np.frombuffer(r.ids, "<u4").tolist()
        windows[r.sequence_id] = r.offset + len(r.ids) // 4
    assert list(found) == list(range(len(texts)))
    assert found == {i: [*encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    assert all(r.doc_tokens == len(found[r.doc_id]) for r in pieces)
    used = np.array(list(windows.values()))
    assert used.max() <= 2048
    assert np.where(np.isin(used, [512, 1024]), 0, 2048 - used).sum() < 0.03 * used.sum()


@pytest.mark.parametrize("seed", range(5))
def test_cuts_cost_least(seed):
    draw = np.random.default_rng(seed)
    places = np.append(0, np.cumsum(draw.integers(1, 9, 60)))
    penalties = draw.integers(0, 12, len(places))
    least = [0.0]
    for j in range(1, len(places)):
        sizes = places[j] - places[:j]
        costs = np.where(sizes == 8, 0.0, 20.0 - sizes) + least
        least.append(costs[sizes <= 20].min() + penalties[j])
    cuts = best_cuts(places, penalties, 20, (8,))
    sizes = np.diff(cuts)
    assert (cuts[0], cuts[-1]) == (0, places[-1]) and sizes.max() <= 20
    assert np.where(sizes == 8, 0, 20 - sizes).sum() + penalties[np.searchsorted(places, cuts[1:])].sum() == least[-1]


def python_alignment(a: list[tuple[int, bytes]], b: list[tuple[int, bytes]]) -> tuple[str, Counter]:
    """Groups and links of two lists of (id, bytes), byte by byte."""
    ends = [set(np.cumsum([len(x) for _, x in side]).tolist()) for side in (a, b)]
    groups, links, i, j, end_a, end_b = [], Counter(), 0, 0, 0, 0
    for end in sorted(ends[0] & ends[1]):
        own = [], []
        while end_a < end:
            own[0].append(a[i][0])
            end_a, i = end_a + len(a[i][1]), i + 1
        while end_b < end:
            own[1].append(b[j][0])
            end_b, j = end_b + len(b[j][1]), j + 1
        groups.append("|".join(",".join(map(str, x)) for x in own))
        links.update((x, y) for x in own[0] for y in own[1])
    return ";".join(groups), links


def test_aligned_tokens_equal_plain_alignment(docs, texts):
    files = read_tokenizer("byte_bpe_50k.json"), read_tokenizer("piece_bpe_32k.model")
    first, second = Tokenizer.from_buffer(files[0]), sentencepiece.SentencePieceProcessor(model_proto=files[1])
    first.encode_special_tokens = True
    spelt = _aligner(*files)
    wanted = []
    for text in texts:
        a = [(i, spelt.bytes_a[i]) for i in first.encode(f" {text}", add_special_tokens=False).ids]
        b = [(i, spelt.bytes_b[i]) for i in second.encode(text or "")]
        whole = f" {text}".encode()
        same = text and b"".join(x for _, x in a) == b"".join(x for _, x in b) == whole
        a, b = (a, b) if same else ([], [])
        wanted.append((len(a), len(b), *python_alignment(a, b)))
    assert [w[0] > 0 for w in wanted[:len(ODD)]].count(False) == 3  # null, empty and the text with a literal space mark
    held = Counter(pair for *_, links in wanted for pair in links)
    most = Counter()
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    aligned = staged(aligned_tokens(docs.repartition(3), *files, ["doc_id"]), "aligned")
    got = {r.doc_id: r for r in with_pair_counts(aligned).collect()}
    assert len(got) == len(texts)
    for i, (n_a, n_b, groups, links) in enumerate(wanted):
        r = got[i]
        assert (r.n_a, r.n_b, r.groups) == (n_a, n_b, groups)
        assert (r.n_groups, r.n_links) == (groups.count("|"), sum(links.values()))
        assert r.count_sum == sum(n * held[pair] for pair, n in links.items())
        assert r.n_best == sum(n for pair, n in links.items() if held[pair] == most[pair[0]])


def python_terms(text: str | None) -> list[str]:
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", low)


def test_ranked_documents_equal_all_scores(spark, docs, texts, monkeypatch):
    pick = random.Random(7)
    items = [(i, " ".join(pick.sample((texts[-1 - i % 90] or "").split(), k=min(12, len(texts[-1 - i % 90].split()))))) for i in range(60)]
    items += [(100, None), (101, ""), (102, "SAME-same, é"), (None, "same"), (103, "nowhere found")]
    bags = [Counter(python_terms(t)) for t in texts]
    lengths = [sum(bag.values()) for bag in bags]
    n_docs, total = sum(n > 0 for n in lengths), sum(lengths)
    holders = Counter(term for bag in bags for term in bag)
    wanted = []
    for item, text in items:
        scores = []
        for i, bag in enumerate(bags):
            m = 75 + 25 * lengths[i] * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * (1_000_000_000 * bag[t] // (1000 * bag[t] + 12 * m))
                        for t in python_terms(text) if bag[t])
            if score > 0 and item is not None:
                scores.append((-score, i))
        wanted += [(item, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:20])]
    table = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, score int")
    assert sorted(map(tuple, ranked_documents(docs.repartition(4), table).collect())) == sorted(wanted)
    monkeypatch.setattr("connwatch.llm.lexical.TERMS", 300)  # several tiles of items
    assert sorted(map(tuple, ranked_documents(docs.repartition(2), table).collect())) == sorted(wanted)


def test_products_are_exact_beyond_doubles():
    draw = np.random.default_rng(1)
    weights, impacts = draw.integers(0, 2**31, (3, 50)).astype(float), draw.integers(0, 10**6, (50, 4)).astype(float)
    weights[1, 7] = 2.0**42
    assert (_products(weights, impacts) == weights.astype(object).astype(int) @ impacts.astype(int)).all()


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    files = read_tokenizer("byte_bpe_50k.json"), read_tokenizer("piece_bpe_32k.model")
    items = docs.select(F.col("doc_id").alias("item_id"), "text")
    assert windows_in_order(none, read_tokenizer("word_bpe_49k.json")).collect() == []
    assert with_pair_counts(staged(aligned_tokens(none, *files, ["doc_id"]), "aligned")).collect() == []
    assert ranked_documents(none, items).collect() == ranked_documents(docs, items.limit(0)).collect() == []
