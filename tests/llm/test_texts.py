"""Near copies, repeated lines, mixing, packing, token counts and toxicity against plain Python on invented texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from connwatch.llm.line_windows import without_repeated_lines
from connwatch.llm.mixing import mix_sources, mixed, source_targets
from connwatch.llm.near_copies import near_copies, without_near_copies
from connwatch.llm.packing import packed_sequences
from connwatch.llm.tokens import _encoding, context_totals, length_histogram, read_vocabulary, with_token_counts
from connwatch.llm.toxicity import learn, with_toxicity, without_toxic
from connwatch.llm.words import shingle_sets, word_counts

DOCS = "doc_id long, text string, source string, n_chars long, size string, id string"
ODD = ["", None, " \n\t ", "one", "ONE", "one two three four", "one  two\tthree\nfour five", "é ß \U0001f600 x", "a " * 3000, "z" * 200_000]


def words(pick: random.Random, n: int) -> list[str]:
    return ["".join(pick.choices("abcdefgh", k=pick.randint(1, 7))) for _ in range(n)]


def rows(texts: list[str | None], first: int = 0) -> list[tuple]:
    """Documents with extra columns whose names the operators also use."""
    return [(first + i, t, f"s{i % 3}" if i % 7 else None, None if t is None else len(t), "x", "y") for i, t in enumerate(texts)]


def python_words(text: str | None) -> list[str]:
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", low)


def python_set(text: str | None) -> set[tuple[str, ...]]:
    w = python_words(text)
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def smallest_reachable(links: dict[int, set[int]]) -> dict[int, int]:
    found: dict[int, int] = {}
    for start in sorted(links):
        stack = [start]
        while stack:
            x = stack.pop()
            if x not in found:
                found[x] = start
                stack.extend(links[x])
    return found


@pytest.fixture(scope="module")
def near_texts() -> list[str | None]:
    """Originals with copies of different distance, some in large groups, and odd texts."""
    pick = random.Random(5)
    texts: list[str | None] = list(ODD) + ODD[:6]
    for size in (1, 2, 3, 5, 8, 60):
        for _ in range(60 if size < 3 else 4):
            base = words(pick, pick.randint(20, 300))
            texts.append(" ".join(base))
            for _ in range(size - 1):
                copy = list(base)
                for _ in range(pick.randint(0, max(1, len(base) // 25))):
                    copy[pick.randrange(len(copy))] = "changed"
                texts.append(" ".join(copy).upper() if pick.random() < 0.2 else "\n".join(copy))
    pick.shuffle(texts)
    return texts


def test_word_functions_agree_with_patterns(near_texts):
    column = pa.array(near_texts, pa.string())
    assert word_counts(column).tolist() == [len(python_words(t)) for t in near_texts]
    sets = [python_set(t) for t in near_texts]
    assert [len(s) for s in shingle_sets(column)] == [len(s) for s in sets]
    assert [len(s) for s in shingle_sets(column.slice(3, 20))] == [len(s) for s in sets[3:23]]


def test_near_copies_equal_all_pairs(spark, near_texts):
    sets = [python_set(t) for t in near_texts]
    links: dict[int, set[int]] = {i: set() for i in range(len(sets))}
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 4 * min(len(a), len(b)) >= 3 * max(len(a), len(b)) and 100 * len(a & b) >= 75 * len(a | b):
                links[i].add(j)
                links[j].add(i)
    wanted = smallest_reachable(links)
    docs = spark.createDataFrame(rows(near_texts), DOCS).repartition(5)
    got = {r.doc_id: r for r in near_copies(docs).collect()}
    assert len(got) == len(near_texts)
    assert {i: r.component_id for i, r in got.items()} == wanted
    assert all(r.kept == (i == wanted[i]) and r.n_shingles == len(sets[i]) for i, r in got.items())


def test_links_within_a_family_of_one_template(spark):
    """Pairs at 0.767 among texts that are otherwise 0.741 alike."""
    pick = random.Random(4)
    template, texts = words(pick, 204), []
    for i in range(1500):
        own = [f"own{i}x{j}" for j in range(35)]
        if i % 3 < 2:
            own[:4] = [f"both{i // 3}x{j}" for j in range(4)]
        texts.append(" ".join(template + own))
    got = near_copies(spark.createDataFrame(rows(texts), DOCS).repartition(4)).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i - (i % 3 == 1) for i in range(1500)}


def test_one_document_of_each_group_stays(spark):
    text = "a b c d e f g h"
    data = rows([text, text + " ", "other words", None, None]) + rows([text]) + [(None, text, "s", 1, "", "")]
    left = without_near_copies(spark.createDataFrame(data, DOCS))
    assert left.columns == [x.split()[0] for x in DOCS.split(", ")]
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in left.collect()) == [(False, 0), (False, 2), (False, 3), (False, 4), (True, 0)]


def python_lines(text: str) -> list[tuple[str, str]]:
    """Lines and sentences of 25 bytes or more (shorter ones stay with the next), each with the break after it."""
    found, begin, last = [], 0, 0
    for i, c in enumerate(text):
        sentence = c in " \t\r\x0b\x0c" and i and text[i - 1] in ".!?"
        if c == "\n" or sentence and len(text[last:i].encode()) >= 25:
            found.append((text[begin:i], c))
            begin = i + 1
        if c == "\n" or sentence:
            last = i + 1
    return [*found, (text[begin:], "")]


def python_line_removal(docs: list[tuple[int, str | None]]) -> dict[int, str | None]:
    """The same rule written plainly: documents in order of doc_id, windows in order of lines."""
    seen, out = {}, {}
    for doc_id, text in sorted(docs):
        if text is None:
            out[doc_id] = None
            continue
        lines = python_lines(text)
        full = [(i, tuple(python_words(line))) for i, (line, _) in enumerate(lines) if python_words(line)]
        gone = set()
        for i in range(len(full) - 2):
            window, start, end = tuple(x[1] for x in full[i:i + 3]), full[i][0], full[i + 2][0] + 1
            if window in seen:
                first_doc, first_end = seen[window]
                gone |= set(range(max(start, first_end) if first_doc == doc_id else start, end))
            else:
                seen[window] = doc_id, end
        left: list[str] = []  # kept lines, each followed by its break
        for i, (line, mark) in enumerate(lines):
            if i not in gone:
                left += line, mark
            elif left and (i + 1 not in gone) and (i + 1 == len(lines) or left[-1] != "\n" and mark == "\n"):
                left[-1] = mark
        out[doc_id] = "".join(left)
    return out


def test_repeated_lines_equal_plain_rule(spark):
    pick = random.Random(9)
    pool = [" ".join(words(pick, 6)) for _ in range(12)] + ["", "  "]
    texts = ["\n".join(pick.choices(pool, k=pick.randint(1, 25))) for _ in range(150)]
    texts += ["\n".join(["same"] * 9), "\n".join(["same"] * 4), *ODD]
    sentences = [" ".join(words(pick, n)).capitalize() + pick.choice(".!?") for n in (1, 2, 5, 6, 7, 8, 9, 9, 9, 9)]
    texts += ["".join(pick.choice(sentences) + pick.choice([" ", " ", " ", "\t", "  ", "\r\n", "\n"]) for _ in range(pick.randint(1, 30))) for _ in range(150)]
    docs = spark.createDataFrame(rows(texts), DOCS).repartition(4)
    cut = without_repeated_lines(docs, "removed")
    assert cut.columns == [*docs.columns, "removed"]
    got = {r.doc_id: r for r in cut.collect()}
    wanted = python_line_removal(list(enumerate(texts)))
    assert {i: r.text for i, r in got.items()} == wanted
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in got.values())
    assert sum(r.removed for r in got.values()) > 100


def test_passages_within_long_lines_go(spark):
    pick = random.Random(8)
    passage, *own = [" ".join(" ".join(words(pick, 20)) + "." for _ in range(4)) for _ in range(5)]
    own[1] = own[1].replace(" ", "\t", 4).replace(" ", "  ", 2)  # what stays isn't touched
    texts = [f"{own[0]} {passage}", f"{own[1]} {passage} {own[2]}\r\nend", f"{own[3]}\n{passage}\nend", f"{own[3][:50]} {passage}\nstays"]
    got = {r.doc_id: (r.text, r.removed) for r in without_repeated_lines(spark.createDataFrame(rows(texts), DOCS), "removed").collect()}
    assert got == {0: (texts[0], 0), 1: (f"{own[1]} {own[2]}\r\nend", 0), 2: (f"{own[3]}\nend", 1), 3: (f"{own[3][:50]} {passage.split('. ')[0]}.\nstays", 0)}


def test_targets_share_the_excess(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 600), (None, 400), ("B", 0)], "source string, size long")
    got = {r.source: r.target for r in source_targets(sizes).collect()}
    # By code points: B 5, a 2, b 1, c 5, null 2. B stops at 0 and a at 20; the others share 3015 - 20 by 1, 5, 2.
    # c stops at 1200 and null at 800, which leaves b 995.
    assert got == pytest.approx({"B": 0, "a": 20, "c": 1200, None: 800, "b": 995})


def test_mix_meets_its_targets(spark):
    pick = random.Random(3)
    texts = [" ".join(["w"] * pick.randint(0, 90)) for _ in range(6000)] + ["v " * 4000, *ODD]
    docs = spark.createDataFrame(rows(texts), DOCS)
    taken = mix_sources(docs)
    got = taken.collect()
    assert len(got) == len(texts)
    assert sorted(got) == sorted(mix_sources(docs.repartition(7)).collect())
    assert all(r["size"] == len(python_words(texts[r.doc_id])) and r.taken == r.copies * r["size"] <= 2 * r["size"] for r in got)
    for source in {r.source for r in got}:
        own = [r for r in got if r.source == source]
        assert sum(r["size"] for r in own) == own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r["size"] for r in own) / 2 + 1
    copies = {r.doc_id: r.n for r in mixed(docs).groupBy("doc_id").agg(F.count("*").alias("n")).collect()}
    assert copies == {r.doc_id: r.copies for r in got if r.copies}


def test_sequences_hold_every_token_once(spark):
    pick = random.Random(1)
    lengths = [pick.randint(0, 700) for _ in range(800)] + [5000, 8192, 8193, 30_000]
    docs = spark.createDataFrame([(i % 790, n, "x") for i, n in enumerate(lengths)] + [(None, 3, "x"), (1, None, "x")],
                                 "doc_id long, n_tokens long, start string")
    packed = packed_sequences(docs, (512, 1024, 8192)).collect()
    assert sum(r.n_tokens for r in packed) == sum(lengths) + 3
    bins: dict[int, list] = {}
    for r in packed:
        bins.setdefault(r.sequence_id, []).append(r)
    for own in bins.values():
        place = 0
        for r in sorted(own, key=lambda r: r.position):
            assert r.position == place
            place += r.n_tokens
        assert own[0].sequence_length == min(n for n in (512, 1024, 8192) if n >= place)
    assert sum(b[0].sequence_length for b in bins.values()) < 1.03 * sum(lengths)
    pieces = sorted((r.start, r.n_tokens) for r in packed if r.doc_id == 803 % 790 and (r.start or r.n_tokens == 8192))
    assert pieces == [(0, 8192), (8192, 8192), (16384, 8192), (24576, 30_000 - 24576)]


def test_token_totals_equal_sums_over_documents(spark, near_texts):
    vocabulary = read_vocabulary()
    encode = _encoding(vocabulary).encode_ordinary
    counts = np.array([len(encode(t or "")) for t in near_texts])
    lengths = with_token_counts(spark.createDataFrame(rows(near_texts), DOCS), vocabulary)
    assert [r.n_tokens for r in lengths.orderBy("doc_id").collect()] == counts.tolist()
    totals = context_totals(length_histogram(lengths)).collect()
    assert sorted(r.n_tokens for r in totals) == np.unique(counts).tolist()
    for r in totals:
        within = counts <= r.n_tokens
        assert (r.documents, r.documents_within) == ((counts == r.n_tokens).sum(), within.sum())
        assert (r.tokens_within, r.tokens_truncated) == (counts[within].sum(), np.minimum(counts, r.n_tokens).sum())
        assert (r.total_documents, r.total_tokens) == (len(counts), counts.sum())


def test_toxicity_is_learnt_from_confirmed_and_unlabelled_texts(spark):
    pick = random.Random(2)
    insults = ["grumbleton", "snarkface", "dimwitty"]  # invented for this test
    vocabulary, texts, toxic = words(pick, 400), [], []
    for i in range(1500):
        text = pick.choices(vocabulary, k=pick.randint(5, 150))
        toxic.append(int(i % 8 == 0))
        if toxic[-1]:
            for _ in range(3):
                text.insert(pick.randrange(len(text)), pick.choice(insults))
        texts.append(" ".join(text))
    docs = spark.createDataFrame(rows([*texts, *ODD]), DOCS)
    labels = spark.createDataFrame([(i, t) for i, t in enumerate(toxic) if i % 2] + [(i, t) for i, t in enumerate(toxic) if i % 16 == 0]
                                   + [(None, 1), (3, None)], "doc_id long, toxic int")
    models = learn(docs, labels, F.col("doc_id") < 1000)
    scores = {r.doc_id: r.toxicity for r in with_toxicity(docs, models).collect()}
    assert len(scores) == len(texts) + len(ODD) and all(0 <= s <= 1 for s in scores.values())
    wrong = [i for i in range(1000, 1500) if (scores[i] >= 0.5) != toxic[i]]
    assert len(wrong) <= 10
    assert scores[1500] == scores[1501] < 0.5  # empty and null
    assert learn(docs, labels.where("toxic = 0")) == []
    assert without_toxic(docs, labels.limit(0)).count() == len(scores)


@pytest.mark.parametrize("operator", [near_copies, without_near_copies, without_repeated_lines, mix_sources, mixed])
def test_empty_tables(spark, operator):
    assert operator(spark.createDataFrame([], DOCS)).collect() == []


def test_empty_tables_of_lengths(spark):
    none = with_token_counts(spark.createDataFrame([], DOCS), read_vocabulary())
    assert packed_sequences(none).collect() == context_totals(length_histogram(none)).collect() == []
