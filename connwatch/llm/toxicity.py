"""Toxicity classifiers learnt from confirmed toxic texts and unlabelled text.

Few toxic texts are ever confirmed and clean ones hardly at all, so the
classifiers are trained by non-negative positive-unlabelled learning: unlabelled
text stands in for clean text, its risk is corrected by the share of toxic
documents (the class prior), and the corrected part may not fall below zero.

A text's features are its 5-byte grams, letter case and kind of white space
ignored. Each classifier sees its own sample and keeps the grams whose frequency
differs most between the two samples. Every text is then scored whole.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from connwatch.llm.tables import with_computed
from connwatch.llm.words import slices, text_bytes

GRAM = 5
BUCKET_BITS = 20
PART = 1 << 20  # bytes of text whose grams are held at a time

_CODE = np.arange(256)
_CODE[ord("A"):ord("Z") + 1] += 32
_CODE[[9, 10, 11, 12, 13]] = 32
_CODE = np.random.default_rng(3).integers(1, 2**32, 256, np.uint64).astype(np.uint32)[_CODE]
_SPREAD = np.uint32(0x9E3779B1)


def gram_buckets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash bucket of the gram at each byte, and the offsets of the texts.

    Texts are padded by one space on either side, so that a gram can tell the
    first and last letters of a text; grams don't reach across texts.
    """
    data, offsets = text_bytes(column)
    texts = len(offsets) - 1
    pad = GRAM - 1
    shifted = offsets + pad * np.arange(texts + 1)
    codes = np.full(len(data) + pad * texts + pad, _CODE[32], np.uint32)
    codes[np.arange(len(data)) + np.repeat(pad * np.arange(1, texts + 1) - pad + 1, np.diff(offsets))] = _CODE[data]
    hashed = codes[:len(codes) - pad].copy()
    for j in range(1, GRAM):
        hashed *= _SPREAD
        hashed ^= codes[j:len(codes) - pad + j] + (hashed >> np.uint32(15))
    return (hashed * _SPREAD) >> np.uint32(32 - BUCKET_BITS), shifted


def present(column: pa.Array, slots: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(text, bucket) pairs, each once; with ``slots``, (text, slot) of the buckets that have one."""
    buckets, offsets = gram_buckets(column)
    found = buckets.astype(np.int64)
    text = np.repeat(np.arange(len(column)), np.diff(offsets))
    found = found[:len(text)]
    if slots is not None:
        found = slots[found]
        text, found = text[found >= 0], found[found >= 0].astype(np.int64)
    pairs = np.unique((text << BUCKET_BITS) | found)
    return pairs >> BUCKET_BITS, pairs & ((1 << BUCKET_BITS) - 1)


def fit_non_negative(rows: np.ndarray, slots: np.ndarray, positive: np.ndarray, width: int, prior: float,
                     steps: int = 400, rate: float = 0.05, decay: float = 1e-4) -> np.ndarray:
    """Weights and, last, the bias that minimise the non-negative positive-unlabelled risk.

    ``positive`` marks the confirmed texts; all others are unlabelled. The loss
    is logistic. While the corrected risk of clean text is below zero, steps go
    against it instead of with it.
    """
    n = len(positive)
    share_p = np.where(positive, 1 / max(1, positive.sum()), 0.0)
    share_u = np.where(positive, 0.0, 1 / max(1, n - positive.sum()))
    weights = np.zeros(width + 1)
    weights[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros(width + 1), np.zeros(width + 1)
    for step in range(1, steps + 1):
        z = np.bincount(rows, weights[slots], n) + weights[-1]
        chance = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        as_clean = np.logaddexp(0, z)
        clean_risk = (share_u - prior * share_p) @ as_clean
        slope = (share_u - prior * share_p) * chance
        slope = slope - prior * share_p * (1 - chance) if clean_risk >= 0 else -slope
        gradient = np.append(np.bincount(slots, slope[rows], width), slope.sum())
        gradient[:-1] += decay * weights[:-1]
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights


def train(texts: pa.Array, positive: np.ndarray, prior: float, features: int) -> tuple[np.ndarray, np.ndarray]:
    """The buckets one classifier looks at, and their weights followed by its bias."""
    size = 1 << BUCKET_BITS
    counts = {True: np.zeros(size), False: np.zeros(size)}
    for low, part in slices(texts, PART):
        rows, buckets = present(part)
        for kind, seen in counts.items():
            seen += np.bincount(buckets[positive[rows + low] == kind], minlength=size)
    n_p, n_u = max(1, positive.sum()), max(1, len(positive) - positive.sum())
    pooled = (counts[True] + counts[False] + 1) / (n_p + n_u + 2)
    error = np.sqrt(pooled * (1 - np.minimum(pooled, 0.999)) * (1 / n_p + 1 / n_u))
    contrast = np.abs(counts[True] / n_p - counts[False] / n_u) / error
    chosen = np.sort(np.argsort(-contrast, kind="stable")[:features])
    slots = np.full(size, -1, np.int32)
    slots[chosen] = np.arange(len(chosen))
    found = [(low, *present(part, slots)) for low, part in slices(texts, PART)]
    rows = np.concatenate([rows + low for low, rows, _ in found])
    return chosen, fit_non_negative(rows, np.concatenate([x for *_, x in found]), positive, len(chosen), prior)


def text_scores(texts: pa.Array, models: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Each text's mean toxicity over the classifiers, from 0 to 1."""
    total = np.zeros(len(texts))
    if not models:
        return total
    every = np.unique(np.concatenate([chosen for chosen, _ in models]))
    slots = np.full(1 << BUCKET_BITS, -1, np.int32)
    slots[every] = np.arange(len(every))
    own = []
    for chosen, weights in models:
        wide = np.zeros(len(every))
        wide[np.searchsorted(every, chosen)] = weights[:-1]
        own.append((wide, weights[-1]))
    for low, part in slices(texts, PART):
        rows, found = present(part, slots)
        for wide, bias in own:
            z = np.bincount(rows, wide[found], len(part)) + bias
            total[low:low + len(part)] += 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    return total / len(models)


def learn(docs: DataFrame, labels: DataFrame, learnable: Column | None = None, classifiers: int = 3,
          toxic_texts: int = 2000, unlabelled_texts: int = 6000,
          features: int = 2000) -> list[tuple[np.ndarray, np.ndarray]]:
    """Train ``classifiers`` on ``doc_id`` and ``text`` of ``docs``; ``labels`` marks doc_ids as ``toxic`` (1) or not.

    ``learnable``, a condition on doc_id, tells which documents may be learnt
    from. Each classifier takes up to ``toxic_texts`` confirmed texts and its own
    ``unlabelled_texts`` of all learnable ones, both picked by a hash of doc_id:
    the samples are bounded, so that each fits one task, whatever the size of
    ``docs``. The class prior is the toxic share of all learnable labels. Without
    any toxic label there is nothing to learn and no classifier is returned.
    """
    learnable = F.lit(True) if learnable is None else learnable
    marks = labels.where(learnable & F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
    prior = marks.agg(F.avg((F.col("toxic") == 1).cast("int"))).first()[0]
    if not prior:
        return []
    order = F.xxhash64("doc_id", F.lit("toxicity"))
    confirmed = marks.where("toxic = 1").select("doc_id").distinct().orderBy(order).limit(toxic_texts)
    others = docs.where(learnable & F.col("doc_id").isNotNull()).select("doc_id").distinct().orderBy(order).limit(
        classifiers * unlabelled_texts)
    members = F.explode(F.sequence(F.lit(0), F.lit(classifiers - 1)))
    sample = confirmed.select("doc_id", F.lit(True).alias("confirmed"), members.alias("member")).union(
        others.select("doc_id", F.lit(False), F.pmod(F.xxhash64("doc_id"), F.lit(classifiers)).cast("int")))
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")

    def fit(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by([("confirmed", "ascending"), ("doc_id", "ascending")])
        buckets, weights = train(sample["text"], sample["confirmed"].to_numpy(), min(prior, 0.5), features)
        return pa.table({"member": sample["member"][:1], "buckets": [buckets.tobytes()], "weights": [weights.tobytes()]})

    fitted = texts.groupBy("member").applyInArrow(fit, "member int, buckets binary, weights binary").collect()
    return [(np.frombuffer(x.buckets, np.int64), np.frombuffer(x.weights)) for x in sorted(fitted)]


def with_toxicity(docs: DataFrame, models: list[tuple[np.ndarray, np.ndarray]], keep: list[str] | None = None) -> DataFrame:
    """The ``keep`` columns of ``docs`` (default: all) and the ``toxicity`` of its whole ``text``, from 0 to 1.

    A null text counts as empty, which scores like text with no telling gram. A
    column named toxicity is replaced.
    """
    keep = [name for name in keep or docs.columns if name != "toxicity"]
    return with_computed(docs, "text", partial(_scored, models), [T.StructField("toxicity", T.DoubleType())], keep)


def _scored(models: list[tuple[np.ndarray, np.ndarray]], texts: pa.Array) -> list[pa.Array]:
    return [pa.array(text_scores(texts, models))]


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the documents that score ``threshold`` or more."""
    return with_toxicity(docs, learn(docs, labels)).where(F.col("toxicity") < threshold).select(docs.columns)
