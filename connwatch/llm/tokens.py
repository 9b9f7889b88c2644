"""Token counts of whole texts, and what every context limit would keep of them."""

from __future__ import annotations

import base64
import hashlib
import os
from functools import lru_cache, partial

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from connwatch.llm.tables import staged, with_computed

# The split pattern that the byte-level vocabularies were made with.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANGE = 4096


def read_vocabulary(path: str | None = None) -> bytes:
    """A rank file's bytes; the default is the multilingual vocabulary in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return file.read()


@lru_cache(2)
def _encoding(vocabulary: bytes) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
    return tiktoken.Encoding(hashlib.sha256(vocabulary).hexdigest(), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def _token_counts(vocabulary: bytes, texts: pa.Array) -> list[pa.Array]:
    encode = _encoding(vocabulary).encode_ordinary
    return [pa.array([len(encode(text)) if text else 0 for text in texts.to_pylist()], pa.int64())]


def with_token_counts(docs: DataFrame, vocabulary: bytes, keep: list[str] | None = None) -> DataFrame:
    """The ``keep`` columns of ``docs`` (default: all) and ``n_tokens`` of the whole ``text``; a null text has none.

    The vocabulary travels with the job, so that executors need no file of it.
    A column named n_tokens is replaced.
    """
    keep = [name for name in keep or docs.columns if name != "n_tokens"]
    return with_computed(docs, "text", partial(_token_counts, vocabulary), [T.StructField("n_tokens", T.LongType())], keep)


def length_histogram(lengths: DataFrame) -> DataFrame:
    """``n_tokens`` and the number of ``documents`` of that length."""
    return lengths.where("n_tokens IS NOT NULL").groupBy("n_tokens").agg(F.count("*").alias("documents"))


def context_totals(histogram: DataFrame) -> DataFrame:
    """For each length that occurs, taken as a context limit: what fits and what is cut.

    Columns: n_tokens (the limit), documents (of just that length),
    documents_within and share_within (no longer than the limit: a quantile's
    length is the first whose share reaches it), tokens_within (all their
    tokens), tokens_truncated (tokens left if longer documents are cut to the
    limit), total_documents and total_tokens. Sums run over ranges of lengths
    first and then within each, so that no task needs all lengths.
    """
    counted = staged(histogram, "histogram").select("n_tokens", "documents", (F.col("n_tokens") * F.col("documents")).alias("tokens"),
                               F.floor(F.col("n_tokens") / RANGE).alias("range"))
    later = Window.orderBy(F.col("range").desc()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    ranges = counted.groupBy("range").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t")).select(
        "range", F.coalesce(F.sum("d").over(later), F.lit(0)).alias("documents_later"),
        F.coalesce(F.sum("t").over(later), F.lit(0)).alias("tokens_later"),
        F.sum("d").over(everything).alias("total_documents"), F.sum("t").over(everything).alias("total_tokens"))
    longer = Window.partitionBy("range").orderBy(F.col("n_tokens").desc()).rowsBetween(Window.unboundedPreceding, -1)
    more = F.coalesce(F.sum("documents").over(longer), F.lit(0)) + F.col("documents_later")
    more_tokens = F.coalesce(F.sum("tokens").over(longer), F.lit(0)) + F.col("tokens_later")
    within = F.col("total_documents") - F.col("more")
    return counted.join(ranges, "range").withColumns({"more": more, "more_tokens": more_tokens}).select(
        "n_tokens", "documents", within.alias("documents_within"),
        (within / F.col("total_documents")).alias("share_within"),
        (F.col("total_tokens") - F.col("more_tokens")).alias("tokens_within"),
        (F.col("total_tokens") - F.col("more_tokens") + F.col("more") * F.col("n_tokens")).alias("tokens_truncated"),
        "total_documents", "total_tokens")
