"""The operators of this package applied to whole tables, each a function of (spark, tables_folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connwatch.llm.lexical import ranked_documents
from connwatch.llm.line_windows import without_repeated_lines
from connwatch.llm.main_text import with_main_text
from connwatch.llm.mixing import mix_sources
from connwatch.llm.near_copies import near_copies
from connwatch.llm.packing import packed_sequences
from connwatch.llm.subwords import read_tokenizer
from connwatch.llm.tables import staged
from connwatch.llm.token_links import aligned_tokens, with_pair_counts
from connwatch.llm.tokens import context_totals, length_histogram, read_vocabulary, with_token_counts
from connwatch.llm.top_scores import top_scores
from connwatch.llm.toxicity import learn, with_toxicity
from connwatch.llm.vector_links import linked_vectors
from connwatch.llm.warc import read_archives, write_archives
from connwatch.llm.windows import windows_in_order
from connwatch.session import new_work_dir


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def token_length_totals(spark: SparkSession, tables: str) -> DataFrame:
    """How many documents and tokens every context limit keeps, by exact token counts of all documents."""
    lengths = with_token_counts(_table(spark, tables, "documents"), read_vocabulary(), ["doc_id"])
    return context_totals(length_histogram(lengths))


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into sequences of 512 to 8,192 tokens."""
    return packed_sequences(with_token_counts(_table(spark, tables, "documents"), read_vocabulary(), ["doc_id"]))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """The toxicity of every document; a fifth of the doc_ids, told by a checksum, is held out from learning."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    models = learn(docs, _table(spark, tables, "labels"), ~held_out)
    return with_toxicity(docs, models, ["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def vector_components(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of near-duplicate vectors within each label."""
    return linked_vectors(_table(spark, tables, "embeddings"))


def document_components(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return near_copies(_table(spark, tables, "documents"))


def documents_without_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """All documents without later occurrences of passages of three lines or more, and how many lines each lost."""
    return without_repeated_lines(_table(spark, tables, "documents"), "lines_removed")


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How often a mix of one and a half times all words takes each document."""
    return mix_sources(_table(spark, tables, "documents")).drop("source")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every web page."""
    return with_main_text(_table(spark, tables, "pages"))


def best_matches(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 best matches among all vectors for every twentieth vector."""
    return top_scores(_table(spark, tables, "embeddings"), F.col("vec_id") % 20 == 0)


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """All web pages written to compressed archives and read back."""
    path = new_work_dir(spark, "archives")
    write_archives(_table(spark, tables, "pages"), path)
    return read_archives(spark, path)


def document_windows(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in their order, cut into windows of up to 2,048 tokens."""
    pieces = windows_in_order(_table(spark, tables, "documents"), read_tokenizer("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_alignment(spark: SparkSession, tables: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece vocabulary align over every document."""
    files = map(read_tokenizer, ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    aligned = aligned_tokens(_table(spark, tables, "documents"), *files, ["doc_id"])
    digest = F.when(F.col("n_a") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    aligned = staged(aligned.withColumn("groups_sha256", digest).drop("groups"), "alignments")
    return with_pair_counts(aligned).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def matching_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return ranked_documents(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))
