"""Web archives in WARC format, compressed record by record with a shared Zstandard dictionary.

A dictionary is trained on archived pages and leads each file in a skippable
frame; every record follows as a frame of its own, so that one can be read
without the others. Spark's text writer makes the files, on any file system and
with its usual safety when a task is repeated. It ends each record with a line
separator; here that is an empty skippable frame, which readers pass over.
"""

from __future__ import annotations

import hashlib
import io
import struct
import uuid
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DICTIONARY_MAGIC = b"\x5d\x2a\x4d\x18"
EMPTY_FRAME = "P*M\x18\0\0\0\0"  # magic number 0x184D2A50 and length 0, all ASCII
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
SAMPLES, SAMPLE_CHARS, DICTIONARY_BYTES = 400, 20_000, 64 << 10
_BASE = uuid.UUID("c3f2a6d0-4b1e-8000-8000-000000000000").int


def record_uri(page_id: int) -> str:
    """A record's URI, a custom (version 8) UUID that holds the page_id."""
    page_id &= 2**64 - 1
    return f"<{uuid.UUID(int=_BASE | (page_id >> 52) << 64 | page_id & (2**52 - 1)).urn}>"


def page_of(uri: str) -> int:
    """The page_id that ``record_uri`` put into a URI."""
    value = uuid.UUID(uri[1:-1]).int
    page_id = (value >> 64 & 0xFFF) << 52 | value & (2**52 - 1)
    return page_id - 2**64 if page_id >> 63 else page_id


def train_dictionary(pages: DataFrame) -> bytes:
    """A dictionary from ``SAMPLES`` pages picked by a hash, up to ``SAMPLE_CHARS`` of each; empty if they are too few.

    It changes the size of the archives only, never what they hold.
    """
    picked = pages.where("length > 0").select("page_id").orderBy(F.xxhash64("page_id")).limit(SAMPLES).distinct()
    rows = pages.where("length > 0").join(F.broadcast(picked), "page_id").select(
        F.substring("html", 1, SAMPLE_CHARS)).limit(SAMPLES).collect()
    samples = [html.encode() for html, in rows]
    try:
        return zstandard.train_dictionary(min(DICTIONARY_BYTES, sum(map(len, samples)) // 8), samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def _record(page_id: int | None, url: str | None, html: str | None, length: int, digest: str, first: int | None,
            date: str) -> bytes:
    head = [("WARC-Type", "response" if first is None else "revisit"), ("WARC-Date", date)]
    if page_id is not None:
        head.append(("WARC-Record-ID", record_uri(page_id)))
    if url is not None:
        head.append(("WARC-Target-URI", "".join(c if c > " " else f"%{ord(c):02X}" for c in url)))
    if first is not None:
        head += [("WARC-Refers-To", record_uri(first)), ("WARC-Profile", REVISIT)]
    body = HTTP + (html or "").encode() if first is None else HTTP
    head += [("WARC-Payload-Digest", f"sha256:{digest}"), ("WARC-Payload-Length", str(length)),
             ("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(body)))]
    return "WARC/1.1\r\n{}\r\n\r\n".format("\r\n".join(map(": ".join, head))).encode() + body + b"\r\n\r\n"


def _frames(dictionary: bytes, date: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    compress = zstandard.ZstdCompressor(level=6, dict_data=shared).compress
    lead = []
    if dictionary:
        packed = zstandard.ZstdCompressor(level=19).compress(dictionary)
        lead = [DICTIONARY_MAGIC + struct.pack("<I", len(packed)) + packed]
    for batch in batches:
        for low in range(0, len(batch), 500):
            rows = zip(*(column.to_pylist() for column in batch.slice(low, 500).columns))
            yield pa.RecordBatch.from_arrays([pa.array(lead + [compress(_record(*row, date)) for row in rows], pa.binary())], ["frame"])
            lead = []


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", least_revisit: int = 100) -> None:
    """Write one record for each row of ``pages`` (``page_id``, ``url``, ``html``) to files under ``path``.

    Of rows with equal payloads of ``least_revisit`` bytes or more, that with the
    smallest page_id is a response; the others are revisits that refer to it and
    hold no payload. A null html is an empty payload, a null url is left out.
    Rows without page_id are responses without record id. ``date`` is the crawl's.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html",
                         F.coalesce(F.octet_length("html"), F.lit(0)).cast("long").alias("length"),
                         F.sha2(F.coalesce("html", F.lit("")).cast("binary"), 256).alias("digest"))
    shared = pages.where(F.col("length") >= least_revisit).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1 AND first IS NOT NULL").drop("n")
    first = F.when(F.col("page_id") != F.col("first"), F.col("first"))
    records = pages.join(shared, "digest", "left").withColumn("first", first).select(
        "page_id", "url", F.when(F.col("first").isNull(), F.col("html")).alias("html"), "length", "digest", "first")
    frames = records.mapInArrow(partial(_frames, train_dictionary(pages), date), "frame binary")
    frames.select(F.col("frame").cast("string")).write.option("lineSep", EMPTY_FRAME).text(path)


def read_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of one archive file."""
    dictionary = None
    if archive[:4] == DICTIONARY_MAGIC:
        packed = archive[8:8 + struct.unpack_from("<I", archive, 4)[0]]
        dictionary = zstandard.ZstdCompressionDict(zstandard.ZstdDecompressor().decompress(packed))
    source = zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(archive, read_across_frames=True)
    with io.BufferedReader(source, 1 << 17) as stream:
        while stream.readline():
            head = dict(line.decode().rstrip("\r\n").split(": ", 1) for line in iter(stream.readline, b"\r\n"))
            block = stream.read(int(head["Content-Length"]))
            if stream.read(4) != b"\r\n\r\n":
                raise ValueError(f"record {head.get('WARC-Record-ID')} doesn't end where its length says")
            yield head, block


_COLUMNS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _parsed(payloads: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [x.split()[0] for x in _COLUMNS.split(", ")] + ["payload"] * payloads
    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64()] + [pa.binary()] * payloads
    for batch in batches:
        for archive in batch.column(0):
            rows = []
            for head, block in read_records(archive.as_buffer().to_pybytes()):
                kind, digest = head["WARC-Type"], head["WARC-Payload-Digest"].removeprefix("sha256:")
                payload = block.partition(b"\r\n\r\n")[2] if kind == "response" else None
                length = int(head["WARC-Payload-Length"])
                if payload is not None and (len(payload), hashlib.sha256(payload).hexdigest()) != (length, digest):
                    raise ValueError(f"the payload of record {head.get('WARC-Record-ID')} is damaged")
                own, first = (page_of(head[x]) if x in head else None for x in ("WARC-Record-ID", "WARC-Refers-To"))
                rows.append((own, head.get("WARC-Target-URI"), length, digest, kind, first, *[payload] * payloads))
                if len(rows) == 1000:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), types)), names)
                    rows = []
            if rows:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), types)), names)


def read_archives(spark: SparkSession, path: str, payloads: bool = False) -> DataFrame:
    """One row for each record under ``path``; ``payloads`` adds the payload (null for revisits).

    Columns: page_id, url, payload_bytes, payload_digest (SHA-256, hexadecimal),
    record_type, refers_to (the page_id of the response that a revisit repeats).
    Each stored payload is checked against its length and digest.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("content").mapInArrow(partial(_parsed, payloads), _COLUMNS + ", payload binary" * payloads)
