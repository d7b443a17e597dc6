"""Web archives: write pages as WARC records, and read archives as a table of chunks.

Archives are plain WARC/1.1 files written by Spark's text writer, one record per row, so
they reach any store Spark can write to. Reading passes a file's lines through a small
state machine: a payload comes out as rows of at most ``chunk_bytes``, each with the digest
of the record up to there. Lines arrive whole and in batches, so a task needs memory for the
lines of one Arrow batch, and a payload without line feeds is held as one line.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

CHUNK_BYTES = 1 << 20
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CHUNK_SCHEMA = ("record_id string, record_type string, refers_to string, chunk long, data binary, bytes_so_far long, "
                 "digest_so_far string, last boolean, full_bytes long, full_digest string")


def payload_digest(payload: Column) -> Column:
    """Upper-case base32 of a payload's SHA-1: every 5 hexadecimal digits are 4 of base 32."""
    digits = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digits, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one WARC record per row of ``pages`` (``page_id``, ``url``, ``html``) to gzip files under ``path``.

    Of pages with equal payloads the one with the smallest id is a response; the others are revisits
    that refer to it and carry no payload, only its length and digest. A null ``html`` is an empty payload.
    Rows that repeat the smallest id are all responses. Null ids come last. Other columns are ignored.
    """
    rows = (pages.select("page_id", F.regexp_replace(F.col("url"), r"[\x00-\x20]", "").alias("url"),
                         F.coalesce(F.col("html"), F.lit("")).alias("html"))
            .withColumn("digest", payload_digest(F.col("html").cast("binary")))
            .withColumn("bytes", F.octet_length("html")))
    shared = (rows.groupBy(F.col("digest").alias("shared_digest")).agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    rows = rows.join(shared, F.col("digest") == F.col("shared_digest"), "left")
    revisit = F.col("shared_digest").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    record_id = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("null")), F.lit(">"))
    field = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", record_id(F.col("page_id"))),
        field("WARC-Date", F.lit(date)),
        field("WARC-Target-URI", F.col("url")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        field("Payload-Length", F.col("bytes").cast("string")),
        F.when(revisit, F.concat(field("WARC-Refers-To", record_id(F.col("first_id"))), field("WARC-Profile", F.lit(_REVISIT)))).otherwise(""),
        field("Content-Type", F.lit("text/html; charset=utf-8")),
        field("Content-Length", F.when(revisit, "0").otherwise(F.col("bytes").cast("string"))),
        F.lit("\r\n"), F.when(revisit, "").otherwise(F.col("html")), F.lit("\r\n\r"))  # the writer adds the last line feed
    rows.select(record).write.option("lineSep", "\n").option("compression", "gzip").text(path)


def _base32(digest) -> str:
    return base64.b32encode(digest.digest()).decode()


def chunk_records(lines: Iterator[bytes], chunk_bytes: int, with_data: bool) -> Iterator[tuple]:
    """Turn the lines of archives (without their line feeds) into chunk rows, holding one line and one chunk at most."""
    header: dict[bytes, bytes] | None = None
    left, chunk, seen, digest, held = 0, 0, 0, hashlib.sha1(), bytearray()

    def row(last: bool) -> tuple:
        text = lambda name: header[name].decode() if name in header else None
        full = text(b"warc-payload-digest")
        return (text(b"warc-record-id"), text(b"warc-type"), text(b"warc-refers-to"), chunk, bytes(held) if with_data else None,
                seen, _base32(digest), last, int(header.get(b"payload-length", header[b"content-length"])),
                full.removeprefix("sha1:") if full else None)

    inside = False
    for line in lines:
        if not inside:
            if line.startswith(b"WARC/"):
                header = {}
            elif header is not None and line.strip():
                name, _, value = line.partition(b":")
                header[name.strip().lower()] = value.strip()
            elif header is not None:
                left, chunk, seen, digest, inside = int(header[b"content-length"]), 0, 0, hashlib.sha1(), True
                held.clear()
                if not left:
                    yield row(True)
                    header, inside = None, False
            continue
        part = memoryview(line + b"\n")[:left]
        left -= len(part)
        while part:
            now = part[:chunk_bytes - len(held)]
            part = part[len(now):]
            held += now
            seen += len(now)
            digest.update(now)
            if len(held) == chunk_bytes and (part or left):
                yield row(False)
                chunk += 1
                held.clear()
        if not left:
            yield row(True)
            header, inside = None, False


def read_archives(spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES, with_data: bool = True) -> DataFrame:
    """The chunked record table of all archives under ``path``.

    One row per chunk: ``record_id``, ``chunk`` from 0, ``data`` (null without ``with_data``), bytes and SHA-1 of the
    payload up to the chunk's end, whether it is the ``last``, and the header's ``full_bytes`` and ``full_digest``.
    An empty payload gives one empty chunk. Gzip files are not split, so each is read in order by one task.
    """
    names = [c.split()[0] for c in _CHUNK_SCHEMA.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(list(zip(names, (pa.string(), pa.string(), pa.string(), pa.int64(), pa.binary(), pa.int64(),
                                            pa.string(), pa.bool_(), pa.int64(), pa.string()))))
        rows, size = [], 0
        for row in chunk_records((line for b in batches for line in b.column(0).to_pylist()), chunk_bytes, with_data):
            rows.append(row)
            size += len(row[4] or b"")
            if len(rows) >= 10_000 or size >= 8 << 20:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    lines = spark.read.option("lineSep", "\n").text(path).select(F.col("value").cast("binary"))
    return lines.mapInArrow(run, _CHUNK_SCHEMA)


def page_index(chunks: DataFrame) -> DataFrame:
    """One row per archived page, from the last chunk of each record; digests of payloads are those computed on reading."""
    page = lambda c: F.regexp_extract(F.col(c), r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    response = F.col("record_type") == "response"
    return (chunks.where("last").select(
        page("record_id").alias("page_id"),
        F.when(response, F.col("bytes_so_far")).otherwise(F.col("full_bytes")).alias("payload_bytes"),
        F.when(response, F.col("digest_so_far")).otherwise(F.col("full_digest")).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to")))
