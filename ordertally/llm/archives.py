"""Web archives (WARC) in which equal payloads are stored once.

Every page becomes one record. Of the pages with the same payload, the one with the largest
id is stored as a ``response``; the others become ``revisit`` records, which name it and have
no payload of their own. Each record is a gzip member of its own, as readers of web archives
expect, and holds the page as an HTTP response. Spark writes and reads the archives, so they can
lie in any store that it reaches, and a lost task is run again without leaving half a file.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertally.llm.frames import parts_of, store
from ordertally.llm.words import slices

ARCHIVE_BYTES = 16 << 20  # payload bytes of one archive file, about
RECORD_ID = "urn:page:"
NEWLINE = "\r\n"
READ_BYTES = 16 << 10  # compressed bytes that are unpacked at once


def payload_digest(payload: Column) -> Column:
    """SHA-1 in base 32, upper case. Five hexadecimal digits are four digits of base 32."""
    digits = F.sha1(F.encode(payload, "UTF-8"))
    groups = [F.lpad(F.conv(F.substring(digits, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV",
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def resolve_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Add ``refers_to`` to rows of ``page_id``, ``digest`` and ``bytes``: the page that holds
    the payload, or null if this page does. Smaller payloads than ``min_bytes`` are never shared.

    Only these headers are shuffled. Copies are combined before the exchange, and payloads
    that one page has drop out before the join.
    """
    shared = (pages.where(F.col("bytes") >= min_bytes).groupBy("digest")
              .agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    return (pages.join(shared, "digest", "left")
            .withColumn("refers_to", F.when((F.col("bytes") >= min_bytes)
                                            & (F.col("original") != F.col("page_id")), F.col("original")))
            .drop("original"))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress each record, without the last byte, which is always zero.

    A gzip member ends with the highest byte of its size, which is zero below 16 MB. A longer
    record is followed by an empty member.
    """
    for batch in batches:
        for part in slices(batch, "record"):
            packed = []
            for record in part.column("record"):
                member = zlib.compress(record.as_buffer(), 6, wbits=31)
                packed.append((member if member[-1] == 0 else member + zlib.compress(b"", wbits=31))[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(packed, type=pa.binary())], names=["packed"])


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url",
                   payload: str = "html", min_bytes: int = 0, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write one WARC record per row of ``pages`` into archives in a new folder.

    A null payload counts as empty and a null address as ``about:blank``; rows without a key
    cannot be named and are left out. Rows that repeat a key repeat its record. Other columns
    are not read.
    """
    rows = (pages.where(F.col(key).isNotNull())
            .select(F.col(key).alias("page_id"),
                    F.regexp_replace(F.coalesce(F.col(url), F.lit("about:blank")), r"\s", "%20").alias("url"),
                    F.coalesce(F.col(payload), F.lit("")).alias("payload")))
    with_header = rows.withColumns({"digest": payload_digest(F.col("payload")),
                                    "bytes": F.octet_length("payload").cast("long")})
    revisits = (resolve_revisits(with_header.select("page_id", "digest", "bytes").distinct(), min_bytes)
                .where("refers_to is not null").select("page_id", "digest", "refers_to"))
    # Payloads are shuffled once: by the join's keys, into as many parts as there will be files.
    files = parts_of(rows, archive_bytes, "payload")
    records = (with_header.repartition(files, "page_id", "digest")
               .join(revisits, ["page_id", "digest"], "left"))
    again = F.col("refers_to").isNotNull()
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(NEWLINE))
    http = F.concat(F.lit("HTTP/1.1 200 OK" + NEWLINE), line("Content-Type", F.lit("text/html; charset=utf-8")),
                    line("Content-Length", F.col("bytes").cast("string")), F.lit(NEWLINE))
    now = F.to_utc_timestamp(F.current_timestamp(), F.current_timezone())
    record = F.concat(
        F.lit("WARC/1.1" + NEWLINE),
        line("WARC-Type", F.when(again, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit(f"<{RECORD_ID}"), F.col("page_id").cast("string"), F.lit(">"))),
        line("WARC-Date", F.date_format(now, "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", F.col("url")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(again, F.concat(
            line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            line("WARC-Refers-To", F.concat(F.lit(f"<{RECORD_ID}"), F.col("refers_to").cast("string"), F.lit(">")))
        )).otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", (F.octet_length(http) + F.when(again, 0).otherwise(F.col("bytes"))).cast("string")),
        F.lit(NEWLINE), http, F.when(again, "").otherwise(F.col("payload")), F.lit(2 * NEWLINE))
    # Spark's text files hold the bytes as they are; the line end is the last byte of each member.
    (records.select(record.cast("binary").alias("record")).mapInArrow(_pack, "packed binary")
     .select(F.col("packed").cast("string").alias("value")).write.option("lineSep", "\0").text(path))


def _unpack(content: memoryview) -> Iterator[bytes]:
    """What each gzip member of an archive holds."""
    at = 0
    while at < len(content):
        member, parts = zlib.decompressobj(wbits=31), []
        while not member.eof:
            if at >= len(content):
                raise ValueError("the archive ends within a record")
            piece = content[at:at + READ_BYTES]
            parts.append(member.decompress(piece))
            at += len(piece) - len(member.unused_data)
        yield b"".join(parts)


def _records(content: memoryview) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and payload of each record of an archive, one after the other."""
    for record in filter(None, _unpack(content)):
        end = record.index(b"\r\n\r\n")
        headers = dict(line.split(": ", 1) for line in record[:end].decode().split(NEWLINE)[1:])
        block_end = end + 4 + int(headers["Content-Length"])
        yield headers, record[record.index(b"\r\n\r\n", end + 4) + 4:block_end]


def _named(reference: str | None) -> int | None:
    return int(reference[len(RECORD_ID) + 1:-1]) if reference else None


def _read_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["page_id", "url", "record_type", "payload_digest", "refers_to", "payload_bytes"]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64()]
    for batch in batches:
        for content in batch.column(0):
            rows = []
            for headers, payload in _records(memoryview(content.as_buffer())):
                stored = headers["WARC-Type"] == "response"
                digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                if stored and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                    raise ValueError(f"damaged record {headers['WARC-Record-ID']}")
                rows.append((_named(headers["WARC-Record-ID"]), headers["WARC-Target-URI"], headers["WARC-Type"],
                             digest, _named(headers.get("WARC-Refers-To")), len(payload) if stored else None))
            yield pa.RecordBatch.from_arrays(
                [pa.array([row[i] for row in rows], type=kind) for i, kind in enumerate(kinds)], names=names)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the records of archives: ``page_id``, ``url``, ``record_type``, ``payload_digest``,
    ``refers_to`` and ``payload_bytes``.

    Payloads are checked against their digests. Revisit records are joined to the responses
    they refer to, from which they have the size of the payload. The archives are unpacked once;
    what their headers say is stored for the join.
    """
    records = store(spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
                    .mapInArrow(_read_headers, "page_id long, url string, record_type string, "
                                "payload_digest string, refers_to long, payload_bytes long"), "archive-headers")
    revisits = records.where("record_type = 'revisit'").drop("payload_bytes")
    responses = records.where("record_type = 'response'")
    originals = responses.select(F.col("page_id").alias("refers_to"), "payload_digest", "payload_bytes").distinct()
    return responses.unionByName(revisits.join(originals, ["refers_to", "payload_digest"], "left"))
