"""Web archives (WARC 1.1) without repeated payloads.

Headers are shuffled by payload digest to find the original of each payload; the other
records with that payload become revisit records that name it. Archives are written by
Spark's own writer, so they reach any store Spark can write to and survive lost tasks.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator
from urllib.parse import unquote_plus

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwatch.llm.store import written

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Records in a file at most: a file is read as a whole by one task.
FILE_RECORDS = 5_000
READ_SCHEMA = "record_id string, record_type string, uri string, refers_to string, payload_digest string, payload_bytes long, payload string"

_BASE32_HEX, _BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(payload: F.Column) -> F.Column:
    """SHA-1 of a binary column in upper-case base32, as archives state it."""
    digits = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digits, 5 * k + 1, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.upper(F.concat(*groups)), _BASE32_HEX, _BASE32)


def find_revisits(pages: DataFrame, key: str = "page_id", uri: str = "url", payload: str = "html", min_bytes: int = 0) -> DataFrame:
    """One record for each page: record_id, record_type, uri, refers_to, payload_digest, payload_bytes, payload.

    Of the pages with equal payloads of at least ``min_bytes``, the one with the smallest
    key is the response and the others are revisits that refer to it; smaller payloads are
    all responses. A null payload is empty. Rows that repeat the smallest key are responses
    too, a null key counts as the largest, and ``record_id`` is the key as text.
    """
    body = F.coalesce(F.col(payload), F.lit(""))
    records = pages.select(
        F.col(key).alias("key"), F.col(uri).cast("string").alias("uri"), body.alias("payload"),
        base32_sha1(body.cast("binary")).alias("payload_digest"), F.octet_length(body).cast("long").alias("payload_bytes"),
    )
    copied = (
        records.where(F.col("payload_bytes") >= min_bytes)
        .groupBy("payload_digest")
        .agg(F.min("key").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1 and original is not null")
        .drop("copies")
    )
    # A written table leaves both sides of the join free to be split where a digest is frequent.
    joined = records.join(written(copied, "warc-originals"), "payload_digest", "left")
    revisit = (F.col("payload_bytes") >= min_bytes) & F.col("original").isNotNull() & ~F.col("key").eqNullSafe(F.col("original"))
    return joined.select(
        F.col("key").cast("string").alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        "uri",
        F.when(revisit, F.col("original").cast("string")).alias("refers_to"),
        "payload_digest", "payload_bytes", "payload",
    )


def _header(name: str, value: F.Column) -> F.Column:
    """A header line; nothing where the value is null. Line breaks in a value are escaped."""
    clean = F.replace(F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), clean, F.lit("\r\n")), F.lit(""))


def _urn(key: str) -> F.Column:
    return F.concat(F.lit("<urn:record:"), F.url_encode(F.col(key)), F.lit(">"))


def write_archives(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write records, in the columns that ``find_revisits`` returns, as archives below ``path``.

    A response holds the payload behind an HTTP header; a revisit holds that header alone.
    """
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: "),
        F.col("payload_bytes").cast("string"), F.lit("\r\n\r\n"),
    )
    revisit = F.col("record_type") == "revisit"
    block = F.when(revisit, http).otherwise(F.concat(http, "payload"))
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        _header("WARC-Type", F.col("record_type")),
        _header("WARC-Record-ID", _urn("record_id")),
        _header("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _header("WARC-Target-URI", F.col("uri")),
        _header("WARC-Profile", F.when(revisit, PROFILE)),
        _header("WARC-Refers-To", F.when(revisit, _urn("refers_to"))),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        _header("Content-Length", F.octet_length(block).cast("string")),
    )
    # The text writer ends each row with the last byte of the record's closing blank lines.
    lines = records.select(F.concat(head, F.lit("\r\n"), block, F.lit("\r\n\r")).alias("value"))
    lines.write.option("lineSep", "\n").option("compression", compression).option("maxRecordsPerFile", FILE_RECORDS).text(path)


def _headers(stream: io.BufferedIOBase) -> dict[str, str]:
    found = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.partition(b":")
        found[name.strip().lower().decode()] = value.strip().decode("utf-8", "surrogateescape")
    return found


def parse_archive(content: bytes) -> Iterator[tuple]:
    """The response and revisit records of one archive, as rows of ``READ_SCHEMA``; others are skipped."""
    raw = io.BytesIO(content)
    stream = io.BufferedReader(gzip.GzipFile(fileobj=raw)) if content[:2] == b"\x1f\x8b" else raw
    name = lambda urn: unquote_plus(urn[len("<urn:record:") : -1]) if urn.startswith("<urn:record:") else urn or None
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of an archive record: {line[:80]!r}")
        head = _headers(stream)
        block = stream.read(int(head["content-length"]))
        if (kind := head.get("warc-type")) not in ("response", "revisit"):
            continue
        http = io.BytesIO(block)
        http.readline()
        size, payload = _headers(http).get("content-length"), http.read()
        digest = head.get("warc-payload-digest", "").removeprefix("sha1:") or None
        if kind == "response":
            size, stated = len(payload), digest
            digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
            if stated not in (None, digest):
                raise ValueError(f"record {head.get('warc-record-id')}: the payload does not match its digest")
        yield (name(head.get("warc-record-id", "")), kind, head.get("warc-target-uri"), name(head.get("warc-refers-to", "")), digest,
               int(size) if size is not None else None, payload.decode("utf-8", "replace") if kind == "response" else None)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Records of the archives below ``path``, plain or gzipped; payloads are checked against their digests.

    The payload of a revisit is null; ``restore_payloads`` fetches it. With ``payloads``
    false the column is null throughout.
    """
    fields = [f.split() for f in READ_SCHEMA.split(", ")]
    schema = pa.schema([(name, pa.int64() if kind == "long" else pa.string()) for name, kind in fields])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                rows, held = [], 0
                for row in parse_archive(content.as_py()):
                    rows.append(row if payloads else (*row[:-1], None))
                    held += len(rows[-1][-1] or "") + 200
                    if held > 4 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)], schema=schema)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)], schema=schema)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(parse, READ_SCHEMA)


def restore_payloads(records: DataFrame) -> DataFrame:
    """Records as read, with each revisit's payload taken from the response with its digest.

    A revisit whose original is not among ``records`` keeps a null payload.
    """
    responses = records.where("record_type = 'response'")
    originals = responses.groupBy("payload_digest").agg(F.min("payload").alias("original"))
    revisits = records.where("record_type = 'revisit'").drop("payload").join(written(originals, "warc-payloads"), "payload_digest", "left")
    return responses.unionByName(revisits.withColumnRenamed("original", "payload"))


def merge_archives(spark: SparkSession, sources: str, target: str) -> None:
    """Rewrite archives of several crawls as one set in which each payload is stored once.

    Revisits are resolved first, so that one whose original lies in another crawl, or
    comes later, refers to the right record of the new set. One whose original is in none
    of the archives is kept as it is.
    """
    records = restore_payloads(read_archives(spark, sources))
    lost = records.where("payload is null")
    fresh = find_revisits(records.where("payload is not null"), "record_id", "uri", "payload")
    write_archives(fresh.unionByName(lost.select(fresh.columns)), target)
