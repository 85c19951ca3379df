"""WARC archives that store each payload once.

Pages with equal payloads are found by the digest of the payload. The page with
the smallest id is written as a response, the others as revisit records that
refer to it. Archives are written by Spark's text writer, whose line separator
ends each record, so a task that is repeated replaces its own file only.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Ends each header block, and each record.
BREAK = "\r\n\r\n"
#: One archive holds so many records at most, so that a reader can take it whole.
RECORDS_PER_FILE = 5000
#: Shorter payloads are always stored: a revisit record would save nothing.
LEAST_BYTES = 0

#: Digits of numbers in base 32, and those of base32 text.
_DIGITS, _BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_RECORD_ID = "<urn:page:{}>"


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a text's UTF-8 bytes in base32: eight digits for every ten hexadecimal ones."""
    parts = [F.lpad(F.conv(F.substr(F.sha1(payload), F.lit(at), F.lit(10)), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), _DIGITS, _BASE32)


def _record_id(page_id: Column) -> Column:
    before, after = _RECORD_ID.split("{}")
    return F.concat(F.lit(before), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(after))


def _records(pages: DataFrame, least_bytes: int) -> DataFrame:
    """One WARC record per page, without the break that ends it."""
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload"))
    pages = pages.withColumns({"digest": base32_sha1(F.col("payload")), "bytes": F.octet_length("payload")})
    originals = (
        pages.where(F.col("bytes") >= least_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("n"))
        .where("n > 1 and original is not null")
        .select("digest", "original")
    )
    revisit = (F.col("bytes") >= least_bytes) & (F.coalesce(F.col("page_id") != F.col("original"), F.col("original").isNotNull()))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes").cast("string"), F.lit(BREAK)
    )
    block = F.when(F.col("revisit"), http).otherwise(F.concat(http, "payload"))
    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    headers = {
        "WARC-Type": F.when(F.col("revisit"), "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(F.col("page_id")),
        "WARC-Date": now,
        "WARC-Target-URI": F.regexp_replace("url", r"\s", "%20"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Refers-To": F.when(F.col("revisit"), _record_id(F.col("original"))),
        "WARC-Profile": F.when(F.col("revisit"), "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        "Content-Type": F.lit("application/http;msgtype=response"),
        "Content-Length": F.octet_length("block").cast("string"),
    }
    # concat_ws leaves out headers that are null
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in headers.items()]
    return (
        pages.join(originals, "digest", "left")
        .withColumn("revisit", revisit)
        .withColumn("block", block)
        .select(F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines), F.lit(BREAK), "block").alias("record"))
    )


def write_archives(pages: DataFrame, folder: str, least_bytes: int = LEAST_BYTES) -> None:
    """Write every page of (page_id, url, html) as a record into gzip-compressed archives in a new folder.

    Of pages with equal payloads of ``least_bytes`` or more, that with the
    smallest page_id is a response (rows that repeat it too) and the others
    revisit it; pages without an id revisit it as well. A null html is an empty
    payload and a null url leaves its header out. Other columns are ignored.
    """
    _records(pages, least_bytes).write.option("lineSep", BREAK).option("compression", "gzip").option(
        "maxRecordsPerFile", RECORDS_PER_FILE
    ).text(folder)


def parse_records(archive: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes, bytes]]:
    """The headers, HTTP headers and payload of each record of an open archive."""
    while archive.readline():  # the version
        headers = {}
        while (line := archive.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        http, _, payload = archive.read(int(headers["content-length"])).partition(BREAK.encode())
        if archive.read(len(BREAK)) != BREAK.encode():
            raise ValueError(f"the record {headers.get('warc-record-id')} does not end where its length says")
        yield headers, http, payload


_FIELDS = {"record_id": "warc-record-id", "record_type": "warc-type", "url": "warc-target-uri", "digest": "warc-payload-digest", "refers_to": "warc-refers-to"}


def _parsed(batches: Iterator[pa.RecordBatch], most: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([*((name, pa.string()) for name in _FIELDS), ("payload", pa.binary())])
    for batch in batches:
        for content in batch.column("content"):
            rows, held = [], 0
            for headers, _, payload in parse_records(gzip.open(io.BytesIO(content.as_buffer()))):
                payload = payload if headers["warc-type"] == "response" else None
                rows.append({name: headers.get(field) for name, field in _FIELDS.items()} | {"payload": payload})
                held += len(payload or b"")
                if held > most:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the archives in a folder: record_id, record_type, url, digest, refers_to and payload (null for revisits)."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("content")
    return files.mapInArrow(_parsed, "record_id string, record_type string, url string, digest string, refers_to string, payload binary")


def resolved(records: DataFrame) -> DataFrame:
    """Give each revisit record the size and digest of the payload that it refers to.

    Returns page_id, payload_bytes, payload_digest, record_type and refers_to
    (the page_id of the response, null for responses). Only headers are shuffled.
    """

    def page(record_id: str) -> Column:
        return F.regexp_extract(record_id, re.escape(_RECORD_ID).replace(r"\{\}", "([0-9-]*)"), 1).try_cast("long")

    short = records.select(
        "record_type", "record_id", "refers_to", F.octet_length("payload").cast("long").alias("payload_bytes"), F.regexp_replace("digest", "^sha1:", "").alias("payload_digest")
    )
    responses, revisits = short.where("record_type = 'response'"), short.where("record_type = 'revisit'")
    originals = responses.groupBy(F.col("record_id").alias("refers_to")).agg(F.first("payload_bytes").alias("payload_bytes"), F.first("payload_digest").alias("payload_digest"))
    every = revisits.drop("payload_bytes", "payload_digest").join(originals, "refers_to", "left").unionByName(responses)
    return every.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))
