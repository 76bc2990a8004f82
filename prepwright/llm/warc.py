"""Write pages as deduplicated WARC archives and read them back.

Archives go through Spark's text writer with the record separator CRLF CRLF, so they
land whole or not at all on any file system that Spark can write.  A page whose payload
was already archived becomes a ``revisit`` record that names the first response.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prepwright.llm.common import load, stored
from prepwright.session import scratch_path

END = "\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID = re.compile(rb"^WARC-Record-ID: <urn:page:([^>]*)>", re.M)
_REFERS = re.compile(rb"^WARC-Refers-To: <urn:page:([^>]*)>", re.M)
_TYPE = re.compile(rb"^WARC-Type: (\w+)", re.M)
_DIGEST = re.compile(rb"^WARC-Payload-Digest: sha1:(\w+)", re.M)
_URL = re.compile(rb"^WARC-Target-URI: ([^\r\n]*)", re.M)
_LENGTH = re.compile(rb"^Content-Length: (\d+)", re.M)
_RECORDS = ("page_id string, url string, record_type string, refers_to string, payload_digest string, "
            "payload_bytes long, payload binary")


def sha1_base32(payload: Column) -> Column:
    """SHA-1 of a text's UTF-8 bytes in upper-case base32, from built-in functions."""
    digits = F.sha1(payload.cast("binary"))
    groups = [F.lpad(F.conv(F.substring(digits, k, 5), 16, 32), 4, "0") for k in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def resolve_revisits(headers: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Add ``refers_to``: null for a response, else the smallest page_id with the same payload digest.

    Only headers (page_id, url, digest, payload_bytes) are shuffled.  Digests are first
    reduced to their smallest page_id on the map side, and only digests that occur more
    than once are joined back, so a payload shared by very many pages costs one small row each.
    Payloads under ``min_bytes`` are never revisits.
    """
    first = (headers.where(F.col("payload_bytes") >= min_bytes).groupBy("digest")
             .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"))
    repeats = (F.col("payload_bytes") >= min_bytes) & (F.col("page_id") != F.col("first_id"))
    return headers.join(first, "digest", "left").withColumn("refers_to", F.when(repeats, F.col("first_id"))).drop("first_id")


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0) -> None:
    """Write one WARC record per page (page_id, url, html) as gzip archives under ``path``.

    The payload is the html in UTF-8; null counts as empty.  Of pages with equal payloads the
    one with the smallest page_id is the response.  A null url is written as about:blank, and
    line breaks in a url are percent-encoded.  A page without an id is left out; exact repeats
    of a row are archived as often as they occur.
    """
    pages = pages.where("page_id IS NOT NULL").select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("digest", sha1_base32(F.col("html")))
    headers = stored(resolve_revisits(pages.select(
        "page_id", "url", F.octet_length("html").alias("payload_bytes"), "digest"), min_bytes), "warc-headers")

    # An id that comes back with another payload has a header of its own for each payload.
    responses = (headers.where("refers_to IS NULL").dropDuplicates(["page_id", "digest"])
                 .join(pages.select("page_id", "digest", "html"), ["page_id", "digest"]))
    revisits = headers.where("refers_to IS NOT NULL").withColumn("html", F.lit(""))
    url = F.regexp_replace(F.regexp_replace(F.coalesce("url", F.lit("about:blank")), "\r", "%0D"), "\n", "%0A")
    date = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("payload_bytes").cast("string"), F.lit(END))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(F.col("refers_to").isNull(), "response").otherwise("revisit"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), F.col("page_id").cast("string"),
        F.lit(">\r\nWARC-Date: "), date, F.lit("\r\nWARC-Target-URI: "), url,
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(F.col("refers_to").isNull(), "").otherwise(F.concat(
            F.lit("\r\nWARC-Refers-To: <urn:page:"), F.col("refers_to").cast("string"),
            F.lit(f">\r\nWARC-Profile: {_PROFILE}"))),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        (F.length(http) + F.octet_length("html")).cast("string"), F.lit(END), http, F.col("html"),
    )
    (responses.unionByName(revisits).select(record.alias("value"))
     .write.option("lineSep", END).option("compression", "gzip").text(path))


def _parse(header: bytes, block: bytes) -> tuple:
    def get(pattern: re.Pattern, of: bytes = header) -> str | None:
        found = pattern.search(of)
        return found[1].decode("utf-8", "replace") if found else None

    http, _, payload = block.partition(END.encode())
    if get(_TYPE) == "revisit":
        return get(_ID), get(_URL), "revisit", get(_REFERS), get(_DIGEST), int(get(_LENGTH, http) or 0), None
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return get(_ID), get(_URL), get(_TYPE), None, digest, len(payload), payload


def _records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Join the pieces between separators into records by their Content-Length."""
    end, header, want, parts, have = END.encode(), None, 0, [], 0
    for pdf in batches:
        rows = []
        for piece in pdf["value"]:
            data = bytes(piece) + end
            while data:
                if header is None:
                    parts.append(data)
                    joined = b"".join(parts).lstrip(b"\r\n")
                    at = joined.find(end)
                    if at < 0:
                        parts, data = [joined] if joined else [], b""
                        continue
                    header, data = joined[:at], joined[at + 4:]
                    want, parts, have = int(_LENGTH.search(header)[1]), [], 0
                    if want == 0:
                        rows.append(_parse(header, b""))
                        header = None
                    continue
                parts.append(data[: want - have])
                have += len(parts[-1])
                data = data[len(parts[-1]):]
                if have == want:
                    rows.append(_parse(header, b"".join(parts)))
                    header, parts = None, []
        yield pd.DataFrame(rows, columns=["page_id", "url", "record_type", "refers_to", "payload_digest",
                                          "payload_bytes", "payload"])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of the gzip archives under ``path``; digest and length of a response are taken from its payload.

    A gzip file is read by one task from start to end, a record at a time.  Revisits have a null payload.
    """
    pieces = spark.read.option("lineSep", END).text(path).select(F.col("value").cast("binary").alias("value"))
    return pieces.mapInPandas(_records, _RECORDS)


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back and return one row per page record."""
    pages = load(spark, folder, "pages")
    path = scratch_path(spark, "warc")
    write_archives(pages, path)
    return read_archives(spark, path).select(
        F.col("page_id").cast("long"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long"), "url",
    )
