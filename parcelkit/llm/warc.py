"""Write web pages as WARC archives without storing equal payloads twice, and read them back.

Headers alone are grouped by payload digest to find the response that stands for all equal
payloads.  Every other page becomes a revisit record that points to it.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelkit.llm.work import fresh_dir, keep, read_table

BREAK = "\r\n\r\n"
ID = "urn:page:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = (
    "page_id long, target_uri string, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, payload string"
)


def find_revisits(pages: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """Pages whose payload another page's response stands for: ``page_id``, ``original_id``, ``original_url``.

    Only headers are shuffled.  Among equal payloads of at least ``min_bytes`` the largest
    ``page_id`` is the original.
    """
    body = F.coalesce("html", F.lit(""))
    heads = pages.select(
        "page_id", "url", F.sha1(body.cast("binary")).alias("digest"), F.octet_length(body).alias("bytes")
    ).where(F.col("bytes") >= min_bytes)
    heads = keep(heads, "warc-heads")
    originals = heads.groupBy("digest", "bytes").agg(
        F.max("page_id").alias("original_id"), F.max_by("url", "page_id").alias("original_url"), F.count("*").alias("n")
    ).where("n > 1")
    return heads.join(originals, ["digest", "bytes"]).where("page_id != original_id").select(
        "page_id", "original_id", "original_url"
    )


def _headers(*pairs: tuple[str, Column]) -> Column:
    """Header lines; one whose value is null is left out."""
    return F.concat_ws("\r\n", *[F.concat(F.lit(f"{name}: "), value.cast("string")) for name, value in pairs])


def write_warc(pages: DataFrame, path: str, min_bytes: int = 1000, records_per_file: int = 2000) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to gzip files below ``path``.

    A null ``html`` is an empty payload.  Line breaks in a URL are left out.  A page without a
    ``page_id`` is always a response.
    """
    revisits = keep(find_revisits(pages, min_bytes), "warc-revisits").withColumnRenamed("page_id", "revisit_id")
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.join(revisits, F.col("page_id") == F.col("revisit_id"), "left")
    uri = lambda c: F.regexp_replace(c, r"[\r\n]+", "")
    repeat = F.col("revisit_id").isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\n"),
        _headers(("Content-Type", F.lit("text/html; charset=utf-8")), ("Content-Length", F.octet_length("html"))),
        F.lit(BREAK),
    )
    rows = rows.withColumn("block", F.when(repeat, http).otherwise(F.concat(http, "html")))
    name = lambda c: F.concat(F.lit(f"<{ID}"), F.coalesce(c.cast("string"), F.lit("")), F.lit(">"))
    head = _headers(
        ("WARC-Type", F.when(repeat, "revisit").otherwise("response")),
        ("WARC-Record-ID", name(F.col("page_id"))),
        ("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        ("WARC-Target-URI", uri(F.coalesce("url", F.lit("")))),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.sha1(F.col("html").cast("binary")))),
        ("WARC-Refers-To", F.when(repeat, name(F.col("original_id")))),
        ("WARC-Refers-To-Target-URI", F.when(repeat, uri(F.col("original_url")))),
        ("WARC-Profile", F.when(repeat, F.lit(PROFILE))),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", F.octet_length("block")),
    )
    record = F.concat(F.lit("WARC/1.1\r\n"), head, F.lit(BREAK), "block")
    # Two line breaks end a record, so the text writer's separator completes the format.
    writer = rows.select(record.alias("value")).write
    writer.option("lineSep", BREAK).option("compression", "gzip").option("maxRecordsPerFile", records_per_file).text(path)


def _fields(block: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in block.decode().split("\r\n")[1:])


def _page(name: str | None) -> int | None:
    number = name[len(ID) + 1 : -1] if name else ""
    return int(number) if number else None


def parse_records(data: bytes) -> Iterator[tuple]:
    """The records of one uncompressed archive; a payload that belies its digest is an error."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        head = _fields(data[at:end])
        at = end + 4 + int(head["Content-Length"])
        block = data[end + 4 : at]
        at += len(BREAK)
        http_end = block.index(b"\r\n\r\n")
        size, payload = int(_fields(block[:http_end])["Content-Length"]), block[http_end + 4 :]
        digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
        revisit = head["WARC-Type"] == "revisit"
        if not revisit and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
            raise ValueError(f"damaged record {head['WARC-Record-ID']}")
        yield (
            _page(head["WARC-Record-ID"]), head["WARC-Target-URI"], head["WARC-Type"], _page(head.get("WARC-Refers-To")),
            size, digest, None if revisit else payload.decode(),
        )


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record below ``path``; ``payload`` is null for revisits, or for all without ``payloads``."""
    names = [field.split()[0] for field in RECORD.split(", ")]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                records = pd.DataFrame(parse_records(gzip.decompress(content)), columns=names, dtype=object)
                rows = records.astype({"page_id": "Int64", "refers_to": "Int64", "payload_bytes": "int64"})
                yield rows if payloads else rows.assign(payload=None)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInPandas(parse, RECORD)


def page_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive every page, read the archive back and return each record's headers."""
    path = fresh_dir(spark, "warc")
    write_warc(read_table(spark, source_dir, "pages"), path)
    return read_warc(spark, path, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
