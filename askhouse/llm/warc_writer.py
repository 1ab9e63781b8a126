"""Write web pages to WARC 1.1 archives, with each record compressed as a separate gzip member."""

import gzip
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askhouse.llm.batches import Batches, map_batches
from askhouse.llm.steps import ScratchTables
from askhouse.llm.text import sanitize_text
from askhouse.llm.warc_reader import payload_digest
from askhouse.operators.joins import lookup_join
from askhouse.sources import files

PAGE_ID = "Page-ID"
REFERS_TO_PAGE_ID = "Refers-To-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_PUNCTUATION = "%:/?#[]@!$&'()*+,;="
_EMPTY_MEMBER = gzip.compress(b"", mtime=0)


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    date: datetime | None = None,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new directory.

    The payload is the UTF-8 encoded HTML, or empty if the HTML is null. Identical payloads of at
    least ``min_revisit_bytes`` are deduplicated: the page with the lowest id becomes a response
    record, and the others become revisit records that refer to it and contain only HTTP headers.
    Rows that tie for the lowest id or have a null id are all written as responses. Ids are stored
    in the ``Page-ID`` and ``Refers-To-Page-ID`` headers.

    A null or empty URL is written as ``about:blank``, and characters not allowed in a URI are
    percent-encoded. All records are timestamped with ``date``, which defaults to the current time.
    """
    spark = pages.sparkSession
    warc_date = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    pages = pages.select(
        F.col("page_id").cast("bigint"),
        sanitize_text("url").alias("url"),
        sanitize_text("html").cast("binary").alias("payload"),
    ).withColumn("content", F.unhex(F.sha2("payload", 256)))
    originals = (
        pages.filter(
            F.col("page_id").isNotNull() & (F.length("payload") >= min_revisit_bytes)
        )
        .groupBy("content")
        .agg(
            F.min(F.struct("page_id", "url")).alias("original"),
            F.max("page_id").alias("last"),
        )
        .filter("original.page_id < last")
        .drop("last")
    )

    def compress_batches(batches: Batches) -> Iterator[list]:
        for batch in batches:
            yield [
                [
                    _compress_record(_build_record(warc_date, **page))
                    for page in batch.to_pylist()
                ]
            ]

    with ScratchTables(spark, "revisits") as scratch:
        joined = lookup_join(pages, scratch.save(originals), "content", "left")
        members = map_batches(joined, compress_batches, "member binary")
        # Spark's text writer preserves raw bytes and commits only complete files on any file
        # system. It requires a line separator, so use that to write each member's last byte.
        lines = members.select(F.col("member").cast("string"))
        lines.write.text(output_dir, compression="none", lineSep="\0")
    for name in files.list_names(spark, output_dir):
        if name.endswith(".txt"):
            files.move(
                spark,
                f"{output_dir}/{name}",
                f"{output_dir}/{name.removesuffix('.txt')}.warc.gz",
            )


def _compress_record(record: bytes) -> bytes:
    """Gzip a record and strip the trailing zero byte, which the line separator restores.

    A gzip member ends with its uncompressed size, whose last byte is zero below 16 MiB. If that
    byte is nonzero, an empty member is appended first.
    """
    member = gzip.compress(record, compresslevel=6, mtime=0)
    return (member + _EMPTY_MEMBER if member[-1] else member)[:-1]


def _build_record(
    warc_date: str,
    page_id: int | None,
    url: str,
    payload: bytes,
    content: bytes,
    original: dict | None,
) -> bytes:
    is_revisit = (
        original is not None and page_id is not None and original["page_id"] < page_id
    )
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else payload
    )
    warc_headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(warc_date, page_id, url, content),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _encode_uri(url),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
        PAGE_ID: page_id,
    }
    if is_revisit:
        warc_headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                warc_date, original["page_id"], original["url"], content
            ),
            "WARC-Refers-To-Target-URI": _encode_uri(original["url"]),
            "WARC-Refers-To-Date": warc_date,
            REFERS_TO_PAGE_ID: original["page_id"],
        }
    return _format_headers("WARC/1.1", warc_headers) + block + b"\r\n\r\n"


def _format_headers(start_line: str, headers: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([start_line, *lines, "", ""]).encode()


def _record_id(warc_date: str, page_id: int | None, url: str, content: bytes) -> str:
    """Return a deterministic record id, so revisit records and task retries can recompute it."""
    return f"<urn:uuid:{uuid5(NAMESPACE_URL, f'{url} {warc_date} {page_id} {content.hex()}')}>"


def _encode_uri(url: str) -> str:
    return quote(url, safe=_URI_PUNCTUATION) or "about:blank"
