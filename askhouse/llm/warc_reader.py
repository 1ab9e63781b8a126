"""Read WARC archives of any size in parallel, without an index.

Every record must be a separate gzip member, as the standard recommends. Each task scans its byte
range for the gzip magic number and decodes candidates until it finds a valid record. It reads all
records that start inside its range, even if the last one extends past the end of the range.
"""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askhouse.llm.batches import Batches, map_batches

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION = b"WARC/"
_BLANK_LINE = b"\r\n\r\n"
_BLOCK_BYTES = 1 << 20
_CHUNK_BYTES = 1 << 13
_BATCH_BYTES = 4 << 20
# Upper bound on the size of a stored (uncompressed) deflate block. An archive nested in a record's
# payload can therefore look like a sequence of top-level records for at most this many bytes.
_STORED_BYTES = 1 << 16

_SCHEMA = """file_path string, offset bigint, record_type string, target_uri string,
    headers map<string, string>, http_headers map<string, string>, payload binary,
    payload_digest string"""


class CorruptArchiveError(ValueError):
    """Raised when there is no valid record at an offset where one is expected."""


def read_warc(spark: SparkSession, path: str, split_bytes: int = 32 << 20) -> DataFrame:
    """Read a WARC file or directory in splits of ``split_bytes``, returning one row per record.

    Columns: ``file_path``, ``offset``, ``record_type``, ``target_uri``, ``headers`` and
    ``http_headers`` (keyed by lowercase name), ``payload`` and ``payload_digest``. The digest is
    the base32 SHA-1 of the payload as read; revisit records have no payload and use their declared
    digest.

    A corrupt or truncated archive fails the job, so no record is silently dropped. Tasks open the
    files through Arrow, which supports mounted directories, HDFS, S3, GCS and Azure.
    """
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    starts = F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    splits = (
        listing.filter("length > 0")
        .select("_metadata.file_path", "length", F.explode(starts).alias("start"))
        .select(
            "file_path",
            "start",
            F.least(F.col("start") + split_bytes, "length").alias("end"),
        )
    )
    n_splits, total_bytes = splits.agg(
        F.count("*"), F.sum(F.col("end") - F.col("start"))
    ).first()
    min_partitions = min(n_splits, spark.sparkContext.defaultParallelism)
    n_partitions = max(
        (total_bytes or 0) // max(split_bytes, _BLOCK_BYTES), min_partitions, 1
    )
    return map_batches(splits.repartition(n_partitions), _read_splits, _SCHEMA)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _read_splits(batches: Batches) -> Iterator[list]:
    rows, buffered_bytes = [], 0
    for split in (split for batch in batches for split in batch.to_pylist()):
        filesystem, path = FileSystem.from_uri(
            re.sub("^s3[an]:", "s3:", split["file_path"])
        )
        with filesystem.open_input_file(path) as file:
            for record in _ArchiveReader(file, path).records(
                split["start"], split["end"]
            ):
                rows.append((split["file_path"], *record.as_row()))
                buffered_bytes += len(record.block) + sum(
                    map(len, record.headers.values())
                )
                if buffered_bytes >= _BATCH_BYTES:
                    yield list(zip(*rows))
                    rows, buffered_bytes = [], 0
    if rows:
        yield list(zip(*rows))


class _GzipMember(NamedTuple):
    """A gzip member containing one WARC record, or an empty member if it has no ``headers``."""

    start: int
    end: int
    headers: dict[str, str]
    block: bytes

    def as_row(self) -> tuple:
        record_type = self.headers["warc-type"]
        http_headers = {}
        payload = self.block
        if self.headers.get("content-type", "").startswith("application/http"):
            http_headers, payload = _parse_message(self.block)
        declared_digest = (
            self.headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
        )
        digest = (
            declared_digest if record_type == "revisit" else payload_digest(payload)
        )
        uri = self.headers.get("warc-target-uri")
        return self.start, record_type, uri, self.headers, http_headers, payload, digest


class _ArchiveReader:
    def __init__(self, file: pa.NativeFile, name: str) -> None:
        self._file = file
        self._name = name
        self._size = file.size()
        self._block = lru_cache(2)(lambda start: file.read_at(_BLOCK_BYTES, start))

    def records(self, start: int, end: int) -> Iterator[_GzipMember]:
        """Yield the records that start in the byte range ``[start, end)``.

        Also validates the next split's lookahead region, so that corruption that would make the
        next task skip valid records raises an error here.
        """
        offset = (
            next(filter(self._starts_chain, self._candidates(start, end)), None)
            if start
            else 0
        )
        if offset is None:
            return
        for member in self._chain(offset):
            if member.start >= end:
                self._follow(member.start)
                return
            if member.headers:
                yield member

    def _candidates(self, start: int, end: int) -> Iterator[int]:
        for offset in range(start, end, _STORED_BYTES):
            data = self._file.read_at(
                min(_STORED_BYTES, end - offset) + len(_GZIP_MAGIC) - 1, offset
            )
            yield from (
                offset + match.start() for match in re.finditer(_GZIP_MAGIC, data)
            )

    def _starts_chain(self, offset: int) -> bool:
        try:
            self._follow(offset)
        except CorruptArchiveError:
            return False
        return True

    def _follow(self, offset: int) -> None:
        """Raise unless valid members run past ``_STORED_BYTES`` or to EOF, ruling out nested archives."""
        any(member.end > offset + _STORED_BYTES for member in self._chain(offset))

    def _chain(self, offset: int) -> Iterator[_GzipMember]:
        while offset < self._size:
            member = self._member(offset)
            yield member
            offset = member.end

    def _member(self, start: int) -> _GzipMember:
        corruption_error = CorruptArchiveError(
            f"No sound record at byte {start} of {self._name}"
        )
        decompressor = zlib.decompressobj(wbits=31)
        data = bytearray()
        end = start
        while not decompressor.eof:
            if end >= self._size or not _VERSION.startswith(data[: len(_VERSION)]):
                raise corruption_error
            block_offset = end % _BLOCK_BYTES
            chunk = self._block(end - block_offset)[
                block_offset : block_offset + _CHUNK_BYTES
            ]
            try:
                data += decompressor.decompress(chunk)
            except zlib.error as error:
                raise corruption_error from error
            end += len(chunk) - len(decompressor.unused_data)
        headers, body = _parse_message(bytes(data))
        block = body.removesuffix(_BLANK_LINE)
        content_length = headers.get("content-length", "")
        is_complete = content_length.isdecimal() and int(content_length) == len(block)
        if data and not (is_complete and "warc-type" in headers):
            raise corruption_error
        return _GzipMember(start, end, headers, block)


def _parse_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a message into headers and body, skipping the start line and joining repeated headers."""
    head, _, body = message.partition(_BLANK_LINE)
    headers: dict[str, str] = {}
    for line in re.sub(r"\r\n[ \t]+", " ", head.decode(errors="replace")).split("\r\n")[
        1:
    ]:
        name, _, value = line.partition(":")
        name, value = name.strip().lower(), value.strip()
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers, body
