import gzip
import random
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException

from askhouse.llm.queries import archived_pages
from askhouse.llm.queries_sql import ARCHIVED_PAGES
from askhouse.llm.warc_reader import read_warc
from askhouse.llm.warc_writer import write_warc
from tests.llm.corpus import table, add_conflicting_columns
from tests.support import assert_matches_sql, collect_sorted_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"


def member(payload: bytes, compression_level: int = 6) -> bytes:
    """Build a gzip member containing one WARC record, as a third-party writer might format it."""
    header = (
        f"WARC/1.0\r\nwarc-type:\r\n resource\r\nContent-Length: {len(payload)}\r\n\r\n"
    )
    return gzip.compress(
        header.encode() + payload + b"\r\n\r\n", compression_level, mtime=0
    )


def test_round_trip_stores_duplicate_pages_as_revisit_records(spark, tmp_path):
    # This page and the second URL embed fake WARC headers that the reader must not parse.
    adversarial_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"
    rows = [
        (None, "http://a/", adversarial_html),
        (1, "http://a/ü b\r\nWARC-Type: request", adversarial_html),
        (2, None, adversarial_html),
        (3, "", None),
        (3, "", None),
        (4, "http://d/", ""),
    ]
    output_dir = str(tmp_path / "two words")
    pages = add_conflicting_columns(
        table(spark, PAGES_SCHEMA, rows), "payload content original"
    )
    write_warc(pages, output_dir, date=datetime(2024, 1, 2, tzinfo=UTC))
    records = read_warc(spark, output_dir, split_bytes=200)
    result = records.selectExpr(
        "headers['page-id']",
        "target_uri",
        "record_type",
        "payload",
        "headers['refers-to-page-id']",
    )
    assert collect_sorted_rows(result) == [
        (None, "http://a/", "response", adversarial_html.encode(), None),
        (
            "1",
            "http://a/%C3%BC%20b%0D%0AWARC-Type:%20request",
            "response",
            adversarial_html.encode(),
            None,
        ),
        ("2", "about:blank", "revisit", b"", "1"),
        ("3", "about:blank", "response", b"", None),
        ("3", "about:blank", "response", b"", None),
        ("4", "http://d/", "revisit", b"", "3"),
    ]
    by_id = {row.headers.get("page-id"): row for row in records.collect()}
    assert by_id["2"].headers["warc-refers-to"] == by_id["1"].headers["warc-record-id"]
    assert by_id["2"].headers["warc-date"] == "2024-01-02T00:00:00Z"
    assert by_id["2"].http_headers["content-length"] == str(
        len(adversarial_html.encode())
    )
    assert by_id["2"].payload_digest == by_id["1"].payload_digest
    assert by_id["4"].payload_digest == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


def test_archives_are_valid_gzip_regardless_of_record_size(spark, tmp_path):
    html_bodies = ["small", "small", "larger", "larger", "x" * (17 << 20), "last"]
    pages = table(
        spark,
        PAGES_SCHEMA,
        [(page_id, "http://a/", html) for page_id, html in enumerate(html_bodies)],
    )
    write_warc(pages, str(tmp_path / "out"), min_revisit_bytes=6)
    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("out/*.warc.gz")
    )
    assert (
        decompressed.count(b"WARC-Type: response"),
        decompressed.count(b"WARC-Type: revisit"),
    ) == (5, 1)
    sizes = read_warc(spark, str(tmp_path / "out"), 5000).selectExpr("length(payload)")
    assert collect_sorted_rows(sizes) == [(0,), (4,), (5,), (5,), (6,), (17 << 20,)]


@pytest.mark.parametrize("split_bytes", [997, 70_000, 1 << 25])
def test_nested_archive_in_payload_is_not_parsed_as_records(
    spark, tmp_path, split_bytes
):
    rng = random.Random(0)
    nested_archive = b"".join(member(rng.randbytes(3000)) for _ in range(50))
    payloads = [
        b"first",
        nested_archive,
        b"\x1f\x8b\x08" * 50,
        member(b"one"),
        rng.randbytes(90_000),
        b"",
    ]
    (tmp_path / "nested.warc.gz").write_bytes(
        b"".join(member(data, 0) for data in payloads)
    )
    records = collect_sorted_rows(
        read_warc(spark, str(tmp_path), split_bytes), "offset", "payload"
    )
    assert [payload for _, payload in records] == payloads


def test_input_split_can_start_at_any_byte_offset(spark, tmp_path):
    (tmp_path / "tiny.warc.gz").write_bytes(member(b"a") + member(b"b") + member(b"c"))
    records = read_warc(spark, str(tmp_path), split_bytes=1)
    expected = [("resource", payload) for payload in (b"a", b"b", b"c")]
    assert collect_sorted_rows(records, "record_type", "payload") == expected


@pytest.mark.parametrize("damaged", [0, 2, 4])
def test_truncated_gzip_member_fails_the_job(spark, tmp_path, damaged):
    # One gzip member is deliberately truncated.
    members = [member(b"text")[: -9 if i == damaged else None] for i in range(5)]
    (tmp_path / "cut.warc.gz").write_bytes(b"".join(members))
    with pytest.raises(PythonException, match="No sound record"):
        read_warc(spark, str(tmp_path), split_bytes=60).collect()


def test_handles_empty_input(spark, tmp_path):
    write_warc(table(spark, PAGES_SCHEMA, []), str(tmp_path / "out"))
    assert read_warc(spark, str(tmp_path / "out")).collect() == []


def test_matches_reference_sql_on_sample_data(spark, sample_site):
    assert_matches_sql(archived_pages(spark, sample_site), ARCHIVED_PAGES, sample_site)
