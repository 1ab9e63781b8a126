"""Tests for line-based XML parsing. The malformed records in this module are synthetic."""

import gzip
from datetime import datetime
from unittest import mock
from xml.etree import ElementTree

import pytest
from hypothesis import given, settings as examples, strategies as st
from pyspark.errors import SparkRuntimeException

from askhouse.definitions import XmlField, XmlLayout
from askhouse.model import POSTS, POSTS_XML, TAGS_XML
from askhouse.plans.ingest import stage_valid_files
from askhouse.sources.xml_lines import (
    attribute_values,
    file_number,
    line_position,
    parse_records,
    read_dump,
    read_lines,
)
from tests.odd_site import MALFORMED_LINES
from tests.support import (
    create_df,
    get_physical_plan,
    post,
    collect_sorted_rows,
    settings,
    tag,
    write_xml,
    xml_lines,
)

PARSER_LIMIT_PATCH_TARGET = "askhouse.sources.xml_lines._MOST_ATTRIBUTE_BYTES"
ARCHIVE_SCHEMA = "file_id long, line_no long, line_text string"


def numbered(spark, lines):
    return spark.createDataFrame(
        list(enumerate(lines, 1)), "line_no long, line_text string"
    )


def collect_parsed_rows(spark, lines, *columns):
    records_df = parse_records(numbered(spark, lines), POSTS_XML, "PERMISSIVE")
    return [row[1:] for row in collect_sorted_rows(records_df, "line_no", *columns)]


@pytest.fixture(params=["short", "huge"])
def either_length(request, monkeypatch):
    """Run the test with both the default parser and the fallback for oversized attributes."""
    if request.param == "huge":
        monkeypatch.setattr(PARSER_LIMIT_PATCH_TARGET, 0)


def test_round_trip_preserves_posts(spark, tmp_path):
    posts = [
        post(-(2**63), body=' <a href="x">&lt; é 😀</a>\r\n\t', title="", tags=None),
        post(2**63 - 1, title="  007  ", closed_date=datetime(1, 1, 1, microsecond=1)),
        post(3, body="<é>\n" * 500_000, owner_display_name="null"),
        {},
    ]
    path = write_xml(tmp_path / "Posts.xml", "posts", posts)
    dump_df = read_dump(spark, path, POSTS_XML)
    assert dump_df.schema == POSTS.schema
    assert dump_df.exceptAll(create_df(spark, POSTS, posts)).isEmpty()
    assert dump_df.count() == len(posts)


def test_malformed_lines_are_preserved_in_corrupt_record_column(spark, either_length):
    lines = [
        *MALFORMED_LINES,
        '<row Id="1"><a></b></row>',
        '<row Id="1"></row><row Id="2"></row>',
        '<row Id="1">&undefined;</row>',
        '<row Id="1"/></row>',
        '<row Id="1" Title="a<b"/>',
        '<row Id="1" Title="&#0;"/>',
        f'<row Id="1" Title="{chr(0xFFFF)}"/>',
        '<row Id="1"Title="x"/>',
        '<row Id="1"> />',
        '<Row Id="1"/>',
        '<row Id="1&#xA;"/>',
        '<row Id="١"/>',
        '<row ClosedDate="0000-01-01T00:00:00"/>',
        '<?xml version="1.',
    ]
    assert collect_parsed_rows(spark, lines, "id", "corrupt_record") == [
        (None, line) for line in lines
    ]


def test_parses_unusual_but_well_formed_records(spark, either_length):
    lines = [
        '<row Id="1" Title="&#233;&#x1F600;&amp;amp;"/>',
        "\t<row\tTitle = 'a\tb>' Id='2' ></row >\r",
        '<row Id="3"><Title>child</Title>text<!-- note --></row>',
        '<row id="x" TITLE="other" Id="004"/>',
        '\N{BYTE ORDER MARK}<row Id="5" Title="]]>/>"/>',
        '<row Id="6" Title="  " Body=""/>',
    ]
    assert collect_parsed_rows(spark, lines, "id", "title", "corrupt_record") == [
        (1, "é😀&amp;", None),
        (2, "a b>", None),
        (3, None, None),
        (4, None, None),
        (5, "]]>/>", None),
        (6, "  ", None),
    ]


XML_FRAGMENTS = [
    "<row",
    "<row ",
    ' A="1"',
    " B='&lt;'",
    ' A="&"',
    "/>",
    "/>",
    ">",
    "</row>",
    "<x/>",
    " ",
    '"',
    "t",
]


@given(
    st.lists(
        st.lists(st.sampled_from(XML_FRAGMENTS), max_size=5).map("".join),
        min_size=100,
        max_size=300,
    )
)
@examples(max_examples=5, deadline=None, database=None, derandomize=True)
def test_attribute_parsing_matches_elementtree(spark, suffixes):
    lines = ['<row Z="z"' + suffix for suffix in suffixes]
    expected = []
    for line_no, line in enumerate(lines, 1):
        try:
            expected += [
                (line_no, *attribute)
                for attribute in ElementTree.fromstring(line).items()
            ]
        except ElementTree.ParseError:
            continue
    assert collect_sorted_rows(attribute_values(numbered(spark, lines))) == sorted(
        expected
    )
    with mock.patch(PARSER_LIMIT_PATCH_TARGET, 0):
        assert collect_sorted_rows(attribute_values(numbered(spark, lines))) == sorted(
            expected
        )


def test_parse_modes_differ_only_in_malformed_record_handling(spark, tmp_path):
    malformed_line = '<row Id="2" Title="a & b"/>'
    path = write_xml(
        tmp_path / "Posts.xml", "posts", [post(1), malformed_line, post(3)]
    )
    assert collect_sorted_rows(
        read_dump(spark, path, POSTS_XML, "dropmalformed"), "id"
    ) == [(1,), (3,)]
    permissive_df = read_dump(spark, path, POSTS_XML, "PERMISSIVE")
    assert collect_sorted_rows(permissive_df, "id", "corrupt_record") == [
        (None, malformed_line),
        (1, None),
        (3, None),
    ]
    failfast_df = read_dump(spark, path, POSTS_XML)
    for df in (failfast_df, failfast_df.filter("id = 3")):
        with pytest.raises(
            SparkRuntimeException, match=r"Malformed XML .*Posts\.xml.*a & b"
        ):
            df.count()


def test_record_with_invalid_utf8_is_malformed(spark, tmp_path):
    (tmp_path / "a.xml").write_bytes(b'<row Id="1" Title="caf\xe9"/>\n<row Id="2"/>')
    assert collect_sorted_rows(
        read_dump(spark, str(tmp_path), POSTS_XML, "DROPMALFORMED"), "id"
    ) == [(2,)]


def test_empty_root_element_preserves_declared_columns(spark, tmp_path):
    (tmp_path / "a.xml").write_text('<?xml version="1.0"?><posts/>')
    dump_df = read_dump(spark, str(tmp_path), POSTS_XML)
    assert (dump_df.columns, dump_df.count()) == (POSTS.columns, 0)


def test_reads_gzip_file_with_crlf_line_endings(spark, tmp_path):
    text = "\r\n".join(xml_lines("tags", [tag(1, "007")]))
    (tmp_path / "Tags.xml.gz").write_bytes(gzip.compress(text.encode()))
    assert collect_sorted_rows(
        read_dump(spark, str(tmp_path), TAGS_XML), "id", "tag_name"
    ) == [(1, "007")]


def test_schema_inference_uses_all_values_and_sorts_columns_by_name(spark, tmp_path):
    lines = [
        '<item n="1" big="1" f="1" b="true" t="2020-01-31T23:59:59" s="1" e="" Z="-0"/>',
        '<item n="" big="9223372036854775808" f="-2.5" b="false" t="" s="x"/>',
    ]
    path = write_xml(tmp_path / "items.xml", "items", lines)
    dump_df = read_dump(spark, path, XmlLayout(row_tag="item", root_tags=("items",)))
    assert dump_df.dtypes == [
        ("Z", "bigint"),
        ("b", "boolean"),
        ("big", "double"),
        ("e", "string"),
        ("f", "double"),
        ("n", "bigint"),
        ("s", "string"),
        ("t", "timestamp_ntz"),
    ]
    assert collect_sorted_rows(dump_df, "n", "b", "f") == [
        (None, False, -2.5),
        (1, True, 1.0),
    ]


def test_rejects_child_element_fields(spark):
    layout = XmlLayout((XmlField("body", "string", child="Body"),))
    with pytest.raises(ValueError, match="own attributes"):
        parse_records(numbered(spark, ["<row/>"]), layout)


def test_line_position_preserves_order_across_file_splits(spark, tmp_path):
    path = write_xml(tmp_path / "delivery-12.xml", "posts", map(post, range(500)))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
        lines_df = read_lines(spark.read, path).withColumn("position", line_position())
        records = (
            parse_records(lines_df, POSTS_XML)
            .withColumn("file_id", file_number())
            .collect()
        )
    assert len({record.split_start for record in records}) > 4
    assert [record.id for record in sorted(records, key=lambda r: r.position)] == list(
        range(500)
    )
    assert {record.file_id for record in records} == {12}


@pytest.mark.parametrize("mode", ["FAILFAST", "PERMISSIVE", "DROPMALFORMED"])
def test_filters_do_not_duplicate_xml_parsing(spark, tmp_path, mode):
    path = write_xml(tmp_path / "Posts.xml", "posts", [post(1)])
    plan = get_physical_plan(
        read_dump(spark, path, POSTS_XML, mode).filter("score > 0 AND id > 0")
    )
    assert plan.count("from_xml(StructField(row") == 1
    assert "Python" not in plan


def test_records_from_rejected_files_are_not_staged(spark, staging):
    records_by_file_id = {
        1: [post(1), post(1)],
        2: [post(2), "cut", post(3), "<row"],
        3: [],
    }
    lines = [
        (file_id, line_no, line)
        for file_id, records in records_by_file_id.items()
        for line_no, line in enumerate(xml_lines("posts", records), 1)
    ]
    validation_df = stage_valid_files(
        spark.createDataFrame(lines, ARCHIVE_SCHEMA), POSTS_XML, staging, "posts"
    )
    assert collect_sorted_rows(validation_df) == [
        (1, 2, None, True, 2),
        (2, 4, 4, False, 0),
        (3, 0, None, True, 0),
    ]
    assert collect_sorted_rows(staging.read(POSTS)) == collect_sorted_rows(
        create_df(spark, POSTS, records_by_file_id[1])
    )
