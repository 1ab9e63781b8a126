"""Tests for ingesting XML with arbitrary layouts. The malformed documents here are synthetic."""

from collections import defaultdict
from datetime import datetime
from pathlib import Path
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pytest
from pyspark.sql import DataFrameReader
from askhouse.plans.ingest import xml_nested_elements, xml_scan_files, xml_to_table
from askhouse.sources.xml_lines import file_number
from askhouse.sources.xml_tables import describe_fields, stage_xml
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    collect_sorted_rows,
    settings,
)


def test_stage_xml_infers_typed_schema(spark, staging, tmp_path):
    documents = [
        """<shop><item No="007" no="x"><Price Unit="kg">1.50</Price><Tag> a</Tag><Tag/></item>
        <shelf><item No="7"><No>8</No><Price>1.5</Price><Tag>b<!-- -->é</Tag>
        <Stock><At Since="2020-01-31T23:59:59">true</At></Stock></item></shelf></shop>""",
        '<shop><item No="cut off"/>',
    ]
    (tmp_path / "in").mkdir()
    for file_id, text in enumerate(documents):
        (tmp_path / "in" / f"{file_id}.xml").write_text(text, encoding="utf-8")
    staged_df = stage_xml(str(tmp_path / "in"), "item", staging, "items")
    assert collect_sorted_rows(staged_df, "Tag") == [([" a", ""],), (["bé"],)]
    assert collect_sorted_rows(
        staging.read("items_rejected").select(file_number())
    ) == [(1,)]
    assert collect_sorted_rows(describe_fields(staged_df)) == [
        ("No", "bigint", 2, 3, 2, None),
        ("Price", "double", 2, 2, 1, None),
        ("Price.Unit", "string", 1, 1, 1, 2),
        ("Stock.At", "boolean", 1, 1, 1, None),
        ("Stock.At.Since", "timestamp", 1, 1, 1, None),
        ("Tag", "string", 2, 2, 2, 4),
        ("no", "string", 1, 1, 1, 1),
    ]


@pytest.fixture
def files_learned_from(monkeypatch):
    """Record the files passed to Spark's XML reader for schema inference."""
    original_xml = DataFrameReader.xml
    inference_files = []

    def record_files_and_read(reader, path, schema=None, **options):
        if schema is None:
            inference_files.extend(
                file for file in Path(path).rglob("[!._]*") if file.is_file()
            )
        return original_xml(reader, path, schema=schema, **options)

    monkeypatch.setattr(DataFrameReader, "xml", record_files_and_read)
    return inference_files


def test_infers_complete_schema_from_few_files(
    spark, staging, tmp_path, files_learned_from
):
    templates = [
        "{}",
        "<a><b>{}</b></a>",
        '\N{BYTE ORDER MARK}<?xml version="1.0"?>\n<!-- <row X="1"/> --><?a <b>?>{}\n<!-- </a> -->',
        """<!DOCTYPE a [<!-- it's --><!ENTITY e "<row X='1'/>"><!ELEMENT a ANY>]><a>{}</a>""",
        '<?xml version="1.1"?><a>&#1;{}</a>',
        "<a>\x80<![CDATA[<row X='1'/>]]>{}</a>",
    ]
    documents = [
        template.format(f'<row F{n:02}="1"/>')
        for n, template in enumerate(templates * 2)
    ]
    (tmp_path / "in").mkdir()
    for file_id, text in enumerate([*documents, '<a><row X="1"/>']):
        (tmp_path / "in" / f"{file_id}.xml").write_text(text, encoding="utf-8")
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        staged_df = stage_xml(str(tmp_path / "in"), "row", staging, "rows")
    assert 0 < len(files_learned_from) <= 4
    assert staged_df.columns == [f"F{n:02}" for n in range(12)]
    assert collect_sorted_rows(describe_fields(staged_df)) == [
        (f, "bigint", 1, 1, 1, None) for f in staged_df.columns
    ]
    assert collect_sorted_rows(staging.read("rows_rejected").select(file_number())) == [
        (12,)
    ]


def test_empty_directory_produces_empty_table(spark, staging, tmp_path):
    (tmp_path / "in").mkdir()
    staged_df = stage_xml(str(tmp_path / "in"), "item", staging, "items")
    assert staged_df.isEmpty() and describe_fields(staged_df).isEmpty()


def iter_exported_rows(data_dir):
    for file_id, text in connect_duckdb(data_dir).sql("FROM export_files").fetchall():
        try:
            document = minidom.parseString(text)
        except ExpatError:
            continue
        for row in document.getElementsByTagName("row"):
            yield file_id, row


def attribute(element, name, convert=str):
    return (
        convert(element.getAttribute(name))
        if element and element.hasAttribute(name)
        else None
    )


def get_child_texts(row, name):
    children = row.getElementsByTagName(name)
    return ["".join(node.data for node in child.childNodes) for child in children]


def test_exported_attributes_match_dom_parser(spark, sample_site):
    converters = {
        "Id": int,
        "PostTypeId": int,
        "CreationDate": datetime.fromisoformat,
        "Score": int,
        "Title": str,
    }
    expected = [
        (
            file_id,
            *[attribute(row, name, convert) for name, convert in converters.items()],
        )
        for file_id, row in iter_exported_rows(sample_site)
    ]
    assert_same_rows(xml_scan_files(spark, sample_site).collect(), expected)


def test_exported_child_elements_match_dom_parser(spark, sample_site):
    expected = []
    for file_id, row in iter_exported_rows(sample_site):
        owner = row.getElementsByTagName("Owner").item(0)
        tags = get_child_texts(row, "Tag")
        body = next(iter(get_child_texts(row, "Body")), None)
        owner_fields = attribute(owner, "UserId", int), attribute(owner, "DisplayName")
        expected.append(
            (
                file_id,
                attribute(row, "Id", int),
                body,
                *owner_fields,
                len(tags),
                ",".join(tags),
            )
        )
    assert_same_rows(xml_nested_elements(spark, sample_site).collect(), expected)


def test_exported_field_stats_match_dom_parser(spark, sample_site):
    values_by_path = defaultdict(list)
    for record_id, (_, row) in enumerate(iter_exported_rows(sample_site)):
        values = [
            (name, text)
            for name in ("Body", "Tag")
            for text in get_child_texts(row, name)
        ]
        for owner in row.getElementsByTagName("Owner"):
            values += [
                (f"Owner.{name}", text) for name, text in owner.attributes.items()
            ]
        for path, text in values + row.attributes.items():
            values_by_path[path] += [(record_id, text)] if text else []
    field_stats = {
        row.field_path: row for row in xml_to_table(spark, sample_site).collect()
    }
    assert (
        field_stats.keys() == values_by_path.keys()
        and field_stats["Owner.UserId"].data_type == "bigint"
    )
    for path, row in field_stats.items():
        record_ids, values = zip(*values_by_path[path])
        total_length = sum(map(len, values)) if row.data_type == "string" else None
        assert row[2:] == (
            len(set(record_ids)),
            len(values),
            len(set(values)),
            total_length,
        ), path
