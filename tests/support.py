"""Helpers for building small test tables and comparing results."""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from xml.sax.saxutils import escape

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from askhouse.definitions import TableDefinition
from askhouse.model import attribute_name

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}
_ATTRIBUTE_ESCAPES = {'"': "&quot;", "\n": "&#xA;", "\r": "&#xD;", "\t": "&#x9;"}


def day(day_of_month: int, hour: int = 0, **time_parts: int) -> datetime:
    return datetime(2024, 1, day_of_month, hour, **time_parts)


def post(post_id: int, **values) -> dict:
    """Build a question record with valid defaults, overridden by ``values``."""
    defaults = {
        "id": post_id,
        "post_type_id": 1,
        "creation_date": day(1),
        "score": 1,
        "view_count": 1,
        "body": "<p>text</p>\n",
        "owner_user_id": 1,
        "last_editor_user_id": 1,
        "last_edit_date": day(1),
        "last_activity_date": day(1),
        "title": f"Question {post_id}",
        "tags": "<a>",
        "answer_count": 0,
        "comment_count": 0,
        "content_license": "CC BY-SA 4.0",
    }
    return defaults | values


def make_answer(post_id: int, parent_id: int, **values) -> dict:
    null_fields = dict.fromkeys(("title", "tags", "view_count", "answer_count"))
    return post(post_id, post_type_id=2, parent_id=parent_id, **(null_fields | values))


def tag(tag_id: int, name: str | None, **values) -> dict:
    defaults = {"tag_count": 1, "excerpt_post_id": 1, "wiki_post_id": 1}
    return {"id": tag_id, "tag_name": name} | defaults | values


def update(
    update_id: int, record: dict, arrived_at: datetime = day(2), deleted: bool = False
) -> dict:
    return {
        "update_id": update_id,
        "arrived_at": arrived_at,
        "is_deleted": deleted,
    } | record


def create_df(
    spark: SparkSession, table: TableDefinition, records: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(table, records), table.schema)


def write_table(
    data_dir: Path, table: TableDefinition, records: Iterable[dict]
) -> None:
    pq.write_table(_to_arrow_table(table, records), data_dir / f"{table.name}.parquet")


def _to_arrow_table(table: TableDefinition, records: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(records), to_arrow_schema(table.schema))


def format_xml_row(record: dict) -> str:
    """Serialize a record as one line of an XML dump."""
    attribute_values = {
        attribute_name(column): (
            value.isoformat() if isinstance(value, datetime) else str(value)
        )
        for column, value in record.items()
        if value is not None
    }
    attributes = "".join(
        f' {name}="{escape(text, _ATTRIBUTE_ESCAPES)}"'
        for name, text in attribute_values.items()
    )
    return f"  <row{attributes} />"


def xml_lines(root: str, records: Iterable[dict | str]) -> list[str]:
    """Return the lines of an XML dump file. String records are included verbatim."""
    rows = [
        record if isinstance(record, str) else format_xml_row(record)
        for record in records
    ]
    return [
        '\N{BYTE ORDER MARK}<?xml version="1.0" encoding="utf-8"?>',
        f"<{root}>",
        *rows,
        f"</{root}>",
    ]


def write_xml(path: Path, root: str, records: Iterable[dict | str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(xml_lines(root, records)), encoding="utf-8")
    return str(path)


def write_dump(
    dump_dir: Path, posts: Iterable[dict | str], tags: Iterable[dict | str]
) -> str:
    write_xml(dump_dir / "Posts.xml", "posts", posts)
    write_xml(dump_dir / "Tags.xml", "tags", tags)
    return str(dump_dir)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    return _sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key_ignoring_floats(row: tuple) -> list:
        return [
            (value is not None, 0 if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(rows, key=sort_key_ignoring_floats)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the schema and rows match the DuckDB query, comparing doubles to nine digits."""
    connection = connect_duckdb(data_dir)
    expected = connection.sql(sql)
    types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert result_df.dtypes == list(zip(expected.columns, types))
    assert_same_rows(result_df.collect(), expected.fetchall())


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual = _sort_rows(map(tuple, actual))
    expected = _sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, row, expected_row)
        ), f"got {row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
