"""Reader for XML dumps with one record per line and fields stored as attributes.

Spark's XML source assigns a whole file to one task and drops the rest of that file after a syntax
error. Reading the file as text makes it splittable across the cluster, and parsing each line
separately with ``from_xml`` ensures that a malformed line never affects another.
"""

import re
from collections.abc import Sequence
from dataclasses import replace
from enum import StrEnum
from itertools import batched

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from askhouse.definitions import XmlField, XmlLayout
from askhouse.functions.sql import literal, quoted
from askhouse.functions.text import cast_failed, infer_narrowest_type, strict_cast
from askhouse.functions.tokens import wrap_in_brackets
from askhouse.sources.files import limit_listing_tasks

LINE = "line_text"
CORRUPT = "corrupt_record"

# Fields are cast in small batches. That keeps Spark's generated methods small enough for the
# JVM to optimize well, which makes the whole scan about 25% faster.
_FIELDS_PER_STEP = 6

# Spark's parser rejects an element with more than 512 KiB of attributes, but has no limit on text.
_MOST_ATTRIBUTE_BYTES = 500_000

_ATTRIBUTES = "_attributes"
_SOURCE = "_source"
_WHITESPACE = " \t\r\n"
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_WRAPPER = "askhouse_wrapper"
_MARKER = "askhouse_marker"
_PARSER_OPTIONS = {
    "mode": "PERMISSIVE",
    "attributePrefix": "",
    "ignoreSurroundingSpaces": "false",
}


class ParseMode(StrEnum):
    """How malformed records are handled."""

    FAILFAST = "FAILFAST"
    PERMISSIVE = "PERMISSIVE"
    DROPMALFORMED = "DROPMALFORMED"


def read_dump(
    spark: SparkSession, path: str, layout: XmlLayout, mode: str = ParseMode.FAILFAST
) -> DataFrame:
    """Read typed records from a file or folder, inferring the fields if the layout has none."""
    limit_listing_tasks(spark)
    lines = read_lines(spark.read, path).select(F.col("file_path").alias(_SOURCE), LINE)
    layout = layout if layout.fields else infer_layout(lines, layout)
    return parse_records(lines, layout, mode).drop(_SOURCE)


def read_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read the lines of every file under ``path`` using ``spark.read`` or ``spark.readStream``.

    Columns: ``file_path``, ``split_start`` (the byte offset of the file split containing the
    line) and ``line_text``. Compressed files are decompressed based on their extension.
    """
    return reader.text(path, lineSep="\n", recursiveFileLookup=True).select(
        "_metadata.file_path",
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias(LINE),
    )


def line_position() -> Column:
    """Return a sort key that puts lines in file order. Select it directly from ``read_lines``."""
    return F.struct(
        "file_path", "split_start", F.monotonically_increasing_id().alias("line")
    )


def file_number() -> Column:
    """Extract N from ``file_id=N`` in the file or folder name, else the file name's last number."""
    partition_value = F.regexp_extract("file_path", r"/file_id=(-?[0-9]+)/?[^/]*$", 1)
    number_in_name = F.regexp_extract("file_path", r"([0-9]+)[^0-9/]*\.xml[^/]*$", 1)
    return F.coalesce(
        partition_value.try_cast("bigint"), number_in_name.try_cast("bigint")
    )


def parse_records(
    lines: DataFrame, layout: XmlLayout, mode: str = ParseMode.FAILFAST
) -> DataFrame:
    """Replace ``line_text`` with the layout's typed columns, passing other columns through.

    Every line is a record except blank lines, XML declarations and root tags. A record is
    malformed unless it is one well-formed row element whose declared attributes match their types.
    PERMISSIVE keeps a malformed record with null columns and its raw line in ``corrupt_record``.
    """
    mode = ParseMode(mode.upper())
    if any(field.child or not field.attribute for field in layout.fields):
        raise ValueError(
            "Line-wise records can only be read from their own attributes."
        )
    passthrough = [quoted(name) for name in lines.columns if name != LINE]
    records = _with_attributes(lines.filter(~_is_envelope(layout)), layout.row_tag)
    records = records.withColumn("_malformed", F.col(_ATTRIBUTES).isNull())
    for fields in batched(layout.fields, _FIELDS_PER_STEP):
        records = _with_fields(records, fields, layout.empty_is_null)
    columns = [quoted(name) for name in layout.columns]
    if mode is ParseMode.PERMISSIVE:
        masked = [f"IF(_malformed, NULL, {name}) AS {name}" for name in columns]
        return records.selectExpr(
            *passthrough, *masked, f"IF(_malformed, {LINE}, NULL) AS {CORRUPT}"
        )
    if mode is ParseMode.DROPMALFORMED:
        return records.filter("NOT _malformed").selectExpr(*passthrough, *columns)
    source = f", ' in ', {_SOURCE}" if _SOURCE in lines.columns else ""
    assertion = f"assert_true(NOT _malformed, concat('Malformed XML record'{source}, ': ', {LINE}))"
    # As a filter, the assertion runs even if no column is read. Spark treats the partition ID as
    # nondeterministic, so later filters can't be pushed below it and hide a malformed record.
    validated = records.filter(f"{assertion} IS NULL OR spark_partition_id() < 0")
    return validated.selectExpr(*passthrough, *columns)


def attribute_values(lines: DataFrame, row_tag: str = "row") -> DataFrame:
    """Return one row per attribute of every well-formed row element, without validating values.

    ``line_text`` is replaced by ``attribute_name`` and the unescaped, untrimmed ``value``.
    """
    passthrough = [quoted(name) for name in lines.columns if name != LINE]
    return (
        _with_attributes(lines, row_tag)
        .select(*passthrough, F.explode(_ATTRIBUTES).alias("attribute_name", "value"))
        .filter(F.col("attribute_name") != _MARKER)
    )


def infer_columns(
    lines: DataFrame, row_tag: str = "row", by: tuple[str, ...] = ()
) -> DataFrame:
    """Infer the narrowest type that fits each attribute's values, numbering attributes by name.

    Inference scans all rows without sampling and ignores empty values. Columns: ``by``,
    ``column_name``, ``column_position``, ``data_type`` and ``records``.
    """
    name_window = Window.partitionBy(*by).orderBy("column_name")
    return (
        attribute_values(lines.select(*by, LINE), row_tag)
        .groupBy(*by, F.col("attribute_name").alias("column_name"))
        .agg(
            F.expr(infer_narrowest_type("value")).alias("data_type"),
            F.count("*").alias("records"),
        )
        .withColumn("column_position", F.row_number().over(name_window))
        .select(*by, "column_name", "column_position", "data_type", "records")
    )


def infer_layout(lines: DataFrame, layout: XmlLayout) -> XmlLayout:
    """Return a copy of the layout with one inferred field per attribute, named after it."""
    columns = (
        infer_columns(lines, layout.row_tag)
        .select("column_name", "data_type")
        .collect()
    )
    fields = tuple(
        XmlField(name, data_type, name) for name, data_type in sorted(columns)
    )
    return replace(layout, fields=fields, empty_is_null=True)


def is_root_end(layout: XmlLayout) -> Column:
    """Check whether ``line_text`` is an envelope line with a closing or self-closing root tag."""
    return _is_envelope(layout) & F.col(LINE).rlike(rf"(</[^<>]*|/)>[{_WHITESPACE}]*\z")


def _is_envelope(layout: XmlLayout) -> Column:
    root = "|".join(map(re.escape, layout.root_tags)) or "(?!)"
    whitespace = f"[{_WHITESPACE}]*+"
    parts = (
        r"<\?xml\s[^<>]*\?>",
        rf"<(?:{root})(?:\s[^<>]*+|/)?>",
        rf"</(?:{root})\s*+>",
    )
    optional_parts = "".join(f"(?:{part}{whitespace})?" for part in parts)
    return F.col(LINE).rlike(rf"^{_BYTE_ORDER_MARK}?{whitespace}{optional_parts}\z")


def _with_fields(
    records: DataFrame, fields: Sequence[XmlField], empty_is_null: bool
) -> DataFrame:
    """Add typed columns from the attributes, and flag the record as malformed if a cast fails."""
    raw_cols = {field: f"_text_{index}" for index, field in enumerate(fields)}
    lookups = [
        f"{_ATTRIBUTES}[{literal(f.attribute)}] AS {col}" for f, col in raw_cols.items()
    ]
    casts = [
        f"{strict_cast(col, f.data_type)} AS {quoted(f.column)}"
        for f, col in raw_cols.items()
    ]
    failures = [
        cast_failed(col, quoted(f.column), empty_is_null) for f, col in raw_cols.items()
    ]
    return (
        records.selectExpr("*", *lookups)
        .selectExpr("*", f"inline(array(struct({', '.join(casts)})))")
        .withColumn("_malformed", F.expr(" OR ".join(["_malformed", *failures])))
        .drop(*raw_cols.values())
    )


def _with_attributes(lines: DataFrame, row_tag: str) -> DataFrame:
    """Add a map of the line's attributes, or null unless the line is one well-formed row element.

    A map is used because ``from_xml`` matches struct fields case-insensitively. It only populates
    the map for a nested element that has a child, hence the wrapper and marker elements.
    """
    start_tag = F.col("_start_tag")
    within_limit = F.octet_length(start_tag) <= _MOST_ATTRIBUTE_BYTES
    opening = F.when(within_limit, wrap_in_brackets(start_tag)).otherwise(
        _attributes_to_elements(start_tag, row_tag)
    )
    document = _wrap_xml(opening, f"<{_MARKER}/></{row_tag}>")
    parsed = F.from_xml(
        document, f"{quoted(row_tag)} map<string,string>", _PARSER_OPTIONS
    )
    # Filters can't be pushed through a generator, so the line is parsed once however it is used.
    return (
        lines.withColumn("_start_tag", _extract_start_tag(F.col(LINE), row_tag))
        .withColumn(_ATTRIBUTES, F.explode(F.array(parsed[row_tag])))
        .drop("_start_tag")
    )


def _attributes_to_elements(start_tag: Column, row_tag: str) -> Column:
    """Return a bare start tag followed by its attributes as elements, or null if malformed."""
    attributes = F.substring(start_tag, len(row_tag) + 1, F.length(start_tag))
    # Unlike an attribute, an element preserves tabs and line breaks, and may not contain "]]>".
    escaped = F.replace(
        F.translate(attributes, _WHITESPACE, "    "), F.lit(">"), F.lit("&gt;")
    )
    pair = r"""\G ++([^ =!?/]++) *+= *+(?:"([^"]*+)"|'([^']*+)')"""
    names = F.regexp_extract_all(escaped, F.lit(pair), 1)
    children = F.concat(
        F.lit(f"<{row_tag}>"), F.regexp_replace(escaped, pair, "<$1>$2$3</$1>")
    )
    has_only_pairs = F.trim(F.regexp_replace(escaped, pair, "")) == ""
    return F.when(has_only_pairs & (F.array_distinct(names) == names), children)


def _wrap_xml(text: Column, suffix: str) -> Column:
    return F.concat(F.lit(f"<{_WRAPPER}>"), text, F.lit(f"{suffix}</{_WRAPPER}>"))


def _extract_start_tag(line: Column, row_tag: str) -> Column:
    """Return the start tag without its brackets, or null unless the line is one row element.

    ``from_xml`` stops at the end of the first element, so it can't validate this itself.
    """
    name = re.escape(row_tag)

    # Nearly every record is a self-closing element. Slice it by byte offset, since counting the
    # line's characters would take as long as parsing it.
    prefix = F.substring_index(line, "<", 1)
    suffix = F.substring_index(line, "/>", -1)
    start = F.octet_length(prefix) + 2
    end = F.octet_length(line) - F.octet_length(suffix) - 2
    tag_body = F.substring(line.cast("binary"), start, end - start + 1).cast("string")
    is_self_closing = (F.btrim(suffix, F.lit(_WHITESPACE)) == "") & ~tag_body.contains(
        "<"
    )

    paired = rf"""(?s)^[^<]*<((?:[^<>"']++|"[^"]*+"|'[^']*+')*+)>(.*)</{name}\s*>[{_WHITESPACE}]*\z"""
    content = _wrap_xml(F.regexp_extract(line, paired, 2), f"<{_MARKER}/>")
    has_valid_content = (
        F.from_xml(content, f"{_MARKER} string", _PARSER_OPTIONS)[_MARKER] == ""
    )
    return (
        F.when(~line.rlike(rf"^{_BYTE_ORDER_MARK}?[{_WHITESPACE}]*<{name}[\s/>]"), None)
        .when(has_invalid_xml_chars(line), None)
        .when(is_self_closing, tag_body)
        .when(line.rlike(paired) & has_valid_content, F.regexp_extract(line, paired, 1))
    )


def has_invalid_xml_chars(line: Column) -> Column:
    """Check for invalid UTF-8 or code points that XML forbids but the parser accepts."""
    return (
        ~F.is_valid_utf8(line) | line.contains(chr(0xFFFE)) | line.contains(chr(0xFFFF))
    )
