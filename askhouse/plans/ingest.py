"""Ingest a site's XML: full dumps, malformed daily deliveries and files from other exporters.

In a data directory the raw files are archived as the tables ``posts_xml``, ``tags_xml`` and
``daily_xml``, with one row per line, and ``export_files``, with one row per file.
"""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askhouse.definitions import XmlField, XmlLayout
from askhouse.functions.text import matches_type_pattern
from askhouse.model import (
    DELIVERIES_ARCHIVE,
    EXPORTS_ARCHIVE,
    POSTS,
    POSTS_ARCHIVE,
    POSTS_XML,
    TAGS,
    TAGS_ARCHIVE,
    TAGS_XML,
)
from askhouse.operators.joins import lookup_join, union_all
from askhouse.plans.inputs import read_table
from askhouse.session import run_concurrently
from askhouse.sources.archive import restore_documents, restore_lines, restore_records
from askhouse.sources.scratch import Scratch, materialize, new_scratch_path
from askhouse.sources.staging import StagingArea
from askhouse.sources.xml_documents import scan_documents
from askhouse.sources.xml_lines import (
    CORRUPT,
    LINE,
    ParseMode,
    attribute_values,
    is_root_end,
    file_number,
    infer_columns,
    parse_records,
    read_dump,
    read_lines,
)
from askhouse.sources.xml_tables import describe_fields, stage_xml

_LOG = logging.getLogger(__name__)

# Entries in a dump directory. Each is either a file or a directory of files.
POSTS_FILE = "Posts.xml"
TAGS_FILE = "Tags.xml"
_ARCHIVES = {POSTS_FILE: POSTS_ARCHIVE, TAGS_FILE: TAGS_ARCHIVE}

EXPORT_ATTRIBUTES = XmlLayout(
    (
        XmlField("id", "bigint", "Id"),
        XmlField("post_type_id", "bigint", "PostTypeId"),
        XmlField("creation_date", "timestamp_ntz", "CreationDate"),
        XmlField("score", "bigint", "Score"),
        XmlField("title", "string", "Title"),
    )
)
EXPORT_CHILDREN = XmlLayout(
    (
        XmlField("id", "bigint", "Id"),
        XmlField("body", "string", child="Body"),
        XmlField("owner_user_id", "bigint", "UserId", child="Owner"),
        XmlField("owner_display_name", "string", "DisplayName", child="Owner"),
        XmlField("tags", "string", child="Tag", repeated=True),
    )
)


@contextmanager
def restored_dump(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str] = (POSTS_FILE, TAGS_FILE),
    in_order: bool = False,
) -> Iterator[str]:
    """Restore a dump from the archives and yield its directory, which is deleted on exit.

    ``in_order`` preserves the line order of each file, at the cost of a shuffle.
    """
    restore = restore_lines if in_order else restore_records
    with Scratch(spark, "restored") as scratch:
        dump_dir = scratch.path("dump")

        def restore_file(name: str) -> None:
            restore(read_table(spark, data_dir, _ARCHIVES[name]), f"{dump_dir}/{name}")

        run_concurrently(spark, *[partial(restore_file, name) for name in names])
        yield dump_dir


def load_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the posts dump into 22 typed columns and stage it. Fails on any malformed record."""
    with restored_dump(spark, data_dir, [POSTS_FILE]) as dump_dir:
        posts = read_dump(spark, f"{dump_dir}/{POSTS_FILE}", POSTS_XML)
        return StagingArea.new(spark).write(POSTS.name, posts)


def load_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the tags dump into five typed columns and stage it. Fails on any malformed record."""
    with restored_dump(spark, data_dir, [TAGS_FILE]) as dump_dir:
        tags = read_dump(spark, f"{dump_dir}/{TAGS_FILE}", TAGS_XML)
        return StagingArea.new(spark).write(TAGS.name, tags)


def xml_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column names and types of both dumps from all their records."""
    with restored_dump(spark, data_dir) as dump_dir:
        lines = union_all(
            read_lines(spark.read, f"{dump_dir}/{name}").withColumn(
                "source", F.lit(archive.name)
            )
            for name, archive in _ARCHIVES.items()
        )
        columns = materialize(infer_columns(lines, by=("source",)), "columns")
    return columns.replace("timestamp_ntz", "timestamp", "data_type")


def xml_scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the tags dump, inferring column names and types from the data."""
    xml_dir = restore_records(
        read_table(spark, data_dir, TAGS_ARCHIVE), new_scratch_path(spark, "xml")
    )
    return read_dump(spark, xml_dir, XmlLayout(root_tags=TAGS_XML.root_tags))


def xml_permissive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every delivered record with its file and line, keeping malformed ones as raw text."""
    records = parse_records(
        read_table(spark, data_dir, DELIVERIES_ARCHIVE), POSTS_XML, ParseMode.PERMISSIVE
    )
    return records.select(
        "file_id",
        "line_no",
        "id",
        "post_type_id",
        "last_activity_date",
        "score",
        "title",
        CORRUPT,
    )


def xml_drop_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the deliveries into typed posts, dropping only the malformed records."""
    xml_dir = restore_lines(
        read_table(spark, data_dir, DELIVERIES_ARCHIVE), new_scratch_path(spark, "xml")
    )
    return read_dump(spark, xml_dir, POSTS_XML, ParseMode.DROPMALFORMED)


def stage_valid_files(
    lines: DataFrame, layout: XmlLayout, staging: StagingArea, table_name: str
) -> DataFrame:
    """Stage every file that has no malformed records, and return a validation result per file.

    ``lines`` must have ``file_id``, ``line_no`` and ``line_text``. The validation results are also
    staged, as ``<table_name>_files``.
    """
    with Scratch(staging.spark, "records") as scratch:
        numbered_lines = lines.select("file_id", "line_no", LINE)
        records = scratch.save(
            parse_records(numbered_lines, layout, ParseMode.PERMISSIVE)
        )
        malformed_line_no = F.when(F.col(CORRUPT).isNotNull(), F.col("line_no"))
        file_results = staging.write(
            f"{table_name}_files",
            union_all([records, lines.select("file_id")])
            .groupBy("file_id")
            .agg(
                F.count("line_no").alias("records"),
                F.min(malformed_line_no).alias("first_bad_line"),
            )
            .withColumn("accepted", F.col("first_bad_line").isNull()),
        )
        rejected_files = file_results.filter("NOT accepted").select("file_id")
        accepted_records = lookup_join(
            records.drop(CORRUPT), rejected_files, "file_id", "left_anti"
        )
        staged = staging.write(table_name, accepted_records)
    loaded_counts = staged.groupBy("file_id").agg(F.count("*").alias("loaded_rows"))
    return file_results.join(loaded_counts, "file_id", "left").fillna(
        {"loaded_rows": 0}
    )


def xml_failfast_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deliveries all-or-nothing per file, reporting each file's first malformed line."""
    staging = StagingArea.new(spark)
    return stage_valid_files(
        read_table(spark, data_dir, DELIVERIES_ARCHIVE), POSTS_XML, staging, POSTS.name
    )


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag delivered files that are truncated (no closing root tag) or duplicate an earlier file.

    ``copy_of`` is the lowest ``file_id`` with the same lines. Files are compared by the XOR of
    their line hashes, so no file has to be reassembled in a single task.
    """
    line_digest = F.sha2(F.concat_ws(":", F.col("line_no").cast("string"), LINE), 256)
    digest_parts = [
        F.conv(F.substring(line_digest, start, 15), 16, 10).cast("bigint")
        for start in (1, 16)
    ]
    file_stats = materialize(
        read_table(spark, data_dir, DELIVERIES_ARCHIVE)
        .groupBy("file_id")
        .agg(
            F.count("*").alias("lines"),
            (~F.bool_or(is_root_end(POSTS_XML))).alias("is_cut_off"),
            F.concat_ws("-", *[F.hex(F.bit_xor(part)) for part in digest_parts]).alias(
                "digest"
            ),
        ),
        "files",
    )
    originals = file_stats.groupBy("digest").agg(F.min("file_id").alias("original"))
    return lookup_join(file_stats, originals, "digest").selectExpr(
        "file_id", "lines", "is_cut_off", "nullif(original, file_id) AS copy_of"
    )


def xml_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts and first and last seen dates for each declared or delivered attribute."""
    lines = read_table(spark, data_dir, DELIVERIES_ARCHIVE)
    declared = F.lit([field.attribute for field in POSTS_XML.fields])
    file_stats = (
        attribute_values(
            lines.select("file_id", F.to_date("arrived_at").alias("day"), LINE)
        )
        .groupBy("attribute_name", "file_id")
        .agg(
            F.count("*").alias("records"),
            F.min("day").alias("first"),
            F.max("day").alias("last"),
        )
    )
    expected = spark.range(1).select(F.explode(declared).alias("attribute_name"))
    return (
        union_all([file_stats, expected])
        .groupBy("attribute_name")
        .agg(
            F.array_contains(declared, F.col("attribute_name")).alias("is_declared"),
            F.coalesce(F.sum("records"), F.lit(0)).alias("records"),
            F.count("file_id").alias("files"),
            F.min("first").alias("first_day"),
            F.max("last").alias("last_day"),
        )
    )


def attribute_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the data type of each delivered attribute and count its values by type."""
    counts = (
        attribute_values(read_table(spark, data_dir, DELIVERIES_ARCHIVE).select(LINE))
        .groupBy("attribute_name")
        .agg(
            F.count("*").alias("all_values"),
            F.expr(
                f"count_if({matches_type_pattern('value', 'bigint')}) AS integer_values"
            ),
            F.expr(f"count_if({matches_type_pattern('value', 'double')}) AS numbers"),
            F.expr(
                f"count_if({matches_type_pattern('value', 'boolean')}) AS boolean_values"
            ),
        )
    )
    return counts.selectExpr(
        "attribute_name",
        "integer_values",
        "numbers - integer_values AS fractional_values",
        "boolean_values",
        "all_values - numbers - boolean_values AS other_values",
        """CASE all_values WHEN integer_values THEN 'integer' WHEN numbers THEN 'fractional'
           WHEN boolean_values THEN 'boolean' ELSE 'string' END AS detected_type""",
    )


def xml_scan_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed record attributes from the exported files, skipping invalid files."""
    return _scan_exports(spark, data_dir, EXPORT_ATTRIBUTES)


def xml_nested_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the body, owner and tag child elements of the exported records into columns."""
    records = _scan_exports(spark, data_dir, EXPORT_CHILDREN)
    tag_columns = {
        "tag_elements": F.size("tags").cast("bigint"),
        "tag_names": F.array_join("tags", ","),
    }
    return records.withColumns(tag_columns).drop("tags")


def xml_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the exported files as a table with an inferred schema, and describe its fields."""
    with Scratch(spark, "restored") as scratch:
        documents = read_table(spark, data_dir, EXPORTS_ARCHIVE)
        exports_dir = restore_documents(documents, scratch.path("exports"))
        table = stage_xml(exports_dir, "row", StagingArea.new(spark), "exports")
    return Scratch(spark, "fields").save(describe_fields(table))


def _scan_exports(spark: SparkSession, data_dir: str, layout: XmlLayout) -> DataFrame:
    with Scratch(spark, "restored") as scratch:
        documents = read_table(spark, data_dir, EXPORTS_ARCHIVE)
        exports_dir = restore_documents(documents, scratch.path("exports"))
        records, rejected_files = scan_documents(spark, exports_dir, layout)
    staging = StagingArea.new(spark)
    staging.write("rejected_files", rejected_files.withColumn("file_id", file_number()))
    _LOG.info("Rejected files are listed in %s", staging.path("rejected_files"))
    return records.select(file_number().alias("file_id"), *layout.columns)
