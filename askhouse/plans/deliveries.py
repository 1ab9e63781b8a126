"""Load a site from raw files: an initial XML dump, then incremental daily XML deliveries.

For each post, the record with the latest activity is kept. Ties are broken by source (deliveries
over the dump), then by highest file number, then by latest line. Records that are malformed or
have no id are written to ``quarantined_records``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from askhouse.definitions import TableDefinition, XmlLayout
from askhouse.model import DELIVERIES_ARCHIVE, POSTS, POSTS_XML, TAGS, TAGS_XML
from askhouse.operators.joins import union_all
from askhouse.operators.versions import get_latest_versions, filter_newer_versions
from askhouse.plans.ingest import POSTS_FILE, TAGS_FILE, restored_dump
from askhouse.plans.inputs import read_table
from askhouse.plans.links import link_posts_to_tags
from askhouse.plans.merging import apply_post_changes, link_table, posts_table
from askhouse.session import run_concurrently
from askhouse.sources.archive import restore_lines
from askhouse.sources.files import limit_listing_tasks
from askhouse.sources.scratch import Scratch
from askhouse.sources.xml_lines import (
    CORRUPT,
    LINE,
    ParseMode,
    file_number,
    line_position,
    parse_records,
    read_lines,
)
from askhouse.warehouse import RangedTable, Transaction, Warehouse

QUARANTINE = TableDefinition(
    "quarantined_records",
    StructType()
    .add("file_path", "string")
    .add("raw_line", "string")
    .add("reason", "string")
    .add("copies", "long"),
)

_VERSION_ORDER = ("last_activity_date", "is_delivered", "file_id")


def publish_valid_dump_records(warehouse: Warehouse, dump_dir: str) -> None:
    """Publish a dump's valid records, deduplicating posts by id. No quality gate is applied."""
    spark = warehouse.spark
    with Scratch(spark, "dump") as scratch, warehouse.transaction() as transaction:
        post_records, tag_records = run_concurrently(
            spark,
            lambda: scratch.save(
                _read_records(spark, f"{dump_dir}/{POSTS_FILE}", POSTS_XML)
            ),
            lambda: scratch.save(
                _read_records(spark, f"{dump_dir}/{TAGS_FILE}", TAGS_XML)
            ),
        )
        valid_tags = (
            tag_records.filter("id IS NOT NULL").select(TAGS.columns).distinct()
        )
        valid_posts = _latest_valid_records(post_records, is_delivered=False)
        posts, tags, _ = run_concurrently(
            spark,
            lambda: posts_table(warehouse).reset(transaction, valid_posts),
            lambda: transaction.replace(TAGS.name, valid_tags),
            lambda: _quarantine(transaction, union_all([post_records, tag_records])),
        )
        links = link_posts_to_tags(posts, tags.select("id", "tag_name").distinct())
        link_table(warehouse).reset(transaction, links)


def load_deliveries(warehouse: Warehouse, deliveries_dir: str) -> None:
    """Upsert posts from a directory of deliveries, and refresh the links of changed posts.

    The load is idempotent: reloading the same files changes nothing.
    """
    spark = warehouse.spark
    with Scratch(
        spark, "deliveries"
    ) as scratch, warehouse.transaction() as transaction:
        records = scratch.save(_read_records(spark, deliveries_dir, POSTS_XML))
        incoming = _latest_valid_records(records, is_delivered=True).withColumn(
            "is_deleted", F.lit(False)
        )
        existing = posts_table(warehouse).records(near=records)
        upserts = filter_newer_versions(incoming, existing, "id", _VERSION_ORDER)
        run_concurrently(
            spark,
            lambda: apply_post_changes(transaction, upserts),
            lambda: _quarantine(transaction, records),
        )


def daily_xml_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived dump and deliveries, and list each post with its source and link count."""
    warehouse = Warehouse.new(spark)
    with restored_dump(spark, data_dir, in_order=True) as dump_dir:
        publish_valid_dump_records(warehouse, dump_dir)
    with Scratch(spark, "restored") as scratch:
        lines = read_table(spark, data_dir, DELIVERIES_ARCHIVE)
        load_deliveries(warehouse, restore_lines(lines, scratch.path("deliveries")))
    links_by_post = (
        link_table(warehouse).live_records().groupBy(F.col("post_id").alias("id"))
    )
    return (
        posts_table(warehouse)
        .live_records()
        .join(
            links_by_post.agg(F.count_distinct("tag_id").alias("tag_links")),
            "id",
            "left",
        )
        .selectExpr(
            *("id", "last_activity_date", "score", "title"),
            "IF(is_delivered, 'daily_xml', 'posts_xml') AS source",
            "coalesce(tag_links, 0) AS tag_links",
        )
    )


def _read_records(spark: SparkSession, path: str, layout: XmlLayout) -> DataFrame:
    """Read all records with their positions. Invalid ones have a null id and keep ``raw_line``."""
    lines = read_lines(limit_listing_tasks(spark).read, path).select(
        "file_path",
        line_position().alias("position"),
        F.col(LINE).alias("raw_line"),
        LINE,
    )
    return (
        parse_records(lines, layout, ParseMode.PERMISSIVE)
        .withColumn("raw_line", F.when(F.col("id").isNull(), F.col("raw_line")))
        .withColumn("reason", F.expr(f"IF({CORRUPT} IS NULL, 'no id', 'malformed')"))
        .drop(CORRUPT)
    )


def _latest_valid_records(records: DataFrame, is_delivered: bool) -> DataFrame:
    source_columns = {"is_delivered": F.lit(is_delivered), "file_id": file_number()}
    valid_records = records.filter("id IS NOT NULL").withColumns(source_columns)
    return get_latest_versions(
        valid_records, "id", (*_VERSION_ORDER, "position")
    ).select(*POSTS.columns, *source_columns)


def _quarantine(transaction: Transaction, records: DataFrame) -> None:
    invalid_groups = records.filter("id IS NULL").groupBy(
        "file_path", "raw_line", "reason"
    )
    table = RangedTable(transaction.warehouse, QUARANTINE, ["file_path", "raw_line"])
    table.apply(transaction, invalid_groups.agg(F.count("*").alias("copies")))
