"""Merge change feeds of inserted, updated and deleted posts and tags into a warehouse.

Post versions are ranked by latest activity, then by highest ``update_id``; a row from the initial
load has no ``update_id``, so it loses ties. Tag versions are ranked by highest ``update_id``.
Deletes are kept as tombstones, so merges are idempotent and independent of the order in which
updates arrive.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from askhouse.definitions import TableDefinition
from askhouse.model import POST_UPDATES, POSTS, POSTS_TAGS, TAG_UPDATES, TAGS
from askhouse.operators.joins import lookup_join, union_all
from askhouse.operators.keys import unique_key_violations
from askhouse.operators.timelines import build_validity_periods
from askhouse.operators.versions import (
    drop_exact_duplicates,
    get_latest_versions,
    diff_row_sets,
    filter_newer_versions,
)
from askhouse.plans.inputs import read_table
from askhouse.plans.links import link_posts_to_tags
from askhouse.session import run_concurrently
from askhouse.sources.scratch import Scratch
from askhouse.warehouse import Entry, RangedTable, Transaction, Warehouse

POST_VERSION_ORDER = ("last_activity_date", "update_id")
TAG_VERSION_ORDER = ("update_id",)
POST_HISTORY = "post_history"

_LINEAGE_SCHEMA = StructType().add("update_id", "long")


def versioned_table(warehouse: Warehouse, table: TableDefinition) -> RangedTable:
    """Return a table keyed by ``id`` that tracks which update wrote or deleted each row."""
    return RangedTable(warehouse, table, ["id"], _LINEAGE_SCHEMA, keep_deletions=True)


def posts_table(warehouse: Warehouse) -> RangedTable:
    """Return the versioned posts table. Rows ingested from XML also record their source file."""
    lineage_schema = (
        StructType([*_LINEAGE_SCHEMA])
        .add("is_delivered", "boolean")
        .add("file_id", "long")
    )
    return RangedTable(warehouse, POSTS, ["id"], lineage_schema, keep_deletions=True)


def link_table(warehouse: Warehouse) -> RangedTable:
    """Return the link table, which supports row-level inserts and deletes."""
    return RangedTable(warehouse, POSTS_TAGS, POSTS_TAGS.columns)


def select_latest_updates(
    updates: DataFrame, existing: DataFrame, rank_by: tuple[str, ...]
) -> DataFrame:
    """Return the latest update for each id, if it is newer than any existing record."""
    if "update_id" not in existing.columns:
        existing = existing.withColumn("update_id", F.lit(None).cast("bigint"))
    latest_updates = get_latest_versions(updates.drop("arrived_at"), "id", rank_by)
    return filter_newer_versions(latest_updates, existing, "id", rank_by)


def merge_posts(transaction: Transaction, updates: DataFrame) -> None:
    """Merge feed rows into ``posts`` and refresh the affected links, without quality checks."""
    existing = posts_table(transaction.warehouse).records(near=updates)
    apply_post_changes(
        transaction, select_latest_updates(updates, existing, POST_VERSION_ORDER)
    )


def apply_post_changes(transaction: Transaction, latest_updates: DataFrame) -> None:
    """Write the latest post versions and update the link table, if it exists."""
    warehouse = transaction.warehouse

    def build_links(posts: DataFrame) -> DataFrame:
        return link_posts_to_tags(posts, warehouse.table(TAGS.name))

    _apply_and_relink(
        transaction, posts_table(warehouse), latest_updates, "post_id", build_links
    )


def merge_tags(transaction: Transaction, updates: DataFrame) -> None:
    """Merge feed rows into ``tags`` and update the link table, if it exists."""
    warehouse = transaction.warehouse

    def build_links(tags: DataFrame) -> DataFrame:
        return link_posts_to_tags(warehouse.table(POSTS.name), tags)

    table = versioned_table(warehouse, TAGS)
    latest_updates = select_latest_updates(
        updates, table.records(near=updates), TAG_VERSION_ORDER
    )
    _apply_and_relink(transaction, table, latest_updates, "tag_id", build_links)


def _apply_and_relink(
    transaction: Transaction,
    table: RangedTable,
    latest_updates: DataFrame,
    foreign_key: str,
    build_links: Callable[[DataFrame], DataFrame],
) -> None:
    """Apply updates to ``table`` and recompute the affected links with ``build_links``.

    ``foreign_key`` is the link table column that references the table's ``id``.
    """
    links = link_table(transaction.warehouse)
    with Scratch(transaction.warehouse.spark, "changes") as scratch:
        changes, change_count = scratch.save_and_count(latest_updates)

        def refresh_links() -> None:
            if links.exists():
                # Links are range-partitioned by post, so tag changes can't prune partitions.
                post_ids = (
                    changes.selectExpr("id AS post_id")
                    if foreign_key == "post_id"
                    else None
                )
                old_links = _affected_links(
                    links.live_records(post_ids), foreign_key, changes
                )
                links.apply(
                    transaction,
                    scratch.save(
                        diff_row_sets(old_links, build_links(_exclude_deleted(changes)))
                    ),
                )

        if change_count:
            run_concurrently(
                scratch.spark, lambda: table.apply(transaction, changes), refresh_links
            )


def compute_link_changes(
    links: DataFrame,
    posts: DataFrame,
    tags: DataFrame,
    changed_posts: DataFrame,
    changed_tags: DataFrame,
) -> DataFrame:
    """Return link inserts and deletes (``is_deleted``) for simultaneous post and tag changes.

    ``links``, ``posts`` and ``tags`` are snapshots from before the changes. Changed posts are
    joined to all tags, and unchanged posts only to the changed tags.
    """
    old_links = _affected_links(links, "post_id", changed_posts).unionByName(
        _affected_links(links, "tag_id", changed_tags)
    )
    changed_post_links = link_posts_to_tags(
        _exclude_deleted(changed_posts), apply_changes(tags, changed_tags)
    )
    changed_tag_links = link_posts_to_tags(
        posts, _exclude_deleted(changed_tags)
    ).distinct()
    post_ids = changed_posts.select(F.col("id").alias("post_id"))
    new_links = changed_post_links.unionByName(
        changed_tag_links.join(post_ids, "post_id", "left_anti")
    )
    return diff_row_sets(old_links, new_links)


def apply_changes(existing: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the latest upserts and deletes to a DataFrame with one row per id."""
    unchanged = existing.join(changes.select("id"), "id", "left_anti")
    return unchanged.unionByName(_exclude_deleted(changes).select(existing.columns))


def initialize_warehouse(
    spark: SparkSession, data_dir: str, *tables: TableDefinition
) -> Warehouse:
    """Create a warehouse from the given staged tables, deduplicated but not validated.

    Their key constraints are registered and enforced on later appends and inserts.
    """
    posts = read_table(spark, data_dir, POSTS)
    tags = read_table(spark, data_dir, TAGS).dropDuplicates(["id"])
    tagged_posts = posts.filter("tags IS NOT NULL").dropDuplicates(["id"])
    table_builders = {
        POSTS.name: lambda: drop_exact_duplicates(posts, "id"),
        TAGS.name: lambda: tags,
        POSTS_TAGS.name: lambda: link_posts_to_tags(tagged_posts, tags),
    }
    warehouse = Warehouse.new(spark)
    with warehouse.transaction() as transaction:

        def write_table(table: TableDefinition) -> None:
            folders = transaction.write_folders(
                table.name, table_builders[table.name]()
            )
            transaction.put(Entry(table, folders))

        run_concurrently(spark, *[partial(write_table, table) for table in tables])
    return warehouse


def merge_post_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the posts into a new warehouse, merge their change feed, and return the table."""
    warehouse = initialize_warehouse(spark, data_dir, POSTS)
    with warehouse.transaction() as transaction:
        merge_posts(transaction, read_table(spark, data_dir, POST_UPDATES))
    return warehouse.table(POSTS.name)


def merge_tag_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the tag feed, and return each tag with its change type and a duplicate-name flag."""
    warehouse = initialize_warehouse(spark, data_dir, TAGS)
    existing_ids = warehouse.table(TAGS.name).select("id", F.lit(True).alias("existed"))
    with warehouse.transaction() as transaction:
        merge_tags(transaction, read_table(spark, data_dir, TAG_UPDATES))
    tags = versioned_table(warehouse, TAGS).live_records()
    duplicate_names = unique_key_violations(tags, ["tag_name"])
    flagged_tags = lookup_join(tags, duplicate_names, "tag_name", "left")
    return flagged_tags.join(existing_ids, "id", "left").selectExpr(
        *TAGS.columns,
        "CASE WHEN update_id IS NULL THEN 'kept' WHEN existed THEN 'updated'"
        " ELSE 'inserted' END AS change_type",
        "row_count IS NOT NULL AS name_clash",
    )


def refresh_posts_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the link table from both change feeds, and return the added and removed links."""
    warehouse = initialize_warehouse(spark, data_dir, POSTS_TAGS)
    scratch = Scratch(spark, "relink")
    posts = read_table(spark, data_dir, POSTS)
    tags = read_table(spark, data_dir, TAGS).select("id", "tag_name").distinct()
    post_dates = posts.select("id", "last_activity_date").distinct()
    latest_post_updates = select_latest_updates(
        read_table(spark, data_dir, POST_UPDATES), post_dates, POST_VERSION_ORDER
    )
    latest_tag_updates = get_latest_versions(
        read_table(spark, data_dir, TAG_UPDATES), "id", TAG_VERSION_ORDER
    )
    changed_posts, changed_tags = run_concurrently(
        spark,
        lambda: scratch.save(latest_post_updates.select("id", "tags", "is_deleted")),
        lambda: scratch.save(latest_tag_updates.select("id", "tag_name", "is_deleted")),
    )
    links = link_table(warehouse)
    with warehouse.transaction() as transaction:
        existing_links = links.live_records()
        changes = scratch.save(
            compute_link_changes(
                existing_links, posts, tags, changed_posts, changed_tags
            )
        )
        links.apply(transaction, changes)
    change_type = F.when(F.col("is_deleted"), "removed").otherwise("added")
    return changes.select(*POSTS_TAGS.columns, change_type.alias("change_type"))


def post_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every timestamped post version with its validity period (SCD Type 2).

    A delete closes the preceding period and leaves a gap.
    """
    versions = union_all(
        read_table(spark, data_dir, table) for table in (POSTS, POST_UPDATES)
    )
    periods = build_validity_periods(
        versions, "id", "last_activity_date", tie_break="update_id"
    )
    history = _exclude_deleted(periods).select(
        *POSTS.columns,
        F.col("last_activity_date").alias("valid_from"),
        "valid_to",
        "update_id",
    )
    stored_history = Warehouse.new(spark).replace(POST_HISTORY, history)
    return stored_history.select(
        "id", "valid_from", "valid_to", "update_id", "score", "tags"
    )


def _affected_links(
    links: DataFrame, foreign_key: str, changes: DataFrame
) -> DataFrame:
    return lookup_join(
        links, changes.select(F.col("id").alias(foreign_key)), foreign_key, "left_semi"
    )


def _exclude_deleted(versions: DataFrame) -> DataFrame:
    return versions.filter("is_deleted IS NOT TRUE")
