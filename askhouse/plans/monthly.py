"""Posts partitioned by creation month, so that updates rewrite few files."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from askhouse.definitions import TableDefinition
from askhouse.functions.dates import format_month
from askhouse.model import POST_UPDATES, POSTS
from askhouse.operators.joins import union_all
from askhouse.operators.versions import drop_exact_duplicates, diff_row_sets
from askhouse.plans.inputs import read_table
from askhouse.plans.merging import (
    POST_VERSION_ORDER,
    versioned_table,
    select_latest_updates,
)
from askhouse.sources.scratch import Scratch
from askhouse.warehouse import Entry, Transaction, Warehouse, folder_value

MONTHLY_POSTS = TableDefinition(
    "posts_by_month", StructType([*POSTS.schema]).add("month", "string")
)
# The versions of the updates applied so far, including deletes. They are stored separately so
# that an update that changes no values doesn't trigger a partition rewrite.
_APPLIED_VERSIONS = TableDefinition(
    "posts_by_month_versions",
    StructType([POSTS.schema[n] for n in ("id", "last_activity_date")]),
)
_PARTITION_COLUMN = "created"


def stage_by_month(warehouse: Warehouse, posts: DataFrame) -> None:
    """Overwrite all monthly partitions with ``posts``, which must have one row per id."""
    with warehouse.transaction() as transaction:
        transaction.put(
            Entry(MONTHLY_POSTS, _write_months(transaction, _with_month(posts)))
        )
        transaction.drop(_APPLIED_VERSIONS.name)


def restage_months(warehouse: Warehouse, updates: DataFrame) -> list[str]:
    """Merge feed rows into the monthly partitions, and return the months that were rewritten.

    A partition with only stale or no-op updates keeps its files. The others are replaced
    atomically. The result doesn't depend on how the feed is split into batches.
    """
    applied_versions = versioned_table(warehouse, _APPLIED_VERSIONS)
    with Scratch(
        warehouse.spark, "restage"
    ) as scratch, warehouse.transaction() as transaction:
        entry = warehouse.entry(MONTHLY_POSTS.name)
        staged_posts = warehouse.read(entry)

        def select_partitions(months: list[str]) -> Entry:
            folders = [
                name
                for name in entry.folders
                if folder_value(name, _PARTITION_COLUMN) in months
            ]
            return replace(entry, folders=tuple(folders))

        existing_versions = union_all(
            [
                staged_posts.select(_APPLIED_VERSIONS.columns),
                applied_versions.records(near=updates),
            ]
        )
        latest_updates = scratch.save(
            select_latest_updates(updates, existing_versions, POST_VERSION_ORDER)
        )
        updated_ids = latest_updates.select("id")
        # Look up the months by id first to avoid reading full rows from the other partitions.
        matched_months = (
            staged_posts.join(updated_ids, "id", "left_semi")
            .agg(F.collect_set("month"))
            .first()[0]
        )
        old_rows = warehouse.read(select_partitions(matched_months)).join(
            updated_ids, "id", "left_semi"
        )
        changes, changed_months = scratch.save_and_measure(
            diff_row_sets(
                old_rows, _with_month(latest_updates.filter("NOT is_deleted"))
            ),
            F.sort_array(F.collect_set("month")),
        )
        affected_entry = select_partitions(changed_months)
        unchanged_rows = warehouse.read(affected_entry).join(
            changes.select("id"), "id", "left_anti"
        )
        merged_rows = unchanged_rows.unionByName(
            changes.filter("NOT is_deleted").drop("is_deleted")
        )
        unchanged_folders = [
            name for name in entry.folders if name not in affected_entry.folders
        ]
        transaction.put(
            replace(
                entry,
                folders=(*unchanged_folders, *_write_months(transaction, merged_rows)),
            )
        )
        applied_versions.apply(
            transaction,
            latest_updates.select(
                *_APPLIED_VERSIONS.columns, "update_id", "is_deleted"
            ),
        )
    return changed_months


def restage_changed_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the posts by month, merge the feed, and summarize the changes per partition."""
    warehouse = Warehouse.new(spark)
    stage_by_month(
        warehouse, drop_exact_duplicates(read_table(spark, data_dir, POSTS), "id")
    )
    initial_posts = warehouse.table(MONTHLY_POSTS.name)
    rewritten_months = restage_months(
        warehouse, read_table(spark, data_dir, POST_UPDATES)
    )
    stats_before = initial_posts.groupBy("month").agg(F.count("*").alias("rows_before"))
    stats_after = (
        warehouse.table(MONTHLY_POSTS.name)
        .groupBy("month")
        .agg(F.count("*").alias("rows_after"), F.sum("score").alias("score_sum_after"))
    )
    monthly_stats = stats_before.join(stats_after, "month", "full").fillna(0)
    return monthly_stats.withColumn("rewritten", F.col("month").isin(rewritten_months))


def _write_months(transaction: Transaction, posts: DataFrame) -> tuple[str, ...]:
    # Rebalancing writes a small partition as one file and splits a large one across tasks.
    rebalanced = posts.withColumn(_PARTITION_COLUMN, F.col("month")).hint(
        "rebalance", _PARTITION_COLUMN
    )
    return transaction.write_folders(MONTHLY_POSTS.name, rebalanced, _PARTITION_COLUMN)


def _with_month(posts: DataFrame) -> DataFrame:
    return posts.select(*POSTS.columns, format_month("creation_date").alias("month"))
