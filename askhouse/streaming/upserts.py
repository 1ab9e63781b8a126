"""Incrementally update a warehouse's posts, post-tag links and tag counts from the update feed.

Versions are ranked as in ``askhouse.plans.merging``. Each batch commits in one transaction.
Reprocessing a batch is a no-op, because none of its updates supersedes the stored version.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from askhouse.definitions import TableDefinition
from askhouse.model import POSTS, POSTS_TAGS, TAGS
from askhouse.plans.inputs import read_table
from askhouse.plans.links import with_tag_list, with_tag_names
from askhouse.plans.merging import (
    POST_VERSION_ORDER,
    link_table,
    merge_posts,
    posts_table,
    initialize_warehouse,
    versioned_table,
    select_latest_updates,
)
from askhouse.session import run_concurrently
from askhouse.sources.scratch import Scratch, new_scratch_path
from askhouse.streaming.runtime import StreamJob, replay_feed
from askhouse.warehouse import Warehouse

TAG_COUNTS = "tag_counts"
COUNTED_POSTS_STATE = TableDefinition(
    "counted_posts",
    StructType([POSTS.schema[name] for name in ("id", "last_activity_date", "tags")]),
)


class PostUpsertJob(StreamJob):
    """Upserts each batch into ``posts``, and rebuilds the ``posts_tags`` rows of changed posts."""

    def __init__(self, warehouse: Warehouse, folder: str) -> None:
        super().__init__(warehouse.spark, folder)
        self.warehouse = warehouse

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        with self.warehouse.transaction() as transaction:
            merge_posts(transaction, batch)


class TagCountJob(StreamJob):
    """Maintains ``tag_counts``, incrementing for new post versions and decrementing for old ones.

    Counted posts are tracked in a separate narrow state table, so the job can run alongside
    ``PostUpsertJob``. Only the tag names passed to ``begin`` are counted.
    """

    def __init__(self, warehouse: Warehouse, folder: str) -> None:
        super().__init__(warehouse.spark, folder)
        self.warehouse = warehouse
        self._counted = versioned_table(warehouse, COUNTED_POSTS_STATE)

    def begin(self, posts: DataFrame, tags: DataFrame) -> None:
        """Initialize the counts from the posts snapshot. Call once, before the first ``start``."""
        names = self.staging.write("tag_names", tags.select("tag_name").distinct())
        with self.warehouse.transaction() as transaction:
            state = posts.select(COUNTED_POSTS_STATE.columns).dropDuplicates(["id"])
            tagged = with_tag_names(
                self._counted.reset(transaction, state).select("tags"), names
            )
            counts = [
                F.count("*").alias(name) for name in ("initial_count", "post_count")
            ]
            transaction.replace(TAG_COUNTS, tagged.groupBy("tag_name").agg(*counts))

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        updates = batch.select(*COUNTED_POSTS_STATE.columns, "update_id", "is_deleted")
        with Scratch(
            self.spark, "recount"
        ) as scratch, self.warehouse.transaction() as transaction:
            latest = select_latest_updates(
                updates, self._counted.records(near=updates), POST_VERSION_ORDER
            )
            changed, count = scratch.save_and_count(latest)
            if count:
                run_concurrently(
                    self.spark,
                    lambda: transaction.replace(TAG_COUNTS, self._recount(changed)),
                    lambda: self._counted.apply(transaction, changed),
                )

    def _recount(self, changed: DataFrame) -> DataFrame:
        ids = changed.select("id")
        replaced = self._counted.live_records(near=ids).join(ids, "id", "left_semi")
        deltas = replaced.selectExpr("tags", "-1L AS post_count").unionByName(
            changed.filter("NOT is_deleted").selectExpr("tags", "1L AS post_count")
        )
        tag_deltas = with_tag_names(deltas, self.staging.read("tag_names"))
        return (
            self.warehouse.table(TAG_COUNTS)
            .unionByName(tag_deltas.withColumn("initial_count", F.lit(0)))
            .groupBy("tag_name")
            .agg(*[F.sum(name).alias(name) for name in ("initial_count", "post_count")])
            .filter("initial_count > 0 OR post_count > 0")
        )


def stream_upsert_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived feed into a warehouse, and return non-deleted posts with their tags."""
    warehouse = initialize_warehouse(spark, data_dir, POSTS, TAGS, POSTS_TAGS)
    replay_feed(PostUpsertJob(warehouse, new_scratch_path(spark, "upserts")), data_dir)
    posts = posts_table(warehouse).live_records()
    links = link_table(warehouse).live_records()
    return with_tag_list(
        posts.select("id", "update_id", "last_activity_date", "score"), links
    )


def stream_popular_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived feed through ``TagCountJob``, and return initial and final tag counts."""
    job = TagCountJob(Warehouse.new(spark), new_scratch_path(spark, "tag-counts"))
    job.begin(read_table(spark, data_dir, POSTS), read_table(spark, data_dir, TAGS))
    replay_feed(job, data_dir)
    return job.warehouse.table(TAG_COUNTS)
