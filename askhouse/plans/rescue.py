"""Partial load of a site: publish the valid rows that satisfy all keys, including foreign keys.

Rows are never modified. Rejected rows are staged in ``<table>_held_back`` with the reason in
``fate``: ``bad_row`` violates a row-level constraint, ``orphan`` references a missing or rejected
post, and ``name_taken`` is a tag that duplicates the name of a valid tag with a lower id.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askhouse.model import POSTS, POSTS_TAGS, SITE_TABLES, TAGS
from askhouse.operators.checks import is_invalid_row
from askhouse.operators.graphs import cascade_broken_links
from askhouse.operators.joins import lookup_join, union_all
from askhouse.operators.keys import foreign_key_violations
from askhouse.operators.versions import drop_exact_duplicates
from askhouse.plans.inputs import read_table
from askhouse.plans.links import link_posts_to_tags
from askhouse.plans.suites import posts_check, tags_check
from askhouse.sources.scratch import Scratch
from askhouse.sources.staging import StagingArea
from askhouse.warehouse import Warehouse


def publish_loadable_rows(
    posts: DataFrame, tags: DataFrame, staging: StagingArea, warehouse: Warehouse
) -> None:
    """Deduplicate and publish the valid rows, and write the rejected rows to staging."""
    posts = _with_post_rejection_reason(drop_exact_duplicates(posts, "id"))
    with Scratch(
        staging.spark, "rescue"
    ) as scratch, warehouse.transaction() as transaction:
        valid_posts = transaction.replace(POSTS, _filter_loadable(posts))
        tags = scratch.save(
            _with_tag_rejection_reason(
                tags.dropDuplicates(["id"]), valid_posts, scratch
            )
        )
        valid_tags = transaction.replace(TAGS, _filter_loadable(tags))
        transaction.replace(POSTS_TAGS, link_posts_to_tags(valid_posts, valid_tags))
        for table, df in ((POSTS, posts), (TAGS, tags)):
            staging.write(f"{table.name}_held_back", df.filter("fate IS NOT NULL"))


def rescue_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid staged rows into a new warehouse and count rows by table and load outcome."""
    staging = StagingArea.new(spark)
    warehouse = Warehouse.new(spark)
    posts = read_table(spark, data_dir, POSTS)
    tags = read_table(spark, data_dir, TAGS)
    publish_loadable_rows(posts, tags, staging, warehouse)
    published = [
        (t, warehouse.table(t.name).selectExpr("'published' AS fate"))
        for t in SITE_TABLES
    ]
    rejected = [(t, staging.read(f"{t.name}_held_back")) for t in (POSTS, TAGS)]
    outcomes = union_all(
        df.select(F.lit(table.name).alias("table_name"), "fate")
        for table, df in published + rejected
    )
    return outcomes.groupBy("table_name", "fate").agg(F.count("*").alias("row_count"))


def _with_post_rejection_reason(posts: DataFrame) -> DataFrame:
    is_invalid = is_invalid_row(posts_check())
    fk_columns = [key.column for key in POSTS.foreign_keys]
    orphans = cascade_broken_links(posts.filter(~is_invalid), "id", fk_columns).select(
        "id", "cause"
    )
    reason = F.when(is_invalid, "bad_row").when(F.col("cause").isNotNull(), "orphan")
    return posts.join(orphans, "id", "left").select(
        *POSTS.columns, reason.alias("fate")
    )


def _with_tag_rejection_reason(
    tags: DataFrame, posts: DataFrame, scratch: Scratch
) -> DataFrame:
    tags = tags.withColumn("fate", F.when(is_invalid_row(tags_check()), "bad_row"))
    for key in TAGS.foreign_keys:
        violations = foreign_key_violations(tags, key, posts)
        orphan_keys = scratch.save(
            violations.selectExpr(f"missing_id AS {key.column}", "'orphan' AS verdict")
        )
        tags = lookup_join(tags, orphan_keys, key.column, "left")
        tags = tags.withColumn("fate", F.coalesce("fate", "verdict")).drop("verdict")
    canonical_ids = scratch.save(
        _filter_loadable(tags).groupBy("tag_name").agg(F.min("id").alias("owner_id"))
    )
    reason = F.coalesce("fate", F.when(F.col("id") != F.col("owner_id"), "name_taken"))
    return lookup_join(tags, canonical_ids, "tag_name", "left").select(
        *TAGS.columns, reason.alias("fate")
    )


def _filter_loadable(df: DataFrame) -> DataFrame:
    return df.filter("fate IS NULL").drop("fate")
