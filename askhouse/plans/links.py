"""The many-to-many relationship between posts and tags.

A post is linked to a tag if its ``tags`` string contains the literal ``<`` + tag name + ``>``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askhouse.model import POSTS, POSTS_TAGS, TAGS
from askhouse.operators.matching import join_packed_names
from askhouse.plans.inputs import read_table
from askhouse.sources.staging import StagingArea


def link_posts_to_tags(posts: DataFrame, tags: DataFrame) -> DataFrame:
    """Build ``posts_tags`` rows. Duplicate input rows fan out so that checks can detect them."""
    return join_packed_names(
        posts.select(F.col("id").alias("post_id"), "tags"),
        "tags",
        tags.select(F.col("id").alias("tag_id"), "tag_name"),
        "tag_name",
    ).select(POSTS_TAGS.columns)


def with_tag_names(posts: DataFrame, tags: DataFrame) -> DataFrame:
    """Explode each row's ``tags`` into one row per distinct known ``tag_name``."""
    tag_names = tags.select("tag_name").distinct()
    return join_packed_names(posts, "tags", tag_names, "tag_name")


def with_tag_list(
    posts: DataFrame, links: DataFrame, post_id_col: str = "id"
) -> DataFrame:
    """Add ``tag_names``: a sorted, comma-separated list of the post's linked tag names."""
    tag_lists = links.groupBy(F.col("post_id").alias(post_id_col)).agg(
        F.array_join(F.sort_array(F.collect_set("tag_name")), ",").alias("tag_names")
    )
    return posts.join(tag_lists, post_id_col, "left").fillna({"tag_names": ""})


def read_site_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Return the staged posts, tags and their links by table name, without deduplicating."""
    posts = read_table(spark, data_dir, POSTS)
    tags = read_table(spark, data_dir, TAGS)
    return {
        POSTS.name: posts,
        TAGS.name: tags,
        POSTS_TAGS.name: link_posts_to_tags(posts, tags),
    }


def build_posts_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the link table, write it to staging, and return the staged copy."""
    staging = StagingArea.new(spark)
    return staging.write(
        POSTS_TAGS.name, read_site_tables(spark, data_dir)[POSTS_TAGS.name]
    )
