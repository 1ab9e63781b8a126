"""Analytical SQL reports on the staged tables and the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askhouse.model import (
    ANSWER,
    POSTS,
    POSTS_TAGS,
    POSTS_XML,
    QUESTION,
    SITE_TABLES,
    TAGS,
    TAGS_XML,
    with_dump_names,
)
from askhouse.operators.joins import lookup_join
from askhouse.operators.matching import join_packed_names
from askhouse.plans.ingest import POSTS_FILE, TAGS_FILE, restored_dump
from askhouse.plans.inputs import read_table, get_or_create_warehouse
from askhouse.plans.links import build_posts_tags
from askhouse.plans.loading import published_tables, validate
from askhouse.plans.merging import initialize_warehouse
from askhouse.session import run_concurrently
from askhouse.sources.scratch import Scratch
from askhouse.sources.xml_lines import read_dump
from askhouse.warehouse import Warehouse

# Counts the rows of posts joined to posts_tags. Both sides are pre-aggregated and their counts
# multiplied, because a row-level join would grow quadratically for heavily duplicated posts.
MOST_POPULAR_TAGS = """
WITH links AS (
    SELECT post_id, tag_name, count(*) AS copies FROM staged_posts_tags GROUP BY post_id, tag_name
), tagged AS (
    SELECT id, count(*) AS copies FROM staged_posts GROUP BY id
)
SELECT links.tag_name, sum(links.copies * tagged.copies) AS post_count
FROM links JOIN tagged ON tagged.id = links.post_id
GROUP BY links.tag_name
ORDER BY post_count DESC, tag_name
"""

MOST_POPULAR_TAGS_BY_DUMP_NAMES = """
SELECT TagName, sum(links.Copies * tagged.Copies) AS PostCount
FROM (SELECT PostId, TagName, count(*) AS Copies FROM dump_posts_tags GROUP BY ALL) AS links
JOIN (SELECT Id, count(*) AS Copies FROM dump_posts GROUP BY Id) AS tagged ON Id = PostId
GROUP BY TagName
ORDER BY PostCount DESC, TagName
"""

# Pre-aggregate posts by author so that CUBE expands fewer rows. CUBE returns no grand total for
# empty input, so the final SELECT supplies it.
ACTIVITY_BY_YEAR_AND_TYPE = """
WITH single AS (
    SELECT DISTINCT id, year(creation_date) AS year, post_type_id, owner_user_id, score,
           closed_date IS NOT NULL AS is_closed
    FROM posts
), by_author AS (
    SELECT coalesce(string(year), 'unknown') AS year_name,
           coalesce(string(post_type_id), 'unknown') AS type_name,
           owner_user_id, count(*) AS written, count_if(is_closed) AS closed,
           sum(double(score)) AS score_sum, count(score) AS scored
    FROM single
    GROUP BY year, post_type_id, owner_user_id
)
SELECT coalesce(year_name, 'all') AS post_year, coalesce(type_name, 'all') AS post_type,
       sum(written) AS post_count, count(DISTINCT owner_user_id) AS authors,
       sum(closed) AS closed_posts, try_divide(sum(score_sum), sum(scored)) AS mean_score
FROM by_author
GROUP BY CUBE (year_name, type_name)
UNION ALL
SELECT 'all', 'all', 0, 0, 0, NULL FROM posts HAVING count(*) = 0
"""

OPEN_UNANSWERED_QUESTIONS = f"""
SELECT question.*
FROM (
    SELECT DISTINCT id, title, creation_date, view_count
    FROM posts WHERE post_type_id = {QUESTION} AND closed_date IS NULL
) AS question
ANTI JOIN (SELECT DISTINCT parent_id FROM posts WHERE post_type_id = {ANSWER}) AS answer
    ON answer.parent_id = question.id
"""

TAG_SUMMARY = """
SELECT tags.id AS tag_id, tags.tag_name, coalesce(used.post_count, 0) AS post_count,
       coalesce(used.total_score, 0) AS total_score, used.last_used_at
FROM tags LEFT JOIN (
    SELECT tag_id, count(*) AS post_count, sum(score) AS total_score,
           max(creation_date) AS last_used_at
    FROM posts_tags JOIN posts ON posts.id = posts_tags.post_id
    GROUP BY tag_id
) AS used ON used.tag_id = tags.id
"""

TAG_SUMMARY_WITH_VERDICT = """
SELECT *, (SELECT count_if(constraint_status != 'Success') FROM check_results) AS failed_constraints
FROM tag_summary
"""


def register_site_views(
    spark: SparkSession,
    data_dir: str,
    prefix: str = "staged_",
    dump_names: bool = False,
) -> None:
    """Register a directory's posts, tags and posts_tags as temp views, e.g. ``staged_posts_tags``.

    If ``dump_names`` is set, use the dump's column names, e.g. ``Id``, ``PostId``, ``TagName``.
    """
    tables = {table.name: read_table(spark, data_dir, table) for table in (POSTS, TAGS)}
    published = published_tables(Warehouse(spark, data_dir))
    if POSTS_TAGS.name not in published:
        tables[POSTS_TAGS.name] = build_posts_tags(spark, data_dir)
    for name, df in (published | tables).items():
        (with_dump_names(df) if dump_names else df).createOrReplaceTempView(
            prefix + name
        )


def popular_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the staged tables as views and rank tags by post count, including duplicates."""
    register_site_views(spark, data_dir)
    return spark.sql(MOST_POPULAR_TAGS)


def popular_tags_by_dump_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ``popular_tags`` ranking using the dump's original column names."""
    register_site_views(spark, data_dir, prefix="dump_", dump_names=True)
    return spark.sql(MOST_POPULAR_TAGS_BY_DUMP_NAMES)


def rank_tags_in_dump(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Compute the ``popular_tags`` ranking directly from a dump directory, without validation."""
    posts = read_dump(spark, f"{dump_dir}/{POSTS_FILE}", POSTS_XML).select("id", "tags")
    tags = read_dump(spark, f"{dump_dir}/{TAGS_FILE}", TAGS_XML).select("tag_name")
    # Materialize so each file is fully parsed exactly once, even if the other join side is empty.
    scratch = Scratch(spark, "dump-tags")
    version_counts, tag_name_counts = run_concurrently(
        spark,
        lambda: scratch.save(
            posts.groupBy("id", "tags").agg(F.count("*").alias("copies"))
        ),
        lambda: scratch.save(
            tags.groupBy("tag_name").agg(F.count("*").alias("name_copies"))
        ),
    )
    id_counts = version_counts.groupBy("id").agg(F.sum("copies").alias("id_copies"))
    weighted_posts = lookup_join(
        version_counts.filter("tags IS NOT NULL"), id_counts, "id"
    )
    return (
        join_packed_names(weighted_posts, "tags", tag_name_counts, "tag_name")
        .groupBy("tag_name")
        .agg(F.expr("sum(copies * id_copies * name_copies) AS post_count"))
        .orderBy(F.desc("post_count"), "tag_name")
    )


def dump_to_popular_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived dump and rank its tags by post count."""
    with restored_dump(spark, data_dir) as dump_dir:
        return rank_tags_in_dump(spark, dump_dir)


def activity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate posts, authors, closures and mean score by year and post type, with subtotals."""
    return get_or_create_warehouse(spark, data_dir, POSTS).query(
        ACTIVITY_BY_YEAR_AND_TYPE
    )


def table_create_as_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the warehouse table ``unanswered`` from open questions that have no answers.

    The second CREATE TABLE is a no-op because the table already exists.
    """
    warehouse = get_or_create_warehouse(spark, data_dir, POSTS)
    warehouse.execute("DROP TABLE IF EXISTS unanswered")
    warehouse.execute(
        f"CREATE TABLE IF NOT EXISTS unanswered USING parquet AS {OPEN_UNANSWERED_QUESTIONS}"
    )
    warehouse.execute(
        "CREATE TABLE IF NOT EXISTS unanswered USING parquet AS SELECT * FROM posts"
    )
    return warehouse.table("unanswered")


def warehouse_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a tag summary table for a published site, then reopen the warehouse and query it.

    The staged tables are published as is, with their check results. The summary and the number of
    failed constraints are read through a new ``Warehouse`` opened from just the root directory.
    """
    warehouse = initialize_warehouse(spark, data_dir, *SITE_TABLES)
    validate(published_tables(warehouse), warehouse)
    warehouse.execute(f"CREATE TABLE tag_summary USING parquet AS {TAG_SUMMARY}")
    return Warehouse(spark, warehouse.root).query(TAG_SUMMARY_WITH_VERDICT)
