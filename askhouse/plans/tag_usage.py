"""Tag usage analyses: tags table audits, monthly trends and top questions per tag."""

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from askhouse.functions.dates import format_month_number, month_number
from askhouse.functions.tokens import contains_name, tokens
from askhouse.operators.joins import lookup_join
from askhouse.operators.matching import find_substrings, join_packed_names
from askhouse.operators.ranking import top_per_group
from askhouse.plans.site import Site


def posts_with_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per (post, tag) pair, the base dataset for most analyses.

    Post and tag columns are carried through the tag-matching join, which avoids two extra joins.
    """
    site = Site(spark, data_dir)
    post_cols = ("post_type_id", "title", "score", "creation_date")
    tag_cols = ("tag_count", "wiki_post_id")
    posts = site.posts("tags", *post_cols, where="tags IS NOT NULL")
    joined = join_packed_names(posts, "tags", site.tags(*tag_cols), "tag_name")
    return joined.select(
        F.col("id").alias("post_id"), "tag_id", *post_cols, "tag_name", *tag_cols
    )


def tag_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each tag's stored ``tag_count`` with the actual number of linked posts."""
    site = Site(spark, data_dir)
    post_counts = (
        site.post_tags().groupBy("tag_name").agg(F.count("*").alias("linked_posts"))
    )
    return (
        lookup_join(site.tags("tag_count"), post_counts, "tag_name", "left")
        .select("tag_id", "tag_name", "tag_count", "linked_posts")
        .fillna({"linked_posts": 0})
        .withColumn("difference", F.col("linked_posts") - F.col("tag_count"))
        .withColumn("agrees", F.col("difference").eqNullSafe(0))
    )


def unknown_tag_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find post tag tokens missing from the tags table, each with its likely match, if any."""
    site = Site(spark, data_dir)
    tag_names = (
        site.tag_rows.select("tag_name").filter("tag_name IS NOT NULL").distinct()
    )
    unknown_tokens = (
        site.posts("tags", where="tags IS NOT NULL")
        .select("id", F.explode(tokens("tags")).alias("token"))
        .groupBy("token")
        .agg(F.count("*").alias("post_count"), F.min("id").alias("first_post_id"))
        .join(tag_names.toDF("token"), "token", "left_anti")
        .withColumn("loose_name", _normalize_name("token"))
    )
    suggestions = tag_names.groupBy(
        _normalize_name("tag_name").alias("loose_name")
    ).agg(F.min("tag_name").alias("likely_tag"))
    return lookup_join(unknown_tokens, suggestions, "loose_name", "left").drop(
        "loose_name"
    )


def tag_mentions_in_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tag names that are substrings of a title, and flag whether the post has that tag."""
    site = Site(spark, data_dir)
    titles, tags = (
        site.posts(name, where="title IS NOT NULL") for name in ("title", "tags")
    )
    mentions = find_substrings(titles, "title", site.tag_rows, "tag_name")
    return mentions.join(tags, "id").select(
        F.col("id").alias("post_id"),
        "tag_name",
        "first_position",
        contains_name("tags", "tag_name").eqNullSafe(True).alias("is_tagged"),
    )


def tag_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tag's monthly question count, share, monthly change and running total."""
    site = Site(spark, data_dir)
    month = F.col("month_number")
    count = F.col("questions")
    creation_month = month_number("creation_date").alias("month_number")
    questions = site.questions(
        "tags", creation_month, where="creation_date IS NOT NULL"
    )
    monthly_totals = questions.groupBy(month).agg(F.count("*").alias("all_questions"))
    # Each window partition, like the broadcast totals, has at most one row per calendar month.
    tag_window = Window.partitionBy("tag_name").orderBy(month)
    prev_month_count = F.coalesce(
        F.sum(count).over(tag_window.rangeBetween(-1, -1)), F.lit(0)
    )
    return (
        site.by_tag(questions)
        .groupBy("tag_name", month)
        .agg(F.count("*").alias("questions"))
        .join(F.broadcast(monthly_totals), "month_number")
        .select(
            "tag_name",
            format_month_number(month).alias("month"),
            count,
            (count / F.col("all_questions")).alias("share"),
            (count - prev_month_count).alias("monthly_change"),
            F.sum(count).over(tag_window).alias("running_total"),
        )
    )


def top_questions_per_tag(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the top ``count`` questions per tag, ranked by score and then by view count."""
    site = Site(spark, data_dir)
    detail_cols = ("title", "score", "view_count")
    order_by = [
        F.desc_nulls_last("score"),
        F.desc_nulls_last("view_count"),
        F.asc("question_id"),
    ]
    ranked = top_per_group(
        site.question_tags(*detail_cols), ["tag_name"], order_by, count
    )
    return ranked.select(
        "tag_name", "place", F.col("question_id").alias("post_id"), *detail_cols
    )


def _normalize_name(col_name: str) -> Column:
    """Trim surrounding spaces and lowercase ASCII letters only."""
    return F.translate(F.trim(col_name), string.ascii_uppercase, string.ascii_lowercase)
