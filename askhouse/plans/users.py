"""User analyses: activity by tag, expertise ranking and cohort retention."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from askhouse.functions.dates import format_month_number, month_number
from askhouse.functions.sketches import distinct_sketch
from askhouse.model import ANSWER, QUESTION
from askhouse.operators.graphs import page_rank
from askhouse.operators.joins import lookup_join, union_all
from askhouse.operators.ranking import top_per_group
from askhouse.plans.site import Site
from askhouse.sources.scratch import Scratch, materialize
from askhouse.warehouse import Warehouse

USERS = "users"

EXPERTISE_ITERATIONS = 20
EXPERTISE_DAMPING = 0.85

_HAS_OWNER = "owner_user_id IS NOT NULL"
_HAS_OWNER_AND_DATE = f"{_HAS_OWNER} AND creation_date IS NOT NULL"


def build_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ``users`` table, which the dump lacks, in a new warehouse and return it."""
    return store_users(Site(spark, data_dir), Warehouse.new(spark))


def store_users(site: Site, warehouse: Warehouse) -> DataFrame:
    """Publish one row per user who is the owner or last editor of a post.

    ``top_tag`` is the most frequent tag across the user's questions and answers, with ties broken
    by tag name. Answers inherit their question's tags.
    """
    question_id_sql = (
        f"CASE post_type_id WHEN {QUESTION} THEN id WHEN {ANSWER} THEN parent_id END"
    )
    with Scratch(warehouse.spark, "users") as scratch:
        projected = site.posts(
            *("post_type_id", "accepted_answer_id", "score", "creation_date", "tags"),
            F.col("owner_user_id").alias("user_id"),
            F.col("last_editor_user_id").alias("editor_id"),
            F.expr(question_id_sql).alias("question_id"),
        )
        posts = scratch.save(projected)
        owned_posts = posts.filter("user_id IS NOT NULL")
        questions = posts.filter(f"post_type_id = {QUESTION}")
        accepted = questions.filter("accepted_answer_id != id").selectExpr(
            "accepted_answer_id AS id", "question_id", "TRUE AS is_accepted"
        )
        edits = posts.selectExpr("editor_id AS user_id", "TRUE AS is_edit").dropna()
        totals = (
            union_all(
                [owned_posts.join(accepted, ["id", "question_id"], "left"), edits]
            )
            .groupBy("user_id")
            .agg(
                F.count("id").alias("post_count"),
                F.count_if(F.col("post_type_id") == QUESTION).alias("questions"),
                F.count_if(F.col("post_type_id") == ANSWER).alias("answers"),
                F.count("is_accepted").alias("accepted_answers"),
                F.coalesce(F.sum("score"), F.lit(0)).alias("total_score"),
                F.min("creation_date").alias("first_post_at"),
                F.max("creation_date").alias("last_post_at"),
                F.count("is_edit").alias("edited_posts"),
            )
        )
        question_tags = scratch.save(
            site.by_tag(questions.select("question_id", "tags"))
        )
        user_tags = lookup_join(
            owned_posts.select("id", "user_id", "question_id"),
            question_tags,
            "question_id",
        )
        counts = user_tags.groupBy("user_id", "tag_name").count()
        order_by = [F.desc("count"), "tag_name"]
        ranked = top_per_group(counts, ["user_id"], order_by, 1)
        top_tags = ranked.selectExpr("user_id", "tag_name AS top_tag")
        return warehouse.replace(USERS, totals.join(top_tags, "user_id", "left"))


def top_answerers_per_tag(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return the top answerers per tag by total score. Answers inherit their question's tags."""
    site = Site(spark, data_dir)
    answers = site.answers(
        F.col("owner_user_id").alias("user_id"), "score", where=_HAS_OWNER
    )
    question_tags = materialize(
        site.question_tags("accepted_answer_id"), "question-tags"
    )
    totals = (
        lookup_join(answers, question_tags, "question_id")
        .groupBy("tag_name", "user_id")
        .agg(
            F.count("*").alias("answers"),
            F.sum(F.coalesce("score", F.lit(0))).alias("total_score"),
            F.count_if(F.col("answer_id") == F.col("accepted_answer_id")).alias(
                "accepted_answers"
            ),
        )
    )
    order_by = [F.desc("total_score"), F.desc("answers"), F.asc("user_id")]
    ranked = top_per_group(totals, ["tag_name"], order_by, count)
    return ranked.select("tag_name", "place", *totals.columns[1:])


def user_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for user cohorts, defined by the month of their first post."""
    month = F.col("month")
    posts = Site(spark, data_dir).posts(
        "owner_user_id",
        month_number("creation_date").alias("month"),
        where=_HAS_OWNER_AND_DATE,
    )
    # In both windows, each partition has at most one row per calendar month.
    first_month = F.min(month).over(Window.partitionBy("owner_user_id"))
    cohort_size = F.first("active_users").over(
        Window.partitionBy("first_month").orderBy(month)
    )
    return (
        posts.groupBy("owner_user_id", month)
        .agg(F.count("*").alias("post_count"))
        .withColumn("first_month", first_month)
        .groupBy("first_month", month)
        .agg(
            F.count("*").alias("active_users"), F.sum("post_count").alias("post_count")
        )
        .select(
            format_month_number(F.col("first_month")).alias("cohort"),
            (month - F.col("first_month")).alias("months_since"),
            "active_users",
            "post_count",
            (F.col("active_users") / cohort_size).alias("retention"),
        )
    )


def approx_tag_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct users who ask or answer under each tag, by year and overall.

    The overall estimate merges the yearly HyperLogLog sketches instead of rescanning the posts.
    """
    site = Site(spark, data_dir)
    user_year_cols = ("owner_user_id", F.year("creation_date").alias("year"))
    questions = site.questions(*user_year_cols, where=_HAS_OWNER_AND_DATE)
    answers = site.answers(*user_year_cols, where=_HAS_OWNER_AND_DATE).drop("answer_id")
    posts = questions.withColumnRenamed("id", "question_id").unionByName(answers)
    return (
        lookup_join(
            posts, materialize(site.question_tags(), "question-tags"), "question_id"
        )
        .groupBy("tag_name", "year")
        .agg(
            F.count("*").alias("posts"),
            F.expr(distinct_sketch("owner_user_id")).alias("users"),
        )
        .withColumn(
            "post_year", F.explode(F.array(F.col("year").cast("string"), F.lit("all")))
        )
        .groupBy("tag_name", "post_year")
        .agg(
            F.sum("posts").alias("post_count"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users_estimate"),
        )
    )


def user_expertise_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank on the asker-to-answerer graph, so that answering an expert counts for more."""
    site = Site(spark, data_dir)
    askers = site.questions("owner_user_id", where=_HAS_OWNER).toDF(
        "question_id", "source"
    )
    answerers = site.answers(F.col("owner_user_id").alias("target"), where=_HAS_OWNER)
    edges = (
        lookup_join(answerers, askers, "question_id")
        .filter("source != target")
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )
    ranks = page_rank(edges, EXPERTISE_ITERATIONS, EXPERTISE_DAMPING)
    return ranks.toDF("user_id", "expertise", "answers_given")
