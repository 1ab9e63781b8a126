"""Question thread analyses: summaries, answer times and referential integrity checks.

Where possible, answers are pre-aggregated by question before the join, so that questions with
many answers don't cause join skew.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askhouse.functions.dates import seconds_between
from askhouse.model import ANSWER, QUESTION
from askhouse.operators.graphs import cascade_broken_links, follow_links
from askhouse.operators.joins import lookup_join, union_all
from askhouse.operators.ranking import exact_quantiles
from askhouse.plans.links import with_tag_list
from askhouse.plans.site import Site
from askhouse.sources.scratch import Scratch, materialize
from askhouse.warehouse import Warehouse

QUESTION_THREADS = "question_threads"


def question_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one row per question with its tags and a summary of its answers."""
    site = Site(spark, data_dir)
    answers = site.answers("owner_user_id", "creation_date", "score")
    # Break ties by lowest id. Bitwise NOT reverses the order and, unlike negation, can't overflow.
    rank_key = F.struct(
        "score", F.bitwise_not("answer_id").alias("earliness"), "answer_id"
    )
    summaries = answers.groupBy("question_id").agg(
        F.count("*").alias("answers"),
        F.count_distinct("owner_user_id").alias("answerers"),
        F.min("creation_date").alias("first_answer_at"),
        F.max(rank_key)["answer_id"].alias("best_answer_id"),
    )
    questions = _with_accepted_answer(
        site.questions("title", "accepted_answer_id"), answers
    )
    post_tags = site.question_tags().withColumnRenamed("question_id", "post_id")
    threads = (
        with_tag_list(questions, post_tags, "question_id")
        .join(summaries, "question_id", "left")
        .fillna({"answers": 0, "answerers": 0})
        .select(
            "question_id",
            "title",
            "tag_names",
            *summaries.columns[1:],
            "accepted_score",
        )
    )
    return Warehouse.new(spark).replace(QUESTION_THREADS, threads)


def tag_answer_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute answered and accepted question counts and time to first answer for each tag.

    ``median_wait`` and ``p90_wait`` are the exact median and 90th percentile, in seconds.
    """
    site = Site(spark, data_dir)
    answers = site.answers("creation_date", "score")
    first_answers = answers.groupBy("question_id").agg(
        F.min("creation_date").alias("first_answer_at"),
        F.lit(True).alias("is_answered"),
    )
    elapsed = seconds_between(F.col("creation_date"), F.col("first_answer_at")).cast(
        "double"
    )
    wait_seconds = F.when(elapsed < 0, 0.0).otherwise(elapsed)
    questions = site.questions("tags", "creation_date", "accepted_answer_id")
    outcomes = (
        _with_accepted_answer(questions, answers)
        .join(first_answers, "question_id", "left")
        .select("tags", "is_answered", "is_accepted", wait_seconds.alias("wait"))
    )
    with Scratch(spark, "outcomes") as scratch:
        tagged = materialize(site.by_tag(scratch.save(outcomes)), "waits-by-tag")
    counts = tagged.groupBy("tag_name").agg(
        F.count("*").alias("questions"),
        F.count("is_answered").alias("answered"),
        F.count("is_accepted").alias("accepted"),
    )
    quantiles = exact_quantiles(
        tagged, "tag_name", "wait", {"median_wait": 0.5, "p90_wait": 0.9}
    )
    return counts.join(quantiles, "tag_name", "left")


def thread_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inconsistencies between questions and answers, excluding dangling references."""
    site = Site(spark, data_dir)
    questions = site.questions("answer_count", "accepted_answer_id")
    answers = site.answers("creation_date")

    actual_counts = answers.groupBy("question_id").count().toDF("id", "answers")
    stale_counts = questions.join(actual_counts, "id", "left").filter(
        "coalesce(answer_count, 0) != coalesce(answers, 0)"
    )

    targets = site.posts("post_type_id", "parent_id").withColumnRenamed(
        "id", "accepted_answer_id"
    )
    questions_with_accepted = questions.filter("accepted_answer_id IS NOT NULL")
    invalid_accepted = lookup_join(
        questions_with_accepted, targets, "accepted_answer_id"
    ).filter(f"NOT (post_type_id <=> {ANSWER} AND parent_id <=> id)")

    parents = site.posts("post_type_id", "creation_date")
    parents = parents.toDF("question_id", "parent_type", "asked_at")
    answer_problems = lookup_join(answers, parents, "question_id").selectExpr(
        "answer_id AS id",
        f"""explode(array(
            IF(parent_type <=> {QUESTION}, NULL, 'parent_not_question'),
            IF(creation_date < asked_at, 'answer_before_parent', NULL))) AS problem""",
    )
    return union_all(
        [
            stale_counts.selectExpr("id", "'stale_answer_count' AS problem"),
            invalid_accepted.selectExpr("id", "'wrong_accepted_answer' AS problem"),
            answer_problems.filter("problem IS NOT NULL"),
        ]
    )


def thread_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each post's thread root via parent links of any depth; flag orphans and cycles."""
    return follow_links(Site(spark, data_dir).posts("parent_id"), "id", "parent_id")


def orphan_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find posts to exclude to satisfy self-referencing foreign keys, with the round and cause."""
    foreign_keys = ("parent_id", "accepted_answer_id")
    removed = cascade_broken_links(
        Site(spark, data_dir).posts(*foreign_keys), "id", foreign_keys
    )
    return removed.withColumnRenamed("wave", "removed_in_round")


def _with_accepted_answer(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Add ``is_accepted`` and ``accepted_score`` if the accepted answer belongs to the question."""
    accepted = answers.selectExpr(
        "question_id",
        "answer_id AS accepted_answer_id",
        "score AS accepted_score",
        "TRUE AS is_accepted",
    )
    keyed_questions = questions.withColumnRenamed("id", "question_id")
    return keyed_questions.join(accepted, ["question_id", "accepted_answer_id"], "left")
