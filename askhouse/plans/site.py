"""Deduplicated views of a site's staged posts and tags, for use in analyses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from askhouse.model import ANSWER, POSTS, QUESTION, TAGS
from askhouse.plans.inputs import read_table
from askhouse.plans.links import with_tag_names


class Site:
    """Query helper for the posts and tags in a staging directory.

    Rows with the same id are exact duplicates, so filters and projections are applied before
    deduplication, and only the required rows and columns are shuffled.
    """

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.post_rows = read_table(spark, data_dir, POSTS)
        self.question_rows = self.post_rows.filter(f"post_type_id = {QUESTION}")
        self.tag_rows = read_table(spark, data_dir, TAGS)

    def posts(self, *columns: str | Column, where: str | Column = "TRUE") -> DataFrame:
        """Return ``id`` and the given columns for posts matching ``where``."""
        return _deduplicate_by_id(self.post_rows.filter(where), columns)

    def questions(
        self, *columns: str | Column, where: str | Column = "TRUE"
    ) -> DataFrame:
        """Return ``id`` and the given columns for questions matching ``where``."""
        return _deduplicate_by_id(self.question_rows.filter(where), columns)

    def answers(
        self, *columns: str | Column, where: str | Column = "TRUE"
    ) -> DataFrame:
        """Return ``answer_id``, ``question_id`` and ``columns`` for matching answers with a parent."""
        df = self.post_rows.filter(f"post_type_id = {ANSWER} AND parent_id IS NOT NULL")
        answers = _deduplicate_by_id(
            df.filter(where), (F.col("parent_id").alias("question_id"), *columns)
        )
        return answers.withColumnRenamed("id", "answer_id")

    def tags(self, *columns: str) -> DataFrame:
        """Return ``tag_id``, ``tag_name`` and the given columns for each tag."""
        return _deduplicate_by_id(
            self.tag_rows, ("tag_name", *columns)
        ).withColumnRenamed("id", "tag_id")

    def by_tag(self, posts: DataFrame) -> DataFrame:
        """Explode posts into one row per known tag, replacing ``tags`` with ``tag_name``."""
        return with_tag_names(posts, self.tag_rows)

    def post_tags(self) -> DataFrame:
        """Return one row per post ``id`` and ``tag_name``."""
        return self.by_tag(self.posts("tags", where="tags IS NOT NULL"))

    def question_tags(self, *columns: str) -> DataFrame:
        """Return one row per ``question_id`` and ``tag_name``, with the given columns."""
        return self.by_tag(self.questions("tags", *columns)).withColumnRenamed(
            "id", "question_id"
        )


def _deduplicate_by_id(df: DataFrame, columns: tuple[str | Column, ...]) -> DataFrame:
    return df.select("id", *columns).dropDuplicates(["id"])
