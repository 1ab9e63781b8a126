"""Helpers to materialise an operator's intermediate tables and join its results to documents."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askhouse.llm.text import sanitize_text
from askhouse.sources.scratch import Scratch

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class ScratchTables(Scratch):
    """Scratch tables whose shuffle files Spark cleans up as soon as the table is written.

    An operator's peak local disk usage is then that of its largest step, not the sum of all steps.
    """

    def save(self, df: DataFrame) -> DataFrame:
        previous_setting = self.spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        self.spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            return super().save(df)
        finally:
            self.spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)


def keep(df: DataFrame, label: str) -> DataFrame:
    """Materialise a result so that it remains readable after its intermediate tables are deleted."""
    return ScratchTables(df.sparkSession, label).save(df)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
    )


def text_hash() -> Column:
    """Hash the text to distinguish rows that have duplicate or null ids but different texts."""
    return F.xxhash64(sanitize_text("text")).alias("text_hash")


def attach(docs: DataFrame, results: DataFrame, column: str) -> DataFrame:
    """Left-join an array column from ``results``, which is unique on ``doc_id`` and ``text_hash``.

    Unmatched documents get an empty array.
    """
    temp_col = f"found_{uuid4().hex}"
    result = F.col(temp_col)
    packed = results.select(F.struct("doc_id", "text_hash", column).alias(temp_col))
    join_cond = F.col("doc_id").eqNullSafe(result["doc_id"]) & (
        text_hash() == result["text_hash"]
    )
    joined = docs.join(packed, join_cond, "left")
    return joined.withColumn(column, F.coalesce(result[column], F.array())).drop(
        temp_col
    )
