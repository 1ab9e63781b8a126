"""Data profiling for staged tables: column stats, histograms, sketches and suggested constraints."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askhouse.functions.dates import UNKNOWN_MONTH
from askhouse.functions.tokens import tokens
from askhouse.model import POST_UPDATES, POSTS, TAGS
from askhouse.operators import profiling
from askhouse.operators.checks import SUCCESS, run_check
from askhouse.operators.constraints import Check, CheckLevel
from askhouse.operators.joins import union_all
from askhouse.operators.suggestions import as_constraints, suggest
from askhouse.plans.inputs import read_table
from askhouse.session import run_concurrently
from askhouse.sources.staging import StagingArea

PERCENTS = (1, 25, 50, 75, 95, 99)
HEAVY_HITTER_THRESHOLD = 0.01

# The update feed has duplicate ids and a different distribution, so only these rules apply to it.
_FEED_RULES = ("complete", "completeness", "non_negative", "allowed")
_SITE_TABLES = (POSTS.name, TAGS.name)


def column_profile(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = _SITE_TABLES
) -> DataFrame:
    """Compute exact completeness, distinct count, integer range and string lengths per column."""
    return _profile_tables(spark, data_dir, tables, profiling.exact_profile)


def column_histogram(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = _SITE_TABLES
) -> DataFrame:
    """Return value counts for each low-cardinality column, ranked by descending frequency."""
    return _profile_tables(spark, data_dir, tables, profiling.value_histogram)


def approx_column_profile(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = (*_SITE_TABLES, "lineitem"),
) -> DataFrame:
    """Estimate the distinct count of every column in a single scan per table."""
    profile = _profile_tables(spark, data_dir, tables, profiling.approximate_profile)
    return profile.drop("row_count")


def suggest_constraints(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = _SITE_TABLES
) -> DataFrame:
    """Suggest constraints from the data, each with a code snippet to paste into a check."""
    suggestions = _profile_tables(spark, data_dir, tables, suggest)
    return suggestions.select("table_name", "column_name", "rule", "threshold", "code")


def describe_staged(staging: StagingArea, tables: Sequence[str]) -> DataFrame:
    """Return the schemas and row counts of staged datasets, as read from their files."""
    column_stats = _profile_tables(
        staging.spark, staging.root, tables, profiling.describe_columns
    )
    return column_stats.selectExpr(
        "table_name",
        "column_name",
        "column_position",
        "data_type",
        "row_count AS table_rows",
        "non_null",
    )


def suggest_then_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer constraints from the loaded posts and validate the update feed against them."""
    suggestions = suggest(read_table(spark, data_dir, POSTS))
    constraints = as_constraints(suggestions.filter(F.col("rule").isin(*_FEED_RULES)))
    check = Check("Suggested Check", CheckLevel.WARNING, constraints)
    constraint_pattern = r"^(\w+)\((.*)\)$"
    return run_check(read_table(spark, data_dir, POST_UPDATES), check).select(
        F.regexp_extract("constraint_name", constraint_pattern, 2).alias("column_name"),
        F.regexp_extract("constraint_name", constraint_pattern, 1).alias("rule"),
        "required",
        "metric",
        (F.col("constraint_status") == SUCCESS).alias("passed"),
    )


def completeness_by_post_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute column completeness by post type, to help set per-type thresholds."""
    post_type = F.coalesce(F.col("post_type_id").cast("string"), F.lit(UNKNOWN_MONTH))
    posts = read_table(spark, data_dir, POSTS).withColumn("post_type", post_type)
    return profiling.column_completeness(posts, by=["post_type"])


def approx_numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of post counters and body length, to help choose check thresholds."""
    measures = read_table(spark, data_dir, POSTS).select(
        "score",
        "view_count",
        "answer_count",
        "comment_count",
        "favorite_count",
        F.length("body").cast("bigint").alias("body_length"),
    )
    quantiles = profiling.approximate_quantiles(measures, PERCENTS)
    return quantiles.withColumnRenamed("column_name", "measure")


def heavy_keys(
    spark: SparkSession, data_dir: str, min_share: float = HEAVY_HITTER_THRESHOLD
) -> DataFrame:
    """Find the authors, editors and tag tokens that appear in at least ``min_share`` of posts."""
    user_columns = ("owner_user_id", "last_editor_user_id")
    keys = {name: F.array(F.col(name).cast("string")) for name in user_columns} | {
        "tag": tokens("tags")
    }
    return profiling.find_heavy_hitters(
        read_table(spark, data_dir, POSTS), keys, min_share
    )


def _profile_tables(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str],
    profile_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    def profile_table(name: str) -> DataFrame:
        df = read_table(spark, data_dir, name)
        return profile_fn(df).select(F.lit(name).alias("table_name"), "*")

    return union_all(
        run_concurrently(spark, *[partial(profile_table, name) for name in tables])
    )
