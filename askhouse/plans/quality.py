"""Data quality reports for staged tables, and quarantining of invalid rows that block a load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askhouse.functions.dates import format_month
from askhouse.model import POSTS, POSTS_TAGS, TAGS
from askhouse.operators.checks import violated_constraints, filter_failures, run_check
from askhouse.operators.constraints import (
    SIZE,
    Check,
    CheckLevel,
    allowed,
    complete,
    completeness,
    non_negative,
    size,
    unique,
)
from askhouse.operators.joins import union_all
from askhouse.operators.versions import drop_exact_duplicates
from askhouse.plans.inputs import read_table
from askhouse.plans.links import read_site_tables
from askhouse.plans.loading import CHECK_RESULTS, validate
from askhouse.plans.suites import check_site, posts_check, posts_tags_check, tags_check
from askhouse.session import run_concurrently
from askhouse.sources.staging import StagingArea
from askhouse.warehouse import Warehouse

_METRIC_COLUMNS = ("constraint_name", "metric", "constraint_status", "check_status")

ORDER_CHECKS = {
    "orders": Check(
        "Orders Check",
        CheckLevel.WARNING,
        (
            size(at_least=1000),
            unique("o_orderkey"),
            complete("o_orderdate"),
            non_negative("o_totalprice"),
            allowed("o_orderstatus", ["F", "O", "P"]),
        ),
    ),
    "lineitem": Check(
        "Lines Check",
        CheckLevel.ERROR,
        (
            unique("l_orderkey"),
            completeness("l_partkey", at_least=0.98),
            non_negative("l_discount"),
            allowed("l_linenumber", ["1", "2", "3"], at_least=0.3),
        ),
    ),
}


def check_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metric and status of each of the 26 constraints on posts."""
    return run_check(read_table(spark, data_dir, POSTS), posts_check()).select(
        *_METRIC_COLUMNS
    )


def check_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metric and status of each of the 12 constraints on tags."""
    return run_check(read_table(spark, data_dir, TAGS), tags_check()).select(
        *_METRIC_COLUMNS
    )


def check_posts_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metric and status of each of the six constraints on ``posts_tags``."""
    posts_tags = read_site_tables(spark, data_dir)[POSTS_TAGS.name]
    return run_check(posts_tags, posts_tags_check()).select(*_METRIC_COLUMNS)


def check_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the check results for all three tables to a new warehouse and read them back."""
    warehouse = Warehouse.new(spark)
    validate(read_site_tables(spark, data_dir), warehouse)
    return warehouse.table(CHECK_RESULTS)


def failed_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failed constraints that would block a load, with their offending row counts."""
    return filter_failures(check_site(read_site_tables(spark, data_dir))).select(
        "check_name", "constraint_name", "metric", "required", "offending_rows"
    )


def check_any_table(
    spark: SparkSession, data_dir: str, checks: dict[str, Check] = ORDER_CHECKS
) -> DataFrame:
    """Run ``checks``, keyed by staged table name, and return a combined report."""
    reports = (
        run_check(read_table(spark, data_dir, name), check)
        for name, check in checks.items()
    )
    return union_all(reports).select("check_name", "check_level", *_METRIC_COLUMNS)


def checks_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the posts check per creation month to show when invalid data was introduced."""
    posts = read_table(spark, data_dir, POSTS).withColumn(
        "month", format_month("creation_date")
    )
    check = posts_check().only(lambda constraint: constraint.kind != SIZE)
    return run_check(posts, check, by=["month"]).select(
        "month", "constraint_name", "row_count", "metric", "constraint_status"
    )


def quarantine_invalid_rows(
    df: DataFrame, check: Check, staging: StagingArea, name: str
) -> tuple[DataFrame, DataFrame]:
    """Stage valid rows as ``name`` and invalid rows as ``<name>_quarantine``, and return both.

    Quarantined rows get a ``reasons`` column listing the constraints they violate.
    """
    flagged_df = df.withColumn("reasons", violated_constraints(check))
    valid_df, quarantined_df = run_concurrently(
        staging.spark,
        lambda: staging.write(name, flagged_df.filter("reasons = ''").drop("reasons")),
        lambda: staging.write(f"{name}_quarantine", flagged_df.filter("reasons != ''")),
    )
    return valid_df, quarantined_df


def quarantine_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split posts into clean and quarantine tables, and report each id's destination and reasons.

    Duplicates are reduced to one row and do not count as a violation.
    """
    posts = read_table(spark, data_dir, POSTS)
    staging = StagingArea.new(spark)
    deduped_df = drop_exact_duplicates(posts, "id")
    valid_df, quarantined_df = quarantine_invalid_rows(
        deduped_df, posts_check(), staging, POSTS.name
    )
    destinations = valid_df.selectExpr(
        "id", "'' AS reasons", "'clean' AS destination"
    ).unionByName(
        quarantined_df.selectExpr("id", "reasons", "'quarantine' AS destination")
    )
    return (
        posts.groupBy("id").agg(F.count("*").alias("copies")).join(destinations, "id")
    )
