"""Load the post update feed in daily batches, each validated and accepted or rejected as a unit."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from askhouse.definitions import TableDefinition
from askhouse.model import POST_UPDATES, POSTS
from askhouse.operators.checks import violated_constraints
from askhouse.operators.joins import union_all
from askhouse.operators.versions import deduplicate_wide_rows
from askhouse.plans.inputs import read_table
from askhouse.plans.merging import (
    POST_VERSION_ORDER,
    merge_posts,
    posts_table,
    initialize_warehouse,
)
from askhouse.plans.suites import posts_check
from askhouse.session import run_concurrently
from askhouse.sources.scratch import Scratch
from askhouse.warehouse import RangedTable, Transaction, Warehouse

_ONE_DAY = timedelta(days=1)

LEDGER_TABLE = "load_ledger"
REJECTED_UPDATES = TableDefinition(
    "rejected_updates",
    StructType()
    .add("load_day", "date")
    .add("update_id", "long")
    .add("reasons", "string")
    .add("feed_row", POST_UPDATES.schema),
)


def read_pending_rows(
    warehouse: Warehouse, history_table: str, feed: DataFrame, end_date: date | None
) -> DataFrame:
    """Return the feed rows for days not yet in the history table, adding ``load_day``.

    This includes days that arrive after later days were processed. Each day is processed once, so
    ``end_date`` (inclusive) should be the last complete day; ``find_late_updates`` detects days
    that were incomplete when loaded.
    """
    if warehouse.exists(history_table):
        loaded_days = set(
            warehouse.table(history_table).agg(F.collect_set("load_day")).first()[0]
        )
        range_starts = sorted(
            day for day in loaded_days if day - _ONE_DAY not in loaded_days
        )
        range_ends = sorted(
            day for day in loaded_days if day + _ONE_DAY not in loaded_days
        )
        # Filter on a few timestamp ranges so the scan can skip the files of loaded days.
        for start, end in zip(range_starts, range_ends):
            arrived_at = F.col("arrived_at")
            feed = feed.filter(
                (arrived_at < _end_of_day(start - _ONE_DAY))
                | (arrived_at >= _end_of_day(end))
            )
    if end_date:
        feed = feed.filter(F.col("arrived_at") < _end_of_day(end_date))
    return feed.withColumn("load_day", F.to_date("arrived_at"))


def append_history(
    transaction: Transaction, history_table: str, df: DataFrame
) -> DataFrame:
    """Append rows by rewriting the history table, which is small at only a few rows per day."""
    if transaction.warehouse.exists(history_table):
        df = (
            transaction.warehouse.table(history_table).unionByName(df).hint("rebalance")
        )
    return transaction.replace(history_table, df)


def load_pending_days(
    warehouse: Warehouse, feed: DataFrame, end_date: date | None = None
) -> None:
    """Merge days not yet in the ledger into ``posts``, rejecting any day with an invalid row.

    A backlog is processed in one pass, with the same result as loading each day in turn.
    Posts, their links, ``load_ledger`` and ``rejected_updates`` are committed atomically, so no
    day is skipped or repeated after an interruption.
    """
    with Scratch(
        warehouse.spark, "days"
    ) as scratch, warehouse.transaction() as transaction:
        pending = deduplicate_wide_rows(
            read_pending_rows(warehouse, LEDGER_TABLE, feed, end_date), "update_id"
        )
        is_invalid = F.col("reasons") != ""
        updates, (update_count, rejected_days) = scratch.save_and_measure(
            pending.withColumn("reasons", violated_constraints(posts_check())),
            F.struct(
                F.count("*"), F.collect_set(F.when(is_invalid, F.col("load_day")))
            ),
        )
        if not update_count and warehouse.exists(LEDGER_TABLE):
            return
        is_rejected = F.col("load_day").isin(rejected_days)
        accepted = updates.filter(~is_rejected).drop("reasons")
        daily_counts = updates.groupBy("load_day").agg(
            F.count("*").alias("updates"), F.count_if(is_invalid).alias("bad_rows")
        )
        ledger = _build_ledger(daily_counts, posts_table(warehouse).records(), accepted)
        rejected_table = RangedTable(warehouse, REJECTED_UPDATES, ["update_id"])
        feed_row = F.struct(POST_UPDATES.columns)
        rejected = updates.filter(is_rejected).withColumn("feed_row", feed_row)
        run_concurrently(
            warehouse.spark,
            lambda: merge_posts(transaction, accepted.drop("load_day")),
            lambda: rejected_table.apply(
                transaction, rejected.select(REJECTED_UPDATES.columns)
            ),
            lambda: append_history(transaction, LEDGER_TABLE, ledger),
        )


def find_late_updates(
    warehouse: Warehouse, feed: DataFrame, start_date: date | None = None
) -> DataFrame:
    """Return the days for which the feed now has more updates than the ledger recorded.

    These updates arrived after their day was loaded, so they were neither validated nor merged.
    Each row has ``load_day``, the ledger's ``updates`` and the ``missed`` count. Duplicate updates
    count once. Only two feed columns are read, from ``start_date`` onward if it is given.
    """
    if start_date:
        feed = feed.filter(F.col("arrived_at") >= _end_of_day(start_date - _ONE_DAY))
    by_day = feed.groupBy(F.to_date("arrived_at").alias("load_day"))
    return (
        by_day.agg(F.count_distinct("update_id").alias("delivered"))
        .join(warehouse.table(LEDGER_TABLE), "load_day")
        .selectExpr("load_day", "updates", "delivered - updates AS missed")
        .filter("missed > 0")
    )


def daily_gated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every day of the feed into a warehouse seeded with the posts, and return the ledger."""
    warehouse = initialize_warehouse(spark, data_dir, POSTS)
    load_pending_days(warehouse, read_table(spark, data_dir, POST_UPDATES))
    return warehouse.table(LEDGER_TABLE)


def _build_ledger(
    daily_counts: DataFrame, existing: DataFrame, accepted: DataFrame
) -> DataFrame:
    """Return each day's validation result, with the post count and total score after that day.

    The running totals start from the existing table and add the daily deltas caused by changes to
    each post's latest version.
    """
    is_live = F.expr("is_deleted IS NOT TRUE")
    version = F.struct(
        *POST_VERSION_ORDER,
        is_live.cast("bigint").alias("posts"),
        F.when(is_live, F.coalesce("score", F.lit(0))).otherwise(0).alias("score"),
    ).alias("version")
    baseline = existing.select("id", version)
    affected = baseline.join(accepted.select("id").distinct(), "id", "left_semi")
    post_window = Window.partitionBy("id").orderBy(F.asc_nulls_first("load_day"))
    latest = F.col("best")
    deltas = (
        union_all([affected, accepted.select("id", "load_day", version)])
        .groupBy("id", "load_day")
        .agg(F.max(F.max("version")).over(post_window).alias("best"))
        .select(
            "load_day",
            *[
                (latest[n] - F.lag(latest[n], 1, 0).over(post_window)).alias(n)
                for n in ("posts", "score")
            ],
        )
        .filter("load_day IS NOT NULL")
    )
    # The baseline has a null load_day and sorts first. The window is unpartitioned, but has only
    # one row per day.
    running_window = Window.orderBy(F.asc_nulls_first("load_day"))
    return (
        union_all(
            [baseline.select("version.posts", "version.score"), deltas, daily_counts]
        )
        .groupBy("load_day")
        .agg(
            F.sum("updates").alias("updates"),
            F.sum("bad_rows").alias("bad_rows"),
            (F.sum("bad_rows") == 0).alias("accepted"),
            F.sum(F.sum("posts")).over(running_window).alias("posts_after"),
            F.sum(F.sum("score")).over(running_window).alias("score_sum_after"),
        )
        .filter("load_day IS NOT NULL")
        .fillna(0)
    )


def _end_of_day(day: date) -> Column:
    return F.date_add(F.lit(day), 1).cast("timestamp_ntz")
