"""Daily data quality monitoring for a change feed."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from askhouse.definitions import TableDefinition
from askhouse.functions.dates import seconds_between
from askhouse.model import POST_UPDATES
from askhouse.operators.checks import (
    merge_check_counts,
    build_check_report,
    run_check,
    compute_condition_counts,
)
from askhouse.operators.constraints import (
    SIZE,
    UNIQUE,
    Check,
    CheckLevel,
    completeness,
    size,
)
from askhouse.operators.joins import union_all
from askhouse.operators.keys import key_counts
from askhouse.operators.ranking import exact_quantiles
from askhouse.plans.daily import append_history, read_pending_rows
from askhouse.plans.inputs import read_table
from askhouse.plans.suites import posts_check
from askhouse.sources.scratch import Scratch
from askhouse.warehouse import RangedTable, Transaction, Warehouse

# Maps each cumulative feed metric to the constraint in the posts check that measures it.
FEED_METRICS = {
    "owner_completeness": "completeness(owner_user_id)",
    "views_non_negative": "non_negative(view_count)",
    "license_allowed": "allowed(content_license)",
    "id_uniqueness": "unique(id)",
}

# A day is anomalous if its row count differs from the trailing mean by more than a factor of
# SIZE_FACTOR, or if a completeness ratio falls below MIN_BASELINE_RATIO times its trailing mean.
BASELINE_DAYS = 7
SIZE_FACTOR = 2
MIN_BASELINE_RATIO = 0.9

_BY_DAY = ("load_day",)
_DAILY_METRICS = Check(
    "Daily Metrics",
    CheckLevel.WARNING,
    (
        size(),
        completeness("owner_user_id", at_least=0),
        completeness("body", at_least=0),
    ),
)


def update_running_check(
    warehouse: Warehouse,
    table_name: str,
    check: Check,
    feed: DataFrame,
    end_date: date | None = None,
) -> None:
    """Incrementally update ``table_name``, which holds a cumulative check report for each day.

    Only unprocessed days are read. State from earlier days is kept in ``<table_name>_counts``
    and in one key frequency table per uniqueness constraint.
    A late-arriving day is inserted in date order, and keys that it shares with already processed
    later days count as duplicates from the late day onward.
    """
    counts_table = f"{table_name}_counts"
    with Scratch(
        warehouse.spark, "running"
    ) as scratch, warehouse.transaction() as transaction:
        pending_rows = read_pending_rows(warehouse, counts_table, feed, end_date)
        count_deltas = [compute_condition_counts(pending_rows, check, _BY_DAY)]
        for index, constraint in enumerate(check.constraints):
            if constraint.kind == UNIQUE:
                new_counts = key_counts(pending_rows, (*constraint.columns, *_BY_DAY))
                key_deltas = _update_key_counts(
                    transaction, scratch, f"{table_name}_keys_{index}", new_counts
                )
                count_deltas.append(
                    key_deltas.toDF(*_BY_DAY, f"passing_{index}", f"keyed_{index}")
                )
        daily_counts = append_history(
            transaction, counts_table, merge_check_counts(count_deltas, _BY_DAY)
        )
        # An unpartitioned window is safe here because there is only one row per day.
        cumulative_window = Window.orderBy(*_BY_DAY)
        totals = {
            column: F.sum(column).over(cumulative_window)
            for column in daily_counts.drop(*_BY_DAY).columns
        }
        transaction.replace(
            table_name,
            build_check_report(daily_counts.withColumns(totals), check, _BY_DAY),
        )


def _update_key_counts(
    transaction: Transaction, scratch: Scratch, table_name: str, new_counts: DataFrame
) -> DataFrame:
    """Add each key's daily ``row_count`` to the key frequency table.

    Returns, per day, the net change in keys seen exactly once and the number of rows with a key.
    """
    table = TableDefinition(table_name, new_counts.drop("load_day").schema)
    key_cols = [column for column in table.columns if column != "row_count"]
    state_table = RangedTable(transaction.warehouse, table, key_cols)
    existing_counts = state_table.live_records(near=new_counts).join(
        new_counts, key_cols, "left_semi"
    )
    running_total = F.sum("row_count").over(
        Window.partitionBy(key_cols).orderBy(F.asc_nulls_first("load_day"))
    )
    counts = scratch.save(
        union_all([existing_counts, new_counts]).withColumn("_so_far", running_total)
    )
    state_table.apply(
        transaction, counts.groupBy(key_cols).agg(F.max("_so_far").alias("row_count"))
    )
    unique_key_delta = F.expr(
        "count_if(_so_far = 1) - count_if(_so_far - row_count = 1)"
    )
    new_days = counts.filter("load_day IS NOT NULL").groupBy("load_day")
    return new_days.agg(unique_key_delta, F.sum("row_count"))


def running_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative ``FEED_METRICS`` as of each load day."""
    warehouse = Warehouse.new(spark)
    feed = read_table(spark, data_dir, POST_UPDATES)
    check = posts_check().only(
        lambda constraint: constraint.name in FEED_METRICS.values()
    )
    update_running_check(warehouse, "feed_quality", check, feed)
    metrics = [
        _constraint_metric(constraint).alias(name)
        for name, constraint in FEED_METRICS.items()
    ]
    return (
        warehouse.table("feed_quality").groupBy("load_day", "row_count").agg(*metrics)
    )


def daily_metric_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily volume and completeness, flagging anomalies against the prior week's mean."""
    feed = read_table(spark, data_dir, POST_UPDATES).withColumn(
        "load_day", F.to_date("arrived_at")
    )
    metric = F.col("metric")
    baseline = F.col("baseline")
    is_size = F.col("metric_name") == SIZE
    metric_window = Window.partitionBy("metric_name").orderBy("load_day")
    # Fill date gaps: each day with data also generates the empty days that follow it.
    empty_days = F.coalesce(
        F.datediff(F.lead("load_day").over(metric_window), "load_day") - 1, F.lit(0)
    )
    is_size_anomaly = (metric < baseline / SIZE_FACTOR) | (
        metric > baseline * SIZE_FACTOR
    )
    is_anomaly = F.when(is_size, is_size_anomaly).otherwise(
        metric < MIN_BASELINE_RATIO * baseline
    )
    return (
        run_check(feed, _DAILY_METRICS, _BY_DAY)
        .withColumnRenamed("constraint_name", "metric_name")
        .withColumn("empty_days", empty_days)
        .withColumn("days_later", F.explode(F.sequence(F.lit(0), "empty_days")))
        .select(
            F.date_add("load_day", "days_later").alias("load_day"),
            "metric_name",
            F.when(F.col("days_later") == 0, metric).when(is_size, 0.0).alias("metric"),
        )
        .withColumn(
            "baseline",
            F.avg(metric).over(metric_window.rowsBetween(-BASELINE_DAYS, -1)),
        )
        .withColumn("is_anomaly", is_anomaly.eqNullSafe(True))
    )


def feed_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each day's delay from event time to arrival, to help choose a lateness threshold.

    Delays are in seconds and quantiles are exact. Duplicate updates are counted once.
    """
    delay = seconds_between(F.col("last_activity_date"), F.col("arrived_at")).alias(
        "delay"
    )
    updates = (
        read_table(spark, data_dir, POST_UPDATES)
        .select("update_id", F.to_date("arrived_at").alias("load_day"), delay)
        .distinct()
    )
    counts = updates.groupBy("load_day").agg(
        F.count("*").alias("updates"),
        F.count_if(F.col("delay").isNull()).alias("undated"),
    )
    quantiles = {"median_delay": 0.5, "p95_delay": 0.95, "longest_delay": 1.0}
    return counts.join(
        exact_quantiles(updates, "load_day", "delay", quantiles), "load_day", "left"
    )


def _constraint_metric(constraint_name: str) -> Column:
    return F.max(F.when(F.col("constraint_name") == constraint_name, F.col("metric")))
