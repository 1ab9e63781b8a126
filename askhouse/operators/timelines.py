"""Next and previous timestamp lookups per key that avoid sorting a key's rows in one task.

Each key's timeline is split into ten-minute buckets. Window functions run within each bucket, and
a summary with one row per bucket propagates results across bucket boundaries.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from askhouse.functions.dates import period_number
from askhouse.operators.ranking import top_per_group

_TIME_BUCKET_SECONDS = 600


def build_validity_periods(
    versions_df: DataFrame, key_col: str, time_col: str, tie_break: str
) -> DataFrame:
    """Deduplicate versions by key and timestamp, and add the key's next timestamp as ``valid_to``.

    The version with the highest ``tie_break`` is kept. Versions with a null timestamp are dropped.
    """
    non_null_df = versions_df.filter(F.col(time_col).isNotNull())
    deduped_df = top_per_group(
        non_null_df,
        [key_col, time_col],
        [F.desc_nulls_last(tie_break)],
        1,
        place="_place",
    )
    times_df = _with_time_bucket(non_null_df.select(key_col, time_col), time_col)
    next_bucket_min = F.lead(F.min(time_col)).over(
        Window.partitionBy(key_col).orderBy("_piece")
    )
    buckets_df = times_df.groupBy(key_col, "_piece").agg(
        next_bucket_min.alias("_after_piece")
    )
    next_in_bucket = F.lead(time_col).over(
        Window.partitionBy(key_col, "_piece").orderBy(time_col)
    )
    periods_df = (
        times_df.distinct()
        .join(buckets_df, [key_col, "_piece"])
        .select(
            key_col,
            time_col,
            F.coalesce(next_in_bucket, "_after_piece").alias("valid_to"),
        )
    )
    return deduped_df.drop("_place").join(periods_df, [key_col, time_col])


def with_latest_marker_time(
    df: DataFrame, key_col: str, time_col: str, is_marker: Column
) -> DataFrame:
    """Add ``marked_at``, the timestamp of the key's latest marker row at or before each row.

    This is an as-of join to the marker rows that generates no row pairs. Only distinct timestamps
    are sorted, so rows that share a timestamp cannot skew a window partition.
    """
    non_null_df = df.filter(F.col(time_col).isNotNull())
    markers_df = non_null_df.groupBy(key_col, time_col).agg(
        F.max(F.when(is_marker, F.col(time_col))).alias("_mark")
    )
    times_df = _with_time_bucket(markers_df, time_col)
    latest_marker = F.max("_mark")
    preceding_window = (
        Window.partitionBy(key_col)
        .orderBy("_piece")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    buckets_df = times_df.groupBy(key_col, "_piece").agg(
        F.max(latest_marker).over(preceding_window).alias("_before_piece")
    )
    latest_in_bucket = latest_marker.over(
        Window.partitionBy(key_col, "_piece").orderBy(time_col)
    )
    marked_at = F.coalesce(latest_in_bucket, "_before_piece").alias("marked_at")
    return non_null_df.join(
        times_df.join(buckets_df, [key_col, "_piece"]).select(
            key_col, time_col, marked_at
        ),
        [key_col, time_col],
    )


def _with_time_bucket(df: DataFrame, time_col: str) -> DataFrame:
    return df.withColumn("_piece", period_number(F.col(time_col), _TIME_BUCKET_SECONDS))
