"""Top-N, ranking and exact quantile operators that avoid sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from askhouse.sources.scratch import Scratch, materialize

# Each bin spans values within about 0.5% of each other.
_BINS_PER_LOG_UNIT = 200


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    place: str = "place",
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based row number in column ``place``.

    Spark applies this kind of window limit within each input partition before the shuffle, so a
    skewed group sends at most ``n`` rows per partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(place, row_number).filter(F.col(place) <= n)


def number_rows(
    df: DataFrame, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Add a global 1-based row number in the given order and materialize the result.

    Rows are numbered within sorted range partitions, then offset by the sizes of earlier ones.
    """
    position_cols = {
        "_range": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    # The window and the broadcast both have only one row per shuffle partition.
    offset = F.sum(F.count("*")).over(Window.orderBy("_range")) - F.max("_serial")
    with Scratch(df.sparkSession, "ranges") as scratch:
        sorted_df = scratch.save(df.orderBy(*order_by).withColumns(position_cols))
        offsets_df = F.broadcast(
            sorted_df.groupBy("_range").agg(offset.alias("_shift"))
        )
        numbered_df = sorted_df.join(offsets_df, "_range").withColumn(
            output_col, F.expr("_serial + _shift")
        )
        return materialize(numbered_df.drop("_shift", *position_cols), "numbered")


def exact_quantiles(
    df: DataFrame, group_col: str, value_col: str, fractions: dict[str, float]
) -> DataFrame:
    """Compute linearly interpolated quantiles of each group's non-null values, one per column.

    Spark's ``percentile`` holds all of a group's values in one task's memory. This instead counts
    values in logarithmic bins, at most a few thousand per group. Cumulative counts identify the
    bins that contain the target ranks, and only those are sorted. The input is scanned twice.
    """
    value = F.col(value_col).cast("double")
    binned_cols = _log_bin(value).alias("bin"), value.alias("value")
    values_df = df.filter(value.isNotNull()).select(group_col, *binned_cols)

    group_window = Window.partitionBy(group_col)
    bins_df = values_df.groupBy(group_col, "bin").agg(F.count("*").alias("bin_rows"))
    bins_df = bins_df.withColumns(
        {
            "bin_start": F.sum("bin_rows").over(group_window.orderBy("bin"))
            - F.col("bin_rows"),
            "total": F.sum("bin_rows").over(group_window),
        }
    )
    positions = {
        name: (F.col("total") - 1) * fraction for name, fraction in fractions.items()
    }
    ranks = F.array(
        *[round_fn(pos) for pos in positions.values() for round_fn in (F.floor, F.ceil)]
    )
    target_bins = bins_df.filter(
        F.exists(ranks, lambda rank: _rank_in_range(rank, "bin_start", "bin_rows"))
    )

    bin_window = Window.partitionBy(group_col, "bin").orderBy("value")
    ranked_df = (
        values_df.groupBy(group_col, "bin", "value")
        .agg(F.count("*").alias("copies"))
        .join(target_bins, [group_col, "bin"])
        .withColumn(
            "start",
            F.col("bin_start") + F.sum("copies").over(bin_window) - F.col("copies"),
        )
    )

    def interpolate(position: Column) -> Column:
        lower, upper = (
            F.max(
                F.when(
                    _rank_in_range(round_fn(position), "start", "copies"),
                    F.col("value"),
                )
            )
            for round_fn in (F.floor, F.ceil)
        )
        return lower + (upper - lower) * (position - F.floor(position))

    quantiles = [
        interpolate(position).alias(name) for name, position in positions.items()
    ]
    return ranked_df.groupBy(group_col, "total").agg(*quantiles).drop("total")


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    amount_col: str,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of ``amount_col`` per group, ordered by the numeric ``order_col``.

    Rows are summed within logarithmic bins, then offset by the totals of the preceding bins.
    """
    binned_df = df.withColumn("_bin", _log_bin(F.col(order_col).cast("double")))
    bin_key = [*group_cols, "_bin"]
    bin_offset = F.sum(F.sum(amount_col)).over(
        Window.partitionBy(*group_cols).orderBy("_bin")
    ) - F.sum(amount_col)
    bin_cumsum = F.sum(amount_col).over(Window.partitionBy(bin_key).orderBy(order_col))
    joined_df = binned_df.join(
        binned_df.groupBy(bin_key).agg(bin_offset.alias("_before")), bin_key
    )
    return joined_df.withColumn(output_col, F.col("_before") + bin_cumsum).drop(
        "_bin", "_before"
    )


def _log_bin(value: Column) -> Column:
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BINS_PER_LOG_UNIT)


def _rank_in_range(rank: Column, start_col: str, length_col: str) -> Column:
    return (rank >= F.col(start_col)) & (rank < F.col(start_col) + F.col(length_col))
