"""Measure distribution drift between each day's updates and the baseline of loaded posts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from askhouse.model import POST_UPDATES, POSTS
from askhouse.operators.joins import lookup_join
from askhouse.operators.ranking import running_totals, top_per_group
from askhouse.plans.inputs import read_table
from askhouse.sources.scratch import materialize

NUMERIC_MEASURES = {
    "score": "score",
    "view_count": "view_count",
    "answer_count": "answer_count",
    "comment_count": "comment_count",
    "favorite_count": "favorite_count",
    "body_length": "length(body)",
}
CATEGORICAL_MEASURES = {
    "post_type_id": "post_type_id",
    "content_license": "content_license",
}

_DISTRIBUTION_KEYS = ["load_day", "measure"]


def distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ``distance`` from the posts' distribution for each feed day and measure.

    Numeric measures use the Kolmogorov-Smirnov statistic; categorical measures use the largest
    difference in relative frequency (L-infinity distance). It is null if either side has no values.
    Deletions are excluded and duplicates count once. All steps after the first use value counts.
    """
    posts = read_table(spark, data_dir, POSTS).withColumn(
        "load_day", F.lit(None).cast("date")
    )
    updates = read_table(spark, data_dir, POST_UPDATES).filter("NOT is_deleted")
    daily_updates = updates.withColumn("load_day", F.to_date("arrived_at"))
    counts = _value_counts(posts, "id").unionByName(
        _value_counts(daily_updates, "update_id")
    )
    counts = materialize(counts, "value-counts")
    sample_sizes = counts.groupBy(_DISTRIBUTION_KEYS).agg(
        F.expr("sum(IF(value IS NULL, 0, count)) AS size")
    )
    sample_sizes = materialize(sample_sizes, "value-totals")
    frequencies = lookup_join(
        counts.filter("value IS NOT NULL").withColumn(
            "side", F.struct(*_DISTRIBUTION_KEYS)
        ),
        sample_sizes.select(F.struct(*_DISTRIBUTION_KEYS).alias("side"), "size"),
        "side",
    )
    is_numeric = F.col("measure").isin(*NUMERIC_MEASURES)
    numeric_df = frequencies.filter(is_numeric)
    categorical_df = frequencies.filter(~is_numeric)
    distances = _numeric_cdf_distances(numeric_df).union(
        _categorical_distances(categorical_df)
    )
    baseline = sample_sizes.filter("load_day IS NULL").selectExpr(
        "measure", "size AS baseline_values"
    )
    return (
        sample_sizes.filter("load_day IS NOT NULL")
        .join(baseline, "measure", "left")
        .join(
            distances.groupBy(_DISTRIBUTION_KEYS).agg(F.max("gap").alias("gap")),
            _DISTRIBUTION_KEYS,
            "left",
        )
        .selectExpr(
            *_DISTRIBUTION_KEYS,
            "coalesce(baseline_values, 0) AS baseline_values",
            "size AS day_values",
            "IF(baseline_values > 0, gap, NULL) AS distance",
        )
    )


def _value_counts(df: DataFrame, key: str) -> DataFrame:
    struct_args = ", ".join(
        f"'{name}', string({sql})"
        for name, sql in (NUMERIC_MEASURES | CATEGORICAL_MEASURES).items()
    )
    measures = df.selectExpr(
        key, "load_day", f"named_struct({struct_args}) AS measures"
    ).distinct()
    values = measures.select("load_day", "measures.*").unpivot(
        "load_day", None, "measure", "value"
    )
    return values.groupBy(*_DISTRIBUTION_KEYS, "value").count()


def _numeric_cdf_distances(frequencies: DataFrame) -> DataFrame:
    """Compare the daily and baseline CDFs at and just below each of the day's values.

    Between consecutive daily values only the baseline CDF increases, so the largest difference
    occurs at an endpoint of the interval.
    """
    frequencies = frequencies.withColumn("value", F.col("value").try_cast("bigint"))
    is_baseline = F.col("load_day").isNull()
    baseline = frequencies.groupBy("measure", "value").agg(
        F.sum(F.when(is_baseline, F.col("count")).otherwise(0)).alias("in_baseline")
    )
    baseline_sizes = (
        frequencies.filter(is_baseline)
        .selectExpr("measure", "size AS baseline_size")
        .distinct()
    )
    baseline = running_totals(
        baseline, ["measure"], "value", "in_baseline", "baseline_up_to"
    )
    return (
        running_totals(
            frequencies.filter(~is_baseline),
            _DISTRIBUTION_KEYS,
            "value",
            "count",
            "up_to",
        )
        .join(baseline, ["measure", "value"])
        .join(baseline_sizes, "measure")
        .selectExpr(
            *_DISTRIBUTION_KEYS,
            """greatest(abs(up_to / size - baseline_up_to / baseline_size),
                abs((up_to - count) / size - (baseline_up_to - in_baseline) / baseline_size)
            ) AS gap""",
        )
    )


def _categorical_distances(frequencies: DataFrame) -> DataFrame:
    """Compute the differences between daily and baseline relative frequencies.

    Covers each day's observed values and the most frequent baseline value missing from that day.
    """
    shares = frequencies.selectExpr(
        *_DISTRIBUTION_KEYS, "value", "count / size AS share"
    )
    daily_shares = shares.filter("load_day IS NOT NULL")
    baseline = shares.filter("load_day IS NULL").selectExpr(
        "measure", "value", "share AS expected"
    )
    observed = daily_shares.join(baseline, ["measure", "value"], "left")

    max_cardinality = (
        daily_shares.groupBy(_DISTRIBUTION_KEYS).count().agg(F.max("count")).first()[0]
        or 0
    )
    order = [F.desc("expected"), F.asc("value")]
    top_baseline = top_per_group(baseline, ["measure"], order, max_cardinality + 1)
    daily_rank = F.row_number().over(
        Window.partitionBy(_DISTRIBUTION_KEYS).orderBy(F.asc_nulls_last("place"))
    )
    top_missing = (
        daily_shares.join(top_baseline, ["measure", "value"], "left")
        .withColumn("follows_on", F.col("place") == daily_rank)
        .groupBy(_DISTRIBUTION_KEYS)
        .agg((F.count_if("follows_on") + 1).alias("place"))
        .join(top_baseline, ["measure", "place"])
    )
    observed_distances = observed.selectExpr(
        *_DISTRIBUTION_KEYS, "abs(share - coalesce(expected, 0)) AS gap"
    )
    return observed_distances.union(top_missing.select(*_DISTRIBUTION_KEYS, "expected"))
