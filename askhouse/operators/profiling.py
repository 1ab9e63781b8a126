"""Column profiling for flat tables: exact metrics and cheaper estimates from mergeable sketches."""

import math
from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField

from askhouse.functions.sketches import distinct_estimate
from askhouse.functions.sql import literal, quoted
from askhouse.functions.text import fingerprint
from askhouse.operators.joins import union_all

# A column with at most this many distinct values is considered categorical.
MAX_CATEGORIES = 120

# A KLL sketch of this size has a rank error below 0.05%.
_QUANTILE_SKETCH_SIZE = 8000
# Frequent-items sketches are merged in this many groups first, so no task receives them all.
_MERGE_GROUPS = 256
# Spark's limit. Fall back to exact counts if the error bound requires more counters.
_MAX_SKETCH_COUNTERS = 1_000_000


def is_integer(field: StructField) -> bool:
    return isinstance(field.dataType, IntegralType)


def is_text(field: StructField) -> bool:
    return isinstance(field.dataType, StringType)


def aggregate_per_column(
    rows: DataFrame,
    metrics_fn: Callable[[str, StructField], dict[str, str]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row of metrics per column, optionally within each ``by`` group, in one scan.

    Every row has ``column_name``, ``row_count`` and ``non_null``. ``metrics_fn`` takes a column's
    quoted name and its field, and returns additional SQL aggregates keyed by alias.
    """
    structs = []
    for field in rows.schema:
        if field.name not in by:
            column = quoted(field.name)
            base_metrics = {"row_count": "count(*)", "non_null": f"count({column})"}
            exprs = (
                {"column_name": literal(field.name)}
                | base_metrics
                | metrics_fn(column, field)
            )
            fields_sql = ", ".join(f"{sql} AS {name}" for name, sql in exprs.items())
            structs.append(f"struct({fields_sql})")
    metrics_df = rows.groupBy(*by).agg(
        F.expr(f"array({', '.join(structs)})").alias("_columns")
    )
    return metrics_df.select(*by, F.inline("_columns"))


def describe_columns(rows: DataFrame) -> DataFrame:
    """Return the ``aggregate_per_column`` counts plus ``column_position`` and ``data_type``."""
    positions = {name: str(position) for position, name in enumerate(rows.columns, 1)}
    return aggregate_per_column(
        rows,
        lambda _, field: {
            "column_position": positions[field.name],
            "data_type": literal(field.dataType.simpleString()),
        },
    )


def column_completeness(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the ``aggregate_per_column`` counts plus ``empty_strings`` and ``completeness``."""

    def build_metrics(column: str, field: StructField) -> dict[str, str]:
        return {"empty_strings": f"count_if({column} = '')" if is_text(field) else "0L"}

    counts_df = aggregate_per_column(rows, build_metrics, by)
    return counts_df.withColumn("completeness", F.try_divide("non_null", "row_count"))


def exact_profile(rows: DataFrame) -> DataFrame:
    """Compute completeness, distinct counts, integer statistics and string lengths per column.

    Columns of the same type are unpivoted and counted together to keep the shuffled rows narrow.
    """
    fields_by_type = defaultdict(list)
    for field in rows.schema:
        fields_by_type[field.dataType].append(field)
    distinct_counts = union_all(
        _distinct_counts(rows, fields) for fields in fields_by_type.values()
    )

    def build_metrics(column: str, field: StructField) -> dict[str, str]:
        value_sql = f"CAST({column if is_integer(field) else 'NULL'} AS BIGINT)"
        length_sql = (
            f"CAST({f'length({column})' if is_text(field) else 'NULL'} AS BIGINT)"
        )
        return {
            "min_value": f"min({value_sql})",
            "max_value": f"max({value_sql})",
            "mean_value": f"avg({value_sql})",
            "std_dev": f"stddev_pop({value_sql})",
            "min_length": f"min({length_sql})",
            "max_length": f"max({length_sql})",
        }

    return (
        aggregate_per_column(rows, build_metrics)
        .join(distinct_counts, "column_name", "left")
        .selectExpr(
            "column_name",
            "row_count",
            "non_null",
            "try_divide(non_null, row_count) AS completeness",
            "coalesce(distinct_values, 0) AS distinct_values",
            *(
                "min_value",
                "max_value",
                "mean_value",
                "std_dev",
                "min_length",
                "max_length",
            ),
        )
    )


def _distinct_counts(rows: DataFrame, fields: list[StructField]) -> DataFrame:
    unpivoted_df = rows.unpivot(
        [], [quoted(field.name) for field in fields], "column_name", "value"
    )
    value_sql = fingerprint("value") if is_text(fields[0]) else "value"
    distinct_df = (
        unpivoted_df.filter("value IS NOT NULL")
        .selectExpr("column_name", value_sql)
        .distinct()
    )
    return distinct_df.groupBy("column_name").agg(F.count("*").alias("distinct_values"))


def approximate_profile(rows: DataFrame) -> DataFrame:
    """Return the ``aggregate_per_column`` counts plus ``distinct_estimate``."""
    return aggregate_per_column(
        rows, lambda column, _: {"distinct_estimate": distinct_estimate(column)}
    )


def value_histogram(
    rows: DataFrame, max_values: int = MAX_CATEGORIES, profile: DataFrame | None = None
) -> DataFrame:
    """Return exact value counts for low-cardinality integer and string columns.

    Columns: ``column_name``, ``value_text``, ``row_count``, ``share`` of all rows, and
    ``value_rank`` by descending frequency. ``profile`` is an optional precomputed
    ``approximate_profile``. It is used to skip columns far above ``max_values``, so IDs and text
    bodies are never shuffled; the limit itself is applied to exact counts.
    """
    eligible_cols = [
        field.name for field in rows.schema if is_integer(field) or is_text(field)
    ]
    estimates = (approximate_profile(rows) if profile is None else profile).collect()
    candidate_cols = [
        stats.column_name
        for stats in estimates
        if stats.column_name in eligible_cols
        and stats.distinct_estimate <= 2 * max_values
    ]
    pairs = ", ".join(
        f"{literal(name)}, CAST({quoted(name)} AS STRING)" for name in candidate_cols
    )
    column_window = Window.partitionBy("column_name")
    frequency_window = column_window.orderBy(F.desc("row_count"), "value_text")
    return (
        rows.selectExpr(f"explode(CAST(map({pairs}) AS MAP<STRING, STRING>))")
        .toDF("column_name", "value_text")
        .filter("value_text IS NOT NULL")
        .groupBy("column_name", "value_text")
        .agg(F.count("*").alias("row_count"))
        .withColumn("share", F.col("row_count") / estimates[0].row_count)
        .withColumn("value_rank", F.row_number().over(frequency_window))
        .withColumn("_values", F.count("*").over(column_window))
        .filter(F.col("_values") <= max_values)
        .drop("_values")
    )


def approximate_quantiles(rows: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Estimate percentiles of every integer column. Each estimate is a value from the column.

    Columns: ``column_name``, ``percent``, ``non_null`` and ``estimate``.
    """

    def build_sketch(column: str, _: StructField) -> dict[str, str]:
        return {"sketch": f"kll_sketch_agg_bigint({column}, {_QUANTILE_SKETCH_SIZE})"}

    ranks = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    estimates = F.expr(f"kll_sketch_get_quantile_bigint(sketch, array({ranks}))")
    return (
        aggregate_per_column(rows, build_sketch)
        .withColumn("estimates", F.when(F.col("non_null") > 0, estimates))
        .select("*", F.posexplode(F.lit(list(percentiles))).alias("index", "percent"))
        .select(
            "column_name",
            "percent",
            "non_null",
            F.get("estimates", "index").alias("estimate"),
        )
    )


def find_heavy_hitters(
    rows: DataFrame, keys: dict[str, Column], share: float
) -> DataFrame:
    """Find values that occur in at least ``share`` of the rows, without counting every value.

    Each key is an array of a row's distinct strings. Columns: ``key_name``, ``key_value`` and
    ``rows_estimate``. The error is at most a quarter of the threshold, so every value that meets
    the threshold is reported, and none below half of it.
    """
    arrays_df = rows.select(
        [F.array_compact(expr).alias(name) for name, expr in keys.items()]
    )
    totals = arrays_df.agg(
        F.count("*"), *[F.sum(F.array_size(quoted(name))) for name in keys]
    ).first()
    row_count = totals[0]
    max_item_count = max(total or 0 for total in totals)
    tolerance = max(row_count, 1) * share / 4
    # A frequent-items sketch with m counters has an error of at most 3.5 / m of its input size.
    num_counters = max(math.ceil(3.5 * max_item_count / tolerance), 1)
    values_df = arrays_df.unpivot([], None, "key_name", "values").select(
        "key_name", F.explode("values").alias("key_value")
    )
    if num_counters > _MAX_SKETCH_COUNTERS:
        counts_df = values_df.groupBy("key_name", "key_value").count()
    else:
        counts_df = (
            values_df.withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
            .groupBy("key_name", "merge_group")
            .agg(
                F.expr(f"approx_top_k_accumulate(key_value, {num_counters}) AS sketch")
            )
            .groupBy("key_name")
            .agg(F.expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"))
            .selectExpr(
                "key_name", f"inline(approx_top_k_estimate(sketch, {num_counters}))"
            )
        )
    return counts_df.toDF("key_name", "key_value", "rows_estimate").filter(
        F.col("rows_estimate") >= 3 * tolerance
    )
