"""Suggest data quality constraints from a table's profile, in a form that checks can run."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from askhouse.functions.sketches import distinct_estimate
from askhouse.functions.text import matches_type_pattern
from askhouse.operators import constraints
from askhouse.operators.constraints import Constraint
from askhouse.operators.profiling import (
    MAX_CATEGORIES,
    is_text,
    aggregate_per_column,
    value_histogram,
)
from askhouse.sources.scratch import materialize

_TEXT_TYPES = ("bigint", "double", "boolean")


@dataclass(frozen=True)
class SuggestionRules:
    """Thresholds that determine when each suggestion rule applies.

    ``complete``: the column has no nulls.
    ``completeness``: the non-null ratio is above ``least_completeness`` but below 1.
    ``non_negative``: a numeric column has non-null values, all at least 0.
    ``unique``: there are no nulls, and estimated distinctness is at least ``least_distinctness``.
    ``typed``: a string column contains only integers, only decimal numbers or only booleans.
    ``allowed``: of at most ``max_categories`` distinct values, at most ``rare_percent`` occur once.
    ``mostly_allowed``: at most ``mostly_rare_percent`` occur once, and the most frequent values
    cover ``coverage_percent`` of the non-null rows without including every category.

    A suggested threshold is the lower bound of the observed ratio's confidence interval at
    ``z_score``, rounded down to two decimals, so that the next valid load also passes.
    """

    least_completeness: float = 0.2
    least_distinctness: float = 0.92
    max_categories: int = MAX_CATEGORIES
    rare_percent: int = 10
    mostly_rare_percent: int = 40
    coverage_percent: int = 90
    z_score: float = 1.96


DEFAULT_RULES = SuggestionRules()


def suggest(rows: DataFrame, rules: SuggestionRules = DEFAULT_RULES) -> DataFrame:
    """Return one suggestion per ``column_name`` and applicable ``rule`` for a flat table.

    ``code`` is an ``askhouse.operators.constraints`` call to paste into a check. Its arguments
    are also returned as ``threshold``, ``values`` and ``value_type`` for ``as_constraints``.
    """
    profile = materialize(aggregate_per_column(rows, _column_metrics), "profile")
    histogram = value_histogram(rows, rules.max_categories, profile)
    column_stats = profile.join(
        _find_categorical_columns(histogram, rules), "column_name", "left"
    )
    return column_stats.select(
        "column_name", F.inline(F.array_compact(F.array(*_build_suggestions(rules))))
    )


def as_constraints(suggestions: DataFrame) -> list[Constraint]:
    """Convert the output of ``suggest`` to constraints, ordered by column and rule."""
    result = []
    for row in sorted(
        suggestions.collect(), key=lambda row: (row.column_name, row.rule)
    ):
        args = [row["values"], row.value_type, row.threshold]
        factory = getattr(constraints, row.rule.removeprefix("mostly_"))
        result.append(
            factory(row.column_name, *[arg for arg in args if arg is not None])
        )
    return result


def _column_metrics(column: str, field: StructField) -> dict[str, str]:
    is_non_negative = "FALSE"
    value_type = "CAST(NULL AS STRING)"
    if isinstance(field.dataType, NumericType):
        is_non_negative = f"bool_and({column} >= 0 AND {column} < double('NaN'))"
    if is_text(field):
        cases = (
            f"WHEN bool_and({matches_type_pattern(column, t)}) THEN '{t}'"
            for t in _TEXT_TYPES
        )
        value_type = f"CASE {' '.join(cases)} END"
    return {
        "distinct_estimate": distinct_estimate(column),
        "is_non_negative": is_non_negative,
        "text_type": value_type,
    }


def _find_categorical_columns(
    histogram: DataFrame, rules: SuggestionRules
) -> DataFrame:
    """Return one row per categorical column, with its values sorted by descending frequency."""
    column_window = Window.partitionBy("column_name")
    count = F.col("row_count")
    preceding_count = F.sum(count).over(column_window.orderBy("value_rank")) - count
    is_common = (
        preceding_count * 100
        < F.sum(count).over(column_window) * rules.coverage_percent
    )
    ranked_values = F.sort_array(F.collect_list(F.struct("value_rank", "value_text")))
    return (
        histogram.withColumn("is_needed", is_common)
        .groupBy("column_name")
        .agg(
            ranked_values["value_text"].alias("categories"),
            F.count_if(count == 1).alias("rare_values"),
            F.count_if("is_needed").cast("int").alias("common_values"),
            F.sum(F.when(F.col("is_needed"), count)).alias("common_rows"),
        )
    )


def _build_suggestions(rules: SuggestionRules) -> list[Column]:
    row_count = F.col("row_count")
    non_null = F.col("non_null")
    categories = F.col("categories")
    completeness = F.try_divide(non_null, row_count)

    def lower_bound(ratio: Column) -> Column:
        return (
            F.floor(
                (ratio - rules.z_score * F.sqrt(ratio * (1 - ratio) / row_count)) * 100
            )
            / 100
        )

    def has_few_rare_values(max_percent: int) -> Column:
        return F.col("rare_values") * 100 <= F.array_size(categories) * max_percent

    is_distinct = F.col("distinct_estimate") >= rules.least_distinctness * row_count
    has_uncommon_values = F.col("common_values") < F.array_size(categories)
    return [
        F.when(non_null == row_count, _suggestion_struct("complete")),
        F.when(
            (completeness > rules.least_completeness) & (non_null < row_count),
            _suggestion_struct("completeness", threshold=lower_bound(completeness)),
        ),
        F.when(F.col("is_non_negative"), _suggestion_struct("non_negative")),
        F.when((non_null == row_count) & is_distinct, _suggestion_struct("unique")),
        F.when(
            F.col("text_type").isNotNull(),
            _suggestion_struct("typed", value_type=F.col("text_type")),
        ),
        F.when(
            has_few_rare_values(rules.rare_percent),
            _suggestion_struct("allowed", values=categories),
        ),
        F.when(
            has_few_rare_values(rules.mostly_rare_percent) & has_uncommon_values,
            _suggestion_struct(
                "mostly_allowed",
                values=F.slice(categories, 1, F.col("common_values")),
                threshold=lower_bound(F.try_divide("common_rows", non_null)),
            ),
        ),
    ]


def _suggestion_struct(
    rule: str,
    threshold: Column | None = None,
    values: Column | None = None,
    value_type: Column | None = None,
) -> Column:
    def to_string_literal(text: Column) -> Column:
        return F.regexp_extract(F.to_json(F.array(text)), r"(?s)^\[(.*)\]$", 1)

    arguments = [to_string_literal(F.col("column_name"))]
    if values is not None:
        arguments.append(F.to_json(values))
    if value_type is not None:
        arguments.append(to_string_literal(value_type))
    if threshold is not None:
        arguments.append(F.concat(F.lit("at_least="), threshold.cast("string")))
    code = F.format_string(
        f"{rule.removeprefix('mostly_')}(%s)", F.concat_ws(", ", *arguments)
    )
    return F.struct(
        F.lit(rule).alias("rule"),
        F.lit(threshold).cast("double").alias("threshold"),
        code.alias("code"),
        F.lit(values).cast("array<string>").alias("values"),
        F.lit(value_type).cast("string").alias("value_type"),
    )
