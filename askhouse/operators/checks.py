"""Run data-quality checks and report the result of each constraint.

All constraints in a check share one aggregation over the table. Only uniqueness constraints need
a shuffle, which is limited to their key columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askhouse.functions.sql import literal
from askhouse.operators.constraints import SIZE, UNIQUE, Check, Constraint
from askhouse.operators.joins import union_all
from askhouse.operators.keys import group_sizes

SUCCESS = "Success"
FAILURE = "Failure"

# The columns of a stored report.
SUMMARY_COLUMNS = (
    "check_name",
    "check_level",
    "check_status",
    "constraint_name",
    "constraint_status",
    "constraint_message",
)


def run_check(df: DataFrame, check: Check, by: Sequence[str] = ()) -> DataFrame:
    """Run a check and return one report row per constraint, optionally per ``by`` group.

    The report contains ``SUMMARY_COLUMNS`` plus ``metric``, ``required``, ``offending_rows`` and
    ``row_count``. A ratio computed over zero rows is null and fails its constraint.
    """
    return build_check_report(compute_check_counts(df, check, by), check, by)


def compute_check_counts(
    df: DataFrame, check: Check, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the counts needed for a check's metrics, with one row per group.

    Columns: ``by``, ``row_count``, ``passing_<i>`` for the i-th constraint (except size
    constraints), and ``keyed_<i>`` for uniqueness constraints (rows with no nulls in the key).
    """
    counts = [compute_condition_counts(df, check, by)]
    for index, constraint in enumerate(check.constraints):
        if constraint.kind == UNIQUE:
            counts.append(
                group_sizes(df, constraint.columns, by)
                .groupBy(*by)
                .agg(
                    F.expr(f"count_if(row_count = 1) AS passing_{index}"),
                    F.expr(f"sum(row_count) AS keyed_{index}"),
                )
            )
    return counts[0] if len(counts) == 1 else merge_check_counts(counts, by)


def compute_condition_counts(
    df: DataFrame, check: Check, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the row-level counts for ``compute_check_counts``: all except uniqueness."""
    passing_counts = [
        F.expr(f"count_if({constraint.condition}) AS passing_{index}")
        for index, constraint in enumerate(check.constraints)
        if constraint.condition
    ]
    return df.groupBy(*by).agg(F.count("*").alias("row_count"), *passing_counts)


def merge_check_counts(
    partial_counts: Sequence[DataFrame], by: Sequence[str] = ()
) -> DataFrame:
    """Sum counts by group and column name, treating missing counts as 0."""
    combined = union_all(partial_counts)
    columns = [name for name in combined.columns if name not in by]
    return combined.groupBy(*by).agg(
        *[F.expr(f"coalesce(sum({c}), 0) AS {c}") for c in columns]
    )


def build_check_report(
    counts: DataFrame, check: Check, by: Sequence[str] = ()
) -> DataFrame:
    """Build the ``run_check`` report from the output of ``compute_check_counts``."""
    constraints = check.constraints
    counts_sql = ", ".join(
        _counts(index, constraint) for index, constraint in enumerate(constraints)
    )
    constraints_sql = ", ".join(map(_constraint_struct_sql, constraints))
    metrics_sql = """transform(counts, counted -> IF(counted.considered IS NULL,
        double(counted.passing), try_divide(counted.passing, counted.considered)))"""

    def evaluate_metric(metric: Column, index: Column) -> Column:
        passed = metric >= F.get("declared", index)["required"]
        for position, constraint in enumerate(constraints):
            if constraint.assertion:
                passed = F.when(
                    index == position, constraint.assertion(metric)
                ).otherwise(passed)
        return passed.eqNullSafe(True)

    metric_text = "coalesce(string(metric), 'nothing, as there are no rows to measure')"
    threshold_text = (
        "coalesce(concat('; at least ', string(required), ' is required'), '')"
    )
    return (
        counts.selectExpr(*by, "row_count", f"array({counts_sql}) AS counts")
        .selectExpr(
            "*", f"array({constraints_sql}) AS declared", f"{metrics_sql} AS metrics"
        )
        .withColumn("verdicts", F.transform("metrics", evaluate_metric))
        .selectExpr("*", "posexplode(verdicts) AS (index, passed)")
        .selectExpr(
            "*", "declared[index].required AS required", "metrics[index] AS metric"
        )
        .selectExpr(
            *by,
            f"{literal(check.name)} AS check_name",
            f"{literal(check.level)} AS check_level",
            f"IF(array_min(verdicts), '{SUCCESS}', {literal(check.level)}) AS check_status",
            "declared[index].name AS constraint_name",
            f"IF(passed, '{SUCCESS}', '{FAILURE}') AS constraint_status",
            f"IF(passed, '', trim(concat('Measured ', {metric_text}, {threshold_text}, '. ',"
            " declared[index].hint))) AS constraint_message",
            "metric",
            "required",
            "counts[index].considered - counts[index].passing AS offending_rows",
            "row_count",
        )
    )


def _counts(index: int, constraint: Constraint) -> str:
    """Return the SQL struct holding a constraint's ``passing`` and ``considered`` counts.

    The metric is ``passing / considered``, or just ``passing`` if ``considered`` is null.
    """
    if constraint.kind == SIZE:
        return "struct(row_count AS passing, bigint(NULL) AS considered)"
    denominator = f"keyed_{index}" if constraint.kind == UNIQUE else "row_count"
    return f"struct(passing_{index} AS passing, {denominator} AS considered)"


def _constraint_struct_sql(constraint: Constraint) -> str:
    threshold = (
        "NULL" if constraint.required is None else f"{float(constraint.required)!r}D"
    )
    name = literal(constraint.name)
    hint = literal(constraint.hint)
    return f"struct({name} AS name, double({threshold}) AS required, {hint} AS hint)"


def filter_failures(report: DataFrame) -> DataFrame:
    """Return the report rows that did not succeed, including those with a null status."""
    return report.filter(~F.col("constraint_status").eqNullSafe(SUCCESS))


def violated_constraints(check: Check) -> Column:
    """Return the sorted, comma-separated names of the row-level constraints a row violates."""
    row_constraints = sorted(
        (c for c in check.constraints if c.binds_every_row), key=lambda c: c.name
    )
    names_sql = "".join(
        f", IF({c.condition}, NULL, {literal(c.name)})" for c in row_constraints
    )
    return F.expr(f"concat_ws(','{names_sql})")


def is_invalid_row(check: Check) -> Column:
    """Return whether a row violates any row-level constraint."""
    conditions = [f"({c.condition})" for c in check.constraints if c.binds_every_row]
    return F.expr(f"NOT ({' AND '.join(conditions) or 'TRUE'})")
