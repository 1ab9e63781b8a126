"""Validation of not-null, unique key and foreign key constraints.

Parquet tables do not enforce these constraints, so each is checked by querying for violations.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from askhouse.definitions import ForeignKey, TableDefinition
from askhouse.functions.sql import literal, quoted
from askhouse.functions.text import fingerprint
from askhouse.operators.joins import lookup_join, union_all


class KeyViolationError(Exception):
    """Raised when rows violate constraints. ``violations`` maps each failed rule to a row count."""

    def __init__(self, table: str, violations: dict[str, int]) -> None:
        details = ", ".join(
            f"{rule} by {count} rows" for rule, count in sorted(violations.items())
        )
        super().__init__(f"The rows for table {table} would break {details}.")
        self.table = table
        self.violations = violations


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_name``, ``row_count`` and ``null_rows`` for each given column in one scan."""
    counts_sql = ", ".join(
        f"struct({literal(name)} AS column_name, count(*) AS row_count,"
        f" count_if({quoted(name)} IS NULL) AS null_rows)"
        for name in columns
    )
    return df.selectExpr(f"array({counts_sql}) AS counts").select(F.inline("counts"))


def key_counts(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return each key value with its ``row_count``, excluding keys that contain a null."""
    non_null_df = df.filter(_all_not_null(key_cols))
    return non_null_df.groupBy(*map(quoted, key_cols)).agg(
        F.count("*").alias("row_count")
    )


def group_sizes(
    df: DataFrame, key_cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count rows like ``key_counts``, but omit the key values to avoid shuffling long strings."""
    is_text = {
        field.name: isinstance(field.dataType, StringType) for field in df.schema
    }
    exprs = [
        fingerprint(quoted(name)) if is_text.get(name) else quoted(name)
        for name in key_cols
    ]
    return (
        df.filter(_all_not_null(key_cols))
        .groupBy(
            *by,
            *[F.expr(f"{expr} AS _key_{index}") for index, expr in enumerate(exprs)],
        )
        .agg(F.count("*").alias("row_count"))
        .select(*by, "row_count")
    )


def key_uniqueness(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return one row of uniqueness metrics for a candidate key."""
    return group_sizes(df, key_cols).selectExpr(
        "coalesce(sum(row_count), 0) AS key_rows",
        "count(*) AS distinct_values",
        "count_if(row_count = 1) AS single_values",
        "coalesce(max(row_count), 0) AS largest_group",
        "try_divide(count_if(row_count = 1), sum(row_count)) AS uniqueness",
    )


def unique_key_violations(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``row_count``. Keys that contain a null are ignored."""
    return key_counts(df, key_cols).filter("row_count > 1")


def primary_key_violations(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return keys that are duplicated or contain a null, with their ``row_count``."""
    counts_df = df.groupBy(*map(quoted, key_cols)).agg(F.count("*").alias("row_count"))
    return counts_df.filter(f"row_count > 1 OR NOT ({_all_not_null(key_cols)})")


def foreign_key_violations(
    child_df: DataFrame, key: ForeignKey, parent_df: DataFrame
) -> DataFrame:
    """Return each orphaned foreign key as ``missing_id``, with its ``child_rows`` count."""
    referenced_ids = key_counts(child_df, [key.column]).toDF("missing_id", "child_rows")
    parent_ids = parent_df.select(
        F.col(quoted(key.parent_column)).alias("missing_id")
    ).distinct()
    return referenced_ids.join(parent_ids, "missing_id", "left_anti")


def append_conflicts(
    stored: DataFrame, batch: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the batch keys that would be duplicated after an append.

    The result has the key columns, ``stored_rows`` and ``batch_rows``. Only the key columns of the
    stored table are read, and they aren't shuffled if the batch keys fit in a broadcast.
    """
    key_struct = F.struct(*map(quoted, key_cols)).alias("_key")
    batch_keys = key_counts(batch, key_cols).select(
        key_struct, F.col("row_count").alias("batch_rows")
    )
    existing_keys = lookup_join(
        stored.select(key_struct), batch_keys.select("_key"), "_key", "left_semi"
    )
    return (
        union_all([batch_keys, existing_keys.withColumn("stored_rows", F.lit(1))])
        .groupBy("_key")
        .agg(
            F.count("stored_rows").alias("stored_rows"),
            F.sum("batch_rows").alias("batch_rows"),
        )
        .filter("stored_rows + batch_rows > 1")
        .select("_key.*", "stored_rows", "batch_rows")
    )


def count_invalid_rows(
    table: TableDefinition, batch: DataFrame, stored: DataFrame
) -> DataFrame:
    """Return one row with the size of an append batch (``offered_rows``) and its violation counts.

    ``incomplete_rows`` counts rows with a null in a required column. ``clashing_rows`` counts rows
    that share any key with a stored row or another row in the batch.
    """
    is_complete = F.expr(_all_not_null(table.required) or "TRUE").alias("_is_complete")
    key_structs = {
        f"_key_{n}": F.struct(*map(quoted, key)) for n, key in enumerate(table.keys)
    }
    flagged_df = batch.select(
        is_complete, *[expr.alias(name) for name, expr in key_structs.items()]
    )
    has_conflict = F.lit(False)
    for name, key in zip(key_structs, table.keys):
        conflicts_df = append_conflicts(stored, batch, key).select(
            key_structs[name], F.lit(True)
        )
        flagged_df = lookup_join(
            flagged_df, conflicts_df.toDF(name, f"{name}_clashes"), name, "left"
        )
        has_conflict |= F.col(f"{name}_clashes")
    return flagged_df.agg(
        F.count("*").alias("offered_rows"),
        F.count_if(~F.col("_is_complete")).alias("incomplete_rows"),
        F.count_if(has_conflict).alias("clashing_rows"),
    )


def enforce_keys(
    table: TableDefinition, df: DataFrame, stored: DataFrame | None = None
) -> None:
    """Raise KeyViolationError if a required column has nulls or any key has duplicates.

    If ``stored`` is given, ``df`` is validated as an append to it.
    """
    summaries = []
    if table.required:
        summaries.append(
            null_counts(df, table.required).selectExpr(
                "concat('not_null(', column_name, ')') AS rule",
                "null_rows AS offending_rows",
            )
        )
    for key in table.keys:
        if stored is None:
            duplicates_df = unique_key_violations(df, key).select("row_count")
        else:
            duplicates_df = append_conflicts(stored, df, key).selectExpr(
                "batch_rows AS row_count"
            )
        summaries.append(
            _summarize_violations(
                f"unique({','.join(key)})", duplicates_df, "row_count"
            )
        )
    _raise_on_violations(table, summaries)


def enforce_foreign_keys(table: TableDefinition, tables: dict[str, DataFrame]) -> None:
    """Raise KeyViolationError if any row references a parent row missing from ``tables``."""
    summaries = []
    for key in table.foreign_keys:
        orphans_df = foreign_key_violations(
            tables[table.name], key, tables[key.parent_table]
        )
        summaries.append(
            _summarize_violations(
                f"foreign_key({key.column})", orphans_df, "child_rows"
            )
        )
    _raise_on_violations(table, summaries)


def _summarize_violations(
    rule: str, violations: DataFrame, count_col: str
) -> DataFrame:
    return violations.selectExpr(
        f"{literal(rule)} AS rule", f"sum({count_col}) AS offending_rows"
    )


def _raise_on_violations(table: TableDefinition, summaries: list[DataFrame]) -> None:
    violations = (
        union_all(summaries).filter("offending_rows > 0").collect() if summaries else []
    )
    if violations:
        raise KeyViolationError(
            table.name, {row.rule: row.offending_rows for row in violations}
        )


def _all_not_null(columns: Sequence[str]) -> str:
    return " AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns)
