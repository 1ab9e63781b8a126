"""Deduplication and diffing for tables with duplicate or versioned records.

Versions are ranked by a list of columns in descending order, with nulls last.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from askhouse.functions.sql import literal, quoted
from askhouse.functions.text import fingerprint
from askhouse.operators.joins import fits_broadcast, lookup_join
from askhouse.operators.keys import unique_key_violations
from askhouse.operators.ranking import top_per_group
from askhouse.sources.scratch import materialize


def drop_exact_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a wide table in which rows with the same key are exact duplicates.

    Keys are counted first. If few are duplicated, only their rows are shuffled. For narrow
    rows a plain ``dropDuplicates`` is cheaper.
    """
    duplicate_keys = materialize(
        unique_key_violations(df, [key]).select(key), "repeated-keys"
    )
    if not fits_broadcast(duplicate_keys):
        return deduplicate_wide_rows(df, key)
    unique_df = lookup_join(df, duplicate_keys, key, "left_anti")
    duplicates_df = lookup_join(df, duplicate_keys, key, "left_semi")
    return unique_df.unionByName(deduplicate_wide_rows(duplicates_df, key)).select(
        *map(quoted, df.columns)
    )


def deduplicate_wide_rows(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate wide rows by key, avoiding the per-column aggregation of ``dropDuplicates``."""
    return get_latest_versions(df, key, [key])


def get_latest_versions(
    versions: DataFrame, key: str, rank_by: Sequence[str]
) -> DataFrame:
    """Return the highest-ranking row for each key."""
    order = [F.desc_nulls_last(column) for column in rank_by]
    return top_per_group(versions, [key], order, 1, place="_place").drop("_place")


def filter_newer_versions(
    incoming: DataFrame, existing: DataFrame, key: str, rank_by: Sequence[str]
) -> DataFrame:
    """Return incoming rows that have a new key or outrank every existing row for their key.

    Assumes one incoming row and few existing rows per key. Only the key and ranking columns of
    ``existing`` are read.
    """
    rank = F.struct(*rank_by)
    stale = (
        existing.select(key, rank.alias("_stored"))
        .join(incoming.select(key, rank.alias("_arriving")), key)
        .filter("_stored >= _arriving")
    )
    return incoming.join(stale.select(key), key, "left_anti")


def diff_tables(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Return the keys whose rows differ between two tables, each with one row per key.

    ``change_type`` is added, removed or changed, and ``changed_columns`` lists the columns that
    differ in a changed row. Comparisons are null-safe. Long strings are compared by fingerprint.
    """
    fields = [field for field in old.schema if field.name != key]
    values_sql = ", ".join(
        f"{fingerprint(quoted(f.name)) if isinstance(f.dataType, StringType) else quoted(f.name)}"
        f" AS {quoted(f.name)}"
        for f in fields
    )
    changed_columns_sql = "".join(
        f", IF(_old.{quoted(f.name)} <=> _new.{quoted(f.name)}, NULL, {literal(f.name)})"
        for f in fields
    )
    return (
        old.selectExpr(key, f"struct({values_sql}) AS _old")
        .join(new.selectExpr(key, f"struct({values_sql}) AS _new"), key, "full")
        .filter("NOT (_old <=> _new)")
        .selectExpr(
            key,
            "CASE WHEN _old IS NULL THEN 'added' WHEN _new IS NULL THEN 'removed'"
            " ELSE 'changed' END AS change_type",
            f"IF(_old IS NULL OR _new IS NULL, '', concat_ws(','{changed_columns_sql})) AS changed_columns",
        )
    )


def diff_row_sets(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return distinct rows found in only one table; ``is_deleted`` flags those only in ``old``."""
    return (
        old.withColumn("_is_old", F.lit(True))
        .unionByName(new.withColumn("_is_old", F.lit(False)))
        .groupBy(old.columns)
        .agg(
            F.bool_and("_is_old").alias("is_deleted"),
            F.bool_or("_is_old").alias("_was_there"),
        )
        .filter("is_deleted = _was_there")
        .drop("_was_there")
    )
