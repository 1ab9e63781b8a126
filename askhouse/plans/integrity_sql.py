"""DuckDB reference queries for ``integrity``."""

from collections.abc import Iterable

from askhouse.plans.links_sql import POSTS_TAGS


def _union_all_sql(statements: Iterable[str]) -> str:
    return f"WITH posts_tags AS ({POSTS_TAGS}) " + " UNION ALL ".join(statements)


NULLS_IN_REQUIRED_COLUMNS = _union_all_sql(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
               count(*) - count({column}) AS null_rows, null_rows > 0 AS blocks_load FROM {table}"""
    for table, columns in {
        "posts": "post_type_id score body last_activity_date comment_count content_license",
        "tags": "tag_name tag_count",
        "posts_tags": "post_id tag_id tag_name",
    }.items()
    for column in columns.split()
)

DUPLICATE_IDS = _union_all_sql(
    f"""SELECT '{table}' AS table_name, id, count(*) AS row_count
        FROM {table} GROUP BY id HAVING count(*) > 1 OR id IS NULL"""
    for table in ("posts", "tags")
)

UNIQUE_KEY_VIOLATIONS = _union_all_sql(
    f"""SELECT '{table}({key})' AS key_name, {value_expr} AS key_value, count(*) AS row_count
        FROM {table} WHERE key_value IS NOT NULL GROUP BY key_value HAVING count(*) > 1"""
    for table, key, value_expr in (
        ("tags", "tag_name", "tag_name"),
        ("posts_tags", "post_id,tag_id", "post_id || ',' || tag_id"),
    )
)

FOREIGN_KEY_VIOLATIONS = _union_all_sql(
    f"""SELECT '{table}.{column}' AS foreign_key, {column} AS missing_id, count(*) AS child_rows
        FROM {table} WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT id FROM {parent})
        GROUP BY {column}"""
    for table, column, parent in (
        ("posts", "accepted_answer_id", "posts"),
        ("posts", "parent_id", "posts"),
        ("tags", "excerpt_post_id", "posts"),
        ("tags", "wiki_post_id", "posts"),
        ("posts_tags", "post_id", "posts"),
        ("posts_tags", "tag_id", "tags"),
    )
)

KEY_UNIQUENESS = _union_all_sql(
    f"""SELECT '{table}({key})' AS key_name, coalesce(sum(copies), 0)::BIGINT AS key_rows,
               count(*) AS distinct_values, count(*) FILTER (copies = 1) AS single_values,
               coalesce(max(copies), 0) AS largest_group,
               single_values / nullif(key_rows, 0) AS uniqueness
        FROM (SELECT count(*) AS copies FROM (SELECT {key} FROM {table})
              WHERE COLUMNS(*) IS NOT NULL GROUP BY {key})"""
    for table, keys in {
        "posts": "id title body owner_user_id,creation_date parent_id,owner_user_id",
        "tags": "id tag_name",
    }.items()
    for key in keys.split()
)

APPEND_CONFLICTS = _union_all_sql(
    f"""SELECT '{table}({key})' AS key_name, {key}::VARCHAR AS key_value,
               (SELECT count(DISTINCT id) FROM {table} s WHERE s.{key} = u.{key}) AS stored_rows,
               batch_rows
        FROM (SELECT {key}, count(DISTINCT update_id) AS batch_rows FROM {feed}
              WHERE NOT is_deleted AND {key} IS NOT NULL GROUP BY {key}) u
        WHERE stored_rows + batch_rows > 1"""
    for table, feed, key in (
        ("posts", "post_updates", "id"),
        ("tags", "tag_updates", "id"),
        ("tags", "tag_updates", "tag_name"),
    )
)
