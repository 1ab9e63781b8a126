"""DuckDB reference queries for the exact results in ``profiles``, using one scan per column."""

from askhouse.model import POSTS, TAGS

_COLUMNS = [
    (t.name, f.name, f.dataType.simpleString()) for t in (POSTS, TAGS) for f in t.schema
]
_POST_COLUMNS = [
    (column, data_type) for table, column, data_type in _COLUMNS if table == "posts"
]


def _profile_sql(table: str, column: str, data_type: str) -> str:
    numeric_expr = column if data_type == "bigint" else "NULL::BIGINT"
    length_expr = f"length({column})" if data_type == "string" else "NULL::BIGINT"
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count({column}) AS non_null, non_null / nullif(row_count, 0) AS completeness,
           count(DISTINCT {column}) AS distinct_values, min({numeric_expr}) AS min_value,
           max({numeric_expr}) AS max_value, avg({numeric_expr}) AS mean_value, stddev_pop({numeric_expr}) AS std_dev,
           min({length_expr}) AS min_length, max({length_expr}) AS max_length
    FROM {table}"""


def _verified_rules(column: str, data_type: str) -> str:
    completeness_sql = (
        f"(SELECT count({column}) / nullif(count(*), 0) FROM post_updates)"
    )
    rule_queries = [
        f"SELECT 'complete', 1::DOUBLE, {completeness_sql} FROM posts HAVING count({column}) = count(*)",
        f"""SELECT 'completeness', floor((p - 1.96 * sqrt(p * (1 - p) / n)) * 100) / 100, {completeness_sql}
            FROM (SELECT count(*) AS n, count({column}) / n AS p FROM posts)
            WHERE p > 0.2 AND p < 1""",
    ]
    if data_type == "bigint":
        rule_queries.append(f"""SELECT 'non_negative', 1, (
                    SELECT avg((coalesce({column}, 0) >= 0)::INT) FROM post_updates)
                FROM posts HAVING min({column}) >= 0""")
    if data_type in ("bigint", "string"):
        rule_queries.append(
            f"""SELECT 'allowed', 1, (
                    SELECT avg(({column} IS NULL
                                OR ({column} IN (SELECT {column} FROM posts)) IS TRUE)::INT)
                    FROM post_updates)
                FROM (SELECT count(*) AS copies FROM posts
                      WHERE {column} IS NOT NULL GROUP BY {column})
                HAVING count(*) BETWEEN 1 AND 120 AND count_if(copies = 1) * 10 <= count(*)"""
        )
    return f"""
    SELECT '{column}' AS column_name, *, (metric >= required) IS TRUE AS passed
    FROM ({" UNION ALL ".join(rule_queries)}) AS rules(rule, required, metric)"""


COLUMN_PROFILE = " UNION ALL ".join(_profile_sql(*column) for column in _COLUMNS)

VERIFIED_SUGGESTIONS = " UNION ALL ".join(
    _verified_rules(*column) for column in _POST_COLUMNS
)

VALUE_HISTOGRAMS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {column}::VARCHAR AS value_text,
               count(*) AS row_count, count(*) / (SELECT count(*) FROM {table}) AS share,
               (row_number() OVER (ORDER BY count(*) DESC, {column}::VARCHAR))::INT AS value_rank
        FROM {table} WHERE {column} IS NOT NULL GROUP BY {column} QUALIFY count(*) OVER () <= 120"""
    for table, column, data_type in _COLUMNS
    if data_type in ("bigint", "string")
)

COMPLETENESS_BY_POST_TYPE = " UNION ALL ".join(
    f"""SELECT coalesce(post_type_id::VARCHAR, 'unknown') AS post_type, '{column}' AS column_name,
               count(*) AS row_count, count({column}) AS non_null,
               count(*) FILTER ({column}::VARCHAR = '') AS empty_strings,
               non_null / row_count AS completeness
        FROM posts GROUP BY post_type"""
    for column, _ in _POST_COLUMNS
)
