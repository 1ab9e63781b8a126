"""DuckDB reference queries for ``quality``, using one scan per constraint."""

from askhouse.plans.links_sql import POSTS_TAGS

_COMPLETE = (
    "id body last_activity_date post_type_id score comment_count content_license"
)
_COUNTERS = "id accepted_answer_id answer_count parent_id view_count comment_count favorite_count"


def _null_predicates(kind: str, columns: str) -> dict[str, str]:
    return {f"{kind}({column})": f"{column} IS NULL" for column in columns.split()}


def _negative_predicates(columns: str) -> dict[str, str]:
    return {f"non_negative({c})": f"({c} < 0 OR isnan({c}))" for c in columns.split()}


# Row-level constraints on posts, each mapped to the predicate that detects a violation.
_POST_VIOLATIONS = {
    **_null_predicates("complete", _COMPLETE),
    **_negative_predicates(_COUNTERS),
    "allowed(post_type_id)": "post_type_id NOT IN (1, 2, 4, 5, 6, 7)",
    "allowed(content_license)": "content_license NOT IN ('CC BY-SA 3.0', 'CC BY-SA 4.0')",
}
IS_INVALID_POST = f"coalesce({' OR '.join(_POST_VIOLATIONS.values())}, false)"


def _size(minimum_rows: int) -> list[str]:
    return [
        f"'size', count(*)::DOUBLE, {minimum_rows}::DOUBLE, NULL::BIGINT FROM checked"
    ]


def _compliance_metrics(
    violation_predicates: dict[str, str], threshold: float = 1
) -> list[str]:
    return [
        f"'{name}', (count(*) - count_if({predicate} IS TRUE)) / nullif(count(*), 0),"
        f" {threshold}::DOUBLE, count(*) FILTER ({predicate}) FROM checked"
        for name, predicate in violation_predicates.items()
    ]


def _uniqueness_metrics(column: str, within: str = "") -> list[str]:
    return [
        f"'unique({column})', count_if(copies = 1) / nullif(count({column}), 0), 1::DOUBLE,"
        f" count(*) FILTER (copies > 1) FROM (SELECT *, count({column})"
        f" OVER (PARTITION BY {within}{column}) AS copies FROM checked)"
    ]


def _report(
    check_name: str, level: str, source_sql: str, metric_queries: list[str]
) -> str:
    return f"""
    SELECT '{check_name}' AS check_name, '{level}' AS check_level, *,
           if(metric >= required, 'Success', 'Failure') AS constraint_status,
           if(bool_and((metric >= required) IS TRUE) OVER (), 'Success', '{level}') AS check_status
    FROM (WITH checked AS MATERIALIZED ({source_sql}) SELECT {" UNION ALL SELECT ".join(metric_queries)})
        AS measured(constraint_name, metric, required, offending_rows)"""


_POST_COMPLIANCE_METRICS = (
    _compliance_metrics(_POST_VIOLATIONS)
    + _compliance_metrics(
        _null_predicates("completeness", "answer_count title view_count tags"), 0.44
    )
    + _compliance_metrics(_null_predicates("completeness", "parent_id"), 0.45)
    + _compliance_metrics(_null_predicates("completeness", "last_editor_user_id"), 0.58)
    + _compliance_metrics(_null_predicates("completeness", "last_edit_date"), 0.59)
    + _compliance_metrics(_null_predicates("completeness", "owner_user_id"), 0.98)
)
_POSTS = _report(
    "Posts Check",
    "Warning",
    "FROM posts",
    _size(20000) + _uniqueness_metrics("id") + _POST_COMPLIANCE_METRICS,
)
_TAGS = _report(
    "Tags Check",
    "Warning",
    "FROM tags",
    _size(900)
    + _uniqueness_metrics("id")
    + _uniqueness_metrics("tag_name")
    + _compliance_metrics(_null_predicates("complete", "id tag_name tag_count"))
    + _compliance_metrics(
        _null_predicates("completeness", "excerpt_post_id wiki_post_id"), 0.77
    )
    + _compliance_metrics(
        _negative_predicates("id excerpt_post_id wiki_post_id tag_count")
    ),
)
_LINKS = _report(
    "Posts Tags Check",
    "Warning",
    POSTS_TAGS,
    _size(30000)
    + _compliance_metrics(
        _null_predicates("complete", "post_id tag_id tag_name")
        | _negative_predicates("post_id tag_id")
    ),
)
_ORDERS = _report(
    "Orders Check",
    "Warning",
    "FROM orders",
    _size(1000)
    + _uniqueness_metrics("o_orderkey")
    + _compliance_metrics(
        _null_predicates("complete", "o_orderdate")
        | _negative_predicates("o_totalprice")
    )
    + _compliance_metrics(
        {"allowed(o_orderstatus)": "o_orderstatus NOT IN ('F', 'O', 'P')"}
    ),
)
_LINES = _report(
    "Lines Check",
    "Error",
    "FROM lineitem",
    _uniqueness_metrics("l_orderkey")
    + _compliance_metrics(_null_predicates("completeness", "l_partkey"), 0.98)
    + _compliance_metrics(_negative_predicates("l_discount"))
    + _compliance_metrics(
        {"allowed(l_linenumber)": "l_linenumber NOT IN (1, 2, 3)"}, 0.3
    ),
)

_METRICS = "constraint_name, metric, constraint_status, check_status"

SITE_REPORT = f"{_POSTS} UNION ALL {_TAGS} UNION ALL {_LINKS}"
POSTS_METRICS = f"SELECT {_METRICS} FROM ({_POSTS})"
TAGS_METRICS = f"SELECT {_METRICS} FROM ({_TAGS})"
LINKS_METRICS = f"SELECT {_METRICS} FROM ({_LINKS})"
ORDER_METRICS = (
    f"SELECT check_name, check_level, {_METRICS} FROM ({_ORDERS} UNION ALL {_LINES})"
)

# The stored check results, excluding messages.
CHECK_STATUSES = f"""
SELECT check_name, check_level, check_status, constraint_name, constraint_status
FROM ({SITE_REPORT})
"""

FAILED_CONSTRAINTS = f"""
SELECT check_name, constraint_name, metric, required, offending_rows
FROM ({SITE_REPORT}) WHERE constraint_status = 'Failure'
"""

_MONTHLY_MEASURES = " UNION ALL ".join(
    f"SELECT month, count(*), {metric_query} GROUP BY month"
    for metric_query in _uniqueness_metrics("id", within="month, ")
    + _POST_COMPLIANCE_METRICS
)
MONTHLY_METRICS = f"""
WITH checked AS (
    SELECT *, coalesce(strftime(creation_date, '%Y-%m'), 'unknown') AS month FROM posts
)
SELECT month, constraint_name, row_count, metric,
       if(metric >= required, 'Success', 'Failure') AS constraint_status
FROM ({_MONTHLY_MEASURES}) AS measured(month, row_count, constraint_name, metric, required)
"""

_REASONS = ", ".join(
    f"if({predicate}, '{name}', NULL)"
    for name, predicate in sorted(_POST_VIOLATIONS.items())
)
POST_DESTINATIONS = f"""
SELECT id, count(*) AS copies, any_value(concat_ws(',', {_REASONS})) AS reasons,
       if(reasons = '', 'clean', 'quarantine') AS destination
FROM posts GROUP BY id
"""
