"""DuckDB reference query for ``inserts``, tracking only the key columns of each table."""

_CANDIDATE_CTES = """
WITH single_posts AS (SELECT DISTINCT * FROM posts),
complete_tags AS (SELECT DISTINCT * FROM tags WHERE tag_name NOT NULL AND tag_count NOT NULL),
nothing AS (SELECT '' AS a, '' AS b LIMIT 0),
offer_1 AS (SELECT id::TEXT AS a, a AS b, {complete} AS complete FROM single_posts),
offer_2 AS (FROM offer_1 WHERE complete),
offer_3 AS (
    SELECT DISTINCT id::TEXT AS a, a AS b, true AS complete
    FROM post_updates WHERE NOT is_deleted AND {complete}
),
offer_5 AS (SELECT id::TEXT AS a, tag_name AS b, true AS complete FROM complete_tags),
offer_6 AS (
    SELECT min(id)::TEXT AS a, tag_name AS b, true AS complete FROM complete_tags GROUP BY b
),
offer_7 AS (
    SELECT p.id || ' ' || t.id AS a, a AS b, true AS complete
    FROM posts p JOIN tags t ON contains(p.tags, '<' || t.tag_name || '>')
),
offer_8 AS (SELECT DISTINCT * FROM offer_7)""".format(
    complete="post_type_id NOT NULL AND score NOT NULL AND body NOT NULL"
    " AND last_activity_date NOT NULL AND comment_count NOT NULL AND content_license NOT NULL"
)


def _insert_result_ctes(statement_no: int, existing_cte: str) -> str:
    return f""",
verdict_{statement_no} AS MATERIALIZED (
    SELECT {statement_no} AS statement_no, count(*) AS offered_rows,
           count(*) FILTER (NOT complete) AS incomplete_rows,
           count(*) FILTER (clashes) AS clashing_rows,
           incomplete_rows + clashing_rows = 0 AS accepted
    FROM (SELECT complete,
                 count(*) OVER (PARTITION BY a) > 1 OR count(*) OVER (PARTITION BY b) > 1 AS clashes
          FROM (FROM offer_{statement_no} UNION ALL BY NAME FROM {existing_cte}))
    WHERE complete NOT NULL
),
after_{statement_no} AS MATERIALIZED (
    FROM {existing_cte}
    UNION ALL SELECT a, b FROM offer_{statement_no} WHERE (SELECT accepted FROM verdict_{statement_no})
)"""


INSERT_RESULTS = "".join(
    [
        _CANDIDATE_CTES,
        _insert_result_ctes(1, "nothing"),
        _insert_result_ctes(2, "after_1"),
        _insert_result_ctes(3, "after_2"),
        ", offer_4 AS (FROM offer_3 ANTI JOIN after_3 USING (a))",
        _insert_result_ctes(4, "after_3"),
        _insert_result_ctes(5, "nothing"),
        _insert_result_ctes(6, "after_5"),
        _insert_result_ctes(7, "nothing"),
        _insert_result_ctes(8, "after_7"),
        " UNION ALL ".join(
            f" SELECT *, (SELECT count(*) FROM after_{statement_no}) AS rows_after FROM verdict_{statement_no}"
            for statement_no in range(1, 9)
        ),
    ]
)
