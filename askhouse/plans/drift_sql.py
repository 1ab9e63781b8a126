"""DuckDB reference query for ``drift``. It compares the distributions at every value."""

DAILY_DISTANCES = """
WITH sides AS (
    SELECT DISTINCT * FROM posts
    UNION ALL BY NAME
    SELECT DISTINCT *, arrived_at::DATE AS day FROM post_updates WHERE NOT is_deleted
), measured AS (
    SELECT day,
           unnest(['score', 'view_count', 'answer_count', 'comment_count', 'favorite_count',
                   'body_length', 'post_type_id', 'content_license']) AS measure,
           unnest([score, view_count, answer_count, comment_count, favorite_count, length(body),
                   post_type_id]::TEXT[] || [content_license]) AS value
    FROM sides
), counts AS (
    SELECT load_day, measure, value, count(value) FILTER (day IS NULL) AS before,
           count(value) FILTER (day IS NOT NULL) AS now
    FROM (SELECT DISTINCT day AS load_day FROM sides WHERE day IS NOT NULL)
    JOIN measured ON coalesce(day, load_day) = load_day
    GROUP BY ALL
), gaps AS (
    SELECT *, abs(IF(measure IN ('post_type_id', 'content_license'),
        before / sum(before) OVER side - now / sum(now) OVER side,
        sum(before) OVER up_to / sum(before) OVER side - sum(now) OVER up_to / sum(now) OVER side
    )) AS gap
    FROM counts
    WINDOW side AS (PARTITION BY load_day, measure),
           up_to AS (PARTITION BY load_day, measure ORDER BY try_cast(value AS BIGINT))
)
SELECT load_day, measure, sum(before)::BIGINT AS baseline_values, sum(now)::BIGINT AS day_values,
       IF(sum(before) > 0 AND sum(now) > 0, max(gap), NULL) AS distance
FROM gaps GROUP BY load_day, measure
"""
