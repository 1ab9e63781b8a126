"""DuckDB queries that compute each streaming job's expected result from the full feed."""

from askhouse.plans.ingest_sql import DELIVERED_RECORDS
from askhouse.plans.merging_sql import CURRENT_POST_VERSIONS
from askhouse.plans.quality_sql import IS_INVALID_POST
from askhouse.plans.site_sql import WITH_SITE

INGESTED_RECORDS = f"""
SELECT file_id, if(corrupt_record IS NULL, 'staged', 'quarantine') AS destination, id,
       last_activity_date, score, corrupt_record AS raw_line
FROM ({DELIVERED_RECORDS})
"""

UPDATE_LOG = """
SELECT DISTINCT update_id, id, arrived_at, is_deleted, last_activity_date,
       (arrived_at > last_activity_date + INTERVAL 24 HOUR) IS TRUE AS is_late
FROM post_updates
"""

UPSERTED_POSTS = f"""{WITH_SITE}
SELECT id, update_id, last_activity_date, score,
       coalesce(string_agg(tag_name, ',' ORDER BY tag_name), '') AS tag_names
FROM ({CURRENT_POST_VERSIONS}) LEFT JOIN names ON contains(tags, '<' || tag_name || '>')
GROUP BY ALL
"""

TAG_COUNTS = f"""{WITH_SITE}
SELECT tag_name, count(*) FILTER (is_initial) AS initial_count,
       count(*) FILTER (NOT is_initial) AS post_count
FROM (SELECT tags, true AS is_initial FROM single_posts
      UNION ALL SELECT tags, false {CURRENT_POST_VERSIONS})
JOIN names ON contains(tags, '<' || tag_name || '>') GROUP BY tag_name
"""

DAILY_CHECKS = f"""
SELECT last_activity_date::DATE AS activity_day, count(*) AS updates,
       count(*) FILTER ({IS_INVALID_POST}) AS bad_rows,
       count(owner_user_id) / count(*) AS owner_completeness,
       if(bad_rows = 0 AND owner_completeness >= 0.98, 'Success', 'Warning') AS check_status
FROM (SELECT DISTINCT * FROM post_updates)
WHERE arrived_at <= last_activity_date + INTERVAL 168 HOUR GROUP BY activity_day
"""

EXCLUDED_UPDATES = """
SELECT DISTINCT * FROM post_updates
WHERE last_activity_date IS NULL OR arrived_at > last_activity_date + INTERVAL 168 HOUR
"""

QUICK_ANSWERS = """
SELECT q.id AS question_id, a.id AS answer_id,
       min(date_diff('microsecond', q.creation_date, a.creation_date)) // 1000000 AS wait_seconds
FROM post_updates q JOIN post_updates a
    ON a.parent_id = q.id
    AND a.creation_date BETWEEN q.creation_date AND q.creation_date + INTERVAL 24 HOUR
WHERE q.post_type_id = 1 AND a.post_type_id = 2 AND NOT q.is_deleted AND NOT a.is_deleted
GROUP BY ALL
"""
