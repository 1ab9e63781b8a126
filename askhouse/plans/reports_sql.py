"""DuckDB reference queries for ``reports``, written without pre-aggregation."""

from askhouse.plans.ingest_sql import WITH_DUMP
from askhouse.plans.links_sql import POSTS_TAGS
from askhouse.plans.quality_sql import FAILED_CONSTRAINTS
from askhouse.plans.site_sql import WITH_SITE

POPULAR_TAGS = f"""
SELECT tag_name, count(*) AS post_count
FROM ({POSTS_TAGS}) JOIN posts ON id = post_id GROUP BY tag_name
"""

POPULAR_TAGS_IN_DUMP = f"{WITH_DUMP} {POPULAR_TAGS}"

ACTIVITY = """
SELECT coalesce(y, 'all') AS post_year, coalesce(t, 'all') AS post_type, count(*) AS post_count,
       count(DISTINCT owner_user_id) AS authors, count(closed_date) AS closed_posts,
       avg(score) AS mean_score
FROM (SELECT DISTINCT *, coalesce(year(creation_date)::VARCHAR, 'unknown') AS y,
             coalesce(post_type_id::VARCHAR, 'unknown') AS t FROM posts)
GROUP BY CUBE (y, t)
"""

UNANSWERED_QUESTIONS = f"""{WITH_SITE}
SELECT id, title, creation_date, view_count FROM questions q
WHERE closed_date IS NULL AND NOT EXISTS (FROM answers a WHERE a.parent_id = q.id)
"""

TAG_SUMMARY = f"""{WITH_SITE}
SELECT t.id AS tag_id, t.tag_name, count(p.id) AS post_count,
       coalesce(sum(score), 0)::BIGINT AS total_score, max(creation_date) AS last_used_at,
       (WITH posts AS (FROM single_posts), tags AS (FROM single_tags)
        SELECT count(*) FROM ({FAILED_CONSTRAINTS})) AS failed_constraints
FROM single_tags t LEFT JOIN single_posts p ON contains(p.tags, '<' || t.tag_name || '>')
GROUP BY t.id, t.tag_name
"""

POPULAR_TAGS_BY_DUMP_NAMES = f"""
SELECT tag_name AS TagName, post_count AS PostCount FROM ({POPULAR_TAGS})
"""
