"""DuckDB reference queries for ``tag_usage``."""

from string import ascii_lowercase, ascii_uppercase

from askhouse.plans.site_sql import WITH_SITE

POSTS_WITH_TAGS = f"""{WITH_SITE}
SELECT p.id AS post_id, t.id AS tag_id, post_type_id, title, score, creation_date, tag_name,
       tag_count, wiki_post_id
FROM single_posts p JOIN single_tags t ON contains(p.tags, '<' || tag_name || '>')
"""

TAG_COUNT_AUDIT = f"""{WITH_SITE}
SELECT t.id AS tag_id, tag_name, tag_count, count(p.id) AS linked_posts,
       linked_posts - tag_count AS difference, (difference = 0) IS TRUE AS agrees
FROM single_tags t LEFT JOIN post_tags p USING (tag_name) GROUP BY t.id, tag_name, tag_count
"""

_NORMALIZE_NAME = f"trim(' ').translate('{ascii_uppercase}', '{ascii_lowercase}')"
UNKNOWN_TOKENS = f"""{WITH_SITE}
SELECT token, count(DISTINCT id) AS post_count, min(id) AS first_post_id,
       (SELECT min(tag_name) FROM names WHERE tag_name.{_NORMALIZE_NAME} = token.{_NORMALIZE_NAME}) AS likely_tag
FROM (SELECT id, unnest(regexp_extract_all(tags, '<([^<>]*)>', 1)) AS token FROM posts)
WHERE token NOT IN (FROM names) GROUP BY token
"""

TITLE_MENTIONS = f"""{WITH_SITE}
SELECT id AS post_id, tag_name, strpos(title, tag_name)::INT AS first_position,
       contains(tags, '<' || tag_name || '>') IS TRUE AS is_tagged
FROM single_posts JOIN names ON tag_name != '' AND contains(title, tag_name)
"""

MONTHLY_TREND = f"""{WITH_SITE},
dated AS (
    SELECT id, date_trunc('month', creation_date) AS began FROM questions WHERE began IS NOT NULL
),
counts AS (SELECT tag_name, began, count(*) AS n FROM dated JOIN post_tags USING (id) GROUP BY ALL)
SELECT tag_name, strftime(began, '%Y-%m') AS month, n AS questions,
       n / (SELECT count(*) FROM dated WHERE dated.began = c.began) AS share,
       n - coalesce((SELECT n FROM counts b WHERE b.tag_name = c.tag_name
                     AND b.began = c.began - INTERVAL 1 MONTH), 0) AS monthly_change,
       (sum(n) OVER (PARTITION BY tag_name ORDER BY began))::BIGINT AS running_total
FROM counts c
"""

TOP_QUESTIONS = f"""{WITH_SITE}
SELECT tag_name, (row_number() OVER (
           PARTITION BY tag_name ORDER BY score DESC NULLS LAST, view_count DESC NULLS LAST, id
       ))::INT AS place, id AS post_id, title, score, view_count
FROM questions JOIN post_tags USING (id) QUALIFY place <= 10
"""
