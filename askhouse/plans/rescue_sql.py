"""DuckDB reference query for ``rescue``."""

from askhouse.plans.quality_sql import IS_INVALID_POST

ROW_LOAD_OUTCOMES = f"""
WITH RECURSIVE sound AS MATERIALIZED (FROM posts WHERE NOT {IS_INVALID_POST}),
links AS MATERIALIZED (SELECT id, unnest([parent_id, accepted_answer_id]) AS target FROM sound),
orphans(id) AS (
    SELECT id FROM links WHERE target IS NOT NULL AND target NOT IN (SELECT id FROM sound)
    UNION SELECT links.id FROM orphans JOIN links ON target = orphans.id
), judged_posts AS MATERIALIZED (
    SELECT DISTINCT id, tags, CASE WHEN {IS_INVALID_POST} THEN 'bad_row'
        WHEN id IN (FROM orphans) THEN 'orphan' ELSE 'published' END AS fate
    FROM posts
), kept AS (SELECT id FROM judged_posts WHERE fate = 'published'),
faulty_tags AS (
    SELECT DISTINCT id, tag_name, CASE
        WHEN tag_name IS NULL OR tag_count IS NULL
            OR least(id, tag_count, excerpt_post_id, wiki_post_id) < 0 THEN 'bad_row'
        WHEN excerpt_post_id IS NOT NULL AND excerpt_post_id NOT IN (FROM kept)
            OR wiki_post_id IS NOT NULL AND wiki_post_id NOT IN (FROM kept) THEN 'orphan'
        END AS fault
    FROM tags
), judged_tags AS (
    SELECT tag_name, coalesce(fault,
        if(id = min(id) OVER (PARTITION BY tag_name, fault), 'published', 'name_taken')) AS fate
    FROM faulty_tags
)
SELECT table_name, fate, count(*) AS row_count
FROM (SELECT 'posts' AS table_name, fate FROM judged_posts
      UNION ALL SELECT 'tags', fate FROM judged_tags
      UNION ALL SELECT 'posts_tags', fate FROM judged_posts JOIN judged_tags USING (fate)
      WHERE fate = 'published' AND contains(tags, '<' || tag_name || '>'))
GROUP BY ALL
"""
