"""DuckDB reference queries for ``merging``, each recomputed from the full version history."""

from askhouse.model import POSTS
from askhouse.plans.links_sql import POSTS_TAGS

POST_VERSIONS = "FROM posts UNION ALL BY NAME FROM post_updates"
ORDER_BY_LATEST = (
    "ORDER BY last_activity_date DESC NULLS LAST, update_id DESC NULLS LAST"
)

CURRENT_POST_VERSIONS = f"""
FROM (FROM ({POST_VERSIONS}) QUALIFY row_number() OVER (PARTITION BY id {ORDER_BY_LATEST}) = 1)
WHERE is_deleted IS NOT TRUE
"""

MERGED_POSTS = f"SELECT {', '.join(POSTS.columns)} {CURRENT_POST_VERSIONS}"

MERGED_TAGS = """
SELECT id, tag_name, tag_count, excerpt_post_id, wiki_post_id,
       CASE WHEN id NOT IN (SELECT id FROM tag_updates) THEN 'kept'
            WHEN id NOT IN (SELECT id FROM tags) THEN 'inserted' ELSE 'updated' END AS change_type,
       count(tag_name) OVER (PARTITION BY tag_name) > 1 AS name_clash
FROM (FROM (FROM tags UNION ALL BY NAME FROM tag_updates)
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY update_id DESC NULLS LAST) = 1)
WHERE is_deleted IS NOT TRUE
"""

LINK_CHANGES = f"""
WITH earlier AS ({POSTS_TAGS}), later AS (
    SELECT p.id AS post_id, t.id AS tag_id, t.tag_name
    FROM ({MERGED_POSTS}) p JOIN ({MERGED_TAGS}) t ON contains(p.tags, '<' || t.tag_name || '>')
)
SELECT *, 'added' AS change_type FROM (FROM later EXCEPT FROM earlier)
UNION ALL SELECT *, 'removed' FROM (FROM earlier EXCEPT FROM later)
"""

POST_HISTORY = f"""
SELECT id, last_activity_date AS valid_from,
       lead(last_activity_date) OVER (PARTITION BY id ORDER BY last_activity_date) AS valid_to,
       update_id, score, tags
FROM (FROM ({POST_VERSIONS}) WHERE last_activity_date IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY id, last_activity_date {ORDER_BY_LATEST}) = 1)
QUALIFY is_deleted IS NOT TRUE
"""
