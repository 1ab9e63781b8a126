"""DuckDB CTEs equivalent to ``Site``, used as the start of a WITH clause."""

WITH_SITE = """
WITH RECURSIVE single_posts AS (SELECT DISTINCT * FROM posts),
single_tags AS (SELECT DISTINCT * FROM tags),
names AS (SELECT DISTINCT tag_name FROM tags WHERE tag_name IS NOT NULL),
questions AS (SELECT * FROM single_posts WHERE post_type_id = 1),
answers AS (SELECT * FROM single_posts WHERE post_type_id = 2),
post_tags AS (
    SELECT id, tag_name FROM single_posts JOIN names ON contains(tags, '<' || tag_name || '>')
)"""
