"""DuckDB reference query for ``links``, joining directly on the substring predicate."""

POSTS_TAGS = """
SELECT p.id AS post_id, t.id AS tag_id, t.tag_name
FROM posts p JOIN tags t ON contains(p.tags, '<' || t.tag_name || '>')
"""
