"""DuckDB reference query for ``deliveries``."""

from askhouse.model import POSTS_XML
from askhouse.plans.ingest_sql import DUMP_TAGS, records

CURRENT_POSTS = f"""
WITH winners AS MATERIALIZED (
    FROM (SELECT 'posts_xml' AS source, * FROM ({records("posts_xml", POSTS_XML)})
          UNION ALL BY NAME
          SELECT 'daily_xml' AS source, * FROM ({records("daily_xml", POSTS_XML)}))
    WHERE is_sound AND id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY last_activity_date DESC NULLS LAST, source, file_id DESC, line_no DESC) = 1
), known AS MATERIALIZED ({DUMP_TAGS})
SELECT p.id, last_activity_date, score, title, source, count(DISTINCT t.id) AS tag_links
FROM winners p LEFT JOIN known t ON contains(p.tags, '<' || t.tag_name || '>')
GROUP BY ALL
"""
