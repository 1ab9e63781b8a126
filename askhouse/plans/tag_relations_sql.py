"""DuckDB reference queries for ``tag_relations``, using brute-force enumeration."""

from askhouse.plans.site_sql import WITH_SITE

_WITH_PAIRS = f"""{WITH_SITE},
used AS (SELECT *, count(*) OVER (PARTITION BY tag_name) AS uses FROM post_tags),
tagged AS (SELECT count(DISTINCT id) FROM post_tags),
pairs AS (
    SELECT a.tag_name AS tag_a, b.tag_name AS tag_b, count(*) AS shared_posts,
           shared_posts / (a.uses + b.uses - shared_posts) AS jaccard,
           shared_posts * (FROM tagged) / (a.uses * b.uses) AS lift
    FROM used a JOIN used b ON a.id = b.id AND a.tag_name != b.tag_name
    GROUP BY a.tag_name, b.tag_name, a.uses, b.uses
)"""

TAG_PAIRS = f"{_WITH_PAIRS} SELECT * FROM pairs WHERE tag_a < tag_b"

TAG_CLUSTERS = f"""{_WITH_PAIRS},
edges AS MATERIALIZED (FROM pairs WHERE shared_posts >= 2 AND jaccard >= 0.1),
reached(tag_name, member) AS (
    SELECT tag_name, tag_name FROM post_tags
    UNION SELECT tag_name, tag_b FROM reached JOIN edges ON tag_a = member
)
SELECT tag_name, min(member) AS cluster_name, count(*) AS cluster_size,
       (SELECT count(*) FROM edges WHERE tag_a = tag_name) AS neighbours
FROM reached GROUP BY tag_name
"""

FREQUENT_TAG_SETS = f"""{_WITH_PAIRS},
subsets(id, members) AS (
    SELECT id, [tag_name] FROM post_tags
    UNION ALL
    SELECT s.id, list_append(members, tag_name)
    FROM subsets s JOIN post_tags p ON p.id = s.id AND tag_name > members[-1]
)
SELECT array_to_string(members, ',') AS tag_set, len(members)::INT AS set_size,
       count(*) AS post_count, count(*) / (FROM tagged) AS support
FROM subsets WHERE len(members) > 1
GROUP BY members HAVING count(*) >= 3 AND count(*) * 2000 >= (FROM tagged)
"""
