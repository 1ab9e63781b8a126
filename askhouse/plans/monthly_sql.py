"""DuckDB reference query for ``monthly``."""

from askhouse.plans.merging_sql import MERGED_POSTS

MONTH_CHANGES = f"""
WITH earlier AS (SELECT DISTINCT * FROM posts), later AS ({MERGED_POSTS})
SELECT coalesce(strftime(creation_date, '%Y-%m'), 'unknown') AS month,
       count(*) FILTER (side = 'before') AS rows_before,
       count(*) FILTER (side = 'after') AS rows_after,
       coalesce(sum(score) FILTER (side = 'after'), 0)::BIGINT AS score_sum_after,
       bool_or(side = 'differs') AS rewritten
FROM (SELECT *, 'before' AS side FROM earlier
      UNION ALL SELECT *, 'after' FROM later
      UNION ALL SELECT *, 'differs' FROM (FROM earlier EXCEPT FROM later)
      UNION ALL SELECT *, 'differs' FROM (FROM later EXCEPT FROM earlier))
GROUP BY 1
"""
