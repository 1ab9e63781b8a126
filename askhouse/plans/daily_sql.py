"""DuckDB reference query for ``daily``. It recomputes the table state for every day."""

from askhouse.plans.merging_sql import ORDER_BY_LATEST, POST_VERSIONS
from askhouse.plans.quality_sql import IS_INVALID_POST

LOAD_LEDGER = f"""
WITH verdicts AS (
    SELECT arrived_at::DATE AS load_day, count(*) AS updates,
           count(*) FILTER ({IS_INVALID_POST}) AS bad_rows, bad_rows = 0 AS accepted
    FROM (SELECT DISTINCT * FROM post_updates) GROUP BY load_day
), usable AS (
    FROM ({POST_VERSIONS})
    WHERE arrived_at IS NULL OR arrived_at::DATE IN (SELECT load_day FROM verdicts WHERE accepted)
), states AS (
    SELECT verdicts.*, id, score, is_deleted
    FROM verdicts LEFT JOIN usable ON coalesce(arrived_at::DATE <= load_day, true)
    QUALIFY row_number() OVER (PARTITION BY load_day, id {ORDER_BY_LATEST}) = 1
)
SELECT load_day, updates, bad_rows, accepted,
       count(id) FILTER (is_deleted IS NOT TRUE) AS posts_after,
       coalesce(sum(score) FILTER (is_deleted IS NOT TRUE), 0)::BIGINT AS score_sum_after
FROM states GROUP BY ALL
"""
