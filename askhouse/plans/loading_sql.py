"""DuckDB reference queries for ``loading``."""

from askhouse.plans.ingest_sql import WITH_DUMP
from askhouse.plans.quality_sql import SITE_REPORT

TABLE_CHECK_RESULTS = f"""
SELECT lower(check_name).replace(' check', '').replace(' ', '_') AS table_name,
       (max(metric) FILTER (constraint_name = 'size'))::BIGINT AS staged_rows,
       count(*) FILTER (constraint_status = 'Failure') AS failed_constraints,
       sum(failed_constraints) OVER () = 0 AS loaded
FROM ({SITE_REPORT}) GROUP BY check_name
"""

LOAD_OUTCOME = f"""{WITH_DUMP}
SELECT table_name, staged_rows, failed_constraints, if(loaded, staged_rows, 0) AS published_rows,
       loaded
FROM ({TABLE_CHECK_RESULTS})
"""

TABLE_COUNTS = (
    f"SELECT table_name, staged_rows AS row_count FROM ({TABLE_CHECK_RESULTS})"
)
