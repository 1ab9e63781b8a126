"""DuckDB reference queries for ``monitoring``, recomputing each day's metrics from scratch."""

RUNNING_METRICS = """
SELECT load_day, count(*) AS row_count, count(owner_user_id) / count(*) AS owner_completeness,
       count_if(coalesce(view_count >= 0, true)) / count(*) AS views_non_negative,
       count_if(coalesce(content_license IN ('CC BY-SA 3.0', 'CC BY-SA 4.0'), true)) / count(*)
           AS license_allowed,
       count_if(copies = 1) / count(*) AS id_uniqueness
FROM (SELECT *, count(*) OVER (PARTITION BY load_day, id) AS copies
      FROM (SELECT DISTINCT arrived_at::DATE AS load_day FROM post_updates)
      JOIN post_updates ON arrived_at::DATE <= load_day)
GROUP BY load_day
"""

DAILY_ANOMALIES = """
WITH calendar AS (
    SELECT unnest(generate_series(min(arrived_at)::DATE, max(arrived_at)::DATE, INTERVAL 1 DAY))
        ::DATE AS load_day
    FROM post_updates
), measured AS (
    SELECT load_day,
           unnest(['size', 'completeness(owner_user_id)', 'completeness(body)']) AS metric_name,
           unnest([count(id)::DOUBLE, count(owner_user_id) / nullif(count(id), 0),
                   count(body) / nullif(count(id), 0)]) AS metric
    FROM calendar LEFT JOIN post_updates ON arrived_at::DATE = load_day GROUP BY load_day
), compared AS (
    SELECT *, (SELECT avg(metric) FROM measured past WHERE past.metric_name = m.metric_name
               AND m.load_day - past.load_day BETWEEN 1 AND 7) AS baseline
    FROM measured m
)
SELECT *, if(metric_name = 'size', metric < baseline / 2 OR metric > baseline * 2,
             metric < 0.9 * baseline) IS TRUE AS is_anomaly
FROM compared
"""

FEED_DELAYS = """
SELECT arrived_at::DATE AS load_day, count(*) AS updates, count(*) - count(delay) AS undated,
       median(delay) AS median_delay, quantile_cont(delay, 0.95) AS p95_delay,
       max(delay) AS longest_delay
FROM (SELECT DISTINCT *, date_diff('microsecond', last_activity_date, arrived_at) / 1e6 AS delay
      FROM post_updates)
GROUP BY load_day
"""
