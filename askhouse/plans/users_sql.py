"""DuckDB reference queries for ``users``."""

from askhouse.plans.site_sql import WITH_SITE

TOP_ANSWERERS = f"""{WITH_SITE},
totals AS (
    SELECT tag_name, a.owner_user_id AS user_id, count(*) AS answers,
           coalesce(sum(a.score), 0)::BIGINT AS total_score,
           count(*) FILTER (a.id = q.accepted_answer_id) AS accepted_answers
    FROM answers a JOIN questions q ON q.id = a.parent_id JOIN post_tags t ON t.id = q.id
    WHERE a.owner_user_id IS NOT NULL GROUP BY ALL
)
SELECT tag_name, (row_number() OVER (
           PARTITION BY tag_name ORDER BY total_score DESC, answers DESC, user_id))::INT AS place,
       * EXCLUDE (tag_name)
FROM totals QUALIFY place <= 5
"""

USER_COHORTS = f"""{WITH_SITE},
dated AS (
    SELECT owner_user_id, min(creation_date) OVER (PARTITION BY owner_user_id) AS joined,
           strftime(joined, '%Y-%m') AS cohort,
           date_diff('month', joined, creation_date)::INT AS months_since
    FROM single_posts WHERE owner_user_id IS NOT NULL AND creation_date IS NOT NULL
)
SELECT cohort, months_since, count(DISTINCT owner_user_id) AS active_users, count(*) AS post_count,
       active_users / (SELECT count(DISTINCT owner_user_id) FROM dated c WHERE c.cohort = d.cohort)
           AS retention
FROM dated d GROUP BY cohort, months_since
"""

# The exact counts that approx_tag_audience estimates.
EXACT_TAG_AUDIENCE = f"""{WITH_SITE},
written AS (
    SELECT id, owner_user_id, year(creation_date) AS y FROM questions
    UNION ALL SELECT parent_id, owner_user_id, year(creation_date) FROM answers
)
SELECT tag_name, coalesce(y::VARCHAR, 'all') AS post_year, count(*) AS post_count,
       count(DISTINCT owner_user_id) AS users
FROM written JOIN post_tags USING (id)
WHERE owner_user_id IS NOT NULL AND y IS NOT NULL AND id IN (SELECT id FROM questions)
GROUP BY tag_name, ROLLUP (y)
"""

_ITERATIONS = "".join(f""",
    ranks_{step + 1} AS MATERIALIZED (
        SELECT users.user_id, 0.15 / (FROM n) + 0.85 * (
            coalesce(sum(r.expertise * share), 0)
            + (SELECT coalesce(sum(expertise), 0) FROM ranks_{step}
               WHERE user_id NOT IN (SELECT asker FROM edges)) / (FROM n)) AS expertise
        FROM users LEFT JOIN edges ON answerer = users.user_id
        LEFT JOIN ranks_{step} r ON r.user_id = asker GROUP BY users.user_id
    )""" for step in range(20))
USER_EXPERTISE = f"""{WITH_SITE},
edges AS MATERIALIZED (
    SELECT q.owner_user_id AS asker, a.owner_user_id AS answerer,
           1 / count(*) OVER (PARTITION BY q.owner_user_id) AS share
    FROM answers a JOIN questions q ON q.id = a.parent_id AND q.owner_user_id != a.owner_user_id
),
users AS MATERIALIZED (SELECT asker AS user_id FROM edges UNION SELECT answerer FROM edges),
n AS MATERIALIZED (SELECT count(*) FROM users),
ranks_0 AS (SELECT user_id, 1 / (FROM n) AS expertise FROM users){_ITERATIONS}
SELECT *, (SELECT count(*) FROM edges WHERE answerer = user_id) AS answers_given FROM ranks_20
"""

USER_TABLE = f"""{WITH_SITE},
owned AS (
    SELECT p.owner_user_id AS user_id, count(*) AS post_count,
           count(*) FILTER (p.post_type_id = 1) AS asked,
           count(*) FILTER (p.post_type_id = 2) AS answered,
           count(q.id) AS accepted, sum(p.score)::BIGINT AS total_score,
           min(p.creation_date) AS first_post_at, max(p.creation_date) AS last_post_at
    FROM single_posts p LEFT JOIN questions q
        ON q.id = IF(p.post_type_id = 2, p.parent_id, NULL) AND q.accepted_answer_id = p.id
    GROUP BY 1
),
edited AS (SELECT last_editor_user_id AS user_id, count(*) AS edits FROM single_posts GROUP BY 1),
uses AS (
    SELECT user_id, tag_name, count(*) AS n
    FROM (SELECT owner_user_id AS user_id, id FROM questions
          UNION ALL SELECT owner_user_id, parent_id FROM answers)
    SEMI JOIN questions USING (id) JOIN post_tags USING (id)
    GROUP BY ALL
), tops AS (SELECT user_id, first(tag_name ORDER BY -n, tag_name) AS top_tag FROM uses GROUP BY 1)
SELECT user_id, coalesce(post_count, 0) AS post_count, coalesce(asked, 0) AS questions,
       coalesce(answered, 0) AS answers, coalesce(accepted, 0) AS accepted_answers,
       coalesce(total_score, 0) AS total_score, first_post_at, last_post_at,
       coalesce(edits, 0) AS edited_posts, top_tag
FROM owned FULL JOIN edited USING (user_id) LEFT JOIN tops USING (user_id)
WHERE user_id IS NOT NULL
"""
