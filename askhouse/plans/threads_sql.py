"""DuckDB reference queries for ``threads``. Recursive CTEs traverse links one hop at a time."""

from askhouse.plans.site_sql import WITH_SITE

QUESTION_THREADS = f"""{WITH_SITE}
SELECT q.id AS question_id, q.title,
       coalesce((SELECT string_agg(tag_name, ',' ORDER BY tag_name) FROM post_tags t
                 WHERE t.id = q.id), '') AS tag_names,
       count(a.id) AS answers, count(DISTINCT a.owner_user_id) AS answerers,
       min(a.creation_date) AS first_answer_at,
       first(a.id ORDER BY a.score DESC NULLS LAST, a.id) AS best_answer_id,
       max(a.score) FILTER (a.id = q.accepted_answer_id) AS accepted_score
FROM questions q LEFT JOIN answers a ON a.parent_id = q.id GROUP BY q.id, q.title
"""

TAG_ANSWER_TIMES = f"""{WITH_SITE},
outcomes AS (
    SELECT q.id, count(a.id) > 0 AS is_answered,
           bool_or(a.id = q.accepted_answer_id) AS is_accepted,
           date_diff('microsecond', q.creation_date, min(a.creation_date)) / 1e6 AS gap,
           if(gap < 0, 0, gap) AS wait
    FROM questions q LEFT JOIN answers a ON a.parent_id = q.id GROUP BY q.id, q.creation_date
)
SELECT tag_name, count(*) AS questions, count(*) FILTER (is_answered) AS answered,
       count(*) FILTER (is_accepted) AS accepted,
       quantile_cont(wait, 0.5) AS median_wait, quantile_cont(wait, 0.9) AS p90_wait
FROM outcomes JOIN post_tags USING (id) GROUP BY tag_name
"""

THREAD_PROBLEMS = f"""{WITH_SITE}
SELECT id, 'stale_answer_count' AS problem FROM questions q
WHERE coalesce(answer_count, 0) != (SELECT count(*) FROM answers a WHERE a.parent_id = q.id)
UNION ALL
SELECT id, 'wrong_accepted_answer' FROM questions q
WHERE accepted_answer_id IN (SELECT id FROM posts)
  AND NOT EXISTS (FROM answers a WHERE a.id = q.accepted_answer_id AND a.parent_id = q.id)
UNION ALL
SELECT id, 'parent_not_question' FROM answers
WHERE parent_id IN (SELECT id FROM posts EXCEPT SELECT id FROM questions)
UNION ALL
SELECT a.id, 'answer_before_parent' FROM answers a JOIN single_posts p ON p.id = a.parent_id
WHERE a.creation_date < p.creation_date
"""

THREAD_ROOTS = f"""{WITH_SITE},
placed(id, outcome, root_id, depth) AS (
    SELECT id, if(parent_id IS NULL, 'rooted', 'orphaned'), id, 0 FROM single_posts
    WHERE parent_id IS NULL OR parent_id NOT IN (SELECT id FROM posts)
    UNION ALL
    SELECT child.id, outcome, root_id, depth + 1
    FROM placed JOIN single_posts child ON child.parent_id = placed.id
)
SELECT id, coalesce(outcome, 'loop') AS outcome, root_id, depth
FROM single_posts LEFT JOIN placed USING (id)
"""

ORPHAN_CASCADE = f"""{WITH_SITE},
links AS MATERIALIZED (
    UNPIVOT (SELECT id, parent_id, accepted_answer_id FROM single_posts)
    ON parent_id, accepted_answer_id INTO NAME via VALUE target
),
removed(id, removed_in_round, cause) USING KEY (id) AS (
    SELECT id, 1, max(via) FROM links WHERE target NOT IN (SELECT id FROM posts) GROUP BY id
    UNION ALL
    SELECT links.id, min(removed_in_round) + 1, max(via)
    FROM removed JOIN links ON links.target = removed.id
    WHERE links.id NOT IN (SELECT id FROM recurring.removed) GROUP BY links.id
)
SELECT * FROM removed
"""
