"""Check jobs against hand-computed results for a tiny site with synthetic malformed XML lines."""

from datetime import date, datetime

import pytest

from askhouse.model import DELIVERIES_ARCHIVE, POST_UPDATES, POSTS, TAGS
from askhouse.plans import (
    drift,
    ingest,
    monitoring,
    reports,
    rescue,
    tag_usage,
    threads,
    users,
)
from tests.support import (
    make_answer,
    assert_same_rows,
    day,
    post,
    tag,
    update,
    write_table,
)

DECEMBER = datetime(2022, 12, 31)
JANUARY = datetime(2023, 1, 1)
MARCH = datetime(2023, 3, 1)

SITE_POSTS = [
    post(
        1,
        creation_date=DECEMBER,
        tags="<a><b><a>",
        accepted_answer_id=5,
        answer_count=2,
    ),
    post(
        2, creation_date=JANUARY, tags="<a>< B>", owner_user_id=2, accepted_answer_id=4
    ),
    post(
        3, creation_date=JANUARY, tags="<z>< B>", owner_user_id=None, closed_date=MARCH
    ),
    make_answer(
        4, 1, creation_date=JANUARY, owner_user_id=2, score=7, last_editor_user_id=-1
    ),
    make_answer(5, 1, creation_date=MARCH, score=3),
    make_answer(6, 5, creation_date=JANUARY, owner_user_id=2, score=None),
    make_answer(7, 99, creation_date=MARCH, score=-2),
]
FEED = [
    update(1, post(1, score=7, last_activity_date=day(1, 1)), day(1, 2)),
    update(2, post(2, score=9, last_activity_date=day(1, 1)), day(1, 4)),
    update(
        3, post(3, owner_user_id=None, last_activity_date=None), day(3), deleted=True
    ),
]
DELIVERIES = {
    1: [
        "<posts>",
        '<row Id="1" Mood="" Title="Score=\'1\'" />',
        '<row Id="2" />',
        "</posts>",
    ],
    2: ["<posts>", '<row Id="3" id="3" />', '<row Score="1'],
    3: ['<?xml version="1.0"?><posts/>'],
    4: ["<posts></posts>"],
    5: ["<posts></posts>"],
}

# Each case is (job, filter condition applied to its output, expected rows).
EXAMPLES = [
    (
        reports.activity_report,
        "TRUE",
        [
            ("2022", "1", 1, 1, 0, 1.0),
            ("2022", "all", 1, 1, 0, 1.0),
            ("2023", "1", 2, 1, 1, 1.0),
            ("2023", "2", 4, 2, 0, 8 / 3),
            ("2023", "all", 6, 2, 1, 2.0),
            ("all", "1", 3, 2, 1, 1.0),
            ("all", "2", 4, 2, 0, 8 / 3),
            ("all", "all", 7, 2, 1, 11 / 6),
        ],
    ),
    (
        users.user_cohorts,
        "TRUE",
        [
            ("2022-12", 0, 1, 1, 1.0),
            ("2022-12", 3, 1, 2, 1.0),
            ("2023-01", 0, 1, 3, 1.0),
        ],
    ),
    (
        users.top_answerers_per_tag,
        "TRUE",
        [
            ("a", 1, 2, 1, 7, 0),
            ("a", 2, 1, 1, 3, 1),
            ("b", 1, 2, 1, 7, 0),
            ("b", 2, 1, 1, 3, 1),
        ],
    ),
    (
        users.build_users,
        "TRUE",
        [
            (-1, 0, 0, 0, 0, 0, None, None, 1, None),
            (1, 3, 1, 2, 1, 2, DECEMBER, MARCH, 6, "a"),
            (2, 3, 1, 2, 0, 8, JANUARY, JANUARY, 0, "a"),
        ],
    ),
    (
        tag_usage.tag_monthly_trend,
        "TRUE",
        [
            ("a", "2022-12", 1, 1.0, 1, 1),
            ("a", "2023-01", 1, 0.5, 0, 2),
            ("b", "2022-12", 1, 1.0, 1, 1),
        ],
    ),
    (tag_usage.unknown_tag_tokens, "TRUE", [(" B", 2, 2, "b"), ("z", 1, 3, None)]),
    (
        threads.thread_audit,
        "TRUE",
        [
            (2, "wrong_accepted_answer"),
            (6, "answer_before_parent"),
            (6, "parent_not_question"),
        ],
    ),
    (
        threads.question_threads,
        "TRUE",
        [
            (1, "Question 1", "a,b", 2, 2, JANUARY, 4, 3),
            (2, "Question 2", "a", 0, 0, None, None, None),
            (3, "Question 3", "", 0, 0, None, None, None),
        ],
    ),
    (
        rescue.rescue_load,
        "TRUE",
        [
            ("posts", "bad_row", 1),
            ("posts", "orphan", 1),
            ("posts", "published", 5),
            ("posts_tags", "published", 3),
            ("tags", "name_taken", 1),
            ("tags", "published", 2),
        ],
    ),
    (
        monitoring.daily_metric_anomalies,
        "metric_name != 'completeness(body)'",
        [
            (date(2024, 1, 1), "completeness(owner_user_id)", 1.0, None, False),
            (date(2024, 1, 1), "size", 3.0, None, False),
            (date(2024, 1, 2), "completeness(owner_user_id)", None, 1.0, False),
            (date(2024, 1, 2), "size", 0.0, 3.0, True),
            (date(2024, 1, 3), "completeness(owner_user_id)", 0.0, 1.0, True),
            (date(2024, 1, 3), "size", 1.0, 1.5, False),
        ],
    ),
    (
        monitoring.feed_delays,
        "TRUE",
        [
            (date(2024, 1, 1), 2, 0, 7200.0, 10440.0, 10800.0),
            (date(2024, 1, 3), 1, 1, None, None, None),
        ],
    ),
    (
        drift.distribution_drift,
        "measure IN ('score', 'body_length', 'favorite_count', 'post_type_id')",
        [
            (date(2024, 1, 1), "body_length", 7, 2, 0.0),
            (date(2024, 1, 1), "favorite_count", 0, 0, None),
            (date(2024, 1, 1), "post_type_id", 7, 2, 4 / 7),
            (date(2024, 1, 1), "score", 6, 2, 5 / 6),
        ],
    ),
    (
        ingest.xml_schema_drift,
        "records > 0 OR attribute_name = 'Score'",
        [
            ("Id", True, 3, 2, date(2024, 1, 1), date(2024, 1, 2)),
            ("Mood", False, 1, 1, date(2024, 1, 1), date(2024, 1, 1)),
            ("Score", True, 0, 0, None, None),
            ("Title", True, 1, 1, date(2024, 1, 1), date(2024, 1, 1)),
            ("id", False, 1, 1, date(2024, 1, 2), date(2024, 1, 2)),
        ],
    ),
    (
        ingest.delivery_audit,
        "TRUE",
        [
            (1, 4, False, None),
            (2, 3, True, None),
            (3, 1, False, None),
            (4, 1, False, None),
            (5, 1, False, 4),
        ],
    ),
]


@pytest.fixture(scope="module")
def tiny_site(tmp_path_factory):
    """Write a small site dataset with the first post, answer, tag and update duplicated."""
    data_dir = tmp_path_factory.mktemp("tiny-site")
    write_table(data_dir, POSTS, [*SITE_POSTS, SITE_POSTS[0], SITE_POSTS[3]])
    write_table(data_dir, TAGS, [tag(1, "a"), tag(1, "a"), tag(2, "b"), tag(3, "b")])
    write_table(data_dir, POST_UPDATES, [*FEED, FEED[0]])
    archive_rows = [
        {
            "file_id": file_id,
            "line_no": line_no,
            "line_text": line,
            "arrived_at": day(file_id),
        }
        for file_id, file_lines in DELIVERIES.items()
        for line_no, line in enumerate(file_lines, 1)
    ]
    write_table(data_dir, DELIVERIES_ARCHIVE, archive_rows)
    return str(data_dir)


@pytest.mark.parametrize(
    "job, part, expected", EXAMPLES, ids=[e[0].__name__ for e in EXAMPLES]
)
def test_job_output_matches_expected_rows(spark, tiny_site, job, part, expected):
    assert_same_rows(job(spark, tiny_site).filter(part).collect(), expected)
