"""The 44 data quality constraints that a load of posts, tags and posts_tags must satisfy."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from askhouse.model import POSTS, POSTS_TAGS, TAGS
from askhouse.operators.checks import run_check
from askhouse.operators.constraints import (
    Check,
    CheckLevel,
    allowed,
    complete,
    completeness,
    non_negative,
    size,
    unique,
)
from askhouse.operators.joins import union_all


class MinimumRows(NamedTuple):
    """Minimum row count per table, below which a dump is considered truncated."""

    posts: int = 20_000
    tags: int = 900
    posts_tags: int = 30_000


DEFAULT_MINIMUM_ROWS = MinimumRows()
NON_EMPTY_MINIMUM_ROWS = MinimumRows(1, 1, 1)

# Allowed post types and content licenses.
POST_TYPES = (1, 2, 4, 5, 6, 7)
LICENSES = ("CC BY-SA 3.0", "CC BY-SA 4.0")

# Minimum non-null fraction of each optional column in a valid dump.
POSTS_COMPLETENESS = {
    "view_count": 0.44,
    "owner_user_id": 0.98,
    "last_editor_user_id": 0.58,
    "last_edit_date": 0.59,
    "title": 0.44,
    "tags": 0.44,
    "answer_count": 0.44,
    "parent_id": 0.45,
}
TAGS_COMPLETENESS = {"excerpt_post_id": 0.77, "wiki_post_id": 0.77}

# Post ids and counters. Scores and user ids may be negative.
POSTS_NON_NEGATIVE = (
    "id",
    "accepted_answer_id",
    "view_count",
    "answer_count",
    "comment_count",
    "favorite_count",
    "parent_id",
)
TAGS_NON_NEGATIVE = ("id", "tag_count", "excerpt_post_id", "wiki_post_id")


def posts_check(minimum_rows: int = DEFAULT_MINIMUM_ROWS.posts) -> Check:
    constraints = (
        size(minimum_rows),
        *(unique(*key) for key in POSTS.keys),
        *map(complete, POSTS.required),
        *(
            completeness(column, threshold)
            for column, threshold in POSTS_COMPLETENESS.items()
        ),
        *map(non_negative, POSTS_NON_NEGATIVE),
        allowed("post_type_id", POST_TYPES),
        allowed("content_license", LICENSES),
    )
    return Check("Posts Check", CheckLevel.WARNING, constraints)


def tags_check(minimum_rows: int = DEFAULT_MINIMUM_ROWS.tags) -> Check:
    constraints = (
        size(minimum_rows),
        *(unique(*key) for key in TAGS.keys),
        *map(complete, TAGS.required),
        *(
            completeness(column, threshold)
            for column, threshold in TAGS_COMPLETENESS.items()
        ),
        *map(non_negative, TAGS_NON_NEGATIVE),
    )
    return Check("Tags Check", CheckLevel.WARNING, constraints)


def posts_tags_check(minimum_rows: int = DEFAULT_MINIMUM_ROWS.posts_tags) -> Check:
    constraints = (
        size(minimum_rows),
        *map(complete, POSTS_TAGS.required),
        *map(non_negative, ("post_id", "tag_id")),
    )
    return Check("Posts Tags Check", CheckLevel.WARNING, constraints)


def site_checks(minimum_rows: MinimumRows = DEFAULT_MINIMUM_ROWS) -> dict[str, Check]:
    """Return the check for each table, keyed by table name."""
    return {
        POSTS.name: posts_check(minimum_rows.posts),
        TAGS.name: tags_check(minimum_rows.tags),
        POSTS_TAGS.name: posts_tags_check(minimum_rows.posts_tags),
    }


def check_site(
    tables: dict[str, DataFrame], minimum_rows: MinimumRows = DEFAULT_MINIMUM_ROWS
) -> DataFrame:
    """Return one report for all three tables, evaluating every constraint even if others fail."""
    checks = site_checks(minimum_rows)
    return union_all(run_check(tables[name], check) for name, check in checks.items())
