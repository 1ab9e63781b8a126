from datetime import date, datetime

import pytest

from askhouse.cli import main
from askhouse.model import POST_UPDATES, POSTS, POSTS_TAGS, SITE_TABLES, TAG_UPDATES
from askhouse.operators import constraints as c
from askhouse.operators.checks import run_check
from askhouse.operators.versions import diff_tables
from askhouse.plans.daily import LEDGER_TABLE, load_pending_days, find_late_updates
from askhouse.plans.daily_sql import LOAD_LEDGER
from askhouse.plans.inputs import read_table
from askhouse.plans.links import link_posts_to_tags
from askhouse.plans.merging import merge_posts, merge_tags, initialize_warehouse
from askhouse.plans.monitoring import update_running_check
from askhouse.plans.monthly import MONTHLY_POSTS, restage_months, stage_by_month
from askhouse.plans.tag_usage import posts_with_tags
from tests.support import (
    assert_matches_sql,
    day,
    create_df,
    post,
    collect_sorted_rows,
    update,
)

MONTHLY_TABLE_NAME = MONTHLY_POSTS.name


def merge(warehouse, *updates):
    with warehouse.transaction() as transaction:
        merge_posts(transaction, create_df(warehouse.spark, POST_UPDATES, updates))
    return collect_sorted_rows(warehouse.table("posts"), "id", "score")


def test_tombstone_supersedes_stale_updates_in_later_merges(spark, warehouse):
    warehouse.create(POSTS, create_df(spark, POSTS, [post(1), post(2)]))
    tombstone = update(5, post(1), deleted=True)
    undated_update = update(6, post(2, score=6, last_activity_date=None))
    assert merge(warehouse, tombstone, undated_update) == [(2, 1)]
    assert merge(warehouse, update(4, post(1, score=4)), tombstone, undated_update) == [
        (2, 1)
    ]
    reinsert = update(3, post(1, score=None, last_activity_date=day(2)))
    assert merge(warehouse, reinsert) == [(1, None), (2, 1)]
    assert warehouse.table("posts").schema == POSTS.schema


def test_links_and_analyses_reflect_post_and_tag_merges(spark, odd_site):
    warehouse = initialize_warehouse(spark, odd_site, *SITE_TABLES)
    initial_links = collect_sorted_rows(warehouse.table("posts_tags"))
    load_pending_days(warehouse, read_table(spark, odd_site, POST_UPDATES))
    with warehouse.transaction() as transaction:
        merge_tags(transaction, read_table(spark, odd_site, TAG_UPDATES))
    expected_links = collect_sorted_rows(
        link_posts_to_tags(warehouse.table("posts"), warehouse.table("tags"))
    )
    assert (
        collect_sorted_rows(warehouse.table("posts_tags"))
        == expected_links
        != initial_links
    )
    assert (
        collect_sorted_rows(posts_with_tags(spark, warehouse.root), *POSTS_TAGS.columns)
        == expected_links
    )


def test_incremental_loads_produce_same_ledger_as_single_load(spark, odd_site):
    warehouse = initialize_warehouse(spark, odd_site, POSTS)
    feed_df = read_table(spark, odd_site, POST_UPDATES)
    for end_date in (
        date(2023, 1, 1),
        date(2024, 1, 1),
        date(2024, 1, 1),
        date(2024, 1, 8),
        None,
        None,
    ):
        load_pending_days(warehouse, feed_df, end_date)
    ledger_df = warehouse.table(LEDGER_TABLE)
    assert_matches_sql(ledger_df, LOAD_LEDGER, odd_site)
    totals_df = warehouse.query("SELECT count(*), sum(score) FROM posts")
    assert collect_sorted_rows(totals_df) == [collect_sorted_rows(ledger_df)[-1][-2:]]
    rejected_counts_df = warehouse.query(
        "SELECT load_day, count(feed_row.id), count_if(reasons != '')"
        " FROM rejected_updates GROUP BY load_day"
    )
    rejected_days = collect_sorted_rows(
        ledger_df.filter("NOT accepted"), "load_day", "updates", "bad_rows"
    )
    assert collect_sorted_rows(rejected_counts_df) == rejected_days != []


def test_incremental_check_matches_full_recompute(spark, warehouse):
    check = c.Check(
        "Feed",
        c.CheckLevel.ERROR,
        (c.size(3), c.unique("id"), c.unique("title", "score"), c.complete("title")),
    )
    daily_posts = [
        [post(1), post(2)],
        [post(1, title=None), post(3), post(3)],
        [post(1), post(4)],
    ]
    all_updates = []
    for day_number, posts in enumerate(daily_posts, 1):
        new_updates = [update(day_number, record, day(day_number)) for record in posts]
        all_updates += new_updates
        update_running_check(
            warehouse, "quality", check, create_df(spark, POST_UPDATES, new_updates)
        )
        latest_df = (
            warehouse.table("quality")
            .filter(f"day(load_day) = {day_number}")
            .drop("load_day")
        )
        assert collect_sorted_rows(latest_df) == collect_sorted_rows(
            run_check(create_df(spark, POST_UPDATES, all_updates), check)
        )
    update_running_check(
        warehouse, "quality", check, create_df(spark, POST_UPDATES, all_updates)
    )
    assert warehouse.table("quality").count() == len(daily_posts) * len(
        check.constraints
    )


def test_restage_rewrites_only_changed_month_partitions(spark, warehouse):
    def make_post(post_id, month, **overrides):
        return post(
            post_id, creation_date=month and datetime(2020, month, 1), **overrides
        )

    def list_partition_files(month):
        return {
            path
            for path in warehouse.table(MONTHLY_TABLE_NAME).inputFiles()
            if f"={month}/" in path
        }

    stage_by_month(
        warehouse,
        create_df(
            spark, POSTS, [make_post(n, n) for n in range(1, 6)] + [make_post(6, 5)]
        ),
    )
    unchanged_files = list_partition_files("2020-01") | list_partition_files("2020-02")
    updates_df = create_df(
        spark,
        POST_UPDATES,
        [
            update(1, make_post(1, 1)),
            update(2, make_post(2, 2, score=9, last_activity_date=None)),
            update(3, make_post(3, None)),
            update(4, make_post(4, 9), deleted=True),
            update(5, make_post(5, 5, body="")),
        ],
    )
    assert restage_months(warehouse, updates_df) == [
        "2020-03",
        "2020-04",
        "2020-05",
        "unknown",
    ]
    assert (
        list_partition_files("2020-01") | list_partition_files("2020-02")
        == unchanged_files
        and len(unchanged_files) == 2
    )
    assert collect_sorted_rows(warehouse.table(MONTHLY_TABLE_NAME), "id", "month") == [
        (1, "2020-01"),
        (2, "2020-02"),
        (3, "unknown"),
        (5, "2020-05"),
        (6, "2020-05"),
    ]
    assert restage_months(warehouse, updates_df) == []


@pytest.mark.parametrize("direction", [1, -1])
def test_restage_result_is_independent_of_batch_order(spark, warehouse, direction):
    stage_by_month(warehouse, create_df(spark, POSTS, [post(1), post(2), post(3)]))
    older = [update(post_id, post(post_id, score=5)) for post_id in (1, 2, 3)]
    newer = [
        update(10, post(1), deleted=True),
        update(11, post(2, score=11)),
        update(12, post(3)),
    ]
    for updates in [older, newer][::direction]:
        restage_months(warehouse, create_df(spark, POST_UPDATES, updates))
    assert collect_sorted_rows(warehouse.table(MONTHLY_TABLE_NAME), "id", "score") == [
        (2, 11),
        (3, 1),
    ]


def test_backfills_day_that_arrives_out_of_order(spark, warehouse):
    feed = [update(n, post(n), day(n)) for n in (1, 2, 3)]
    load_pending_days(warehouse, create_df(spark, POST_UPDATES, feed[::2]))
    load_pending_days(warehouse, create_df(spark, POST_UPDATES, feed))
    assert collect_sorted_rows(warehouse.table("posts"), "id") == [(1,), (2,), (3,)]
    ledger_df = warehouse.table(LEDGER_TABLE).selectExpr(
        "day(load_day)", "updates", "posts_after"
    )
    assert collect_sorted_rows(ledger_df) == [(1, 1, 1), (2, 1, 3), (3, 1, 2)]


def test_reports_late_updates_for_already_loaded_days(spark, warehouse, tmp_path):
    on_time = [update(n, post(n), day(n)) for n in (1, 2, 3)]
    load_pending_days(warehouse, create_df(spark, POST_UPDATES, on_time))
    assert find_late_updates(
        warehouse, create_df(spark, POST_UPDATES, on_time * 2)
    ).isEmpty()

    late = [
        update(n, post(n), day(day_number))
        for n, day_number in enumerate([1, 3, 3, 4], 4)
    ]
    feed_df = create_df(spark, POST_UPDATES, on_time + late * 2)
    late_counts_df = find_late_updates(warehouse, feed_df).selectExpr(
        "day(load_day)", "updates", "missed"
    )
    assert collect_sorted_rows(late_counts_df) == [(1, 1, 1), (3, 1, 2)]

    feed_dir = str(tmp_path / "feed")
    output_dir = str(tmp_path / "missed")
    feed_df.write.parquet(feed_dir)
    since = day(3).date().isoformat()
    assert (
        main(
            [
                "missed",
                feed_dir,
                warehouse.root,
                "--since",
                since,
                "--output",
                output_dir,
            ]
        )
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(output_dir)) == [
        (day(3).date(), 1, 2)
    ]


def test_diff_distinguishes_null_from_empty_and_compares_full_strings(spark):
    long_text = "x" * 5000
    schema = "id long, text string, n long"
    old_rows = [
        (1, None, None),
        (2, None, 1),
        (3, long_text + "a", 1),
        (4, long_text, 1),
        (5, None, None),
    ]
    new_rows = [
        (1, None, None),
        (2, "", 2),
        (3, long_text + "b", 1),
        (4, long_text, 1),
        (6, None, None),
    ]
    snapshots = [spark.createDataFrame(rows, schema) for rows in (old_rows, new_rows)]
    assert collect_sorted_rows(diff_tables(*snapshots, "id")) == [
        (2, "changed", "text,n"),
        (3, "changed", "text"),
        (5, "removed", ""),
        (6, "added", ""),
    ]
