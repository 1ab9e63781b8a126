"""Streaming jobs produce the same tables regardless of micro-batch boundaries and restarts."""

import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from askhouse.model import POST_UPDATES, POSTS, POSTS_TAGS, TAGS
from askhouse.plans.inputs import read_table
from askhouse.plans.links import link_posts_to_tags
from askhouse.plans.merging import initialize_warehouse
from askhouse.plans.merging_sql import MERGED_POSTS
from askhouse.streaming import results_sql
from askhouse.streaming.daily_checks import DailyChecks
from askhouse.streaming.quick_answers import QuickAnswers
from askhouse.streaming.runtime import read_deliveries, read_feed
from askhouse.streaming.update_log import UpdateLog
from askhouse.streaming.upserts import PostUpsertJob, TagCountJob
from askhouse.streaming.xml_ingest import XmlIngestJob
from tests.support import (
    make_answer,
    assert_matches_sql,
    create_df,
    post,
    collect_sorted_rows,
    update,
    write_xml,
)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def scrambled_feed(spark, odd_site, tmp_path):
    """Stream the feed as three out-of-order micro-batches with duplicates split across them."""
    input_dir = str(tmp_path / "inbox")
    read_table(spark, odd_site, POST_UPDATES).repartition(3).write.parquet(input_dir)
    return read_feed(spark, input_dir, max_files_per_batch=1)


def run_with_restart(job, stream_df):
    """Fail the job between the second batch's writes and its checkpoint commit, then restart."""
    original_handle, batch_ids = job.handle, []

    def handle_and_fail_once(batch_df, batch_id):
        original_handle(batch_df, batch_id)
        batch_ids.append(batch_id)
        if batch_ids == [0, 1]:
            raise RuntimeError("stopped on purpose")

    job.handle = handle_and_fail_once
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        job.start(stream_df).awaitTermination()
    job.start(stream_df).awaitTermination()
    assert batch_ids == [0, 1, 1, 2]


def test_update_log_deduplicates_across_restart(
    spark, odd_site, folder, scrambled_feed
):
    job = UpdateLog(spark, folder)
    run_with_restart(job, scrambled_feed)
    assert_matches_sql(job.log.read(), "SELECT DISTINCT * FROM post_updates", odd_site)


def test_post_upserts_match_sql_after_restart(spark, odd_site, folder, scrambled_feed):
    warehouse = initialize_warehouse(spark, odd_site, POSTS, TAGS, POSTS_TAGS)
    run_with_restart(PostUpsertJob(warehouse, folder), scrambled_feed)
    assert_matches_sql(warehouse.table("posts"), MERGED_POSTS, odd_site)
    expected_links_df = link_posts_to_tags(
        warehouse.table("posts"), warehouse.table("tags")
    )
    assert collect_sorted_rows(warehouse.table("posts_tags")) == collect_sorted_rows(
        expected_links_df
    )


def test_tag_counts_match_sql_after_restart(
    spark, odd_site, warehouse, folder, scrambled_feed
):
    job = TagCountJob(warehouse, folder)
    job.begin(read_table(spark, odd_site, POSTS), read_table(spark, odd_site, TAGS))
    run_with_restart(job, scrambled_feed)
    assert_matches_sql(warehouse.table("tag_counts"), results_sql.TAG_COUNTS, odd_site)


def test_concurrent_jobs_can_share_feed_and_warehouse(
    spark, odd_site, folder, scrambled_feed
):
    warehouse = initialize_warehouse(spark, odd_site, POSTS, TAGS)
    upsert_job = PostUpsertJob(warehouse, f"{folder}/a")
    count_job = TagCountJob(warehouse, f"{folder}/b")
    count_job.begin(warehouse.table("posts"), warehouse.table("tags"))
    for query in [
        job.start(scrambled_feed, every="1 second") for job in (upsert_job, count_job)
    ]:
        query.processAllAvailable()
        query.stop()
    assert_matches_sql(warehouse.table("posts"), MERGED_POSTS, odd_site)
    assert_matches_sql(warehouse.table("tag_counts"), results_sql.TAG_COUNTS, odd_site)


def test_daily_checks_match_sql_after_restart(
    odd_site, warehouse, folder, scrambled_feed
):
    job = DailyChecks(warehouse, folder)
    run_with_restart(job, scrambled_feed)
    assert_matches_sql(
        warehouse.table("daily_checks").drop("with_owner"),
        results_sql.DAILY_CHECKS,
        odd_site,
    )
    assert_matches_sql(job.set_aside(), results_sql.EXCLUDED_UPDATES, odd_site)


def test_new_checkpoint_does_not_double_count_updates(spark, warehouse, folder):
    feed = [update(post_id, post(post_id)) for post_id in (1, 2)]
    DailyChecks(warehouse, f"{folder}/old").handle(
        create_df(spark, POST_UPDATES, feed[:1]), 0
    )
    DailyChecks(warehouse, f"{folder}/new").handle(
        create_df(spark, POST_UPDATES, feed), 0
    )
    assert collect_sorted_rows(warehouse.table("daily_checks"), "updates") == [(2,)]


def test_late_row_does_not_trigger_full_state_scan(spark, warehouse, folder):
    log_job = UpdateLog(spark, f"{folder}/log")
    answers_job = QuickAnswers(warehouse, f"{folder}/pairs")
    history_df = create_df(
        spark,
        POST_UPDATES,
        [update(post_id, post(post_id)) for post_id in range(16_000)],
    )
    late_df = create_df(
        spark,
        POST_UPDATES,
        [update(5, post(5)), update(16_000, make_answer(16_000, 7))],
    )
    for job, state in ((log_job, log_job.seen), (answers_job, answers_job.sightings)):
        state.range_bytes = 6_000
        job.handle(history_df, 0)
        job.handle(history_df.limit(1), 1)
        # Corrupt the files of unrelated key ranges so the batch fails if it reads any of them.
        unrelated_files = set(state.records().inputFiles())
        unrelated_files -= set(
            state.records(
                near=late_df.selectExpr("*", "7L AS question_id")
            ).inputFiles()
        )
        assert len(unrelated_files) > 10
        for path in unrelated_files:
            Path(path.removeprefix("file://")).write_bytes(b"not Parquet")
        job.handle(late_df, 2)
    assert log_job.log.read().count() == 16_001
    assert collect_sorted_rows(warehouse.table("quick_answers")) == [(7, 16_000, 0)]


def test_quick_answers_match_sql_after_restart(
    odd_site, warehouse, folder, scrambled_feed
):
    run_with_restart(QuickAnswers(warehouse, folder), scrambled_feed)
    assert_matches_sql(
        warehouse.table("quick_answers"), results_sql.QUICK_ANSWERS, odd_site
    )


def test_xml_ingest_writes_exactly_once_across_restart(spark, folder, tmp_path):
    # Three identical deliveries, each with a synthetic truncated line.
    for file_id in (1, 2, 3):
        write_xml(
            tmp_path / "inbox" / f"{file_id}.xml",
            "posts",
            [post(1), " <row Id=", post(1)],
        )
    job = XmlIngestJob(spark, folder)
    assert job.staged.read().isEmpty()
    run_with_restart(
        job, read_deliveries(spark, str(tmp_path / "inbox"), max_files_per_batch=1)
    )
    assert collect_sorted_rows(
        job.staged.read(), *POSTS.columns
    ) == collect_sorted_rows(create_df(spark, POSTS, [post(1)] * 6))
    assert collect_sorted_rows(job.quarantine.read(), "file_id", "raw_line") == [
        (n, " <row Id=") for n in (1, 2, 3)
    ]


def test_ingests_file_with_old_modification_time(spark, folder, tmp_path):
    job = XmlIngestJob(spark, folder)
    input_dir = tmp_path / "inbox"
    write_xml(input_dir / "2.xml", "posts", [post(2)])
    job.start(read_deliveries(spark, str(input_dir))).awaitTermination()
    os.utime(write_xml(input_dir / "1.xml", "posts", [post(1)]), (1e9, 1e9))
    job.start(read_deliveries(spark, str(input_dir))).awaitTermination()
    assert collect_sorted_rows(job.staged.read(), "id") == [(1,), (2,)]


def test_file_listing_task_count_is_bounded(spark, folder, tmp_path):
    session = spark.newSession()
    sc = spark.sparkContext
    file_ids = range(40 + 2 * sc.defaultParallelism)
    for file_id in file_ids:
        write_xml(
            tmp_path / "inbox" / f"day-{file_id}" / f"{file_id}.xml",
            "posts",
            [post(file_id)],
        )
    job = XmlIngestJob(session, folder)
    query = job.start(read_deliveries(session, str(tmp_path / "inbox")))
    query.awaitTermination()
    tracker = sc.statusTracker()
    job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(query.runId))
    task_counts = [
        tracker.getStageInfo(stage_id).numTasks
        for info in job_infos
        for stage_id in info.stageIds
    ]
    assert max(task_counts) <= 2 * sc.defaultParallelism
    assert collect_sorted_rows(job.staged.read(), "file_id", "id") == [
        (n, n) for n in file_ids
    ]
