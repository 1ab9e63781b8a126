import pytest

from askhouse.cli import main
from askhouse.plans.deliveries import publish_valid_dump_records
from tests.support import (
    make_answer,
    post,
    collect_sorted_rows,
    tag,
    update,
    write_dump,
)

THREAD_POSTS = [post(1, tags="<a><c++><ghost><a>"), make_answer(2, 1)]
KNOWN_TAGS = [tag(1, "a"), tag(2, "c++"), tag(3, "b")]


@pytest.fixture
def dump(tmp_path):
    return write_dump(tmp_path / "dump", THREAD_POSTS, KNOWN_TAGS)


def snapshot_tables(warehouse):
    return {
        name: collect_sorted_rows(warehouse.table(name))
        for name in warehouse.names()
        if "__" not in name
    }


def test_publishes_valid_records_and_quarantines_invalid_ones(warehouse, tmp_path):
    # The invalid records are synthetic test data.
    posts = [post(1, score=5), '<row Id="2" Score="x"/>', post(1, score=6, tags="<b>")]
    publish_valid_dump_records(
        warehouse, write_dump(tmp_path / "dump", posts, [*KNOWN_TAGS, tag(None, "b")])
    )
    assert collect_sorted_rows(warehouse.table("posts"), "id", "score") == [(1, 6)]
    assert collect_sorted_rows(warehouse.table("posts_tags")) == [(1, 3, "b")]
    assert collect_sorted_rows(warehouse.table("quarantined_records"), "reason") == [
        ("malformed",),
        ("no id",),
    ]


def test_cli_reports_validation_failure_and_success(
    spark, dump, staging, warehouse, capsys, tmp_path
):
    load_args = ["load", dump, staging.root, warehouse.root]
    assert main(load_args) == 1
    assert "Posts Check: size" in capsys.readouterr().err
    assert main([*load_args, "--resume", "--minimum-rows", "1", "1", "1"]) == 0
    assert main(["sql", warehouse.root, "SELECT max(tag_name) FROM posts_tags"]) == 0
    assert main(["suggest", staging.path("tags")]) == 0
    stdout = capsys.readouterr().out
    assert "c++" in stdout and 'unique("tag_name")' in stdout
    output_path = str(tmp_path / "ranking")
    assert (
        main(
            ["run", "plans.reports.popular_tags", staging.root, "--output", output_path]
        )
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(output_path)) == [
        ("a", 1),
        ("c++", 1),
    ]
