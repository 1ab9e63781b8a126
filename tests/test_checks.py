import pytest

from askhouse.model import POSTS
from askhouse.operators import constraints as c
from askhouse.operators.checks import SUMMARY_COLUMNS, filter_failures, run_check
from askhouse.plans.inputs import read_table
from askhouse.plans.quality import check_results, quarantine_invalid_rows
from askhouse.plans.quality_sql import CHECK_STATUSES
from askhouse.plans.suites import posts_check, site_checks
from tests.support import (
    assert_matches_sql,
    create_df,
    get_physical_plan,
    post,
    collect_sorted_rows,
)


def collect_check_results(df, *constraints, level=c.CheckLevel.WARNING):
    return {
        row.constraint_name: row
        for row in run_check(df, c.Check("Check", level, constraints)).collect()
    }


@pytest.fixture
def numbers(spark):
    return spark.createDataFrame([(1,), (1,), (2,), (-3,), (None,)], "n long")


SAMPLE_CONSTRAINTS = (
    c.size(5),
    c.completeness("n", 0.8),
    c.unique("n"),
    c.non_negative("n"),
    c.allowed("n", ["1", 2, "x"]),
)


def test_check_reports_metrics_statuses_and_offending_rows(numbers):
    results = {
        name: (row.metric, row.constraint_status, row.offending_rows)
        for name, row in collect_check_results(numbers, *SAMPLE_CONSTRAINTS).items()
    }
    assert results == {
        "size": (5, "Success", None),
        "completeness(n)": (0.8, "Success", 1),
        "unique(n)": (0.5, "Failure", 2),
        "non_negative(n)": (0.8, "Failure", 1),
        "allowed(n)": (0.8, "Failure", 1),
    }


def test_ratio_metrics_are_null_and_fail_on_empty_table(numbers):
    rows = collect_check_results(numbers.filter("n > 9"), *SAMPLE_CONSTRAINTS).values()
    assert [row.metric for row in rows] == [0, None, None, None, None]
    assert {row.constraint_status for row in rows} == {"Failure"}
    assert all(row.constraint_message for row in rows)


def test_single_failure_sets_check_status_to_check_level(numbers):
    passing = collect_check_results(numbers, c.size(), level=c.CheckLevel.ERROR)
    failing = collect_check_results(
        numbers, c.size(), c.completeness("n", 0.9), level=c.CheckLevel.ERROR
    )
    assert passing["size"].check_status == "Success"
    assert (failing["size"].check_status, failing["size"].constraint_message) == (
        "Error",
        "",
    )
    assert failing["completeness(n)"].constraint_message == (
        "Measured 0.8; at least 0.9 is required."
        " A share of at least 0.9 of the rows should have a value."
    )


def test_supports_custom_assertions_and_predicates(numbers):
    results = collect_check_results(
        numbers,
        c.size().asserting(lambda n: n < 5, "Too many."),
        c.satisfies("odd", "n % 2 != 0", 0.6),
    )
    assert results["size"].constraint_message == "Measured 5.0. Too many."
    assert (results["odd"].metric, results["odd"].constraint_status) == (0.6, "Success")


def test_escapes_special_characters_in_column_names_and_values(spark):
    column = "a.b `c`"
    values = ["it's", "back\\slash", "${spark.app.name}", "line\nbreak", ""]
    df = spark.createDataFrame([(value,) for value in [*values, "other"]], [column])
    results = collect_check_results(
        df,
        c.allowed(column, values),
        c.unique(column),
        c.typed(column, "bigint"),
        c.non_negative(column),
    )
    assert [row.offending_rows for row in results.values()] == [1, 0, 6, 6]


def test_composite_key_uniqueness_ignores_rows_with_nulls(spark):
    df = spark.createDataFrame(
        [(1, "a"), (1, "b"), (1, None), (1, None)], "n long, s string"
    )
    assert collect_check_results(df, c.unique("n", "s"))["unique(n,s)"].metric == 1


def test_null_status_counts_as_failure(spark):
    results_df = spark.createDataFrame(
        [("Success",), ("Failure",), (None,)], "constraint_status string"
    )
    assert collect_sorted_rows(filter_failures(results_df)) == [(None,), ("Failure",)]


def test_check_requires_constraints():
    with pytest.raises(ValueError):
        c.Check("Empty", c.CheckLevel.WARNING, ())


def test_site_checks_define_44_constraints():
    assert [len(check.constraints) for check in site_checks().values()] == [26, 12, 6]


def test_posts_check_uses_one_scan_plus_id_only_scan(spark, sample_site):
    plan = get_physical_plan(
        run_check(read_table(spark, sample_site, POSTS), posts_check())
    )
    assert plan.count("FileScan") == 2 and "ReadSchema: struct<id:bigint>" in plan
    assert "Join" not in plan


def test_stored_report_matches_reference_sql(spark, sample_site):
    report_df = check_results(spark, sample_site)
    assert tuple(report_df.columns) == SUMMARY_COLUMNS
    assert_matches_sql(
        report_df.drop("constraint_message"), CHECK_STATUSES, sample_site
    )
    assert report_df.filter(
        "(constraint_message = '') != (constraint_status = 'Success')"
    ).isEmpty()


def test_invalid_rows_are_quarantined_unchanged_with_reasons(spark, staging):
    valid = post(1, title=None, body="")
    invalid = post(2, body=None, view_count=-1, post_type_id=3)
    quarantine_invalid_rows(
        create_df(spark, POSTS, [valid, invalid]), posts_check(), staging, "posts"
    )
    assert collect_sorted_rows(staging.read("posts")) == collect_sorted_rows(
        create_df(spark, POSTS, [valid])
    )
    reasons = "allowed(post_type_id),complete(body),non_negative(view_count)"
    assert collect_sorted_rows(staging.read("posts_quarantine")) == [
        (*create_df(spark, POSTS, [invalid]).first(), reasons)
    ]
