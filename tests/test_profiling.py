import bisect
import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from askhouse.operators import constraints, profiling
from askhouse.operators.checks import filter_failures, run_check
from askhouse.operators.suggestions import as_constraints, suggest
from askhouse.plans import profiles
from askhouse.plans.users import approx_tag_audience
from askhouse.plans.users_sql import EXACT_TAG_AUDIENCE
from tests.support import connect_duckdb, collect_sorted_rows

parametrize_sites = pytest.mark.parametrize(
    "site", ["large_site", "odd_site"], indirect=True
)


@pytest.fixture
def site(request):
    return request.getfixturevalue(request.param)


def iter_column_values(data_dir, *tables):
    connection = connect_duckdb(data_dir)
    for table in tables:
        for column in connection.table(table).columns:
            yield table, column, [
                value
                for value, in connection.sql(f"SELECT {column} FROM {table}").fetchall()
            ]


@pytest.fixture
def mixed_table(spark):
    return spark.range(200).selectExpr(
        "id",
        "IF(id < 100, double(id), NULL) AS `half filled`",
        "IF(id = 0, double('NaN'), 1.5D) AS with_nan",
        """CASE WHEN id < 150 THEN 'it\\'s "x"' WHEN id < 190 THEN '' ELSE 'é\\n' END AS kind""",
        "string(id * 0.5 - 3) AS `as.text`",
        "string(id % 2 = 0) AS flag",
        "string(NULL) AS nothing",
        "date_from_unix_date(int(id % 3)) AS day",
    )


def test_exact_profile_supports_mixed_column_types(mixed_table):
    profile = collect_sorted_rows(
        profiling.exact_profile(mixed_table),
        "column_name",
        "non_null",
        "distinct_values",
        "max_value",
        "min_length",
    )
    assert profile == [
        ("as.text", 200, 200, None, 3),
        ("day", 200, 3, None, None),
        ("flag", 200, 2, None, 4),
        ("half filled", 100, 100, None, None),
        ("id", 200, 200, 199, None),
        ("kind", 200, 3, None, 0),
        ("nothing", 0, 0, None, None),
        ("with_nan", 200, 2, None, None),
    ]


def test_histogram_cardinality_limit_is_exact(spark):
    df = spark.range(1000).selectExpr("id % 120 AS within", "id % 121 AS beyond", "id")
    assert Counter(
        collect_sorted_rows(profiling.value_histogram(df), "column_name")
    ) == {("within",): 120}
    assert profiling.value_histogram(df.select("id")).isEmpty()


def test_suggested_code_declares_passing_constraints(mixed_table):
    suggestions_df = suggest(mixed_table)
    code = [
        row[-1]
        for row in collect_sorted_rows(suggestions_df, "column_name", "rule", "code")
    ]
    assert 'completeness("half filled", at_least=0.43)' in code
    assert 'allowed("kind", ["it\'s \\"x\\"",""], at_least=0.91)' in code
    assert {
        'typed("as.text", "double")',
        'typed("flag", "boolean")',
        'unique("id")',
    } <= set(code)
    assert 'non_negative("with_nan")' not in code and not any(
        "nothing" in line for line in code
    )
    suggested_constraints = as_constraints(suggestions_df)
    assert [eval(line, vars(constraints)) for line in code] == suggested_constraints
    check = constraints.Check(
        "Suggested", constraints.CheckLevel.ERROR, suggested_constraints
    )
    assert filter_failures(run_check(mixed_table, check)).isEmpty()


def compute_expected_rules(values):
    row_count = len(values)
    non_nulls = [value for value in values if value is not None]
    counts = sorted(Counter(non_nulls).values(), reverse=True)

    def lower_confidence_bound(ratio):
        return (
            math.floor(
                (ratio - 1.96 * math.sqrt(ratio * (1 - ratio) / row_count)) * 100
            )
            / 100
        )

    if len(non_nulls) == row_count:
        yield "complete", None
        if len(counts) >= 0.92 * row_count:
            yield "unique", None
    elif len(non_nulls) > 0.2 * row_count:
        yield "completeness", lower_confidence_bound(len(non_nulls) / row_count)
    if non_nulls and isinstance(non_nulls[0], int) and min(non_nulls) >= 0:
        yield "non_negative", None
    if non_nulls and isinstance(non_nulls[0], int | str) and len(counts) <= 120:
        top_k = next(
            n for n in range(1, 121) if sum(counts[:n]) * 10 >= len(non_nulls) * 9
        )
        if counts.count(1) * 10 <= len(counts):
            yield "allowed", None
        if counts.count(1) * 10 <= len(counts) * 4 and top_k < len(counts):
            yield "mostly_allowed", lower_confidence_bound(
                sum(counts[:top_k]) / len(non_nulls)
            )


@parametrize_sites
def test_suggestions_match_reference_implementation(spark, site):
    expected = [
        (table, column, *rule)
        for table, column, values in iter_column_values(site, "posts", "tags")
        for rule in compute_expected_rules(values)
    ]
    assert collect_sorted_rows(
        profiles.suggest_constraints(spark, site).drop("code")
    ) == sorted(expected)


@parametrize_sites
def test_approx_distinct_counts_are_within_tolerance(spark, site):
    estimates = {
        row[:2]: row[2:]
        for row in profiles.approx_column_profile(spark, site).collect()
    }
    for table, column, values in iter_column_values(site, "posts", "tags", "lineitem"):
        non_null_count, estimate = estimates.pop((table, column))
        distinct_count = len(set(values) - {None})
        assert non_null_count == len(values) - values.count(None)
        assert abs(estimate - distinct_count) <= 0.03 * distinct_count
    assert not estimates


@parametrize_sites
def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, site):
    values_by_column = {
        column: values for _, column, values in iter_column_values(site, "posts")
    }
    values_by_column["body_length"] = [
        len(body) for body in values_by_column["body"] if body is not None
    ]
    estimates = profiles.approx_numeric_quantiles(spark, site).collect()
    assert len(estimates) == 36
    for measure, percentile, non_null_count, estimate in estimates:
        values = sorted(
            value for value in values_by_column[measure] if value is not None
        )
        assert non_null_count == len(values) and estimate in (values or [None])
        assert (
            bisect.bisect_left(values, estimate)
            <= (percentile + 0.5) / 100 * non_null_count
        )
        assert (
            bisect.bisect_right(values, estimate)
            >= (percentile - 0.5) / 100 * non_null_count
        )


def test_quantiles_of_all_null_column_are_null(spark):
    df = spark.range(3).selectExpr("bigint(NULL) AS n")
    assert collect_sorted_rows(profiling.approximate_quantiles(df, [50])) == [
        ("n", 50, 0, None)
    ]


@parametrize_sites
def test_heavy_hitters_are_detected_within_error_bounds(spark, site):
    posts = (
        connect_duckdb(site)
        .sql("SELECT owner_user_id, last_editor_user_id, tags FROM posts")
        .fetchall()
    )
    exact_counts = Counter()
    for owner, editor, tags in posts:
        users = {"owner_user_id": owner, "last_editor_user_id": editor}
        exact_counts.update(
            (column, str(user)) for column, user in users.items() if user is not None
        )
        exact_counts.update(
            {("tag", token) for token in re.findall("<([^<>]*)>", tags or "")}
        )
    estimates = {row[:2]: row[2] for row in profiles.heavy_keys(spark, site).collect()}
    assert {
        key for key, count in exact_counts.items() if count >= 0.01 * len(posts)
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert exact_counts[key] >= 0.005 * len(posts)
        assert abs(estimate - exact_counts[key]) <= 0.0025 * len(posts)


def test_heavy_hitter_is_detected_among_many_values_per_row(spark):
    df = spark.range(5000, numPartitions=7)
    values = F.expr(
        "transform(sequence(0, 59), n -> IF(n = 0 AND id % 100 = 0, 'heavy', concat(id, '-', n)))"
    )
    [(_, value, estimate)] = collect_sorted_rows(
        profiling.find_heavy_hitters(df, {"key": values}, share=0.01)
    )
    assert value == "heavy" and abs(estimate - 50) <= 12


@parametrize_sites
def test_approx_tag_audience_is_within_tolerance(spark, site):
    exact_counts = {
        row[:2]: row[2:]
        for row in connect_duckdb(site).sql(EXACT_TAG_AUDIENCE).fetchall()
    }
    estimates = approx_tag_audience(spark, site).collect()
    assert len(estimates) == len(exact_counts)
    for tag_name, year, post_count, estimate in estimates:
        expected_posts, expected_users = exact_counts[tag_name, year]
        assert post_count == expected_posts and abs(estimate - expected_users) <= max(
            0.05 * expected_users, 2
        )
