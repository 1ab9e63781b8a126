"""Tests for JDBC publishing, using the embedded database that ships with Spark."""

import pytest
from askhouse.plans.export import publish_to_external_database
from askhouse.plans.loading_sql import LOAD_OUTCOME
from askhouse.plans.suites import NON_EMPTY_MINIMUM_ROWS
from tests.support import connect_duckdb, collect_sorted_rows


def test_publishes_all_staged_rows(spark, sample_site):
    staged_counts = (
        connect_duckdb(sample_site)
        .sql(LOAD_OUTCOME)
        .select("table_name, staged_rows")
        .fetchall()
    )
    published_df = publish_to_external_database(
        spark, sample_site, NON_EMPTY_MINIMUM_ROWS
    )
    assert collect_sorted_rows(published_df, "table_name", "published_rows") == sorted(
        [*staged_counts, ("check_results", 44)]
    )


def test_publishes_only_check_results_below_minimum_row_counts(spark, sample_site):
    published_df = publish_to_external_database(spark, sample_site)
    assert collect_sorted_rows(published_df, "table_name", "published_rows") == [
        ("check_results", 44)
    ]
