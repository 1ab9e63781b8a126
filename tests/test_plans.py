"""Check that query plans are suitable for large tables."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from askhouse.plans import ingest, quality, reports
from askhouse.plans.deliveries import daily_xml_load
from askhouse.streaming.xml_ingest import stream_xml_ingest
from tests.support import get_physical_plan

XML_FILE_JOBS = [
    ingest.xml_drop_malformed,
    ingest.xml_nested_elements,
    ingest.xml_scan_files,
    daily_xml_load,
    stream_xml_ingest,
]


@pytest.mark.parametrize("job", XML_FILE_JOBS)
def test_xml_job_writes_run_entirely_in_jvm(spark, sample_site, monkeypatch, job):
    original_init = DataFrameWriter.__init__
    plans = []

    def record_plan(writer, df):
        plans.append(get_physical_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", record_plan)
    result_df = job(spark, sample_site)
    assert plans
    assert not re.search(
        "Python|InArrow|InPandas", "".join([*plans, get_physical_plan(result_df)])
    )


def test_popular_tags_are_sorted_by_post_count_descending(spark, sample_site):
    counts = [
        row.post_count for row in reports.popular_tags(spark, sample_site).collect()
    ]
    assert counts == sorted(counts, reverse=True)
