import random
from datetime import timedelta

import numpy as np
from pyspark.sql import functions as F

from askhouse.operators.ranking import exact_quantiles, number_rows, top_per_group
from askhouse.operators.timelines import with_latest_marker_time, build_validity_periods
from tests.support import (
    assert_same_rows,
    day,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)


def test_top_per_group_limits_rows_before_shuffle(spark):
    top_df = top_per_group(
        spark.range(100).selectExpr("id % 2 AS g", "id"), ["g"], [F.desc("id")], 2
    )
    plan = get_physical_plan(top_df)
    assert plan.index("Exchange") < plan.index("Partial")
    assert collect_sorted_rows(top_df) == [
        (0, 96, 2),
        (0, 98, 1),
        (1, 97, 2),
        (1, 99, 1),
    ]


def test_rows_are_numbered_across_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = number_rows(spark.range(1000), [F.desc("id")], "n")
    assert collect_sorted_rows(numbered_df) == [(n, 1000 - n) for n in range(1000)]


def test_quantiles_are_exact(spark):
    rng = random.Random(0)
    groups = {
        "one": [5.0],
        "ties": [0.0] * 9 + [7.0],
        "one bin": [1e6 + rng.random() for _ in range(101)],
        "wide": [rng.choice([-1, 1]) * rng.lognormvariate(0, 6) for _ in range(2000)],
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    df = spark.createDataFrame(
        [*rows, ("one", None), ("none", None)], "g string, v double"
    )
    probabilities = {"least": 0.0, "median": 0.5, "high": 0.9, "greatest": 1.0}
    expected = [
        (name, *np.quantile(values, list(probabilities.values())).tolist())
        for name, values in groups.items()
    ]
    assert_same_rows(exact_quantiles(df, "g", "v", probabilities).collect(), expected)


def generate_events():
    rng = random.Random(0)
    return [
        (n, n % 3, day(1) + timedelta(minutes=rng.randrange(400)), rng.random() < 0.1)
        for n in range(400)
    ]


EVENTS_SCHEMA = "n long, key long, at timestamp_ntz, is_mark boolean"


def test_validity_periods_span_timeline_partitions(spark):
    deduplicated = {(key, ts): n for n, key, ts, _ in generate_events()}
    expected = [
        (
            n,
            min(
                (
                    other_ts
                    for other_key, other_ts in deduplicated
                    if other_key == key and other_ts > ts
                ),
                default=None,
            ),
        )
        for (key, ts), n in deduplicated.items()
    ]
    periods_df = build_validity_periods(
        spark.createDataFrame(generate_events(), EVENTS_SCHEMA), "key", "at", "n"
    )
    assert collect_sorted_rows(periods_df, "n", "valid_to") == sorted(expected)


def test_latest_marker_time_is_forward_filled_across_timeline_partitions(spark):
    markers = [(key, ts) for _, key, ts, is_marker in generate_events() if is_marker]
    expected = [
        (
            n,
            max(
                (
                    marker_ts
                    for marker_key, marker_ts in markers
                    if marker_key == key and marker_ts <= ts
                ),
                default=None,
            ),
        )
        for n, key, ts, _ in generate_events()
    ]
    marked_df = with_latest_marker_time(
        spark.createDataFrame(generate_events(), EVENTS_SCHEMA),
        "key",
        "at",
        F.col("is_mark"),
    )
    assert collect_sorted_rows(marked_df, "n", "marked_at") == expected
