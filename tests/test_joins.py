from collections import Counter

import pytest
from hypothesis import given, settings as examples, strategies as st
from pyspark.sql import functions as F

from askhouse.operators.joins import Salting, lookup_join
from askhouse.operators.matching import find_substrings, join_packed_names
from tests.support import get_physical_plan, collect_sorted_rows, settings

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
few_examples = examples(max_examples=6, deadline=None, database=None, derandomize=True)


def text_list_strategy(alphabet, max_length):
    return st.lists(
        st.none() | st.text(alphabet, max_size=max_length), min_size=30, max_size=60
    )


def create_skewed_facts_df(spark):
    key = F.expr("CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END")
    return spark.range(30_000, numPartitions=4).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    facts_df = create_skewed_facts_df(spark)
    lookup_df = spark.createDataFrame(
        [(7, "a"), (7, "b"), (4, "c"), (None, "d")], "key long, value string"
    )
    with settings(spark, NO_BROADCAST_CONF):
        joined_df = lookup_join(facts_df, lookup_df, "key", how)
        assert "Broadcast" not in get_physical_plan(joined_df)
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            facts_df.join(lookup_df, "key", how)
        )


@pytest.mark.parametrize(
    "key",
    [
        "struct(key, 'x' AS s)",
        "string(key)",
        "make_timestamp_ntz(2017, 10, 15, 0, key % 9, 0)",
    ],
)
def test_salting_supports_any_join_key_type(spark, key):
    facts_df = create_skewed_facts_df(spark).withColumn("key", F.expr(key))
    lookup_df = spark.range(9).toDF("key").withColumn("key", F.expr(key))
    with settings(spark, NO_BROADCAST_CONF):
        assert collect_sorted_rows(
            lookup_join(facts_df, lookup_df, "key")
        ) == collect_sorted_rows(facts_df.join(lookup_df, "key"))


def test_hot_key_is_distributed_across_partitions(spark):
    lookup_df = spark.range(100).toDF("key")
    assert set(Salting.detect(create_skewed_facts_df(spark), "key").hot_values) - {
        None
    } == {7}
    with settings(spark, NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup_join(create_skewed_facts_df(spark), lookup_df, "key")
        rows_per_partition = Counter(
            collect_sorted_rows(joined_df.select(F.spark_partition_id()))
        )
    assert max(rows_per_partition.values()) < 0.4 * rows_per_partition.total()


def test_small_lookup_is_broadcast_without_shuffling_facts(spark):
    plan = get_physical_plan(
        lookup_join(create_skewed_facts_df(spark), spark.range(9).toDF("key"), "key")
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_lookup_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError):
        lookup_join(spark.range(1), spark.range(1), "id", "full")


@given(text_list_strategy("<<>>ab", 10), text_list_strategy("<>ab", 3))
@few_examples
def test_token_join_matches_substring_check(spark, packed_names, names):
    packed_df = spark.createDataFrame(
        list(enumerate(packed_names)), "row int, packed string"
    )
    names_df = spark.createDataFrame(list(enumerate(names)), "entry int, name string")
    expected = [
        (row_id, entry_id)
        for row_id, text in enumerate(packed_names)
        for entry_id, name in enumerate(names)
        if None not in (text, name) and f"<{name}>" in text
    ]
    joined_df = join_packed_names(packed_df, "packed", names_df, "name")
    assert collect_sorted_rows(joined_df, "row", "entry") == expected
    assert "NestedLoop" not in get_physical_plan(
        joined_df
    ) and "Cartesian" not in get_physical_plan(joined_df)


def test_token_join_finds_all_matches_above_broadcast_threshold(spark):
    simple_names_df = spark.range(200_000).selectExpr("string(id) AS name")
    names_df = simple_names_df.union(
        spark.createDataFrame([("1><2",), ("2><1",)], "name string")
    )
    packed_df = spark.createDataFrame(
        [("".join(f"<{n}>" for n in range(100_000)),)], "packed string"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50000"}):
        joined_df = join_packed_names(packed_df, "packed", names_df, "name")
        assert "_salt" in get_physical_plan(joined_df)
        assert {name for (name,) in joined_df.collect()} == {
            *map(str, range(100_000)),
            "1><2",
        }


@given(text_list_strategy("aa😀%", 40), text_list_strategy("aa😀%", 9))
@few_examples
def test_find_substrings_returns_first_match_position(spark, titles, names):
    titles = [
        title and title.rjust(row_id * 130, "-") for row_id, title in enumerate(titles)
    ]
    titles_df = spark.createDataFrame(list(enumerate(titles)), "row int, title string")
    names_df = spark.createDataFrame([(name,) for name in names], "name string")
    expected = {
        (row_id, name, title.index(name) + 1)
        for row_id, title in enumerate(titles)
        for name in names
        if title and name and name in title
    }
    assert collect_sorted_rows(
        find_substrings(titles_df, "title", names_df, "name")
    ) == sorted(expected)
