import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from askhouse.operators.itemsets import Baskets
from tests.support import collect_sorted_rows


def gather(spark, groups):
    memberships = [
        (group_id, item) for group_id, items in enumerate(groups) for item in items
    ]
    return Baskets.gather(
        spark.createDataFrame(memberships, "g long, item long"), "g", "item"
    )


@pytest.mark.parametrize("least_shared", [1, 2, 3])
def test_pair_counts_are_exact_for_small_and_large_baskets(spark, least_shared):
    rng = random.Random(0)
    sizes = [120, 150, 110] + [rng.randrange(8) for _ in range(600)]
    groups = [sorted(rng.sample(range(300), size)) for size in sizes]
    item_counts = Counter(item for items in groups for item in items)
    pair_counts = Counter(pair for items in groups for pair in combinations(items, 2))
    expected = [
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= least_shared
    ]
    pairs_df = gather(spark, groups).pairs(least_shared)
    assert collect_sorted_rows(
        pairs_df, "item_a", "item_b", "shared", "groups_a", "groups_b"
    ) == sorted(expected)


def test_large_basket_avoids_enumerating_all_pairs(spark):
    baskets = gather(spark, [range(100_000), [1, 2], [2, 3, -1]])
    assert collect_sorted_rows(baskets.pairs(2), "item_a", "item_b", "shared") == [
        (1, 2, 2),
        (2, 3, 2),
    ]


def test_itemset_at_minimum_support_is_frequent(spark):
    baskets = gather(spark, [[1, 2]] * 7 + [[3, 4]] * 6 + [[n] for n in range(10, 97)])
    assert collect_sorted_rows(baskets.frequent_sets(1, Fraction(7, 100))) == [
        ([1], 7),
        ([1, 2], 7),
        ([2], 7),
    ]
