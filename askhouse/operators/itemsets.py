"""Item co-occurrence counts and frequent itemset mining."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askhouse.operators.joins import lookup_join, union_all
from askhouse.sources.scratch import Scratch, materialize

# For baskets above this size, look up candidate pairs where possible instead of enumerating all.
_LARGE_BASKET_SIZE = 100
_PAIR_COLUMNS = ["item_a", "item_b"]


@dataclass(frozen=True)
class Baskets:
    """A materialized table of sorted ``items`` per group, with its row count and max basket size.

    A group's items must fit in one row, which holds if they were parsed from a single string.
    """

    rows: DataFrame
    groups: int
    most_items: int

    @classmethod
    def gather(cls, memberships: DataFrame, group_col: str, item_col: str) -> Baskets:
        baskets = memberships.groupBy(group_col).agg(
            F.sort_array(F.collect_set(item_col))
        )
        df, (basket_count, max_size) = Scratch(
            memberships.sparkSession, "baskets"
        ).save_and_measure(
            baskets.toDF("basket", "items"),
            F.struct(F.count("*"), F.max(F.size("items"))),
        )
        return cls(df, basket_count, max_size or 0)

    def item_counts(self) -> DataFrame:
        """Return each ``item`` with the number of ``groups`` that contain it."""
        return (
            _explode_baskets(self.rows)
            .groupBy("item")
            .agg(F.count("*").alias("groups"))
        )

    def pairs(self, min_count: int = 1) -> DataFrame:
        """Return the pairs ``item_a`` < ``item_b`` that co-occur in at least ``min_count`` baskets.

        ``shared`` is the co-occurrence count; ``groups_a`` and ``groups_b`` are per-item counts.
        """
        counts = materialize(self.item_counts(), "item-counts")
        with Scratch(self.rows.sparkSession, "candidates") as scratch:
            if min_count > 1 and self.most_items > _LARGE_BASKET_SIZE:
                pair_counts = self._repeated_pairs(min_count, scratch)
            else:
                pair_counts = _count_basket_pairs(self.rows)
            pairs = materialize(
                pair_counts.filter(F.col("shared") >= min_count), "pairs"
            )
        for side in "ab":
            item_col = f"item_{side}"
            pairs = lookup_join(
                pairs, counts.toDF(item_col, f"groups_{side}"), item_col
            )
        return pairs

    def frequent_sets(self, min_count: int, min_support: Fraction) -> DataFrame:
        """Return frequent itemsets of any size, as sorted ``items`` with a ``groups`` count."""
        required_count = max(min_count, math.ceil(min_support * self.groups))
        # FP-growth takes a fraction and rounds up to a whole count, so subtract half a basket.
        support = min((required_count - 0.5) / max(self.groups, 1), 1.0)
        fp_growth = FPGrowth(itemsCol="items", minSupport=support)
        itemsets = fp_growth.fit(self.rows).freqItemsets.filter(
            F.col("freq") >= required_count
        )
        return itemsets.select(
            F.sort_array("items").alias("items"), F.col("freq").alias("groups")
        )

    def lift(self) -> Column:
        """Return the lift for a row of ``pairs``: observed co-occurrences divided by expected."""
        return F.col("shared") / F.col("groups_a") * self.groups / F.col("groups_b")

    def _repeated_pairs(self, min_count: int, scratch: Scratch) -> DataFrame:
        """Return exact counts of candidate pairs without enumerating all pairs in large baskets.

        A pair can reach ``min_count`` only if it occurs in a small basket, or if both its items
        occur in at least ``min_count`` large baskets.
        """
        is_large = F.size("items") > _LARGE_BASKET_SIZE
        small_pairs = scratch.save(_count_basket_pairs(self.rows.filter(~is_large)))
        large_items = scratch.save(_explode_baskets(self.rows.filter(is_large)))
        frequent_items = (
            large_items.groupBy("item").count().filter(F.col("count") >= min_count)
        )
        pruned = lookup_join(large_items, frequent_items, "item", "left_semi").groupBy(
            "basket"
        )
        pruned_pairs = _count_basket_pairs(
            pruned.agg(F.sort_array(F.collect_set("item")).alias("items"))
        )
        candidates = scratch.save(
            union_all([small_pairs, pruned_pairs]).select(_PAIR_COLUMNS).distinct()
        )
        large_pairs = (
            lookup_join(candidates, large_items.toDF("basket", "item_a"), "item_a")
            .join(
                large_items.toDF("basket", "item_b"), ["basket", "item_b"], "left_semi"
            )
            .withColumn("shared", F.lit(1))
        )
        return (
            union_all([small_pairs, large_pairs])
            .groupBy(_PAIR_COLUMNS)
            .agg(F.sum("shared").alias("shared"))
        )


def jaccard() -> Column:
    """Return the Jaccard similarity (intersection over union) for a row of ``Baskets.pairs``."""
    return F.col("shared") / (F.col("groups_a") + F.col("groups_b") - F.col("shared"))


def _explode_baskets(baskets: DataFrame) -> DataFrame:
    return baskets.select("basket", F.explode("items").alias("item"))


def _count_basket_pairs(baskets: DataFrame) -> DataFrame:
    """Return each item pair with its co-occurrence count, ``shared``.

    Baskets are first exploded into (item, suffix) rows. Grouping these merges identical suffixes
    before any pairs are generated, and distributes a large basket across many tasks.
    """
    suffix = F.slice("items", F.col("index") + 2, F.size("items"))
    return (
        baskets.select("items", F.posexplode("items").alias("index", "item_a"))
        .filter(F.col("index") + 1 < F.size("items"))
        .groupBy("item_a", suffix.alias("later"))
        .agg(F.count("*").alias("groups"))
        .select("item_a", F.explode("later").alias("item_b"), "groups")
        .groupBy(_PAIR_COLUMNS)
        .agg(F.sum("groups").alias("shared"))
    )
