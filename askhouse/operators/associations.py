"""Learn feature-to-label association rules from co-occurrence counts.

The model is stored as a table, so it can grow to any size.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askhouse.operators.itemsets import Baskets
from askhouse.operators.joins import lookup_join
from askhouse.session import run_concurrently
from askhouse.sources.scratch import Scratch, materialize

# Pseudocount added to each feature's occurrences, as extra observations without the label.
_SMOOTHING = 2
# Minimum support count: a single co-occurrence could be due to chance.
_MIN_EXAMPLES = 2


class Associations(NamedTuple):
    """Learned rules (``feature``, ``label``, ``strength``) and priors (``label``, ``prior``)."""

    rules: DataFrame
    priors: DataFrame


def learn_associations(examples: DataFrame, min_strength: float) -> Associations:
    """Learn rules from rows with arrays of distinct ``features`` and distinct ``labels``.

    A rule's strength is how much the feature raises the label's probability above its prior. Rules
    below ``min_strength`` are dropped as noise. A feature present in every example therefore has
    no rules, and no feature has more than (labels per example) / ``min_strength`` rules.
    """
    feature = F.explode("features").alias("feature")
    label = F.explode("labels").alias("label")
    with Scratch(examples.sparkSession, "counts") as scratch:
        examples, total = scratch.save_and_count(examples)
        label_priors = (
            examples.select(label)
            .groupBy("label")
            .agg((F.count("*") / total).alias("prior"))
        )
        feature_counts = (
            examples.select(feature)
            .groupBy("feature")
            .agg(F.count("*").alias("occurrences"))
        )
        pairs = examples.select(feature, "labels").select("feature", label)
        pairs = (
            pairs.groupBy("feature", "label")
            .count()
            .filter(F.col("count") >= _MIN_EXAMPLES)
        )
        priors, occurrences, pair_counts = run_concurrently(
            scratch.spark,
            lambda: materialize(label_priors, "priors"),
            lambda: scratch.save(feature_counts),
            lambda: scratch.save(pairs),
        )
        candidates = lookup_join(
            lookup_join(pair_counts, occurrences, "feature"), priors, "label"
        )
        return Associations(_filter_strong_rules(candidates, min_strength), priors)


def learn_item_associations(baskets: Baskets, min_strength: float) -> DataFrame:
    """Learn item-to-item rules from baskets, scored as in ``learn_associations``."""
    directed_pairs = [
        F.struct(
            F.col(f"item_{antecedent}").alias("feature"),
            F.col(f"item_{consequent}").alias("label"),
            F.col("shared").alias("count"),
            F.col(f"groups_{antecedent}").alias("occurrences"),
            (F.col(f"groups_{consequent}") / baskets.groups).alias("prior"),
        )
        for antecedent, consequent in ("ab", "ba")
    ]
    candidates = baskets.pairs(_MIN_EXAMPLES).select(F.inline(F.array(*directed_pairs)))
    return _filter_strong_rules(candidates, min_strength)


def _filter_strong_rules(candidates: DataFrame, min_strength: float) -> DataFrame:
    strength = F.expr(f"(count - occurrences * prior) / (occurrences + {_SMOOTHING})")
    rules = candidates.select("feature", "label", strength.alias("strength"))
    return materialize(rules.filter(F.col("strength") >= min_strength), "rules")
