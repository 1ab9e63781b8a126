"""Equi-joins that keep partitions balanced when the join key is skewed."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType

from askhouse.functions.sql import quoted

SALT_COLUMN = "_salt"

# Fraction of rows sampled to detect hot keys. Affects only partitioning, never the join result.
_SAMPLE_FRACTION = 0.02


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(size_bytes)) <= threshold


@dataclass(frozen=True)
class Salting:
    """Salts a skewed join key to distribute its hot values across tasks.

    Join ``spread(facts)`` with ``replicate(lookup)`` on the key and ``SALT_COLUMN``. The result
    matches the unsalted join regardless of which values are treated as hot.
    """

    key: str
    key_type: DataType
    hot_values: tuple
    splits: int

    @classmethod
    def detect(cls, facts: DataFrame, key: str) -> Salting:
        """Detect hot keys: values that would each fill more than half a shuffle partition.

        There are at most two per partition, so the list stays small at any data size.
        """
        num_salts = get_shuffle_partitions(facts.sparkSession)
        sample = facts.select(key).sample(_SAMPLE_FRACTION, seed=0)
        counts = sample.rollup(key).agg(F.grouping(key), F.count("*").alias("_rows"))
        top_counts = counts.orderBy(F.desc("_rows")).take(2 * num_salts + 1)
        total = max((count for _, _, count in top_counts), default=0)
        hot_values = [
            value
            for value, is_total, count in top_counts
            if not is_total and count * 2 * num_salts > total
        ]
        return cls(key, sample.schema[0].dataType, tuple(hot_values), num_salts)

    def spread(self, facts: DataFrame) -> DataFrame:
        """Assign each row with a hot or null key a salt that is stable across task retries.

        The salt hashes the row's integer columns, plus its partition id to also split duplicates.
        """
        integer_cols = [
            quoted(f.name) for f in facts.schema if isinstance(f.dataType, IntegralType)
        ]
        row_hash = F.xxhash64(F.spark_partition_id(), *integer_cols)
        is_hot = F.col(self.key).isNull() | self._is_hot()
        salt = F.when(is_hot, F.pmod(row_hash, self.splits).cast("int")).otherwise(0)
        return facts.withColumn(SALT_COLUMN, salt)

    def replicate(self, lookup: DataFrame) -> DataFrame:
        """Replicate the lookup rows for hot keys once per salt value."""
        max_salt = F.when(self._is_hot(), self.splits - 1).otherwise(0)
        return lookup.withColumn(SALT_COLUMN, F.explode(F.sequence(F.lit(0), max_salt)))

    def _is_hot(self) -> Column:
        return F.col(self.key).isin(
            [_literal(v).cast(self.key_type) for v in self.hot_values]
        )


def _literal(value: object) -> Column:
    return F.struct(*map(_literal, value)) if isinstance(value, Row) else F.lit(value)


def lookup_join(
    facts: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed fact table to a lookup table with few rows per key.

    A lookup table within the broadcast threshold is broadcast to avoid shuffling the facts. A
    larger one uses a salted shuffle join, which takes one extra scan of the facts' key column.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A lookup join can't keep unmatched lookup rows: {how}")
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), key, how)
    salting = Salting.detect(facts, key)
    return (
        salting.spread(facts)
        .join(salting.replicate(lookup), [key, SALT_COLUMN], how)
        .drop(SALT_COLUMN)
    )
