"""Partition candidate pools into bounded-size tiles for pairwise comparison.

A pools table has one row per ``pool`` and ``member``, with the member's ``weight``. The mean block
weight is at most ``capacity``, and a tile holds up to two blocks regardless of the pool's size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askhouse.operators.joins import lookup_join

TILE_KEY = ("pool", "low_block", "high_block")


def overlapping_tiles(pools: DataFrame, capacity: int) -> DataFrame:
    """Assign each member to at most two tiles, keeping the cost linear in the pool size.

    A pool that fits in one block becomes one tile. In larger pools not every pair is compared, but
    members that are mostly similar are connected through the overlap between tiles.
    """
    sizes = pools.groupBy("pool").agg(
        _block_count(F.col("weight"), capacity).alias("blocks")
    )
    block_ids = [
        F.expr(f"pmod(xxhash64(pool, member, {salt}), blocks)") for salt in (0, 1)
    ]
    return (
        lookup_join(pools, sizes, "pool")
        .withColumn("block", F.explode(F.array_distinct(F.array(*block_ids))))
        .withColumns({name: F.col("block") for name in TILE_KEY[1:]})
    )


def covering_tiles(pools: DataFrame, capacity: int) -> DataFrame:
    """Build tiles that cover every pair of members in a pool, unless both are ``settled``.

    Pairs within one ``block`` are covered by the tile that has it as both its low and high block.
    """
    weight = F.col("weight")
    settled = F.col("settled")
    fits_one_tile = F.sum(weight) <= 2 * capacity
    pending_blocks = _block_count(F.when(settled, 0).otherwise(weight), capacity)
    settled_blocks = _block_count(F.when(settled, weight).otherwise(0), capacity)
    sizes = pools.groupBy("pool").agg(
        F.when(fits_one_tile, F.least(pending_blocks, F.lit(1)))
        .otherwise(pending_blocks)
        .alias("opened"),
        F.when(fits_one_tile, 0).otherwise(settled_blocks).alias("closed"),
    )
    block_expr = """IF(settled AND closed > 0,
        opened + pmod(xxhash64(member), closed), pmod(xxhash64(member), opened))"""
    partners_expr = "sequence(0L, opened - 1 + IF(block < opened, closed, 0))"
    return (
        lookup_join(pools, sizes.filter("opened > 0"), "pool")
        .withColumn("block", F.expr(block_expr))
        .withColumn("partner", F.explode(F.expr(partners_expr)))
        .withColumn("low_block", F.least("block", "partner"))
        .withColumn("high_block", F.greatest("block", "partner"))
    )


def select_oversized_pools(
    pools: DataFrame, components: DataFrame, capacity: int
) -> DataFrame:
    """Return pools whose total weight exceeds ``capacity``.

    Members of each pool's largest ``component`` are marked as ``settled``.
    """
    labelled = pools.join(components, F.col("member") == F.col("node"), "left").select(
        *pools.columns, F.coalesce("component", "member").alias("component")
    )
    largest = (
        labelled.groupBy("pool", "component")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("pool")
        .agg(
            F.max(F.struct("weight", "component")).alias("top"),
            F.sum("weight").alias("total"),
        )
        .filter(F.col("total") > capacity)
    )
    in_largest = F.col("component") == F.col("top.component")
    return labelled.join(largest, "pool").select(
        *labelled.columns, in_largest.alias("settled")
    )


def _block_count(weight: Column, capacity: int) -> Column:
    return F.ceil(F.sum(weight) / capacity)
