"""Tag co-occurrence analysis: pairs, clusters and frequent itemsets."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askhouse.operators.graphs import connected_components
from askhouse.operators.itemsets import Baskets, jaccard
from askhouse.operators.joins import lookup_join
from askhouse.plans.site import Site

# Minimum shared post count and Jaccard similarity for two tags to be neighbours.
MIN_NEIGHBOUR_POSTS = 2
MIN_NEIGHBOUR_JACCARD = 0.1

# Minimum support for a frequent itemset, both as a post count and as a fraction of tagged posts.
MIN_SUPPORT_COUNT = 3
MIN_SUPPORT = Fraction(1, 2000)


def tag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurring tag pairs with their shared post count, Jaccard similarity and lift."""
    baskets = _build_tag_baskets(spark, data_dir)
    pairs = baskets.pairs().select(
        "item_a", "item_b", "shared", jaccard(), baskets.lift()
    )
    return pairs.toDF("tag_a", "tag_b", "shared_posts", "jaccard", "lift")


def tag_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each used tag to a cluster: its connected component in the tag similarity graph."""
    baskets = _build_tag_baskets(spark, data_dir)
    similar_pairs = baskets.pairs(MIN_NEIGHBOUR_POSTS).filter(
        jaccard() >= MIN_NEIGHBOUR_JACCARD
    )
    edges = similar_pairs.select("item_a", "item_b")
    endpoints = edges.select(F.explode(F.array("item_a", "item_b")).alias("tag_name"))
    degrees = endpoints.groupBy("tag_name").agg(F.count("*").alias("neighbours"))
    components = connected_components(edges).toDF("tag_name", "cluster_name")
    cluster_sizes = components.groupBy("cluster_name").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    clustered_tags = (
        baskets.item_counts()
        .select(F.col("item").alias("tag_name"))
        .join(components, "tag_name", "left")
        .join(degrees, "tag_name", "left")
        .withColumn("cluster_name", F.coalesce("cluster_name", "tag_name"))
    )
    return (
        lookup_join(clustered_tags, cluster_sizes, "cluster_name", "left")
        .fillna({"cluster_size": 1, "neighbours": 0})
        .select("tag_name", "cluster_name", "cluster_size", "neighbours")
    )


def frequent_tag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequent itemsets of two or more tags, with their support."""
    baskets = _build_tag_baskets(spark, data_dir)
    return (
        baskets.frequent_sets(MIN_SUPPORT_COUNT, MIN_SUPPORT)
        .filter(F.size("items") >= 2)
        .select(
            F.array_join("items", ",").alias("tag_set"),
            F.size("items").alias("set_size"),
            F.col("groups").alias("post_count"),
            F.try_divide("groups", F.lit(baskets.groups)).alias("support"),
        )
    )


def _build_tag_baskets(spark: SparkSession, data_dir: str) -> Baskets:
    return Baskets.gather(Site(spark, data_dir).post_tags(), "id", "tag_name")
