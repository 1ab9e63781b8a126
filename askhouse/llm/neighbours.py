"""Near-duplicate vector detection using NN-descent.

Dong, Charikar and Li, "Efficient k-nearest neighbor graph construction for generic similarity
measures", WWW 2011. Each vector has a list of its nearest known neighbours, initialised from the
leaves of random projection trees. Each iteration compares a vector's neighbours with each other and
keeps the closest. The k-NN graph is a table of ``node``, ``neighbour``, ``cosine`` and ``rank``.

A *link* is a pair that meets the similarity threshold. A vector is *saturated* (see ``_crowded``)
when links fill its neighbour list at the maximum size. Its links are counted per tile rather than
stored, which avoids materialising every pair in a large cluster of near duplicates.
"""

import math
import warnings
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from askhouse.llm import arrays
from askhouse.llm.batches import Batches, map_batches, map_groups
from askhouse.llm.pools import (
    TILE_KEY,
    covering_tiles,
    overlapping_tiles,
    select_oversized_pools,
)
from askhouse.llm.sampling import bounded_sample
from askhouse.llm.steps import ScratchTables, keep
from askhouse.operators.graphs import connected_components
from askhouse.operators.joins import lookup_join, union_all

_NEIGHBOUR_SCHEMA = "node bigint, neighbour bigint, cosine double"
_CANDIDATES_PER_TILE = 2


class VectorGroups(NamedTuple):
    """Clustering result. ``rows`` has ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    ``recall`` is the mean fraction of true links found per sampled vector. Saturated vectors count
    as having full recall.
    """

    rows: DataFrame
    recall: float


@dataclass(frozen=True)
class NeighbourDescent:
    """Links vectors whose double-precision cosine similarity is at least ``threshold``.

    - ``neighbours``: initial neighbour list size. A list doubles whenever it is full of links.
    - ``max_neighbours``: maximum list size. A vector whose list is still full is compared with all
      vectors in and adjacent to its dense cluster, so the limit loses no links.
    - ``leaf_size``: mean number of vectors per tree leaf.
    - ``seed_miss_rate``: allowed probability that a pair exactly at the threshold shares no leaf.
      Determines the number of trees.
    - ``audit_size``: number of vectors sampled to measure recall by brute-force search. The sample
      mean is also used to centre the trees.
    - ``min_recall``: target recall. Until it is met, a new forest is built and the descent resumes.
      A warning is issued if it is still not met after ``max_forests`` forests.
    - ``block_size``: number of vectors per block. A task compares two blocks at a time.
    """

    threshold: float = 0.95
    neighbours: int = 6
    max_neighbours: int = 96
    leaf_size: int = 256
    seed_miss_rate: float = 1e-3
    audit_size: int = 1000
    min_recall: float = 0.99
    max_forests: int = 5
    block_size: int = 512

    def group(self, vectors: DataFrame) -> VectorGroups:
        """Cluster rows of ``vec_id`` and ``embedding``, returning one row per input row.

        ``n_links`` is the number of other vectors linked directly. ``component_id`` is the minimum
        id in the connected component, and that vector is marked ``kept``. Identical vectors are
        deduplicated before the search.

        Vectors that are null, empty or zero, or that contain a null or non-finite value, are never
        linked, nor are pairs with different dimensions. Rows with a null id are never linked and
        are kept. Rows that share an id are represented by their greatest valid vector.
        """
        with ScratchTables(vectors.sparkSession, "descent") as scratch:
            valid_vectors = scratch.save(_select_valid_vectors(vectors))
            points, n_points = scratch.save_and_count(
                _deduplicate_vectors(valid_vectors)
            )
            sample = bounded_sample(points, "node", self.audit_size).select(
                "node", "vector"
            )
            queries = sample.toArrow()
            knn = vectors.sparkSession.createDataFrame(
                [], f"{_NEIGHBOUR_SCHEMA}, rank int"
            ).limit(0)
            forests = []
            for seed in range(self.max_forests):
                forests.append(
                    scratch.save(self._leaves(points, n_points, queries, seed))
                )
                seeded = self._seeded(knn, forests[-1], points, scratch)
                knn = self._descend(seeded, points, scratch)
                recall = self._audit(knn, points, queries)
                if recall >= self.min_recall:
                    break
            else:
                warnings.warn(
                    f"The audit found a recall of only {recall:.3f}.", stacklevel=2
                )
            links = knn.filter(self._is_link()).select("node", "neighbour")
            components = connected_components(links)
            saturated, n_saturated = scratch.save_and_count(self._crowded(knn))
            if n_saturated:
                leaves = union_all(forests).join(saturated, "member", "left_semi")
                components = self._join_crowds(components, leaves, points, scratch)
                counts = self._count_with_crowds(
                    links, saturated, components, points, scratch
                )
            else:
                counts = _count_linked_vectors(links, points)
            groups = _propagate_groups(
                vectors, valid_vectors, points, components, counts
            )
            return VectorGroups(keep(groups, "vector-groups"), recall)

    def _is_link(self) -> Column:
        return F.col("cosine") >= self.threshold

    def _crowded(self, knn: DataFrame) -> DataFrame:
        is_last = F.col("rank") == self.max_neighbours
        return knn.filter(is_last & self._is_link()).selectExpr("node AS member")

    def _leaves(
        self, points: DataFrame, n_points: int, sample: pa.Table, seed: int
    ) -> DataFrame:
        """Return one pool per leaf of a forest. Each tree level splits on one random hyperplane."""
        depth = math.ceil(math.log2(max(n_points / self.leaf_size, 2)))
        p_same_leaf = (1 - math.acos(self.threshold) / math.pi) ** depth
        n_trees = math.ceil(
            math.log(self.seed_miss_rate) / math.log(max(1 - p_same_leaf, 1e-9))
        )
        sample_groups = _group_by_dimension(sample["vector"].combine_chunks())
        centroids = {
            unit_vecs.shape[1]: unit_vecs.mean(axis=0) for _, unit_vecs in sample_groups
        }
        # Shrink the centroid of a small sample, as it may lie right between two near duplicates.
        shrinkage = len(sample) / (len(sample) + self.leaf_size)

        def assign_leaves(batches: Batches) -> Iterator[list]:
            for batch in batches:
                for indices, unit_vecs in _group_by_dimension(batch["vector"]):
                    dim = unit_vecs.shape[1]
                    rng = np.random.default_rng([seed, dim])
                    planes = rng.standard_normal((dim, n_trees * depth))
                    sides = (unit_vecs - shrinkage * centroids.get(dim, 0)) @ planes > 0
                    paths = sides.reshape(-1, n_trees, depth) @ (1 << np.arange(depth))
                    leaf_ids = paths + rng.integers(2**62, size=n_trees)
                    yield [
                        leaf_ids.ravel(),
                        batch["node"].take(np.repeat(indices, n_trees)),
                    ]

        assignments = map_batches(points, assign_leaves, "pool bigint, member bigint")
        return assignments.withColumn("weight", F.lit(1))

    def _seeded(
        self,
        knn: DataFrame,
        leaves: DataFrame,
        points: DataFrame,
        scratch: ScratchTables,
    ) -> DataFrame:
        """Seed the k-NN graph by comparing each unsaturated vector with all members of its leaves.

        Overlapping tiles identify saturated vectors at linear cost, but skip pairs in leaves that
        span several blocks. NN-descent cannot recover a skipped link to a saturated vector, so
        those leaves are then compared exhaustively, except for pairs of two saturated members.
        """
        knn = self._improved(knn, overlapping_tiles(leaves, self.block_size), points)
        sizes = leaves.groupBy("pool").count()
        oversized, n_oversized = scratch.save_and_count(
            sizes.filter(F.col("count") > self.block_size)
        )
        if not n_oversized:
            return knn
        knn = scratch.save(knn)
        pools = scratch.save(
            lookup_join(leaves, oversized, "pool", "left_semi")
            .join(
                self._crowded(knn).withColumn("settled", F.lit(True)), "member", "left"
            )
            .fillna({"settled": False})
        )
        return self._improved(knn, covering_tiles(pools, self.block_size), points)

    def _descend(
        self, knn: DataFrame, points: DataFrame, scratch: ScratchTables
    ) -> DataFrame:
        """Compare neighbours of neighbours until an iteration finds no new links."""
        knn, n_links = scratch.save_and_count(knn, self._is_link())
        compared = self._neighbourhoods(knn).limit(0)
        prev_n_links = None
        while n_links != prev_n_links:
            # Members that shared a pool in the previous iteration have already been compared.
            prev_pools = compared.select("pool", "member", F.lit(True).alias("settled"))
            pools = self._neighbourhoods(knn).join(
                prev_pools, ["pool", "member"], "left"
            )
            compared = scratch.save(pools.fillna({"settled": False}))
            prev_n_links = n_links
            updated = self._improved(
                knn, covering_tiles(compared, self.block_size), points
            )
            knn, n_links = scratch.save_and_count(updated, self._is_link())
        return knn

    def _neighbourhoods(self, knn: DataFrame) -> DataFrame:
        """Build a pool per node from itself, its neighbours and its closest reverse neighbours.

        Nodes with the same minimum linked node share one pool. Neighbour lists in a dense cluster
        are nearly identical, so the same pairs would otherwise be compared repeatedly. Saturated
        nodes are excluded because their links are counted later.
        """
        reverse_window = Window.partitionBy("neighbour").orderBy(
            F.desc("cosine"), "node"
        )
        reverse = (
            knn.withColumn("rank", F.row_number().over(reverse_window))
            .filter(F.col("rank") <= self.neighbours)
            .selectExpr("neighbour AS node", "node AS member")
        )
        members_expr = "IF(rank = 1, array(node, neighbour), array(neighbour))"
        forward = knn.select("node", F.explode(F.expr(members_expr)).alias("member"))
        hubs = (
            knn.filter(self._is_link())
            .groupBy("node")
            .agg(F.min("neighbour").alias("hub"))
        )
        return (
            forward.union(reverse)
            .join(hubs, "node", "left")
            .select(
                F.least("node", "hub").alias("pool"), "member", F.lit(1).alias("weight")
            )
            .join(self._crowded(knn), "member", "left_anti")
            .distinct()
        )

    def _improved(
        self, knn: DataFrame, tiles: DataFrame, points: DataFrame
    ) -> DataFrame:
        """Merge the best candidate neighbours from each tile into the k-NN graph."""
        kth_cosines = knn.filter(F.col("rank") == self.neighbours).select(
            "node", "cosine"
        )
        members = points.join(kth_cosines, "node", "left").selectExpr(
            "node AS member", "vector", "coalesce(cosine, -1D) AS to_beat"
        )
        tile_rows = tiles.join(members, "member").select(
            *TILE_KEY, "block", *members.columns
        )
        candidates = map_groups(tile_rows, TILE_KEY, self._compare, _NEIGHBOUR_SCHEMA)

        rank_window = Window.partitionBy("node").orderBy(F.desc("cosine"), "neighbour")
        full_window = rank_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        load_factor = (
            F.count_if(self._is_link()).over(full_window) + 1
        ) / self.neighbours
        capacity = self.neighbours * F.pow(
            2, F.greatest(F.ceil(F.log2(load_factor)), F.lit(0))
        )
        return (
            candidates.union(knn.drop("rank"))
            .groupBy("node", "neighbour")
            .agg(F.max("cosine").alias("cosine"))
            .withColumns(
                {"rank": F.row_number().over(rank_window), "capacity": capacity}
            )
            .filter(F.col("rank") <= F.least("capacity", F.lit(self.max_neighbours)))
            .drop("capacity")
        )

    def _compare(
        self, batch: pa.RecordBatch, tile_bounds: np.ndarray
    ) -> list[np.ndarray]:
        """Return candidate neighbours for each tile member.

        These are its links, up to the list limit, and its closest vectors if they improve its list.
        """
        members = batch["member"].to_numpy()
        kth_cosines = batch["to_beat"].to_numpy()
        candidates = []
        for tile, cosines in _tile_cosines(batch, tile_bounds):
            ranks = np.minimum(
                [_CANDIDATES_PER_TILE, self.max_neighbours], len(cosines)
            )
            closest, last = np.sort(cosines)[:, -ranks].T
            cutoff = np.maximum(
                np.minimum(np.maximum(closest, kth_cosines[tile]), self.threshold), last
            )
            node, neighbour = np.nonzero(cosines >= cutoff[:, None])
            candidates.append(
                (tile.start + node, tile.start + neighbour, cosines[node, neighbour])
            )
        node, neighbour, cosines = map(np.concatenate, zip(*candidates))
        return [members[node], members[neighbour], cosines]

    def _join_crowds(
        self,
        components: DataFrame,
        leaves: DataFrame,
        points: DataFrame,
        scratch: ScratchTables,
    ) -> DataFrame:
        """Merge components connected only by links between saturated vectors that no list holds."""

        def find_component_links(
            batch: pa.RecordBatch, tile_bounds: np.ndarray
        ) -> list[np.ndarray]:
            labels, pairs = batch["component"].to_numpy(), []
            for tile, cosines in _tile_cosines(batch, tile_bounds):
                endpoints = labels[tile][np.argwhere(cosines >= self.threshold)]
                pairs.append(
                    np.unique(endpoints[endpoints[:, 0] > endpoints[:, 1]], axis=0)
                )
            return list(np.concatenate(pairs).T.copy())

        pools = scratch.save(select_oversized_pools(leaves, components, capacity=0))
        links = self._map_tiles(
            pools, points, find_component_links, "node bigint, component bigint"
        )
        links, n_links = scratch.save_and_count(links)
        return connected_components(components.union(links)) if n_links else components

    def _count_with_crowds(
        self,
        links: DataFrame,
        saturated: DataFrame,
        components: DataFrame,
        points: DataFrame,
        scratch: ScratchTables,
    ) -> DataFrame:
        """Like ``_count_linked_vectors``, but count links with a saturated endpoint per tile.

        Each component's pool holds its saturated vectors plus, marked as ``settled``, the
        unsaturated vectors that link to one.
        """

        def count_links(batch: pa.RecordBatch, tile_bounds: np.ndarray) -> list:
            copies, counts = batch["copies"].to_numpy(), []
            is_saturated = ~batch["settled"].to_numpy(zero_copy_only=False)
            for tile, cosines in _tile_cosines(batch, tile_bounds):
                either_saturated = is_saturated[tile, None] | is_saturated[tile]
                counts.append(
                    ((cosines >= self.threshold) & either_saturated) @ copies[tile]
                )
            return [batch["member"], np.concatenate(counts)]

        from_unsaturated = links.join(saturated.toDF("node"), "node", "left_anti")
        to_saturated, to_unsaturated = (
            lookup_join(from_unsaturated, saturated.toDF("neighbour"), "neighbour", how)
            for how in ("left_semi", "left_anti")
        )
        pools = scratch.save(
            saturated.selectExpr("member AS node", "FALSE AS settled")
            .union(to_saturated.selectExpr("node", "TRUE").distinct())
            .join(components, "node", "left")
            .selectExpr(
                "nvl(component, node) AS pool",
                "node AS member",
                "1 AS weight",
                "settled",
            )
        )
        tile_counts = self._map_tiles(
            pools, points, count_links, "node bigint, linked bigint"
        )
        return tile_counts.union(_count_linked_vectors(to_unsaturated, points))

    def _map_tiles(
        self,
        pools: DataFrame,
        points: DataFrame,
        func: Callable[..., list],
        schema: str,
    ) -> DataFrame:
        members = points.selectExpr("node AS member", "vector", "copies")
        tile_rows = covering_tiles(pools, self.block_size).join(members, "member")
        return map_groups(tile_rows, TILE_KEY, func, schema)

    def _audit(self, knn: DataFrame, points: DataFrame, queries: pa.Table) -> float:
        """Estimate recall by counting each query's true links against all points, in batches."""
        ids = queries["node"].to_numpy()
        query_groups = _group_by_dimension(queries["vector"].combine_chunks())
        by_dim = {
            unit_vecs.shape[1]: (ids[indices], unit_vecs)
            for indices, unit_vecs in query_groups
        }

        def count_links(batches: Batches) -> Iterator[list]:
            for batch in batches:
                for indices, unit_vecs in _group_by_dimension(batch["vector"]):
                    nodes, query_vecs = by_dim.get(
                        unit_vecs.shape[1], (ids[:0], unit_vecs[:0])
                    )
                    is_other = nodes[:, None] != batch["node"].to_numpy()[indices]
                    n_links = (
                        (query_vecs @ unit_vecs.T >= self.threshold) & is_other
                    ).sum(axis=1)
                    yield [nodes[n_links > 0], n_links[n_links > 0]]

        expected = map_batches(points, count_links, "node bigint, expected bigint")
        found = knn.filter(self._is_link()).select("node", F.lit(1).alias("found"))
        capped_expected = F.least(F.sum("expected"), F.lit(self.max_neighbours))
        recall = F.least(F.count("found") / capped_expected, F.lit(1.0))
        recall_by_query = (
            expected.unionByName(found, allowMissingColumns=True)
            .groupBy("node")
            .agg(F.when(F.count("expected") > 0, recall).alias("recall"))
        )
        return recall_by_query.agg(F.coalesce(F.avg("recall"), F.lit(1.0))).first()[0]


def _select_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = (
        "forall(embedding, value -> coalesce(abs(value) < double('inf'), false))"
    )
    fingerprint = F.concat_ws(
        ":", *[F.hex(F.xxhash64(F.lit(seed), "vector")) for seed in (0, 1)]
    )
    return (
        vectors.filter(
            f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
        )
        .groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.max("embedding").alias("vector"))
        .withColumn("fingerprint", fingerprint)
    )


def _deduplicate_vectors(valid_vectors: DataFrame) -> DataFrame:
    return valid_vectors.groupBy("fingerprint").agg(
        F.min("vec_id").alias("node"),
        F.count("*").alias("copies"),
        F.first("vector").alias("vector"),
    )


def _count_linked_vectors(links: DataFrame, points: DataFrame) -> DataFrame:
    """Return partial ``linked`` counts that sum to the number of vectors linked to each ``node``."""
    copies = points.selectExpr("node AS neighbour", "copies AS linked")
    return links.join(copies, "neighbour").select("node", "linked")


def _propagate_groups(
    vectors: DataFrame,
    valid_vectors: DataFrame,
    points: DataFrame,
    components: DataFrame,
    counts: DataFrame,
) -> DataFrame:
    """Propagate components and link counts from the distinct points to all their duplicates."""
    degrees = counts.groupBy("node").agg(F.sum("linked").alias("linked"))
    by_point = (
        points.join(degrees, "node", "left")
        .join(components, "node", "left")
        .selectExpr(
            "fingerprint",
            "copies - 1 + coalesce(linked, 0) AS n_links",
            "coalesce(component, node) AS component",
        )
    )
    by_vector = lookup_join(
        valid_vectors.drop("vector"), by_point.filter("n_links > 0"), "fingerprint"
    )
    return (
        vectors.select(F.col("vec_id").cast("bigint"))
        .join(by_vector, "vec_id", "left")
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(component, vec_id) AS component_id",
            "coalesce(component = vec_id, true) AS kept",
        )
    )


def _tile_cosines(
    batch: pa.RecordBatch, tile_bounds: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each tile's row slice and cosine matrix, with -inf for pairs the tile does not cover."""
    values, bounds = _normalize_vectors(batch["vector"])
    blocks, low, high = (batch[name].to_numpy() for name in ("block", *TILE_KEY[1:]))
    for start, end in pairwise(tile_bounds):
        unit_vecs = values[bounds[start] : bounds[end]].reshape(end - start, -1)
        cosines = unit_vecs @ unit_vecs.T
        np.fill_diagonal(cosines, -np.inf)
        if low[start] != high[start]:
            cosines[blocks[start:end, None] == blocks[start:end]] = -np.inf
        yield slice(start, end), cosines


def _normalize_vectors(vectors: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """L2-normalize valid vectors into a ragged array, prescaling to avoid overflow and underflow."""
    values, bounds = arrays.from_lists(vectors)
    values = values.astype(np.float64)
    sizes = np.diff(bounds)
    values /= np.repeat(arrays.reduce_lists(np.abs(values), bounds, np.maximum), sizes)
    values /= np.repeat(np.sqrt(arrays.reduce_lists(values * values, bounds)), sizes)
    return values, bounds


def _group_by_dimension(
    vectors: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and the matrix of unit vectors for each distinct dimension."""
    dims = vectors.value_lengths().to_numpy()
    for dim in np.unique(dims):
        indices = np.flatnonzero(dims == dim)
        yield indices, _normalize_vectors(vectors.take(indices))[0].reshape(-1, dim)
