"""Near-duplicate text detection using MinHash LSH with tensored banding and exact verification.

Standard banding needs ``2r`` independent minhashes per hash table. Here each document gets ``m``
half keys of ``r`` minhashes, and each pair of half keys forms the key of one table, so ``m * r``
minhashes serve ``m * (m - 1) / 2`` tables (Andoni and Indyk, "Efficient algorithms for substring
near neighbor problem", SODA 2006).
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askhouse.llm import arrays
from askhouse.llm.batches import with_batch_columns, map_groups
from askhouse.llm.pools import (
    TILE_KEY,
    covering_tiles,
    overlapping_tiles,
    select_oversized_pools,
)
from askhouse.llm.steps import ScratchTables, select_id_and_text, keep
from askhouse.llm.text import Words
from askhouse.operators.graphs import connected_components
from askhouse.operators.joins import lookup_join

# Minimum weight of a text, in shingles. This bounds the number of texts per block.
_MIN_WEIGHT = 500
_SHINGLES_PER_PRODUCT = 4096


@dataclass(frozen=True)
class Banding:
    """LSH banding scheme with ``halves`` half keys of ``rows`` minhashes each.

    Two sets form a candidate pair if at least two of their half keys match.
    """

    halves: int
    rows: int

    @classmethod
    def for_threshold(
        cls, threshold: float, miss_rate: float, rows: int = 4
    ) -> "Banding":
        """Return the scheme with the fewest half keys that meets ``miss_rate`` at ``threshold``."""
        if not (0 < threshold <= 1 and miss_rate > 0):
            raise ValueError(
                "The threshold must be in (0, 1], and the miss rate above 0."
            )
        schemes = (cls(halves, rows) for halves in count(2))
        return next(
            scheme for scheme in schemes if scheme.miss_rate(threshold) <= miss_rate
        )

    def miss_rate(self, similarity: float) -> float:
        match_prob = similarity**self.rows
        return (1 - match_prob) ** (self.halves - 1) * (
            1 - match_prob + self.halves * match_prob
        )

    def half_keys(self, shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return one row of half keys per set. Each column is hashed independently."""
        seeds = arrays.mix64(np.arange(1, self.halves * self.rows + 1, dtype=np.uint64))
        values = shingles.astype(np.uint32)
        permuted = np.empty_like(values)
        keys = np.zeros((self.halves, len(bounds) - 1), np.uint64)
        for i, seed in enumerate(seeds):
            np.multiply(values, seed.astype(np.uint32) | np.uint32(1), out=permuted)
            minhashes = arrays.reduce_lists(permuted, bounds, np.minimum)
            keys[i // self.rows] += arrays.mix64(minhashes + seed)
        return keys.T.view(np.int64)


def group_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-4,
    block_shingles: int = 250_000,
) -> DataFrame:
    """Cluster near-duplicate documents.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Each text is ASCII-lowercased and reduced to its distinct shingles of ``shingle_words`` words; a
    shorter text is a single shingle. Two texts match if their Jaccard similarity is at least
    ``threshold``. ``component_id`` is the minimum id in the connected component, and that document
    is marked ``kept``. There are no false positives. A pair exactly at the threshold is missed with
    probability ``miss_rate``, and more similar pairs far less often.

    Texts without words never match. Rows with a null id never match and are kept. Rows that share
    an id are treated as one document with the matches of all their texts.

    Buckets of any size are searched exhaustively, in tiles of two blocks of ``block_shingles``.
    """
    banding = Banding.for_threshold(threshold, miss_rate)
    verifier = _CandidateVerifier(
        Fraction(threshold).limit_denominator(10**6), shingle_words
    )
    docs = select_id_and_text(docs)
    with ScratchTables(docs.sparkSession, "minhash") as scratch:
        signatures = scratch.save(_compute_signatures(docs, banding, shingle_words))
        valid_signatures = signatures.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        sets = scratch.save(_distinct_sets(valid_signatures))
        pools = scratch.save(
            _candidate_pools(scratch.save(_filter_shared_half_keys(sets)))
        )
        members = docs.withColumnRenamed("doc_id", "member")
        texts = scratch.save(members.join(pools, "member", "left_semi").distinct())
        edges = verifier.links(
            overlapping_tiles(pools, block_shingles), texts, "member"
        )
        components = connected_components(
            edges.union(_exact_duplicate_edges(valid_signatures, sets))
        )

        oversized, n_unsettled = scratch.save_and_count(
            select_oversized_pools(pools, components, block_shingles), ~F.col("settled")
        )
        if n_unsettled:
            new_edges = verifier.links(
                covering_tiles(oversized, block_shingles), texts, "component"
            )
            new_edges, n_new = scratch.save_and_count(new_edges)
            components = (
                connected_components(components.union(new_edges))
                if n_new
                else components
            )

        labelled = signatures.join(
            components, F.col("doc_id") == F.col("node"), "left"
        ).select(
            "doc_id",
            "n_shingles",
            F.coalesce("component", "doc_id").alias("component_id"),
            F.col("component").isNull().alias("kept"),
        )
        return keep(labelled, "near-duplicates")


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Keep one row with the minimum id per near-duplicate cluster, plus all rows with a null id."""
    duplicate_ids = (
        group_near_duplicates(docs, threshold).filter("NOT kept").select("doc_id")
    )
    has_id = F.col("doc_id").isNotNull()
    deduped = (
        docs.filter(has_id)
        .join(duplicate_ids, "doc_id", "left_anti")
        .dropDuplicates(["doc_id"])
    )
    return docs.filter(~has_id).unionByName(deduped)


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles as a ragged array."""
    words = Words.of(pc.ascii_lower(texts))
    padding = np.where(words.counts > 0, np.maximum(shingle_words - words.counts, 0), 0)
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], padding), 0)
    hashes = arrays.hash_windows(padded, shingle_words)
    sets = [
        arrays.count_distinct(hashes[start : max(end - shingle_words + 1, start)])[0]
        for start, end in pairwise(arrays.sizes_to_bounds(words.counts + padding))
    ]
    return np.concatenate(sets), arrays.sizes_to_bounds(
        np.array([len(shingles) for shingles in sets])
    )


def _compute_signatures(
    docs: DataFrame, banding: Banding, shingle_words: int
) -> DataFrame:
    def hash_batch(texts: pa.Array) -> list:
        shingles, bounds = shingle_sets(texts, shingle_words)
        fingerprints = [
            xxhash.xxh3_128_digest(shingles[a:b]) for a, b in pairwise(bounds)
        ]
        keys = banding.half_keys(shingles, bounds).ravel()
        half_keys = arrays.to_lists(keys, np.arange(len(bounds)) * banding.halves)
        return [np.diff(bounds), fingerprints, half_keys]

    schema = "n_shingles bigint, fingerprint binary, halves array<bigint>"
    return with_batch_columns(docs, [F.col("text")], hash_batch, schema).drop("text")


def _distinct_sets(signatures: DataFrame) -> DataFrame:
    """Deduplicate identical shingle sets, keeping one representative ``member`` for each."""
    return signatures.groupBy("fingerprint").agg(
        F.min("doc_id").alias("member"),
        F.count("*").alias("copies"),
        F.greatest(F.first("n_shingles"), F.lit(_MIN_WEIGHT)).alias("weight"),
        F.first("halves").alias("halves"),
    )


def _exact_duplicate_edges(signatures: DataFrame, sets: DataFrame) -> DataFrame:
    duplicate_sets = sets.filter("copies > 1").select("fingerprint", "member")
    doc_fingerprints = signatures.select("doc_id", "fingerprint")
    return lookup_join(doc_fingerprints, duplicate_sets, "fingerprint").select(
        "doc_id", "member"
    )


def _filter_shared_half_keys(sets: DataFrame) -> DataFrame:
    """Drop half keys that occur in only one set, since they cannot produce a bucket collision."""
    half_keys = sets.select("member", "weight", F.explode("halves").alias("half"))
    shared_keys = half_keys.groupBy("half").count().filter("count > 1")
    return (
        lookup_join(half_keys, shared_keys, "half", "left_semi")
        .groupBy("member", "weight")
        .agg(F.sort_array(F.collect_list("half")).alias("halves"))
        .filter("array_size(halves) > 1")
    )


def _candidate_pools(sets: DataFrame) -> DataFrame:
    """Merge LSH buckets with the same minimum member, since buckets recur across hash tables."""
    keys = (
        sets.select("*", F.posexplode("halves").alias("position", "first"))
        .withColumn(
            "second", F.expr("explode(slice(halves, position + 2, array_size(halves)))")
        )
        .select("member", "weight", F.xxhash64("first", "second").alias("key"))
    )
    buckets = keys.groupBy("key").agg(
        F.min("member").alias("pool"), F.max("member").alias("last")
    )
    candidates = lookup_join(keys, buckets.filter("pool < last"), "key")
    return candidates.groupBy("pool", "member").agg(F.max("weight").alias("weight"))


@dataclass(frozen=True)
class _CandidateVerifier:
    threshold: Fraction
    shingle_words: int

    def links(self, tiles: DataFrame, texts: DataFrame, node_col: str) -> DataFrame:
        """Compute exact Jaccard similarities within each tile and emit at most one edge per row.

        Edges connect values of ``node_col`` and yield the same components as all matching pairs.
        """
        tile_rows = tiles.join(texts, "member").select(
            *TILE_KEY, F.col(node_col).alias("node"), "text"
        )
        return map_groups(
            tile_rows, TILE_KEY, self._connect, "node bigint, component bigint"
        )

    def _connect(
        self, batch: pa.RecordBatch, tile_bounds: np.ndarray
    ) -> list[np.ndarray]:
        shingles, bounds = shingle_sets(batch["text"], self.shingle_words)
        nodes = batch["node"].to_numpy()
        sizes = np.diff(bounds)
        roots = np.empty_like(nodes)
        for start, end in pairwise(tile_bounds):
            intersection = _intersection_sizes(
                shingles[bounds[start] : bounds[end]], sizes[start:end]
            )
            union = sizes[start:end, None] + sizes[start:end] - intersection
            is_match = (
                intersection * self.threshold.denominator
                >= union * self.threshold.numerator
            )
            roots[start:end] = nodes[start + _label_components(is_match)]
        return [nodes[nodes != roots], roots[nodes != roots]]


def _intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute the intersection size of each pair of different sets by incidence matrix products."""
    order = np.argsort(shingles)
    doc_freq = np.diff(arrays.run_bounds(shingles[order]))
    set_ids = np.repeat(np.arange(len(sizes)), sizes)[order][
        np.repeat(doc_freq > 1, doc_freq)
    ]
    shared_bounds = arrays.sizes_to_bounds(doc_freq[doc_freq > 1])
    intersections = np.zeros((len(sizes), len(sizes)), np.int64)
    for start in range(0, len(shared_bounds) - 1, _SHINGLES_PER_PRODUCT):
        chunk = shared_bounds[start : start + _SHINGLES_PER_PRODUCT + 1]
        incidence = np.zeros((len(chunk) - 1, len(sizes)), np.float32)
        incidence[arrays.parent_indices(chunk), set_ids[chunk[0] : chunk[-1]]] = 1
        intersections += (incidence.T @ incidence).astype(np.int64)
    return intersections


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of an adjacency matrix with the minimum index in its connected component."""
    labels = np.arange(len(adjacency))
    while True:
        new_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        new_labels = np.minimum(new_labels, labels)
        if (new_labels == labels).all():
            return labels
        labels = new_labels[new_labels]
