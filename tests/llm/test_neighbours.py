import math

import numpy as np
import pytest

from askhouse.llm.neighbours import NeighbourDescent
from askhouse.llm.steps import ScratchTables
from tests.llm.corpus import find_connected_components, table, add_conflicting_columns
from tests.support import collect_sorted_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_clusters(vectors: np.ndarray) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    roots = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (node, adjacency[node].sum() - 1, root, node == root)
        for node, root in roots.items()
    ]


def generate_vector_cluster(
    rng: np.random.Generator, size: int, noise: float
) -> np.ndarray:
    return rng.normal(size=32) + noise * rng.normal(size=(size, 32))


def test_pairs_chains_clusters_and_duplicates_match_brute_force(spark):
    rng = np.random.default_rng(0)
    angles = np.arange(12) * 0.25
    chain = np.pad(np.column_stack([np.cos(angles), np.sin(angles)]), [(0, 0), (0, 30)])
    pairs = [generate_vector_cluster(rng, 2, 0.2) for _ in range(40)]
    clusters = [
        generate_vector_cluster(rng, 200, 0.1),
        generate_vector_cluster(rng, 40, 0.22),
        generate_vector_cluster(rng, 300, 0),
    ]
    singletons = rng.normal(size=(500, 32))
    vectors = rng.permutation(np.concatenate([singletons, chain, *pairs, *clusters]))
    nn_descent = NeighbourDescent(leaf_size=32, block_size=64)
    result = nn_descent.group(table(spark, VECTORS_SCHEMA, enumerate(vectors.tolist())))
    assert collect_sorted_rows(result.rows) == brute_force_clusters(vectors)
    assert result.recall == 1


def test_nn_descent_recovers_neighbours_missed_by_initial_forest(spark):
    """Each tile of the single forest covers only a small fraction of the cluster."""
    vectors = generate_vector_cluster(np.random.default_rng(1), 150, 0.1)
    nn_descent = NeighbourDescent(
        neighbours=2, seed_miss_rate=0.5, block_size=6, max_forests=1
    )
    result = nn_descent.group(table(spark, VECTORS_SCHEMA, enumerate(vectors.tolist())))
    assert collect_sorted_rows(result.rows) == brute_force_clusters(vectors)


def test_dense_clusters_keep_border_points_and_bridge_edges_without_materialising_all_pairs(
    spark, monkeypatch
):
    """Two dense clusters are connected by a few pairs too distant to be in any neighbour list."""
    original_save = ScratchTables.save_and_count
    row_counts = []

    def save_and_record_count(scratch_tables, rows, where=None):
        saved, row_count = original_save(scratch_tables, rows, where)
        row_counts.append(row_count)
        return saved, row_count

    monkeypatch.setattr(ScratchTables, "save_and_count", save_and_record_count)
    angles = np.repeat([0, 0.325, -0.322], [150, 150, 4])
    vectors = np.pad(
        np.column_stack([np.cos(angles), np.sin(angles)]), [(0, 0), (0, 30)]
    )
    rng = np.random.default_rng(3)
    vectors += 0.002 * rng.normal(size=vectors.shape)
    vectors = np.concatenate([vectors, vectors[::50], rng.normal(size=(600, 32))])
    nn_descent = NeighbourDescent(max_neighbours=12, block_size=64)
    result = nn_descent.group(table(spark, VECTORS_SCHEMA, enumerate(vectors.tolist())))
    expected = brute_force_clusters(vectors)
    assert {root for _, _, root, _ in expected[:300]} == {0}
    assert collect_sorted_rows(result.rows) == expected
    assert max(row_counts) <= len(angles) * nn_descent.max_neighbours


def test_finds_outliers_with_single_neighbour_in_multi_block_cluster(spark):
    """Each of five border points of a dense cluster is the only neighbour of one outlier."""
    rng, axes = np.random.default_rng(4), np.eye(32)
    outliers, border_points = (
        np.cos(angle) * axes[0] + np.sin(angle) * axes[1:6] for angle in (0.4, 0.1)
    )
    dense_cluster = axes[0] + 0.002 * rng.normal(size=(600, 32))
    vectors = np.concatenate(
        [dense_cluster, border_points, rng.normal(size=(600, 32)), outliers]
    )
    nn_descent = NeighbourDescent(max_neighbours=12, block_size=16)
    result = nn_descent.group(table(spark, VECTORS_SCHEMA, enumerate(vectors.tolist())))
    expected = brute_force_clusters(vectors)
    rows = collect_sorted_rows(result.rows)
    assert [row[1:] for row in rows[-5:]] == [(1, 0, False)] * 5
    assert rows == expected
    assert result.recall == 1


def test_reports_and_warns_on_low_recall(spark):
    rng = np.random.default_rng(2)
    vectors = np.concatenate(
        [generate_vector_cluster(rng, 2, 0.15) for _ in range(200)]
    )
    nn_descent = NeighbourDescent(
        neighbours=1, leaf_size=2, seed_miss_rate=0.9, max_forests=1
    )
    with pytest.warns(UserWarning, match="recall"):
        result = nn_descent.group(
            table(spark, VECTORS_SCHEMA, enumerate(vectors.tolist()))
        )
    true_link_count = sum(n_links for _, n_links, _, _ in brute_force_clusters(vectors))
    assert result.recall == pytest.approx(
        result.rows.toPandas().n_links.sum() / true_link_count
    )


def test_handles_edge_case_vectors(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    similar_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [1e300, 1e298]),
        (3, [1e-300, -0.0]),
    ]
    unmatched_rows = [(None, [1.0, 0.0]), (4, [-1.0, 0.0]), (5, [1.0, 0.0, 0.0])]
    rows = [*similar_rows, *unmatched_rows, *enumerate(invalid_embeddings * 2, 10)]
    vectors = add_conflicting_columns(
        table(spark, VECTORS_SCHEMA, rows), "node vector n_links kept fingerprint"
    )
    assert collect_sorted_rows(NeighbourDescent().group(vectors).rows) == [
        (None, 0, None, True),
        *[(vec_id, 2, 1, vec_id == 1) for vec_id, _ in similar_rows],
        *[(vec_id, 0, vec_id, True) for vec_id in [4, 5, *range(10, 22)]],
    ]


def test_handles_empty_input(spark):
    result = NeighbourDescent().group(table(spark, VECTORS_SCHEMA, []))
    assert (result.rows.collect(), result.recall) == ([], 1)
