import random
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from askhouse.operators.graphs import (
    cascade_broken_links,
    connected_components,
    follow_links,
    page_rank,
)
from askhouse.sources.scratch import Scratch
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows


@pytest.fixture
def saved_tables(monkeypatch):
    """Record every intermediate table written, as a proxy for the iteration count."""
    original_save, saved_dfs = Scratch.save, []
    monkeypatch.setattr(
        Scratch,
        "save",
        lambda self, df: saved_dfs.append(df) or original_save(self, df),
    )
    return saved_dfs


def trace_to_root(parents, start):
    node, visited = start, set()
    while node not in visited:
        if parents[node] not in parents:
            return (
                start,
                "rooted" if parents[node] is None else "orphaned",
                node,
                len(visited),
            )
        visited.add(node)
        node = parents[node]
    return start, "loop", None, None


def test_follow_links_resolves_any_depth_in_few_iterations(spark, saved_tables):
    rng = random.Random(1)
    parents = {
        n: rng.choice([None, n, n - 1, n - 1, rng.randrange(330)]) for n in range(300)
    }
    parents |= {n: n - 1 for n in range(1000, 2000)}
    parents |= {n: 2000 + (n + 1) % 64 for n in range(2000, 2100)}
    nodes_df = spark.createDataFrame(list(parents.items()), "id long, parent long")
    assert collect_sorted_rows(follow_links(nodes_df, "id", "parent")) == [
        trace_to_root(parents, node) for node in sorted(parents)
    ]
    assert len(saved_tables) < 16


def simulate_cascading_deletes(links):
    remaining, iteration = set(links), 1
    while True:
        broken_links = {
            node: causes[0]
            for node in remaining
            if (
                causes := [
                    column
                    for column, target in zip("ab", links[node])
                    if target is not None and target not in remaining
                ]
            )
        }
        if not broken_links:
            return
        yield from ((node, iteration, cause) for node, cause in broken_links.items())
        remaining, iteration = remaining - broken_links.keys(), iteration + 1


def cascade(spark, links):
    nodes_df = spark.createDataFrame(
        [(n, *targets) for n, targets in links.items()], "id long, a long, b long"
    )
    return collect_sorted_rows(cascade_broken_links(nodes_df, "id", ["a", "b"]))


def test_cascade_matches_iterative_deletion(spark):
    rng, links = random.Random(2), {}
    for subgraph_start in range(0, 4000, 20):
        for node in range(subgraph_start, subgraph_start + 19):
            links[node] = [
                rng.choice([None, subgraph_start + rng.randrange(20), node + 1])
                for _ in "ab"
            ]
    assert cascade(spark, links) == sorted(simulate_cascading_deletes(links))


def test_cascade_on_long_chain_takes_few_iterations(spark, saved_tables):
    link_patterns = [
        lambda n: (n - 1, None),
        lambda n: (None, n - 1),
        lambda n: (n - 1, n - 1),
        lambda n: (n, n - 1),
    ]
    links = {n: link_patterns[n % 4](n) for n in range(1, 600)}
    assert cascade(spark, links) == sorted(simulate_cascading_deletes(links))
    assert len(saved_tables) < 18


def test_cascade_with_two_parents_writes_only_changed_rows(spark, monkeypatch):
    original_save, row_counts = Scratch.save, []

    def save_and_record_row_count(scratch, df):
        saved_df = original_save(scratch, df)
        paths = [urlparse(uri).path for uri in saved_df.inputFiles()]
        row_counts.append(sum(pq.read_metadata(path).num_rows for path in paths))
        return saved_df

    monkeypatch.setattr(Scratch, "save", save_and_record_row_count)
    ladder = {n: (n - 1, n - 2) for n in range(2, 18)}
    ring = {1000 + n: (1000 + (n + 1) % 500, 1000 + (n + 2) % 500) for n in range(500)}
    assert cascade(spark, ladder | ring) == sorted(
        simulate_cascading_deletes(ladder | ring)
    )
    assert sum(row_counts) < 4 * len(ring)


def test_cascade_prefers_shorter_two_parent_path_over_chain_resolved_first(spark):
    ladder = {n: (n - 1, n - 2) for n in range(2, 20)}
    chain = {n: (n - 1, None) for n in range(101, 113)}
    links = (
        ladder
        | chain
        | {200: (112, 19), 201: (19, 109), 202: (109, 19), 203: (200, None)}
    )
    assert cascade(spark, links) == sorted(simulate_cascading_deletes(links))


def test_cascade_keeps_cycles_without_broken_links(spark):
    assert cascade(spark, {1: (2, 1), 2: (1, None), 3: (None, None)}) == []


def test_connected_components_on_long_paths_and_random_graphs(spark, saved_tables):
    rng = random.Random(3)
    path = rng.sample(range(500), 500)
    edges = list(zip(path, path[1:])) + [
        (rng.randrange(500, 900), rng.randrange(500, 900)) for _ in range(250)
    ]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]
    components_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert collect_sorted_rows(components_df) == sorted(expected)
    assert len(saved_tables) < 26


def test_page_rank_uses_weights_and_redistributes_dangling_node_rank(spark):
    schema = "source long, target long, weight long"
    ranks_df = page_rank(
        spark.createDataFrame([(1, 2, 3), (1, 3, 1)], schema), iterations=1, damping=0.5
    )
    base_rank = 0.5 / 3 + 0.5 * (2 / 3) / 3
    assert_same_rows(
        ranks_df.collect(),
        [(1, base_rank, 0), (2, base_rank + 0.5 / 4, 3), (3, base_rank + 0.5 / 12, 1)],
    )
    assert page_rank(
        spark.createDataFrame([], schema), iterations=2, damping=0.5
    ).isEmpty()


def test_page_rank_does_not_broadcast_ranks(spark, monkeypatch):
    original_save, plans = Scratch.save, []

    def save_and_record_final_plan(scratch, df):
        saved_df = original_save(scratch, df)
        df.collect()
        plans.append(get_physical_plan(df))
        return saved_df

    monkeypatch.setattr(Scratch, "save", save_and_record_final_plan)
    ring_df = spark.range(50).selectExpr(
        "id AS source", "(id + 1) % 50 AS target", "1L AS weight"
    )
    ranks_df = page_rank(ring_df, iterations=2, damping=0.85)
    assert_same_rows(ranks_df.collect(), [(node, 1 / 50, 1) for node in range(50)])
    assert "Join" in "".join(plans) and "Broadcast" not in "".join(plans)
