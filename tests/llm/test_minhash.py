import random
from itertools import combinations

import pyarrow as pa
import pytest

from askhouse.llm.minhash import (
    Banding,
    drop_near_duplicates,
    group_near_duplicates,
    shingle_sets,
)
from askhouse.llm.queries import near_duplicate_groups
from askhouse.llm.queries_sql import NEAR_DUPLICATE_GROUPS
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    find_connected_components,
    tokenize_lowercase,
    generate_words,
    add_conflicting_columns,
)
from tests.support import assert_matches_sql, collect_sorted_rows


def brute_force_clusters(rows: list[tuple]) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = tokenize_lowercase(text)
        shingles[doc_id] = {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
    edges = [
        (left, right)
        for left, right in combinations(shingles, 2)
        if shingles[left]
        and 100 * len(shingles[left] & shingles[right])
        >= 85 * len(shingles[left] | shingles[right])
    ]
    roots = find_connected_components(shingles, edges)
    return sorted(
        (node, len(shingles[node]), root, node == root) for node, root in roots.items()
    )


def test_half_key_collision_rate_matches_banding_assumption():
    banding = Banding.for_threshold(0.85, miss_rate=1e-4)
    assert banding == Banding(halves=17, rows=4)
    texts = [
        " ".join(generate_words(seed, size))
        for seed in range(1000)
        for size in (104, 89)
    ]
    keys = banding.half_keys(*shingle_sets(pa.array(texts), 5))
    collisions = (keys[::2] == keys[1::2]).sum(axis=1)
    collision_prob = 0.85**4
    assert collisions.mean() == pytest.approx(17 * collision_prob, rel=0.03)
    assert collisions.var() == pytest.approx(
        17 * collision_prob * (1 - collision_prob), rel=0.15
    )


@pytest.mark.parametrize("block_shingles", [250_000, 1_500])
def test_clusters_match_brute_force_with_and_without_bucket_splitting(
    spark, block_shingles
):
    rng, texts = random.Random(0), []
    for seed, (n_variants, n_edits) in enumerate([(60, 1), (90, 2), (40, 3)]):
        for _ in range(n_variants):
            words = generate_words(seed, 130)
            for position in rng.sample(range(0, 130, 6), n_edits):
                words[position] = "changed"
            texts.append(words)
    texts += [
        generate_words(10, 400)[start : start + 104] for start in range(0, 200, 7)
    ]
    at_threshold = (generate_words(11, 104), generate_words(11, 89))
    below_threshold = (generate_words(12, 104), generate_words(12, 88))
    texts += [*at_threshold, *below_threshold, *[generate_words(13, 30)] * 100]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts)))
    result = group_near_duplicates(
        documents(spark, rows), 0.85, block_shingles=block_shingles
    )
    assert collect_sorted_rows(result) == brute_force_clusters(rows)


def test_handles_short_and_edge_case_texts(spark):
    short_texts = [
        "a b",
        "A\tB",
        "b a",
        "a b c",
        "é",
        "É",
        "a b c d e",
        "a b c d e a b c d e",
    ]
    rows = list(enumerate([*short_texts, *EDGE_CASE_TEXTS * 2]))
    docs = add_conflicting_columns(
        documents(spark, rows), "member pool kept halves component node"
    )
    assert collect_sorted_rows(
        group_near_duplicates(docs, 0.85)
    ) == brute_force_clusters(rows)
    assert group_near_duplicates(documents(spark, [])).collect() == []


def test_deduplication_keeps_one_row_per_cluster_and_all_null_id_rows(spark):
    rows = [
        (None, "same"),
        (None, "same"),
        (1, "same"),
        (1, "same"),
        (2, "Same"),
        (3, None),
    ]
    deduplicated = drop_near_duplicates(
        add_conflicting_columns(documents(spark, [*rows, (4, None)]), "kept")
    )
    assert collect_sorted_rows(deduplicated) == [
        (*row, "mine") for row in [*rows[:3], (3, None), (4, None)]
    ]


def test_matches_reference_sql_on_sample_data(spark, sample_site):
    result = near_duplicate_groups(spark, sample_site)
    assert_matches_sql(result, NEAR_DUPLICATE_GROUPS, sample_site)
