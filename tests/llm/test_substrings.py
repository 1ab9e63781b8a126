import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from askhouse.llm.arrays import sizes_to_bounds
from askhouse.llm.fm_index import FmIndex, WaveletTree
from askhouse.llm.queries import repeated_substrings
from askhouse.llm.queries_sql import REPEATED_SUBSTRINGS
from askhouse.llm.substrings import remove_repeats
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    add_conflicting_columns,
    tokenize,
)
from tests.support import assert_matches_sql, assert_same_rows, collect_sorted_rows


def brute_force_substring_dedup(rows: list[tuple], window: int) -> list[tuple]:
    def extract_ngrams(words: list[str]) -> list[tuple]:
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    min_doc_id_by_ngram, results = {}, []
    for doc_id, text in rows:
        for ngram in extract_ngrams(tokenize(text)) if doc_id is not None else ():
            min_doc_id_by_ngram[ngram] = min(
                min_doc_id_by_ngram.get(ngram, doc_id), doc_id
            )
    for doc_id, text in rows:
        words, removed_positions = tokenize(text), set()
        for start, ngram in enumerate(extract_ngrams(words)):
            if doc_id is not None and min_doc_id_by_ngram[ngram] < doc_id:
                removed_positions.update(range(start, start + window))
        remaining_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        results.append((doc_id, len(words), len(removed_positions), remaining_words))
    return results


def outcomes(docs, window: int, **options) -> list[tuple]:
    rows = remove_repeats(docs, window, **options).collect()
    return [
        (row.doc_id, row.n_words, row.n_removed, tokenize(row.kept_text))
        for row in rows
    ]


def test_wavelet_tree_rank_is_exact_and_size_is_near_entropy_bound():
    rng = np.random.default_rng(0)
    _, sequence, counts = np.unique(
        rng.zipf(1.4, 5000), return_inverse=True, return_counts=True
    )
    tree = WaveletTree(sequence)
    symbols = rng.choice(sequence, 300)
    positions = rng.integers(0, 5001, 300)
    expected = [
        (sequence[:end] == symbol).sum() for symbol, end in zip(symbols, positions)
    ]
    assert tree.rank(symbols, positions[None]).tolist() == [expected]
    assert tree.size_in_bits < -(counts * np.log2(counts / 5000)).sum() + 5000


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("abc")), st.lists(st.text("abc?"), min_size=1), st.integers(1, 6)
)
def test_matching_statistics_match_brute_force(indexed_texts, queries, max_length):
    def encode_texts(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        symbols = np.array(
            ["?abc".index(letter) for letter in "".join(texts)], np.int32
        )
        return symbols, sizes_to_bounds(np.array(list(map(len, texts))))

    indexed_texts = [*indexed_texts, "abc"]
    index = FmIndex(
        *encode_texts(indexed_texts), -np.arange(len(indexed_texts)), max_length
    )
    patterns = [
        text[start : start + max_length]
        for text in queries
        for start in range(len(text))
    ]
    for pattern, length, label in zip(
        patterns, *index.matching_statistics(*encode_texts(queries)), strict=True
    ):
        assert length == max(
            n for n in range(len(pattern) + 1) if pattern[:n] in " ".join(indexed_texts)
        )
        if length == max_length:
            assert label == min(
                -i for i, text in enumerate(indexed_texts) if pattern in text
            )


@pytest.mark.parametrize(
    ("window", "crowd"), [(50, 4096), (50, 3), (9, 4096), (1, 4096)]
)
def test_substring_deduplication_matches_brute_force(spark, window, crowd):
    rng = random.Random(window)
    shared_words = generate_words(0, 140)
    rows = []
    for doc_id in rng.sample(range(-50, 50), 60):
        start = rng.randrange(60)
        shared_span = shared_words[start : start + rng.choice([49, 50, 51, 80])]
        periodic_span = rng.choice([["la"], ["tick", "tock"]]) * rng.randrange(130)
        words = [
            *rng.choices("ab", k=30),
            *shared_span,
            *generate_words(doc_id + 100, 20),
            *periodic_span,
        ]
        rows.append(
            (doc_id, "".join(word + rng.choice([" ", "\n", " \t"]) for word in words))
        )
    result = outcomes(documents(spark, rows), window, crowd=crowd)
    assert_same_rows(result, brute_force_substring_dedup(rows, window))


def test_handles_edge_case_rows(spark):
    first_text = " ".join(generate_words(1, 60))
    second_text = " ".join(generate_words(2, 60))
    rows = [
        (None, first_text),
        (20, first_text),
        (20, first_text),
        (20, second_text),
        (21, second_text),
        (21, "short"),
    ]
    rows += [(22, first_text.upper()), *enumerate(EDGE_CASE_TEXTS * 2)]
    docs = add_conflicting_columns(
        documents(spark, rows), "removed n_words text_hash anchor source"
    )
    assert_same_rows(outcomes(docs, 50), brute_force_substring_dedup(rows, 50))
    assert outcomes(documents(spark, []), 50) == []


def test_merges_removed_spans_and_preserves_remaining_text(spark):
    rows = [
        (1, "a b c d"),
        (2, "x y z"),
        (3, " one\n\na  b c d x y z\ttwo\nthree x y z"),
    ]
    last_row = collect_sorted_rows(
        remove_repeats(documents(spark, rows), 3), "doc_id", "removed", "kept_text"
    )[-1]
    assert last_row == (3, [(1, 8), (10, 13)], " one\n\ntwo\nthree ")


def test_matches_reference_sql_on_sample_data(spark, sample_site):
    assert_matches_sql(
        repeated_substrings(spark, sample_site), REPEATED_SUBSTRINGS, sample_site
    )
