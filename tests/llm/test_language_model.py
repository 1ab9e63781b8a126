import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from askhouse.llm.language_model import score_texts, train_language_model
from askhouse.llm.log_bilinear import LogBilinear, NceTrainer
from askhouse.llm.queries import language_model_scores
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    tokenize_lowercase,
    generate_words,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows

# Keep the symbol and lookup limits low so that most of the vocabulary exercises the join path.
SMALL_MODEL_PARAMS = {
    "own_symbols": 12,
    "endings": 1,
    "lookup_tokens": 20,
    "shard_tokens": 20_000,
}
SAMPLE_SENTENCE = "the quick brown fox jumps over a lazy dög"
ROWS = [
    (doc_id, f"{SAMPLE_SENTENCE} " * 30 + " ".join(generate_words(doc_id % 40, 3)))
    for doc_id in range(200)
]
ROWS += [ROWS[0], (None, "Nobody OWNS É"), (200, None), (201, "")]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        add_conflicting_columns(documents(spark, ROWS), "ticket token uses"),
        **SMALL_MODEL_PARAMS,
    )


def test_counts_and_base_scores_match_brute_force(spark, model):
    counts = Counter(
        token for _, text in ROWS for token in [*tokenize_lowercase(text), None]
    )
    assert (model.total_tokens, model.distinct_tokens) == (counts.total(), len(counts))
    rows = [
        *ROWS[-8:],
        (None, "nobody owns é"),
        ROWS[-1],
        *enumerate(EDGE_CASE_TEXTS, 300),
    ]
    expected = []
    for doc_id, text in rows:
        frequencies = [counts[token] for token in [*tokenize_lowercase(text), None]]
        base_score = sum(
            math.log10((freq + 1) / (counts.total() + len(counts) + 1))
            for freq in frequencies
        )
        expected.append(
            (doc_id, len(frequencies), sum(map(bool, frequencies)), base_score)
        )
    scored = score_texts(
        add_conflicting_columns(documents(spark, rows), "row score rare"), model
    ).collect()
    assert_same_rows([row[:4] for row in scored], expected)
    assert all(-math.inf < row.score < 0 for row in scored)


def test_score_depends_on_word_order(spark, model):
    shuffled = random.Random(0).sample(SAMPLE_SENTENCE.split() * 5, 45)
    docs = documents(spark, [(1, f"{SAMPLE_SENTENCE} " * 5), (2, " ".join(shuffled))])
    ordered_row, shuffled_row = score_texts(docs, model).orderBy("doc_id").collect()
    assert ordered_row.base_score == pytest.approx(shuffled_row.base_score)
    assert (
        ordered_row.score > ordered_row.base_score + 20
        and shuffled_row.score < shuffled_row.base_score
    )


def test_training_is_independent_of_partitioning(spark, model):
    retrained = train_language_model(
        documents(spark, ROWS[::-1]).repartition(3), **SMALL_MODEL_PARAMS
    )
    assert retrained.network.weights == pytest.approx(model.network.weights, abs=1e-3)


def test_untrained_network_matches_unigram_model(spark):
    docs = documents(spark, ROWS[-50:])
    model = train_language_model(docs, **SMALL_MODEL_PARAMS | {"endings": 7})
    model = replace(model, network=LogBilinear.untrained(model.alphabet.masses, 3, 16))
    # The baseline has one out-of-vocabulary outcome; the model has one for each of its seven endings.
    smoothed_total = model.total_tokens + model.distinct_tokens
    per_token_offset = math.log10((smoothed_total + 1) / (smoothed_total + 7))
    for row in score_texts(
        docs.union(documents(spark, [(900, "unseen")])), model
    ).collect():
        assert row.score == pytest.approx(
            row.base_score + row.n_tokens * per_token_offset, rel=1e-5
        )


def test_probabilities_are_normalised_and_converge_to_source_distribution():
    rng, vocab_size = np.random.default_rng(0), 23
    symbols = (
        np.cumsum(rng.choice([1, 2], 100_000, p=[0.8, 0.2])) % vocab_size
    ).astype(np.uint16)
    trainer = NceTrainer(LogBilinear.untrained(np.ones(vocab_size), 2, 16), 0.3, seed=0)
    for _ in range(3):
        trainer.learn(symbols, np.array([0, len(symbols)]))
    trigrams = np.array(
        [[3, 4, symbol] for symbol in range(vocab_size)], np.uint16
    ).ravel()
    next_symbol_probs = np.exp(
        trainer.model.log_probabilities(trigrams, 3 * np.arange(vocab_size + 1))[2::3]
    )
    assert next_symbol_probs.sum() == pytest.approx(1, abs=1e-5)
    assert next_symbol_probs[5:7] == pytest.approx([0.8, 0.2], abs=0.1)


def test_outperforms_unigram_baseline_on_held_out_documents(spark, sample_site):
    scored = language_model_scores(spark, sample_site).toPandas()
    train = scored[~scored.held_out]
    held_out = scored[scored.held_out]
    assert set(scored.train_tokens) == {train.n_tokens.sum()} == {train.n_known.sum()}
    assert (held_out.score - held_out.base_score).sum() / held_out.n_tokens.sum() > 0.2


def test_handles_empty_input(spark):
    model = train_language_model(documents(spark, []))
    assert score_texts(documents(spark, []), model).collect() == []
    scored = score_texts(documents(spark, [(1, "two words")]), model)
    assert collect_sorted_rows(scored, "n_tokens", "n_known", "base_score") == [
        (3, 0, 0.0)
    ]
