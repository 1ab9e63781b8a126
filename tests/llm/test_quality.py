import numpy as np
import pyarrow as pa
import pytest

from askhouse.llm.boosting import Boosting
from askhouse.llm.quality import (
    STATISTICS,
    score_quality,
    text_statistics,
    train_quality_model,
)
from askhouse.llm.queries import quality_scores
from askhouse.llm.sampling import sample_labelled_texts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    table,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_text_statistics_match_hand_computed_values():
    stats = text_statistics(pa.array(["", "Go on, go.\n\n42 é\nGo on, go.", "x"]))
    assert not stats[0].any()
    assert dict(zip(STATISTICS, stats[1])) == pytest.approx(
        {
            "characters": 27,
            "letter_share": 13 / 27,
            "upper_case_share": 2 / 27,
            "digit_share": 2 / 27,
            "space_share": 8 / 27,
            "symbol_share": 4 / 27,
            "words": 8,
            "mean_word_bytes": 20 / 8,
            "longest_word_bytes": 3,
            "short_word_share": 1,
            "long_word_share": 0,
            "sentence_end_share": 2 / 8,
            "comma_share": 2 / 8,
            "repeated_word_share": 3 / 8,
            "top_word_share": 2 / 8,
            "repeated_trigram_share": 1 / 6,
            "top_trigram_share": 2 / 6,
            "lines": 3,
            "mean_line_words": 8 / 3,
            "short_line_share": 1,
            "ended_line_share": 2 / 3,
            "repeated_line_share": 1 / 3,
        }
    )


def test_boosted_trees_learn_ring_boundary_and_match_naive_traversal():
    points = np.random.default_rng(0).normal(size=(4000, 3))
    labels = (np.abs(np.hypot(points[:, 0], points[:, 1]) - 1.2) < 0.5).astype(int)
    forest = Boosting().fit(points[:3000], labels[:3000])
    scores = forest.probabilities(points[3000:])
    assert ((scores > 0.5) == labels[3000:]).mean() > 0.93

    for point, score in zip(points[3000:3020], scores):
        margin = forest.prior
        for features, thresholds, leaves in zip(
            forest.features, forest.thresholds, forest.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if point[features[node]] > thresholds[node] else 1)
            margin += leaves[node - len(features)]
        assert score == pytest.approx(1 / (1 + np.exp(-margin)))


def test_classifies_held_out_documents_accurately(spark, sample_site):
    labels = spark.read.parquet(f"{sample_site}/labels.parquet")
    scored = (
        quality_scores(spark, sample_site)
        .join(labels, "doc_id")
        .where("held_out")
        .toPandas()
    )
    assert (scored.predicted == (scored.score >= 0.3)).all()
    assert (scored.predicted == scored.quality).mean() > 0.97 > scored.quality.mean()


def test_edge_case_scores_depend_only_on_text(spark):
    high_quality_rows = [
        (doc_id, " ".join(generate_words(doc_id, 40))) for doc_id in range(30)
    ]
    spam_rows = [(doc_id, "BUY!!! " * doc_id) for doc_id in range(30, 60)]
    edge_case_rows = [
        (None, high_quality_rows[0][1]),
        high_quality_rows[0],
        *enumerate(EDGE_CASE_TEXTS, 60),
    ]
    docs = add_conflicting_columns(
        documents(spark, high_quality_rows + spam_rows + edge_case_rows),
        "score label statistics quality",
    )
    label_rows = [(doc_id, int(doc_id < 30)) for doc_id in range(60)] + [
        (None, 1),
        (0, 1),
        (60, None),
    ]
    scored = score_quality(
        docs, train_quality_model(docs, table(spark, LABELS_SCHEMA, label_rows))
    ).collect()
    scores = {row.doc_id: row.score for row in scored}
    assert len(scored) == len(high_quality_rows + spam_rows + edge_case_rows) and {
        row.label for row in scored
    } == {"mine"}
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[None] == scores[0] > 0.8 and scores[40] < 0.2
    assert scores[60] == scores[61]


def test_empty_training_set_gives_neutral_score(spark):
    model = train_quality_model(documents(spark, []), table(spark, LABELS_SCHEMA, []))
    assert collect_sorted_rows(
        score_quality(documents(spark, [(1, "a")]), model), "score"
    ) == [(0.5,)]
    assert score_quality(documents(spark, []), model).collect() == []


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = documents(spark, [(doc_id, "text") for doc_id in range(0, 1000, 2)] * 2)
    labels = table(
        spark, LABELS_SCHEMA, [(doc_id, doc_id % 3) for doc_id in range(1000)]
    )
    sample = collect_sorted_rows(
        sample_labelled_texts(docs, labels, "quality", 25), "doc_id", "label"
    )
    repartitioned_sample = sample_labelled_texts(
        docs.repartition(3), labels.repartition(5), "quality", 25
    )
    assert len(set(sample)) == 25 and {label for _, label in sample} == {0, 1}
    assert collect_sorted_rows(repartitioned_sample, "doc_id", "label") == sample
