import pytest

from askhouse.llm.queries import toxicity_scores
from askhouse.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    table,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows

LABELS_SCHEMA = "doc_id bigint, toxic int"


def text(seed: int, n_toxic_terms: int, words: int = 60) -> str:
    # "zugwump" is a synthetic toxic term used only in tests.
    return " ".join(generate_words(seed, words) + ["zugwump"] * n_toxic_terms)


@pytest.fixture(scope="module")
def model(spark):
    rows = [(doc_id, text(doc_id, 3 * (doc_id % 4 == 0))) for doc_id in range(120)]
    docs = documents(spark, [*rows, rows[0], (None, "zugwump"), (120, None)])
    label_rows = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(120)]
    labels = table(
        spark, LABELS_SCHEMA, [*label_rows, label_rows[0], (None, 1), (120, None)]
    )
    return train_toxicity_model(
        add_conflicting_columns(docs, "label toxic features bucket"), labels
    )


def test_classifies_held_out_documents_accurately(spark, large_site):
    labels = spark.read.parquet(f"{large_site}/labels.parquet")
    scored = (
        toxicity_scores(spark, large_site)
        .join(labels, "doc_id")
        .where("held_out")
        .toPandas()
    )
    assert (scored.predicted == (scored.score >= 0.5)).all()
    assert scored[scored.toxic == 1].predicted.mean() > 0.9
    assert scored[scored.toxic == 0].predicted.mean() < 0.005


def test_detects_toxicity_regardless_of_case_punctuation_and_position(spark, model):
    clean_text = text(500, 0)
    texts = [
        clean_text,
        f"{clean_text} ZUGWUMP!!! Zugwumps, you-zugwump",
        text(501, 600, words=30_000),
    ]
    scores = collect_sorted_rows(
        score_toxicity(documents(spark, enumerate(texts)), model), "doc_id", "score"
    )
    assert [score >= 0.5 for _, score in scores] == [False, True, True]


def test_edge_case_scores_are_independent_of_row_order_and_partitioning(spark, model):
    rows = [
        (None, "zugw"),
        (None, "ump"),
        (1, "a"),
        (1, "a"),
        *enumerate(EDGE_CASE_TEXTS, 2),
    ]
    coalesced_result = score_toxicity(
        add_conflicting_columns(documents(spark, rows), "score").coalesce(1), model
    )
    reversed_result = score_toxicity(documents(spark, rows[::-1]), model)
    scores = collect_sorted_rows(coalesced_result, "doc_id", "text", "score")
    assert scores == collect_sorted_rows(reversed_result, "doc_id", "text", "score")
    assert len(scores) == len(rows) and all(0 <= score < 0.5 for _, _, score in scores)


def test_drop_toxic_preserves_input_columns(spark, model):
    docs = add_conflicting_columns(
        documents(spark, [(1, text(1, 0)), (2, text(2, 4)), (3, None)]), "score"
    )
    assert collect_sorted_rows(drop_toxic(docs, model)) == [
        (1, text(1, 0), "mine"),
        (3, None, "mine"),
    ]
    assert drop_toxic(documents(spark, []), model).collect() == []


def test_empty_training_set_gives_zero_score(spark):
    model = train_toxicity_model(documents(spark, []), table(spark, LABELS_SCHEMA, []))
    assert collect_sorted_rows(
        score_toxicity(documents(spark, [(1, "a")]), model), "score"
    ) == [(0.0,)]
