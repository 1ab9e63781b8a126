import os

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from askhouse.sources.staging import StagingArea
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_words,
    table,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def text(seed: int, words: int = 80) -> str:
    return " ".join(generate_words(seed, words))


def create_documents_df(spark, rows):
    return table(
        spark,
        DOCUMENTS_SCHEMA,
        [
            (doc_id, doc_text, "en", None, doc_text and len(doc_text) or None)
            for doc_id, doc_text in rows
        ],
    )


# "zugwump" is a synthetic toxic term used only in tests.
LABELLED_TEXTS = {
    doc_id: text(doc_id) + " zugwump" * 3 * (doc_id % 3 == 0)
    for doc_id in range(100, 190)
}
FILTER_CASE_TEXTS = {
    1: text(1, 300) + " zugwump" * 9,
    2: text(1, 300),
    3: text(1, 298),
    4: f"{text(4)}\n{text(1, 60)}\n{text(5)}",
    5: text(1, 70),
    6: f"{text(6)} {text(99, 20)}",
    7: None,
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    staging = StagingArea(spark, str(tmp_path_factory.mktemp("corpus")))
    labels = [(doc_id, int(doc_id % 3 == 0)) for doc_id in LABELLED_TEXTS]
    staging.write(
        "documents",
        create_documents_df(spark, (LABELLED_TEXTS | FILTER_CASE_TEXTS).items()),
    )
    staging.write("labels", table(spark, "doc_id bigint, toxic int", labels))
    staging.write(
        "benchmark", table(spark, "item_id bigint, text string", [(1, text(99, 20))])
    )
    return staging.root


def test_each_stage_runs_on_previous_stage_output(spark, data_dir):
    reference_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    expected_texts = {2: FILTER_CASE_TEXTS[2], 4: f"{text(4)}\n{text(5)}", 7: ""}
    expected_texts |= {
        doc_id: doc_text for doc_id, doc_text in LABELLED_TEXTS.items() if doc_id % 3
    }
    expected = [
        (
            doc_id,
            len(doc_text) or None,
            reference_tokenizer.encode(doc_text, add_special_tokens=False).ids,
        )
        for doc_id, doc_text in expected_texts.items()
    ]
    result = corpus_pipeline.run(spark, data_dir)
    assert collect_sorted_rows(result, "doc_id", "n_chars", "token_ids") == expected


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_clean_edge_case_rows_pass_through_each_stage_unchanged(
    spark, data_dir, name, stage
):
    base_docs = create_documents_df(
        spark, [(None, "no id"), (None, "no id"), *enumerate(EDGE_CASE_TEXTS)]
    )
    docs = add_conflicting_columns(base_docs, "score kept row removed kept_text leaks")
    result = stage(spark, docs, data_dir)
    if name == "tokenization":
        result = result.drop("n_tokens", "token_ids", "decoded_sha256")
        docs = docs.drop("text")
    assert result.dtypes == docs.dtypes and collect_sorted_rows(
        result
    ) == collect_sorted_rows(docs)
    assert stage(spark, create_documents_df(spark, []), data_dir).collect() == []
