import pytest

from askhouse.llm.language_id import (
    MAX_LANGUAGES,
    identify_languages,
    train_language_profiles,
)
from askhouse.llm.queries import document_languages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    table,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows

EXAMPLES_SCHEMA = "lang string, text string"
# Synthetic languages. The first two share most of their letters.
ALPHABETS = {"aa": "aeiklmnrs", "bb": "aeiklmtuw", "cc": "αβγδεζηθ"}


def generate_multilingual_text(**words: int) -> str:
    return " ".join(
        word
        for lang, n in words.items()
        for word in generate_words(n, n, ALPHABETS[lang])
    )


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [(lang, generate_multilingual_text(**{lang: 5000})) for lang in ALPHABETS]
    edge_case_rows = [(None, "unlabelled"), ("aa", None), ("aa", ""), rows[0]]
    return train_language_profiles(
        add_conflicting_columns(
            table(spark, EXAMPLES_SCHEMA, rows + edge_case_rows), "cell uses"
        )
    )


def test_identifies_language_of_held_out_documents(spark, sample_site):
    docs = spark.read.parquet(f"{sample_site}/documents.parquet")
    predictions = (
        document_languages(spark, sample_site)
        .join(docs, "doc_id")
        .where("held_out")
        .toPandas()
    )
    has_letter = predictions.text.map(lambda text: any(map(str.isalpha, text)))
    assert ((predictions.lang_pred != "und") == has_letter).all()
    assert (predictions.lang_pred == predictions.lang)[has_letter].mean() > 0.98
    assert predictions.score.between(0, 1).all()


def test_detects_languages_and_proportions_in_multilingual_text(spark, profiles):
    texts = [
        generate_multilingual_text(bb=300),
        generate_multilingual_text(aa=90, bb=210),
        generate_multilingual_text(aa=150, bb=60, cc=90),
        generate_multilingual_text(aa=300, cc=2),
    ]
    texts.append(generate_multilingual_text(cc=10_000, aa=30_000))
    predictions = identify_languages(
        documents(spark, enumerate(texts)), profiles
    ).orderBy("doc_id")
    expected = [
        {"bb": 1},
        {"bb": 0.7, "aa": 0.3},
        {"aa": 0.5, "cc": 0.3, "bb": 0.2},
        {"aa": 1},
        {"aa": 0.75, "cc": 0.25},
    ]
    for row, proportions in zip(predictions.collect(), expected, strict=True):
        assert dict(row.languages) == pytest.approx(proportions, abs=0.04)
        assert [language.lang for language in row.languages] == list(proportions)
        assert row.score == pytest.approx(proportions[row.lang_pred], abs=0.04)


def test_texts_without_letters_are_undetermined(spark, profiles):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (8, "\N{COMBINING ACUTE ACCENT} ½"),
        (None, "βγ"),
        (None, "βγ"),
    ]
    docs = add_conflicting_columns(
        documents(spark, rows), "score lang_pred languages lang"
    )
    predictions = identify_languages(docs, profiles).collect()
    assert sorted(row.doc_id for row in predictions if row.lang_pred == "und") == [
        0,
        1,
        2,
        4,
        8,
    ]
    assert all(
        (row.score, row.languages) == (0, [])
        for row in predictions
        if row.lang_pred == "und"
    )
    null_id_rows = [
        (row.lang_pred, row.lang) for row in predictions if row.doc_id is None
    ]
    assert null_id_rows == [("cc", "mine")] * 2


def test_handles_empty_input(spark, profiles):
    assert identify_languages(documents(spark, []), profiles).collect() == []
    empty_profiles = train_language_profiles(table(spark, EXAMPLES_SCHEMA, []))
    predictions = identify_languages(documents(spark, [(1, "text")]), empty_profiles)
    assert collect_sorted_rows(predictions, "lang_pred", "score") == [("und", 0.0)]


def test_rejects_too_many_distinct_languages(spark):
    rows = [(str(i), "text") for i in range(MAX_LANGUAGES + 1)]
    with pytest.raises(ValueError, match="languages"):
        train_language_profiles(table(spark, EXAMPLES_SCHEMA, rows))
