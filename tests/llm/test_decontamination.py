import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from askhouse.llm.decontamination import Decontamination
from askhouse.llm.queries import benchmark_leaks
from askhouse.llm.templates import Slot, Templates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    table,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows, settings

BENCHMARK_SCHEMA = "item_id bigint, text string"

# These questions are synthetic test data.
QUESTION_TEMPLATE = (
    "{0} walks {2} {4} to the market and meets {1} there. Then {0} carries a basket for another "
    "{3} {4} while {1} waits. How far has {0} gone when {1} leaves?"
)
QUESTION = QUESTION_TEMPLATE.format("Alice", "Bob", 3, 5, "km")
SHORT_QUESTION = "Which planet has the largest moon?"
NUMERIC_SEQUENCE = "1 4 9 16 25 36 49 64 81 100 121 144 169 196"
BENCHMARK = [
    (1, QUESTION),
    (2, SHORT_QUESTION),
    (3, NUMERIC_SEQUENCE),
    (4, "Yes."),
    (5, None),
    (6, ""),
    (1, QUESTION),
]


def embed_in_random_text(passage: str) -> str:
    return " ".join([*generate_words(1, 30), passage, *generate_words(2, 30)])


def test_assigns_slot_types_to_tokens():
    templates = Templates.of(
        pa.array(["The fare: Zoë paid $1,250.50 for twelve 5km RIDES, 漢字.", ""])
    )
    none, number, name, unit = Slot
    expected = [
        none,
        none,
        name,
        none,
        unit,
        number,
        none,
        number,
        number,
        unit,
        none,
        none,
        none,
    ]
    assert (templates.slots.tolist(), templates.bounds.tolist()) == (
        expected,
        [0, 13, 13],
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_distinguishes_leaks_from_clean_text(spark, broadcast_limit):
    inconsistent_template = (
        QUESTION_TEMPLATE.replace("{0}", "Carol", 1)
        .replace("{0}", "Dan", 1)
        .replace("{1}", "Eve", 1)
    )
    cases = [
        (QUESTION, [(1, 0)]),
        (QUESTION.upper().replace(" ", "!!\n"), [(1, 0)]),
        (QUESTION.title(), [(1, 0)]),
        (QUESTION_TEMPLATE.format("Priya", "Chen", "twelve", 7.5, "miles"), [(1, 5)]),
        (QUESTION_TEMPLATE.format("Bob", "Alice", 3, 5, "km"), [(1, 2)]),
        (QUESTION.replace("basket", "very heavy basket"), [(1, 0)]),
        (" ".join(QUESTION.split()[4:17]), [(1, 0)]),
        (f"{SHORT_QUESTION} {NUMERIC_SEQUENCE} {SHORT_QUESTION}", [(2, 0), (3, 0)]),
        (" ".join(generate_words(3, 40_000)) + " " + QUESTION, [(1, 0)]),
        (" ".join(QUESTION.split()[4:16]), []),
        (inconsistent_template.format("Finn", "Gus", 3, 5, "km"), []),
        (QUESTION_TEMPLATE.format("Sam", "Sam", 4, 4, "km"), []),
        ("2 3 5 7 11 13 17 19 23 29 31 37 41 43", []),
        ("Yes. Which planet has the largest ring?", []),
    ]
    docs = documents(
        spark, enumerate(embed_in_random_text(passage) for passage, _ in cases)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        marked_df = Decontamination().mark(
            docs, table(spark, BENCHMARK_SCHEMA, BENCHMARK)
        )
        leaks_by_doc = [
            leaks for _, leaks in collect_sorted_rows(marked_df, "doc_id", "leaks")
        ]
    actual = [
        [(leak.item_id, leak.changed_values) for leak in leaks]
        for leaks in leaks_by_doc
    ]
    assert actual == [expected for _, expected in cases]
    assert (leaks_by_doc[0][0].matched_tokens, leaks_by_doc[6][0].matched_tokens) == (
        31,
        13,
    )


def test_detects_number_heavy_questions_with_substituted_values(spark):
    # These questions are synthetic test data.
    format_drive = "{} drives {} km in {} hours and {} drives {} km in {} hours. Who is faster?".format
    format_speed = "{} rides {} km in {} hours. How fast?".format
    format_mean = "What is the mean of {}?".format
    format_largest = "{}: which is largest?".format
    format_choice = "{} 2 hours? A. {} km B. {} km C. {} km D. {} km".format
    primes = "2 3 5 7 11 13 17 19 23 29 31 37 41 43"
    questions = [
        format_drive("Alice", 60, 2, "Bob", 90, 3),
        format_speed("Alice", 60, 2),
        format_mean(NUMERIC_SEQUENCE),
        format_largest(" ".join(map(str, range(200, 214)))),
        format_choice("How far does a train get in", 12, 14, 16, 18),
        "Who wrote the play Romeo and Juliet?",
        "totals " + " ".join(map(str, range(300, 314))),
        " then ".join(f"lift {kg} kg for {kg + 1} seconds" for kg in (10, 20, 30, 40)),
    ]
    cases = [
        (questions[0], [(0, 18, 0)]),
        (format_drive("Alice", 70, 4, "Bob", 80, 5), [(0, 18, 4)]),
        (
            format_drive("Priya", 70, 4, "Chen", 80, 5).replace("km", "miles"),
            [(0, 18, 7)],
        ),
        (format_drive("Alice", 70, 4, "Bob", 80, 5).upper(), [(0, 18, 4)]),
        (format_speed("Chen", 45, 3), [(1, 9, 3)]),
        (format_mean(primes), [(2, 19, 14)]),
        (format_largest(primes), [(3, 17, 14)]),
        (format_mean("1 4 9 16 25 36 49 64 0 0 0 0 0 0"), [(2, 13, 0)]),
        (questions[7], [(7, 27, 0)]),
        (format_drive("Sam", 4, 4, "Sam", 4, 4), []),
        (format_choice("What distance can a horse cover within", 20, 30, 40, 50), []),
        ("Who Painted The Picture Adam And Eve?", []),
        (f"totals {primes}", []),
    ]
    docs = documents(
        spark, enumerate(embed_in_random_text(passage) for passage, _ in cases)
    )
    marked_df = Decontamination().mark(
        docs, table(spark, BENCHMARK_SCHEMA, enumerate(questions))
    )
    actual = [
        [(leak.item_id, leak.matched_tokens, leak.changed_values) for leak in leaks]
        for _, leaks in collect_sorted_rows(marked_df, "doc_id", "leaks")
    ]
    assert actual == [expected for _, expected in cases]


def test_edge_case_rows_are_evaluated_independently(spark):
    split_question_rows = [(20, "Which planet has"), (21, "the largest moon?")]
    clean_rows = [
        (None, "clean"),
        *enumerate(EDGE_CASE_TEXTS),
        (9, "clean"),
        (9, "clean"),
        *split_question_rows,
    ]
    rows = [
        *clean_rows,
        (None, SHORT_QUESTION),
        (9, SHORT_QUESTION),
        (10, SHORT_QUESTION),
        (10, SHORT_QUESTION),
    ]
    docs = add_conflicting_columns(
        documents(spark, rows), "leaks key text_hash"
    ).coalesce(1)
    clean_df = Decontamination().drop_leaking(
        docs, table(spark, BENCHMARK_SCHEMA, [(None, SHORT_QUESTION)])
    )
    assert collect_sorted_rows(clean_df) == [
        (*row, "mine", "mine", "mine") for row in clean_rows
    ]


def test_handles_empty_benchmark_or_corpus(spark):
    docs = documents(spark, [(1, QUESTION)])
    benchmark_df = table(spark, BENCHMARK_SCHEMA, BENCHMARK)
    assert collect_sorted_rows(
        Decontamination().drop_leaking(docs, table(spark, BENCHMARK_SCHEMA, []))
    ) == [(1, QUESTION)]
    assert Decontamination().mark(documents(spark, []), benchmark_df).collect() == []


def test_sample_leaks_match_naive_13_gram_search(spark, sample_site):
    def extract_ngrams(text: str) -> set[tuple]:
        words = re.findall(r"\w+", text.casefold())
        return {tuple(words[start : start + 13]) for start in range(len(words) - 12)}

    benchmark_texts = pq.read_table(f"{sample_site}/benchmark.parquet")[
        "text"
    ].to_pylist()
    benchmark_ngrams = set().union(*map(extract_ngrams, benchmark_texts))
    docs = pq.read_table(f"{sample_site}/documents.parquet").to_pylist()
    expected = sorted(
        (doc["doc_id"], bool(extract_ngrams(doc["text"]) & benchmark_ngrams))
        for doc in docs
    )
    assert any(is_leak for _, is_leak in expected)
    assert (
        collect_sorted_rows(
            benchmark_leaks(spark, sample_site), "doc_id", "contaminated"
        )
        == expected
    )
