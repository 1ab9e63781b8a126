import hashlib
import os
import struct
import sys

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from askhouse.llm import bpe
from askhouse.llm.automaton import Merge, TokenAutomaton
from askhouse.llm.queries import token_digests, load_word_tokenizer
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, table, add_conflicting_columns
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def tokenizer():
    return load_word_tokenizer()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 99), st.integers(0, 99)), max_size=25),
    st.text("ab"),
)
def test_automaton_matches_sequential_merges(index_pairs, word):
    vocab, merges = ["a", "b"], []
    for pair in index_pairs:
        left, right = (index % len(vocab) for index in pair)
        if (merged := vocab[left] + vocab[right]) not in vocab and len(merged) < 9:
            merges.append(Merge(left, right, len(vocab)))
            vocab.append(merged)
    word += "".join(vocab)
    tokens = "".join(chr(vocab.index(letter)) for letter in word)
    for left, right, merged_id in merges:
        tokens = tokens.replace(chr(left) + chr(right), chr(merged_id))
    assert TokenAutomaton.compile({0: "a", 1: "b"}, merges).encode(word) == list(
        map(ord, tokens)
    )


def test_rejects_unsupported_tokenizers_and_out_of_order_merges():
    with pytest.raises(ValueError, match="word ends"):
        bpe.WordBpe.load(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    with pytest.raises(ValueError, match="out of order"):
        TokenAutomaton.compile({0: "a"}, [Merge(0, 2, 1), Merge(0, 0, 2)])


def test_edge_cases_and_unicode_match_reference_tokenizer(spark, tokenizer, library):
    code_points = [
        *range(0x3400),
        *range(0xA000, 0xAC80),
        *range(0xF900, sys.maxunicode, 53),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "It's 1984, we'VE 'd 'sam ''s ΟΔΟΣ İstanbul STRAẞE",
        "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <<|endoftext|≯",
        "a \N{COMBINING ACUTE ACCENT}b\x85c\N{EN QUAD}d\x1ce",
        " ".join(token.removesuffix("</w>") for token in library.get_vocab()),
        " ".join(
            f"A{chr(code_point)}1{chr(code_point)}!" for code_point in code_points
        ),
    ]
    rows = [*enumerate(texts), (None, "twice"), (None, "twice")]
    docs = add_conflicting_columns(documents(spark, rows), "token_ids n_tokens decoded")
    actual = bpe.decode(bpe.encode(docs, tokenizer), tokenizer).toArrow().to_pylist()
    assert len(actual) == len(rows)
    for row in actual:
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        expected = ids, len(ids), library.decode(ids, skip_special_tokens=False)
        is_equal = (row["token_ids"], row["n_tokens"], row["decoded"]) == expected
        assert is_equal, f"text {row['doc_id']}"


def test_sample_digests_match_reference_tokenizer(spark, sample_site, library):
    expected = []
    for doc in pq.read_table(f"{sample_site}/documents.parquet").to_pylist():
        ids = library.encode(doc["text"], add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            library.decode(ids, False).encode(),
        )
        expected.append(
            (
                doc["doc_id"],
                len(ids),
                *(hashlib.sha256(p).hexdigest() for p in payloads),
            )
        )
    assert collect_sorted_rows(token_digests(spark, sample_site)) == sorted(expected)


def test_decode_skips_invalid_token_ids(spark, tokenizer):
    df = table(
        spark, "token_ids array<int>", [(None,), ([],), ([-1, 0, None, 10**6, 256],)]
    )
    assert collect_sorted_rows(bpe.decode(df, tokenizer), "decoded") == [
        ("",),
        ("",),
        ("! !</w>",),
    ]


def test_handles_empty_input(spark, tokenizer):
    assert (
        bpe.decode(bpe.encode(documents(spark, []), tokenizer), tokenizer).collect()
        == []
    )
