"""Byte-pair encoding (BPE) and decoding of full texts using a compiled tokenization automaton."""

import json
import re
import struct
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers, pre_tokenizers

from askhouse.llm import arrays
from askhouse.llm.automaton import Merge, TokenAutomaton
from askhouse.llm.batches import with_batch_columns
from askhouse.llm.text import Words, to_bytes, from_bytes, sanitize_text

_SLICE_BYTES = 2 << 20
_CACHE_BYTES = 48 << 20
_BYTES_PER_CACHE_ENTRY = 140

# Latin-only text is already NFC-normalized and behaves the same in every Unicode version.
_NON_LATIN_PATTERN = re.compile("[^\x00-ſ]")
# The automaton represents bytes as code points 0 to 255, and a word's last byte as 256 to 511.
_WORD_END = 256

# The normalizers and pre-tokenizers that a tokenizer config must declare.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


@dataclass(frozen=True)
class WordBpe:
    """A byte-level BPE tokenizer that lowercases, drops whitespace and adds end-of-word markers."""

    automaton: TokenAutomaton
    labels: pa.Array
    special_tokens: dict[str, int]

    @classmethod
    def load(cls, path: str) -> Self:
        """Load and compile a tokenizer from a local file in the ``tokenizers`` JSON format.

        Raises ValueError if the tokenizer is unsupported. Executors don't need access to the file.
        """
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        added = config["added_tokens"]
        is_supported = (
            model.get("end_of_word_suffix")
            and not any(
                map(
                    model.get, ("continuing_subword_prefix", "dropout", "ignore_merges")
                )
            )
            and (config["normalizer"] or {}).get("normalizers") == _NORMALIZERS
            and (config["pre_tokenizer"] or {}).get("pretokenizers") == _PRE_TOKENIZERS
            and not any(
                t["normalized"] or t["single_word"] or " " in t["content"]
                for t in added
            )
            and config["decoder"] is None
        )
        if not is_supported:
            raise ValueError(
                f"{path} is no lower-casing byte-level BPE with word ends."
            )
        vocab, symbols = model["vocab"], {}
        for byte, char in _bytes_to_unicode().items():
            symbols[vocab[char]] = chr(byte)
            symbols[vocab[char + model["end_of_word_suffix"]]] = chr(_WORD_END + byte)
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [
            Merge(vocab[left], vocab[right], vocab[left + right])
            for left, right in pairs
        ]
        special_tokens = {token["content"]: token["id"] for token in added}
        id_to_token = {
            token_id: token for token, token_id in (vocab | special_tokens).items()
        }
        labels = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.string()
        )
        return cls(TokenAutomaton.compile(symbols, merges), labels, special_tokens)


def encode(df: DataFrame, tokenizer: WordBpe, packed: bool = False) -> DataFrame:
    """Tokenize the ``text`` column, adding ``n_tokens`` and ``token_ids``.

    Token IDs are an integer array or, if ``packed``, a binary value of little-endian unsigned
    32-bit integers. No truncation or padding is applied. Special tokens are recognised in the text
    but never inserted. Null or whitespace-only text has no tokens. Rows are not deduplicated.
    """
    encoder = _Encoder(tokenizer.automaton, tokenizer.special_tokens)

    def encode_batch(texts: pa.Array) -> list:
        chunks = Words.of(texts)
        distinct = chunks.strings().dictionary_encode()
        encoded = pa.array(
            encoder.encode_all(distinct.dictionary.to_pylist()), pa.large_binary()
        )
        data, chunk_offsets = to_bytes(encoded.take(distinct.indices))
        bounds = chunk_offsets[chunks.bounds]
        if packed:
            return [np.diff(bounds) // 4, from_bytes(data, bounds, pa.large_binary())]
        return [np.diff(bounds) // 4, arrays.to_lists(data.view("<i4"), bounds // 4)]

    schema = f"n_tokens bigint, token_ids {'binary' if packed else 'array<int>'}"
    return with_batch_columns(
        df, [sanitize_text("text")], encode_batch, schema, _SLICE_BYTES
    )


def decode(df: DataFrame, tokenizer: WordBpe) -> DataFrame:
    """Add a ``decoded`` column with the space-separated token strings for ``token_ids``.

    Accepts both array and packed binary IDs. Null or unknown IDs are skipped, and a null list
    decodes to an empty string.
    """
    labels = tokenizer.labels

    def decode_batch(token_ids: pa.Array) -> list[pa.Array]:
        if pa.types.is_list(token_ids.type):
            ids, bounds = arrays.from_lists(token_ids)
        else:
            data, bounds = to_bytes(token_ids)
            ids, bounds = data.view("<u4"), bounds // 4
        valid_indices = np.flatnonzero((ids >= 0) & (ids < len(labels)))
        tokens = labels.take(ids[valid_indices].astype(np.int32))
        return [
            pc.binary_join(
                arrays.to_lists(tokens, np.searchsorted(valid_indices, bounds)), " "
            )
        ]

    return with_batch_columns(df, [F.col("token_ids")], decode_batch, "decoded string")


def _bytes_to_unicode() -> dict[int, str]:
    """Map bytes to vocabulary characters, remapping space and non-printables to U+0100 onward."""
    remapped_bytes = [
        byte for byte in range(256) if chr(byte) == " " or not chr(byte).isprintable()
    ]
    replacements = {byte: chr(256 + i) for i, byte in enumerate(remapped_bytes)}
    return {byte: replacements.get(byte, chr(byte)) for byte in range(256)}


class _Encoder:
    """An encoder for chunks delimited by ASCII whitespace, with a size-limited cache."""

    def __init__(
        self, automaton: TokenAutomaton, special_tokens: dict[str, int]
    ) -> None:
        self._automaton = automaton
        self._special_tokens = special_tokens
        special_patterns = map(re.escape, sorted(special_tokens, key=len, reverse=True))
        self._special = re.compile(f"({'|'.join(special_patterns) or '(?!)'})")
        self._word = regex.compile(_WORD_PATTERN)
        self._cache: dict[str, bytes] = {}
        self._cached_bytes = 0

    def encode_all(self, chunks: list[str]) -> list[bytes]:
        if self._cached_bytes > _CACHE_BYTES:
            self._cache, self._cached_bytes = {}, 0
        get_cached = self._cache.get
        return [get_cached(chunk) or self._encode(chunk) for chunk in chunks]

    def _encode(self, chunk: str) -> bytes:
        ids = []
        for i, part in enumerate(self._special.split(chunk)):
            if i % 2:
                ids.append(self._special_tokens[part])
                continue
            for word in self._split(part):
                data = word.encode()
                symbols = data[:-1].decode("latin-1") + chr(_WORD_END + data[-1])
                ids += self._automaton.encode(symbols)
        self._cache[chunk] = packed = struct.pack(f"<{len(ids)}I", *ids)
        self._cached_bytes += _BYTES_PER_CACHE_ENTRY + len(chunk) + len(packed)
        return packed

    def _split(self, text: str) -> list[str]:
        if not _NON_LATIN_PATTERN.search(text):
            return self._word.findall(text.lower())
        normalizer, pre_tokenizer = self._unicode_steps
        return [
            word
            for word, _ in pre_tokenizer.pre_tokenize_str(
                normalizer.normalize_str(text)
            )
        ]

    @cached_property
    def _unicode_steps(self) -> tuple:
        """The normalizer and pre-tokenizer for non-Latin text.

        These use the same Unicode tables that the vocabulary was built with.
        """
        steps = [normalizers.NFC(), normalizers.Lowercase()]
        pre_tokenizer = pre_tokenizers.Split(
            Regex(_WORD_PATTERN), "removed", invert=True
        )
        return normalizers.Sequence(steps), pre_tokenizer
