"""Vectorised processing of text batches as flat arrays of words or characters."""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from functools import cache
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from askhouse.llm.arrays import sizes_to_bounds, hash_spans

_NGRAM_MULTIPLIER = np.uint32(0x9E3779B1)


def sanitize_text(column: str) -> Column:
    """Cast a column to valid UTF-8 text, replacing nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert string or binary values to a ragged array of bytes."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_bytes(
    data: np.ndarray, bounds: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Invert ``to_bytes``; ``data_type`` must be a large string or large binary type."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(bounds, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(data_type, len(bounds) - 1, buffers)


def _pad_texts(texts: pa.Array, prefix: str, suffix: str) -> pa.Array:
    prefix, suffix, separator = (
        pa.scalar(part, texts.type) for part in (prefix, suffix, "")
    )
    return pc.binary_join_element_wise(prefix, texts, suffix, separator)


@dataclass(frozen=True)
class Words:
    """A batch of texts split into words on ASCII whitespace.

    ``data`` holds the texts in UTF-8, each followed by a line feed, at the byte offsets in
    ``text_bounds``. Word ``i`` is ``data[starts[i]:ends[i]]``, and ``bounds`` holds the word
    offsets of the texts.
    """

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        data, text_bounds = to_bytes(_pad_texts(texts, "", "\n"))
        in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
        starts, ends = (
            np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
        )
        return cls(
            data, text_bounds, starts, ends, np.searchsorted(starts, text_bounds)
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def strings(self) -> pa.Array:
        offsets = np.append(0, np.column_stack([self.starts, self.ends]))
        gaps_and_words = from_bytes(self.data, offsets, pa.large_string())
        return gaps_and_words.take(np.arange(1, len(gaps_and_words), 2))


class CharKind(IntEnum):
    """Character categories, ordered with letters first, followed by other word characters."""

    LOWER = 0
    UPPER = 1
    CASELESS = 2
    IDEOGRAPH = 3
    MARK = 4
    DIGIT = 5
    SPACE = 6
    OTHER = 7


_KIND_PATTERNS = {
    CharKind.LOWER: r"\p{Ll}",
    CharKind.UPPER: r"[\p{Lu}\p{Lt}]",
    CharKind.CASELESS: r"[\p{Lo}\p{Lm}]",
    CharKind.IDEOGRAPH: r"[\p{L}&&[\p{Han}\p{Hiragana}\p{Katakana}]]",
    CharKind.MARK: r"\p{M}",
    CharKind.DIGIT: r"\p{N}",
    CharKind.SPACE: r"\s",
}


@dataclass(frozen=True)
class Characters:
    """Code points of a batch of texts, each space-padded at both ends, with offsets in ``bounds``."""

    points: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        padded = _pad_texts(texts, " ", " ")
        joined = str(to_bytes(padded)[0].data, "utf-8")
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        return cls(points, sizes_to_bounds(pc.utf8_length(padded).to_numpy()))

    def kinds(self) -> np.ndarray:
        return _character_tables()[0].take(self.points)

    def lowered(self) -> np.ndarray:
        return _character_tables()[1].take(self.points)

    def plain(self, max_kind: CharKind) -> Self:
        """Lowercase the texts and collapse each run of characters above ``max_kind`` to a space."""
        keep_mask = self.kinds() <= max_kind
        points = np.where(keep_mask, self.lowered(), np.uint32(ord(" ")))
        keep_mask[1:] = keep_mask[1:] | keep_mask[:-1]
        keep_mask[self.bounds[:-1]] = True
        positions = np.flatnonzero(keep_mask)
        return type(self)(points[positions], np.searchsorted(positions, self.bounds))


@cache
def _character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables for the ``CharKind`` and lowercase form of every code point."""
    lowered = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    all_chars = lowered.tobytes().decode("utf-32-le", "surrogatepass")
    kinds = np.full(len(lowered), CharKind.OTHER, np.uint8)
    for kind, pattern in _KIND_PATTERNS.items():
        for match in regex.finditer(f"{pattern}+", all_chars, regex.VERSION1):
            kinds[match.start() : match.end()] = kind
    uppercase = np.flatnonzero(kinds == CharKind.UPPER)
    lowered[uppercase] = [ord(chr(point).lower()[0]) for point in uppercase]
    return kinds, lowered


def ngram_buckets(
    characters: Characters, orders: range, bits: int
) -> Iterator[np.ndarray]:
    """For each n-gram order, yield the hash bucket of the n-gram starting at each position.

    Buckets are below ``2**bits``, which is the sentinel for n-grams that run past their text's end.
    """
    points = characters.points
    ends = characters.bounds[1:]
    rolling_hashes = np.ones(len(points), np.uint32)
    for offset in range(orders[-1]):
        rolling_hashes[: max(len(points) - offset, 0)] += points[offset:]
        rolling_hashes *= _NGRAM_MULTIPLIER
        if offset + 1 in orders:
            buckets = (rolling_hashes >> np.uint32(32 - bits)).astype(np.intp)
            buckets[np.maximum(ends[:, None] - 1 - np.arange(offset), 0)] = 2**bits
            yield buckets
