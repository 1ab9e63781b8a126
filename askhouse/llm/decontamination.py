"""Detect benchmark contamination in documents, including copies with altered numbers, names or units.

Documents and benchmark items are converted to templates and hash-joined on their token windows.
Matching windows with the same offset form one occurrence of an item. An occurrence counts only if
its slot values are substituted consistently: each item value maps to a single document value, and
distinct values stay distinct. Dense windows (mostly slots) may differ in their values only if the
occurrence has enough fixed tokens to distinguish it from a table or list.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askhouse.llm import arrays
from askhouse.llm.batches import Batches, map_batches
from askhouse.llm.steps import (
    ScratchTables,
    attach,
    select_id_and_text,
    keep,
    text_hash,
)
from askhouse.llm.templates import Templates
from askhouse.llm.text import sanitize_text
from askhouse.operators.joins import lookup_join

_MAX_FILTER_WORDS = 2**21


@dataclass(frozen=True)
class Decontamination:
    """Detects leaked items from a benchmark with ``item_id`` and ``text`` columns.

    - ``window``: number of consecutive tokens that must match, ignoring case and punctuation.
    - ``min_tokens``: matched tokens required to report a leak. Shorter items must match in full.
    - ``shortest_item``: minimum item length in tokens. Shorter items, such as "Yes.", are too
      generic to indicate a leak and are ignored.
    - ``min_consistency``: minimum fraction of an occurrence's distinct (item value, document value)
      slot pairs that a one-to-one substitution would explain.
    - ``min_fixed``: non-slot tokens an occurrence needs before its dense windows may contain
      different values. For a full-item match, half of ``shortest_item`` is enough.

    Null and empty texts never match, on either side. Duplicate rows count once. IDs are only
    passed through, so rows with null or duplicate IDs are evaluated on their own text.
    """

    window: int = 8
    min_tokens: int = 13
    shortest_item: int = 6
    min_consistency: float = 0.8
    min_fixed: int = 5

    def leaks(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return one row per document and leaked benchmark item.

        Columns: ``doc_id``, ``text_hash``, ``item_id``, ``item_tokens``, ``matched_tokens``, and
        ``changed_values``, which is 0 for a verbatim copy.
        """
        with ScratchTables(docs.sparkSession, "decontamination") as scratch:
            item_windows = scratch.save(self._item_windows(benchmark))
            num_windows, widths = item_windows.agg(
                F.count("*"), F.collect_set(F.array_size("original"))
            ).first()
            doc_windows = _document_windows(
                select_id_and_text(docs),
                widths,
                _BloomFilter.of(item_windows, num_windows),
            )
            return keep(
                self._judge(
                    lookup_join(scratch.save(doc_windows), item_windows, "key")
                ),
                "leaks",
            )

    def mark(
        self, docs: DataFrame, benchmark: DataFrame, output_col: str = "leaks"
    ) -> DataFrame:
        """Add a column listing each document's leaks, empty for uncontaminated documents."""
        leak = F.struct("item_id", "item_tokens", "matched_tokens", "changed_values")
        leaks_by_doc = self.leaks(docs, benchmark).groupBy("doc_id", "text_hash")
        return attach(
            docs,
            leaks_by_doc.agg(F.sort_array(F.collect_list(leak)).alias(output_col)),
            output_col,
        )

    def drop_leaking(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Filter out contaminated rows, preserving the input schema."""
        temp_col = f"leaks_{uuid4().hex}"
        return (
            self.mark(docs, benchmark, temp_col)
            .filter(F.array_size(temp_col) == 0)
            .drop(temp_col)
        )

    def _item_windows(self, benchmark: DataFrame) -> DataFrame:
        def extract_windows(batches: Batches) -> Iterator[list]:
            for batch in batches:
                templates = Templates.of(batch["reading"])
                lengths = np.diff(templates.bounds)
                keeps_words = batch["keeps_words"].to_numpy(zero_copy_only=False)
                for width in range(
                    min(self.shortest_item, self.window), self.window + 1
                ):
                    uses_width = np.minimum(lengths, self.window) == width
                    starts = arrays.ranges(
                        templates.bounds[:-1], uses_width * (lengths - width + 1)
                    )
                    keys = templates.window_keys(width)[starts]
                    yield _window_rows(batch, templates, starts, keys, width)
                    starts, keys = templates.dense_keys(width)
                    mask = np.repeat(uses_width & keeps_words, lengths)[starts]
                    yield _window_rows(
                        batch, templates, starts[mask], keys[mask], width, dense=True
                    )

        # Name detection is case-sensitive, so index each case variant of an item as well.
        text = sanitize_text("text")
        case_variants = F.array_distinct(
            F.array(text, F.lower(text), F.upper(text), F.initcap(text))
        )
        # In title case most words are treated as names, so dense windows would match any headline.
        keeps_words = (
            F.col("reading")
            .isin(text, F.lower(text), F.upper(text))
            .alias("keeps_words")
        )
        items = benchmark.withColumn("reading", F.explode(case_variants)).select(
            F.col("item_id").cast("bigint"), text_hash(), "reading", keeps_words
        )
        schema = """item_id bigint, item_hash bigint, item_tokens int, item_position int,
            key bigint, original array<bigint>, dense boolean"""
        return map_batches(items, extract_windows, schema).distinct()

    def _judge(self, matches: DataFrame) -> DataFrame:
        """Group window matches into occurrences and aggregate the valid ones into leaks.

        An occurrence that fails validation with its dense template matches is rechecked without
        them. The size of every collected array is bounded by the item length.
        """

        def summarize_windows(condition: str) -> Column:
            return F.struct(
                F.expr(
                    f"collect_set(item_position + step) FILTER (WHERE {condition}) AS covered"
                ),
                F.expr(
                    f"collect_set(slot) FILTER (WHERE {condition} AND {is_slot}) AS slots"
                ),
            )

        def is_consistent(slots: Column) -> Column:
            distinct_counts = [
                F.array_size(F.array_distinct(slots[field])) for field in slot_fields
            ]
            return F.least(*distinct_counts) >= self.min_consistency * F.array_size(
                slots
            )

        group_keys = ["doc_id", "text_hash", "item_id", "item_hash", "item_tokens"]
        slot_fields = ("original", "filler")
        is_slot = "slot.original != 0"
        tokens = matches.select(
            *group_keys,
            "item_position",
            "dense",
            F.expr("position - item_position AS shift"),
            F.posexplode(F.arrays_zip(*slot_fields)).alias("step", "slot"),
        )
        occurrences = tokens.groupBy(*group_keys, "shift").agg(
            summarize_windows("TRUE").alias("wide"),
            summarize_windows("NOT dense").alias("narrow"),
            F.expr(
                f"collect_set(item_position + step) FILTER (WHERE {is_slot}) AS in_slots"
            ),
        )
        with_dense = F.col("wide")
        without_dense = F.col("narrow")
        num_covered = F.array_size("wide.covered")
        full_match_min_fixed = F.when(
            num_covered == F.col("item_tokens"), self.shortest_item / 2
        )
        has_enough_fixed = num_covered - F.array_size("in_slots") >= F.least(
            full_match_min_fixed, F.lit(self.min_fixed)
        )
        valid_match = F.coalesce(
            F.when(has_enough_fixed & is_consistent(with_dense["slots"]), with_dense),
            F.when(is_consistent(without_dense["slots"]), without_dense),
        )
        # Prefer full matches: a repetitive item also matches its own copy at other offsets, where
        # the slot values differ.
        changed_values = F.expr(
            "coalesce(max(changed) FILTER (WHERE is_whole), max(changed))"
        )
        return (
            occurrences.select(*group_keys, valid_match.alias("valid"))
            .selectExpr(
                *group_keys,
                "array_size(filter(valid.slots, slot -> slot.original != slot.filler)) AS changed",
                "array_size(valid.covered) = item_tokens AS is_whole",
                "explode(valid.covered) AS token",
            )
            .groupBy(*group_keys)
            .agg(
                F.array_size(F.collect_set("token")).alias("matched_tokens"),
                changed_values.alias("changed_values"),
            )
            .filter(
                F.col("matched_tokens")
                >= F.least("item_tokens", F.lit(self.min_tokens))
            )
            .drop("item_hash")
        )


@dataclass(frozen=True)
class _BloomFilter:
    """A Bloom filter of at most 16 MB that prunes nearly all non-matching windows before the join.

    Each key sets two bits in one word. False positives increase as the filter fills up, but there
    are no false negatives.
    """

    words: np.ndarray

    @classmethod
    def of(cls, windows: DataFrame, num_windows: int) -> Self:
        words = np.zeros(
            min(2 << num_windows.bit_length(), _MAX_FILTER_WORDS), np.int64
        )
        bits = F.expr(
            "bit_or(shiftleft(1L, int(key & 63)) | shiftleft(1L, int(key >> 6 & 63)))"
        )
        word_index = F.shiftright("key", 12).bitwiseAND(len(words) - 1)
        indices, bitmasks = windows.groupBy(word_index).agg(bits).toArrow().columns
        words[indices.to_numpy()] = bitmasks.to_numpy()
        return cls(words)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        words = self.words.take(keys >> 12 & len(self.words) - 1)
        return (words >> (keys & 63)) & (words >> (keys >> 6 & 63)) & 1 == 1


def _document_windows(
    docs: DataFrame, widths: Sequence[int], bloom_filter: _BloomFilter
) -> DataFrame:
    def extract_windows(batches: Batches) -> Iterator[list]:
        for batch in batches:
            templates = Templates.of(batch["text"])
            for width in widths:
                keys = templates.window_keys(width)
                starts = np.flatnonzero(bloom_filter.may_hold(keys))
                text_ends = templates.bounds[
                    np.searchsorted(templates.bounds, starts, "right")
                ]
                starts = starts[starts + width <= text_ends]
                yield _window_rows(batch, templates, starts, keys[starts], width)
                starts, keys = templates.dense_keys(width)
                mask = bloom_filter.may_hold(keys)
                yield _window_rows(
                    batch, templates, starts[mask], keys[mask], width, dense=True
                )

    schema = """doc_id bigint, text_hash bigint, tokens int, position int,
        key bigint, filler array<bigint>, dense boolean"""
    windows = map_batches(
        docs.select("doc_id", text_hash(), "text"), extract_windows, schema
    )
    return windows.drop("tokens", "dense")


def _window_rows(
    batch: pa.RecordBatch,
    templates: Templates,
    starts: np.ndarray,
    keys: np.ndarray,
    width: int,
    dense: bool = False,
) -> list:
    """Return each window's ID, text hash, text length, position, key, slot values and dense flag."""
    row_indices = np.searchsorted(templates.bounds, starts, "right") - 1
    return [
        *(column.take(row_indices) for column in batch.columns[:2]),
        np.diff(templates.bounds)[row_indices],
        starts - templates.bounds[row_indices],
        keys,
        templates.fillers(starts, width, dense),
        np.full(len(starts), dense),
    ]
