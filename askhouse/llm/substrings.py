"""Exact substring deduplication across documents, using one FM-index per shard.

Querying every shard with every document would be quadratic, so shards are partitioned by content.
The anchor of a window is the minimum hash of the word n-grams inside it (Schleimer et al.,
"Winnowing", SIGMOD 2003). Equal windows have equal anchors, and consecutive windows usually share
one, so a document splits into overlapping passages that each map to a single shard. Passages whose
anchor occurs in no other document cannot be duplicates and are dropped before the shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askhouse.llm import arrays
from askhouse.llm.batches import with_batch_columns, map_groups, map_slices
from askhouse.llm.fm_index import SEPARATOR, FmIndex
from askhouse.llm.steps import (
    ScratchTables,
    attach,
    select_id_and_text,
    keep,
    text_hash,
)
from askhouse.llm.text import Words, from_bytes, sanitize_text
from askhouse.operators.joins import lookup_join

_SHARD_BYTES = 2 << 20
_PASSAGE_SCHEMA = "offset int, route bigint, passage string"


def remove_repeats(docs: DataFrame, window: int = 50, crowd: int = 4096) -> DataFrame:
    """Deduplicate substrings, adding ``n_words``, ``n_removed``, ``removed`` and ``kept_text``.

    A word is removed if it is in a sequence of ``window`` words that also occurs in a document with
    a smaller ``doc_id``. Matching uses the original input, compares words exactly and ignores the
    whitespace between them. Spans in ``removed`` are zero-based word offsets with an exclusive
    ``end``. The remaining text keeps its formatting, including line breaks.

    Repeats within one document and texts shorter than a window are kept. Rows that share an id are
    processed independently and are not deduplicated against each other. Rows with a null id are
    left intact and never cause removals from other rows.

    ``crowd`` is the skew threshold: an anchor with more distinct passages is repartitioned by
    individual window, which bounds the shard size without changing the result.
    """
    docs_with_spans = attach(docs, find_repeats(docs, window, crowd), "removed")
    return with_batch_columns(
        docs_with_spans,
        [sanitize_text("text"), F.col("removed.start"), F.col("removed.end")],
        _remove_spans,
        "n_words bigint, n_removed bigint, removed array<struct<start: int, end: int>>, "
        "kept_text string",
    )


def find_repeats(docs: DataFrame, window: int = 50, crowd: int = 4096) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and the duplicate spans (``removed``), which may overlap."""
    if window < 1:
        raise ValueError("A window has at least one word.")
    docs = select_id_and_text(docs)
    finder = _RepeatFinder(window)
    with ScratchTables(docs.sparkSession, "substrings") as scratch:
        anchors = scratch.save(
            map_slices(docs, finder.anchors, "doc_id bigint, anchor bigint")
        )
        candidates = docs.join(scratch.save(_shared_anchors(anchors)), "doc_id")
        extracted = map_slices(
            candidates.select("doc_id", text_hash(), "text", "shared"),
            finder.passages,
            f"doc_id bigint, text_hash bigint, {_PASSAGE_SCHEMA}",
        )
        passages = scratch.save(_with_digest(extracted))
        duplicate_spans = F.expr(
            """transform(filter(intervals, found -> found.source < doc_id),
            found -> struct(offset + found.start AS start, offset + found.end AS end))"""
        )
        intervals = scratch.save(finder.intervals(passages, crowd, scratch))
        spans = (
            lookup_join(passages.drop("passage", "route"), intervals, "digest")
            .groupBy("doc_id", "text_hash")
            .agg(F.flatten(F.collect_set(duplicate_spans)).alias("removed"))
            .filter("array_size(removed) > 0")
        )
        return keep(spans, "repeats")


def _shared_anchors(anchors: DataFrame) -> DataFrame:
    """Collect each document's anchors that also occur in another document."""
    is_shared = F.min("doc_id") < F.max("doc_id")
    shared = (
        anchors.groupBy("anchor").agg(is_shared.alias("is_shared")).filter("is_shared")
    )
    grouped_by_doc = lookup_join(anchors, shared, "anchor", "left_semi").groupBy(
        "doc_id"
    )
    return grouped_by_doc.agg(F.collect_set("anchor").alias("shared"))


def _with_digest(passages: DataFrame) -> DataFrame:
    return passages.withColumn(
        "digest", F.unhex(F.substring(F.sha2("passage", 256), 1, 32))
    )


def _deduplicate_passages(
    passages: DataFrame, first_col: str, last_col: str
) -> DataFrame:
    """Deduplicate passages across documents so that each is indexed and searched only once."""
    grouped = passages.groupBy("route", "digest", "passage")
    return grouped.agg(F.min(first_col).alias("first"), F.max(last_col).alias("last"))


@dataclass(frozen=True)
class _RepeatFinder:
    window: int

    def intervals(
        self, passages: DataFrame, crowd: int, scratch: ScratchTables
    ) -> DataFrame:
        """Collect the matching ``intervals`` from all shards for each passage ``digest``."""
        sizes = passages.groupBy("route").agg(F.count_distinct("digest").alias("size"))
        hot_keys, n_hot_keys = scratch.save_and_count(
            sizes.filter(F.col("size") > crowd)
        )

        def select_passages(how: str) -> DataFrame:
            return _deduplicate_passages(
                lookup_join(passages, hot_keys, "route", how), "doc_id", "doc_id"
            )

        matches = self._in_shards(select_passages("left_anti"))
        if n_hot_keys:
            schema = f"parent binary, first bigint, last bigint, {_PASSAGE_SCHEMA}"
            exploded = map_slices(
                select_passages("left_semi").drop("route"), self._single_windows, schema
            )
            windows = scratch.save(_with_digest(exploded))
            window_matches = scratch.save(
                self._in_shards(_deduplicate_passages(windows, "first", "last"))
            )
            joined = lookup_join(windows.drop("passage"), window_matches, "digest")
            parent_exprs = "parent", "offset + start", "offset + end", "source"
            matches = matches.union(joined.selectExpr(*parent_exprs))
        intervals = F.collect_list(F.struct("start", "end", "source")).alias(
            "intervals"
        )
        return matches.groupBy("digest").agg(intervals)

    def _in_shards(self, distinct_passages: DataFrame) -> DataFrame:
        schema = "digest binary, start int, end int, source bigint"
        return map_groups(
            distinct_passages, ["route"], self._shard, schema, _SHARD_BYTES
        )

    def anchors(self, ids: pa.Array, texts: pa.Array) -> list:
        words = Words.of(texts)
        text_idx, _, _, anchors = self._runs(words.hashes(), words.bounds)
        return [ids.take(text_idx), anchors]

    def passages(
        self, ids: pa.Array, hashes: pa.Array, texts: pa.Array, shared: pa.Array
    ) -> list:
        """Extract one passage per run of windows with a shared anchor, keyed by that anchor."""
        words = Words.of(texts)
        runs = self._runs(words.hashes(), words.bounds)
        is_shared = np.isin(runs[-1], arrays.from_lists(shared)[0])
        text_idx, starts, counts, routes = (values[is_shared] for values in runs)
        passages = _extract_passages(words, starts, counts + self.window - 1)
        return [
            ids.take(text_idx),
            hashes.take(text_idx),
            starts - words.bounds[text_idx],
            routes,
            passages,
        ]

    def _single_windows(
        self, digests: pa.Array, passages: pa.Array, *id_columns: pa.Array
    ) -> list:
        """Explode passages into one passage per window, keyed by the hash of the whole window."""
        words = Words.of(passages)
        starts, window_bounds = arrays.window_starts(words.bounds, self.window)
        passage_idx = arrays.parent_indices(window_bounds)
        return [
            *(column.take(passage_idx) for column in (digests, *id_columns)),
            starts - words.bounds[passage_idx],
            arrays.hash_windows(words.hashes(), self.window).view(np.int64)[starts],
            _extract_passages(words, starts, self.window),
        ]

    def _runs(self, hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the text index, first word, window count and anchor of each same-anchor run."""
        ngram_size = max(self.window // 4, 1)
        min_hashes = arrays.hash_windows(hashes, ngram_size).view(np.int64)
        covered = 1
        n_ngrams = self.window - ngram_size + 1
        while step := min(covered, n_ngrams - covered):
            min_hashes[:-step] = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered += step
        starts, window_bounds = arrays.window_starts(bounds, self.window)
        anchors = min_hashes[starts]
        text_idx = arrays.parent_indices(window_bounds)
        runs = arrays.run_bounds(anchors, text_idx)
        # The anchor of periodic text never changes, so split long runs every ``window`` windows.
        n_chunks = -(-np.diff(runs) // self.window)
        offsets = arrays.ranges(np.zeros_like(n_chunks), n_chunks) * self.window
        splits = np.repeat(runs[:-1], n_chunks) + offsets
        return (
            text_idx[splits],
            starts[splits],
            np.diff(splits, append=len(starts)),
            anchors[splits],
        )

    def _shard(self, batch: pa.RecordBatch, route_bounds: np.ndarray) -> list:
        """Find each passage's duplicate intervals and the earliest document that contains each.

        A passage is indexed if a later document shares its partition key (``route``), and used as
        a query if an earlier one does.
        """
        min_ids = batch["first"].to_numpy()
        max_ids = batch["last"].to_numpy()
        route_idx = arrays.parent_indices(route_bounds)
        indexed = batch.filter(
            min_ids < arrays.reduce_lists(max_ids, route_bounds, np.maximum)[route_idx]
        )
        queries = batch.filter(
            max_ids > arrays.reduce_lists(min_ids, route_bounds, np.minimum)[route_idx]
        )
        if not indexed.num_rows:
            return [[], [], [], []]
        indexed_words = Words.of(indexed["passage"])
        query_words = Words.of(queries["passage"])
        encoded = indexed_words.strings().dictionary_encode()
        symbols = pc.add(
            pc.index_in(query_words.strings(), encoded.dictionary), 1
        ).fill_null(SEPARATOR)
        labels = indexed["first"].to_numpy()
        index = FmIndex(
            encoded.indices.to_numpy() + 1, indexed_words.bounds, labels, self.window
        )
        lengths, sources = index.matching_statistics(
            symbols.to_numpy(), query_words.bounds
        )

        query_idx = arrays.parent_indices(query_words.bounds)
        is_earlier = sources < queries["last"].to_numpy()[query_idx]
        hits = np.flatnonzero((lengths == self.window) & is_earlier)
        runs = arrays.run_bounds(
            hits - np.arange(len(hits)), sources[hits], query_idx[hits]
        )
        starts = hits[runs[:-1]]
        ends = hits[runs[1:] - 1] + self.window
        passage_offsets = query_words.bounds[query_idx[starts]]
        digests = queries["digest"].take(query_idx[starts])
        return [
            digests,
            starts - passage_offsets,
            ends - passage_offsets,
            sources[starts],
        ]


def _extract_passages(
    words: Words, word_offsets: np.ndarray, counts: np.ndarray | int
) -> list[bytes]:
    data = words.data.tobytes()
    ends = words.ends[word_offsets + counts - 1]
    return [data[start:end] for start, end in zip(words.starts[word_offsets], ends)]


def _remove_spans(texts: pa.Array, span_starts: pa.Array, span_ends: pa.Array) -> list:
    """Merge each text's spans and remove them along with their trailing whitespace."""
    words = Words.of(texts)
    (starts, span_bounds), (ends, _) = arrays.from_lists(
        span_starts
    ), arrays.from_lists(span_ends)
    text_idx = arrays.parent_indices(span_bounds)
    starts, ends = np.sort(starts + words.bounds[text_idx]), np.sort(
        ends + words.bounds[text_idx]
    )
    after_gap = starts > np.roll(ends, 1)
    merged = arrays.run_bounds(np.cumsum(after_gap), text_idx)
    text_idx, starts, ends = (
        text_idx[merged[:-1]],
        starts[merged[:-1]],
        ends[merged[1:] - 1],
    )
    span_bounds = np.searchsorted(text_idx, np.arange(len(texts) + 1))

    text_ends = words.text_bounds[1:] - 1
    byte_starts = words.starts[starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[ends], text_ends[text_idx]
    )
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[text_ends] = False
    keep_mask[arrays.ranges(byte_starts, byte_ends - byte_starts)] = False
    sizes = (
        np.diff(words.text_bounds)
        - 1
        - arrays.reduce_lists(byte_ends - byte_starts, span_bounds)
    )

    relative_spans = [
        (edge - words.bounds[text_idx]).astype(np.int32) for edge in (starts, ends)
    ]
    return [
        words.counts,
        arrays.reduce_lists(ends - starts, span_bounds),
        arrays.to_lists(
            pa.StructArray.from_arrays(relative_spans, ["start", "end"]), span_bounds
        ),
        from_bytes(
            words.data[keep_mask], arrays.sizes_to_bounds(sizes), pa.large_string()
        ),
    ]
