"""Train a log-bilinear language model on a corpus and score texts with it.

A text is tokenized into ASCII-lowercased words followed by one end token. The neural model gives
each of the most frequent tokens a dedicated symbol. Other tokens are hashed by suffix into shared
symbols, whose probability is split in proportion to the tokens' add-one smoothed counts. Every word
in the corpus therefore has its own probability, backed by a count table that grows with the corpus
and stays in Spark.
"""

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askhouse.llm import arrays
from askhouse.llm.batches import Batches, with_batch_columns, map_batches
from askhouse.llm.log_bilinear import LogBilinear, NceTrainer
from askhouse.llm.steps import ScratchTables, select_id_and_text, keep
from askhouse.llm.text import Words, to_bytes, from_bytes
from askhouse.operators.joins import lookup_join

_SLICE_BYTES = 2 << 20
_SUFFIX_LENGTH = 3
# Training runs for one epoch, in phases of (range of the 32 corpus splits, learning rate).
_TRAINING_PHASES = ((range(0, 1), 0.2), (range(1, 8), 0.15), (range(8, 32), 0.1))
_NUM_TRAINING_SPLITS = _TRAINING_PHASES[-1][0].stop


@dataclass(frozen=True)
class Alphabet:
    """Maps tokens to symbols, storing the most frequent ``tokens`` and their counts (``uses``).

    The first ``own_symbols`` symbols each represent one token; the rest are suffix buckets.
    ``masses`` holds the sum of add-one smoothed token counts per symbol. Each suffix bucket gets
    one extra count for unseen tokens.
    """

    tokens: pa.Array
    uses: np.ndarray
    symbols: np.ndarray
    own_symbols: int
    masses: np.ndarray

    def encode(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's symbol and count. The count is 0 for tokens not in the alphabet."""
        indices = (
            pc.index_in(tokens, self.tokens).fill_null(len(self.tokens)).to_numpy()
        )
        counts = np.append(self.uses, 0).take(indices)
        symbols = np.append(self.symbols, 0).astype(np.uint16).take(indices)
        rare_indices = np.flatnonzero(counts == 0)
        suffixes = pc.utf8_slice_codeunits(tokens.take(rare_indices), -_SUFFIX_LENGTH)
        suffixes = suffixes.dictionary_encode()
        hashes = [
            zlib.crc32(suffix.encode()) for suffix in suffixes.dictionary.to_pylist()
        ]
        buckets = np.array(hashes, np.int64) % (len(self.masses) - self.own_symbols)
        symbols[rare_indices] = self.own_symbols + buckets[suffixes.indices.to_numpy()]
        return symbols, counts


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model and its corpus statistics.

    ``counts`` holds every corpus ``token`` and its count (``uses``). The end token is the empty
    string.
    """

    counts: DataFrame
    total_tokens: int
    distinct_tokens: int
    alphabet: Alphabet
    network: LogBilinear


def train_language_model(
    docs: DataFrame,
    context_size: int = 3,
    embedding_dim: int = 16,
    own_symbols: int = 6144,
    endings: int = 2048,
    lookup_tokens: int = 2**18,
    shard_tokens: int = 2**20,
) -> LanguageModel:
    """Count all tokens in the ``text`` column and train a language model on them.

    The model conditions on the previous ``context_size`` tokens. It has ``own_symbols`` dedicated
    symbols and ``endings`` suffix buckets for the remaining tokens, at most 65,536 in total. Counts
    for the ``lookup_tokens`` most frequent tokens are sent to every task, so only rare tokens need
    a join, which avoids hot keys.

    Each training phase partitions its texts into shards of about ``shard_tokens`` tokens, trains a
    model replica per shard, and averages the replicas. Sharding uses a hash of ``doc_id`` and
    ``text``, so the model is independent of the input partitioning. Duplicate rows all count.
    """
    if own_symbols + endings > 2**16:
        raise ValueError("A model has at most 65,536 symbols.")
    docs = select_id_and_text(docs)
    counts = keep(_count_tokens(docs), "token-counts")
    total_tokens, distinct_tokens = counts.agg(
        F.coalesce(F.sum("uses"), F.lit(0)), F.count("*")
    ).first()
    alphabet = _build_alphabet(
        counts, total_tokens, own_symbols, endings, lookup_tokens
    )
    network = LogBilinear.untrained(alphabet.masses, context_size, embedding_dim)

    def encode_batch(texts: pa.Array) -> list:
        tokens, bounds = _tokenize(texts)
        return [from_bytes(alphabet.encode(tokens)[0], 2 * bounds, pa.large_binary())]

    with ScratchTables(docs.sparkSession, "training") as scratch:
        hashed_docs = docs.select("text", F.xxhash64("doc_id", "text").alias("ticket"))
        encoded_docs = with_batch_columns(
            hashed_docs, [F.col("text")], encode_batch, "symbols binary", _SLICE_BYTES
        )
        encoded_docs = scratch.save(encoded_docs.drop("text"))
        for splits, learning_rate in _TRAINING_PHASES:
            num_shards = max(
                math.ceil(
                    total_tokens * len(splits) / _NUM_TRAINING_SPLITS / shard_tokens
                ),
                1,
            )
            texts = encoded_docs.filter(
                F.pmod("ticket", _NUM_TRAINING_SPLITS).between(splits[0], splits[-1])
            )
            texts = texts.withColumn("shard", F.pmod(F.xxhash64("ticket"), num_shards))
            texts = texts.repartition(num_shards, "shard").sortWithinPartitions(
                "shard", "ticket"
            )
            network = _train_and_average(network, texts, learning_rate)
    return LanguageModel(counts, total_tokens, distinct_tokens, alphabet, network)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    ``score`` is the log10 probability of the text, and ``base_score`` is the same under an add-one
    smoothed unigram model of the corpus. ``n_known`` counts the tokens seen in the training corpus.

    A null or empty text consists of the end token only. IDs are only passed through, so rows with
    null or duplicate IDs are each scored.
    """
    alphabet, network = model.alphabet, model.network

    def score_batch(texts: pa.Array) -> list:
        tokens, bounds = _tokenize(texts)
        symbols, counts = alphabet.encode(tokens)
        symbol_log_probs = network.log_probabilities(symbols, bounds) / np.log(10)
        rare_indices = np.flatnonzero(counts == 0)
        return [
            np.diff(bounds),
            arrays.reduce_lists(
                symbol_log_probs - np.log10(alphabet.masses).take(symbols), bounds
            ),
            arrays.reduce_lists(np.log10(counts + 1), bounds),
            arrays.to_lists(
                tokens.take(rare_indices), np.searchsorted(rare_indices, bounds)
            ),
        ]

    # Both scores are the sum of the tokens' log counts plus a term that needs no count lookup.
    schema = "n_tokens bigint, per_count double, log_counts double, rare array<string>"
    partial_scores = with_batch_columns(
        select_id_and_text(docs), [F.col("text")], score_batch, schema, _SLICE_BYTES
    )
    partial_scores = partial_scores.drop("text").withColumns(
        {"row": F.monotonically_increasing_id(), "n_rare": F.array_size("rare")}
    )
    with ScratchTables(docs.sparkSession, "scoring") as scratch:
        partial_scores = scratch.save(partial_scores)
        rare_token_stats = (
            lookup_join(
                partial_scores.selectExpr("row", "explode(rare) AS token"),
                model.counts,
                "token",
            )
            .groupBy("row")
            .agg(
                F.count("*").alias("found"),
                F.sum(F.log10(F.col("uses") + 1)).alias("of_found"),
            )
        )
        log_counts = F.col("log_counts") + F.coalesce("of_found", F.lit(0.0))
        log_total = math.log10(model.total_tokens + model.distinct_tokens + 1)
        scores = partial_scores.join(rare_token_stats, "row", "left").select(
            "doc_id",
            "n_tokens",
            F.expr("n_tokens - n_rare + coalesce(found, 0)").alias("n_known"),
            (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
            (log_counts + F.col("per_count")).alias("score"),
        )
        return keep(scores, "text-scores")


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the tokens and per-text bounds, appending an empty end token to each text."""
    words = Words.of(pc.ascii_lower(texts))
    insert_at = words.bounds[1:]
    text_ends = words.text_bounds[1:]
    starts, ends = (
        np.insert(offsets, insert_at, text_ends)
        for offsets in (words.starts, words.ends)
    )
    bounds = arrays.sizes_to_bounds(words.counts + 1)
    return replace(words, starts=starts, ends=ends, bounds=bounds).strings(), bounds


def _count_tokens(docs: DataFrame) -> DataFrame:
    def count_per_batch(batches: Batches) -> Iterator[list]:
        for batch in batches:
            yield pc.value_counts(_tokenize(batch["text"])[0]).flatten()

    partial_counts = map_batches(
        docs.select("text"),
        count_per_batch,
        "token string, uses bigint",
        2 * _SLICE_BYTES,
    )
    return partial_counts.groupBy("token").agg(F.sum("uses").alias("uses"))


def _build_alphabet(
    counts: DataFrame,
    total_tokens: int,
    own_symbols: int,
    endings: int,
    lookup_tokens: int,
) -> Alphabet:
    suffix_bucket = (
        F.crc32(F.right("token", F.lit(_SUFFIX_LENGTH)).cast("binary")) % endings
    )
    counts = counts.withColumn("ending", suffix_bucket)
    # At most 64 * lookup_tokens tokens pass this filter, which keeps the top-k sort small.
    candidates = counts.filter(F.col("uses") >= total_tokens / (64 * lookup_tokens))
    top_tokens = (
        candidates.orderBy(F.desc("uses"), "token").limit(lookup_tokens).toArrow()
    )
    top_counts = top_tokens["uses"].to_numpy()
    top_buckets = top_tokens["ending"].to_numpy()
    own_symbols = min(own_symbols, len(top_counts))

    bucket_totals = (
        counts.groupBy("ending").agg(F.sum(F.col("uses") + 1).alias("mass")).toArrow()
    )
    masses = 1.0 + np.bincount(bucket_totals["ending"], bucket_totals["mass"], endings)
    masses -= np.bincount(
        top_buckets[:own_symbols], top_counts[:own_symbols] + 1, endings
    )
    return Alphabet(
        tokens=top_tokens["token"].combine_chunks().cast(pa.large_string()),
        uses=top_counts,
        symbols=np.append(
            np.arange(own_symbols), own_symbols + top_buckets[own_symbols:]
        ).astype(np.uint16),
        own_symbols=own_symbols,
        masses=np.append(top_counts[:own_symbols] + 1, masses),
    )


def _train_and_average(
    network: LogBilinear, texts: DataFrame, learning_rate: float
) -> LogBilinear:
    """Train a model replica on each shard and average the replicas, weighted by token count."""
    num_rows, embedding_dim = network.weights.shape

    def train_partition(batches: Batches) -> Iterator[list]:
        chunks = (
            batch.slice(start, end - start)
            for batch in batches
            for start, end in pairwise(arrays.run_bounds(batch["shard"].to_numpy()))
        )
        weighted_sum = np.zeros(network.weights.shape)
        total_tokens = 0
        for shard, shard_chunks in groupby(
            chunks, lambda chunk: chunk["shard"][0].as_py()
        ):
            trainer = NceTrainer(network, learning_rate, seed=shard)
            num_tokens = 0
            for chunk in shard_chunks:
                data, bounds = to_bytes(chunk["symbols"])
                trainer.learn(data.view(np.uint16), bounds // 2)
                num_tokens += len(data) // 2
            weighted_sum = weighted_sum + num_tokens * trainer.model.weights
            total_tokens = total_tokens + num_tokens
        if total_tokens:
            mean_weights = (weighted_sum / total_tokens).astype(np.float32).ravel()
            rows = arrays.to_lists(
                mean_weights, np.arange(num_rows + 1) * embedding_dim
            )
            yield [np.arange(num_rows), np.full(num_rows, float(total_tokens)), rows]

    schema = "row int, seen double, weights array<float>"
    partition_weights = map_batches(texts, train_partition, schema, 2 * _SLICE_BYTES)
    mean_exprs = ", ".join(
        f"sum(weights[{dim}] * seen) / sum(seen)" for dim in range(embedding_dim)
    )
    averaged = (
        partition_weights.groupBy("row")
        .agg(F.expr(f"array({mean_exprs}) AS weights"))
        .toArrow()
    )
    if not len(averaged):
        return network
    values, _ = arrays.from_lists(averaged.sort_by("row")["weights"].combine_chunks())
    return replace(
        network, weights=values.astype(np.float32).reshape(num_rows, embedding_dim)
    )
