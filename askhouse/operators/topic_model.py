"""Latent Dirichlet allocation by online variational Bayes (Hoffman, Blei and Bach, NIPS 2010).

The algorithm, priors and random sampling match ``pyspark.ml.clustering.LDA``, so both learn the
same topics from the same seed. In this implementation, each task vectorizes inference over hundreds
of documents and emits statistics only for the hash buckets it has seen.

A document is a row with ``buckets``, a non-empty array of its words' distinct hash bucket indices.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askhouse.session import add_library_to_worker_path

_LEARNING_DECAY = 0.51
# A document's topic mixture has converged once its mean absolute change is at most this value.
_TOLERANCE = 1e-3
_EPSILON = 1e-100
# A fitted Spark model initializes every document from this seed, regardless of the training seed.
_SCORING_SEED = 1_421_925_485
# Sized so that a batch's word-by-topic matrix fits in the CPU cache.
_WORDS_PER_BATCH = 6_000
_DIGAMMA_SERIES = (
    -1414477 / 67092480,
    511 / 67584,
    -127 / 30720,
    31 / 8064,
    -7 / 960,
    1 / 24,
)


class TopicModel(NamedTuple):
    """LDA parameters: the bucket-by-topic ``weights`` matrix and the document-topic ``prior``."""

    weights: np.ndarray
    prior: np.ndarray


def fit_topics(
    documents: DataFrame,
    topics: int,
    buckets: int,
    passes: int,
    learning_offset: float,
    seed: int,
) -> TopicModel:
    """Fit an LDA model, resampling the whole table with replacement on each pass.

    The samples depend on the partitioning of ``documents`` and the row order in each partition.
    """
    spark = documents.sparkSession
    add_library_to_worker_path(spark)
    rng = spark._jvm.java.util.Random(seed)
    initializer = _RandomInitializer(spark)
    counts = initializer.draw(rng.nextLong(), topics, buckets)
    prior = np.ones(topics) / topics
    indexed_df = documents.select(
        F.monotonically_increasing_id().alias("row"), "buckets"
    ).persist()
    try:
        num_partitions, num_updates = indexed_df.rdd.getNumPartitions(), 0
        for _ in range(passes):
            sample_df = indexed_df.sample(
                withReplacement=True, fraction=1.0, seed=rng.nextLong()
            )
            if sample_df.isEmpty():
                continue
            base_seed = rng.nextLong()
            starts = [
                initializer.draw(base_seed + i, 1, topics)
                for i in range(num_partitions)
            ]
            expected_counts, log_proportions = _expectation_step(
                sample_df, _build_model(counts, prior), starts
            )
            num_updates += 1
            learning_rate = (learning_offset + num_updates) ** -_LEARNING_DECAY
            for current, expected in zip(counts, expected_counts.T):
                current += learning_rate * (expected + 1 / topics - current)
            prior = _update_prior(prior, log_proportions, learning_rate)
    finally:
        indexed_df.unpersist()
    return _build_model(counts, prior)


def with_dominant_topic(documents: DataFrame, model: TopicModel) -> DataFrame:
    """Add a ``topic`` column with the highest-weighted topic of each document."""
    spark = documents.sparkSession
    add_library_to_worker_path(spark)
    initial_mixture = _RandomInitializer(spark).draw(_SCORING_SEED, 1, len(model.prior))
    broadcast_model = spark.sparkContext.broadcast(model)

    @F.arrow_udf("int")
    def predict_topic(buckets: pa.Array) -> pa.Array:
        return pa.array(
            _infer_topic_mixtures(
                buckets, broadcast_model.value, initial_mixture
            ).argmax(axis=1),
            pa.int32(),
        )

    # Mark the UDF nondeterministic so the optimizer won't copy it into every filter on its result.
    return documents.withColumn("topic", predict_topic.asNondeterministic()("buckets"))


class _RandomInitializer:
    """Samples gamma-distributed initial values with the same generator as Spark's LDA."""

    def __init__(self, spark: SparkSession) -> None:
        jvm = spark._jvm
        distributions = spark._jvm.breeze.stats.distributions
        self._seed = spark.sparkContext._gateway.new_array(jvm.int, 2)
        self._source = jvm.org.apache.commons.math3.random.MersenneTwister()
        self._gamma = distributions.Gamma(
            100.0, 0.01, distributions.RandBasis(self._source)
        )

    def draw(self, seed: int, rows: int, columns: int) -> np.ndarray:
        # Pass the seed in two halves, because Py4J would send a small value as a 32-bit seed.
        self._seed[0], self._seed[1] = np.array([seed], ">i8").view(">i4").tolist()
        self._source.setSeed(self._seed)
        serialized_rows = (
            self._gamma.sample(columns).mkString(" ") for _ in range(rows)
        )
        return np.stack([np.fromstring(row, sep=" ") for row in serialized_rows])


def _build_model(counts: np.ndarray, prior: np.ndarray) -> TopicModel:
    weights = [_exp_digamma(topic) / _exp_digamma(topic.sum()) for topic in counts]
    return TopicModel(np.stack(weights, axis=1), prior)


def _expectation_step(
    sample_df: DataFrame, model: TopicModel, starts: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return expected word counts per bucket and topic, and each topic's mean log proportion."""
    num_buckets, num_topics = model.weights.shape
    topic_cols = [f"topic_{i}" for i in range(num_topics)]
    schema = ", ".join(["bucket long", *[f"{name} double" for name in topic_cols]])
    broadcast_model = sample_df.sparkSession.sparkContext.broadcast(model)
    try:
        partial_sums = sample_df.mapInArrow(
            partial(_sum_partition, broadcast_model, starts, topic_cols), schema
        )
        seen_buckets, *columns = (
            partial_sums.groupBy("bucket").sum(*topic_cols).toArrow().columns
        )
    finally:
        broadcast_model.destroy()
    sums = np.zeros((num_buckets + 2, num_topics))
    sums[seen_buckets.to_numpy()] = np.stack(
        [column.to_numpy() for column in columns], axis=1
    )
    return sums[:-2], sums[-2] / sums[-1]


def _sum_partition(
    shared: Broadcast,
    starts: list[np.ndarray],
    names: list[str],
    rows: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum expected counts by bucket. Two trailing rows sum log proportions and count documents."""
    model = shared.value
    initial_mixture = starts[TaskContext.get().partitionId()]
    num_buckets, num_topics = model.weights.shape
    sums = np.zeros((num_buckets + 2, num_topics))
    for batch in rows:
        _, first_indices, sample_counts = np.unique(
            batch["row"], return_index=True, return_counts=True
        )
        documents = batch["buckets"].take(first_indices)
        log_proportions = _dirichlet_expectation(
            _infer_topic_mixtures(documents, model, initial_mixture)
        )
        sums[-2] += np.einsum("d,dk->k", sample_counts, log_proportions)
        sums[-1] += sample_counts.sum()
        proportions = np.exp(log_proportions)
        words = documents.flatten().to_numpy().astype(np.int64)
        word_to_doc = np.repeat(np.arange(len(documents)), documents.value_lengths())
        for i in range(0, len(words), _WORDS_PER_BATCH):
            word_ids = words[i : i + _WORDS_PER_BATCH]
            doc_ids = word_to_doc[i : i + _WORDS_PER_BATCH]
            expected_counts = model.weights[word_ids] * proportions[doc_ids]
            expected_counts *= (
                sample_counts[doc_ids] / (expected_counts.sum(axis=1) + _EPSILON)
            )[:, None]
            flat_indices = word_ids[:, None] * num_topics + np.arange(num_topics)
            np.add.at(sums.ravel(), flat_indices.ravel(), expected_counts.ravel())
    seen_buckets = np.flatnonzero(sums.any(axis=1))
    yield pa.record_batch(
        [seen_buckets, *sums[seen_buckets].T], names=["bucket", *names]
    )


def _infer_topic_mixtures(
    documents: pa.ListArray, model: TopicModel, initial_mixture: np.ndarray
) -> np.ndarray:
    """Infer the Dirichlet parameters of each document's topic distribution.

    Documents of similar length are batched together. Once a third of a batch has converged, those
    documents are replaced with the next longest pending ones.
    """
    words = documents.flatten().to_numpy()
    lengths = documents.value_lengths().to_numpy()
    offsets = np.cumsum(lengths) - lengths
    mixtures = np.tile(initial_mixture, (len(lengths), 1))
    pending = np.argsort(-lengths, kind="stable")
    while len(pending):
        positions = np.arange(lengths[pending[0]])
        batch, pending = np.split(pending, [max(_WORDS_PER_BATCH // len(positions), 1)])
        is_word = positions < lengths[batch, None]
        weights = model.weights.take(
            words[offsets[batch, None] + positions * is_word], axis=0
        )
        word_mask = is_word[:, None, :].astype(float)
        mixture = mixtures[batch]
        is_active = np.ones(len(batch), bool)
        while 3 * np.count_nonzero(is_active) > 2 * len(batch):
            topic_weights = _exp_digamma(mixture)
            previous = mixture
            normalizer = (weights @ topic_weights[:, :, None]).reshape(
                word_mask.shape
            ) + _EPSILON
            mixture = (
                topic_weights * (word_mask / normalizer @ weights)[:, 0] + model.prior
            )
            mean_change = np.einsum("dk->d", np.abs(mixture - previous)) / len(
                model.prior
            )
            converged = np.flatnonzero(is_active & ~(mean_change > _TOLERANCE))
            mixtures[batch[converged]], is_active[converged] = mixture[converged], False
        mixtures[batch[is_active]] = mixture[is_active]
        pending = np.concatenate([batch[is_active], pending])
    return mixtures


def _update_prior(
    prior: np.ndarray, log_proportions: np.ndarray, learning_rate: float
) -> np.ndarray:
    """Take a damped Newton step towards the prior that best fits the mean log topic proportions."""
    gradient = log_proportions - _dirichlet_expectation(prior)
    curvature = _trigamma(prior)
    correction = (gradient / curvature).sum() / (
        (1 / curvature).sum() - 1 / _trigamma(prior.sum())
    )
    updated_prior = prior + learning_rate * (gradient - correction) / curvature
    return updated_prior if (updated_prior > 0).all() else prior


def _dirichlet_expectation(alpha: np.ndarray) -> np.ndarray:
    """Return E[log(theta)] for theta ~ Dirichlet(alpha)."""
    return _digamma(alpha) - _digamma(alpha.sum(axis=-1, keepdims=True))


def _digamma(x: np.ndarray) -> np.ndarray:
    return np.log(x + 5.5) + _digamma_remainder(x)


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    return (x + 5.5) * np.exp(_digamma_remainder(x))


def _digamma_remainder(x: np.ndarray) -> np.ndarray:
    """Return digamma(x) - log(x + 5.5): the series at x + 6, minus 1/x to 1/(x + 5) in pairs."""
    inverse_square = 1 / np.square(x + 5.5)
    remainder = _DIGAMMA_SERIES[0] * inverse_square
    for coefficient in _DIGAMMA_SERIES[1:]:
        remainder += coefficient
        remainder *= inverse_square
    shifted = x + 5
    product = x * shifted
    remainder -= (x + shifted) * (1 / product + 1 / (product + 4) + 1 / (product + 6))
    return remainder


def _trigamma(x: np.ndarray) -> np.ndarray:
    shifted = x + 200
    return (
        sum((x + n) ** -2 for n in range(200))
        + 1 / shifted
        + shifted**-2 / 2
        + shifted**-3 / 6
    )
