"""Toxicity scores from a linear classifier over character n-grams.

Each feature is an n-gram's frequency in the text times its naive Bayes log-count ratio (Wang and
Manning, "Baselines and bigrams", ACL 2012). Character n-grams need no vocabulary, work for any
language, and still match when a word is inflected or concatenated with another.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askhouse.functions.sql import quoted
from askhouse.llm import arrays
from askhouse.llm.batches import Batches, with_batch_columns, map_batches
from askhouse.llm.sampling import MAX_EXAMPLES, sample_labelled_texts
from askhouse.llm.steps import ScratchTables
from askhouse.llm.text import Characters, CharKind, ngram_buckets, sanitize_text

_ORDERS = range(3, 7)
_BITS = 22
# Frequencies are normalised to this many characters. It is also added to each text's length as
# smoothing, so that one spurious match doesn't flag a short text as toxic.
_LENGTH_UNIT = 2000
# Minimum G-test statistic across classes for an n-gram to be selected as a feature (p < 0.0002).
_MIN_EVIDENCE = 14.0
# The constant feature is large, so that the intercept is hardly regularised.
_INTERCEPT_SCALE = 10.0


@dataclass(frozen=True)
class ToxicityModel:
    """Feature hash ``buckets`` and their ``weights``, premultiplied by the log-count ratios."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_examples: int = MAX_EXAMPLES,
    max_features: int = 4096,
    l2: float = 3.0,
) -> ToxicityModel:
    """Train a classifier to predict a 0/1 column of ``labels`` from ``text``, joined on ``doc_id``.

    At most ``max_examples`` labelled documents are sampled by a hash of their ids. Spark counts
    their n-grams by class, and a logistic regression is fitted on the ``max_features`` most
    discriminative ones. Null ids and labels are ignored, and duplicate ids count once. With no
    training examples, every score is 0.
    """
    with ScratchTables(docs.sparkSession, "toxicity") as scratch:
        examples = scratch.save(
            sample_labelled_texts(docs, labels, label_col, max_examples)
        )
        buckets, ratios = _log_count_ratios(
            scratch.save(_count_by_class(examples)), max_features
        )
        feature_lookup = _BucketLookup(
            buckets, np.arange(1, len(buckets) + 1, dtype=np.int32)
        )

        def count_features(texts: pa.Array) -> list[pa.Array]:
            chars, hit_keys = _normalize_texts(texts), []
            for bucket_ids in ngram_buckets(chars, _ORDERS, _BITS):
                feature_ids = feature_lookup.dense.take(bucket_ids)
                hits = np.flatnonzero(feature_ids)
                hit_keys.append(
                    np.searchsorted(chars.bounds[1:], hits, "right") << 32
                    | feature_ids[hits]
                )
            keys, counts = arrays.count_distinct(np.concatenate(hit_keys))
            bounds = np.searchsorted(keys >> 32, np.arange(len(texts) + 1))
            frequencies = counts / _lengths(chars)[keys >> 32]
            return [
                arrays.to_lists(keys.astype(np.int32) - 1, bounds),
                arrays.to_lists(frequencies.astype(np.float32), bounds),
            ]

        schema = "features array<int>, frequencies array<float>"
        features_df = with_batch_columns(
            examples, [F.col("text")], count_features, schema
        )
        sample = features_df.drop("text").toArrow().sort_by("doc_id")
    if not len(sample):
        return ToxicityModel(buckets, ratios, -np.inf)
    features, bounds = arrays.from_lists(sample["features"].combine_chunks())
    frequencies, _ = arrays.from_lists(sample["frequencies"].combine_chunks())
    design = _SparseMatrix(
        np.insert(features.astype(np.intp), bounds[1:], len(buckets)),
        np.insert(frequencies * ratios[features], bounds[1:], _INTERCEPT_SCALE),
        bounds + np.arange(len(bounds)),
    )
    weights = _fit_logistic_regression(design, sample["label"].to_numpy(), l2)
    return ToxicityModel(buckets, weights[:-1] * ratios, weights[-1] * _INTERCEPT_SCALE)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, score_col: str = "score"
) -> DataFrame:
    """Add a column with the predicted probability of label 1, based only on ``text``.

    Case and punctuation are ignored. Null or empty texts get the intercept-only score.
    Duplicate rows are each scored.
    """
    weights = _BucketLookup(model.buckets, model.weights.astype(np.float32))

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        chars = _normalize_texts(texts)
        position_weights = sum(
            map(weights.dense.take, ngram_buckets(chars, _ORDERS, _BITS))
        )
        sums = arrays.reduce_lists(position_weights, chars.bounds, dtype=np.float64)
        return [arrays.sigmoid(model.intercept + sums / _lengths(chars))]

    return with_batch_columns(
        docs, [sanitize_text("text")], score_batch, f"{quoted(score_col)} double"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving the input schema."""
    score_col = f"score_{uuid4().hex}"
    return (
        score_toxicity(docs, model, score_col)
        .filter(F.col(score_col) < threshold)
        .drop(score_col)
    )


def _normalize_texts(texts: pa.Array) -> Characters:
    return Characters.of(texts).plain(CharKind.DIGIT)


def _lengths(chars: Characters) -> np.ndarray:
    return 1 + np.diff(chars.bounds) / _LENGTH_UNIT


@dataclass
class _BucketLookup:
    """A bucket-to-value lookup table, serialised in sparse form and densified on the executors."""

    buckets: np.ndarray
    values: np.ndarray

    @cached_property
    def dense(self) -> np.ndarray:
        table = np.zeros(2**_BITS + 1, self.values.dtype)
        table[self.buckets] = self.values
        return table


def _count_by_class(examples: DataFrame) -> DataFrame:
    """Count the ``clean`` and ``toxic`` examples that contain each n-gram ``bucket``."""

    def count_partition(batches: Batches) -> Iterator[list]:
        counts = np.zeros((2**_BITS + 1, 2), np.int32)
        for batch in batches:
            chars = _normalize_texts(batch["text"])
            text_keys = np.arange(batch.num_rows) << 32 | batch["label"].to_numpy()
            base_keys = np.repeat(text_keys, np.diff(chars.bounds))
            keys = [
                base_keys | buckets << 1
                for buckets in ngram_buckets(chars, _ORDERS, _BITS)
            ]
            distinct_keys, _ = arrays.count_distinct(np.concatenate(keys))
            np.add.at(counts.ravel(), distinct_keys & 0xFFFFFFFF, np.int32(1))
        buckets = np.flatnonzero(counts[:-1, 0] | counts[:-1, 1])
        yield [buckets, counts[buckets, 0], counts[buckets, 1]]

    partial = map_batches(examples, count_partition, "bucket int, clean int, toxic int")
    return partial.groupBy("bucket").agg(
        *[F.sum(name).alias(name) for name in ("clean", "toxic")]
    )


def _log_count_ratios(
    counts: DataFrame, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most discriminative buckets and their log-count ratios."""
    totals = counts.agg(F.sum("clean"), F.sum("toxic")).first()
    total_clean, total_toxic = (1 + (total or 0) for total in totals)
    priors = {"clean": total_clean / (total_clean + total_toxic)}
    priors["toxic"] = 1 - priors["clean"]
    bucket_total = F.col("clean") + F.col("toxic")
    g_statistic = 2 * sum(
        F.coalesce(
            F.col(name) * F.log(F.col(name) / (bucket_total * prior)), F.lit(0.0)
        )
        for name, prior in priors.items()
    )
    # Smooth with two pseudo-counts, split between the classes in proportion to their size.
    log_clean, log_toxic = (
        F.log(F.col(name) / prior + 2) for name, prior in priors.items()
    )
    top_features = (
        counts.filter(g_statistic >= _MIN_EVIDENCE)
        .orderBy(g_statistic.desc(), "bucket")
        .limit(max_features)
        .select("bucket", (log_toxic - log_clean).alias("ratio"))
        .toArrow()
    )
    return top_features["bucket"].to_numpy(), top_features["ratio"].to_numpy()


@dataclass(frozen=True)
class _SparseMatrix:
    """A matrix in compressed sparse row (CSR) format. The last column must have an entry."""

    columns: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def times(self, vector: np.ndarray) -> np.ndarray:
        return arrays.reduce_lists(self.values * vector.take(self.columns), self.bounds)

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * np.repeat(vector, np.diff(self.bounds))
        )


def _fit_logistic_regression(
    design: _SparseMatrix, labels: np.ndarray, l2: float
) -> np.ndarray:
    """Fit the weights by Newton's method with conjugate gradients and a backtracking line search."""

    def loss(weights: np.ndarray) -> float:
        margins = design.times(weights)
        return (
            np.logaddexp(0, margins) - labels * margins
        ).sum() + l2 / 2 * weights @ weights

    weights = np.zeros(design.columns.max() + 1)
    for _ in range(25):
        predicted = arrays.sigmoid(design.times(weights))
        curvature = predicted * (1 - predicted)
        residual = direction = (
            design.transposed_times(labels - predicted) - l2 * weights
        )
        step = np.zeros_like(weights)
        tolerance = 0.01 * residual @ residual
        for _ in range(20):
            if (residual_norm_sq := residual @ residual) <= tolerance:
                break
            hessian_product = (
                design.transposed_times(curvature * design.times(direction))
                + l2 * direction
            )
            step_size = residual_norm_sq / (direction @ hessian_product)
            step = step + step_size * direction
            residual = residual - step_size * hessian_product
            direction = residual + residual @ residual / residual_norm_sq * direction
        previous_loss = loss(weights)
        while (new_loss := loss(weights + step)) > previous_loss:
            step /= 2
        weights = weights + step
        if previous_loss - new_loss < 1e-3 * previous_loss:
            break
    return weights
