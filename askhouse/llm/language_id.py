"""Language identification with support for multilingual documents.

Each text is split into short segments, which are assumed to be monolingual and scored by their
character n-grams. Expectation-maximisation (EM) estimates the language proportions, and a language
is selected only if it improves the log-likelihood by more than a penalty. Based on Lui, Lau and
Baldwin, "Automatic detection and language identification of multilingual documents", TACL 2014.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askhouse.llm import arrays
from askhouse.llm.batches import Batches, with_batch_columns, map_batches
from askhouse.llm.text import Characters, CharKind, ngram_buckets, sanitize_text

UNDETERMINED = "und"

# A model stores 2**17 values per language, so these two constants cap its size at 128 MB.
MAX_LANGUAGES = 256
_BITS = 17

_ORDERS = range(1, 5)
_SMOOTHING = 0.01
_SEGMENT_CHARACTERS = 24
_ITERATIONS = 8
# Limits how much a single segment, such as a foreign name, can penalise a language.
_MIN_LIKELIHOOD = 1e-4


@dataclass(frozen=True)
class LanguageProfiles:
    """Per-language priors (shares of the training text) and n-gram log-probabilities."""

    languages: tuple[str, ...]
    priors: np.ndarray
    log_probabilities: np.ndarray

    def segment_likelihoods(self, chars: Characters) -> tuple[np.ndarray, np.ndarray]:
        """Return a language-by-segment likelihood matrix and each text's segment bounds.

        Likelihoods are relative to each segment's most likely language.
        """
        segment_counts = -(-np.diff(chars.bounds) // _SEGMENT_CHARACTERS)
        offsets = (
            arrays.ranges(np.zeros_like(segment_counts), segment_counts)
            * _SEGMENT_CHARACTERS
        )
        starts = np.repeat(chars.bounds[:-1], segment_counts) + offsets
        buckets_by_order = list(ngram_buckets(chars, _ORDERS, _BITS))
        log_likelihoods = np.stack(
            [
                np.add.reduceat(
                    sum(profile.take(buckets) for buckets in buckets_by_order), starts
                )
                for profile in self.log_probabilities
            ]
        )
        # Average across n-gram orders because they all cover the same characters.
        relative_likelihoods = np.exp(
            (log_likelihoods - log_likelihoods.max(axis=0)) / len(_ORDERS)
        )
        return np.maximum(
            relative_likelihoods, _MIN_LIKELIHOOD
        ), arrays.sizes_to_bounds(segment_counts)


def train_language_profiles(docs: DataFrame) -> LanguageProfiles:
    """Train profiles from ``text`` n-gram counts per ``lang``, ignoring rows with a null ``lang``.

    Raises ValueError for more than ``MAX_LANGUAGES`` languages.
    """
    labelled_docs = docs.select(
        F.col("lang").cast("string"), sanitize_text("text").alias("text")
    ).dropna()
    languages = sorted(
        row.lang
        for row in labelled_docs.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} languages.")
    labels = pa.array(languages, pa.string())

    def count_ngrams(batches: Batches) -> Iterator[list]:
        counts_by_lang = defaultdict(lambda: np.zeros(2**_BITS + 1, np.int64))
        for batch in batches:
            lang_ids = pc.index_in(batch["lang"], labels).to_numpy()
            for lang_id in np.unique(lang_ids):
                chars = Characters.of(batch["text"].filter(lang_ids == lang_id)).plain(
                    CharKind.MARK
                )
                for buckets in ngram_buckets(chars, _ORDERS, _BITS):
                    np.add.at(counts_by_lang[lang_id], buckets, 1)
        for lang_id, counts in counts_by_lang.items():
            buckets = np.flatnonzero(counts[:-1])
            yield [lang_id.astype(np.int64) << _BITS | buckets, counts[buckets]]

    partial_counts = map_batches(
        labelled_docs, count_ngrams, "cell bigint, uses bigint"
    )
    merged_counts = (
        partial_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    )
    counts = np.zeros((len(languages), 2**_BITS), np.float32)
    counts.flat[merged_counts["cell"].to_numpy()] = merged_counts["uses"].to_numpy()
    totals = counts.sum(axis=1, keepdims=True) + 1
    # Smooth with a uniform distribution so that an unseen n-gram has the same probability in
    # high- and low-resource languages.
    log_probs = np.log((1 - _SMOOTHING) * counts / totals + _SMOOTHING / 2**_BITS)
    return LanguageProfiles(
        tuple(languages), totals / totals.sum(), np.pad(log_probs, [(0, 0), (0, 1)])
    )


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, penalty: float = 4.0
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``languages`` columns, computed from ``text`` only.

    ``languages`` lists the selected languages as (``lang``, ``share``) structs by descending share,
    and ``lang_pred`` is the top one. Each additional language must improve the log-likelihood by
    more than ``penalty * log(1 + num_segments)``. ``score`` is the share of ``lang_pred`` when all
    languages are allowed, so it is lower for short or mixed texts. Ties are broken by name.

    Texts that are null or contain no letters get ``und``, score 0 and no languages, as do all texts
    if the profiles were trained on empty data. Duplicate rows each get a prediction.
    """
    labels = pa.array([*profiles.languages, UNDETERMINED])

    def predict_batch(texts: pa.Array) -> list:
        if not profiles.languages:
            return [
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                [[]] * len(texts),
            ]
        chars = Characters.of(texts).plain(CharKind.MARK)
        has_letter = (
            arrays.reduce_lists(chars.kinds(), chars.bounds, np.minimum) < CharKind.MARK
        )
        mixtures = _LanguageMixtures(
            *profiles.segment_likelihoods(chars), profiles.priors
        )
        unrestricted_shares, _ = mixtures.fit(
            np.ones((len(profiles.languages), len(texts)), bool)
        )
        shares = (mixtures.select(unrestricted_shares, penalty) * has_letter).T
        order = np.argsort(-shares, kind="stable")
        shares = np.take_along_axis(shares, order, axis=1)
        selected = [
            labels.take(order[shares > 0]),
            shares[shares > 0].astype(np.float64),
        ]
        lang_structs = pa.StructArray.from_arrays(selected, ["lang", "share"])
        return [
            labels.take(np.where(has_letter, order[:, 0], len(profiles.languages))),
            np.minimum(unrestricted_shares[order[:, 0], np.arange(len(texts))], 1.0)
            * has_letter,
            arrays.to_lists(
                lang_structs, arrays.sizes_to_bounds((shares > 0).sum(axis=1))
            ),
        ]

    schema = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"
    return with_batch_columns(docs, [sanitize_text("text")], predict_batch, schema)


@dataclass(frozen=True)
class _LanguageMixtures:
    """Language mixture models for a batch of texts. Share matrices have one row per language."""

    likelihoods: np.ndarray
    bounds: np.ndarray
    priors: np.ndarray

    def fit(
        self, allowed_mask: np.ndarray, iterations: int = _ITERATIONS
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run EM over the allowed languages and return each text's shares and log-likelihood.

        The priors act as pseudocounts equivalent to one extra segment.
        """
        counts = priors = self.priors * allowed_mask
        for _ in range(iterations):
            shares = counts / counts.sum(axis=0)
            joint = np.repeat(shares, np.diff(self.bounds), axis=1) * self.likelihoods
            marginal = joint.sum(axis=0)
            counts = priors + arrays.reduce_lists(joint / marginal, self.bounds)
        return shares, arrays.reduce_lists(
            np.log(marginal), self.bounds, dtype=np.float64
        )

    def select(self, unrestricted_shares: np.ndarray, penalty: float) -> np.ndarray:
        """Greedily add languages by unrestricted share while penalised log-likelihood improves."""
        ranks = np.argsort(
            np.argsort(-unrestricted_shares, axis=0, kind="stable"), axis=0
        )
        cost = penalty * np.log1p(np.diff(self.bounds))
        best_shares, best_log_likelihood = self.fit(ranks == 0, iterations=1)
        is_improving = np.ones(len(best_log_likelihood), bool)
        for num_languages in range(2, len(ranks) + 1):
            shares, log_likelihood = self.fit(ranks < num_languages)
            is_improving &= log_likelihood - cost > best_log_likelihood
            if not is_improving.any():
                break
            best_shares[:, is_improving], best_log_likelihood[is_improving] = (
                shares[:, is_improving],
                log_likelihood[is_improving],
            )
        return best_shares
