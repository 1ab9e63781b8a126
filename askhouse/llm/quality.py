"""Document quality scoring using gradient-boosted trees over text statistics."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from askhouse.llm import arrays
from askhouse.llm.batches import with_batch_columns
from askhouse.llm.boosting import Boosting, Forest
from askhouse.llm.sampling import MAX_EXAMPLES, sample_labelled_texts
from askhouse.llm.text import Characters, CharKind, Words, sanitize_text

STATISTICS = (
    "characters",
    "letter_share",
    "upper_case_share",
    "digit_share",
    "space_share",
    "symbol_share",
    "words",
    "mean_word_bytes",
    "longest_word_bytes",
    "short_word_share",
    "long_word_share",
    "sentence_end_share",
    "comma_share",
    "repeated_word_share",
    "top_word_share",
    "repeated_trigram_share",
    "top_trigram_share",
    "lines",
    "mean_line_words",
    "short_line_share",
    "ended_line_share",
    "repeated_line_share",
)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = MAX_EXAMPLES,
    boosting: Boosting = Boosting(),
) -> Forest:
    """Train a classifier to predict a 0/1 column of ``labels`` from ``text``, joined on ``doc_id``.

    The trees are fitted on the statistics of at most ``max_examples`` labelled documents, sampled
    by a hash of their ids. Null ids and labels are ignored, and duplicate ids count once.
    """

    def extract_features(texts: pa.Array) -> list[pa.Array]:
        features = text_statistics(texts)
        return [
            arrays.to_lists(
                features.ravel(), np.arange(len(texts) + 1) * len(STATISTICS)
            )
        ]

    examples = sample_labelled_texts(docs, labels, label_col, max_examples)
    featurized = with_batch_columns(
        examples, [sanitize_text("text")], extract_features, "statistics array<float>"
    )
    sample = featurized.drop("text").toArrow().sort_by("doc_id")
    values, _ = arrays.from_lists(sample["statistics"].combine_chunks())
    return boosting.fit(values.reshape(-1, len(STATISTICS)), sample["label"].to_numpy())


def score_quality(docs: DataFrame, model: Forest) -> DataFrame:
    """Add a ``score`` column with the probability of label 1, computed from ``text`` only.

    Null or empty texts are scored with all-zero features. Duplicate rows are each scored.
    """

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        return [model.probabilities(text_statistics(texts))]

    return with_batch_columns(
        docs, [sanitize_text("text")], score_batch, "score double"
    )


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of ``STATISTICS`` per text. No language-specific word lists are required."""
    words = Words.of(texts)
    stats = (
        _character_statistics(Characters.of(texts))
        | _word_statistics(words)
        | _line_statistics(words)
    )
    return np.column_stack([stats[name] for name in STATISTICS]).astype(np.float32)


def _character_statistics(characters: Characters) -> dict[str, np.ndarray]:
    n_texts = len(characters.bounds) - 1
    bins = np.repeat(np.arange(n_texts) * len(CharKind), np.diff(characters.bounds))
    bins += characters.kinds()
    counts = (
        np.bincount(bins, minlength=n_texts * len(CharKind))
        .reshape(n_texts, len(CharKind))
        .T
    )
    counts[CharKind.SPACE] -= 2
    ratios = counts / np.maximum(counts.sum(axis=0), 1)
    return {
        "characters": counts.sum(axis=0),
        "letter_share": ratios[: CharKind.DIGIT].sum(axis=0),
        "upper_case_share": ratios[CharKind.UPPER],
        "digit_share": ratios[CharKind.DIGIT],
        "space_share": ratios[CharKind.SPACE],
        "symbol_share": ratios[CharKind.OTHER],
    }


def _word_statistics(words: Words) -> dict[str, np.ndarray]:
    lengths = words.ends - words.starts
    hashes = words.hashes()
    repeated_words, top_word = _repetition_ratios(hashes, words.bounds)
    starts, bounds = arrays.window_starts(words.bounds, 3)
    repeated_trigrams, top_trigram = _repetition_ratios(
        arrays.hash_windows(hashes, 3)[starts], bounds
    )
    return {
        "words": words.counts,
        "mean_word_bytes": _mean(lengths, words.bounds),
        "longest_word_bytes": arrays.reduce_lists(lengths, words.bounds, np.maximum),
        "short_word_share": _mean(lengths <= 3, words.bounds),
        "long_word_share": _mean(lengths > 15, words.bounds),
        "sentence_end_share": _mean(
            _is_sentence_end(words.data, words.ends), words.bounds
        ),
        "comma_share": _mean(words.data[words.ends - 1] == ord(","), words.bounds),
        "repeated_word_share": repeated_words,
        "top_word_share": top_word,
        "repeated_trigram_share": repeated_trigrams,
        "top_trigram_share": top_trigram,
    }


def _line_statistics(words: Words) -> dict[str, np.ndarray]:
    """Compute line-level statistics, ignoring lines without words."""
    newlines = np.flatnonzero(words.data == ord("\n"))
    line_bounds, _ = arrays.count_distinct(
        np.append(0, np.searchsorted(words.starts, newlines))
    )
    starts = words.starts[line_bounds[:-1]]
    ends = words.ends[line_bounds[1:] - 1]
    bounds = np.searchsorted(line_bounds, words.bounds)
    return {
        "lines": np.diff(bounds),
        "mean_line_words": _mean(np.diff(line_bounds), bounds),
        "short_line_share": _mean(np.diff(line_bounds) <= 3, bounds),
        "ended_line_share": _mean(_is_sentence_end(words.data, ends), bounds),
        "repeated_line_share": _repetition_ratios(
            arrays.hash_spans(words.data, starts, ends), bounds
        )[0],
    }


def _is_sentence_end(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return np.isin(data[ends - 1], list(b".!?"))


def _mean(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return arrays.reduce_lists(values, bounds, dtype=np.int64) / np.maximum(
        np.diff(bounds), 1
    )


def _repetition_ratios(
    hashes: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each list's duplicate ratio and the relative frequency of its most common value."""
    keys, counts = arrays.count_distinct(
        arrays.parent_indices(bounds) << 40 | (hashes >> 24).view("i8")
    )
    distinct_bounds = np.searchsorted(keys >> 40, np.arange(len(bounds)))
    sizes = np.maximum(np.diff(bounds), 1)
    n_duplicates = np.diff(bounds) - np.diff(distinct_bounds)
    return (
        n_duplicates / sizes,
        arrays.reduce_lists(counts, distinct_bounds, np.maximum) / sizes,
    )
