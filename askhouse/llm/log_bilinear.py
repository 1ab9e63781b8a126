"""A log-bilinear model of symbol sequences, trained by noise-contrastive estimation.

Mnih and Teh, "A fast and simple algorithm for training neural probabilistic language models", ICML
2012. The context symbols predict a vector, and a symbol's score is the dot product of that vector
with its output embedding. Symbols are grouped into equal-sized classes, so an exactly normalised
probability needs only two small softmaxes: one over classes and one over the symbols in a class.
"""

import math
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import Self

import numpy as np

from askhouse.llm import arrays

_TRAINING_BATCH_SIZE = 2048
_SCORING_BATCH_SIZE = 1024
_NUM_NOISE_SAMPLES = 8
_POSITIONS_PER_NOISE = 32


@dataclass(frozen=True)
class LogBilinear:
    """A log-bilinear language model with a class-factored softmax.

    ``unigram`` holds the symbol probabilities, with one row per class.

    ``weights`` stacks the output embeddings (symbols, then classes), the context embeddings
    (symbols, then start-of-text) and one row of weights per context position. The last column of
    an output embedding is its bias. Scores are relative to the unigram distribution, which is also
    the noise distribution, so an untrained model equals the unigram model.
    """

    unigram: np.ndarray
    context: int
    weights: np.ndarray

    @classmethod
    def untrained(
        cls, frequencies: np.ndarray, context_size: int, embedding_dim: int
    ) -> Self:
        """Initialise a model from the symbols' relative ``frequencies``, which must be positive."""
        class_size = math.ceil(math.sqrt(len(frequencies)))
        unigram = np.pad(
            frequencies / frequencies.sum(), (0, -len(frequencies) % class_size)
        ).reshape(-1, class_size)
        weight_blocks = [
            np.zeros((unigram.size + len(unigram), embedding_dim)),
            np.random.default_rng(0).normal(0, 0.1, (unigram.size + 1, embedding_dim)),
            np.ones((context_size, embedding_dim)),
        ]
        return cls(
            unigram, context_size, np.concatenate(weight_blocks).astype(np.float32)
        )

    def log_probabilities(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return each symbol's natural log-probability given the preceding symbols in its text."""
        num_classes, class_size = self.unigram.shape
        output_embeddings = self.weights[: self.unigram.size + num_classes].copy()
        with np.errstate(divide="ignore"):
            biases = np.log(np.append(self.unigram, self.unigram.sum(axis=1)))
        output_embeddings[:, -1] += np.maximum(biases, -1e4)
        class_ids, index_in_class = np.divmod(symbols, np.uint16(class_size))
        order = np.argsort(class_ids, kind="stable")
        contexts = self.contexts(symbols, bounds)
        log_probs = np.empty(len(symbols), np.float32)
        for run_start, run_end in pairwise(arrays.run_bounds(class_ids[order])):
            class_id = int(class_ids[order[run_start]])
            member_embeddings = output_embeddings[
                class_id * class_size : (class_id + 1) * class_size
            ]
            for start in range(run_start, run_end, _SCORING_BATCH_SIZE):
                batch = order[start : min(start + _SCORING_BATCH_SIZE, run_end)]
                predicted = self.predict(
                    self.weights.take(contexts[:, batch], axis=0)
                ).T
                class_log_probs = _log_softmax(
                    output_embeddings[-num_classes:] @ predicted, class_id
                )
                log_probs[batch] = class_log_probs + _log_softmax(
                    member_embeddings @ predicted, index_in_class[batch]
                )
        return log_probs

    def contexts(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the context symbols' row indices in ``weights``, by distance and position."""
        start_of_text = self.unigram.size
        contexts = np.empty((self.context, len(symbols)), np.int32)
        text_starts = bounds[:-1][np.diff(bounds) > 0]
        for distance in range(self.context):
            contexts[distance, 1:] = (
                contexts[distance - 1, :-1] if distance else symbols[:-1]
            )
            contexts[distance, text_starts] = start_of_text
        return contexts + np.int32(self.unigram.size + len(self.unigram))

    def predict(self, context_embeddings: np.ndarray) -> np.ndarray:
        """Predict a vector for each position from the embeddings indexed by ``contexts``."""
        predicted = np.einsum(
            "cnd,cd->nd", context_embeddings, self.weights[-self.context :]
        )
        predicted[:, -1] = 1
        return predicted


def _log_softmax(logits: np.ndarray, targets: np.ndarray | int) -> np.ndarray:
    """Return the log-probability of the target row in each column."""
    logits -= logits.max(axis=0)
    target_logits = logits[targets, np.arange(logits.shape[1])]
    return target_logits - np.log(np.exp(logits, out=logits).sum(axis=0))


class NceTrainer:
    """Trains a copy of a model with Adagrad to distinguish targets from unigram noise samples."""

    def __init__(self, model: LogBilinear, learning_rate: float, seed: int) -> None:
        self.model = replace(model, weights=model.weights.copy())
        self._learning_rate = np.float32(learning_rate)
        self._random = np.random.default_rng(seed)
        self._squares = np.ones(len(model.weights), np.float32)
        self._noise_quantiles = np.cumsum(model.unigram[model.unigram > 0])[:-1]

    def learn(self, symbols: np.ndarray, bounds: np.ndarray) -> None:
        """Run one training pass over all positions in the texts, in shuffled mini-batches."""
        contexts = self.model.contexts(symbols, bounds)
        order = self._random.permutation(len(symbols))
        order = np.resize(order, len(order) + -len(order) % _POSITIONS_PER_NOISE)
        for start in range(0, len(order), _TRAINING_BATCH_SIZE):
            batch = order[start : start + _TRAINING_BATCH_SIZE]
            self._step(contexts[:, batch], symbols[batch].astype(np.int64))

    def _step(self, contexts: np.ndarray, symbols: np.ndarray) -> None:
        model, weights = self.model, self.model.weights
        num_groups = len(symbols) // _POSITIONS_PER_NOISE
        embedding_dim = weights.shape[1]
        noise_samples = np.searchsorted(
            self._noise_quantiles, self._random.random((num_groups, _NUM_NOISE_SAMPLES))
        )
        target_rows = self._with_classes(symbols)
        noise_rows = self._with_classes(noise_samples)
        context_embeddings, target_embeddings, noise_embeddings = (
            weights.take(r, axis=0) for r in (contexts, target_rows, noise_rows)
        )
        predicted = model.predict(context_embeddings)
        grouped = predicted.reshape(num_groups, -1, embedding_dim)

        noise_log_odds = np.float32(math.log(_NUM_NOISE_SAMPLES))
        target_logit_grad = arrays.sigmoid(
            noise_log_odds - np.einsum("hnd,nd->hn", target_embeddings, predicted)
        )
        noise_logit_grad = -arrays.sigmoid(
            grouped @ noise_embeddings.mT - noise_log_odds
        )
        predicted_grad = np.einsum("hn,hnd->nd", target_logit_grad, target_embeddings)
        predicted_grad += (
            (noise_logit_grad @ noise_embeddings).sum(axis=0).reshape(-1, embedding_dim)
        )
        predicted_grad[:, -1] = 0

        position_rows = np.arange(len(weights) - model.context, len(weights))
        gradients = [
            (target_rows, np.einsum("hn,nd->hnd", target_logit_grad, predicted)),
            (noise_rows, noise_logit_grad.mT @ grouped),
            (contexts, np.einsum("nd,cd->cnd", predicted_grad, weights[position_rows])),
            (
                position_rows,
                np.einsum("cnd,nd->cd", context_embeddings, predicted_grad),
            ),
        ]
        self._ascend(
            np.concatenate([rows.ravel() for rows, _ in gradients]),
            np.concatenate(
                [values.reshape(-1, embedding_dim) for _, values in gradients]
            ),
        )

    def _with_classes(self, symbols: np.ndarray) -> np.ndarray:
        unigram = self.model.unigram
        return np.stack([symbols, unigram.size + symbols // unigram.shape[1]])

    def _ascend(self, rows: np.ndarray, gradients: np.ndarray) -> None:
        has_gradient = np.bincount(rows) > 0
        unique_rows = np.flatnonzero(has_gradient)
        inverse_indices = (np.cumsum(has_gradient) - 1)[rows]
        grad_sums = np.array(
            [np.bincount(inverse_indices, column) for column in gradients.T], np.float32
        )
        self._squares[unique_rows] += (grad_sums * grad_sums).mean(axis=0)
        grad_sums *= self._learning_rate / np.sqrt(self._squares[unique_rows])
        self.model.weights[unique_rows] += grad_sums.T
