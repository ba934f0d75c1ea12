"""A log-bilinear model (Mnih and Hinton 2007) trained with noise-contrastive estimation (NCE; Mnih and Teh 2012).

The predicted vector is the sum of the context symbols' embeddings, each multiplied by a position-specific matrix.
A symbol's logit is the dot product of its output embedding with that vector, plus its bias and log frequency.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

# Number of examples sharing one set of noise samples, which lets the noise terms be computed as matrix products.
_EXAMPLES_PER_DRAW = 32
_MAX_TRAINING_BATCH_SIZE = 4096
_SCORING_BATCH_SIZE = 512


@dataclass(frozen=True)
class Architecture:
    context: int = 3
    dimensions: int = 16
    noise_samples: int = 12
    learning_rate: float = 0.15


class LogBilinear:
    """Log-bilinear model over zero-based symbol IDs. The ID ``len(frequencies)`` pads contexts at the start of a text.

    ``state`` holds the parameters in row 0 and their accumulated squared gradients in row 1. It contains all learned
    values, so averaging the states of several replicas yields a valid model.
    """

    def __init__(
        self,
        frequencies: np.ndarray,
        architecture: Architecture,
        state: np.ndarray | None = None,
    ):
        self.frequencies = frequencies
        self.architecture = architecture
        num_symbols = len(frequencies)
        dim = architecture.dimensions
        shapes = [
            (num_symbols + 1, dim),
            (architecture.context * dim, dim),
            (num_symbols, dim + 1),
        ]
        ends = np.cumsum([math.prod(shape) for shape in shapes])
        if state is None:
            state = np.stack(
                [
                    np.random.default_rng(0).normal(0, 0.1, ends[-1]),
                    np.full(ends[-1], 0.1),
                ]
            )
        self.state = state.astype(np.float32)
        # The last column of the output embeddings is the bias.
        self._inputs, self._mixing, self._outputs = map(
            np.reshape, np.split(self.state[0], ends[:-1]), shapes
        )
        self._steps = 0

    def contexts(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the context window preceding each symbol. Text ``i`` spans ``offsets[i]:offsets[i + 1]``."""
        positions = np.arange(len(symbols)) - np.repeat(offsets[:-1], np.diff(offsets))
        lags = range(1, self.architecture.context + 1)
        return np.stack(
            [
                np.where(positions >= lag, np.roll(symbols, lag), len(self.frequencies))
                for lag in lags
            ],
            axis=1,
        )

    def log_probabilities(
        self, contexts: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each symbol given its context, using a full softmax."""
        output_weights = self._outputs.T.copy()
        output_weights[-1] += np.log(self.frequencies)
        log_probs = np.empty(len(symbols))
        for start in range(0, len(symbols), _SCORING_BATCH_SIZE):
            batch = slice(start, start + _SCORING_BATCH_SIZE)
            logits = self._predict(contexts[batch])[1] @ output_weights
            logits -= logits.max(axis=1, keepdims=True)
            target_logits = logits[np.arange(len(logits)), symbols[batch]]
            log_probs[batch] = target_logits - np.log(
                np.einsum("ij->i", np.exp(logits, out=logits))
            )
        return log_probs

    def learn(
        self, contexts: np.ndarray, symbols: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Run one AdaGrad pass over the shuffled examples. The mini-batch size grows as training progresses."""
        order = np.resize(
            rng.permutation(len(symbols)),
            len(symbols) + -len(symbols) % _EXAMPLES_PER_DRAW,
        )
        while len(order):
            self._steps += 1
            batch, order = np.split(
                order,
                [min((self._steps + 3) * _EXAMPLES_PER_DRAW, _MAX_TRAINING_BATCH_SIZE)],
            )
            noise_shape = (
                len(batch) // _EXAMPLES_PER_DRAW,
                self.architecture.noise_samples,
            )
            noise = rng.choice(len(self.frequencies), noise_shape, p=self.frequencies)
            gradient = self.gradient(
                contexts.take(batch, axis=0), symbols.take(batch), noise
            )
            self.state[1] += gradient**2
            self.state[0] -= (
                self.architecture.learning_rate * gradient / np.sqrt(self.state[1])
            )

    def gradient(
        self, contexts: np.ndarray, symbols: np.ndarray, noise: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the NCE logistic loss. Each group of examples shares one row of ``noise``."""
        dim = self.architecture.dimensions
        num_groups = len(noise)
        context_vectors, predicted = self._predict(contexts)
        grouped = predicted.reshape(num_groups, -1, dim + 1)
        target_vectors = self._outputs.take(symbols, axis=0)
        noise_vectors = self._outputs.take(noise, axis=0)

        def compute_data_posterior(scores: np.ndarray) -> np.ndarray:
            # Noise is sampled from the unigram distribution, so the symbol frequencies cancel out of the odds.
            return 0.5 + 0.5 * np.tanh(0.5 * (scores - math.log(noise.shape[1])))

        target_errors = (
            compute_data_posterior(np.einsum("ij,ij->i", predicted, target_vectors))[
                :, None
            ]
            - 1
        )
        noise_errors = compute_data_posterior(grouped @ noise_vectors.mT)
        grad_predicted = (
            target_errors * target_vectors
            + (noise_errors @ noise_vectors).reshape(predicted.shape)
        )[:, :dim]
        grad_outputs = _scatter_add_rows(
            symbols, target_errors * predicted, self._outputs.shape
        )
        grad_outputs += _scatter_add_rows(
            noise, noise_errors.mT @ grouped, self._outputs.shape
        )
        grad_inputs = _scatter_add_rows(
            contexts, grad_predicted @ self._mixing.T, self._inputs.shape
        )
        return np.concatenate(
            [grad_inputs, context_vectors.T @ grad_predicted, grad_outputs],
            axis=None,
            dtype=np.float32,
        )

    def _predict(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        context_vectors = self._inputs.take(contexts, axis=0).reshape(len(contexts), -1)
        predicted = np.ones(
            (len(contexts), self.architecture.dimensions + 1), np.float32
        )
        np.matmul(context_vectors, self._mixing, out=predicted[:, :-1])
        return context_vectors, predicted


def _scatter_add_rows(
    indices: np.ndarray, rows: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """Scatter-add ``rows`` into a zero matrix of the given ``shape`` at the row ``indices``."""
    flat_indices = np.arange(math.prod(shape)).reshape(shape).take(indices, axis=0)
    return np.bincount(flat_indices.ravel(), rows.ravel(), math.prod(shape)).reshape(
        shape
    )
