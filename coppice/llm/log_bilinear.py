"""A log-bilinear trigram model trained with noise-contrastive estimation (NCE).

The two context embeddings are multiplied by position-specific matrices and summed into a predicted vector. A symbol's
score is the dot product of that vector and its target embedding (Mnih and Teh, "A fast and simple algorithm for
training neural probabilistic language models", 2012). Scores adjust the unigram distribution, which also serves as
the noise distribution.
"""

from __future__ import annotations

import numpy as np

from coppice.llm.linear import sigmoid

START_SYMBOL = 0
BATCH_TOKENS = 1024
NOISE_SAMPLES = 16
NOISE_GROUP_SIZE = 64
LEARNING_RATE = 0.15


def trigrams(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return trigrams for the texts delimited by ``offsets``, as rows of the symbols at i - 2, i - 1 and i."""
    positions = np.arange(len(symbols)) - np.repeat(offsets[:-1], np.diff(offsets))
    return np.stack(
        [
            np.where(positions < lag, START_SYMBOL, np.roll(symbols, lag))
            for lag in (2, 1, 0)
        ]
    )


class LogBilinear:
    """Trainable model. Row 0 of ``state`` holds the weights; row 1 holds AdaGrad's accumulated squared gradients."""

    def __init__(
        self, frequencies: np.ndarray, dimensions: int, state: np.ndarray | None = None
    ):
        self.frequencies = frequencies
        self.dimensions = dimensions
        if state is None:
            self.state = np.zeros(
                (2, (2 * dimensions + 1) * len(frequencies) + 2 * dimensions**2),
                np.float32,
            )
            context, _, positions, _ = self._parts(self.state[0])
            context[:] = np.random.default_rng(0).normal(0, 0.1, context.shape)
            positions[:], self.state[1] = np.eye(dimensions), 1
        else:
            self.state = state.astype(np.float32).reshape(2, -1)

    def _parts(self, params: np.ndarray) -> tuple[np.ndarray, ...]:
        """Split flat parameters into views of the context and target embeddings, position matrices and biases."""
        n_symbols = len(self.frequencies)
        dim = self.dimensions
        context, target, positions, bias = np.split(
            params, [n_symbols * dim, 2 * n_symbols * dim, len(params) - n_symbols]
        )
        return (
            context.reshape(n_symbols, dim),
            target.reshape(n_symbols, dim),
            positions.reshape(2, dim, dim),
            bias,
        )

    def gradient(self, batch: np.ndarray, noise: np.ndarray) -> np.ndarray:
        """Compute the gradient of the NCE log-likelihood for the last symbol of each trigram.

        The batch is split into equal groups, one per row of ``noise``, and each group shares that row's samples.
        """
        context, target, positions, bias = self._parts(self.state[0])
        dim = self.dimensions
        log_noise_ratio = np.float32(np.log(noise.shape[1]))
        inputs = context.take(batch[:2], 0)
        positives = target.take(batch[2], 0)
        negatives = target.take(noise, 0)
        predicted = inputs[0] @ positions[0] + inputs[1] @ positions[1]
        grouped = predicted.reshape(len(noise), -1, dim)
        positive_grad = sigmoid(
            log_noise_ratio
            - np.einsum("ij,ij->i", predicted, positives)
            - bias[batch[2]]
        )[:, None]
        negative_grad = -sigmoid(
            grouped @ negatives.mT + (bias[noise] - log_noise_ratio)[:, None]
        )
        predicted_grad = positive_grad * positives + (
            negative_grad @ negatives
        ).reshape(-1, dim)

        def sum_by_symbol(symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
            flat_indices = symbols[..., None] * rows.shape[-1] + np.arange(
                rows.shape[-1]
            )
            return np.bincount(
                flat_indices.ravel(), rows.ravel(), len(bias) * rows.shape[-1]
            )

        gradients = (
            sum_by_symbol(batch[:2], predicted_grad @ positions.mT),
            sum_by_symbol(batch[2], positive_grad * predicted)
            + sum_by_symbol(noise, negative_grad.mT @ grouped),
            (inputs.mT @ predicted_grad).ravel(),
            sum_by_symbol(batch[2], positive_grad)
            + sum_by_symbol(noise, negative_grad.sum(axis=1)[..., None]),
        )
        return np.concatenate(gradients, dtype=np.float32)

    def train(self, examples: np.ndarray, rng: np.random.Generator) -> None:
        """Shuffle the trigrams and take one AdaGrad step per mini-batch. The last group is padded with repeats."""
        n_groups = -(-examples.shape[1] // NOISE_GROUP_SIZE)
        order = np.resize(
            rng.permutation(examples.shape[1]), (n_groups, NOISE_GROUP_SIZE)
        )
        noise = rng.choice(
            len(self.frequencies), (n_groups, NOISE_SAMPLES), p=self.frequencies
        )
        weights, squared_grad_sums = self.state
        groups_per_batch = BATCH_TOKENS // NOISE_GROUP_SIZE
        for start in range(0, n_groups, groups_per_batch):
            batch = examples.take(
                order[start : start + groups_per_batch].ravel(), 1
            ).astype(np.intp)
            gradient = self.gradient(batch, noise[start : start + groups_per_batch])
            squared_grad_sums += gradient**2
            weights += LEARNING_RATE * gradient / np.sqrt(squared_grad_sums)

    def normalised(self) -> Predictor:
        context, target, positions, bias = self._parts(self.state[0])
        with np.errstate(divide="ignore"):
            return Predictor(
                *(context @ positions),
                target,
                (bias + np.log(self.frequencies)).astype(np.float32),
            )


class Predictor:
    """Computes exactly normalised probabilities from a trained model.

    A score is a sum over the two context symbols, so its exponential factorises, and a single matrix product gives
    the normalising constants for all contexts. Scoring a token then costs one dot product instead of a softmax.
    """

    def __init__(
        self, lag2: np.ndarray, lag1: np.ndarray, target: np.ndarray, bias: np.ndarray
    ):
        self.far = lag2
        self.near = lag1
        self.target = target
        self.bias = bias
        lag2_scores = lag2 @ target.T
        lag1_scores = lag1 @ target.T + bias
        lag2_max = lag2_scores.max(axis=1, keepdims=True)
        lag1_max = lag1_scores.max(axis=1, keepdims=True)
        normalisers = np.exp(lag2_scores - lag2_max) @ np.exp(lag1_scores - lag1_max).T
        self.log_totals = np.log(normalisers) + lag2_max + lag1_max.T

    def log_probabilities(self, examples: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each trigram's last symbol given the first two."""
        lag2, lag1, symbol = examples
        predicted = self.far.take(lag2, 0) + self.near.take(lag1, 0)
        scores = (
            np.einsum("ij,ij->i", predicted, self.target.take(symbol, 0))
            + self.bias[symbol]
        )
        return scores - self.log_totals[lag2, lag1]
