"""A log-bilinear trigram model trained with noise-contrastive estimation (NCE).

See Mnih and Teh, "A fast and simple algorithm for training neural probabilistic language models".
The two context embeddings are linearly projected to a predicted embedding. A symbol's score is the
dot product of that prediction with its target embedding, plus its bias and its log frequency.
"""

from collections.abc import Iterator
from functools import cached_property

import numpy as np

_NOISE_SAMPLES = 16
_NOISE_GROUP_SIZE = 64
_MAX_BATCH_SIZE = 8192
_LEARNING_RATE = 0.1


class LogBilinear:
    """A log-bilinear model over symbols with unigram distribution ``prior``.

    ``state`` is a flat vector of the weights followed by their AdaGrad accumulators, so that
    models from different tasks can be averaged.
    """

    def __init__(self, prior: np.ndarray, dimensions: int, state: np.ndarray):
        self.prior = prior
        self.dimensions = dimensions
        self.state = state.astype(np.float32)
        self._weights, self._squared_gradients = np.split(self.state, 2)
        self._context, self._target, self._mixing, self._bias = self._layers(
            self._weights
        )

    def __reduce__(self):
        return LogBilinear, (self.prior, self.dimensions, self.state)

    @classmethod
    def untrained(cls, prior: np.ndarray, dimensions: int, seed: int) -> "LogBilinear":
        """Create a model that predicts ``prior`` in every context."""
        n_weights = len(prior) * (2 * dimensions + 1) + 2 * dimensions**2
        model = cls(prior, dimensions, np.repeat([0.0, 1.0], n_weights))
        model._context[:] = np.random.default_rng(seed).normal(
            0, 0.1, model._context.shape
        )
        model._mixing[:] = np.tile(np.eye(dimensions), (2, 1)) / 2
        return model

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each target, normalised over all symbols."""
        scores = (
            self._offsets[targets]
            - self._log_normalisers[contexts[:, 0], contexts[:, 1]]
        )
        for start in range(0, len(targets), _MAX_BATCH_SIZE):
            batch = slice(start, start + _MAX_BATCH_SIZE)
            predicted = self._inputs(contexts[batch]) @ self._mixing
            scores[batch] += np.einsum(
                "nd,nd->n", predicted, self._target[targets[batch]]
            )
        return scores

    def learn(
        self,
        contexts: np.ndarray,
        targets: np.ndarray,
        n_seen: int,
        rng: np.random.Generator,
    ) -> None:
        """Train for one shuffled epoch. Batch size grows with ``n_seen``, the examples seen so far.

        Individual steps fluctuate around the optimum, so the final weights are the mean over the
        last quarter of the steps (Polyak averaging).
        """
        batches = list(_iter_minibatches(rng.permutation(len(targets)), n_seen))
        mean_weights = self._weights.copy()
        for n_averaged, batch in enumerate(batches, 1 - 3 * len(batches) // 4):
            noise = rng.choice(
                len(self.prior), (len(batch), _NOISE_SAMPLES), p=self.prior
            )
            gradient = self._gradient(contexts[batch], targets[batch], noise)
            self._squared_gradients += gradient * gradient
            self._weights -= (
                _LEARNING_RATE * gradient / np.sqrt(self._squared_gradients)
            )
            if n_averaged > 0:
                mean_weights += (self._weights - mean_weights) / n_averaged
        self._weights[:] = mean_weights

    def _gradient(
        self, contexts: np.ndarray, targets: np.ndarray, noise: np.ndarray
    ) -> np.ndarray:
        """Compute the NCE loss gradient, given each group's noise samples drawn from the prior.

        The log frequency term in a score cancels against that of the noise distribution.
        """
        inputs = self._inputs(contexts)
        predicted = inputs @ self._mixing
        target_emb = self._target[targets]
        noise_emb = self._target[noise]
        shifted_bias = self._bias - np.float32(np.log(_NOISE_SAMPLES))
        target_error = (
            _sigmoid(
                np.einsum("gnd,gnd->gn", predicted, target_emb) + shifted_bias[targets]
            )
            - 1
        )
        noise_error = _sigmoid(
            predicted @ noise_emb.swapaxes(1, 2) + shifted_bias[noise][:, None]
        )
        predicted_grad = (
            target_error[..., None] * target_emb + noise_error @ noise_emb
        ).reshape(targets.size, -1)

        gradient = np.zeros_like(self._weights)
        context_grad, target_grad, mixing_grad, bias_grad = self._layers(gradient)
        _scatter_add_rows(context_grad, contexts, predicted_grad @ self._mixing.T)
        _scatter_add_rows(target_grad, targets, target_error[..., None] * predicted)
        _scatter_add_rows(target_grad, noise, noise_error.swapaxes(1, 2) @ predicted)
        mixing_grad += inputs.reshape(targets.size, -1).T @ predicted_grad
        np.add.at(bias_grad, targets.ravel(), target_error.ravel())
        np.add.at(bias_grad, noise.ravel(), noise_error.sum(axis=1).ravel())
        return gradient

    def _layers(self, flat_params: np.ndarray) -> tuple[np.ndarray, ...]:
        n_symbols = len(self.prior)
        matrices = flat_params[:-n_symbols].reshape(-1, self.dimensions)
        return *np.split(matrices, [n_symbols, 2 * n_symbols]), flat_params[-n_symbols:]

    def _inputs(self, contexts: np.ndarray) -> np.ndarray:
        return self._context.take(contexts, axis=0).reshape(*contexts.shape[:-1], -1)

    @cached_property
    def _offsets(self) -> np.ndarray:
        return self._bias + np.log(self.prior)

    @cached_property
    def _log_normalisers(self) -> np.ndarray:
        """Log softmax normalisers for all contexts. A score is a sum of one term per context
        symbol, so summing its exponential over all targets reduces to a matrix product.
        """
        first_logits, second_logits = (
            self._context @ proj @ self._target.T for proj in np.split(self._mixing, 2)
        )
        second_logits += self._offsets
        max_logits = []
        for logits in (first_logits, second_logits):
            max_logits.append(logits.max(axis=1, keepdims=True))
            logits -= max_logits[-1]
            np.exp(logits, out=logits)
        return np.log(first_logits @ second_logits.T) + max_logits[0] + max_logits[1].T


def _iter_minibatches(indices: np.ndarray, n_seen: int) -> Iterator[np.ndarray]:
    """Split ``indices`` into 2D minibatches. Examples in the same row share noise samples."""
    groups = indices[: len(indices) - len(indices) % _NOISE_GROUP_SIZE].reshape(
        -1, _NOISE_GROUP_SIZE
    )
    while len(groups):
        n_groups = int(np.clip(n_seen // 64, 256, _MAX_BATCH_SIZE)) // _NOISE_GROUP_SIZE
        yield groups[:n_groups]
        groups = groups[n_groups:]
        n_seen = n_seen + n_groups * _NOISE_GROUP_SIZE
    if remainder := len(indices) % _NOISE_GROUP_SIZE:
        yield indices[None, -remainder:]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def _scatter_add_rows(matrix: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Add ``values`` to ``matrix[rows]``, summing duplicates. ``np.add.at`` is only fast in 1D."""
    width = matrix.shape[1]
    flat_indices = rows.reshape(-1, 1) * width + np.arange(width)
    np.add.at(matrix.ravel(), flat_indices.ravel(), values.ravel())
