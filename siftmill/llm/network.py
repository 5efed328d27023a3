"""A two-layer neural network for binary classification, calibrated by temperature scaling."""

from dataclasses import dataclass, replace

import numpy as np

_TRAINING_STEPS = 3000
_BATCH_SIZE = 128
_LEARNING_RATE = 0.01
_L1_PENALTY = 0.03
_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(1 / 4, 16, 61)


@dataclass(frozen=True)
class Network:
    """A binary classifier with standardised inputs, a ReLU hidden layer and a linear output."""

    centre: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, ...]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        return _forward(self.layers, (features - self.centre) / self.scale)[1]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(features) / self.temperature)


def fit_network(
    features: np.ndarray, labels: np.ndarray, hidden_size: int, seed: int
) -> Network:
    """Train the weights on 80% of the rows and calibrate the temperature on the rest.

    The rows must already be shuffled. With no rows, the network always predicts 0.5.
    """
    rng = np.random.default_rng(seed)
    n_features = features.shape[1]
    hidden_weights = rng.normal(0, n_features**-0.5, (n_features, hidden_size))
    output_weights = rng.normal(0, hidden_size**-0.5 if len(labels) else 0, hidden_size)
    layers = hidden_weights, np.zeros(hidden_size), output_weights, np.zeros(1)
    if not len(labels):
        return Network(np.zeros(n_features), np.ones(n_features), layers)

    std = features.std(axis=0, dtype=np.float64)
    mean = features.mean(axis=0, dtype=np.float64)
    scale = np.where(std > 1e-6, std, 1)
    held_out = np.arange(1, len(labels) + 1) % _CALIBRATION_STRIDE == 0
    _optimise_with_adam(
        layers, (features[~held_out] - mean) / scale, labels[~held_out], rng
    )
    network = Network(mean, scale, layers)
    temperature = fit_temperature(network.logits(features[held_out]), labels[held_out])
    return replace(network, temperature=temperature)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search the temperature that minimises log loss, or return 1 for empty input.

    Labels are Laplace-smoothed to avoid overconfidence on a perfectly classified sample.
    """
    if not len(labels):
        return 1.0
    smoothed = (labels * len(labels) + 1) / (len(labels) + 2)
    scaled = logits / _TEMPERATURES[:, None]
    return float(
        _TEMPERATURES[
            (np.logaddexp(0, scaled) - smoothed * scaled).sum(axis=1).argmin()
        ]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _forward(
    layers: tuple[np.ndarray, ...], inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden_weights, hidden_bias, output_weights, output_bias = layers
    hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
    return hidden, hidden @ output_weights + output_bias


def _optimise_with_adam(
    layers: tuple[np.ndarray, ...],
    inputs: np.ndarray,
    labels: np.ndarray,
    rng: np.random.Generator,
) -> None:
    """Minimise log loss using Adam with linear learning rate decay, updating ``layers`` in place.

    L1 regularisation makes the model rely on a few informative features when labels are scarce.
    The penalty decreases as the number of labels grows.
    """
    penalty = _L1_PENALTY / len(labels) ** 0.5
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in layers]
    for step in range(1, _TRAINING_STEPS + 1):
        batch = rng.integers(len(labels), size=_BATCH_SIZE)
        hidden, logits = _forward(layers, inputs[batch])
        logit_grad = (_sigmoid(logits) - labels[batch]) / _BATCH_SIZE
        hidden_grad = np.outer(logit_grad, layers[2]) * (hidden > 0)
        gradients = (
            inputs[batch].T @ hidden_grad,
            hidden_grad.sum(axis=0),
            logit_grad @ hidden,
            logit_grad.sum(),
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, gradient, (first_moment, second_moment) in zip(
            layers, gradients, moments
        ):
            gradient = gradient + penalty * np.sign(param)
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
