"""Probability calibration of raw model scores, fitted on held-out examples."""

import numpy as np

_TEMPERATURES = np.geomspace(0.05, 20, 241)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to log probabilities."""
    return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the softmax temperature that minimises log loss (Guo et al., ICML 2017).

    Label smoothing adds one pseudo-error, since perfect predictions would otherwise drive the
    temperature to 0. Returns 1 if there are no examples.
    """
    n_examples, n_classes = logits.shape
    if not n_examples:
        return 1.0
    smoothing = 1 / (n_examples + 2)
    targets = np.eye(n_classes)[labels] * (1 - smoothing) + smoothing / n_classes
    losses = [
        -(targets * log_softmax(logits / temperature)).sum()
        for temperature in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])
