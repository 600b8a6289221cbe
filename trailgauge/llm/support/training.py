"""Training utilities shared by the small classifiers."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.999
_EPSILON = 1e-8


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def prior_logit(labels: np.ndarray) -> float:
    """Return the log odds of label 1, with add-one smoothing to keep the result finite."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


def minimize(
    params: Sequence[np.ndarray],
    grad_fn: Callable[[], Sequence[np.ndarray]],
    steps: int,
    learning_rate: float,
) -> None:
    """Update ``params`` in place using Adam (Kingma and Ba 2015), decaying the learning rate linearly to zero."""
    first_moments = [np.zeros_like(param) for param in params]
    second_moments = [np.zeros_like(param) for param in params]
    for step in range(1, steps + 1):
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * (1 - _SQUARE_DECAY**step) ** 0.5
            / (1 - _MEAN_DECAY**step)
        )
        for param, grad, mean, mean_square in zip(
            params, grad_fn(), first_moments, second_moments, strict=True
        ):
            mean += (1 - _MEAN_DECAY) * (grad - mean)
            mean_square += (1 - _SQUARE_DECAY) * (grad**2 - mean_square)
            param -= step_size * mean / (np.sqrt(mean_square) + _EPSILON)
