"""The Adam optimiser (Kingma and Ba, ICLR 2015), for models stored as a dict of arrays."""

from collections.abc import Mapping

import numpy as np

Weights = dict[str, np.ndarray]

_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.99
_EPSILON = 1e-8


class Adam:
    """Adam optimiser that updates ``weights`` in place."""

    def __init__(self, weights: Weights) -> None:
        self._weights = weights
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }
        self._steps = 0

    def step(self, gradients: Mapping[str, np.ndarray], learning_rate: float) -> None:
        """Apply one bias-corrected Adam update to the weights."""
        self._steps += 1
        learning_rate *= (1 - _SQUARE_DECAY**self._steps) ** 0.5 / (
            1 - _MEAN_DECAY**self._steps
        )
        for name, gradient in gradients.items():
            exp_avg = self._means[name]
            exp_avg_sq = self._squares[name]
            # A tiny offset stops the moving averages of unused weights decaying to slow subnormals.
            gradient = gradient + 1e-15
            exp_avg += (1 - _MEAN_DECAY) * (gradient - exp_avg)
            exp_avg_sq += (1 - _SQUARE_DECAY) * (gradient * gradient - exp_avg_sq)
            self._weights[name] -= (
                learning_rate * exp_avg / (np.sqrt(exp_avg_sq) + _EPSILON)
            )
