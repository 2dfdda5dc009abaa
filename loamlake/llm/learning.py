"""Optimiser and activation function shared by the small NumPy networks."""

import numpy as np

Weights = dict[str, np.ndarray]

_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.99


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Adam:
    """Adaptive moment estimation (Kingma and Ba, 2015). Updates the given weights in place."""

    def __init__(self, weights: Weights) -> None:
        self._weights = weights
        self._means = {name: np.zeros_like(value) for name, value in weights.items()}
        self._squares = {name: np.zeros_like(value) for name, value in weights.items()}
        self._steps = 0

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Apply one bias-corrected gradient update to the weights."""
        self._steps += 1
        learning_rate *= (1 - _SQUARE_DECAY**self._steps) ** 0.5 / (
            1 - _MEAN_DECAY**self._steps
        )
        for name, gradient in gradients.items():
            first_moment = self._means[name]
            second_moment = self._squares[name]
            first_moment += (1 - _MEAN_DECAY) * (gradient - first_moment)
            second_moment += (1 - _SQUARE_DECAY) * (gradient * gradient - second_moment)
            self._weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
