"""The Adam optimiser (Kingma and Ba, 2015) for small models trained with NumPy."""

import numpy as np

Weights = dict[str, np.ndarray]

_MOMENTUM = 0.9
_SCALE_MEMORY = 0.99
_EPSILON = 1e-8


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Adam:
    """Adam optimiser that updates named weight arrays in place."""

    def __init__(self, weights: Weights) -> None:
        self.weights = weights
        self.moments = {
            name: (np.zeros_like(array), np.zeros_like(array))
            for name, array in weights.items()
        }
        self.steps = 0

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self.steps += 1
        # Bias correction: the moments are exponentially decayed sums, so normalise by the sum of their decay weights.
        first_normaliser, second_normaliser = (
            (1 - beta**self.steps) / (1 - beta) for beta in (_MOMENTUM, _SCALE_MEMORY)
        )
        learning_rate *= second_normaliser**0.5 / first_normaliser
        for name, gradient in gradients.items():
            first_moment, second_moment = self.moments[name]
            first_moment *= _MOMENTUM
            first_moment += gradient
            second_moment *= _SCALE_MEMORY
            second_moment += (update := gradient * gradient)
            np.sqrt(second_moment, out=update)
            update += _EPSILON
            np.divide(first_moment, update, out=update)
            update *= learning_rate
            self.weights[name] -= update
