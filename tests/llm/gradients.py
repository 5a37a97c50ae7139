"""Finite-difference gradient checks for backpropagation."""

from collections.abc import Callable

import numpy as np
import pytest

from curbflow.llm.adam import Weights


def assert_gradients(
    loss_fn: Callable[[], float], weights: Weights, gradients: Weights
) -> None:
    """Assert that each weight array's gradient matches a central finite difference along a random direction."""
    rng, epsilon = np.random.default_rng(0), 1e-6
    for name, array in weights.items():
        direction = rng.normal(size=array.shape)
        array += epsilon * direction
        loss_plus = loss_fn()
        array -= 2 * epsilon * direction
        loss_minus = loss_fn()
        array += epsilon * direction
        assert (gradients[name] * direction).sum() == pytest.approx(
            (loss_plus - loss_minus) / (2 * epsilon), rel=1e-4
        ), name
