"""Iterative fitting that keeps data on the executors and exchanges only a small parameter vector with the driver."""

from collections.abc import Callable, Iterable

import numpy as np
from pyspark.sql import DataFrame

ACCELERATED_STEPS = 40
MAX_STEPS = 5000


def vector_sql(vector: Iterable[float]) -> str:
    """Return a SQL array literal for ``vector`` with no loss of precision."""
    return f"array({', '.join(f'{float(value)!r}D' for value in vector)})"


def fetch_vector(entries: DataFrame, length: int) -> np.ndarray:
    """Collect (index, value) rows into a dense vector, filling missing indices with 0."""
    vector = np.zeros(length)
    for index, value in entries.collect():
        vector[index] = value
    return vector


def solve_fixed_point(
    step: Callable[[np.ndarray], np.ndarray],
    initial_guess: np.ndarray,
    tolerance: float = 1e-12,
) -> np.ndarray:
    """Iterate the contraction mapping ``step`` until the relative L1 change is within ``tolerance``.

    Each step runs a Spark job, so Anderson acceleration is used to reduce the iteration count: the next guess
    combines previous results to minimize the residual. If that doesn't converge, falls back to plain fixed-point
    iteration, which always converges for a contraction.
    """
    guess, results, residuals = initial_guess, [], []
    for _ in range(MAX_STEPS):
        result = step(guess)
        residual = result - guess
        if np.abs(residual).sum() <= tolerance * np.abs(result).sum():
            return result
        guess = result
        if 0 < len(results) < ACCELERATED_STEPS:
            coefficients = np.linalg.lstsq(
                (residual - residuals).T, residual, rcond=None
            )[0]
            guess = result - coefficients @ (result - results)
        results.append(result)
        residuals.append(residual)
    raise ArithmeticError(f"The iteration has not settled after {MAX_STEPS} steps.")
