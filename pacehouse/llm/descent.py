"""Gradient descent for small linear models fitted on bounded samples."""

from collections.abc import Callable

import numpy as np


def minimize(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_weights: np.ndarray,
    steps: int,
    rate: float,
    floor: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Run Adam (Kingma and Ba, 2015) with linear learning rate decay and lower bound ``floor``."""
    weights = initial_weights
    moment1 = 0.0
    moment2 = 0.0
    for step in range(1, steps + 1):
        grad = gradient_fn(weights)
        moment1 = 0.9 * moment1 + 0.1 * grad
        moment2 = 0.99 * moment2 + 0.01 * grad**2
        direction = (
            moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-8)
        )
        weights = np.maximum(
            weights - rate * (1 - (step - 1) / steps) * direction, floor
        )
    return weights
