"""Gradient descent for the small neural networks in this package."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]


def init_weight_matrix(
    rng: np.random.Generator, fan_in: int, fan_out: int
) -> np.ndarray:
    """Create a weight matrix using LeCun normal initialization to preserve activation variance."""
    return rng.normal(0, fan_in**-0.5, (fan_in, fan_out)).astype(np.float32)


def optimize_with_adam(
    weights: Weights,
    compute_gradients: Callable[[], Weights],
    num_steps: int,
    rate: float,
) -> None:
    """Update ``weights`` in place with Adam, decaying the learning rate linearly to zero.

    ``compute_gradients`` samples a batch and returns the gradient of its loss for every weight.
    """
    first_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    second_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    for step in range(1, num_steps + 1):
        step_size = (
            rate
            * (1 - (step - 1) / num_steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, gradient in compute_gradients().items():
            first_moments[name] += 0.1 * (gradient - first_moments[name])
            second_moments[name] += 0.01 * (gradient**2 - second_moments[name])
            weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )
