"""Optimisers for small models: Adam when gradients are cheap, and Newton's method when each needs a table scan."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def minimise_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    steps: int,
    rate: float,
) -> np.ndarray:
    """Run ``steps`` iterations of Adam (Kingma and Ba, 2015), decaying the learning ``rate`` linearly towards zero."""
    params = initial_params.astype(float)
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, steps + 1):
        gradient = gradient_fn(params)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9)
        )
        params -= rate * (1 - step / (steps + 1)) * direction
    return params


def minimise_newton(
    loss_and_step_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_params: np.ndarray,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Minimise a non-negative loss until it changes by less than ``tolerance``.

    ``loss_and_step_fn`` returns the loss at the given parameters and the step to try next. A step that does not
    reduce the loss is halved.
    """
    params, (loss, step) = initial_params, loss_and_step_fn(initial_params)
    while True:
        next_loss, next_step = loss_and_step_fn(params + step)
        if not abs(next_loss - loss) >= tolerance:
            return params + step if next_loss < loss else params
        if next_loss < loss:
            params = params + step
            loss = next_loss
            step = next_step
        else:
            step = step / 2


def sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
