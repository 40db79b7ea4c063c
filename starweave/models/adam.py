"""Adam optimizer (Kingma and Ba, 2015) with the standard hyperparameters."""

from __future__ import annotations

from math import prod

import numpy as np

from starweave.functions.arrays import Arrays

MEAN_DECAY = 0.9
SQUARE_DECAY = 0.999
EPSILON = 1e-8
_MOMENTS = ("steps", "mean_gradient", "mean_square")
# Number of weights updated at a time, so that each chunk stays in the CPU cache.
_CHUNK_SIZE = 1 << 14


def init_moments(weights: Arrays) -> Arrays:
    """Return `weights` with a zero-initialized step count and moment estimates for each array."""
    return weights | {
        f"{moment}.{name}": np.zeros(
            () if moment == "steps" else values.shape, values.dtype
        )
        for name, values in weights.items()
        for moment in _MOMENTS
    }


def adam_step(
    state: Arrays, name: str, gradient: np.ndarray, learning_rate: float
) -> None:
    """Apply one Adam update to `state[name]` in place, storing its moment estimates in `state`."""
    moment_keys = [f"{moment}.{name}" for moment in _MOMENTS]
    weights = state[name]
    step = round(float(state.get(moment_keys[0], 0))) + 1
    first_moment, second_moment = (
        np.require(state[key], gradient.dtype, "W") if key in state else 0 * gradient
        for key in moment_keys[1:]
    )
    state.update(zip(moment_keys, (step, first_moment, second_moment), strict=True))
    bias_corrected_rate = (
        learning_rate * (1 - SQUARE_DECAY**step) ** 0.5 / (1 - MEAN_DECAY**step)
    )
    chunk_rows = max(_CHUNK_SIZE // prod(weights.shape[1:]), 1)
    for chunk in (
        slice(start, start + chunk_rows) for start in range(0, len(weights), chunk_rows)
    ):
        m = first_moment[chunk]
        v = second_moment[chunk]
        grad = gradient[chunk]
        m *= MEAN_DECAY
        m += (1 - MEAN_DECAY) * grad
        v *= SQUARE_DECAY
        v += (1 - SQUARE_DECAY) * grad**2
        weights[chunk] -= bias_corrected_rate * m / (np.sqrt(v) + EPSILON)
