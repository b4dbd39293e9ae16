"""The Adam optimiser (Kingma and Ba, 2015)."""

from __future__ import annotations

import numpy as np

_BETA1 = 0.9
_BETA2 = 0.99
_EPSILON = 1e-8


class Adam:
    """Adam optimiser that updates a single parameter vector in place."""

    def __init__(self, parameters: np.ndarray, epsilon: float = _EPSILON) -> None:
        self._parameters = parameters
        self._floor = epsilon
        self._mean = np.zeros_like(parameters)
        self._square = np.zeros_like(parameters)
        self._steps = 0

    def step(self, gradient: np.ndarray, rate: float) -> None:
        self._steps += 1
        self._mean += (1 - _BETA1) * (gradient - self._mean)
        self._square += (1 - _BETA2) * (gradient * gradient - self._square)
        denominator = np.sqrt(self._square / (1 - _BETA2**self._steps)) + self._floor
        self._parameters -= rate / (1 - _BETA1**self._steps) * self._mean / denominator
