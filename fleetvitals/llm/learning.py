"""Activation functions and the optimizer shared by the models."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


class Adam:
    """Adam optimizer (Kingma and Ba, ICLR 2015). Updates parameters in place."""

    def __init__(self, parameters: Sequence[np.ndarray]):
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._steps = 0

    def step(
        self, gradients: Sequence[np.ndarray], rate: float, shrinkage: float = 0.0
    ) -> None:
        """Apply one gradient update, then soft-threshold the parameters for an L1 penalty of weight ``shrinkage``."""
        self._steps += 1
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            step_size = rate / (np.sqrt(second_moment / (1 - 0.99**self._steps)) + 1e-8)
            param -= step_size * first_moment / (1 - 0.9**self._steps)
            if shrinkage:
                param -= np.clip(param, -step_size * shrinkage, step_size * shrinkage)
