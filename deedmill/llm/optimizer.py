"""Gradient descent utilities for small models trained in NumPy."""

import numpy as np


class Adam:
    """Adam optimizer that updates a parameter array in place."""

    def __init__(self, parameters: np.ndarray, beta1: float = 0.9, beta2: float = 0.99):
        self._parameters = parameters
        self._momentum = beta1
        self._memory = beta2
        self._mean = np.zeros_like(parameters)
        self._square = np.zeros_like(parameters)
        self._steps = 0

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        self._steps += 1
        self._mean += (1 - self._momentum) * (gradient - self._mean)
        self._square += (1 - self._memory) * (
            gradient * gradient + 1e-12 - self._square
        )
        bias_correction = (1 - self._memory**self._steps) ** 0.5 / (
            1 - self._momentum**self._steps
        )
        self._parameters -= (
            learning_rate * bias_correction * self._mean / np.sqrt(self._square)
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def log_sum_exp(logits: np.ndarray) -> np.ndarray:
    """Return the numerically stable log-sum-exp of each row."""
    row_max = logits.max(axis=1, keepdims=True)
    return row_max[:, 0] + np.log(np.exp(logits - row_max).sum(axis=1))


def softmax(logits: np.ndarray) -> np.ndarray:
    return np.exp(logits - log_sum_exp(logits)[:, None])
