"""Logistic regression on sparse features with soft labels."""

from collections import deque
from dataclasses import dataclass

import numpy as np

from siptally.llm.label_model import sigmoid


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix with ``height`` rows, stored in coordinate (COO) format."""

    height: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with ``weights``."""
        return np.bincount(self.rows, self.values * weights[self.columns], self.height)


def fit_logistic(
    features: SparseMatrix,
    targets: np.ndarray,
    penalties: np.ndarray,
    prior: np.ndarray | float = 0.0,
    max_iterations: int = 40,
) -> np.ndarray:
    """Minimise cross-entropy with L-BFGS, using an L2 penalty centred on ``prior``."""

    def compute_loss(weights: np.ndarray, margins: np.ndarray) -> float:
        return (
            np.sum(np.logaddexp(0, margins) - targets * margins)
            + penalties @ weights**2 / 2
        )

    def compute_gradient(weights: np.ndarray, margins: np.ndarray) -> np.ndarray:
        errors = (sigmoid(margins) - targets)[features.rows] * features.values
        return np.bincount(features.columns, errors, len(weights)) + penalties * weights

    weights = np.zeros(len(penalties))
    margins = features.times(weights + prior)
    gradient = compute_gradient(weights, margins)
    history = deque(maxlen=6)
    for _ in range(max_iterations):
        step = -_apply_inverse_hessian(gradient, history)
        margin_delta = features.times(step)
        loss = compute_loss(weights, margins)
        while compute_loss(weights + step, margins + margin_delta) > loss + 1e-4 * (
            gradient @ step
        ):
            step, margin_delta = step / 2, margin_delta / 2
        weights, margins = weights + step, margins + margin_delta
        grad_delta = compute_gradient(weights, margins) - gradient
        if step @ grad_delta < 1e-9:
            break
        gradient = gradient + grad_delta
        history.append((step, grad_delta))
    return weights + prior


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Run the L-BFGS two-loop recursion over recent (step, gradient delta) pairs."""
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    if history:
        step, grad_delta = history[-1]
        direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        direction += (
            alphas.pop() - grad_delta @ direction / (step @ grad_delta)
        ) * step
    return direction
