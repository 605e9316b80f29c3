"""Vector-free L-BFGS, which needs no direct access to weight or gradient vectors.

Every iterate is the initial point plus a linear combination of earlier gradients, so only their dot
products are needed (Chen, Wang and Zhou, "Large-scale L-BFGS using MapReduce", 2014).
"""

from collections import deque
from collections.abc import Callable
from itertools import count
from typing import NamedTuple

import numpy as np

_HISTORY_SIZE = 10
_TOLERANCE = 1e-6

# Constants for the strong Wolfe conditions, and the maximum number of line search trials.
_DECREASE, _CURVATURE, _TRIALS = 1e-4, 0.9, 20


class _Point(NamedTuple):
    mix: np.ndarray
    loss: float
    gradient: np.ndarray


class _Trial(NamedTuple):
    step: float
    slope: float
    point: _Point


def minimize(
    evaluate: Callable[[np.ndarray], tuple[float, np.ndarray]], max_iterations: int
) -> np.ndarray:
    """Run L-BFGS and return the gradient coefficients of the lowest-loss point found.

    ``evaluate`` takes one coefficient per gradient computed so far and computes the gradient at
    that point. It returns the loss and the new gradient's dot products with all gradients, ending
    with itself.
    """
    max_evals = 1 + _TRIALS * max_iterations
    gram = np.zeros((max_evals, max_evals))
    eval_counter = count()

    def evaluate_point(coeffs: np.ndarray) -> _Point:
        idx = next(eval_counter)
        loss, dot_products = evaluate(coeffs[:idx])
        gram[idx, : idx + 1] = gram[: idx + 1, idx] = dot_products
        return _Point(coeffs, loss, np.eye(1, max_evals, idx)[0])

    point = evaluate_point(np.zeros(max_evals))
    history = deque(maxlen=_HISTORY_SIZE)
    for iteration in range(max_iterations):
        grad_norm = np.sqrt(point.gradient @ gram @ point.gradient)
        if grad_norm <= max(_TOLERANCE * point.loss, 1e-8):
            break
        direction = _search_direction(point.gradient, history, gram)
        next_point = _line_search(
            evaluate_point, gram, point, direction, 1 if iteration else 1 / grad_norm
        )
        if next_point:
            history.append(
                (next_point.mix - point.mix, next_point.gradient - point.gradient)
            )
            point = next_point
        elif history:
            history.clear()
        else:
            break
    return point.mix[: next(eval_counter)]


def _search_direction(
    gradient: np.ndarray, history: deque, gram: np.ndarray
) -> np.ndarray:
    direction, alphas = -gradient, []
    for delta_x, delta_grad in reversed(history):
        alphas.append(delta_x @ gram @ direction / (delta_x @ gram @ delta_grad))
        direction -= alphas[-1] * delta_grad
    if history:
        delta_x, delta_grad = history[-1]
        direction *= delta_x @ gram @ delta_grad / (delta_grad @ gram @ delta_grad)
    for delta_x, delta_grad in history:
        beta = delta_grad @ gram @ direction / (delta_x @ gram @ delta_grad)
        direction += (alphas.pop() - beta) * delta_x
    return direction


def _line_search(
    evaluate_point: Callable[[np.ndarray], _Point],
    gram: np.ndarray,
    origin: _Point,
    direction: np.ndarray,
    step: float,
) -> _Point | None:
    """Return a point along ``direction`` that meets the strong Wolfe conditions, or None."""
    start = _Trial(0, origin.gradient @ gram @ direction, origin)
    low, high = start, None
    for _ in range(_TRIALS):
        point = evaluate_point(origin.mix + step * direction)
        trial = _Trial(step, point.gradient @ gram @ direction, point)
        if point.loss > min(
            origin.loss + _DECREASE * step * start.slope, low.point.loss
        ):
            high = trial
        elif abs(trial.slope) <= _CURVATURE * abs(start.slope):
            return point
        else:
            overshot = trial.slope * (high.step - low.step if high else 1) >= 0
            low, high = trial, low if overshot else high
        step = (
            _interpolate(*sorted([low, high], key=lambda bound: bound.step))
            if high
            else 1.5 * step
        )
    return None


def _interpolate(left: _Trial, right: _Trial) -> float:
    """Return the step that minimizes the cubic through two trials, clamped away from both ends."""
    width = right.step - left.step
    d1 = left.slope + right.slope - 3 * (right.point.loss - left.point.loss) / width
    d2 = np.sqrt(max(d1**2 - left.slope * right.slope, 0))
    fraction = (right.slope + d2 - d1) / (right.slope - left.slope + 2 * d2)
    return right.step - width * np.clip(np.nan_to_num(fraction, nan=0.5), 0.1, 0.9)
