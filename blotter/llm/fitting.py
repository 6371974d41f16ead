"""Optimisation helpers for fitting small models on a bounded sample."""

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_LBFGS_HISTORY_SIZE = 8


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def minimise(
    objective: Objective, x0: np.ndarray, max_iter: int = 100, tolerance: float = 1e-5
) -> np.ndarray:
    """Minimise a smooth function with L-BFGS. ``objective`` returns its value and gradient."""
    x = x0
    loss, gradient = objective(x)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_iter):
        step = -_lbfgs_direction(gradient, history)
        while (trial := objective(x + step))[0] > loss + 1e-4 * (gradient @ step):
            step = step / 2
        improvement = loss - trial[0]
        grad_diff = trial[1] - gradient
        x, (loss, gradient) = x + step, trial
        if improvement <= tolerance * max(abs(loss), 1):
            break
        if step @ grad_diff > 0:
            history.append((step, grad_diff, 1 / (step @ grad_diff)))
    return x


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_diff, rho in reversed(history):
        alphas.append(rho * (step @ direction))
        direction -= alphas[-1] * grad_diff
    _, grad_diff, rho = history[-1]
    direction /= rho * (grad_diff @ grad_diff)
    for step, grad_diff, rho in history:
        direction += (alphas.pop() - rho * (grad_diff @ direction)) * step
    return direction
