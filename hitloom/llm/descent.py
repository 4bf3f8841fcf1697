"""Minimise a smooth objective in few evaluations, for cases where each evaluation scans a table."""

from collections import deque
from collections.abc import Callable, Iterable

import numpy as np

_HISTORY_SIZE = 10
_PATIENCE = 3
_MAX_STEP = 2.0
_LINE_SEARCH_SCALES = 0.3 ** np.arange(12)


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    lower_bounds: np.ndarray,
    preconditioner: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Find a local minimum subject to ``lower_bounds`` using projected L-BFGS.

    ``objective`` returns the loss and its gradient. ``preconditioner`` estimates the diagonal of the
    inverse Hessian, up to a constant factor. The search stops when the total improvement over the last
    few iterations is less than ``tolerance``, or when no step reduces the loss.
    """
    x, (loss, grad) = x0, objective(x0)
    losses = [loss]
    history = deque(maxlen=_HISTORY_SIZE)
    while len(losses) <= _PATIENCE or losses[-1 - _PATIENCE] - loss > tolerance:
        is_free = (x > lower_bounds) | (grad < 0)
        direction = _quasi_newton_direction(
            grad * is_free,
            preconditioner,
            ((s * is_free, y * is_free) for s, y in history),
        )
        direction /= max(1.0, np.abs(direction).max() / _MAX_STEP)
        for step_size in _LINE_SEARCH_SCALES:
            trial_x = np.maximum(x - step_size * direction, lower_bounds)
            trial_loss, trial_grad = objective(trial_x)
            if trial_loss < loss + 1e-4 * min(_dot(grad, trial_x - x), 0):
                break
        else:
            if not history:
                break
            history.clear()
            continue
        history.append((trial_x - x, trial_grad - grad))
        x, loss, grad = trial_x, trial_loss, trial_grad
        losses.append(loss)
    return x


def _quasi_newton_direction(
    grad: np.ndarray,
    preconditioner: np.ndarray,
    history: Iterable[tuple[np.ndarray, np.ndarray]],
) -> np.ndarray:
    """Apply the approximate inverse Hessian to the gradient using the L-BFGS two-loop recursion.

    ``history`` holds ``(s, y)`` pairs: each previous step and the corresponding change in gradient.
    """
    pairs = [(s, y) for s, y in history if _dot(s, y) > 1e-12]
    if not pairs:
        return (
            preconditioner * grad / np.sqrt(_dot(grad, preconditioner * grad) + 1e-30)
        )
    direction, alphas = grad.copy(), []
    for s, y in reversed(pairs):
        alphas.append(_dot(s, direction) / _dot(s, y))
        direction -= alphas[-1] * y
    s, y = pairs[-1]
    direction *= preconditioner * _dot(s, y) / _dot(y, preconditioner * y)
    for (s, y), alpha in zip(pairs, reversed(alphas)):
        direction += s * (alpha - _dot(y, direction) / _dot(s, y))
    return direction


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    # Unlike a BLAS dot product, the result doesn't depend on the number of threads.
    return (left * right).sum()
