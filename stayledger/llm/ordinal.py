"""Ordinal regression with a cumulative logit model (McCullagh, "Regression Models for Ordinal Data", 1980).

All levels share one score ``s = x . weights``: ``P(level > k) = sigmoid(s - thresholds[k])``.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_MAX_STEPS = 300
_TOLERANCE = 1e-6
# Compute matrix-vector products in blocks of this many entries to keep temporary arrays small.
_BLOCK_ENTRIES = 1 << 16


@dataclass(frozen=True)
class SparseRows:
    """Sparse matrix in coordinate (COO) format: non-zero ``values`` indexed by ``rows`` and ``columns``."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        return self._product(vector, self.columns, self.rows, self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return self._product(vector, self.rows, self.columns, self.shape[1])

    def _product(
        self,
        vector: np.ndarray,
        in_indices: np.ndarray,
        out_indices: np.ndarray,
        size: int,
    ) -> np.ndarray:
        result = np.zeros(size)
        for start in range(0, len(self.values), _BLOCK_ENTRIES):
            block = slice(start, start + _BLOCK_ENTRIES)
            result += np.bincount(
                out_indices[block],
                self.values[block] * vector.take(in_indices[block]),
                size,
            )
        return result


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def fit_cumulative_link(
    features: SparseRows, levels: np.ndarray, ridge: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and ascending thresholds by L2-penalised maximum likelihood. Levels 0, 1, ... must all occur."""
    num_features = features.shape[1]
    num_thresholds = int(levels.max())

    def unpack(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # Fit the gaps between thresholds in log space to keep the thresholds ordered.
        return params[:num_features], np.cumsum(
            [params[num_features], *np.exp(params[num_features + 1 :])]
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = unpack(params)
        scores = features.times(weights)
        bounds = np.array([-np.inf, *thresholds, np.inf])
        lower = bounds[levels] - scores
        upper = bounds[levels + 1] - scores
        # Avoid catastrophic cancellation by factoring:
        # sigmoid(upper) - sigmoid(lower) = sigmoid(upper) * sigmoid(-lower) * gap_factor.
        gap_factor = -np.expm1(lower - upper)
        loss = (
            np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap_factor)
        ).sum()
        grad_upper = 1 - 1 / gap_factor - sigmoid(-upper)
        grad_lower = 1 / gap_factor - 1 + sigmoid(lower)

        grad_thresholds = (
            np.bincount(levels, grad_upper)[:-1] + np.bincount(levels, grad_lower)[1:]
        )
        grad_gaps = np.cumsum(grad_thresholds[::-1])[::-1] * [1, *np.diff(thresholds)]
        grad_weights = ridge * weights - features.transposed_times(
            grad_upper + grad_lower
        )
        return loss + ridge / 2 * (weights @ weights), np.concatenate(
            [grad_weights, grad_gaps]
        )

    return unpack(_minimise_lbfgs(objective, np.zeros(num_features + num_thresholds)))


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise ``objective`` using limited-memory BFGS with a backtracking line search."""
    loss, gradient = objective(params)
    history = deque(maxlen=20)
    for _ in range(_MAX_STEPS):
        step = -_apply_inverse_hessian(gradient, history)
        step /= max(1, np.abs(step).max())
        while (trial := objective(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step /= 2
        improvement = loss - trial[0]
        grad_diff = trial[1] - gradient
        params, (loss, gradient) = params + step, trial
        if step @ grad_diff > 0:
            history.append((step, grad_diff))
        if improvement <= _TOLERANCE * loss:
            break
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    result, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ result / (step @ grad_diff))
        result -= alphas[-1] * grad_diff
    if history:
        step, grad_diff = history[-1]
        result *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        result += (alphas.pop() - grad_diff @ result / (step @ grad_diff)) * step
    return result
