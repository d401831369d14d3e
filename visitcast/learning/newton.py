"""Newton's method for fitting many models at once, with one shared pass over the data per iteration.

Spark ML fits one model at a time, needs dozens of passes for each, and does not support warm starts. Using
second derivatives reduces a fit to a handful of passes, which all 400 fits of a grid search can share.
This module only handles weights, gradients and Hessians; the rows stay on the executors.
"""

import logging
from collections.abc import Callable, Generator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

log = logging.getLogger(__name__)

_MAX_BACKTRACKS = 30
_BACKTRACK_FACTOR = 0.3
# Expected relative floating-point error when summing a very large number of losses.
_SUMMATION_TOLERANCE = 1e-13
_CG_RELATIVE_TOLERANCE = 0.1


class Derivatives(NamedTuple):
    """Total loss and its derivatives. `hessian` covers the leading weights and `diagonal` any remaining ones."""

    loss: float
    gradient: np.ndarray
    hessian: np.ndarray
    diagonal: np.ndarray | None = None


@dataclass(frozen=True)
class OptimisationResult:
    """Final state of an optimiser. `gains` holds the predicted decrease in the objective for each proposed step."""

    weights: np.ndarray
    derivatives: Derivatives
    next_step: np.ndarray
    start_loss: float
    gains: Sequence[float]
    converged: bool

    @property
    def iterations(self) -> int:
        return len(self.gains) - 1


# A running optimiser yields candidate weights and is sent the derivatives evaluated at those weights.
Optimiser = Generator[np.ndarray, Derivatives, OptimisationResult]


def minimise_with_backtracking(
    initial_weights: np.ndarray,
    propose_step: Callable[[np.ndarray, Derivatives], tuple[np.ndarray, float]],
    tolerance: float,
    max_iterations: int,
    penalty: Callable[[np.ndarray], float] = lambda weights: 0.0,
    slack: float = 0.0,
) -> Optimiser:
    """Minimise using (step, predicted gain) from `propose_step`; backtrack if the objective rises by over `slack`."""
    weights, current = initial_weights, (yield initial_weights)
    start_loss, gains = current.loss, []
    while True:
        step, gain = propose_step(weights, current)
        gains.append(gain)
        if gain <= tolerance or len(gains) > max_iterations:
            break
        max_objective = (current.loss + penalty(weights)) * (
            1 + _SUMMATION_TOLERANCE
        ) + slack
        for _ in range(_MAX_BACKTRACKS):
            candidate = yield weights + step
            if candidate.loss + penalty(weights + step) <= max_objective:
                break
            step = step * _BACKTRACK_FACTOR
        else:
            break
        weights, current = weights + step, candidate
    return OptimisationResult(
        weights, current, step, start_loss, gains, converged=gain <= tolerance
    )


def run_optimisers(
    optimisers: Sequence[Optimiser],
    evaluate: Callable[[Mapping[int, np.ndarray]], Mapping[int, Derivatives]],
) -> list[OptimisationResult]:
    """Run all optimisers in lockstep. `evaluate` receives the candidate weights of the active ones, keyed by index.

    An optimiser that reaches its iteration or backtracking limit is logged and returns `converged=False`.
    """
    candidates = {index: next(optimiser) for index, optimiser in enumerate(optimisers)}
    results = {}
    while candidates:
        for index, derivatives in evaluate(candidates).items():
            try:
                candidates[index] = optimisers[index].send(derivatives)
            except StopIteration as stop:
                results[index] = stop.value
                del candidates[index]
    if gains := [
        result.gains[-1] for result in results.values() if not result.converged
    ]:
        log.warning(
            "%d of %d fits did not converge; a step still promised %.3g",
            len(gains),
            len(results),
            max(gains),
        )
    return [results[index] for index in range(len(optimisers))]


def newton_step(
    gradient: np.ndarray, hessian: np.ndarray, damping: float = 1e-13
) -> np.ndarray:
    """Return the step that minimises the local quadratic model. `damping` keeps it finite for collinear features."""
    scale = np.sqrt(np.where(hessian.diagonal() > 0, hessian.diagonal(), 1))
    scaled_hessian = hessian / scale / scale[:, None]
    np.fill_diagonal(scaled_hessian, 1 + damping)
    return -np.linalg.solve(scaled_hessian, gradient / scale) / scale


def conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    precondition: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Solve the positive definite system `matvec(x) = rhs` accurately enough for a Newton step."""
    solution, residual = np.zeros_like(rhs), rhs
    direction = precondition(residual)
    norm_sq = residual @ direction
    threshold = norm_sq * _CG_RELATIVE_TOLERANCE**2
    for _ in rhs:
        if norm_sq <= threshold:
            break
        product = matvec(direction)
        step_size = norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        preconditioned = precondition(residual)
        prev_norm_sq = norm_sq
        norm_sq = residual @ preconditioned
        direction = preconditioned + norm_sq / prev_norm_sq * direction
    return solution


def lasso_step(
    weights: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, l1: np.ndarray
) -> np.ndarray:
    """Return the step that minimises the local quadratic model plus the per-weight L1 penalty `l1`.

    Uses an active-set search based on Lee, Battle, Raina and Ng (2006): solve with the signs fixed, stop at
    the first zero crossing, and activate a zero weight whenever its absolute gradient exceeds its penalty.
    """
    new_weights = weights.copy()
    signs = np.sign(weights)
    for _ in range(10 * len(weights)):
        active = np.flatnonzero((signs != 0) | (l1 == 0))
        new_gradient = gradient + hessian @ (new_weights - weights)
        step = newton_step(
            (new_gradient + l1 * signs)[active], hessian[np.ix_(active, active)]
        )
        crosses_zero = (l1[active] > 0) & (
            (new_weights[active] + step) * signs[active] < 0
        )
        if crosses_zero.any():
            step_fractions = -new_weights[active][crosses_zero] / step[crosses_zero]
            first_crossing = active[crosses_zero][step_fractions.argmin()]
            new_weights[active] += step_fractions.min() * step
            new_weights[first_crossing] = signs[first_crossing] = 0
            continue
        new_weights[active] += step
        new_gradient = gradient + hessian @ (new_weights - weights)
        violations = np.where(
            (signs == 0) & (l1 > 0), np.abs(new_gradient) - l1 * (1 + 1e-6), 0
        )
        if violations.max() <= 0:
            break
        signs[violations.argmax()] = -np.sign(new_gradient[violations.argmax()])
    return new_weights - weights
