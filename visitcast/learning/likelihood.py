"""Maximum-likelihood logistic regression, with a check that a unique finite estimate exists.

A bot's counts can be a billion times those of a human. Such outliers would destroy the precision of the information
matrix X^T W X, so tasks merge QR factors of sqrt(W) X instead. Collinearity and separation are unaffected by scaling
a row by a positive number, so both are tested on normalised rows (`same_size=True`).
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from visitcast.learning.linear import STRICT_TOLERANCE, TrainingSet
from visitcast.learning.losses import log_loss
from visitcast.learning.newton import (
    Derivatives,
    OptimisationResult,
    minimise_with_backtracking,
    run_optimisers,
)

_MAX_ITERATIONS = 120
# Avoid stopping early: a step that only changes an outlier's score has an expected decrease of about 1 / its magnitude.
_OUTLIER_SAFE_TOLERANCE = 1e-15
# An outlier's score suffers from catastrophic cancellation, so its loss can be off by up to this much.
_OUTLIER_LOSS_SLACK = 1e-3
# Features are treated as collinear if their unit-norm columns have a singular value below this threshold.
_SINGULARITY_TOLERANCE = 1e-10


class LikelihoodEstimate(NamedTuple):
    coefficients: np.ndarray
    standard_errors: np.ndarray
    log_likelihood: float


def has_unique_maximum(training_set: TrainingSet, features: Sequence[str]) -> bool:
    """Return False if the features are collinear or cause complete or quasi-complete separation.

    Under separation, a Newton step from any point increases some row's margin by at least 1. A step that increases
    every margin by less than that therefore proves the maximum is finite.
    """
    columns = training_set.columns_of(features)
    r_factor = _compute_derivatives(
        training_set, columns, np.zeros(len(columns)), same_size=True
    ).hessian
    norms = np.linalg.norm(r_factor, axis=0)
    if (
        not norms.all()
        or np.linalg.svd(r_factor / norms, compute_uv=False)[-1]
        < _SINGULARITY_TOLERANCE
    ):
        return False
    step = _run_newton(
        training_set, columns, STRICT_TOLERANCE, same_size=True
    ).next_step
    return (
        training_set.fold(
            lambda block: (_sign_by_label(block, columns, same_size=True) @ step).max(),
            np.maximum,
        )
        < 0.5
    )


def maximise_likelihood(
    training_set: TrainingSet, features: Sequence[str]
) -> LikelihoodEstimate:
    """Fit without an intercept, regularisation or sample weights. The likelihood must have a unique maximum."""
    result = _run_newton(
        training_set,
        training_set.columns_of(features),
        _OUTLIER_SAFE_TOLERANCE,
        same_size=False,
    )
    std_errors = np.linalg.norm(np.linalg.inv(result.derivatives.hessian), axis=1)
    return LikelihoodEstimate(
        result.weights + result.next_step, std_errors, -float(result.derivatives.loss)
    )


def _run_newton(
    training_set: TrainingSet, columns: list[int], tolerance: float, same_size: bool
) -> OptimisationResult:
    def propose_step(
        _: np.ndarray, derivatives: Derivatives
    ) -> tuple[np.ndarray, float]:
        r_inverse = np.linalg.inv(derivatives.hessian)
        scaled_gradient = derivatives.gradient @ r_inverse
        return -r_inverse @ scaled_gradient, scaled_gradient @ scaled_gradient / 2

    optimiser = minimise_with_backtracking(
        np.zeros(len(columns)),
        propose_step,
        tolerance,
        _MAX_ITERATIONS,
        slack=_OUTLIER_LOSS_SLACK,
    )
    return run_optimisers(
        [optimiser],
        lambda trials: {
            0: _compute_derivatives(training_set, columns, trials[0], same_size)
        },
    )[0]


def _sign_by_label(
    block: np.ndarray, columns: list[int], same_size: bool
) -> np.ndarray:
    signed_features = block[:, columns] * block[:, 1:2]
    if not same_size:
        return signed_features
    row_norms = np.abs(signed_features).max(axis=1, keepdims=True)
    return signed_features / np.where(row_norms > 0, row_norms, 1)


def _compute_derivatives(
    training_set: TrainingSet, columns: list[int], weights: np.ndarray, same_size: bool
) -> Derivatives:
    """Compute the loss and gradient. The `hessian` field holds the triangular factor R of the Hessian R^T R."""

    def compute_r_factor(*matrices: np.ndarray) -> np.ndarray:
        return np.linalg.qr(np.vstack(matrices), mode="r")

    def compute_block_derivatives(block: np.ndarray) -> tuple:
        signed_features = _sign_by_label(block, columns, same_size)
        loss, slope, curvature = log_loss(signed_features @ weights)
        return (
            loss.sum(),
            slope @ signed_features,
            compute_r_factor(
                signed_features * np.sqrt(curvature)[:, None],
                np.zeros((len(columns),) * 2),
            ),
        )

    def merge(left: tuple, right: tuple) -> tuple:
        return (
            left[0] + right[0],
            left[1] + right[1],
            compute_r_factor(left[2], right[2]),
        )

    return Derivatives(*training_set.fold(compute_block_derivatives, merge))
