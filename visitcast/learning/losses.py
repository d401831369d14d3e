"""Margin-based loss functions. The margin is a row's score, negated for the negative class.

Each function returns the loss and its first and second derivatives.
"""

from collections.abc import Callable

import numpy as np

Loss = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]

_CURVATURE_FLOOR = 1e-4


def log_loss(margin: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute the logistic loss without overflowing at any margin."""
    odds = np.exp(-np.abs(margin))
    max_prob = 1 / (1 + odds)
    # Since odds <= 1, the maximum selects the odds for a positive margin and 1 otherwise, avoiding a costly branch.
    error_prob = np.maximum(odds, margin <= 0) * max_prob
    return (
        np.log1p(odds) - np.minimum(margin, 0),
        -error_prob,
        max_prob * (odds * max_prob),
    )


def damped_log_loss(margin: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute the log loss with adjusted curvature that damps Newton steps where the true curvature vanishes.

    Misclassified rows use the upper bound of Jaakkola and Jordan (2000). Without it, a step would overshoot
    when last month's weights are confidently wrong about a rare category. Other rows are floored at a small
    fraction of that bound, so that a step does not flip the prediction for a bot with extreme counts.
    """
    loss, slope, curvature = log_loss(margin)
    abs_margin = np.maximum(np.abs(margin), 1e-6)
    bound = np.tanh(abs_margin / 2) / (2 * abs_margin)
    return (
        loss,
        slope,
        np.where(margin < 0, bound, np.maximum(curvature, _CURVATURE_FLOOR * bound)),
    )


def squared_hinge_loss(margin: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute the squared hinge loss, the differentiable loss of a linear support vector classifier.

    Rows beyond the margin keep a small positive curvature, for the same reason as in `damped_log_loss`.
    """
    violation = np.maximum(1 - margin, 0)
    return (
        violation**2,
        -2 * violation,
        np.where(violation > 0, 2.0, _CURVATURE_FLOOR / np.maximum(margin, 1)),
    )
