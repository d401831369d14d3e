"""Brute-force NumPy reference implementations for checking numerical results on small inputs."""

import math
from collections.abc import Sequence
from decimal import Decimal, localcontext
from fractions import Fraction

import numpy as np

from visitcast.columns import LABEL, PREDICTORS


def column(rows: Sequence[dict], name: str) -> np.ndarray:
    return np.array([np.nan if row[name] is None else row[name] for row in rows], float)


def mean_or_zero(values: np.ndarray) -> float:
    non_missing = values[~np.isnan(values)]
    return non_missing.mean() if len(non_missing) else 0.0


def design(
    rows: Sequence[dict],
    names: Sequence[str] = PREDICTORS,
    means_from: Sequence[dict] | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean-imputed design matrix for the given columns, and the label vector."""
    columns = [
        np.nan_to_num(
            column(rows, name), nan=mean_or_zero(column(means_from or rows, name))
        )
        for name in names
    ]
    return np.column_stack(columns), column(rows, LABEL)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def balanced_weights(labels: np.ndarray) -> np.ndarray:
    return np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))


def log_loss(
    log_odds: np.ndarray, labels: np.ndarray, weights: np.ndarray | float
) -> float:
    return float((weights * (np.logaddexp(0, log_odds) - labels * log_odds)).sum())


def add_intercept(features: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(features)), features])


def logistic(
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray | float = 1.0,
    l2: np.ndarray | float = 0.0,
) -> np.ndarray:
    """Return the coefficients that minimise weighted log loss plus an L2 penalty, using damped Newton iterations."""
    l2, coefs = np.broadcast_to(l2, features.shape[1]), np.zeros(features.shape[1])

    def objective(candidate: np.ndarray) -> float:
        return log_loss(features @ candidate, labels, weights) + l2 @ candidate**2 / 2

    for _ in range(40):
        prob = sigmoid(features @ coefs)
        hessian = (features.T * (weights * prob * (1 - prob))) @ features + np.diag(
            l2 + 1e-9
        )
        step = np.linalg.solve(
            hessian, features.T @ (weights * (labels - prob)) - l2 * coefs
        )
        while objective(coefs + step) > objective(coefs) + 1e-9:
            step /= 2
        coefs = coefs + step
    return coefs


def fit_ridge_weights(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray | float = 1.0
) -> np.ndarray:
    """Return logistic regression feature coefficients, fitted with a unit L2 penalty and an unpenalised intercept."""
    return logistic(
        add_intercept(features), labels, weights, np.r_[0, np.ones(features.shape[1])]
    )[1:]


def elimination_order(
    features: np.ndarray, labels: np.ndarray, names: Sequence[str], num_to_keep: int
) -> list[str]:
    remaining, removed = list(range(len(names))), []
    while len(remaining) > num_to_keep:
        removed.append(
            names[
                remaining.pop(
                    np.abs(fit_ridge_weights(features[:, remaining], labels)).argmin()
                )
            ]
        )
    return removed


def regression_table(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return coefficient, standard error, z and p per feature for an unregularised logistic fit without intercept."""
    coefs = logistic(features, labels)
    prob = sigmoid(features @ coefs)
    std_errors = np.sqrt(
        np.linalg.inv((features.T * prob * (1 - prob)) @ features).diagonal()
    )
    return np.column_stack(
        [
            coefs,
            std_errors,
            coefs / std_errors,
            [math.erfc(abs(z) / 2**0.5) for z in coefs / std_errors],
        ]
    )


def precise_newton_step(
    features: np.ndarray, labels: np.ndarray, weights: Sequence[float]
) -> tuple[np.ndarray, ...]:
    """Compute the unregularised logistic Newton step and standard errors at `weights`, using 60-digit precision."""
    with localcontext(prec=60):
        decimal_features = np.vectorize(Decimal)(features)
        log_odds = decimal_features @ np.array([Decimal(weight) for weight in weights])
        prob = np.array(
            [1 / (1 + min(-value, Decimal(500)).exp()) for value in log_odds]
        )
        size = len(weights)
        augmented = np.column_stack(
            [
                (decimal_features.T * prob * (1 - prob)) @ decimal_features,
                np.eye(size, dtype=object),
            ]
        )
        for i in range(size):
            pivot_row = augmented[i] / augmented[i, i]
            augmented -= np.outer(augmented[:, i], pivot_row)
            augmented[i] = pivot_row
        step = augmented[:, size:] @ (
            decimal_features.T @ (labels.astype(object) - prob)
        )
        return step.astype(float), np.sqrt(augmented[:, size:].diagonal().astype(float))


def roc_auc(scores: np.ndarray, labels: np.ndarray) -> float:
    return float(
        (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2
    )


def variance_inflation_factors(features: np.ndarray) -> list[float | None]:
    factors = []
    for i, target in enumerate(features.T):
        other_features = np.delete(features, i, axis=1)
        rss = (
            (target - other_features @ np.linalg.lstsq(other_features, target)[0]) ** 2
        ).sum()
        factors.append(
            float(target @ target / rss) if 0 < target @ target <= 1e9 * rss else None
        )
    return factors


def kmeans_labels(values: np.ndarray, k: int) -> np.ndarray:
    """Return cluster labels from Lloyd's algorithm, run on the individual values in exact arithmetic."""
    points = [
        Fraction(value) for value in np.nan_to_num(values, nan=mean_or_zero(values))
    ]
    low, high = min(points), max(points)
    if low == high:
        return np.zeros(len(points), int)
    centroids, assignments = [
        low + (high - low) * (2 * cluster + 1) / (2 * k) for cluster in range(k)
    ], None
    while True:
        new_assignments = {
            x: min(reversed(range(k)), key=lambda cluster: abs(x - centroids[cluster]))
            for x in set(points)
        }
        if new_assignments == assignments:
            return np.array([assignments[x] for x in points])
        assignments = new_assignments
        for cluster in set(assignments.values()):
            members = [x for x in points if assignments[x] == cluster]
            centroids[cluster] = sum(members) / len(members)


def pairwise_distances(vectors: np.ndarray) -> np.ndarray:
    """Return the pairwise Euclidean distance matrix, with infinity on the diagonal."""
    distances = np.array(
        [np.linalg.norm(vectors - vector, axis=1) for vector in vectors]
    )
    np.fill_diagonal(distances, np.inf)
    return distances
