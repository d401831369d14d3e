"""Linear classifiers on numeric features, trained in batches that share passes over the data."""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from visitcast.columns import LABEL
from visitcast.functions.sql import quoted
from visitcast.learning.blocks import CachedBlocks
from visitcast.learning.losses import Loss, log_loss
from visitcast.learning.newton import (
    Derivatives,
    Optimiser,
    OptimisationResult,
    minimise_with_backtracking,
    lasso_step,
    newton_step,
    run_optimisers,
)
from visitcast.model import Model
from visitcast.operators.cleaning import mean_imputation_exprs
from visitcast.operators.distributions import ColumnSummary

# Training stops when a step's expected decrease in total loss falls below this value.
STRICT_TOLERANCE = 1e-10

_MAX_ITERATIONS = 100
# Limits on the number of elements in a task's working arrays and in the Hessians returned by one pass.
_CHUNK_CELLS = 50_000
_PASS_CELLS = 4_000_000


@dataclass(frozen=True)
class FitSpec:
    """A model to fit by minimising the total weighted loss plus l1 * sum(|w|) + l2 * sum(w^2) / 2.

    The intercept is not penalised. `stratum_weights` holds the sample weight for each stratum; 0 excludes it.
    """

    features: Sequence[str]
    stratum_weights: Sequence[float] = (1.0, 1.0)
    l1: float = 0.0
    l2: float = 0.0
    intercept: bool = True
    start: "LinearFit | None" = None


@dataclass(frozen=True)
class LinearFit:
    intercept: float
    weights: Mapping[str, float]
    descent: OptimisationResult


class TrainingSet(CachedBlocks):
    """Cached training data containing the label and the mean-imputed columns in `summaries`.

    Each row has a small integer *stratum* ID, which defaults to its class. Folds, class weights and
    resampling are all expressed as per-stratum weights, which avoids copying the data.
    """

    def __init__(
        self,
        rows: DataFrame,
        summaries: Mapping[str, ColumnSummary],
        label: str = LABEL,
        stratum: str | None = None,
    ) -> None:
        # Block column layout: stratum, label as -1/+1, constant 1 for the intercept, then the features.
        sign_expr = f"2 * {quoted(label)} - 1"
        super().__init__(
            rows,
            [
                quoted(stratum or label),
                sign_expr,
                "1",
                *mean_imputation_exprs(summaries).values(),
            ],
        )
        self.summaries = summaries
        self._column_of = {
            name: index for index, name in enumerate([None, *summaries], start=2)
        }

    def fit(
        self,
        specs: Sequence[FitSpec],
        loss: Loss = log_loss,
        tolerance: float = STRICT_TOLERANCE,
    ) -> list[LinearFit]:
        """Fit one model per spec. Each spec must select rows of both classes."""
        batch_size = max(1, _PASS_CELLS // len(self._column_of) ** 2)
        return [
            fit
            for start in range(0, len(specs), batch_size)
            for fit in self._fit_together(
                specs[start : start + batch_size], loss, tolerance
            )
        ]

    def columns_of(self, features: Sequence[str | None]) -> list[int]:
        """Return the block column index of each feature. None denotes the intercept."""
        return [self._column_of[name] for name in features]

    def count_calls(self, fits: Sequence[LinearFit], strata: int) -> np.ndarray:
        """Count positive predictions for each fit and stratum."""
        names = list(self.summaries)
        weights = np.array(
            [
                [fit.intercept, *(fit.weights.get(name, 0.0) for name in names)]
                for fit in fits
            ]
        )
        return self.total(
            partial(_count_positive_predictions, weights=weights, strata=strata)
        )[0]

    def model(self, name: str, fit: LinearFit) -> Model:
        """Convert a fit to a model that imputes nulls with the training means."""
        means = {column: summary.mean for column, summary in self.summaries.items()}
        return Model.linear(name, fit.intercept, fit.weights, means)

    def _fit_together(
        self, specs: Sequence[FitSpec], loss: Loss, tolerance: float
    ) -> Iterator[LinearFit]:
        param_names = [self._unknowns(spec) for spec in specs]
        stratum_weights = [np.array(spec.stratum_weights, float) for spec in specs]

        def evaluate(trials: Mapping[int, np.ndarray]) -> dict[int, Derivatives]:
            # Penalties are added later, so deduplicate trials that differ only in their penalties.
            trial_keys = {
                index: (
                    param_names[index],
                    stratum_weights[index].tobytes(),
                    trial.tobytes(),
                )
                for index, trial in trials.items()
            }
            indices_by_group = defaultdict(list)
            for index in {key: index for index, key in trial_keys.items()}.values():
                indices_by_group[
                    param_names[index], (stratum_weights[index] != 0).tobytes()
                ].append(index)
            groups = [
                (
                    self.columns_of(names),
                    np.array([trials[index] for index in indices]),
                    *np.unique(
                        np.column_stack([stratum_weights[index] for index in indices]),
                        axis=0,
                        return_inverse=True,
                    ),
                )
                for (names, _), indices in indices_by_group.items()
            ]
            totals = self.total(
                lambda block: [
                    _compute_derivatives(block, *group, loss) for group in groups
                ]
            )
            derivatives_by_key = {
                trial_keys[index]: derivatives
                for ((names, _), indices), total in zip(
                    indices_by_group.items(), totals
                )
                for index, derivatives in zip(
                    indices, _unpack_derivatives(total, len(names))
                )
            }
            return {index: derivatives_by_key[key] for index, key in trial_keys.items()}

        results = run_optimisers(
            [_make_optimiser(*pair, tolerance) for pair in zip(specs, param_names)],
            evaluate,
        )
        for spec, names, result in zip(specs, param_names, results):
            # Convergence is quadratic this close to the minimum, so the last step needs no extra pass to verify it.
            final_weights = (
                result.weights + result.next_step
                if abs(result.gains[-1]) <= STRICT_TOLERANCE
                else result.weights
            )
            coefficients = dict(zip(names, final_weights.tolist()))
            yield LinearFit(
                coefficients.get(None, 0.0),
                {name: coefficients.get(name, 0.0) for name in spec.features},
                result,
            )

    def _unknowns(self, spec: FitSpec) -> tuple[str | None, ...]:
        """Return the names of the parameters to fit. None denotes the intercept, which absorbs constant columns."""
        if not spec.intercept:
            return tuple(spec.features)
        return (
            None,
            *(name for name in spec.features if not self.summaries[name].is_constant),
        )


def _make_optimiser(
    spec: FitSpec, names: Sequence[str | None], tolerance: float
) -> Optimiser:
    is_penalised = np.array([name is not None for name in names])
    l1 = spec.l1 * is_penalised
    l2 = spec.l2 * is_penalised

    def propose_step(
        weights: np.ndarray, derivatives: Derivatives
    ) -> tuple[np.ndarray, float]:
        gradient = derivatives.gradient + l2 * weights
        hessian = derivatives.hessian + np.diag(l2)
        step = (
            lasso_step(weights, gradient, hessian, l1)
            if spec.l1
            else newton_step(gradient, hessian)
        )
        expected_change = (
            gradient @ step
            + step @ hessian @ step / 2
            + l1 @ (np.abs(weights + step) - np.abs(weights))
        )
        return step, -expected_change

    initial_weights = (
        {None: spec.start.intercept, **spec.start.weights} if spec.start else {}
    )
    start = np.array([initial_weights.get(name, 0.0) for name in names])
    return minimise_with_backtracking(
        start,
        propose_step,
        tolerance,
        _MAX_ITERATIONS,
        lambda w: l1 @ np.abs(w) + l2 @ w**2 / 2,
    )


def _split_block(block: np.ndarray, width: int) -> list[np.ndarray]:
    return np.array_split(block, -(-len(block) // max(64, _CHUNK_CELLS // width)))


def _compute_derivatives(
    block: np.ndarray,
    columns: Sequence[int],
    weights: np.ndarray,
    group_weights: np.ndarray,
    stratum_groups: np.ndarray,
    loss: Loss,
) -> np.ndarray:
    """Return the loss, gradient and upper Hessian triangle, packed into one row per model (row of `weights`).

    `group_weights[stratum_groups[stratum]]` is a sample's weight per model. Samples with all-zero weights are skipped.
    """
    num_models, num_params = weights.shape
    row_groups = stratum_groups.ravel()[block[:, 0].astype(int)]
    total = np.zeros((num_models, 1 + num_params + num_params * (num_params + 1) // 2))
    for group in np.flatnonzero(group_weights.any(axis=1)):
        if len(rows := block[row_groups == group]):
            chunks = _split_block(
                rows[:, columns] * rows[:, 1:2], max(num_models, num_params)
            )
            total += group_weights[group][:, None] * sum(
                _unweighted_derivatives(chunk.T.copy(), weights, loss)
                for chunk in chunks
            )
    return total


def _unweighted_derivatives(
    signed_features: np.ndarray, weights: np.ndarray, loss: Loss
) -> np.ndarray:
    """Compute unweighted `_compute_derivatives` output. Each input column is a sample multiplied by its label's sign."""
    num_models, num_params = weights.shape
    losses, slope, curvature = loss(weights @ signed_features)
    if 2 * num_models > num_params:
        hessians = np.hstack(
            [
                curvature @ (signed_features[i:] * signed_features[i]).T
                for i in range(num_params)
            ]
        )
    else:
        hessians = np.array(
            [
                (signed_features * model_curvature) @ signed_features.T
                for model_curvature in curvature
            ]
        )[:, np.tri(num_params, dtype=bool).T]
    return np.column_stack([losses.sum(axis=1), slope @ signed_features.T, hessians])


def _unpack_derivatives(packed: np.ndarray, size: int) -> Iterator[Derivatives]:
    rows, columns = np.triu_indices(size)
    hessians = np.empty((len(packed), size, size))
    hessians[:, rows, columns] = hessians[:, columns, rows] = packed[:, 1 + size :]
    return map(Derivatives, packed[:, 0], packed[:, 1 : 1 + size], hessians)


def _count_positive_predictions(
    block: np.ndarray, weights: np.ndarray, strata: int
) -> list[np.ndarray]:
    counts = np.zeros((len(weights), strata), np.int64)
    for stratum in np.unique(block[:, 0]):
        for chunk in _split_block(block[block[:, 0] == stratum], len(weights)):
            counts[:, int(stratum)] += (chunk[:, 2:] @ weights.T > 0).sum(axis=0)
    return [counts]
