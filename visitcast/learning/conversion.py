"""The production conversion model: class-weighted logistic regression on scaled and categorical inputs.

Training uses Newton's method with the full Hessian regardless of model size. Each step is solved by conjugate gradients
using Hessian-vector products, so the Hessian is only materialised for the most frequent terms.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from visitcast.columns import LABEL
from visitcast.functions.sql import quoted
from visitcast.learning.blocks import CachedBlocks
from visitcast.learning.inputs import ModelInputs
from visitcast.learning.labelled import Labelled
from visitcast.learning.losses import damped_log_loss
from visitcast.learning.newton import (
    Derivatives,
    OptimisationResult,
    conjugate_gradients,
    minimise_with_backtracking,
    newton_step,
    run_optimisers,
)
from visitcast.model import MAX_TERMS, Model, Term
from visitcast.operators.distributions import unpivot_exprs
from visitcast.operators.scoring import build_lookup_expr
from visitcast.sources.tables import collect_at_most

MAX_ITERATIONS = 50
# Training stops when a step's expected decrease in mean loss falls below this value.
_TOLERANCE = 1e-4
# The preconditioner is exact for this many terms and diagonal for the rest. It affects the pass count, not the steps.
HESSIAN_SIZE = 640
# The one-hot indicators of a categorical column sum to the intercept, so the Hessian is always singular.
_DAMPING = 1e-6
_LOSS_AT_ZERO = math.log(2)


@dataclass(frozen=True)
class TrainingResult:
    """A fitted model and its training metrics. Losses are weighted mean log losses."""

    model: Model
    rows: int
    positives: int
    start_loss: float
    final_loss: float
    iterations: int


def fit_conversion_models(
    rows: DataFrame,
    variants: Mapping[str, ModelInputs],
    label: str = LABEL,
    class_weights: Sequence[float] | None = None,
    previous: Model | None = None,
) -> list[TrainingResult]:
    """Fit one model per variant, sharing passes over the data. Return an empty list if either class is missing.

    `class_weights` holds the weights for class 0 and class 1, and defaults to balanced weights. A `previous`
    model provides a warm start: each term is initialised to its weight for the same input, or to zero.
    """
    data = Labelled.of(
        rows,
        sorted({name for inputs in variants.values() for name in inputs.numeric}),
        label,
    )
    if not data.has_both_classes:
        return []
    class_weights = np.array(
        data.balanced_weights if class_weights is None else class_weights, float
    )
    row_shares = class_weights / (class_weights @ data.class_sizes)

    terms, variant_indices = _build_shared_terms(data, list(variants.values()))
    previous_weights = (
        {term.input: term.weight for term in previous.terms} if previous else {}
    )
    start = np.array([previous_weights.get(term.input, 0.0) for term in terms])
    return [
        TrainingResult(
            Model(
                name,
                tuple(
                    replace(terms[index], weight=w)
                    for index, w in zip(indices, result.weights.tolist())
                ),
            ),
            rows=data.size,
            positives=data.class_sizes[1],
            start_loss=float(result.start_loss),
            final_loss=float(result.derivatives.loss),
            iterations=result.iterations,
        )
        for name, indices, result in zip(
            variants,
            variant_indices,
            _minimise(data, row_shares, terms, variant_indices, start),
        )
    ]


def _build_shared_terms(
    data: Labelled, variants: Sequence[ModelInputs]
) -> tuple[list[Term], list[np.ndarray]]:
    """Return the deduplicated terms of all variants and each variant's indices into that list.

    Numeric terms come first, followed by category values in descending order of frequency.
    """
    numeric_by_variant = [inputs.numeric_terms(data.summaries) for inputs in variants]
    terms = list(
        dict.fromkeys(
            term for numeric_terms in numeric_by_variant for term in numeric_terms
        )
    )
    terms += _build_category_terms(
        data.rows, sorted({name for inputs in variants for name in inputs.categories})
    )
    variant_indices = [
        np.flatnonzero(
            [
                (
                    t.input_column in inputs.categories
                    if t.kind == "equals"
                    else t in numeric_terms
                )
                for t in terms
            ]
        )
        for inputs, numeric_terms in zip(variants, numeric_by_variant)
    ]
    return terms, variant_indices


def _minimise(
    data: Labelled,
    row_shares: np.ndarray,
    terms: Sequence[Term],
    variant_indices: Sequence[np.ndarray],
    start: np.ndarray,
) -> list[OptimisationResult]:
    """Minimise each variant's mean loss, using `row_shares` as the normalised sample weight of each class."""
    numeric = sum(term.kind != "equals" for term in terms)
    head = min(len(terms), max(HESSIAN_SIZE, numeric))
    compute_block_derivatives = partial(
        _compute_derivatives, row_shares=row_shares, numeric=numeric, head=head
    )

    with _build_term_blocks(data.rows, data.label, terms) as blocks:

        def evaluate(trials: Mapping[int, np.ndarray]) -> dict[int, Derivatives]:
            weights = [
                np.bincount(variant_indices[variant], trial, len(terms))
                for variant, trial in trials.items()
            ]
            totals = blocks.total(
                lambda block: [compute_block_derivatives(block, w) for w in weights]
            )
            return {
                variant: _unpack_derivatives(total, variant_indices[variant], head)
                for variant, total in zip(trials, totals)
            }

        def times_hessian(
            indices: np.ndarray, weights: np.ndarray, vector: np.ndarray
        ) -> np.ndarray:
            weights, vector = (
                np.bincount(indices, values, len(terms)) for values in (weights, vector)
            )
            return blocks.total(
                lambda block: [
                    _hessian_vector_product(block, weights, vector, row_shares, numeric)
                ]
            )[0][indices]

        optimisers = [
            minimise_with_backtracking(
                start[indices],
                partial(_propose_step, partial(times_hessian, indices)),
                _TOLERANCE,
                MAX_ITERATIONS,
            )
            for indices in variant_indices
        ]
        return run_optimisers(optimisers, evaluate)


def _build_category_terms(rows: DataFrame, categories: Sequence[str]) -> list[Term]:
    if not categories:
        return []
    values_df = unpivot_exprs(
        rows, {name: f"string({quoted(name)})" for name in categories}
    )
    counts = collect_at_most(
        values_df.groupBy("column_name", "value").count(), MAX_TERMS, "category values"
    )
    counts.sort(key=lambda row: (-row["count"], row.column_name, repr(row.value)))
    return [Term("equals", row.column_name, row.value) for row in counts]


def _build_term_blocks(
    rows: DataFrame, label: str, terms: Sequence[Term]
) -> CachedBlocks:
    """Build blocks containing the label, the numeric term values and one term index per categorical column."""
    columns = [quoted(label), *(term.value for term in terms if term.kind != "equals")]
    for name in sorted({term.input_column for term in terms if term.kind == "equals"}):
        index_by_category = {
            term.category: index
            for index, term in enumerate(terms)
            if term.input[:2] == ("equals", name)
        }
        rows, index_expr = build_lookup_expr(rows, name, index_by_category, default=-1)
        columns.append(index_expr)
    return CachedBlocks(rows, columns)


def _sum_by_index(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(
        indices.ravel(), np.broadcast_to(values, indices.shape).ravel(), size
    ).astype(float)


class _SparseBlock:
    """A block viewed as a sparse design matrix with one column per term."""

    def __init__(self, block: np.ndarray, numeric: int) -> None:
        self.labels = block[:, 0].astype(int)
        self.values = block[:, 1 : 1 + numeric]
        self.levels = block[:, 1 + numeric :].astype(int)

    def times(self, vector: np.ndarray) -> np.ndarray:
        return self.values @ vector[: self.values.shape[1]] + vector[self.levels].sum(
            axis=1
        )

    def transposed_times(self, vector: np.ndarray, num_terms: int) -> np.ndarray:
        product = _sum_by_index(self.levels, vector[:, None], num_terms)
        product[: self.values.shape[1]] = vector @ self.values
        return product

    def losses(self, weights: np.ndarray, row_shares: np.ndarray) -> list[np.ndarray]:
        """Return each row's weighted loss and its first and second derivatives with respect to the log odds."""
        signs = 2 * self.labels - 1
        loss, slope, curvature = damped_log_loss(signs * self.times(weights))
        return [
            component * row_shares[self.labels]
            for component in (loss, slope * signs, curvature)
        ]


def _hessian_vector_product(
    block: np.ndarray,
    weights: np.ndarray,
    vector: np.ndarray,
    row_shares: np.ndarray,
    numeric: int,
) -> np.ndarray:
    matrix = _SparseBlock(block, numeric)
    return matrix.transposed_times(
        matrix.losses(weights, row_shares)[2] * matrix.times(vector), len(weights)
    )


def _compute_derivatives(
    block: np.ndarray,
    weights: np.ndarray,
    row_shares: np.ndarray,
    numeric: int,
    head: int,
) -> np.ndarray:
    """Return a flat array of the loss, the gradient, the Hessian diagonal and the Hessian of the first `head` terms."""
    matrix = _SparseBlock(block, numeric)
    loss, slope, curvature = matrix.losses(weights, row_shares)
    values = matrix.values
    levels = matrix.levels
    weighted_values = matrix.values * curvature[:, None]
    gradient = matrix.transposed_times(slope, len(weights))
    # Terms after the first `head` accumulate in an overflow row and column, which are dropped from the result.
    indices = np.minimum(levels, head)[:, :, None]
    width = head + 1
    hessian = _sum_by_index(
        indices * width + indices.swapaxes(1, 2), curvature[:, None, None], width**2
    ).reshape(width, width)
    cross_terms = _sum_by_index(
        indices * numeric + np.arange(numeric),
        weighted_values[:, None, :],
        width * numeric,
    ).reshape(width, numeric)
    hessian[:, :numeric] = cross_terms
    hessian[:numeric, :] = cross_terms.T
    hessian[:numeric, :numeric] = values.T @ weighted_values
    diagonal = _sum_by_index(levels, curvature[:, None], len(weights))
    return np.r_[loss.sum(), gradient, diagonal, hessian[:head, :head].ravel()]


def _unpack_derivatives(
    packed: np.ndarray, indices: np.ndarray, head: int
) -> Derivatives:
    """Extract the derivatives for one variant's terms from the flat array."""
    gradient, diagonal = packed[1 : -(head**2)].reshape(2, -1)
    hessian = packed[-(head**2) :].reshape(head, head)
    head_indices = indices[indices < head]
    return Derivatives(
        packed[0],
        gradient[indices],
        hessian[np.ix_(head_indices, head_indices)],
        diagonal[indices[indices >= head]],
    )


def _propose_step(
    times_hessian: Callable, weights: np.ndarray, here: Derivatives
) -> tuple[np.ndarray, float]:
    """Return the next step and its expected decrease in loss."""
    # Warm-start weights can be far worse than zeros. The loss is convex, so shrinking them is guaranteed to reduce it.
    if here.loss > 2 * _LOSS_AT_ZERO:
        return (
            weights * (_LOSS_AT_ZERO / here.loss / 2 - 1),
            here.loss - 1.5 * _LOSS_AT_ZERO,
        )
    head = len(here.hessian)
    diagonal = np.r_[here.hessian.diagonal(), here.diagonal]

    def apply_damped_hessian(vector: np.ndarray) -> np.ndarray:
        # A pass over the data is only needed if the Hessian is not fully materialised.
        product = (
            times_hessian(weights, vector)
            if len(vector) > head
            else here.hessian @ vector
        )
        return product + _DAMPING * diagonal * vector

    def precondition(vector: np.ndarray) -> np.ndarray:
        tail = vector[head:] / np.maximum(here.diagonal, np.finfo(float).tiny)
        return np.r_[-newton_step(vector[:head], here.hessian, _DAMPING), tail]

    step = conjugate_gradients(apply_damped_hessian, -here.gradient, precondition)
    return step, -here.gradient @ step / 2
