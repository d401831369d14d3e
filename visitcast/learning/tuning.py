"""Cross-validated tuning of logistic regression hyperparameters and over-/undersampling strategies."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product
from statistics import fmean
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitcast.functions.sql import literal_list, quoted
from visitcast.learning.folds import Folds, SamplingStrategy, make_resampled_folds
from visitcast.learning.labelled import Labelled
from visitcast.learning.linear import LinearFit, FitSpec, TrainingSet
from visitcast.learning.losses import squared_hinge_loss
from visitcast.model import Model
from visitcast.operators.batches import vectors_to_matrix
from visitcast.operators.evaluation import SCORES_PER_TASK, compute_model_metrics
from visitcast.operators.ranking import task_count
from visitcast.sources.tables import create_local_df

TUNING_METRICS = ("f1", "recall", "precision")

# Convergence tolerance on the total loss, independent of row count: about a thousandth of a standard error.
_TOLERANCE = 1e-6


class Hyperparameters(NamedTuple):
    """Penalty type ('l1' or 'l2'), inverse regularisation strength 10^c_exponent, and non-converter class weight."""

    penalty: str
    c_exponent: int
    weight0_percent: int

    def problem(
        self,
        features: Sequence[str],
        folds: Folds,
        mask: np.ndarray,
        warm_start: LinearFit | None,
    ) -> FitSpec:
        weight0 = self.weight0_percent / 100
        reg_strength = 10.0**-self.c_exponent
        weights = np.where(folds.labels == 0, weight0, 1 - weight0) * mask
        return FitSpec(
            features, weights, start=warm_start, **{self.penalty: reg_strength}
        )


PARAM_GRID = tuple(
    map(Hyperparameters._make, product(("l1", "l2"), range(-1, 3), range(5, 100, 10)))
)
SAMPLING_STRATEGIES = tuple(
    map(SamplingStrategy._make, product((30, 40, 50), (70, 60, 50)))
)


@dataclass(frozen=True)
class Trial:
    """Hyperparameters evaluated on a feature set, with the mean held-out score for each of `TUNING_METRICS`."""

    feature_set: str
    setting: Hyperparameters
    scores: Mapping[str, float]
    converged: bool = True


@dataclass(frozen=True)
class BestModel:
    """The best trial for a metric, refitted on the full dataset."""

    trial: Trial
    tuned_for: str
    model: Model


def grid_search(
    folds: Folds,
    feature_sets: Mapping[str, Sequence[str]],
    objectives: Sequence[tuple[str, str]],
    param_grid: Sequence[Hyperparameters] = PARAM_GRID,
) -> tuple[list[Trial], list[BestModel]]:
    """Search the grid on every feature set, and refit the best trial for each (feature set, metric) objective.

    All fits share their passes over the data. Undefined scores are 0, and single-class data gives no best models.
    """
    candidates = list(product(feature_sets, param_grid))
    if not folds.can_train(folds.whole):
        return [
            Trial(*candidate, dict.fromkeys(TUNING_METRICS, 0.0))
            for candidate in candidates
        ], []

    with folds.training_set() as dataset:
        fold_ids = [
            fold for fold, mask in enumerate(folds.training) if folds.can_train(mask)
        ]
        fits = fit_folds(dataset, folds, fold_ids, feature_sets, param_grid)
        scores = _compute_mean_cv_scores(
            dataset,
            folds,
            fold_ids,
            [fit for fold_fits in fits.values() for fit in fold_fits],
            len(candidates),
        )
        trials = [
            Trial(
                *candidate,
                candidate_scores,
                all(fit.descent.converged for fit in fits[candidate]),
            )
            for candidate, candidate_scores in zip(candidates, scores)
        ]

        def build_refit_spec(trial: Trial) -> FitSpec:
            warm_start = next(iter(fits[trial.feature_set, trial.setting]), None)
            return trial.setting.problem(
                feature_sets[trial.feature_set], folds, folds.whole, warm_start
            )

        best_trials = [get_best_trial(trials, *objective) for objective in objectives]
        refits = dataset.fit([build_refit_spec(trial) for trial in best_trials])
        best_models = [
            BestModel(trial, metric, dataset.model(f"{name}_{metric}", fit))
            for (name, metric), trial, fit in zip(objectives, best_trials, refits)
        ]
    return trials, best_models


def fit_folds(
    dataset: TrainingSet,
    folds: Folds,
    fold_ids: Sequence[int],
    feature_sets: Mapping[str, Sequence[str]],
    param_grid: Sequence[Hyperparameters],
) -> dict[tuple[str, Hyperparameters], list[LinearFit]]:
    """Fit every combination of feature set and hyperparameters on the training split of each given fold.

    Penalties change the weights only slightly, so warm-starting from a preliminary fit saves most of the expensive
    passes. Each fold has its own warm starts, so its held-out rows never leak into training.
    """

    def fit_batch(
        keys: Sequence[tuple], warm_starts: Mapping[tuple, LinearFit]
    ) -> dict[tuple, LinearFit]:
        specs = []
        for name, setting, fold in keys:
            warm_start = warm_starts.get((name, _get_warm_start_params(setting), fold))
            specs.append(
                setting.problem(
                    feature_sets[name], folds, folds.training[fold], warm_start
                )
            )
        return dict(zip(keys, dataset.fit(specs, tolerance=_TOLERANCE)))

    warm_starts = fit_batch(
        list(
            product(
                feature_sets,
                sorted(set(map(_get_warm_start_params, param_grid))),
                fold_ids,
            )
        ),
        {},
    )
    fits = fit_batch(list(product(feature_sets, param_grid, fold_ids)), warm_starts)
    return {
        candidate: [fits[*candidate, fold] for fold in fold_ids]
        for candidate in product(feature_sets, param_grid)
    }


def get_best_trial(trials: Sequence[Trial], feature_set: str, metric: str) -> Trial:
    """Return the feature set's highest-scoring trial, taking the first in case of a tie."""
    return max(
        (trial for trial in trials if trial.feature_set == feature_set),
        key=lambda t: t.scores[metric],
    )


def _get_warm_start_params(setting: Hyperparameters) -> Hyperparameters:
    return Hyperparameters("l2", 0, setting.weight0_percent)


def _compute_mean_cv_scores(
    dataset: TrainingSet,
    folds: Folds,
    fold_ids: Sequence[int],
    fits: Sequence[LinearFit],
    num_candidates: int,
) -> list[dict[str, float]]:
    """Compute each candidate's mean held-out scores from its fits on the given folds."""
    num_strata = len(folds.labels)
    positives = dataset.count_calls(fits, num_strata) if fits else np.zeros(0)
    held_out = folds.held_out[fold_ids]
    positives = positives.reshape(num_candidates, len(fold_ids), num_strata) * held_out
    true_pos = positives @ folds.labels
    pred_pos = positives.sum(axis=2)
    actual_pos = (held_out * folds.sizes) @ folds.labels
    fold_scores = {
        "f1": 2 * true_pos / np.maximum(pred_pos + actual_pos, 1),
        "recall": true_pos / np.maximum(actual_pos, 1),
        "precision": true_pos / np.maximum(pred_pos, 1),
    }
    means = {
        metric: fold_scores[metric].sum(axis=1) / len(folds.held_out)
        for metric in TUNING_METRICS
    }
    return [
        {metric: float(values[index]) for metric, values in means.items()}
        for index in range(num_candidates)
    ]


def tune_resampling(
    data: Labelled,
    strategies: Sequence[SamplingStrategy] = SAMPLING_STRATEGIES,
    num_folds: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Compute the cross-validated ROC AUC of a linear SVC for each sampling strategy, and flag the best."""
    return compare_sampling_strategies(
        make_resampled_folds(data, strategies, num_folds, seed)
    )


def compare_sampling_strategies(
    folds_by_strategy: Mapping[SamplingStrategy, Folds],
) -> DataFrame:
    """Build the `tune_resampling` report from folds that are already resampled."""
    strategies = list(folds_by_strategy)
    shared_folds = next(iter(folds_by_strategy.values()))
    specs = {
        (strategy, fold): FitSpec(shared_folds.data.features, mask, l2=1.0)
        for strategy, folds in folds_by_strategy.items()
        for fold, mask in enumerate(folds.training)
        if folds.can_train(mask)
    }
    aucs = {}
    if specs:
        with shared_folds.training_set() as dataset:
            fits = dict(
                zip(
                    specs,
                    dataset.fit(list(specs.values()), squared_hinge_loss, _TOLERANCE),
                )
            )
        aucs = _compute_held_out_aucs(shared_folds, fits)

    fold_aucs = {
        s: [aucs.get((s, fold)) for fold in range(len(shared_folds.training))]
        for s in strategies
    }
    valid_aucs = {
        s: [auc for auc in values if auc is not None] for s, values in fold_aucs.items()
    }
    mean_aucs = {s: fmean(values) for s, values in valid_aucs.items() if values}
    best_strategy = max(mean_aucs, key=mean_aucs.get, default=strategies[0])
    return create_local_df(
        shared_folds.rows.sparkSession,
        [
            (
                *s,
                shared_folds.data.size,
                fold_aucs[s],
                mean_aucs.get(s),
                s == best_strategy,
            )
            for s in strategies
        ],
        "over_percent int, under_percent int, rows_scored long, fold_aucs array<double>, mean_auc double, "
        "is_best boolean",
    )


def _compute_held_out_aucs(
    folds: Folds, fits: Mapping[tuple[SamplingStrategy, int], LinearFit]
) -> dict[tuple[SamplingStrategy, int], float | None]:
    """Compute the exact ROC AUC of each (strategy, fold) fit on that fold's held-out rows."""
    fits_by_stratum = ", ".join(
        f"array({literal_list(index for index, (_, fold) in enumerate(fits) if is_held_out[fold])})::array<int>"
        for is_held_out in folds.held_out.T
    )
    # Omit the intercept, since it does not affect the ranking of a fit's scores.
    weights = np.array(
        [[fit.weights[name] for name in folds.data.features] for fit in fits.values()]
    )
    scoring_mask = folds.held_out[[fold for _, fold in fits]].T

    @F.arrow_udf("array<double>")
    def compute_margins(strata: pa.Array, vectors: pa.Array) -> pa.Array:
        row_idx, fit_idx = scoring_mask[strata.to_numpy()].nonzero()
        offsets = np.searchsorted(row_idx, np.arange(len(strata) + 1)).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets,
            (vectors_to_matrix(vectors)[row_idx] * weights[fit_idx]).sum(axis=1),
        )

    # Every strategy scores every row, so size the partitions by the row count after the explode.
    num_scores = sum(int(folds.sizes @ folds.held_out[fold]) for _, fold in fits)
    num_partitions = task_count(folds.rows.sparkSession, num_scores, SCORES_PER_TASK)
    held_out_df = folds.rows.where(
        f"stratum IN ({literal_list(np.flatnonzero(folds.held_out.any(axis=0)))})"
    )
    vector = F.array(*map(quoted, folds.data.features)).cast("array<double>")
    margins_df = held_out_df.repartition(
        num_partitions, F.monotonically_increasing_id()
    ).withColumn("_margins", compute_margins("stratum", vector))
    exploded_df = margins_df.selectExpr(
        "*", f"posexplode(array({fits_by_stratum})[stratum]) AS (_place, fit)"
    )
    scored_df = exploded_df.selectExpr(
        "fit", quoted(folds.data.label), "_margins[_place] AS prob"
    )
    aucs = dict(
        compute_model_metrics(scored_df, by="fit", label=folds.data.label)
        .select("fit", "roc_auc")
        .collect()
    )
    return {key: aucs.get(index) for index, key in enumerate(fits)}
