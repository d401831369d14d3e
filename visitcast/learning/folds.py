"""Cross-validation folds with optional resampling, represented as masks over the strata of one DataFrame."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from visitcast.columns import ROW_KEYS
from visitcast.functions.draws import draw
from visitcast.functions.sql import literal_list, quoted
from visitcast.learning.labelled import Labelled
from visitcast.learning.linear import TrainingSet
from visitcast.operators.oversampling import (
    converter_points,
    feature_columns,
    synthesise,
)
from visitcast.operators.sampling import cut_points, deal, equal_parts
from visitcast.sources.tables import materialise

# Repartition below this many rows per core: there are too few input files to keep all cores busy with hundreds of fits.
_ROWS_PER_CORE = 2_000_000


class SamplingStrategy(NamedTuple):
    """Oversample positives to `over_percent` of negatives, then undersample negatives until the ratio is `under_percent`."""

    over_percent: int
    under_percent: int

    def quotas(self, negatives: int, positives: int) -> tuple[int, int]:
        """Return the number of positives to synthesise and the number of negatives to retain."""
        num_synthetic = max(negatives * self.over_percent // 100 - positives, 0)
        return num_synthetic, min(
            negatives, (positives + num_synthetic) * 100 // self.under_percent
        )


@dataclass(frozen=True)
class Folds:
    """A DataFrame with a `stratum` column, plus the training and validation masks for each fold.

    `labels` and `sizes` have one entry per stratum. `training` and `held_out` have one mask per fold.
    `whole` is the training mask to use when nothing is held out.
    """

    data: Labelled
    rows: DataFrame
    labels: np.ndarray
    sizes: np.ndarray
    training: np.ndarray
    held_out: np.ndarray
    whole: np.ndarray

    def can_train(self, mask: np.ndarray) -> bool:
        """Return whether the selected strata contain rows of both classes."""
        return len(set(self.labels[mask & (self.sizes > 0)])) == 2

    def training_set(self) -> TrainingSet:
        num_cores = self.rows.sparkSession.sparkContext.defaultParallelism
        df = (
            self.rows.repartition(num_cores)
            if self.sizes.sum() < num_cores * _ROWS_PER_CORE
            else self.rows
        )
        return TrainingSet(df, self.data.summaries, self.data.label, "stratum")


def make_stratified_folds(data: Labelled, num_folds: int = 5, seed: int = 0) -> Folds:
    """Build stratified folds without resampling."""
    stratum_expr = f"int(part * 2 + {quoted(data.label)})"
    df = _assign_folds(data, num_folds, seed).selectExpr(
        *_model_columns(data), f"{stratum_expr} AS stratum"
    )
    fold, labels = np.indices((num_folds, 2)).reshape(2, -1)
    held_out = fold == np.arange(num_folds)[:, None]
    return Folds(
        data,
        df,
        labels,
        _compute_fold_sizes(data, num_folds).ravel(),
        ~held_out,
        held_out,
        whole=fold >= 0,
    )


def make_resampled_folds(
    data: Labelled,
    strategies: Sequence[SamplingStrategy],
    num_folds: int = 5,
    seed: int = 0,
) -> dict[SamplingStrategy, Folds]:
    """Build the same stratified folds for each sampling strategy, resampling only the training splits.

    Each training split is a *pool* with its own nearest neighbours, so held-out rows cannot leak into synthetic
    ones. An extra pool contains all rows. Strategies share one DataFrame: each selects a prefix of a pool's
    synthetic positives and a prefix of its randomly ordered negatives.
    """
    label = quoted(data.label)
    assigned_df = materialise(_assign_folds(data, num_folds, seed))
    assigned_df = assigned_df.selectExpr(
        "*", f"{draw(seed, 'thinning', 'draw')} AS thinning"
    )
    explode_pools_expr = f"explode(array_remove(sequence(0, {num_folds}), part))"

    fold_sizes = _compute_fold_sizes(data, num_folds)
    pool_sizes = np.vstack(
        [fold_sizes.sum(axis=0) - fold_sizes, data.class_sizes]
    ).tolist()
    # Both arrays have one row per pool and one column per strategy.
    synthetic_counts, negative_counts = np.moveaxis(
        [[strategy.quotas(*sizes) for strategy in strategies] for sizes in pool_sizes],
        -1,
        0,
    )
    negatives_df = assigned_df.where(f"{label} = 0").selectExpr(
        f"{explode_pools_expr} AS stratum", "thinning AS draw"
    )
    cuts = cut_points(
        negatives_df,
        lambda sizes: {pool: negative_counts[pool].tolist() for pool in sizes},
    )
    max_draws = np.array(
        [cuts.get(pool, [-1] * len(strategies)) for pool in range(num_folds + 1)]
    )
    strata = _ResampledStrata(
        num_folds, np.unique(max_draws), np.unique(synthetic_counts)
    )

    points = converter_points(
        assigned_df, data.features, data.label, pool=explode_pools_expr
    )
    synthetic_df = synthesise(
        points, dict(enumerate(synthetic_counts.max(axis=1).tolist())), seed
    )
    combined_df = materialise(
        assigned_df.selectExpr(
            *_model_columns(data), f"{strata.of_real_row(label)} AS stratum"
        ).unionByName(
            synthetic_df.selectExpr(
                *feature_columns(data.features),
                f"1L AS {label}",
                f"{strata.of_synthetic} AS stratum",
            )
        )
    )
    counts = dict(combined_df.groupBy("stratum").count().collect())
    sizes = np.array([counts.get(stratum, 0) for stratum in range(len(strata.labels))])

    folds_by_strategy = {}
    for index, strategy in enumerate(strategies):
        *training_masks, full_mask = (
            strata.taken(pool, max_draws[pool, index], synthetic_counts[pool, index])
            for pool in range(num_folds + 1)
        )
        folds_by_strategy[strategy] = Folds(
            data,
            combined_df,
            strata.labels,
            sizes,
            np.array(training_masks),
            strata.held_out,
            full_mask,
        )
    return folds_by_strategy


class _ResampledStrata:
    """Assigns stratum IDs so that each pool and sampling strategy selects either all or none of a stratum.

    Rows are bucketed between adjacent cut points: negatives by their random undersampling value, and
    synthetic rows by their ID. Real strata come first, ordered by (bucket, fold, class), followed by
    synthetic strata, ordered by (bucket, pool).
    """

    def __init__(
        self, num_folds: int, max_draws: np.ndarray, max_ids: np.ndarray
    ) -> None:
        self._folds = num_folds
        self._last_draws = max_draws
        self._last_ids = max_ids
        self._real_stretch, self._fold, real_labels = np.indices(
            (len(max_draws) + 1, num_folds, 2)
        ).reshape(3, -1)
        self._synthetic_stretch, self._pool = np.indices(
            (len(max_ids), num_folds + 1)
        ).reshape(2, -1)
        self.labels = np.r_[real_labels, np.ones_like(self._pool)]
        self.held_out = (
            np.r_[self._fold, np.full_like(self._pool, -1)]
            == np.arange(num_folds)[:, None]
        )

    def of_real_row(self, label: str) -> str:
        bucket_expr = (
            f"if({label} = 0, {_count_cuts_below('thinning', self._last_draws)}, 0)"
        )
        return f"int(({bucket_expr} * {self._folds} + part) * 2 + {label})"

    @property
    def of_synthetic(self) -> str:
        return f"{len(self._fold)} + {_count_cuts_below('synthetic_id', self._last_ids)} * {self._folds + 1} + pool"

    def taken(self, pool: int, max_draw: int, max_id: int) -> np.ndarray:
        """Return a mask selecting a pool's positives, negatives up to `max_draw` and synthetic rows up to `max_id`."""
        real_mask = (self._fold != pool) & (
            self._real_stretch <= np.searchsorted(self._last_draws, max_draw)
        )
        synthetic_mask = (self._pool == pool) & (
            self._synthetic_stretch <= np.searchsorted(self._last_ids, max_id)
        )
        return np.r_[real_mask, synthetic_mask]


def _count_cuts_below(value_expr: str, cuts: np.ndarray) -> str:
    return f"size(filter(array({literal_list(cuts)}), cut -> cut < {value_expr}))"


def _assign_folds(data: Labelled, num_folds: int, seed: int) -> DataFrame:
    keys = [key for key in ROW_KEYS if key in data.rows.columns]
    return deal(
        data.filled.selectExpr(*keys, *_model_columns(data)),
        data.label,
        equal_parts(num_folds),
        seed,
    )


def _model_columns(data: Labelled) -> list[str]:
    return [quoted(name) for name in (*data.features, data.label)]


def _compute_fold_sizes(data: Labelled, num_folds: int) -> np.ndarray:
    """Derive the row count per fold and class from the fold assignment rule."""
    cuts = equal_parts(num_folds)(dict(enumerate(data.class_sizes)))
    return np.column_stack(
        [
            np.diff([0, *cuts[label], size])
            for label, size in enumerate(data.class_sizes)
        ]
    )
