"""Run a grid search and save its trials and best models."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from visitcast.learning.folds import Folds, make_stratified_folds
from visitcast.learning.labelled import Labelled
from visitcast.learning.tuning import (
    TUNING_METRICS,
    Trial,
    BestModel,
    get_best_trial,
    grid_search,
)
from visitcast.model import Model
from visitcast.sources.models import ModelStore
from visitcast.sources.tables import overwrite_table, create_local_df

_HYPERPARAM_SCHEMA = "penalty string, c_exponent int, weight0_percent int"


class TuningResults:
    """Saved grid search results: all `trials`, the best trial per objective (`winners`) and their refitted `models`."""

    _SCORES = ", ".join(
        f"mean_{metric} double, best_for_{metric} boolean" for metric in TUNING_METRICS
    )
    _TRIALS = f"feature_set string, {_HYPERPARAM_SCHEMA}, rows_scored bigint, {_SCORES}, converged boolean, run_date date"
    _WINNERS = (
        f"model_name string, feature_set string, tuned_for string, features array<string>, {_HYPERPARAM_SCHEMA}, "
        "cv_score double, run_date date"
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self.store = ModelStore(spark, f"{path}/models")

    def save(
        self,
        trials: Sequence[Trial],
        best_models: Sequence[BestModel],
        rows_scored: int,
        run_date: date,
    ) -> None:
        feature_sets = {trial.feature_set for trial in trials}
        best_trials = {
            (name, metric): get_best_trial(trials, name, metric)
            for name in feature_sets
            for metric in TUNING_METRICS
        }

        def trial_to_row(trial: Trial) -> tuple:
            scores = (
                (trial.scores[metric], trial is best_trials[trial.feature_set, metric])
                for metric in TUNING_METRICS
            )
            return (
                trial.feature_set,
                *trial.setting,
                rows_scored,
                *chain(*scores),
                trial.converged,
                run_date,
            )

        def best_model_to_row(best_model: BestModel) -> tuple:
            trial = best_model.trial
            metric = best_model.tuned_for
            model = best_model.model
            identifiers = (model.name, trial.feature_set, metric)
            return (
                *identifiers,
                model.input_columns,
                *trial.setting,
                trial.scores[metric],
                run_date,
            )

        if best_models:
            self.store.save(*(best_model.model for best_model in best_models))
        self._write(map(trial_to_row, trials), self._TRIALS, "trials")
        self._write(map(best_model_to_row, best_models), self._WINNERS, "winners")

    def trials(self) -> DataFrame:
        return self.spark.read.schema(self._TRIALS).parquet(f"{self.path}/trials")

    def winners(self) -> DataFrame:
        return self.spark.read.schema(self._WINNERS).parquet(f"{self.path}/winners")

    def models(self) -> list[Model]:
        return self.store.load_all([row.model_name for row in self.winners().collect()])

    def _write(self, rows: Iterable[tuple], schema: str, subdir: str) -> None:
        overwrite_table(
            create_local_df(self.spark, rows, schema).coalesce(1),
            f"{self.path}/{subdir}",
        )


def tune_hyperparameters(
    data: Labelled, path: str, run_date: date, metrics: Sequence[str] = ("f1", "recall")
) -> TuningResults:
    """Cross-validate the hyperparameter grid on all features, and save the trials and refitted best model per metric."""
    objectives = [("all", metric) for metric in metrics]
    return search_and_store(
        make_stratified_folds(data), {"all": data.features}, objectives, path, run_date
    )


def search_and_store(
    folds: Folds,
    feature_sets: Mapping[str, Sequence[str]],
    objectives: Sequence[tuple[str, str]],
    path: str,
    run_date: date,
) -> TuningResults:
    """Run `grid_search` and overwrite the results at `path`."""
    results = TuningResults(folds.rows.sparkSession, path)
    results.save(
        *grid_search(folds, feature_sets, objectives), folds.data.size, run_date
    )
    return results
