"""Tests for the batched solver, cross-validation folds, hyperparameter search and end-to-end studies."""

from dataclasses import replace
from datetime import date

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import make_labelled_data, records, read_table_records
from visitcast.columns import LABEL, PREDICTORS
from visitcast.learning import linear, tuning
from visitcast.learning.folds import (
    SamplingStrategy,
    make_stratified_folds,
    make_resampled_folds,
)
from visitcast.learning.labelled import Labelled
from visitcast.learning.linear import FitSpec, TrainingSet
from visitcast.learning.losses import squared_hinge_loss
from visitcast.operators.scoring import score
from visitcast.plans import searching, study
from visitcast.queries import selection as queries
from visitcast.sources.tables import read_table

RUN_DATE = date(2021, 7, 10)


def load_predictors(spark, data_dir):
    return Labelled.of(read_table(spark, data_dir, "training_rows"), PREDICTORS)


def test_all_grid_fits_satisfy_optimality_conditions(spark, data_dir, monkeypatch):
    monkeypatch.setattr(linear, "_PASS_CELLS", 50 * 23**2)
    folds = make_stratified_folds(load_predictors(spark, data_dir))
    specs = [
        params.problem(PREDICTORS, folds, folds.whole, None)
        for params in tuning.PARAM_GRID
    ]
    with folds.training_set() as training_set:
        fits = training_set.fit(specs)

    inputs, labels = brute_force.design(read_table_records(data_dir, "training_rows"))
    for spec, fit in zip(specs, fits, strict=True):
        weights = np.array(list(fit.weights.values()))
        errors = brute_force.sigmoid(fit.intercept + inputs @ weights) - labels
        errors *= np.take(spec.stratum_weights, labels.astype(int))
        gradient = inputs.T @ errors + spec.l2 * weights + spec.l1 * np.sign(weights)
        assert abs(errors.sum()) < 1e-6
        assert (np.abs(gradient) <= np.where(weights == 0, spec.l1, 0) + 1e-4).all()
    assert any(0.0 in fit.weights.values() for fit in fits)


@pytest.mark.parametrize(("penalty", "mixing"), [("l2", 0.0), ("l1", 1.0)])
def test_solver_matches_spark_ml(spark, penalty, mixing):
    a, b, noise = np.random.default_rng(0).normal(size=(3, 300))
    data = make_labelled_data(
        spark, (a + noise > 1).astype(int), a=a, b=b, ab=a + b / 2
    )
    with TrainingSet(data.rows, data.summaries) as training_set:
        [fit] = training_set.fit([FitSpec(data.features, **{penalty: 6.0})])
    estimator = LogisticRegression(
        labelCol=LABEL,
        regParam=6 / 300,
        elasticNetParam=mixing,
        standardization=False,
        tol=1e-12,
    )
    model = estimator.fit(
        VectorAssembler(inputCols=data.features, outputCol="features").transform(
            data.rows
        )
    )
    assert [fit.intercept, *fit.weights.values()] == pytest.approx(
        [model.intercept, *model.coefficients], abs=1e-4
    )


def test_svm_fit_satisfies_optimality_conditions(spark, awkward_dir):
    data = load_predictors(spark, awkward_dir)
    with TrainingSet(data.rows, data.summaries) as training_set:
        [fit] = training_set.fit([FitSpec(PREDICTORS, l2=1.0)], squared_hinge_loss)
    inputs, labels = brute_force.design(
        read_table_records(awkward_dir, "training_rows")
    )
    weights = np.array(list(fit.weights.values()))
    signs = 2 * labels - 1
    neg_gradient = (
        2 * signs * np.maximum(1 - signs * (fit.intercept + inputs @ weights), 0)
    )
    np.testing.assert_allclose(
        [neg_gradient.sum(), *(inputs.T @ neg_gradient)], [0, *weights], atol=1e-6
    )


def test_cv_scores_match_per_fold_reference_fits(spark, sample_dir):
    folds = make_stratified_folds(load_predictors(spark, sample_dir))
    param_grid = [
        tuning.Hyperparameters("l2", -1, 25),
        tuning.Hyperparameters("l2", 2, 65),
    ]
    trials, _ = tuning.grid_search(folds, {"all": PREDICTORS}, [], param_grid)

    rows = records(folds.rows)
    (inputs, labels), fold_ids = (
        brute_force.design(rows),
        brute_force.column(rows, "stratum") // 2,
    )
    inputs = brute_force.add_intercept(inputs)
    for trial in trials:
        weights = np.abs(labels - trial.setting.weight0_percent / 100)
        l2 = np.r_[0, np.full(22, 10.0**-trial.setting.c_exponent)]
        scores = []
        for is_val in (fold_ids == fold for fold in range(5)):
            preds = (
                inputs[is_val]
                @ brute_force.logistic(
                    inputs[~is_val], labels[~is_val], weights[~is_val], l2
                )
                > 0
            )
            tp = labels[is_val] @ preds
            positives = labels[is_val].sum()
            scores.append(
                [2 * tp / (preds.sum() + positives), tp / positives, tp / preds.sum()]
            )
        assert list(trial.scores.values()) == pytest.approx(
            np.mean(scores, axis=0), abs=0.004
        )


def test_fold_fits_are_optimal_at_scale_and_ignore_validation_rows(spark, sample_dir):
    folds, param_grid = make_stratified_folds(load_predictors(spark, sample_dir)), [
        tuning.Hyperparameters("l2", c, 25) for c in (-1, 2)
    ]
    folds = replace(folds, data=replace(folds.data, class_sizes=(10**11, 10**10)))

    def fit_first_fold(folds):
        with folds.training_set() as training_set:
            results = tuning.fit_folds(
                training_set, folds, [0, 1], {"all": PREDICTORS}, param_grid
            )
        return np.array(
            [[fit.intercept, *fit.weights.values()] for fit, _ in results.values()]
        )

    fits = fit_first_fold(folds)
    train_rows = [row for row in records(folds.rows) if row["stratum"] > 1]
    inputs, labels = brute_force.design(train_rows)
    for params, fit in zip(param_grid, fits, strict=True):
        l2 = np.r_[0, np.full(22, 10.0**-params.c_exponent)]
        expected = brute_force.logistic(
            brute_force.add_intercept(inputs), labels, np.abs(labels - 0.25), l2
        )
        np.testing.assert_allclose(fit, expected, atol=2e-3)
    assert np.abs(fits[0] - fits[1]).max() > 0.1

    corrupted_df = folds.rows.withColumn(
        "count_hit", F.expr("if(stratum <= 1, 1e4 * stratum, count_hit)")
    )
    np.testing.assert_allclose(
        fit_first_fold(replace(folds, rows=corrupted_df)), fits, atol=1e-9
    )


def test_reports_unconverged_fits(spark, tiny_dir, monkeypatch, caplog):
    monkeypatch.setattr(linear, "_MAX_ITERATIONS", 1)
    folds = make_stratified_folds(load_predictors(spark, tiny_dir))
    [trial], _ = tuning.grid_search(
        folds, {"all": PREDICTORS}, [], tuning.PARAM_GRID[:1]
    )
    assert not trial.converged and "5 of 5 fits did not converge" in caplog.text


def test_cv_scores_approximate_in_sample_and_test_scores_on_large_dataset(
    spark, large_dir
):
    inputs, labels = brute_force.design(read_table_records(large_dir, "training_rows"))
    inputs = brute_force.add_intercept(inputs)
    for row in records(
        queries.grid_search_logistic(spark, large_dir).where(
            "penalty = 'l2' AND c_exponent = -1"
        )
    ):
        weights = np.abs(labels - row["weight0_percent"] / 100)
        preds = (
            inputs
            @ brute_force.logistic(inputs, labels, weights, np.r_[0, np.full(22, 10)])
            > 0
        )
        expected = (
            2 * (labels @ preds) / (preds.sum() + labels.sum()),
            labels @ preds / labels.sum(),
        )
        assert (row["mean_f1"], row["mean_recall"]) == pytest.approx(expected, abs=0.03)
    for row in records(queries.compare_feature_sets(spark, large_dir)):
        assert row[f"{row['tuned_for']}_score"] == pytest.approx(
            row["cv_score"], abs=0.08
        )


def test_search_results_are_saved_and_reloaded(spark, tiny_dir, tmp_path):
    data = load_predictors(spark, tiny_dir)
    searching.tune_hyperparameters(data, str(tmp_path), RUN_DATE)
    results = searching.TuningResults(spark, str(tmp_path))
    trials = records(results.trials())
    winners = records(results.winners())
    assert (
        len(
            {
                (row["penalty"], row["c_exponent"], row["weight0_percent"])
                for row in trials
            }
        )
        == len(trials)
        == 80
    )
    assert [model.name for model in results.models()] == [
        row["model_name"] for row in winners
    ]
    for winner in winners:
        [best_trial] = [row for row in trials if row[f"best_for_{winner['tuned_for']}"]]
        assert winner["cv_score"] == max(
            row[f"mean_{winner['tuned_for']}"] for row in trials
        )
        assert all(
            winner[name] == best_trial[name] for name in tuning.Hyperparameters._fields
        )
        assert (winner["run_date"], best_trial["rows_scored"]) == (RUN_DATE, data.size)


def test_resampling_meets_target_ratios_without_validation_leakage(spark):
    # Each positive row has its own one-hot feature, so a synthetic row identifies its two source rows.
    one_hot = np.vstack([np.eye(20), np.zeros((207, 20))])
    data = make_labelled_data(
        spark,
        one_hot.sum(axis=1).astype(int),
        **{f"mark_{i}": col for i, col in enumerate(one_hot.T)},
    )
    strategies = [
        SamplingStrategy(30, 70),
        SamplingStrategy(50, 60),
        SamplingStrategy(50, 50),
        SamplingStrategy(5, 8),
    ]
    folds_by_strategy = make_resampled_folds(data, strategies)
    rows = records(folds_by_strategy[strategies[0]].rows)
    (inputs, labels), strata = brute_force.design(
        rows, data.features
    ), brute_force.column(rows, "stratum").astype(int)

    for strategy, folds in folds_by_strategy.items():
        assert folds.held_out[:, strata].sum() == data.size
        empty_mask = np.zeros_like(folds.whole)
        for train_strata, val_strata in [
            *zip(folds.training, folds.held_out),
            (folds.whole, empty_mask),
        ]:
            is_train = train_strata[strata]
            is_val = val_strata[strata]
            assert (
                not (is_train & is_val).any()
                and not (
                    inputs[is_train].any(axis=0) & inputs[is_val].any(axis=0)
                ).any()
            )
            negatives = 207 - (labels[is_val] == 0).sum()
            positives = 20 - labels[is_val].sum()
            expected_positives = max(
                positives, negatives * strategy.over_percent // 100
            )
            assert labels[is_train].sum() == expected_positives
            assert (labels[is_train] == 0).sum() == min(
                negatives, expected_positives * 100 // strategy.under_percent
            )


def test_resampled_classifier_auc_is_close_to_logistic_baseline(spark, sample_dir):
    inputs, labels = brute_force.design(read_table_records(sample_dir, "training_rows"))
    in_sample_auc = brute_force.roc_auc(
        inputs @ brute_force.fit_ridge_weights(inputs, labels), labels
    )
    results = records(queries.tune_resampling_ratios(spark, sample_dir))
    assert [(row["over_percent"], row["under_percent"]) for row in results] == list(
        tuning.SAMPLING_STRATEGIES
    )
    assert [row["mean_auc"] for row in results if row["is_best"]] == [
        max(row["mean_auc"] for row in results)
    ]
    for row in results:
        assert row["mean_auc"] == pytest.approx(np.mean(row["fold_aucs"])) and row[
            "rows_scored"
        ] == len(labels)
        assert in_sample_auc - 0.04 < row["mean_auc"] < in_sample_auc + 0.01


def assert_test_metrics(metrics, scored_rows, threshold):
    probs = brute_force.column(scored_rows, "prob")
    labels = brute_force.column(scored_rows, LABEL)
    assert (metrics["test_rows"], metrics["test_positives"]) == (
        len(labels),
        labels.sum(),
    )
    assert (metrics["tp"], metrics["fp"]) == (
        labels @ (probs > threshold),
        (1 - labels) @ (probs > threshold),
    )
    assert metrics["roc_auc"] == pytest.approx(brute_force.roc_auc(probs, labels))
