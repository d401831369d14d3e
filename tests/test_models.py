"""Tests for conversion model training, persistence and scoring."""

import math
from dataclasses import replace
from datetime import date

import numpy as np
import pytest

from tests import brute_force
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    make_df,
    make_labelled_data,
    records,
    stopped_at_commit,
    read_table_records,
)
from visitcast.columns import LABEL
from visitcast.learning import conversion
from visitcast.learning.conversion import fit_conversion_models
from visitcast.learning.inputs import ModelInputs
from visitcast.model import Model, Term
from visitcast.operators import scoring
from visitcast.plans.backtesting import train_and_choose_threshold
from visitcast.plans.training import Trainer
from visitcast.queries import models as queries
from visitcast.sources.models import ModelStore, ModelUnavailableError, load_models
from visitcast.sources.schemas import FEATURE_ROWS_SCHEMA
from visitcast.sources.tables import filter_by_day, read_table

FEBRUARY, MARCH, APRIL = (date(2021, month, 1) for month in (2, 3, 4))


def fill(data_dir, target_date):
    return [
        row
        for row in read_table_records(data_dir, "training_rows")
        if row["target_date"] == target_date
    ]


def compute_reference_loss(rows, inputs=ModelInputs()):
    """Return the weighted mean log loss of a dense, fully converged fit."""
    numeric, labels = brute_force.design(rows, inputs.numeric)
    indicators = [
        [tag in (row["products_array"] or "") for row in rows]
        for tag in inputs.product_tags
    ]
    for name in inputs.categories:
        indicators += [
            [row[name] == value for row in rows]
            for value in {row[name] for row in rows}
        ]
    matrix = brute_force.add_intercept(np.column_stack([numeric, *indicators]))
    weights = brute_force.balanced_weights(labels)
    return brute_force.log_loss(
        matrix @ brute_force.logistic(matrix, labels, weights), labels, weights
    ) / len(rows)


def compute_weighted_log_loss(scored_rows):
    probs = brute_force.column(scored_rows, "prob")
    labels = brute_force.column(scored_rows, LABEL)
    return -np.mean(
        brute_force.balanced_weights(labels)
        * np.log(np.where(labels == 1, probs, 1 - probs))
    )


@pytest.mark.parametrize(
    "hessian_size", [conversion.HESSIAN_SIZE, 50], ids=["full Hessian", "long tail"]
)
def test_training_converges_to_reference_loss(
    spark, data_dir, many_tasks, monkeypatch, hessian_size
):
    monkeypatch.setattr(conversion, "HESSIAN_SIZE", hessian_size)
    monkeypatch.setattr(scoring, "INLINE_LOOKUP_LIMIT", hessian_size // 5)
    train_rows = fill(data_dir, FEBRUARY)
    scored_rows = records(queries.train_conversion_model(spark, data_dir))
    assert sorted(row["clientid"] for row in scored_rows) == sorted(
        row["clientid"] for row in train_rows
    )
    assert compute_weighted_log_loss(scored_rows) == pytest.approx(
        compute_reference_loss(train_rows), abs=0.005
    )


def test_preconditioner_size_does_not_affect_loss_with_high_cardinality_features(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    first = rng.integers(1_000, size=30_000)
    second = np.where(rng.random(30_000) < 0.7, first, rng.integers(1_000, size=30_000))
    labels = rng.normal(size=1_000)[first] - rng.normal(size=1_000)[
        second
    ] > rng.logistic(size=30_000)
    train_df = make_labelled_data(
        spark, labels.astype(int), first=first, second=second
    ).rows
    inputs = ModelInputs().available_in([])
    losses = []
    for hessian_size in (100, 2_001):
        monkeypatch.setattr(conversion, "HESSIAN_SIZE", hessian_size)
        [fit_result] = fit_conversion_models(
            train_df, {"model": replace(inputs, categories=("first", "second"))}
        )
        assert len(fit_result.model.terms) == 2_001 and fit_result.iterations < 12
        losses.append(fit_result.final_loss)
    assert losses[0] == pytest.approx(losses[1], abs=2e-4)


@pytest.mark.parametrize("folder", ["tiny_dir", "sample_dir"])
def test_monthly_retraining_warm_starts_from_previous_model(
    spark, request, tmp_path, folder
):
    data_dir = request.getfixturevalue(folder)
    trainer = Trainer(
        read_table(spark, data_dir, "training_rows"), ModelStore(spark, str(tmp_path))
    )
    runs, previous_model = records(trainer.retrain_monthly()), None
    assert [run["is_current"] for run in runs] == [False, False, True]
    assert trainer.store.load().name == "prop_model_20210401_20210501_monthly"
    for run in runs:
        month_df = filter_by_day(trainer.rows, run["target_date"])
        model = trainer.store.load(run["model_name"])
        assert (run["previous_model"], run["warm_start"]) == (
            previous_model and previous_model.name,
            previous_model is not None,
        )
        assert run["final_loss"] == pytest.approx(
            compute_weighted_log_loss(records(scoring.score(month_df, model)))
        )
        assert run["final_loss"] == pytest.approx(
            compute_reference_loss(fill(data_dir, run["target_date"])), abs=0.005
        )
        assert run["final_loss"] < run["start_loss"] and 0 < run["iterations"] <= 50
        if previous_model is None:
            assert run["start_loss"] == pytest.approx(math.log(2))
        elif folder == "sample_dir":
            previous_weights = {
                term.input: term.weight for term in previous_model.terms
            }
            initial_model = Model(
                "start",
                [
                    replace(term, weight=previous_weights.get(term.input, 0.0))
                    for term in model.terms
                ],
            )
            assert run["start_loss"] == pytest.approx(
                compute_weighted_log_loss(
                    records(scoring.score(month_df, initial_model))
                )
            )
        previous_model = model


def test_training_converges_despite_extreme_warm_start_weights_and_outlier(
    spark, awkward_dir
):
    rows = fill(awkward_dir, FEBRUARY)
    rows[0] |= {"count_hit": 10**6, "latest_visit_number": 10**6}
    extreme_model = Model(
        "before",
        [
            Term("intercept", weight=-9e4),
            Term("scaled", "latest_visit_number", weight=3e3),
        ],
    )
    [fit_result] = fit_conversion_models(
        make_df(spark, rows, FEATURE_ROWS_SCHEMA),
        {"after": ModelInputs()},
        previous=extreme_model,
    )
    assert fit_result.start_loss > 1_000 and fit_result.iterations < 20
    assert fit_result.final_loss == pytest.approx(
        compute_reference_loss(rows), abs=0.005
    )


def test_retraining_resumes_after_interruption_and_can_start_from_scratch(
    spark, awkward_dir, tmp_path
):
    train_df = read_table(spark, awkward_dir, "training_rows")
    store = ModelStore(spark, str(tmp_path))
    through_march_df = train_df.where(f"target_date <= '{MARCH}'")
    with stopped_at_commit(4):
        Trainer(through_march_df, store).retrain_monthly()
    assert store.load().name == "prop_model_20210201_20210303_monthly"

    Trainer(through_march_df, store).retrain_monthly()
    runs = (
        Trainer(train_df, store)
        .retrain_monthly(from_scratch=True)
        .select("target_date", "warm_start")
        .collect()
    )
    assert runs == [(FEBRUARY, False), (MARCH, True), (APRIL, False)]

    mtimes_before = get_file_mtimes(tmp_path)
    assert Trainer(train_df, store).retrain_monthly().count() == 3
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_model_variants_measure_contribution_of_custom_flags(spark, sample_dir):
    metrics_by_variant = {
        metrics["variant"]: metrics
        for metrics in records(queries.train_model_variants(spark, sample_dir))
    }
    backtest_rows = [
        row
        for row in read_table_records(sample_dir, "prediction_rows")
        if row["target_date"] == date(2021, 5, 3)
    ]
    variants = {
        "all_features": ["create_account", "clicks_join"],
        "no_create_account": ["clicks_join"],
        "no_custom_dimensions": [],
    }
    assert sorted(metrics_by_variant) == list(variants)
    for variant, metrics in metrics_by_variant.items():
        reference_loss = compute_reference_loss(
            fill(sample_dir, FEBRUARY), ModelInputs().with_custom(variants[variant])
        )
        assert metrics["model_name"] == f"prop_model_20210201_20210303_{variant}"
        assert metrics["train_loss"] == pytest.approx(reference_loss, abs=0.001)
        assert (
            metrics["tp"] + metrics["fp"] + metrics["fn"] + metrics["tn"]
            == metrics["test_rows"]
            == len(backtest_rows)
        )
        assert metrics["test_positives"] == sum(row[LABEL] for row in backtest_rows)
    assert (
        metrics_by_variant["all_features"]["roc_auc"]
        > metrics_by_variant["no_custom_dimensions"]["roc_auc"]
        > 0.6
    )


def test_threshold_is_selected_on_training_data_and_persisted(spark, tmp_path):
    # The predicted probability is just under 0.2 for keen=0 and just under 0.75 for keen=1.
    train_df = make_labelled_data(
        spark, [0, 0, 0, 0, 1, 0, 1, 1, 1], keen=[0] * 5 + [1] * 4
    ).rows
    backtest_df = make_labelled_data(spark, [1, 1, 0, 1], keen=[0, 0, 1, 1]).rows
    store = ModelStore(spark, f"{tmp_path}/models")
    inputs = ModelInputs().available_in([])
    trainer = Trainer(
        train_df,
        store,
        inputs=inputs,
        custom_variables=["keen"],
        class_weights=(1, 0.98),
    )
    report = records(
        train_and_choose_threshold(trainer, FEBRUARY, backtest_df, str(tmp_path))
    )

    metric_columns = (
        "threshold_percent",
        "records",
        "positives",
        "tp",
        "fp",
        "f1_score",
        "roc_auc",
    )
    chosen_metrics = {
        row["dataset"]: [row[name] for name in metric_columns]
        for row in report
        if row["is_chosen"]
    }
    assert chosen_metrics["training"] == pytest.approx([20, 9, 4, 3, 1, 0.75, 0.775])
    assert chosen_metrics["backtest"] == pytest.approx([20, 4, 3, 1, 1, 0.4, 1 / 6])
    assert len(report) == 202 and store.threshold(store.load("conversions").name) == 0.2
    assert [
        spark.read.parquet(f"{tmp_path}/{name}").count()
        for name in ("scores", "roc_curves")
    ] == [13, 4]


def test_class_weights_scale_odds_and_rerun_overwrites_model(spark, tmp_path):
    train_df = make_labelled_data(spark, [0, 0, 0, 1]).rows.withColumnRenamed(
        LABEL, "bought"
    )
    trainer = Trainer(
        train_df,
        ModelStore(spark, str(tmp_path)),
        inputs=ModelInputs().available_in([]),
        label="bought",
    )
    for weights, expected in ((None, 0.5), ((1, 1), 0.25), ((0.1, 0.9), 0.75)):
        model = replace(trainer, class_weights=weights).train(FEBRUARY, "plain")
        assert scoring.score(train_df, model).first().prob == pytest.approx(
            expected, abs=0.01
        )
    assert trainer.store.names() == {"prop_model_20210201_20210303_plain"}
    assert list(trainer.store.registry()) == ["plain"]


@pytest.mark.parametrize("label", [2, None])
def test_rejects_non_binary_labels(spark, label):
    train_df = make_df(spark, [{LABEL: 0}, {LABEL: 1}, {LABEL: label}], f"{LABEL} long")
    with pytest.raises(ValueError, match="must be 0 or 1"):
        fit_conversion_models(train_df, {"model": ModelInputs().available_in([])})


def test_model_store_round_trip(spark, awkward_dir, tmp_path):
    invalid_name_model, model = load_models(
        read_table(spark, awkward_dir, "model_terms")
    )
    store = ModelStore(spark, str(tmp_path))
    with pytest.raises(ModelUnavailableError):
        store.load()
    with pytest.raises(ModelUnavailableError):
        store.register({"current": {"model_name": model.name}})
    with pytest.raises(ValueError, match="folder names"):
        store.save(invalid_name_model)
    store.save(model)
    assert store.load(model.name) == model


def test_joined_and_inlined_vocabulary_lookups_produce_same_scores(
    spark, awkward_dir, monkeypatch
):
    features_df = read_table(spark, awkward_dir, "prediction_rows")
    models = load_models(read_table(spark, awkward_dir, "model_terms"))
    inlined_scores = scoring.score_with_models(features_df, models)
    monkeypatch.setattr(scoring, "INLINE_LOOKUP_LIMIT", 0)
    assert_same_rows(scoring.score_with_models(features_df, models), inlined_scores)


def test_extreme_inputs_score_0_or_1(spark):
    df = make_df(
        spark,
        [{"x": 1e308, "y": 9e307}, {"x": -1e308}, {"x": 1e6}],
        "x double, y double",
    )
    model = Model(
        "steep",
        [
            Term("scaled", "x", spread=0.1, weight=3.0),
            Term("scaled", "y", spread=0.1, weight=-2.0),
        ],
    )
    assert [row.prob for row in scoring.score(df, model).collect()] == [1.0, 0.0, 1.0]
