"""Tests comparing feature selection and significance statistics with reference implementations."""

import math

import numpy as np
import pytest

from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_labelled_data,
    records,
    read_table_records,
)
from visitcast.columns import PREDICTORS
from visitcast.learning import inference, selection
from visitcast.learning.labelled import Labelled
from visitcast.plans import study
from visitcast.queries import selection as queries
from visitcast.sources.tables import read_table


def index_by_feature(df):
    return {row["feature"]: row for row in records(df)}


def make_signal_and_noise(size=400):
    """Return an informative feature, an uninformative feature and binary labels."""
    signal, noise, label_noise = np.random.default_rng(0).normal(size=(3, size))
    return signal, noise, (signal + label_noise > 0).astype(int)


def f_survival(f_score, dof):
    """Return the upper-tail probability of F(1, dof) by integrating the Student's t density."""
    t = np.linspace(0, 30, 600_001) + math.sqrt(f_score)
    log_scale = (
        math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2) - math.log(dof * math.pi) / 2
    )
    return 2 * np.trapezoid(
        np.exp(log_scale - (dof + 1) / 2 * np.log1p(t * t / dof)), t
    )


def test_anova_scores(spark, data_dir):
    inputs, labels = brute_force.design(read_table_records(data_dir, "training_rows"))
    r_squared = np.array([np.corrcoef(x, labels)[0, 1] ** 2 for x in inputs.T])
    f_scores = r_squared / (1 - r_squared) * (len(labels) - 2)
    actual = index_by_feature(queries.anova_k_best(spark, data_dir))
    for name, f_score in zip(PREDICTORS, f_scores):
        assert actual[name]["f_score"] == pytest.approx(f_score, rel=1e-8)
        assert actual[name]["p_value"] == pytest.approx(
            f_survival(f_score, len(labels) - 2), rel=1e-6, abs=0
        )
        assert actual[name]["importance"] == pytest.approx(
            -math.log(actual[name]["p_value"])
        )
        assert actual[name]["selected"] == (f_score >= np.sort(f_scores)[-10])


def test_anova_handles_p_value_underflow_and_constant_features(spark):
    signal, noise, labels = make_signal_and_noise()
    features = {
        "useful": signal,
        "leak": labels + noise / 1e3,
        "label_copy": labels,
        "flat": [0.1] * 399 + [None],
    }
    actual = index_by_feature(
        selection.compute_anova_scores(
            make_labelled_data(spark, labels, **features), keep=3
        )
    )
    assert actual["leak"]["p_value"] == 0
    assert actual["leak"]["importance"] == pytest.approx(
        actual["useful"]["importance"] + 10
    )
    for name in ("label_copy", "flat"):
        assert list(actual[name].values()) == [name, None, None, None, False]


def test_anova_with_equal_class_means(spark):
    [row] = selection.compute_anova_scores(
        make_labelled_data(spark, [0, 0, 1, 1], same=[1, 3, 1, 3])
    ).collect()
    assert tuple(row) == ("same", 0, 1, 0, True)


def test_balanced_logistic_weights(spark, data_dir, many_tasks):
    inputs, labels = brute_force.design(read_table_records(data_dir, "training_rows"))
    weights = brute_force.fit_ridge_weights(
        inputs, labels, brute_force.balanced_weights(labels)
    )
    actual = index_by_feature(queries.logit_weight_importance(spark, data_dir))
    assert [actual[name]["coefficient"] for name in PREDICTORS] == pytest.approx(
        weights, rel=1e-7
    )
    assert [actual[name]["selected"] for name in PREDICTORS] == list(
        np.abs(weights) >= np.abs(weights).mean()
    )


def test_features_are_eliminated_weakest_first(spark, data_dir):
    removed = brute_force.elimination_order(
        *brute_force.design(read_table_records(data_dir, "training_rows")),
        PREDICTORS,
        15,
    )
    rankings = {name: 8 - index for index, name in enumerate(removed)}
    expected = [
        {"feature": f, "selected": f not in removed, "ranking": rankings.get(f, 1)}
        for f in PREDICTORS
    ]
    assert_same_rows(queries.recursive_feature_elimination(spark, data_dir), expected)


def test_tied_features_are_eliminated_in_name_order(spark):
    signal, noise, labels = make_signal_and_noise()
    data = make_labelled_data(
        spark, labels, e=signal, d=noise, c=noise, b=0 * signal, a=0 * signal + 5
    )
    assert [row.ranking for row in selection.eliminate_features(data, keep=1)[0]] == [
        1,
        2,
        3,
        4,
        5,
    ]


def test_full_and_reduced_regression_tables_match_reference(spark, data_dir):
    inputs, labels = brute_force.design(read_table_records(data_dir, "training_rows"))
    names, expected = np.array(PREDICTORS), []
    for stage in ("full", "reduced"):
        table = brute_force.regression_table(inputs, labels)
        expected += [
            dict(
                zip(
                    inference.Coefficient._fields,
                    (stage, name, *stats, stats[3] < 0.05),
                )
            )
            for name, stats in zip(names.tolist(), table.tolist())
        ]
        names, inputs = names[table[:, 3] < 0.05], inputs[:, table[:, 3] < 0.05]
    assert_same_rows(
        queries.logit_significance(spark, data_dir), expected, tolerance=1e-7
    )


@pytest.mark.parametrize(
    "flaw", ["copy", "zero", "separating", "separating a few", "separating together"]
)
def test_estimates_are_null_without_unique_finite_mle(spark, flaw):
    signal, _, labels = make_signal_and_noise()
    quasi_separator = labels * (np.arange(len(labels)) < 9)
    degenerate_features = {
        "copy": 2 * signal,
        "zero": 0 * signal,
        "separating": labels - 0.5,
        "separating a few": quasi_separator,
        "separating together": signal + quasi_separator,
    }
    data = make_labelled_data(
        spark, labels, useful=signal, flawed=degenerate_features[flaw]
    )
    table, model = inference.fit_significance_stages(data, data.features)
    assert table == [inference.Coefficient("full", name) for name in data.features]
    assert model is None


def test_single_outlier_is_not_treated_as_separation(spark):
    signal, noise, labels = make_signal_and_noise()
    signal[labels.argmax()] = 1e7
    table, _ = inference.fit_significance_stages(
        make_labelled_data(spark, labels, a=signal, b=noise), ["a", "b"]
    )
    expected = brute_force.regression_table(np.column_stack([signal, noise]), labels)
    np.testing.assert_allclose(
        [row[2:5] for row in table[:2]], expected[:, :3], rtol=1e-6
    )


@pytest.mark.parametrize(("robots", "size"), [(2, 1e8), (4, 1e8), (2, 1e9), (4, 1e9)])
def test_estimates_stay_accurate_with_outliers_in_many_columns(spark, robots, size):
    rng = np.random.default_rng(robots)
    inputs = rng.lognormal(size=(400, 8))
    labels = (inputs @ rng.normal(0, 0.3, 8) > rng.logistic(size=400)).astype(int)
    inputs[:robots, :6], labels[:robots] = (
        size * rng.uniform(0.5, 1, (robots, 6)),
        np.arange(robots) % 2,
    )
    data = make_labelled_data(
        spark, labels, **{f"x{index}": values for index, values in enumerate(inputs.T)}
    )
    table, _ = inference.fit_significance_stages(data, data.features)
    step, std_errors = brute_force.precise_newton_step(
        inputs, labels, [row.coefficient for row in table[:8]]
    )
    assert np.abs(step / std_errors).max() < 1e-6
    np.testing.assert_allclose(
        [row.std_error for row in table[:8]], std_errors, rtol=1e-4
    )


def test_two_group_fit_summary_matches_closed_form(spark):
    labels = [1] * 10 + [0] * 40 + [1] * 25 + [0] * 25
    data = make_labelled_data(
        spark, labels, first=[1] * 50 + [0] * 50, second=[0] * 50 + [1] * 50
    )
    first, second, reduced = inference.summarise_fits(data, data.features)
    loglik = 10 * math.log(0.2) + 40 * math.log(0.8) + 50 * math.log(0.5)
    null_loglik = 35 * math.log(0.35) + 65 * math.log(0.65)
    half_width = 1.959964 / math.sqrt(8)
    ci = (math.log(0.25) - half_width, math.log(0.25) + half_width)
    p_value = math.erfc(math.sqrt(loglik - null_loglik))
    assert first[2:10] == pytest.approx(
        (*ci, 100, 1, 98, loglik, null_loglik, 1 - loglik / null_loglik)
    )
    assert first[10:] == pytest.approx(
        (
            2 * (loglik - null_loglik),
            p_value,
            4 - 2 * loglik,
            2 * math.log(100) - 2 * loglik,
        )
    )
    assert second[4:] == first[4:] and (
        reduced.stage,
        reduced.df_model,
        reduced.lr_p_value,
    ) == ("reduced", 0, None)


@pytest.mark.parametrize(
    ("statistic", "freedom"),
    [(3.841459, 1), (5.991465, 2), (18.307038, 10), (32.670573, 21)],
)
def test_chi_squared_survival_at_five_percent_critical_values(statistic, freedom):
    assert inference.chi_squared_survival(statistic, freedom) == pytest.approx(
        0.05, abs=1e-7
    )
    assert (
        inference.chi_squared_survival(-1, freedom),
        inference.chi_squared_survival(5_000, freedom),
    ) == (1, 0)


def test_reduced_model_is_fitted_on_training_split_only(spark, sample_dir, tmp_path):
    actual = records(
        study.fit_reduced_model(
            read_table(spark, sample_dir, "training_rows"), PREDICTORS, str(tmp_path)
        )
    )
    train_rows = [row for row in actual if row["split_name"] == "train"]
    removed = brute_force.elimination_order(
        *brute_force.design(train_rows), PREDICTORS, 15
    )
    selected = [name for name in PREDICTORS if name not in removed]
    full_table = brute_force.regression_table(*brute_force.design(train_rows, selected))
    selected = [name for name, stats in zip(selected, full_table) if stats[3] < 0.05]
    weights = brute_force.logistic(*brute_force.design(train_rows, selected))
    expected = brute_force.sigmoid(
        brute_force.design(actual, selected, means_from=train_rows)[0] @ weights
    )

    np.testing.assert_allclose(brute_force.column(actual, "prob"), expected, atol=1e-8)
    assert [row["predicted_has_converted"] for row in actual] == list(expected > 0.3)
    assert spark.read.parquet(f"{tmp_path}/coefficients").where(
        "stage = 'reduced'"
    ).count() == len(selected)
    [accuracy] = (
        spark.read.parquet(f"{tmp_path}/test_report")
        .where("report_line = 'accuracy'")
        .collect()
    )
    assert accuracy.support == len(actual) - len(train_rows)


def test_reduced_model_predicts_one_half_without_significant_predictors(
    spark, tmp_path
):
    data = make_labelled_data(spark, [0, 1] * 100, useless=[1, 1, 2, 2] * 50)
    assert {
        row.prob
        for row in study.fit_reduced_model(
            data.rows, data.features, str(tmp_path)
        ).collect()
    } == {0.5}


def test_tree_importances_detect_signal_regardless_of_partitioning(spark, sample_dir):
    actual = index_by_feature(queries.tree_importance(spark, sample_dir))
    assert sum(row["importance"] for row in actual.values()) == pytest.approx(1)
    assert all(0 <= row["importance_std"] <= 0.5 for row in actual.values())
    assert all(
        row["selected"] == (row["importance"] >= 1 / 22) for row in actual.values()
    )
    assert (
        actual["create_account"]["importance"]
        > 5 * actual["totals_newvisits"]["importance"]
    )

    repartitioned = Labelled.of(
        read_table(spark, sample_dir, "training_rows").repartition(3), PREDICTORS
    )
    assert_same_rows(
        [row._asdict() for row in selection.tree_importances(repartitioned)],
        list(actual.values()),
    )


def test_tree_importances_do_not_depend_on_default_parallelism(spark, monkeypatch):
    signal, noise, labels = make_signal_and_noise(45_000)
    data = make_labelled_data(spark, labels, useful=signal, useless=noise)
    results = []
    for parallelism in (2, 4):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", parallelism)
        results.append(selection.tree_importances(data, trees=5, depth=3))
    assert results[0] == results[1]


def test_tree_importances_detect_signal_when_positives_are_always_the_minority(spark):
    flag, noise, chance = np.random.default_rng(0).random((3, 3_000)) < [
        [0.3],
        [0.5],
        [0.15],
    ]
    data = make_labelled_data(
        spark,
        (flag & chance).astype(int),
        flag=1.0 * flag,
        useless=1.0 * noise,
        flat=0.0 * flag,
    )
    flag, noise, constant = selection.tree_importances(data)
    assert flag.importance > 0.6 > noise.importance > constant.importance == 0


def test_tree_importance_is_zero_when_no_split_is_possible(spark):
    data = make_labelled_data(spark, [0, 1] * 10, flat=[3] * 20)
    assert selection.tree_importances(data) == [("flat", 0, 0, False)]
