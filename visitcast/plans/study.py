"""Modeling experiments that tune models on a feature table and evaluate them on a held-out test set.

All learned parameters, from means to thresholds, are fitted on the training set only.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from visitcast.columns import LABEL, ROW_KEYS
from visitcast.functions.metrics import CONFUSION_COUNTS
from visitcast.functions.scores import predict_label
from visitcast.functions.sql import literal, literal_list, quoted
from visitcast.learning.folds import (
    SamplingStrategy,
    make_stratified_folds,
    make_resampled_folds,
)
from visitcast.learning.inference import Coefficient, fit_significance_stages
from visitcast.learning.labelled import Labelled
from visitcast.learning.selection import (
    SelectorVotes,
    combine_selectors,
    eliminate_features,
    selected,
)
from visitcast.learning.tuning import SAMPLING_STRATEGIES, compare_sampling_strategies
from visitcast.model import Model
from visitcast.operators import evaluation, sampling
from visitcast.operators.design import DesignOptions, fit_design
from visitcast.operators.scoring import score, score_with_models
from visitcast.plans.preparing import save_design_rules
from visitcast.plans.searching import search_and_store
from visitcast.sources.tables import (
    materialise,
    overwrite_table,
    create_report_df,
    create_local_df,
)

# The (feature set, metric) pairs to optimize. Recall is prioritized because false negatives (missed converters) cost the most.
TUNING_OBJECTIVES = (
    ("logit", "f1"),
    ("logit", "recall"),
    ("union", "recall"),
    ("all", "recall"),
)

_TEST_METRICS = ("f1_score", "precision_score", "recall_score", "accuracy")


def compare_feature_sets(
    df: DataFrame,
    predictors: Sequence[str],
    path: str,
    run_date: date,
    label: str = LABEL,
) -> DataFrame:
    """Tune on the logit-selected features, the union of selections and all predictors, then test the best models."""
    train_df, test_df = _materialize_train_test(
        sampling.stratified_split(df, label=label), [*ROW_KEYS, *predictors, label]
    )
    data = Labelled.of(train_df, predictors, label)
    results = search_and_store(
        make_stratified_folds(data),
        _build_feature_sets(combine_selectors(data)),
        TUNING_OBJECTIVES,
        path,
        run_date,
    )
    return _with_test_metrics(
        results.winners(),
        _score_test_set(test_df, results.models(), path, label),
        0.5,
        label,
    )


def run_study(
    df: DataFrame,
    path: str,
    run_date: date,
    options: DesignOptions = DesignOptions(),
    sampling_strategies: Sequence[SamplingStrategy] = SAMPLING_STRATEGIES,
    label: str = LABEL,
) -> DataFrame:
    """Split, preprocess, resample, select features, tune, select thresholds and compare the best models.

    The split is grouped by visitor, so no visitor is in both sets. The training set is resampled with the best of
    `sampling_strategies` by cross-validation. Resampling shifts the probabilities, so each model's threshold maximizes
    F1 on the original training rows, and the model with the highest such F1 is flagged `is_chosen`. The preprocessing
    rules, sampling comparison, selector votes, trials, models, threshold sweep and report are saved under `path`.
    """
    spark = df.sparkSession
    split_df = sampling.random_split(df)
    rules = fit_design(split_df.where("split_name = 'train'"), options)
    save_design_rules(spark, rules, path)
    design_matrix_df = rules.apply(split_df, [*ROW_KEYS, label, "split_name"])
    train_df, test_df = _materialize_train_test(
        design_matrix_df, [*ROW_KEYS, *rules.column_names, label]
    )

    data = Labelled.of(train_df, rules.column_names, label)
    if data.has_both_classes and data.features:
        folds_by_strategy = make_resampled_folds(data, sampling_strategies)
        best_strategy = (
            overwrite_table(
                compare_sampling_strategies(folds_by_strategy).coalesce(1),
                f"{path}/mixes",
            )
            .where("is_best")
            .first()
        )
        folds = folds_by_strategy[
            SamplingStrategy(best_strategy.over_percent, best_strategy.under_percent)
        ]
        resampled_df = folds.rows.where(
            f"stratum IN ({literal_list(folds.whole.nonzero()[0])})"
        )
        votes = combine_selectors(Labelled.of(resampled_df, data.features, label))
    else:
        folds, votes = make_stratified_folds(data), []
    overwrite_table(
        create_report_df(spark, votes, SelectorVotes).coalesce(1), f"{path}/votes"
    )
    results = search_and_store(
        folds, _build_feature_sets(votes), TUNING_OBJECTIVES, path, run_date
    )

    models = results.models()
    sweep_df = overwrite_table(
        evaluation.threshold_sweep(score_with_models(train_df, models), label=label),
        f"{path}/sweep",
    )
    best_rows = sorted(
        sweep_df.where("is_best").collect(),
        key=lambda row: (-row.f1_score, row.model_name),
    )
    thresholds = {row.model_name: row.threshold_percent / 100 for row in best_rows}
    thresholds_df = create_local_df(
        spark,
        [
            (
                row.model_name,
                thresholds[row.model_name],
                row.f1_score,
                row is best_rows[0],
            )
            for row in best_rows
        ],
        "model_name string, threshold double, train_f1 double, is_chosen boolean",
    )
    best_models_df = results.winners().join(thresholds_df, "model_name")
    report_df = _with_test_metrics(
        best_models_df, _score_test_set(test_df, models, path, label), thresholds, label
    )
    return overwrite_table(report_df, f"{path}/report")


def evaluate_rfe_model(
    df: DataFrame, predictors: Sequence[str], num_features: int = 15, label: str = LABEL
) -> DataFrame:
    """Run recursive feature elimination (RFE) and return the final model's classification report on the test set."""
    split_df = sampling.random_split(df)
    data = Labelled.of(split_df.where("split_name = 'train'"), predictors, label)
    _, model = eliminate_features(data, num_features)
    scored_df = score_with_models(
        split_df.where("split_name = 'test'"), [model] if model else []
    )
    return evaluation.classification_report(scored_df, 0.5, label=label)


def fit_reduced_model(
    df: DataFrame,
    predictors: Sequence[str],
    path: str,
    num_features: int = 15,
    threshold: float = 0.3,
    label: str = LABEL,
) -> DataFrame:
    """Select `num_features` predictors with RFE, refit on the significant ones, and classify every row.

    Saves both stages' `coefficients` and the `test_report`. Returns the rows with `split_name`, `prob`
    and the predicted label. `prob` is null if a stage has no unique, finite maximum likelihood estimate.
    """
    split_df = sampling.random_split(df)
    data = Labelled.of(split_df.where("split_name = 'train'"), predictors, label)
    rfe_results, _ = eliminate_features(data, num_features)
    coefficients, model = fit_significance_stages(data, selected(rfe_results))
    overwrite_table(
        create_report_df(df.sparkSession, coefficients, Coefficient).coalesce(1),
        f"{path}/coefficients",
    )

    scored_df = (
        score(split_df, model)
        if model
        else split_df.selectExpr("*", "double(NULL) AS prob")
    )
    test_df = scored_df.where("split_name = 'test'").fillna(0.0, "prob")
    overwrite_table(
        evaluation.classification_report(test_df, threshold, "split_name", label),
        f"{path}/test_report",
    )
    return scored_df.selectExpr(
        "*", f"{predict_label('prob', threshold)} AS {quoted(f'predicted_{label}')}"
    )


def _materialize_train_test(
    split_df: DataFrame, columns: Sequence[str]
) -> list[DataFrame]:
    """Return the training and test sets, materialized once because every downstream step reads them."""
    materialized_df = materialise(
        split_df.selectExpr("split_name", *map(quoted, columns))
    )
    return [
        materialized_df.where(f"split_name = {literal(split_name)}").drop("split_name")
        for split_name in ("train", "test")
    ]


def _build_feature_sets(votes: Sequence[SelectorVotes]) -> dict[str, list[str]]:
    return {
        "logit": selected(votes, "by_logit"),
        "union": selected(votes, "in_union"),
        "all": [row.feature for row in votes],
    }


def _score_test_set(
    test_df: DataFrame, models: Sequence[Model], path: str, label: str
) -> DataFrame:
    """Score the test set with each model and save the scores for the curves and reports in `operators.evaluation`."""
    scores_df = score_with_models(test_df, models).selectExpr(
        "clientid", "model_name", "prob", quoted(label)
    )
    return overwrite_table(scores_df, f"{path}/test_scores")


def _with_test_metrics(
    best_models_df: DataFrame,
    scored_df: DataFrame,
    threshold: evaluation.Threshold,
    label: str,
) -> DataFrame:
    return (
        best_models_df.join(
            evaluation.compute_model_metrics(scored_df, threshold, label=label),
            "model_name",
            "left",
        )
        .fillna(0, ["records", *CONFUSION_COUNTS, *_TEST_METRICS])
        .selectExpr(
            *(
                name
                for name in best_models_df.columns
                if name not in ("model_name", "run_date")
            ),
            "records AS test_rows",
            "tp + fn AS test_positives",
            *CONFUSION_COUNTS,
            *_TEST_METRICS,
            "roc_auc",
        )
    )
