"""Backtest models on a later window with known labels."""

from collections.abc import Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from visitcast.columns import LABEL, ROW_KEYS
from visitcast.functions.metrics import CONFUSION_COUNTS, metric_exprs
from visitcast.functions.sql import literal, quoted
from visitcast.model import Model
from visitcast.operators.evaluation import (
    confusion_counts,
    roc_curves,
    compute_model_metrics,
    threshold_sweep,
)
from visitcast.operators.scoring import score_with_models, with_predictions
from visitcast.parallel import run_concurrently
from visitcast.plans.filling import fill_backtest, fill_training
from visitcast.plans.training import Trainer
from visitcast.settings import Settings
from visitcast.sources.models import ModelStore
from visitcast.sources.tables import filter_by_day, overwrite_table, create_local_df


class BacktestResult(NamedTuple):
    """The saved evaluation table and a report of its confusion counts and metrics, one row per model."""

    evaluation: DataFrame
    report: DataFrame


def backtest(
    df: DataFrame,
    models: Sequence[Model],
    path: str,
    threshold: float = 0.5,
    label: str = LABEL,
) -> BacktestResult:
    """Score `df` with each model, overwrite the evaluation table at `path`, and compute per-model metrics."""
    evaluation_df = overwrite_table(
        with_predictions(score_with_models(df, models), threshold, label), path
    )
    report_df = (
        create_local_df(
            df.sparkSession, [[model.name] for model in models], "model_name string"
        )
        .join(
            confusion_counts(evaluation_df, threshold, label=label),
            "model_name",
            "left",
        )
        .fillna(0, CONFUSION_COUNTS)
        .selectExpr(
            "model_name",
            *metric_exprs("records"),
            *CONFUSION_COUNTS,
            *metric_exprs("precision_score", "recall_score", "f1_score", "fpr", "mcc"),
        )
    )
    return BacktestResult(evaluation_df, report_df)


def compare_variants(
    trainer: Trainer,
    target_date: date,
    backtest_df: DataFrame,
    variants: Mapping[str, Sequence[str]],
    threshold: float = 0.5,
) -> DataFrame:
    """Train and register the model variants, and return each one's metrics on `backtest_df`."""
    training_results = trainer.train_variants(target_date, variants)
    summary_df = create_local_df(
        backtest_df.sparkSession,
        [
            (variant, result.model.name, result.rows, result.final_loss)
            for variant, result in training_results.items()
        ],
        "variant string, model_name string, train_rows bigint, train_loss double",
    )
    scored_df = score_with_models(
        backtest_df, trainer.store.load_all(list(training_results))
    )
    return (
        summary_df.join(
            compute_model_metrics(scored_df, threshold, label=trainer.label),
            "model_name",
            "left",
        )
        .fillna(0, ["records", *CONFUSION_COUNTS])
        .selectExpr(
            *summary_df.columns,
            "records AS test_rows",
            "tp + fn AS test_positives",
            *CONFUSION_COUNTS,
            "roc_auc",
        )
    )


def train_and_choose_threshold(
    trainer: Trainer,
    target_date: date,
    backtest_df: DataFrame,
    path: str,
    suffix: str = "conversions",
) -> DataFrame:
    """Train a model, select the threshold that maximizes training F1, and backtest every threshold.

    Returns one row per dataset and integer threshold percentage. The backtest data is not used for fitting or threshold
    selection. The threshold is registered with the model, and both datasets' `scores` and `roc_curves` are saved under `path`.
    """
    label = trainer.label
    training_results = trainer.train_variants(
        target_date, {suffix: trainer.custom_variables}
    )
    datasets = {
        "training": filter_by_day(trainer.rows, target_date),
        "backtest": backtest_df,
    }
    train_df, test_df = (
        df.selectExpr(f"{literal(name)} AS dataset", "*")
        for name, df in datasets.items()
    )
    scored_df = score_with_models(
        train_df.unionByName(test_df, allowMissingColumns=True),
        trainer.store.load_all(list(training_results)),
    )
    saved_scores_df = overwrite_table(
        scored_df.select("dataset", *ROW_KEYS, "model_name", "prob", quoted(label)),
        f"{path}/scores",
    )
    overwrite_table(roc_curves(saved_scores_df, "dataset", label), f"{path}/roc_curves")

    sweep_df = overwrite_table(
        threshold_sweep(saved_scores_df, "dataset", label), f"{path}/sweep"
    )
    best_threshold_percent = train_loss = None
    if training_results:
        best_threshold_percent = (
            sweep_df.where("is_best AND dataset = 'training'").first().threshold_percent
        )
        train_loss = training_results[suffix].final_loss
        trainer.store.register(
            {
                suffix: trainer.store.registry()[suffix]
                | {"threshold": best_threshold_percent / 100}
            }
        )
    auc_df = compute_model_metrics(saved_scores_df, by="dataset", label=label).select(
        "dataset", "roc_auc"
    )
    return sweep_df.join(auc_df, "dataset").selectExpr(
        "dataset",
        "threshold_percent",
        *metric_exprs("records"),
        "tp + fn AS positives",
        "* EXCEPT (dataset, threshold_percent, is_best)",
        f"double({literal(train_loss)}) AS train_loss",
        f"threshold_percent = {literal(best_threshold_percent)} AS is_chosen",
    )


def create_trainer(df: DataFrame, settings: Settings, target_days: int) -> Trainer:
    """Create a trainer backed by the shop's model store, using the standard input columns present in `df`."""
    return Trainer(
        df,
        ModelStore(df.sparkSession, settings.path(settings.tables.models)),
        target_days,
        settings.inputs.available_in(df.columns),
        settings.custom_variables,
        settings.label,
        settings.class_weights,
    )


def train_and_backtest(
    spark: SparkSession,
    settings: Settings,
    target_date: date,
    today: date,
    suffix: str = "conversions",
    threshold: float = 0.5,
) -> BacktestResult:
    """Build features from sessions, train and save a model, and backtest it on the following window.

    Both feature tables are reused if already materialized. The report is saved next to the evaluation table.
    """
    train_df, backtest_df = run_concurrently(
        spark,
        lambda build_fn: build_fn(spark, settings, target_date, today, reuse=True),
        [fill_training, fill_backtest],
    )
    model = create_trainer(train_df, settings, settings.training_days).train(
        target_date, suffix
    )
    path = settings.path(settings.tables.evaluation)
    evaluation_df, report_df = backtest(
        backtest_df, [model] if model else [], path, threshold, settings.label
    )
    return BacktestResult(evaluation_df, overwrite_table(report_df, f"{path}_report"))
