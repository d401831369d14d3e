"""Evaluate and compare candidate models using their holdout scores."""

from pyspark.sql import DataFrame, SparkSession

from visitcast.operators import evaluation
from visitcast.sources.tables import read_table

CHOSEN_THRESHOLD = 0.58


def compare_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute F1, precision, recall and accuracy at a 0.5 threshold, plus the exact ROC AUC."""
    return evaluation.compute_model_metrics(_scores(spark, data_dir)).selectExpr(
        "model_name",
        "records",
        "f1_score",
        "precision_score",
        "recall_score",
        "accuracy",
        "roc_auc",
    )


def roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all points on each model's ROC curve."""
    return evaluation.roc_curves(_scores(spark, data_dir))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC AUC in a single pass."""
    return evaluation.approximate_roc_auc(_scores(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, with averages, at the chosen threshold."""
    return evaluation.classification_report(_scores(spark, data_dir), CHOSEN_THRESHOLD)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix at the chosen threshold, as counts and normalised by true class."""
    return evaluation.confusion_matrix(_scores(spark, data_dir), CHOSEN_THRESHOLD)


def threshold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary metrics at the chosen threshold, rounded to three decimal places."""
    return evaluation.threshold_summary(_scores(spark, data_dir), CHOSEN_THRESHOLD)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics at thresholds in steps of 0.01, for threshold selection."""
    return evaluation.threshold_sweep(_scores(spark, data_dir))


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holdout_scores")
