"""Train and backtest the conversion model."""

from pyspark.sql import DataFrame, SparkSession

from visitcast.columns import LABEL
from visitcast.learning.inputs import ModelInputs
from visitcast.operators.features import ACCOUNT_FLAGS, FeatureRules
from visitcast.operators.scoring import score_with_models
from visitcast.plans import backtesting
from visitcast.plans.replaying import replay_schedule
from visitcast.plans.training import Trainer, build_leakage_variants
from visitcast.queries.standard import (
    BACKTEST_DATE,
    TODAY,
    TRAINING_DATE,
    build_run_settings,
    training_rows,
)
from visitcast.sources.files import generate_run_path
from visitcast.sources.models import ModelStore, load_models
from visitcast.sources.schemas import BEHAVIOUR_TYPES
from visitcast.sources.tables import filter_by_day, read_table


def train_conversion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model on the February partition, then score that partition with the reloaded model."""
    trainer = _create_trainer(spark, data_dir)
    model = trainer.train(TRAINING_DATE, "conversions")
    scored_df = score_with_models(
        filter_by_day(trainer.rows, TRAINING_DATE), [model] if model else []
    )
    return scored_df.selectExpr("clientid", LABEL, "prob")


def retrain_monthly_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train monthly models, warm-starting each from the previous month, and return the training history."""
    return _create_trainer(spark, data_dir).retrain_monthly()


def train_model_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare models with and without the suspect custom flags on the backtest partition to detect leakage."""
    trainer = _create_trainer(spark, data_dir)
    backtest_df = _read_backtest_rows(spark, data_dir)
    return backtesting.compare_variants(
        trainer, TRAINING_DATE, backtest_df, build_leakage_variants(list(ACCOUNT_FLAGS))
    )


def backtest_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each stored model on the backtest partition, write the scored rows and return the report."""
    models = load_models(read_table(spark, data_dir, "model_terms"))
    return backtesting.backtest(
        _read_backtest_rows(spark, data_dir),
        models,
        generate_run_path(spark, "evaluation"),
    ).report


def train_and_backtest_from_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model from raw sessions, and return its predictions for the following 60 days."""
    settings = build_run_settings(
        spark, data_dir, "train-and-backtest", rules=FeatureRules()
    )
    evaluation_df = backtesting.train_and_backtest(
        spark, settings, TRAINING_DATE, TODAY
    ).evaluation
    return evaluation_df.selectExpr("clientid", LABEL, "prob", f"predicted_{LABEL}")


def train_and_choose_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the February model and run a threshold sweep on the training and backtest partitions."""
    trainer = _create_trainer(spark, data_dir)
    backtest_df = _read_backtest_rows(spark, data_dir)
    return backtesting.train_and_choose_threshold(
        trainer, TRAINING_DATE, backtest_df, generate_run_path(spark, "thresholds")
    )


def replay_production_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each past day's visitors with the monthly model as of that day, using behaviour but no purchase data."""
    settings = build_run_settings(
        spark, data_dir, "replay", inputs=ModelInputs().available_in(BEHAVIOUR_TYPES)
    )
    return replay_schedule(spark, settings, TRAINING_DATE, TODAY)


def _create_trainer(spark: SparkSession, data_dir: str) -> Trainer:
    return Trainer(
        training_rows(spark, data_dir),
        ModelStore(spark, generate_run_path(spark, "models")),
    )


def _read_backtest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_by_day(read_table(spark, data_dir, "prediction_rows"), BACKTEST_DATE)
