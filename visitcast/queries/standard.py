"""Shared dates, settings and loaders for the predefined queries."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from visitcast.columns import PREDICTORS
from visitcast.learning.labelled import Labelled
from visitcast.model import Model
from visitcast.settings import Settings
from visitcast.sources.files import generate_run_path
from visitcast.sources.models import load_model
from visitcast.sources.tables import read_table, get_table_path

TODAY = date(2021, 7, 10)
YESTERDAY = TODAY - timedelta(1)
TRAINING_DATE = date(2021, 2, 1)
BACKTEST_DATE = date(2021, 5, 3)

PRODUCTION_MODEL = "m2020_all_features"


def build_run_settings(
    spark: SparkSession, data_dir: str, run_name: str, **choices: object
) -> Settings:
    """Build settings that read sessions from `data_dir` and write to a new run directory."""
    return Settings(
        get_table_path(data_dir, "web_sessions"),
        generate_run_path(spark, run_name),
        **choices
    )


def web_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "web_sessions")


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "training_rows")


def load_labelled_predictors(spark: SparkSession, data_dir: str) -> Labelled:
    return Labelled.of(training_rows(spark, data_dir), PREDICTORS)


def load_production_model(spark: SparkSession, data_dir: str) -> Model:
    return load_model(read_table(spark, data_dir, "model_terms"), PRODUCTION_MODEL)
