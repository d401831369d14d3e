"""Build feature tables from raw sessions. Each query returns the rows as written."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from visitcast.operators.features import SERVING_RULES, FeatureRules
from visitcast.plans import filling
from visitcast.queries.standard import TODAY, TRAINING_DATE, build_run_settings

OWN_BRAND = "Velmoraq"
MONTHLY_DATES = tuple(date(2021, month, 1) for month in range(2, 7))


def fill_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the labelled feature table for the 90-day window starting on the training date."""
    settings = build_run_settings(
        spark, data_dir, "training-fill", rules=FeatureRules()
    )
    return filling.fill_training(spark, settings, TRAINING_DATE, TODAY)


def fill_backtest_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table for the 60 days after the training window, for out-of-time evaluation."""
    settings = build_run_settings(
        spark, data_dir, "backtest-fill", rules=FeatureRules()
    )
    return filling.fill_backtest(spark, settings, TRAINING_DATE, TODAY)


def fill_daily_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all features the production model requires for yesterday's and today's visitors."""
    return filling.write_daily_features(
        spark, build_run_settings(spark, data_dir, "daily-fill"), TODAY
    )


def fill_brand_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a training table whose flags and purchase history use only sessions that viewed the shop's own brand."""
    settings = build_run_settings(
        spark, data_dir, "brand-fill", rules=replace(SERVING_RULES, brand=OWN_BRAND)
    )
    return filling.fill_training(spark, settings, TRAINING_DATE, TODAY)


def backfill_monthly_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the 30-day training sets for February to June as partitions of one table."""
    settings = build_run_settings(spark, data_dir, "backfill", rules=FeatureRules())
    return filling.backfill(spark, settings, MONTHLY_DATES, TODAY)
