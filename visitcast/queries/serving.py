"""Daily scoring and audience exports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from visitcast.operators.audience import explode_class_scores
from visitcast.operators.identity import exclude_visitors
from visitcast.plans import serving
from visitcast.queries.standard import (
    PRODUCTION_MODEL,
    TODAY,
    YESTERDAY,
    load_production_model,
    build_run_settings,
)
from visitcast.settings import Settings
from visitcast.sources.files import generate_run_path
from visitcast.sources.tables import read_table, get_table_path

FIRST_PENDING_DAY = date(2021, 7, 3)


def exclude_crm_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter known CRM customers out of the prediction rows."""
    return exclude_visitors(
        read_table(spark, data_dir, "prediction_rows"),
        read_table(spark, data_dir, "crm_users"),
    )


def predict_daily_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score yesterday's feature rows with the production model and write them to the results table."""
    model = load_production_model(spark, data_dir)
    features_df = read_table(spark, data_dir, "prediction_rows")
    return serving.predict_day(
        features_df, model, YESTERDAY, generate_run_path(spark, "results")
    )


def daily_class_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the stored results to one row per prediction and class, for tools without array support."""
    return explode_class_scores(read_table(spark, data_dir, "daily_results"))


def bin_daily_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staging table with one score bin for each of yesterday's visitors."""
    return serving.stage_bins(
        read_table(spark, data_dir, "daily_results"),
        YESTERDAY,
        generate_run_path(spark, "staging"),
    )


def export_audience_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export today's audience membership flags to CSV and read the files back."""
    results_df = read_table(spark, data_dir, "daily_results")
    export_dir = generate_run_path(spark, "exports")
    return serving.export_day_audience(
        results_df, YESTERDAY, TODAY, export_dir, Settings.audience_threshold
    )


def export_destination_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export visitor score bins for each destination, excluding known customers, and read the files back."""
    return serving.export_day_uploads(
        read_table(spark, data_dir, "daily_results"),
        YESTERDAY,
        read_table(spark, data_dir, "upload_destinations"),
        generate_run_path(spark, "exports"),
        Settings.dimension,
        customers=read_table(spark, data_dir, "crm_users"),
    )


def serve_daily_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job from raw sessions to exports. Return each visitor's score, bin and decision."""
    return serving.run_daily_scoring(
        spark, _build_serving_settings(spark, data_dir), TODAY
    )


def exclude_crm_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job, excluding known customers across devices. Return each visitor's exclusion reason or score."""
    return serving.run_daily_scoring_with_reasons(
        spark, _build_serving_settings(spark, data_dir, sign_in_dimension=11), TODAY
    )


def catch_up_daily_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the scores and bins for all days pending after an outage."""
    model = load_production_model(spark, data_dir)
    features_df = read_table(spark, data_dir, "prediction_rows")
    return serving.catch_up(
        features_df, model, FIRST_PENDING_DAY, generate_run_path(spark, "daily-scores")
    )


def _build_serving_settings(
    spark: SparkSession, data_dir: str, **overrides: object
) -> Settings:
    return build_run_settings(
        spark,
        data_dir,
        "serving",
        model_name=PRODUCTION_MODEL,
        model_terms=get_table_path(data_dir, "model_terms"),
        exclude_users=True,
        crm_users=get_table_path(data_dir, "crm_users"),
        **overrides,
    )
