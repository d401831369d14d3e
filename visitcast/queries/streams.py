"""Streaming queries. Each processes the files currently in the data directory, then returns its output table."""

from pyspark.sql import DataFrame, SparkSession

from visitcast.queries.standard import load_production_model
from visitcast.settings import Settings
from visitcast.sources.files import generate_run_path
from visitcast.sources.tables import read_table, get_table_path
from visitcast.streaming import jobs


def stream_daily_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily counts of rows, visitors, visits and converters."""
    source = jobs.FileStreamSource(get_table_path(data_dir, "web_sessions"))
    return jobs.track_daily_cohorts(
        spark, source, generate_run_path(spark, "daily-cohorts")
    ).result()


def stream_visitor_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each visitor's label, interaction count and first conversion point."""
    source = jobs.FileStreamSource(get_table_path(data_dir, "web_sessions"))
    return jobs.track_visitor_labels(
        spark, source, generate_run_path(spark, "visitor-labels")
    ).result()


def stream_merge_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per visit, deduplicating redelivered rows and merging visits split at midnight."""
    source = jobs.FileStreamSource(get_table_path(data_dir, "web_sessions"))
    return jobs.track_visits(spark, source, generate_run_path(spark, "visits")).result()


def stream_score_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming feature rows with the production model, excluding known customers."""
    return jobs.start_scoring_stream(
        spark,
        jobs.FileStreamSource(get_table_path(data_dir, "prediction_rows")),
        generate_run_path(spark, "streamed-results"),
        load_production_model(spark, data_dir),
        Settings.audience_threshold,
        read_table(spark, data_dir, "crm_users"),
    ).result()


def stream_current_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visitor's score and bin from their latest scoring date."""
    source = jobs.FileStreamSource(get_table_path(data_dir, "daily_results"))
    return jobs.track_audience(
        spark, source, generate_run_path(spark, "audience")
    ).result()
