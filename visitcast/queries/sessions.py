"""Hit, visit and date-window queries on the raw session table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from visitcast.columns import LABEL
from visitcast.functions.hits import HAS_TRANSACTION, ON_SUCCESS_PAGE, any_of, is_event
from visitcast.operators import cohorts, event_timing, hits, identity, visitors
from visitcast.operators.features import ACCOUNT_FLAGS
from visitcast.operators.sessionize import sessionize
from visitcast.queries.standard import (
    BACKTEST_DATE,
    TODAY,
    TRAINING_DATE,
    YESTERDAY,
    web_sessions,
)
from visitcast.sources.files import generate_run_path
from visitcast.sources.tables import read_table, overwrite_table

WINDOW_REQUESTS = {
    "training": (TRAINING_DATE, 90),
    "backtest": (BACKTEST_DATE, 60),
    "daily": (YESTERDAY, 1),
    "overrun": (date(2021, 6, 20), 60),
    "future": (TODAY, 30),
}

SHOP_EVENTS = {
    **ACCOUNT_FLAGS,
    "scroll_track": is_event("scroll"),
    "video": is_event("video"),
}
SHOP_FLAGS = {
    **SHOP_EVENTS,
    "reached_success": ON_SUCCESS_PAGE,
    "any_conversion": any_of([ON_SUCCESS_PAGE, HAS_TRANSACTION]),
}


def check_run_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each requested window can be processed today, and report its shards, rows and visitors."""
    return cohorts.check_windows(web_sessions(spark, data_dir), WINDOW_REQUESTS, TODAY)


def approx_rolling_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cohort sizes for the daily, monthly and 90-day windows starting on each shard date."""
    return cohorts.estimate_rolling_cohorts(web_sessions(spark, data_dir))


def label_converted_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each visitor who has hits by whether any hit contains a transaction."""
    return hits.compute_visitor_flags(
        web_sessions(spark, data_dir), {LABEL: HAS_TRANSACTION}
    )


def build_custom_event_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute custom event flags per visitor, plus a broader conversion label that includes the success page."""
    return hits.compute_visitor_flags(web_sessions(spark, data_dir), SHOP_FLAGS)


def custom_event_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each custom event for leakage: whether it precedes a purchase by days or only co-occurs with it."""
    return event_timing.measure_event_leakage(
        web_sessions(spark, data_dir), SHOP_EVENTS
    )


def compute_days_since_account_creation(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Compute the days from account creation to each visitor's last pre-conversion visit."""
    account_age_df = event_timing.days_since_event(
        web_sessions(spark, data_dir), ACCOUNT_FLAGS["create_account"]
    )
    return account_age_df.withColumnsRenamed(
        {"event_visitid": "created_visitid", "days_since_event": "days_since_account"}
    )


def flatten_interactive_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode sessions to one row per timed interactive hit, with its session attributes."""
    return hits.explode_interactive_hits(web_sessions(spark, data_dir))


def find_first_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the visit and hit at which each visitor first reached the payment page."""
    return hits.find_first_conversions(web_sessions(spark, data_dir))


def interaction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hits with an interaction flag for each visitor."""
    return hits.count_interactions(web_sessions(spark, data_dir))


def preconversion_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise visits only up to each visitor's first conversion, to prevent label leakage."""
    return visitors.summarise_preconversion_visits(web_sessions(spark, data_dir))


def build_session_hit_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a text trace of the pages, times and events in each pre-conversion visit."""
    return visitors.build_hit_traces(web_sessions(spark, data_dir))


def build_visitor_account_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the cookie-to-account mapping used for cross-device identity resolution."""
    mapping_df = identity.sign_in_map(
        web_sessions(spark, data_dir), read_table(spark, data_dir, "crm_users")
    )
    return overwrite_table(mapping_df, generate_run_path(spark, "sign-in-map"))


def sessionize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the flat event log into visits with nested hits, splitting on inactivity gaps over 12 hours."""
    return sessionize(read_table(spark, data_dir, "events"))
