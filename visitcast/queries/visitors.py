"""Per-visitor aggregates over the last 30 days of pre-conversion activity."""

from pyspark.sql import DataFrame, SparkSession

from visitcast.functions.hits import is_event
from visitcast.operators import visitors
from visitcast.operators.journeys import JourneySpec
from visitcast.operators.sessionize import to_session_schema, sessionize_per_hit
from visitcast.plans.refreshing import diff_snapshots, refresh_rollup
from visitcast.queries.standard import web_sessions
from visitcast.sources.files import generate_run_path
from visitcast.sources.tables import materialise, read_table

LAST_STORED_SHARD = "20210630"
COMPARISON_COLUMNS = (
    "count_session",
    "count_hit",
    "last_visitid",
    "historic_session",
    "channelgrouping",
)


def visitor_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate visits, hits, time spent and the latest attributes per visitor."""
    return visitors.visitor_rollup(web_sessions(spark, data_dir))


def build_event_log_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the visitor rollup from the flat event log, treating purchase events as conversions."""
    sessions_df = to_session_schema(
        materialise(sessionize_per_hit(read_table(spark, data_dir, "events")))
    )
    return visitors.visitor_rollup(
        sessions_df, JourneySpec(conversion=is_event("purchase"))
    ).selectExpr(
        "clientid",
        "count_session",
        "count_hit",
        "last_visitid",
        "totals_newvisits",
        "historic_session",
    )


def visitor_history_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visitor's visits and hit traces as parallel arrays, oldest first."""
    return visitors.build_history_arrays(web_sessions(spark, data_dir))


def visit_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute visit frequency, time-of-day and bounce metrics per visitor."""
    return visitors.compute_visit_frequency(web_sessions(spark, data_dir))


def previous_visit_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the second-to-last visit and its recency in days, for visitors who have one."""
    return visitors.find_previous_visits(web_sessions(spark, data_dir))


def first_last_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return first- and last-touch traffic sources for every pairing of the earliest and latest visits' rows."""
    return visitors.get_first_and_last_touch(web_sessions(spark, data_dir))


def deduplicate_first_last_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exactly one first- and last-touch traffic source per visitor, even if a visit has multiple rows."""
    return visitors.get_first_and_last_touch(web_sessions(spark, data_dir), single=True)


def build_visitor_purchase_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visitor's time on site, revenue and product tags purchased per visit."""
    return visitors.purchase_history(web_sessions(spark, data_dir))


def refresh_visitor_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rollup up to the end of June, merge in later shards, and return the diff without deleted rows."""
    sessions_df = web_sessions(spark, data_dir)
    path = generate_run_path(spark, "rollup")
    before_df = refresh_rollup(
        sessions_df.where(f"table_suffix <= '{LAST_STORED_SHARD}'"), path
    )
    after_df = refresh_rollup(sessions_df, path)
    return diff_snapshots(before_df, after_df, COMPARISON_COLUMNS).where(
        "change_kind != 'deleted'"
    )
