"""Materialize the training, backtest, daily and monthly feature tables from the session table."""

import logging
from collections.abc import Callable, Sequence
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from visitcast.operators.features import (
    build_bulk_features,
    build_daily_features,
    build_features,
)
from visitcast.operators.identity import prefilter_to_cohort
from visitcast.parallel import run_concurrently
from visitcast.settings import Settings
from visitcast.sources.files import Journal
from visitcast.sources.stored import PartitionedTable
from visitcast.sources.tables import read_sessions, overwrite_table
from visitcast.windows import RunWindow

log = logging.getLogger(__name__)


def read_shop_sessions(spark: SparkSession, settings: Settings) -> DataFrame:
    return read_sessions(spark, settings.sessions, settings.visitor_id_column)


def plan_training_window(
    settings: Settings, target_date: date, today: date
) -> RunWindow:
    return RunWindow.plan(
        target_date, settings.training_days, settings.lookback_days, today
    )


def fill_training(
    spark: SparkSession,
    settings: Settings,
    target_date: date,
    today: date,
    reuse: bool = False,
) -> DataFrame:
    """Overwrite the training table with features for the window starting at `target_date`, and return it.

    With `reuse`, skip the rebuild if the table was fully written for the same source, window and rules.
    """
    window = plan_training_window(settings, target_date, today)
    return _materialize_features(
        spark, settings, window, settings.path(settings.tables.training), reuse
    )


def fill_backtest(
    spark: SparkSession,
    settings: Settings,
    training_date: date,
    today: date,
    reuse: bool = False,
) -> DataFrame:
    """Overwrite the backtest table with features for the window after the `training_date` training window."""
    window = plan_training_window(settings, training_date, today).following(
        settings.backtest_days, today
    )
    return _materialize_features(
        spark, settings, window, settings.path(settings.tables.backtest), reuse
    )


def daily_table(spark: SparkSession, settings: Settings) -> PartitionedTable:
    return PartitionedTable(spark, settings.path(settings.tables.daily), "target_date")


def write_daily_features(
    spark: SparkSession, settings: Settings, today: date
) -> DataFrame:
    """Write features for yesterday's and today's visitors to yesterday's partition of the daily table."""
    window = RunWindow.daily(today, settings.lookback_days)
    table = daily_table(spark, settings)
    # Filter early: these two days cover only a small fraction of the visitors in the lookback window.
    sessions_df = prefilter_to_cohort(
        read_shop_sessions(spark, settings), window.is_targeted
    )
    table.replace(
        build_features(sessions_df, window, settings.rules), [window.target_date]
    )
    return table.read([window.target_date])


def backfill_daily_features(
    spark: SparkSession,
    settings: Settings,
    days: Sequence[date],
    days_per_step: int = 184,
) -> DataFrame:
    """Backfill missing daily partitions for past `days`, one scan per batch, and return the rows for all `days`."""
    table = daily_table(spark, settings)
    sessions_df = read_shop_sessions(spark, settings)
    for batch in batched(table.unfinished(days), days_per_step):
        features_df = build_daily_features(
            sessions_df, batch, settings.lookback_days, settings.rules
        )
        table.replace(features_df.hint("rebalance", "target_date"), batch)
    return table.read(days)


def get_monthly_table(spark: SparkSession, settings: Settings) -> PartitionedTable:
    return PartitionedTable(
        spark, settings.path(settings.tables.monthly_training), "target_date"
    )


def backfill(
    spark: SparkSession,
    settings: Settings,
    target_dates: Sequence[date],
    today: date,
    refill: bool = False,
) -> DataFrame:
    """Backfill one partition of the monthly training table per date, and return the rows for those dates.

    Each partition is committed independently, and completed ones are skipped unless `refill` is set. A window
    truncated by `today` is rebuilt once its end date advances.
    """
    windows = {
        day: RunWindow.plan(day, settings.monthly_days, settings.lookback_days, today)
        for day in target_dates
    }
    table = get_monthly_table(spark, settings)
    pending_windows = [
        window
        for day, window in sorted(windows.items())
        if refill or table.stamp(day) != str(window.end)
    ]

    def write_partition(window: RunWindow) -> None:
        features_df = _build_window_features(
            spark, settings, window, build_bulk_features
        )
        table.replace(features_df, [window.target_date], stamp=str(window.end))

    run_concurrently(spark, write_partition, pending_windows)
    return table.read(windows)


def _build_window_features(
    spark: SparkSession,
    settings: Settings,
    window: RunWindow,
    build_fn: Callable[..., DataFrame] = build_features,
) -> DataFrame:
    log.info(
        "building features for the visitors of %s to %s", window.target_date, window.end
    )
    return build_fn(read_shop_sessions(spark, settings), window, settings.rules)


def _materialize_features(
    spark: SparkSession, settings: Settings, window: RunWindow, path: str, reuse: bool
) -> DataFrame:
    journal = Journal(spark, path)
    build_config = {
        "source": [settings.sessions, settings.visitor_id_column],
        "fill": repr((window, settings.rules)),
    }
    if reuse and journal.latest() == build_config:
        log.info("reusing %s", path)
        return spark.read.parquet(path)
    features_df = overwrite_table(_build_window_features(spark, settings, window), path)
    journal.append(build_config)
    return features_df
