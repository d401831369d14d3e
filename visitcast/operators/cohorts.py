"""Shard, row and visitor counts for sizing a date window before running a backfill."""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame

from visitcast.functions.sql import literal, alias_exprs, alias_columns, explode_records
from visitcast.functions.times import parse_shard_date, shard_name
from visitcast.operators.hits import HAS_VISITOR_ID, filter_identified_visitors
from visitcast.sources.tables import create_local_df
from visitcast.windows import FutureWindowError, RunWindow

# 2^14 registers give a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def check_windows(
    sessions_df: DataFrame,
    requests: Mapping[str, tuple[date, int]],
    today: date,
    lookback_days: int = 30,
) -> DataFrame:
    """Validate window requests, given as name -> (start, days), and count what each would read in a single scan."""
    windows, status_rows = {}, []
    for request, (start, days) in requests.items():
        try:
            window = windows[request] = RunWindow.plan(
                start, days, lookback_days, today
            )
        except FutureWindowError:
            status_rows.append((request, "rejected", None, None, None, None))
            continue
        status = "clamped" if window.end < start + timedelta(days) else "ok"
        boundary_shards = map(
            shard_name, (window.scan_start, window.target_date, window.end)
        )
        status_rows.append(
            (
                request,
                status,
                *boundary_shards,
                (window.end - window.scan_start).days + 1,
            )
        )

    schema = "request string, status string, scan_start string, target_start string, window_end string, days long"
    report_df = create_local_df(sessions_df.sparkSession, status_rows, schema)
    count_exprs = {
        "missing_shards": "days - coalesce(shards, 0)",
        "scanned_rows": "if(days IS NULL, NULL, coalesce(scanned_rows, 0))",
        "cohort_size": "if(days IS NULL, NULL, coalesce(cohort_size, 0))",
    }
    if windows:
        report_df = report_df.join(
            _compute_window_counts(sessions_df, windows), "request", "left"
        )
    else:
        count_exprs = dict.fromkeys(count_exprs, "bigint(NULL)")
    return report_df.selectExpr(
        "request",
        "status",
        "scan_start",
        "target_start",
        "window_end",
        *alias_exprs(count_exprs),
    )


def _compute_window_counts(
    sessions_df: DataFrame, windows: Mapping[str, RunWindow]
) -> DataFrame:
    membership_expr = explode_records(
        {
            "request": literal(request),
            "scanned": window.is_scanned,
            "targeted": window.is_targeted,
        }
        for request, window in windows.items()
    )
    count_aggs = {
        "shards": "size(collect_set(table_suffix))",
        "scanned_rows": f"count_if({HAS_VISITOR_ID})",
        "cohort_size": f"count(DISTINCT if(targeted AND {HAS_VISITOR_ID}, clientid, NULL))",
    }
    return (
        sessions_df.where(" OR ".join(window.is_scanned for window in windows.values()))
        .selectExpr("table_suffix", "clientid", membership_expr)
        .where("scanned")
        .groupBy("request")
        .agg(*alias_columns(count_aggs))
    )


def estimate_rolling_cohorts(
    sessions_df: DataFrame, target_days: Sequence[int] = (1, 30, 90)
) -> DataFrame:
    """Estimate distinct visitors from each shard date through N days later, for each N in `target_days`.

    Rows are scanned once to build daily HyperLogLog sketches, which are then merged for each window.
    """
    daily_aggs = {
        "shard_rows": "count(*)",
        "visitors": f"hll_sketch_agg(xxhash64(clientid), {HLL_LG_CONFIG_K})",
    }
    window_aggs = {
        f"cohort_{days}": f"hll_sketch_estimate(hll_union_agg(visitors) FILTER (WHERE days_later <= {days}))"
        for days in target_days
    }
    return (
        filter_identified_visitors(sessions_df)
        .groupBy("table_suffix")
        .agg(*alias_columns(daily_aggs))
        .selectExpr("*", f"explode(sequence(0, {max(target_days)})) AS days_later")
        .selectExpr(
            "*",
            f"date_sub({parse_shard_date('table_suffix')}, days_later) AS target_date",
        )
        .groupBy("target_date")
        .agg(
            *alias_columns(
                {
                    "shard_rows": "sum(shard_rows) FILTER (WHERE days_later = 0)",
                    **window_aggs,
                }
            )
        )
        .where("shard_rows IS NOT NULL")
    )
