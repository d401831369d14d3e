"""Convert a flat event log into nested sessions."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from visitcast.functions.sql import alias_exprs, alias_columns, record
from visitcast.functions.times import epoch_micros, floor_divide, format_utc_date
from visitcast.operators.joins import join_large
from visitcast.sources import schemas

_MICROSECOND = timedelta(microseconds=1)
_MAX_SLICE_DURATION = timedelta(hours=1)

_VISIT_COLUMNS = {
    "clientid": "string(user_id)",
    "visitnumber": "visitnumber",
    "visitid": "visitid",
    "visitdate": f"replace({format_utc_date('visitid')}, '-', '')",
}
_HIT_STRUCT = record(
    {
        "hitnumber": "bigint(place + 1)",
        "time": "(event.micros - visitid * 1000000) div 1000",
        "eventcategory": "event.event_type",
        "isinteraction": "event.event_type != 'error'",
    }
)


def sessionize(events: DataFrame, gap: timedelta = timedelta(hours=12)) -> DataFrame:
    """Group (user_id, ts, event_id, event_type) events into one row per visit. Inactivity longer than `gap` ends a visit."""
    return (
        _assign_visits(events, gap)
        .groupBy("user_id", "visitnumber", "visitid")
        .agg(*alias_columns({"events": "sort_array(collect_list(event))"}))
        .selectExpr(
            *alias_exprs(_VISIT_COLUMNS),
            f"transform(events, (event, place) -> {_HIT_STRUCT}) AS hits",
        )
    )


def sessionize_per_hit(
    events: DataFrame, gap: timedelta = timedelta(hours=12)
) -> DataFrame:
    """Like `sessionize`, but return one row per hit, so a visit is never collected into a single row.

    The journey operators aggregate the rows of a visit, so hits, times and conversions are unchanged. Metrics
    that count session rows, such as bounces and touches, require `sessionize`.
    """
    hit_index_expr = "events_before + row_number() OVER (PARTITION BY user_id, time_slice ORDER BY event) - 1 AS place"
    return (
        _assign_visits(events, gap)
        .selectExpr("*", hit_index_expr)
        .selectExpr(*alias_exprs(_VISIT_COLUMNS), f"array({_HIT_STRUCT}) AS hits")
    )


def _assign_visits(events: DataFrame, gap: timedelta) -> DataFrame:
    """Return each `event` with its time slice, its visit, and the number of that visit's events in earlier slices.

    Events are bucketed into time slices no longer than `gap`, so a visit can only start at the first event of a
    slice. The window that detects visit starts therefore runs over a user's slices rather than their events.
    """
    slice_micros = min(gap, _MAX_SLICE_DURATION) // _MICROSECOND
    is_naive = dict(events.dtypes)["ts"] == "timestamp_ntz"
    bucketed_events = (
        events.where("user_id IS NOT NULL AND ts IS NOT NULL")
        .selectExpr(
            "user_id",
            f"{epoch_micros('ts', is_naive)} AS micros",
            "event_id",
            "event_type",
        )
        .selectExpr("*", f"{floor_divide('micros', slice_micros)} AS time_slice")
    )

    user_window = "OVER (PARTITION BY user_id ORDER BY time_slice)"
    visit_window = "OVER (PARTITION BY user_id, visitnumber ORDER BY time_slice)"
    visits_by_slice = (
        bucketed_events.groupBy("user_id", "time_slice")
        .agg(
            *alias_columns(
                {"opens": "min(micros)", "closes": "max(micros)", "size": "count(*)"}
            )
        )
        .selectExpr(
            "*",
            f"coalesce(opens - lag(closes) {user_window} > {gap // _MICROSECOND}, true) AS begins",
        )
        .selectExpr(
            "*",
            f"count_if(begins) {user_window} AS visitnumber",
            f"max(if(begins, {floor_divide('opens', 1_000_000)}, NULL)) {user_window} AS visitid",
        )
        .selectExpr("*", f"sum(size) {visit_window} - size AS events_before")
    )
    joined = join_large(bucketed_events, visits_by_slice, "user_id", "time_slice")
    return joined.selectExpr("*", "struct(micros, event_id, event_type) AS event")


def to_session_schema(visits: DataFrame) -> DataFrame:
    """Conform sessionised visits to the full session table schema, so that every feature job can read them.

    Each visit is assigned to the shard for its visit date. Fields not available in an event log are null.
    """
    hit_fields = {
        "hitnumber": "hit.hitnumber",
        "time": "hit.time",
        "isinteraction": "hit.isinteraction",
        "eventinfo": "struct(hit.eventcategory AS eventcategory)",
    }
    totals_fields = {
        "newvisits": "if(visitnumber = 1, 1L, NULL)",
        "bounces": "if(size(hits) = 1, 1L, NULL)",
    }
    return visits.selectExpr(
        "* EXCEPT (hits)",
        "visitid AS visitstarttime",
        "visitdate AS table_suffix",
        f"{record(totals_fields)} AS totals",
        f"transform(hits, hit -> {record(hit_fields)}) AS hits",
    ).to(StructType.fromDDL(schemas.SESSIONS_SCHEMA))
