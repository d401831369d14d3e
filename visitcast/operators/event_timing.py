"""Timing of a shop's custom events, relative to the conversion and to the last visit before it."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from visitcast.functions import hits
from visitcast.functions.sql import literal, explode_records
from visitcast.functions.times import SECONDS_PER_DAY, floor_divide
from visitcast.operators.hits import (
    AggSpec,
    first_conversion_agg,
    aggregate_visitor_hits,
)
from visitcast.operators.journeys import JourneySpec, compute_journey_bounds


def measure_event_leakage(
    sessions: DataFrame,
    event_rules: Mapping[str, str],
    label_rule: str = hits.HAS_TRANSACTION,
) -> DataFrame:
    """Count visitors per event rule, splitting converters by when the event first occurs relative to first conversion.

    An event that mostly occurs on the day of the conversion or later leaks the label instead of
    predicting it. Every event gets a row, even if it never occurs.
    """
    if not event_rules:
        raise ValueError("there are no event rules to check")
    first_event_aggs = {
        f"event_{i}": _first_hit_time_agg(rule)
        for i, rule in enumerate(event_rules.values())
    }
    conversion_day = f"{floor_divide('converted', 1000 * SECONDS_PER_DAY)} * {1000 * SECONDS_PER_DAY}"

    def build_report_row(name: str, first_event_time: str) -> dict[str, str]:
        return {
            "event_name": literal(name),
            "visitors": f"count({first_event_time})",
            "converters": f"count_if({first_event_time} IS NOT NULL AND converted IS NOT NULL)",
            "earlier_day": f"count_if({first_event_time} < {conversion_day})",
            "same_day": f"count_if({first_event_time} >= {conversion_day} AND {first_event_time} < converted)",
            "not_before": f"count_if({first_event_time} >= converted)",
        }

    return (
        aggregate_visitor_hits(
            sessions, {"converted": _first_hit_time_agg(label_rule), **first_event_aggs}
        )
        .selectExpr(
            explode_records(map(build_report_row, event_rules, first_event_aggs))
        )
        .selectExpr(
            "*", "try_divide(same_day + not_before, converters) AS tandem_share"
        )
    )


def days_since_event(
    sessions: DataFrame, event_rule: str, conversion_rule: str = hits.ON_PAYMENT_PAGE
) -> DataFrame:
    """Return (clientid, last_visitid, event_visitid, days_since_event) from interactive hits before the conversion.

    Days are counted from the first visit with the event to the last visit. The same day is 1, and no event is 0.
    """
    first_event_agg = first_conversion_agg(f"{hits.IS_INTERACTION} AND ({event_rule})")
    days = f"{floor_divide('last_visitid', SECONDS_PER_DAY)} - {floor_divide('event_visitid', SECONDS_PER_DAY)}"
    return compute_journey_bounds(
        sessions,
        JourneySpec(conversion_rule, lookback_days=None),
        {"event": first_event_agg},
    ).selectExpr(
        "clientid",
        "last_visitid",
        "if(conversion IS NULL OR event < conversion, event.visitid, NULL) AS event_visitid",
        f"coalesce({days} + 1, 0) AS days_since_event",
    )


def _first_hit_time_agg(rule: str) -> AggSpec:
    return AggSpec(
        f"array_min({hits.hit_values(hits.HIT_TIMESTAMP_MS, rule)})", "min({})"
    )
