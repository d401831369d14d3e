"""Visit and visitor tables built from journeys: volume, traces, frequency, recency, touches, purchases."""

from pyspark.sql import DataFrame

from visitcast.functions import hits
from visitcast.functions.sql import alias_exprs, alias_columns
from visitcast.functions.times import days_between
from visitcast.operators import facets
from visitcast.operators.hits import AggSpec, filter_identified_visitors
from visitcast.operators.joins import join_large
from visitcast.operators.journeys import (
    FeatureGroup,
    JourneySpec,
    hour_bucket_expr,
    summarise_visitors,
    summarise_visits,
)
from visitcast.operators.ranking import replicate_rows

_DEVICE_AND_GEO_COLUMNS = (
    "device_browser",
    "device_operatingsystem",
    "device_ismobile",
    "device_devicecategory",
    "geonetwork_region",
    "geonetwork_latitude",
    "geonetwork_longitude",
)

_TOUCH_COLUMNS = {
    "earliest_source": "earliest.touch.source",
    "latest_source": "latest.touch.source",
    "earliest_medium": "earliest.touch.medium",
    "latest_medium": "latest.touch.medium",
    "earliest_keyword": "earliest.touch.keyword",
    "latest_keyword": "latest.touch.keyword",
    "earliest_istruedirect": "coalesce(earliest.touch.istruedirect, false)",
    "latest_istruedirect": "coalesce(latest.touch.istruedirect, false)",
}


def summarise_preconversion_visits(
    sessions: DataFrame, conversion: str = hits.ON_PAYMENT_PAGE
) -> DataFrame:
    """Aggregate the interactive hits before each visitor's first conversion into one row per visit."""
    return (
        summarise_visits(
            sessions, [facets.ENGAGEMENT, facets.VISIT_ATTRIBUTES], conversion
        )
        .where("count_hit > 0")
        .selectExpr(
            "clientid",
            "visitid",
            "count_hit",
            "trafficsource_keyword",
            "channelgrouping",
            "totals_newvisits",
            "trafficsource_medium",
            "trafficsource_source",
            "trafficsource_istruedirect",
            *_DEVICE_AND_GEO_COLUMNS,
            "session_time_span",
            "session_time_span_page",
            "youtube",
            "single_page",
            "bounce",
            "sessionqualitydim",
        )
    )


def build_hit_traces(
    sessions: DataFrame, conversion: str = hits.ON_PAYMENT_PAGE
) -> DataFrame:
    """Render the pages, times and events of each pre-conversion visit as strings, in hit order."""
    hit_count_group = FeatureGroup(visit={"traced_hits": "sum(array_size(kept_trail))"})
    return (
        summarise_visits(sessions, [facets.TRACES, hit_count_group], conversion)
        .where("traced_hits > 0")
        .selectExpr("clientid", "visitid", *facets.TRACES.visit)
    )


def visitor_rollup(
    sessions: DataFrame, journey: JourneySpec = JourneySpec(), cohort: str | None = None
) -> DataFrame:
    """Aggregate activity counts and time spent over each visitor's journey, with the attributes of its last visit."""
    feature_groups = [facets.ENGAGEMENT, facets.LAST_VISIT_ATTRIBUTES]
    return summarise_visitors(
        sessions, feature_groups, journey, cohort=cohort
    ).selectExpr(
        "clientid",
        "count_session",
        "count_hit",
        "last_visitid",
        "visitid_threshold",
        "channelgrouping",
        "totals_newvisits",
        "trafficsource_medium",
        "trafficsource_source",
        "bigint(trafficsource_istruedirect IS NOT NULL) AS has_true_direct",
        *_DEVICE_AND_GEO_COLUMNS,
        "historic_session",
        "historic_session_page",
        "current_session",
        "avg_session_time",
        "avg_session_time_page",
        "youtube",
        "single_page_rate",
        "zero_span_rate",
        "sessionqualitydim",
    )


def build_history_arrays(
    sessions: DataFrame, journey: JourneySpec = JourneySpec()
) -> DataFrame:
    """Collect each visitor's journey into parallel arrays with one element per visit, oldest first.

    Visits are rendered across tasks, but the output requires collecting each visitor's arrays into a single row.
    """
    array_columns = {
        "hits_visitid": "visitid",
        "session_time_rec": "session_time_span",
        "trafficsource_keyword": "trafficsource_keyword",
        **{name: name for name in facets.TRACES.visit},
    }
    history_group = FeatureGroup(
        visitor={
            "history": facets.collect_in_visit_order(
                f"struct({', '.join(array_columns.values())})"
            )
        }
    )
    feature_groups = [
        facets.ENGAGEMENT,
        facets.VISIT_ATTRIBUTES,
        facets.TRACES,
        history_group,
    ]
    return summarise_visitors(sessions, feature_groups, journey).selectExpr(
        "clientid",
        *alias_exprs(
            {name: f"history.{column}" for name, column in array_columns.items()}
        ),
    )


def compute_visit_frequency(
    sessions: DataFrame, journey: JourneySpec = JourneySpec()
) -> DataFrame:
    """Compute visit frequency, time-of-day and bounce metrics over each visitor's journey."""
    summary = summarise_visitors(sessions, [facets.FREQUENCY], journey)
    return summary.selectExpr("clientid", *facets.FREQUENCY.visitor)


def find_previous_visits(
    sessions: DataFrame, journey: JourneySpec = JourneySpec()
) -> DataFrame:
    """Find the visit before each journey's last visit, ignoring the lookback, and the days between them (same day = 1)."""
    active_hours = AggSpec(
        f"array({hour_bucket_expr('visitid')})", "flatten(collect_set({}))"
    )
    latest_visits = summarise_visitors(
        sessions, [facets.FREQUENCY], journey, {"all_hours": active_hours}
    ).selectExpr(
        "clientid",
        "explode(all_hours) AS visit_hour",
        "latest_visit_number",
        "date_latest_visit",
    )
    recency_aggs = {
        "last_visit_number": "max(visitnumber)",
        "time_last_visit": "max(visitstarttime)",
        "date_last_visit": "max(visitdate)",
        "last_visit_id": "max(visitid)",
        "days_since_last_visit": f"{days_between('max(visitdate)', 'max(date_latest_visit)')} + 1",
    }
    return (
        filter_identified_visitors(sessions)
        .selectExpr("*", f"{hour_bucket_expr('visitid')} AS visit_hour")
        .transform(join_large, latest_visits, "clientid", "visit_hour")
        .where("visitnumber < latest_visit_number")
        .groupBy("clientid")
        .agg(*alias_columns(recency_aggs))
    )


def with_touch_columns(visitors: DataFrame, spread: bool = True) -> DataFrame:
    """Explode the touch features into one row per (earliest touch, latest touch) pair.

    Only distinct touches are paired in the visitor's task. Very frequent pairs are replicated across many tasks.
    If every visitor has few rows, set `spread=False` to skip that shuffle.
    """
    pairs = (
        visitors.selectExpr(
            "* EXCEPT (earliest_touches)", "explode_outer(earliest_touches) AS earliest"
        )
        .selectExpr(
            "* EXCEPT (latest_touches)", "explode_outer(latest_touches) AS latest"
        )
        .selectExpr(
            "* EXCEPT (earliest, latest)",
            *alias_exprs(_TOUCH_COLUMNS),
            "earliest.times * latest.times AS pairs",
        )
    )
    if not spread:
        return pairs.selectExpr("*", "explode(sequence(0L, pairs - 1)) AS pair")
    return replicate_rows(pairs, "pairs", "pair", read_once=True)


def get_first_and_last_touch(
    sessions: DataFrame, journey: JourneySpec = JourneySpec(), single: bool = False
) -> DataFrame:
    """Return the traffic source of the earliest and the latest visit of each journey.

    A visit that was delivered twice or split at midnight has several rows. Each counts as a separate touch, so the
    visitor appears more than once. With `single`, only the visit's first row is used, giving one row per visitor.
    """
    summary = summarise_visitors(
        sessions, [facets.build_touch_features(single)], journey
    )
    return with_touch_columns(summary).selectExpr("clientid", *_TOUCH_COLUMNS)


def purchase_history(
    sessions: DataFrame, journey: JourneySpec = JourneySpec()
) -> DataFrame:
    """Compute time on site, revenue and purchased product tags per visit, over all hits of the journey's visits."""
    summary = summarise_visitors(
        sessions, [facets.ENGAGEMENT, facets.PURCHASES], journey
    )
    return summary.selectExpr("clientid", *facets.PURCHASES.visitor)
