"""Feature groups computed over a visitor's journey. See `journeys.FeatureGroup` for the aggregation levels."""

from visitcast.columns import NOT_SET, TAG_SEPARATOR, VISIT_SEPARATOR
from visitcast.functions import hits
from visitcast.functions.sql import literal, record
from visitcast.functions.text import format_string_array
from visitcast.functions.times import (
    time_of_day_hundredths,
    days_between,
    divide_half_up,
    format_utc_timestamp,
)
from visitcast.operators.hits import SESSION_ATTRIBUTES
from visitcast.operators.journeys import FeatureGroup, before_conversion

# Engagement counts a visit if it has hits before the conversion and began strictly inside the lookback window.
# Frequency and touch features use every row of the journey, including one exactly on the threshold.
_COUNTED_VISITS_FILTER = "FILTER (WHERE count_hit > 0 AND visitid > visitid_threshold)"
_LAST_VISIT_FILTER = "FILTER (WHERE visitid = last_visitid)"


def collect_in_visit_order(column: str) -> str:
    """Build a `FeatureGroup.visitor` aggregate listing counted visits' values by ascending visitid, keeping nulls."""
    return f"sort_array(collect_list(struct(visitid, {column} AS item)) {_COUNTED_VISITS_FILTER}).item"


# Pages are only compared with each other, so shuffle a hash instead of the full path.
_ENGAGEMENT_HIT_FIELDS = {
    "hitnumber": "hit.hitnumber",
    "moment": hits.HIT_TIMESTAMP_MS,
    "page": "if(hit.pagepath IS NULL, NULL, xxhash64(hit.pagepath))",
    "youtube": "hit.eventcategory <=> 'youtube'",
}
_VISIT_DURATION_SECONDS = "((max(last_moment) - min(first_moment)) div 1000)"
_IS_SINGLE_PAGE = "min(lowest_page) <=> max(highest_page)"

ENGAGEMENT = FeatureGroup(
    row={"steps": hits.hit_values(record(_ENGAGEMENT_HIT_FIELDS), hits.IS_INTERACTION)},
    joined={
        "kept": before_conversion("steps"),
        "kept_hits": "array_size(kept)",
        "first_moment": "array_min(kept.moment)",
        "last_moment": "array_max(kept.moment)",
        "lowest_page": "array_min(kept.page)",
        "highest_page": "array_max(kept.page)",
        "saw_youtube": "array_max(kept.youtube)",
    },
    visit={
        "count_hit": "sum(kept_hits)",
        "session_time_span": _VISIT_DURATION_SECONDS,
        "session_time_span_page": f"if({_IS_SINGLE_PAGE}, 0, {_VISIT_DURATION_SECONDS})",
        "youtube": "bigint(max(saw_youtube))",
        "single_page": f"bigint({_IS_SINGLE_PAGE})",
        "bounce": f"bigint({_VISIT_DURATION_SECONDS} = 0)",
    },
    visitor={
        "count_session": f"count(*) {_COUNTED_VISITS_FILTER}",
        "count_hit": f"sum(count_hit) {_COUNTED_VISITS_FILTER}",
        "historic_session": f"sum(session_time_span) {_COUNTED_VISITS_FILTER}",
        "historic_session_page": f"sum(session_time_span_page) {_COUNTED_VISITS_FILTER}",
        "current_session": f"max(session_time_span) {_LAST_VISIT_FILTER}",
        "avg_session_time": f"avg(session_time_span) {_COUNTED_VISITS_FILTER}",
        "avg_session_time_page": f"avg(session_time_span_page) {_COUNTED_VISITS_FILTER}",
        "youtube": f"max(youtube) {_COUNTED_VISITS_FILTER}",
        "single_page_rate": f"avg(single_page) {_COUNTED_VISITS_FILTER}",
        "zero_span_rate": f"avg(bounce) {_COUNTED_VISITS_FILTER}",
    },
)


def _visit_attribute_aggs(condition: str) -> dict[str, str]:
    """Build per-visit aggregates that resolve conflicting attributes with `min`, or `max` for session quality."""
    aggs = {
        name: f"min({name}) FILTER (WHERE {condition})" for name in SESSION_ATTRIBUTES
    }
    return aggs | {
        "totals_newvisits": f"coalesce({aggs['totals_newvisits']}, 0)",
        "sessionqualitydim": f"max(sessionqualitydim) FILTER (WHERE {condition})",
    }


# The next three feature groups depend on ENGAGEMENT.
VISIT_ATTRIBUTES = FeatureGroup(
    row=SESSION_ATTRIBUTES, visit=_visit_attribute_aggs("kept_hits > 0")
)

LAST_VISIT_ATTRIBUTES = FeatureGroup(
    row=SESSION_ATTRIBUTES,
    visit=_visit_attribute_aggs("visitid = last_visitid AND kept_hits > 0"),
    visitor={name: f"max({name}) {_LAST_VISIT_FILTER}" for name in SESSION_ATTRIBUTES},
)

_REVENUE = "aggregate(hits.transaction.transactionrevenue, 0::decimal(38), (paid, x) -> paid + nvl(x, 0))"
_TAG_STRUCT = record(
    {"hitnumber": "hit.hitnumber", "place": "place", "tag": "item.v2productcategory"}
)
_HIT_TAGS = f"filter(transform(hit.product, (item, place) -> {_TAG_STRUCT}), bought -> bought.tag IS NOT NULL)"
_VISIT_TAGS = "flatten(collect_list(tags) FILTER (WHERE array_size(tags) > 0))"

PURCHASES = FeatureGroup(
    row={
        "time_on_site": "totals.timeonsite",
        "revenue_micros": _REVENUE,
        "tags": f"flatten({hits.hit_values(_HIT_TAGS, hits.HAS_TRANSACTION + ' AND hit.product IS NOT NULL')})",
    },
    visit={
        "time_on_site": "sum(time_on_site)",
        "revenue_micros": "sum(revenue_micros)",
        "products": (
            f"if(array_size({_VISIT_TAGS}) = 0, {literal(NOT_SET)}, "
            f"array_join(sort_array({_VISIT_TAGS}).tag, {literal(TAG_SEPARATOR)}))"
        ),
    },
    visitor={
        "time_on_site": f"coalesce(sum(time_on_site) {_COUNTED_VISITS_FILTER}, 0)",
        "transactionrevenue": f"coalesce(double(sum(revenue_micros) {_COUNTED_VISITS_FILTER}), 0D) / 1000000",
        "products_array": f"array_join({collect_in_visit_order('products')}, {literal(VISIT_SEPARATOR)})",
    },
)

# The field order determines the sort order of a visit's hits.
_TRACE_HIT_FIELDS = {
    "hitnumber": "hit.hitnumber",
    "moment": hits.HIT_TIMESTAMP_MS,
    "pagepath": "hit.pagepath",
    "type": "hit.type",
    "eventcategory": "hit.eventcategory",
    "eventaction": "hit.eventaction",
}
_SORTED_HITS = "sort_array(flatten(collect_list(kept_trail)))"
_TRACE_EXPRS = {
    "hits_pagepath": format_string_array(f"{_SORTED_HITS}.pagepath"),
    "hits_time": format_string_array(
        f"transform({_SORTED_HITS}.moment, moment -> {format_utc_timestamp('moment')})"
    ),
    "hits_eventcategory": format_string_array(f"{_SORTED_HITS}.eventcategory"),
    "hits_eventaction": format_string_array(f"{_SORTED_HITS}.eventaction"),
    "hits_type": format_string_array(f"{_SORTED_HITS}.type"),
}

TRACES = FeatureGroup(
    row={"trail": hits.hit_values(record(_TRACE_HIT_FIELDS), hits.IS_INTERACTION)},
    joined={"kept_trail": before_conversion("trail")},
    visit=_TRACE_EXPRS,
)

_DAYS_ACTIVE = days_between("min(first_day)", "max(last_day)")

FREQUENCY = FeatureGroup(
    row={
        "visitnumber": "visitnumber",
        "visitdate": "visitdate",
        "visitstarttime": "visitstarttime",
        "bounces": "totals.bounces",
    },
    visit={
        "session_rows": "count(*)",
        "first_number": "min(visitnumber)",
        "last_number": "max(visitnumber)",
        "first_day": "min(visitdate)",
        "last_day": "max(visitdate)",
        "first_start": "min(visitstarttime)",
        "last_start": "max(visitstarttime)",
        "clock_total": f"sum({time_of_day_hundredths('visitstarttime')})",
        "bounces": "count(bounces)",
    },
    visitor={
        "earliest_visit_number": "min(first_number)",
        "latest_visit_number": "max(last_number)",
        "date_earliest_visit": "min(first_day)",
        "date_latest_visit": "max(last_day)",
        "earliest_visit_id": "min(visitid)",
        "latest_visit_id": "max(visitid)",
        "days_since_first_visit": _DAYS_ACTIVE,
        "visits_per_day": f"sum(session_rows) / ({_DAYS_ACTIVE} + 1)",
        "time_earliest_visit": f"{time_of_day_hundredths('min(first_start)')} / 100",
        "time_latest_visit": f"{time_of_day_hundredths('max(last_start)')} / 100",
        "avg_visit_time": f"double({divide_half_up('sum(clock_total)', '100 * sum(session_rows)')})",
        "bounces": "sum(bounces)",
        "bounce_rate": f"{divide_half_up('100 * sum(bounces)', 'count(session_rows)')} / 100",
    },
)

# The field order determines which row represents a visit in single-touch mode.
_TOUCH_FIELDS = {
    "visitstarttime": "visitstarttime",
    "source": "trafficsource.source",
    "medium": "trafficsource.medium",
    "keyword": "trafficsource.keyword",
    "istruedirect": "trafficsource.istruedirect",
}


def build_touch_features(single_touch: bool) -> FeatureGroup:
    """Build features listing the distinct traffic sources of the earliest and latest visits as (touch, times).

    Duplicate touches are counted rather than collected. With `single_touch`, only each visit's first row is used.
    """
    boundary_touch = "if(in_first_hour OR visitid = last_visitid, touch, NULL)"
    agg_funcs = {"earliest_touches": "min", "latest_touches": "max"}
    if single_touch:
        visitor_aggs = {
            name: f"array(struct({func}_by(touch, visitid) AS touch, 1L AS times))"
            for name, func in agg_funcs.items()
        }
        return FeatureGroup(
            row={"touch": record(_TOUCH_FIELDS)},
            visit={"touch": f"min({boundary_touch})"},
            visitor=visitor_aggs,
        )
    touch_counts = "collect_list(struct(visitid, tallied AS touch, times)) FILTER (WHERE tallied IS NOT NULL)"
    return FeatureGroup(
        row={
            "touch": record(
                {
                    name: expr
                    for name, expr in _TOUCH_FIELDS.items()
                    if name != "visitstarttime"
                }
            )
        },
        visitor={
            name: f"filter({touch_counts}, line -> line.visitid = {func}(visitid))"
            for name, func in agg_funcs.items()
        },
        tallied=boundary_touch,
    )
