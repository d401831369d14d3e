"""Visitor-level aggregations over hits: labels, flags, counts and conversion.

Each session row is reduced to a few numbers before the shuffle, so these aggregations never explode hits,
and a visitor with very many rows is combined on the map side.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from visitcast.functions import hits
from visitcast.functions.sql import alias_exprs, alias_columns, quoted
from visitcast.functions.times import SECONDS_PER_DAY

HAS_VISITOR_ID = "clientid != 'null'"

# Flattened column name -> field of the session row.
SESSION_ATTRIBUTES = {
    "channelgrouping": "channelgrouping",
    "totals_newvisits": "totals.newvisits",
    "trafficsource_medium": "trafficsource.medium",
    "trafficsource_source": "trafficsource.source",
    "trafficsource_istruedirect": "trafficsource.istruedirect",
    "trafficsource_keyword": "trafficsource.keyword",
    "device_browser": "device.browser",
    "device_operatingsystem": "device.operatingsystem",
    "device_ismobile": "device.ismobile",
    "device_devicecategory": "device.devicecategory",
    "geonetwork_region": "geonetwork.region",
    "geonetwork_latitude": "geonetwork.latitude",
    "geonetwork_longitude": "geonetwork.longitude",
    "sessionqualitydim": "totals.sessionqualitydim",
}


@dataclass(frozen=True)
class AggSpec:
    """An expression per session row and the aggregate that merges its values, with `{}` as the input placeholder.

    The aggregate must also be able to merge its own partial results, as `max` and `sum` can.
    """

    value: str
    merge: str

    def over(self, column: str, over_clause: str) -> str:
        """Return the merge aggregate of `column` as a window expression with the given `OVER` clause."""
        return self.merge.replace("({})", f"({quoted(column)}) {over_clause}")


INTERACTION_COUNT_AGG = AggSpec(
    hits.count_hits("hit.isinteraction IS NOT NULL"), "sum({})"
)


def flag_agg(rule: str) -> AggSpec:
    """Build an aggregate that is 1 if any of the visitor's hits matches the rule, else 0."""
    return AggSpec(f"bigint({hits.any_hit(rule)})", "max({})")


def first_conversion_agg(rule: str) -> AggSpec:
    """Build an aggregate for the (visitid, hitnumber) of the visitor's first hit that matches the rule."""
    return AggSpec(hits.first_hit_position(rule), "min({})")


def get_value_exprs(agg_specs: Mapping[str, AggSpec]) -> dict[str, str]:
    return {name: spec.value for name, spec in agg_specs.items()}


def get_merge_exprs(agg_specs: Mapping[str, AggSpec]) -> dict[str, str]:
    return {name: spec.merge.format(quoted(name)) for name, spec in agg_specs.items()}


def filter_identified_visitors(sessions: DataFrame) -> DataFrame:
    """Keep rows that have a visitor id. The export writes a missing id as null or 'null'."""
    return sessions.where(HAS_VISITOR_ID)


def select_with_hits(sessions: DataFrame, *expressions: str) -> DataFrame:
    """Run `selectExpr` with a `flat_hits` column holding the hit fields that the expressions reference."""
    return _with_flat_hits(sessions, *expressions).selectExpr(*expressions)


def _with_flat_hits(sessions: DataFrame, *expressions: str) -> DataFrame:
    leaf_fields = ", ".join(
        hits.HIT_FIELDS[field]
        for field in hits.get_referenced_fields(" ".join(expressions))
    )
    return (
        sessions.selectExpr("*", f"arrays_zip({leaf_fields}) AS flat_hits")
        if leaf_fields
        else sessions
    )


def filter_sessions_by_hit(sessions: DataFrame, rule: str) -> DataFrame:
    """Keep entire session rows in which at least one hit matches the rule."""
    flagged_sessions = select_with_hits(
        sessions, "*", f"{hits.any_hit(rule)} AS is_met"
    )
    return flagged_sessions.where("is_met").drop("flat_hits", "is_met")


def aggregate_visitor_hits(
    sessions: DataFrame, agg_specs: Mapping[str, AggSpec]
) -> DataFrame:
    """Return one row of aggregates per visitor with at least one hit. Also supports streaming DataFrames."""
    sessions_with_hits = filter_identified_visitors(sessions).where(
        "array_size(hits.hitnumber) > 0"
    )
    row_values = select_with_hits(
        sessions_with_hits, "clientid", *alias_exprs(get_value_exprs(agg_specs))
    )
    return row_values.groupBy("clientid").agg(
        *alias_columns(get_merge_exprs(agg_specs))
    )


def compute_visitor_flags(sessions: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Compute one 0/1 column per hit rule, such as a label or a custom event, for every visitor with hits."""
    return aggregate_visitor_hits(
        sessions, {name: flag_agg(rule) for name, rule in rules.items()}
    )


def count_interactions(sessions: DataFrame) -> DataFrame:
    """Count each visitor's hits with a non-null `isinteraction` (true or false), omitting visitors with none."""
    return aggregate_visitor_hits(
        sessions, {"num_interactions": INTERACTION_COUNT_AGG}
    ).where("num_interactions > 0")


def find_first_conversions(
    sessions: DataFrame, conversion_rule: str = hits.ON_PAYMENT_PAGE
) -> DataFrame:
    """Return the visit and hit at which each converting visitor first matched the conversion rule."""
    converting_sessions = filter_sessions_by_hit(sessions, conversion_rule)
    return aggregate_visitor_hits(
        converting_sessions, {"point": first_conversion_agg(conversion_rule)}
    ).select("clientid", "point.*")


def explode_interactive_hits(sessions: DataFrame) -> DataFrame:
    """Return one row per interactive hit, with its timestamp and the attributes of its session row."""
    hit_columns = {
        "hitnumber": "hit.hitnumber",
        "hits_time": f"timestamp_millis({hits.HIT_TIMESTAMP_MS})",
        "pagepath": "hit.pagepath",
        "hits_type": "hit.type",
        "eventcategory": "hit.eventcategory",
        "eventaction": "hit.eventaction",
    }
    return (
        _with_flat_hits(
            filter_identified_visitors(sessions),
            hits.IS_INTERACTION,
            *hit_columns.values(),
        )
        .selectExpr(
            "clientid",
            "visitid",
            "visitstarttime",
            *alias_exprs(SESSION_ATTRIBUTES),
            "explode(flat_hits) AS hit",
        )
        .where(hits.IS_INTERACTION)
        .selectExpr(
            "clientid",
            "visitid",
            *alias_exprs(hit_columns),
            "timestamp_seconds(visitstarttime) AS visit_start_time",
            *SESSION_ATTRIBUTES,
            f"timestamp_seconds(visitid - {30 * SECONDS_PER_DAY}) AS visit_id_minus_30_days",
        )
    )
