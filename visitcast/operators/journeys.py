"""Aggregate visitor activity before the first conversion.

A visitor's *journey* ends at their last visit with an interactive hit before the conversion point, and
starts one lookback period earlier. Both bounds depend on all of the visitor's rows, and the data can be
heavily skewed toward one id, such as a shared kiosk. So no step collects a visitor's rows in one task:

1. A narrow scan computes the journey bounds by aggregating by visitor and hour, then by visitor.
2. A second scan joins the bounds back on visitor *and hour*, and filters out rows outside the journey.
3. The remaining rows are aggregated by visit, without another shuffle, and then by visitor.

Features are declared as `FeatureGroup`s, and any number of groups share those two scans.

Visitors known to have few rows need only one shuffle: see `summarise_small_visitors`.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitcast.functions import hits
from visitcast.functions.sql import alias_exprs, alias_columns, quoted
from visitcast.functions.times import SECONDS_PER_DAY, SECONDS_PER_HOUR, floor_divide
from visitcast.operators.hits import (
    AggSpec,
    first_conversion_agg,
    filter_identified_visitors,
    select_with_hits,
    get_merge_exprs,
    get_value_exprs,
)
from visitcast.operators.joins import join_large


@dataclass(frozen=True)
class JourneySpec:
    """The conversion condition and lookback that bound a journey. With no lookback, all earlier visits are included."""

    conversion: str = hits.ON_PAYMENT_PAGE
    lookback_days: int | None = 30


@dataclass(frozen=True)
class FeatureGroup:
    """A group of journey features, as a column name -> SQL expression mapping for each aggregation level.

    `row` is evaluated on the session row. `joined` can also reference the visitor's `conversion` point,
    `last_visitid`, `visitid_threshold`, and whether the row is `in_first_hour` of the journey. `visit`
    aggregates the rows of a visit, and `visitor` aggregates the visits.

    At most one group may set `tallied`, an expression to compute value counts for. Each distinct non-null value
    reaches `visitor` as an extra row for its visit, with `tallied` and `times` set and the `visit` columns null.
    """

    row: Mapping[str, str] = field(default_factory=dict)
    joined: Mapping[str, str] = field(default_factory=dict)
    visit: Mapping[str, str] = field(default_factory=dict)
    visitor: Mapping[str, str] = field(default_factory=dict)
    tallied: str | None = None


@dataclass(frozen=True)
class WindowAssignment:
    """SQL expressions that assign a session row to windows, identified by target date.

    The row adds its visitor to the cohort of each date in the `cohort_dates` array, and is included in the
    windows from `first_date` to `last_date`.
    """

    cohort_dates: str
    first_date: str
    last_date: str


_IN_COHORT_AGG = AggSpec("array_contains(cohort_dates, target_date)", "max({})")


def before_conversion(hits_expr: str) -> str:
    """Build a `FeatureGroup.joined` expression that filters an array of hits to those before the conversion."""
    filtered_hits = (
        f"filter({hits_expr}, step -> step.hitnumber < conversion.hitnumber)"
    )
    return f"if(visitid = conversion.visitid, {filtered_hits}, {hits_expr})"


def summarise_visits(
    sessions: DataFrame,
    feature_groups: Sequence[FeatureGroup],
    conversion: str = hits.ON_PAYMENT_PAGE,
) -> DataFrame:
    """Return one row per visit up to the visitor's first conversion, with the feature groups' `visit` columns.

    No lookback applies, so journey bounds are not computed and the feature groups see only `conversion`. It is joined
    only to a converter's active hours from the conversion onward, and is null for all other rows.
    """
    conversion_agg = {"conversion": first_conversion_agg(conversion)}
    hours_from_conversion = (
        f"filter(hours, hour -> hour >= {hour_bucket_expr('conversion.visitid')})"
    )
    converted_hours = (
        _project_sessions(sessions, get_value_exprs(conversion_agg))
        .groupBy("clientid")
        .agg(
            *alias_columns(
                {"hours": "collect_set(visit_hour)", **get_merge_exprs(conversion_agg)}
            )
        )
        .where("conversion IS NOT NULL")
        .selectExpr(
            "clientid", f"explode({hours_from_conversion}) AS visit_hour", "conversion"
        )
    )
    projected = _project_sessions(
        sessions, _merged(group.row for group in feature_groups)
    )
    joined = join_large(
        projected, converted_hours, "clientid", "visit_hour", how="left"
    )
    return _aggregate_by_visit(
        joined.where("conversion IS NULL OR visitid <= conversion.visitid"),
        feature_groups,
    )


def summarise_visitors(
    sessions: DataFrame,
    feature_groups: Sequence[FeatureGroup],
    journey: JourneySpec,
    visitor_aggs: Mapping[str, AggSpec] | None = None,
    cohort: str | None = None,
) -> DataFrame:
    """Return one row per visitor with a journey, with its bounds and the feature groups' `visitor` columns.

    `visitor_aggs` are computed over all of a visitor's rows, including those outside the journey. If a `cohort`
    condition is given, only visitors with at least one matching row are included.
    """
    visitor_aggs = dict(visitor_aggs or {})
    cohort_agg = {"in_cohort": AggSpec(cohort, "max({})")} if cohort else {}
    bounds = compute_journey_bounds(sessions, journey, visitor_aggs | cohort_agg)
    if cohort:
        bounds = bounds.where("in_cohort")
    feature_groups = [*feature_groups, _passthrough_feature_group(visitor_aggs)]
    journey_rows = _filter_to_journeys(
        _project_sessions(sessions, _merged(group.row for group in feature_groups)),
        bounds,
        visitor_aggs,
    )
    return _aggregate_by_visitor(journey_rows, feature_groups)


def summarise_large_visitors(
    sessions: DataFrame,
    feature_groups: Sequence[FeatureGroup],
    journey: JourneySpec,
    visitor_aggs: Mapping[str, AggSpec],
    windows: WindowAssignment,
    num_partitions: int | None,
) -> DataFrame:
    """Compute the `summarise_visitors` result for each `target_date` cohort, for visitors with any number of rows.

    The full rows are shuffled once, by visitor and hour, and are replicated to their windows only by the join. If
    `num_partitions` is None, Spark chooses the partition count and can split a skewed hour.
    """
    window_rows = (
        _project_sessions(
            sessions, _journey_bound_exprs(journey, visitor_aggs) | asdict(windows)
        )
        .withColumn("target_date", F.expr("explode(sequence(first_date, last_date))"))
        .withColumn("in_cohort", F.expr(_IN_COHORT_AGG.value))
    )
    bounds = _aggregate_journey_bounds(
        window_rows,
        journey,
        {**visitor_aggs, "in_cohort": _IN_COHORT_AGG},
        "target_date",
    ).where("in_cohort")
    feature_groups = [*feature_groups, _passthrough_feature_group(visitor_aggs)]
    projected = _project_sessions(
        sessions, _merged(group.row for group in feature_groups) | asdict(windows)
    )
    partitioned = (
        projected.repartition(num_partitions, "clientid", "visit_hour")
        if num_partitions
        else projected
    )
    journey_rows = _filter_to_journeys(partitioned, bounds, visitor_aggs, "target_date")
    return _aggregate_by_visitor(
        journey_rows.where("target_date BETWEEN first_date AND last_date"),
        feature_groups,
        "target_date",
    )


def summarise_small_visitors(
    sessions: DataFrame,
    feature_groups: Sequence[FeatureGroup],
    journey: JourneySpec,
    visitor_aggs: Mapping[str, AggSpec],
    windows: WindowAssignment,
    num_partitions: int,
) -> DataFrame:
    """Compute the `summarise_visitors` result for each `target_date` cohort, with one shuffle for all cohorts.

    All of a visitor's rows go to one partition, so no visitor may have a very large number of rows. Rows are
    replicated to their windows only after the shuffle. The journey must have a lookback.
    """
    visitor_window = "OVER (PARTITION BY clientid, target_date)"
    feature_groups, all_aggs = [
        *feature_groups,
        _passthrough_feature_group(visitor_aggs),
    ], _with_conversion_agg(journey, visitor_aggs)
    target_dates = "filter(array_distinct(flatten(cohort_dates)), day -> day BETWEEN first_date AND last_date)"
    preconversion_visitid = (
        "if(conversion IS NULL OR opening < conversion, visitid, NULL)"
    )
    journey_rows = (
        _project_sessions(
            sessions,
            _merged(
                [
                    _journey_bound_exprs(journey, visitor_aggs),
                    asdict(windows),
                    *(group.row for group in feature_groups),
                ]
            ),
        )
        .repartition(num_partitions, "clientid")
        .withColumn(
            "cohort_dates",
            F.expr("collect_set(cohort_dates) OVER (PARTITION BY clientid)"),
        )
        .withColumn("target_date", F.expr(f"explode({target_dates})"))
        .withColumns(
            {
                name: F.expr(agg.over(name, visitor_window))
                for name, agg in all_aggs.items()
            }
        )
        .withColumn(
            "last_visitid",
            F.expr(
                f"max(if(opening IS NULL, NULL, {preconversion_visitid})) {visitor_window}"
            ),
        )
        .withColumn(
            "visitid_threshold",
            F.expr(f"last_visitid - {journey.lookback_days * SECONDS_PER_DAY}"),
        )
        .where("visitid BETWEEN visitid_threshold AND last_visitid")
        .withColumns(
            {
                name: F.expr(f"if(visitid = last_visitid, {quoted(name)}, NULL)")
                for name in visitor_aggs
            }
        )
        .withColumn(
            "in_first_hour", F.expr(f"visit_hour = min(visit_hour) {visitor_window}")
        )
    )
    return _aggregate_by_visitor(journey_rows, feature_groups, "target_date")


def hour_bucket_expr(visitid: str) -> str:
    """Build the hour bucket expression used to distribute a visitor's rows across partitions."""
    return floor_divide(visitid, SECONDS_PER_HOUR)


def compute_journey_bounds(
    sessions: DataFrame, journey: JourneySpec, visitor_aggs: Mapping[str, AggSpec]
) -> DataFrame:
    """Compute each visitor's conversion point, journey bounds, last visit per active hour and `visitor_aggs`.

    A row's `opening` is its first interactive hit. In each hour, the last `opening` before that hour's first
    conversion is a candidate for the journey's end, and the latest candidate up to the visitor's conversion
    is selected. The collected arrays are bounded in size: an hour has 3,600 visit ids, and a year 8,760 hours.
    """
    return _aggregate_journey_bounds(
        _project_sessions(sessions, _journey_bound_exprs(journey, visitor_aggs)),
        journey,
        visitor_aggs,
    )


def _with_conversion_agg(
    journey: JourneySpec, visitor_aggs: Mapping[str, AggSpec]
) -> dict[str, AggSpec]:
    return {**visitor_aggs, "conversion": first_conversion_agg(journey.conversion)}


def _journey_bound_exprs(
    journey: JourneySpec, visitor_aggs: Mapping[str, AggSpec]
) -> dict[str, str]:
    return {
        "opening": hits.first_hit_position(hits.IS_INTERACTION),
        **get_value_exprs(_with_conversion_agg(journey, visitor_aggs)),
    }


def _aggregate_journey_bounds(
    df: DataFrame,
    journey: JourneySpec,
    visitor_aggs: Mapping[str, AggSpec],
    *extra_keys: str,
) -> DataFrame:
    merge_exprs = get_merge_exprs(_with_conversion_agg(journey, visitor_aggs))
    hourly_last_visitid = "array_max(filter(openings, start -> conversion IS NULL OR start < conversion)).visitid"
    last_visitid = "array_max(filter(hourly_lasts, id -> conversion IS NULL OR id <= conversion.visitid))"
    if journey.lookback_days is None:
        threshold = f"array_min(hour_ends) - {SECONDS_PER_HOUR}"
    else:
        threshold = f"last_visitid - {journey.lookback_days * SECONDS_PER_DAY}"
    hourly_arrays = {
        "hour_ends": "collect_list(hour_end)",
        "hourly_lasts": f"collect_list({hourly_last_visitid})",
    }
    return (
        df.groupBy("clientid", *extra_keys, "visit_hour")
        .agg(
            *alias_columns(
                {
                    "hour_end": "max(visitid)",
                    "openings": "collect_set(opening)",
                    **merge_exprs,
                }
            )
        )
        .groupBy("clientid", *extra_keys)
        .agg(*alias_columns(hourly_arrays | merge_exprs))
        .selectExpr("*", f"{last_visitid} AS last_visitid")
        .where("last_visitid IS NOT NULL")
        .selectExpr("*", f"{threshold} AS visitid_threshold")
    )


def _passthrough_feature_group(columns: Iterable[str]) -> FeatureGroup:
    passthrough_aggs = {name: f"first({quoted(name)}, true)" for name in columns}
    return FeatureGroup(visit=passthrough_aggs, visitor=passthrough_aggs)


def _filter_to_journeys(
    df: DataFrame, bounds: DataFrame, passthrough_cols: Iterable[str], *extra_keys: str
) -> DataFrame:
    in_journey = f"id -> id >= visitid_threshold AND {hour_bucket_expr('id')} <= {hour_bucket_expr('last_visitid')}"
    hours = bounds.selectExpr(
        "*",
        f"posexplode(sort_array(filter(hour_ends, {in_journey}))) AS (place, hour_end)",
    )
    bounds_by_hour = hours.selectExpr(
        "clientid",
        *extra_keys,
        f"{hour_bucket_expr('hour_end')} AS visit_hour",
        "conversion",
        "last_visitid",
        "visitid_threshold",
        "place = 0 AS in_first_hour",
        # These columns are only passed through, so attach them to the last hour only.
        *alias_exprs(
            {
                name: f"if(hour_end >= last_visitid, {quoted(name)}, NULL)"
                for name in passthrough_cols
            }
        ),
    )
    joined = join_large(df, bounds_by_hour, "clientid", "visit_hour")
    return joined.where("visitid BETWEEN visitid_threshold AND last_visitid")


def _project_sessions(sessions: DataFrame, exprs: Mapping[str, str]) -> DataFrame:
    """Filter to identified visitors and select the visit keys, the hour bucket and the given expressions."""
    hour_expr = f"{hour_bucket_expr('visitid')} AS visit_hour"
    return select_with_hits(
        filter_identified_visitors(sessions),
        "clientid",
        "visitid",
        hour_expr,
        *alias_exprs(exprs),
    )


def _aggregate_by_visit(
    df: DataFrame, feature_groups: Sequence[FeatureGroup], *visitor_columns: str
) -> DataFrame:
    """Aggregate rows by visit. No extra shuffle is needed, as the join has partitioned them by visitor and hour."""
    joined = df.selectExpr(
        "*", *alias_exprs(_merged(group.joined for group in feature_groups))
    )
    keys = ["clientid", "visit_hour", "visitid", *visitor_columns]
    agg_exprs = _merged(group.visit for group in feature_groups)
    if counted_expr := _merged(
        {"tallied": group.tallied} for group in feature_groups if group.tallied
    ).get("tallied"):
        explode_expr = f"explode(if({counted_expr} IS NULL, array(NULL), array(NULL, {counted_expr}))) AS tallied"
        joined = joined.selectExpr("*", explode_expr)
        keys = [*keys, "tallied"]
        agg_exprs = {
            name: f"if(tallied IS NULL, {agg_expr}, NULL)"
            for name, agg_expr in agg_exprs.items()
        }
        agg_exprs["times"] = "count(*)"
    return joined.groupBy(*keys).agg(*alias_columns(agg_exprs))


def _aggregate_by_visitor(
    df: DataFrame, feature_groups: Sequence[FeatureGroup], *extra_keys: str
) -> DataFrame:
    bound_aggs = {
        "last_visitid": "max(last_visitid)",
        "visitid_threshold": "max(visitid_threshold)",
    }
    visits = _aggregate_by_visit(df, feature_groups, *extra_keys, *bound_aggs)
    agg_exprs = bound_aggs | _merged(group.visitor for group in feature_groups)
    return visits.groupBy("clientid", *extra_keys).agg(*alias_columns(agg_exprs))


def _merged(expr_maps: Iterable[Mapping[str, str]]) -> dict[str, str]:
    merged: dict[str, str] = {}
    for expr_map in expr_maps:
        for name, expression in expr_map.items():
            if merged.setdefault(name, expression) != expression:
                raise ValueError(f"two facets define the column {name} differently")
    return merged
