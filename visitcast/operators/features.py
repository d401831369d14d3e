"""Build the labelled visitor feature table used for model training and scoring."""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitcast.columns import LABEL, ROW_KEYS
from visitcast.functions import hits
from visitcast.functions.sql import literal, literal_list, alias_exprs, quoted
from visitcast.functions.text import parse_decimal
from visitcast.functions.times import days_between, parse_shard_date
from visitcast.operators import facets
from visitcast.operators.hits import (
    INTERACTION_COUNT_AGG,
    AggSpec,
    flag_agg,
    filter_identified_visitors,
    filter_sessions_by_hit,
)
from visitcast.operators.journeys import (
    FeatureGroup,
    JourneySpec,
    WindowAssignment,
    hour_bucket_expr,
    summarise_large_visitors,
    summarise_small_visitors,
    summarise_visitors,
)
from visitcast.operators.ranking import task_count
from visitcast.operators.visitors import with_touch_columns
from visitcast.sources.schemas import BEHAVIOUR_TYPES, HISTORY_TYPES
from visitcast.sources.tables import materialise
from visitcast.windows import RunWindow


@dataclass(frozen=True)
class FeatureRules:
    """Shop-specific feature configuration. Rules are conditions on a hit; see `functions.hits`.

    Attributes:
        label_column: The name of the label column.
        positive_terms: A visitor is labelled 1 if any hit matches any of these rules.
        conversion: The first hit matching this rule and all later hits are excluded from the features.
        flags: Additional 0/1 columns, as name -> rule.
        brand: If given, only session rows with an impression of one of this brand's products are used.
        purchase_history: Whether to add bounces, time on site, revenue and the products bought.
        single_touch: Whether to return one row per visitor instead of one per pair of first and last touch.
    """

    label_column: str = LABEL
    positive_terms: tuple[str, ...] = (hits.HAS_TRANSACTION,)
    conversion: str = hits.ON_PAYMENT_PAGE
    flags: Mapping[str, str] = field(default_factory=dict)
    brand: str | None = None
    purchase_history: bool = False
    single_touch: bool = False

    def __post_init__(self) -> None:
        for rule in (
            hits.any_of(self.positive_terms),
            self.conversion,
            *self.flags.values(),
        ):
            if not hits.get_referenced_fields(rule):
                raise ValueError(
                    f"{rule!r} names none of the hit fields {list(hits.HIT_FIELDS)} as hit.<field>"
                )
        name_counts = Counter(
            [
                *ROW_KEYS,
                *BEHAVIOUR_TYPES,
                *HISTORY_TYPES,
                *self.flags,
                self.label_column,
            ]
        )
        if duplicates := [name for name, count in name_counts.items() if count > 1]:
            raise ValueError(
                f"the feature table already has columns named {duplicates}"
            )


ACCOUNT_FLAGS = {
    "create_account": hits.is_event("account", "create"),
    "clicks_join": hits.is_event("cta", "join"),
}

# Rules that produce every column the production model reads.
SERVING_RULES = FeatureRules(flags=ACCOUNT_FLAGS, purchase_history=True)

# A visitor with more session rows than this, such as a shared kiosk, is never shuffled into a single task.
SMALL_VISITOR_ROWS = 1_000
# Session rows per task, counting each row once for every window that it may be replicated to.
_REPLICATED_ROWS_PER_TASK = 200_000

# The lowest visit number for each date the visitor was active. This is at most one entry per calendar day, and
# enough to find the previous visit's date once the latest visit number is known, without another scan.
_VISIT_DATES_AGG = AggSpec(
    "array(struct(visitdate, visitnumber))",
    """aggregate(
        sort_array(flatten(collect_set({}))),
        array()::array<struct<visitdate: string, visitnumber: bigint>>,
        (seen, x) -> if(try_element_at(seen, -1).visitdate <=> x.visitdate, seen, array_append(seen, x))
    )""",
)
_PREVIOUS_VISIT_DATE = "array_max(filter(visit_calendar, x -> x.visitnumber < latest_visit_number).visitdate)"

_DERIVED_COLUMNS = {
    "geonetwork_latitude": parse_decimal("geonetwork_latitude"),
    "geonetwork_longitude": parse_decimal("geonetwork_longitude"),
    "days_since_last_visit": f"coalesce({days_between(_PREVIOUS_VISIT_DATE, 'date_latest_visit')} + 1, 0)",
}


def build_features(
    sessions: DataFrame, window: RunWindow, rules: FeatureRules = FeatureRules()
) -> DataFrame:
    """Build the features and label for the window's cohort, using two pruned scans of the window's shards.

    The label uses every scanned hit, while behavioural features stop at the conversion point. Visitors
    without an interactive hit before that point have no behaviour to learn from and are dropped.
    """
    window_sessions = _filter_sessions(sessions, window, rules)
    journey_spec = JourneySpec(rules.conversion, window.lookback_days)
    visitors = summarise_visitors(
        window_sessions,
        _get_feature_groups(rules),
        journey_spec,
        _build_agg_specs(rules),
        window.is_targeted,
    )
    features = with_touch_columns(visitors).selectExpr(*_feature_columns(rules))
    return features.selectExpr("*", f"{literal(window.target_date)} AS target_date")


def build_bulk_features(
    sessions: DataFrame, window: RunWindow, rules: FeatureRules = FeatureRules()
) -> DataFrame:
    """Build the `build_features` output with less shuffle, at the cost of an eager job to count rows per visitor."""
    target_date = literal(window.target_date)
    assignment = WindowAssignment(
        f"if({window.is_targeted}, array({target_date}), NULL)",
        target_date,
        target_date,
    )
    return _build_features_by_visitor_size(
        filter_identified_visitors(_filter_sessions(sessions, window, rules)),
        assignment,
        1,
        window.lookback_days,
        rules,
    )


def build_daily_features(
    sessions: DataFrame,
    days: Sequence[date],
    lookback_days: int,
    rules: FeatureRules = FeatureRules(),
) -> DataFrame:
    """Build the `build_features` output for the daily window of each of `days`, sharing scans across all days.

    A session row is replicated only to the windows that scan it and have its visitor in their cohort.
    """
    full_window = RunWindow(min(days), max(days) + timedelta(1), lookback_days)
    rows = filter_identified_visitors(
        _filter_sessions(sessions, full_window, rules)
    ).selectExpr("*", f"{parse_shard_date('table_suffix')} AS shard")
    cohort_dates = (
        f"filter(array(shard - 1, shard), day -> day IN ({literal_list(days)}))"
    )
    assignment = WindowAssignment(cohort_dates, "shard - 1", f"shard + {lookback_days}")
    return _build_features_by_visitor_size(
        rows, assignment, min(len(days), lookback_days + 2), lookback_days, rules
    )


def _build_features_by_visitor_size(
    rows: DataFrame,
    assignment: WindowAssignment,
    windows_per_row: int,
    lookback_days: int,
    rules: FeatureRules,
) -> DataFrame:
    """Build features for all assigned windows, aggregating small visitors directly and large ones by hour bucket."""
    # A row puts its visitor into at most two cohorts. All small visitors are grouped under a null clientid.
    size_estimates = materialise(
        rows.groupBy("clientid")
        .agg(F.expr("count(*) AS size"))
        .groupBy(F.expr(f"if(size > {SMALL_VISITOR_ROWS}, clientid, NULL) AS clientid"))
        .agg(F.expr(f"sum(size * least(2 * size, {windows_per_row})) AS copies"))
    )
    replicated_counts = dict(
        size_estimates.groupBy(F.expr("if(clientid IS NULL, 'small', 'large')"))
        .sum("copies")
        .collect()
    )
    partition_counts = {
        size: task_count(rows.sparkSession, count, _REPLICATED_ROWS_PER_TASK)
        for size, count in replicated_counts.items()
    }
    summary_args = (
        _get_feature_groups(rules),
        JourneySpec(rules.conversion, lookback_days),
        _build_agg_specs(rules),
        assignment,
    )
    columns = [*_feature_columns(rules), "target_date"]

    small_visitor_rows = (
        rows.join(size_estimates, "clientid", "left_anti")
        if "large" in partition_counts
        else rows
    )
    visitors = summarise_small_visitors(
        small_visitor_rows, *summary_args, partition_counts.get("small", 1)
    )
    features = with_touch_columns(visitors, spread=False).selectExpr(*columns)
    if "large" not in partition_counts:
        return features
    large_visitor_rows = rows.join(size_estimates, "clientid", "left_semi")
    skewed_hours = (
        large_visitor_rows.groupBy("clientid", F.expr(hour_bucket_expr("visitid")))
        .count()
        .where(F.col("count") > _REPLICATED_ROWS_PER_TASK)
    )
    visitors = summarise_large_visitors(
        large_visitor_rows,
        *summary_args,
        partition_counts["large"] if skewed_hours.isEmpty() else None,
    )
    return features.unionByName(with_touch_columns(visitors).selectExpr(*columns))


def _filter_sessions(
    sessions: DataFrame, window: RunWindow, rules: FeatureRules
) -> DataFrame:
    window_sessions = sessions.where(window.is_scanned)
    return (
        window_sessions
        if rules.brand is None
        else filter_sessions_by_hit(
            window_sessions, hits.has_brand_impression(rules.brand)
        )
    )


def _get_feature_groups(rules: FeatureRules) -> list[FeatureGroup]:
    groups = [
        facets.ENGAGEMENT,
        facets.LAST_VISIT_ATTRIBUTES,
        facets.FREQUENCY,
        facets.build_touch_features(rules.single_touch),
    ]
    return [*groups, facets.PURCHASES] if rules.purchase_history else groups


def _build_agg_specs(rules: FeatureRules) -> dict[str, AggSpec]:
    # Flags use numbered aliases so that shop-defined names cannot collide with intermediate columns.
    flag_rules = [*rules.flags.values(), hits.any_of(rules.positive_terms)]
    flag_aggs = {f"flag_{i}": flag_agg(rule) for i, rule in enumerate(flag_rules)}
    return {
        "num_interactions": INTERACTION_COUNT_AGG,
        "visit_calendar": _VISIT_DATES_AGG,
        **flag_aggs,
    }


def _feature_columns(rules: FeatureRules) -> list[str]:
    columns = [
        "clientid",
        *BEHAVIOUR_TYPES,
        *(HISTORY_TYPES if rules.purchase_history else ()),
    ]
    flag_columns = {
        name: f"flag_{i}" for i, name in enumerate([*rules.flags, rules.label_column])
    }
    return alias_exprs(
        {name: _DERIVED_COLUMNS.get(name, quoted(name)) for name in columns}
        | flag_columns
    )
