"""Session aggregations that give the same results on streaming and batch DataFrames.

No watermark is set because rows can arrive months late and must still be counted. The state store holds a few
values per visitor or visit rather than raw rows, and each micro-batch updates only the keys it contains.
"""

from pyspark.sql import DataFrame

from visitcast.columns import LABEL
from visitcast.functions import hits
from visitcast.functions.sql import alias_exprs, alias_columns, explode_records
from visitcast.functions.times import parse_shard_date
from visitcast.operators.hits import (
    INTERACTION_COUNT_AGG,
    first_conversion_agg,
    flag_agg,
    filter_identified_visitors,
    select_with_hits,
    aggregate_visitor_hits,
)


def visitor_labels(
    sessions_df: DataFrame,
    positive: str = hits.HAS_TRANSACTION,
    conversion: str = hits.ON_PAYMENT_PAGE,
) -> DataFrame:
    """Compute each visitor's label, interaction count and first conversion point."""
    aggs = {
        LABEL: flag_agg(positive),
        "num_interactions": INTERACTION_COUNT_AGG,
        "point": first_conversion_agg(conversion),
    }
    return aggregate_visitor_hits(sessions_df, aggs).selectExpr(
        "* EXCEPT (point)",
        "point.visitid AS conversion_visitid",
        "point.hitnumber AS conversion_hitnumber",
    )


def merge_visits(sessions_df: DataFrame) -> DataFrame:
    """Return one row per visit, deduplicating redelivered rows and merging fragments split at midnight."""
    fragment_exprs = {
        "hit_numbers": "hits.hitnumber",
        "first_moment": "visitstarttime * 1000 + array_min(hits.time)",
        "last_moment": "visitstarttime * 1000 + array_max(hits.time)",
        "transaction_ids": "array_compact(hits.transaction.transactionid)",
    }
    # collect_set deduplicates redelivered rows, so a visit's state grows only with its distinct fragments.
    fragments_agg = "collect_set(struct(visitstarttime, hit_numbers))"
    # Use string keys: array_distinct hashes strings but compares structs pairwise.
    fragment_hit_keys = "transform(piece.hit_numbers, number -> concat_ws(':', piece.visitstarttime, number))"
    visit_hit_keys = f"flatten(array_compact(transform({fragments_agg}, piece -> {fragment_hit_keys})))"
    visit_aggs = {
        "pieces": f"bigint(size(array_distinct({fragments_agg}.visitstarttime)))",
        "first_shard": "min(table_suffix)",
        "last_shard": "max(table_suffix)",
        "hit_count": f"bigint(size(array_distinct({visit_hit_keys})))",
        "first_hit_time": "timestamp_millis(min(first_moment))",
        "last_hit_time": "timestamp_millis(max(last_moment))",
        "transactions": "bigint(size(array_distinct(flatten(collect_set(transaction_ids)))))",
    }
    return (
        filter_identified_visitors(sessions_df)
        .selectExpr(
            "clientid",
            "visitid",
            "visitstarttime",
            "table_suffix",
            *alias_exprs(fragment_exprs),
        )
        .groupBy("clientid", "visitid")
        .agg(*alias_columns(visit_aggs))
    )


def daily_cohorts(
    sessions_df: DataFrame, positive: str = hits.HAS_TRANSACTION
) -> DataFrame:
    """Compute exact counts of rows, late rows, visitors, visits and converters per visit date.

    Structured Streaming does not support distinct aggregations, so visits, visitors and converters are
    deduplicated per day and then counted. Visits are deduplicated first to limit skew: a high-volume
    visitor sends only distinct visit records to the second stage.
    """
    session_flags_df = select_with_hits(
        filter_identified_visitors(sessions_df),
        f"{parse_shard_date('visitdate')} AS visit_day",
        "clientid",
        "visitid",
        "table_suffix > visitdate AS is_late",
        f"{hits.any_hit(positive)} AS converted",
    )
    entities_expr = explode_records(
        [
            {"kind": "'visit'", "visit": "visitid"},
            {"kind": "'visitor'", "visit": "0L"},
            {"kind": "if(converted, 'converter', NULL)", "visit": "0L"},
        ]
    )
    distinct_entities_df = (
        session_flags_df.drop("is_late")
        .dropDuplicates()
        .selectExpr("visit_day", "clientid", entities_expr)
        .where("kind IS NOT NULL")
        .dropDuplicates()
        .select("visit_day", "kind")
    )
    count_aggs = {
        "session_rows": "count_if(kind IN ('row', 'late row'))",
        "late_rows": "count_if(kind = 'late row')",
        "visitors": "count_if(kind = 'visitor')",
        "visits": "count_if(kind = 'visit')",
        "converters": "count_if(kind = 'converter')",
    }
    return (
        session_flags_df.selectExpr(
            "visit_day", "if(is_late, 'late row', 'row') AS kind"
        )
        .unionByName(distinct_entities_df)
        .groupBy("visit_day")
        .agg(*alias_columns(count_aggs))
    )
