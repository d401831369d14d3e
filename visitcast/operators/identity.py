"""Link visitors to customer accounts, and filter rows by a list of visitors."""

from pyspark.sql import DataFrame

from visitcast.functions.sql import literal, alias_columns
from visitcast.functions.times import parse_shard_date
from visitcast.operators.bloom import with_bloom_membership
from visitcast.operators.hits import filter_identified_visitors
from visitcast.operators.joins import SaltedGroups
from visitcast.sources.tables import materialise

_ACCOUNT_NUMBER_PATTERN = r"^[0-9]{1,18}\z"


def sign_in_map(
    sessions: DataFrame, crm_users: DataFrame, dimension_index: int = 11
) -> DataFrame:
    """Return one row per visitor and account that they signed in to, read from a custom dimension."""
    is_sign_in = f"entry.index = {literal(dimension_index)} AND entry.value RLIKE {literal(_ACCOUNT_NUMBER_PATTERN)}"
    sign_in_aggs = {
        "first_seen": "min(day)",
        "last_seen": "max(day)",
        "visits": "count(DISTINCT visitid)",
    }
    visitor_accounts = materialise(
        filter_identified_visitors(sessions)
        .selectExpr(
            "clientid", "visitid", "visitdate", "explode(customdimensions) AS entry"
        )
        .where(is_sign_in)
        .selectExpr(
            "clientid",
            "visitid",
            f"{parse_shard_date('visitdate')} AS day",
            "try_cast(entry.value AS bigint) AS crm_id",
        )
        .groupBy("clientid", "crm_id")
        .agg(*alias_columns(sign_in_aggs))
    )
    # Salt the join to avoid skew: a shared account can have very many devices.
    accounts = SaltedGroups(visitor_accounts, "crm_id", spread_by="clientid")
    known_accounts = crm_users.selectExpr("crm_id", "true AS known").distinct()
    return accounts.attach(
        accounts.summary(associated_clientids="count(*)").join(
            known_accounts, "crm_id", "left"
        )
    ).selectExpr(
        "clientid",
        "crm_id",
        *sign_in_aggs,
        "associated_clientids",
        "known IS NOT NULL AS in_crm",
    )


def resolve_customer_devices(sign_ins: DataFrame, crm_users: DataFrame) -> DataFrame:
    """Return (clientid, known_accounts, excluded_by) for each cookie linked to a customer in the CRM or by sign-in.

    `sign_ins` comes from `sign_in_map`. Links are not transitive: a shared device does not make its other accounts known.
    """
    by_account = sign_ins.where("in_crm").selectExpr("clientid", "true AS signed_in")
    by_cookie = crm_users.where("clientid IS NOT NULL").selectExpr(
        "clientid", "false AS signed_in"
    )
    match_aggs = {
        "known_accounts": "count_if(signed_in)",
        "excluded_by": "if(bool_and(signed_in), 'account', 'cookie')",
    }
    return (
        by_account.unionByName(by_cookie)
        .groupBy("clientid")
        .agg(*alias_columns(match_aggs))
    )


def exclude_visitors(
    rows: DataFrame, excluded: DataFrame | None, enabled: bool = True
) -> DataFrame:
    """Drop rows whose clientid is in `excluded`, unless the exclusion is disabled."""
    if not enabled or excluded is None:
        return rows
    return rows.join(_distinct_visitor_ids(excluded), "clientid", "left_anti")


def filter_to_visitors(rows: DataFrame, visitors: DataFrame) -> DataFrame:
    """Keep rows whose clientid is in `visitors`."""
    return rows.join(_distinct_visitor_ids(visitors), "clientid", "left_semi")


def prefilter_to_cohort(sessions: DataFrame, cohort_condition: str) -> DataFrame:
    """Use a Bloom filter to drop visitors with no row matching `cohort_condition`, before any shuffle.

    A few false positives may pass, so this is only an optimisation for jobs that apply the exact cohort filter later.
    """
    members = materialise(sessions.where(cohort_condition).select("clientid"))
    return (
        with_bloom_membership(sessions, members, "clientid", "may_belong")
        .where("may_belong")
        .drop("may_belong")
    )


def _distinct_visitor_ids(visitors: DataFrame) -> DataFrame:
    """Deduplicate visitor ids in a way that lets Spark split a hot key on the other side of a join.

    Spark splits a skewed join only if both sides come straight from a shuffle. Grouping by the id's
    bytes stops the join from reusing this aggregate's partitioning, which would prevent the split.
    """
    return (
        visitors.where("clientid IS NOT NULL")
        .selectExpr("binary(clientid) AS id_bytes")
        .distinct()
        .selectExpr("string(id_bytes) AS clientid")
    )
