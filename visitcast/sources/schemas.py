"""Explicit schemas for the input tables.

These avoid a schema inference job and keep IDs and yyyyMMdd partition values as strings.
"""

from collections.abc import Iterable

from visitcast.columns import LABEL
from visitcast.functions.sql import quoted

SESSIONS_SCHEMA = """
    clientid string,
    visitid bigint,
    visitnumber bigint,
    visitstarttime bigint,
    visitdate string,
    channelgrouping string,
    totals struct<newvisits: bigint, bounces: bigint, sessionqualitydim: bigint, timeonsite: bigint>,
    trafficsource struct<source: string, medium: string, keyword: string, istruedirect: boolean>,
    device struct<browser: string, operatingsystem: string, ismobile: boolean, devicecategory: string>,
    geonetwork struct<region: string, latitude: string, longitude: string>,
    customdimensions array<struct<index: bigint, value: string>>,
    hits array<struct<
        hitnumber: bigint,
        time: bigint,
        type: string,
        isinteraction: boolean,
        page: struct<pagepath: string>,
        eventinfo: struct<eventcategory: string, eventaction: string>,
        transaction: struct<transactionid: string, transactionrevenue: bigint>,
        product: array<struct<
            productsku: string, productbrand: string, v2productcategory: string, isimpression: boolean
        >>
    >>,
    table_suffix string
"""

# Visitor behaviour columns common to all feature tables, in schema order.
BEHAVIOUR_TYPES = {
    "count_session": "bigint",
    "count_hit": "bigint",
    "channelgrouping": "string",
    "totals_newvisits": "bigint",
    "device_browser": "string",
    "device_operatingsystem": "string",
    "device_ismobile": "boolean",
    "device_devicecategory": "string",
    "geonetwork_region": "string",
    "geonetwork_latitude": "double",
    "geonetwork_longitude": "double",
    "historic_session": "bigint",
    "historic_session_page": "bigint",
    "current_session": "bigint",
    "youtube": "bigint",
    "avg_session_time": "double",
    "avg_session_time_page": "double",
    "single_page_rate": "double",
    "sessionqualitydim": "bigint",
    "last_visitid": "bigint",
    "latest_visit_id": "bigint",
    "visitid_threshold": "bigint",
    "earliest_visit_id": "bigint",
    "earliest_visit_number": "bigint",
    "latest_visit_number": "bigint",
    "time_earliest_visit": "double",
    "time_latest_visit": "double",
    "avg_visit_time": "double",
    "days_since_last_visit": "bigint",
    "days_since_first_visit": "bigint",
    "visits_per_day": "double",
    "bounce_rate": "double",
    "earliest_source": "string",
    "latest_source": "string",
    "earliest_medium": "string",
    "latest_medium": "string",
    "earliest_keyword": "string",
    "latest_keyword": "string",
    "earliest_istruedirect": "boolean",
    "latest_istruedirect": "boolean",
    "num_interactions": "bigint",
}

# Additional columns included when the feature rules enable purchase history.
HISTORY_TYPES = {
    "bounces": "bigint",
    "time_on_site": "bigint",
    "transactionrevenue": "double",
    "products_array": "string",
}


def sessions(visitor_id_column: str) -> str:
    """Return the session schema with a custom visitor ID column name."""
    return SESSIONS_SCHEMA.replace("clientid", quoted(visitor_id_column))


def build_feature_schema(flags: Iterable[str], label: str = LABEL) -> str:
    """Build a feature table schema that includes purchase history and shop-specific flags."""
    column_types = {"clientid": "string", **BEHAVIOUR_TYPES, **HISTORY_TYPES}
    column_types |= {**dict.fromkeys([*flags, label], "bigint"), "target_date": "date"}
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in column_types.items()
    )


def daily_results(label: str = LABEL) -> str:
    """Return the schema of the stored predictions for a label."""
    probs_field = (
        f"{quoted(f'predicted_{label}_probs')} array<struct<label: int, prob: double>>"
    )
    return f"clientid string, {probs_field}, prediction_date date"


FEATURE_ROWS_SCHEMA = build_feature_schema(["create_account", "clicks_join"])
DAILY_RESULTS_SCHEMA = daily_results()

MODEL_TERMS_SCHEMA = """
    model_name string, kind string, input_column string, category string,
    center double, spread double, fill_value double, weight double
"""

HOLDOUT_SCORES_SCHEMA = (
    "clientid string, model_name string, prob double, has_converted bigint"
)
CRM_USERS_SCHEMA = "crm_id bigint, clientid string, added_at timestamp"
DESTINATIONS_SCHEMA = "account_name string, account_id string, web_property_id string, custom_data_source_id string"
EVENTS_SCHEMA = "event_id bigint, ts timestamp, user_id bigint, event_type string"

SCHEMAS_BY_TABLE = {
    "web_sessions": SESSIONS_SCHEMA,
    "training_rows": FEATURE_ROWS_SCHEMA,
    "prediction_rows": FEATURE_ROWS_SCHEMA,
    "daily_results": DAILY_RESULTS_SCHEMA,
    "holdout_scores": HOLDOUT_SCORES_SCHEMA,
    "crm_users": CRM_USERS_SCHEMA,
    "model_terms": MODEL_TERMS_SCHEMA,
    "upload_destinations": DESTINATIONS_SCHEMA,
    "events": EVENTS_SCHEMA,
}
