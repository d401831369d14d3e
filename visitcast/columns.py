"""Column groups of the feature table, and the placeholders and delimiters used in its string columns."""

LABEL = "has_converted"
ROW_KEYS = ("clientid", "target_date")

PREDICTORS = (
    "count_session",
    "count_hit",
    "totals_newvisits",
    "historic_session",
    "historic_session_page",
    "current_session",
    "avg_session_time",
    "avg_session_time_page",
    "single_page_rate",
    "sessionqualitydim",
    "earliest_visit_number",
    "latest_visit_number",
    "time_earliest_visit",
    "time_latest_visit",
    "avg_visit_time",
    "days_since_first_visit",
    "visits_per_day",
    "bounce_rate",
    "num_interactions",
    "time_on_site",
    "create_account",
    "clicks_join",
)

NUMERIC_COLUMNS = (
    *PREDICTORS,
    "geonetwork_latitude",
    "geonetwork_longitude",
    "transactionrevenue",
    "days_since_last_visit",
    "bounces",
)

CATEGORICAL_COLUMNS = (
    "channelgrouping",
    "device_browser",
    "device_operatingsystem",
    "device_devicecategory",
    "geonetwork_region",
    "earliest_source",
    "latest_source",
    "earliest_medium",
    "latest_medium",
    "earliest_keyword",
    "latest_keyword",
    "device_ismobile",
    "earliest_istruedirect",
    "latest_istruedirect",
)

# The export's placeholder for missing values, and the delimiters used in products_array.
NOT_SET = "(not set)"
VISIT_SEPARATOR = "////"
TAG_SEPARATOR = "---"

# Maps each product flag to the substring of products_array that sets it.
PRODUCT_FLAGS = {
    "fresh_food": "fresh_food",
    "breakfast": "breakfast",
    "cleaning_and_household": "cleaning_&_household",
    "pet_supplies": "pet_supplies",
}
