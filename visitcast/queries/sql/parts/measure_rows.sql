-- The training rows' keys, label and measures, the measures as doubles.
SELECT clientid, target_date, has_converted, COLUMNS([
    'count_session', 'count_hit', 'totals_newvisits', 'historic_session', 'historic_session_page',
    'current_session', 'avg_session_time', 'avg_session_time_page', 'single_page_rate', 'sessionqualitydim',
    'earliest_visit_number', 'latest_visit_number', 'time_earliest_visit', 'time_latest_visit', 'avg_visit_time',
    'days_since_first_visit', 'visits_per_day', 'bounce_rate', 'num_interactions', 'time_on_site', 'create_account',
    'clicks_join', 'geonetwork_latitude', 'geonetwork_longitude', 'transactionrevenue', 'days_since_last_visit',
    'bounces'
])::DOUBLE
FROM training_rows
