-- All feature columns for the window in the relation run(target_date, target_days).
WITH scanned AS (
    SELECT *, strptime(table_suffix, '%Y%m%d')::DATE - (SELECT target_date FROM run) AS days_after_target
    FROM web_sessions
    WHERE days_after_target BETWEEN -30 AND (SELECT target_days FROM run)
), joined AS (
    WITH web_sessions AS (FROM scanned)
    SELECT * REPLACE (
        if(isfinite(try_cast(geonetwork_latitude AS DOUBLE)), try_cast(geonetwork_latitude AS DOUBLE), NULL)
            AS geonetwork_latitude,
        if(isfinite(try_cast(geonetwork_longitude AS DOUBLE)), try_cast(geonetwork_longitude AS DOUBLE), NULL)
            AS geonetwork_longitude,
        coalesce(days_since_last_visit, 0) AS days_since_last_visit
    )
    FROM {{first_last_touch}}
    JOIN {{visitor_rollup}} USING (clientid)
    JOIN {{visit_frequency}} USING (clientid)
    JOIN {{interaction_counts}} USING (clientid)
    JOIN {{label_converters}} USING (clientid)
    JOIN {{visitor_purchase_history}} USING (clientid)
    JOIN {{custom_event_flags}} USING (clientid)
    LEFT JOIN {{previous_visit_recency}} USING (clientid)
)
SELECT
    clientid, count_session, count_hit, channelgrouping, totals_newvisits, device_browser, device_operatingsystem,
    device_ismobile, device_devicecategory, geonetwork_region, geonetwork_latitude, geonetwork_longitude,
    historic_session, historic_session_page, current_session, youtube, avg_session_time, avg_session_time_page,
    single_page_rate, sessionqualitydim, last_visitid, latest_visit_id, visitid_threshold, earliest_visit_id,
    earliest_visit_number, latest_visit_number, time_earliest_visit, time_latest_visit, avg_visit_time,
    days_since_last_visit, days_since_first_visit, visits_per_day, bounce_rate, earliest_source, latest_source,
    earliest_medium, latest_medium, earliest_keyword, latest_keyword, earliest_istruedirect, latest_istruedirect,
    num_interactions, bounces, time_on_site, transactionrevenue, products_array, create_account, clicks_join,
    has_converted,
    (SELECT target_date FROM run) AS target_date
FROM joined
WHERE clientid IN (SELECT clientid FROM scanned WHERE days_after_target >= 0)
