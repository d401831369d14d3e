WITH journey_rows AS (
    SELECT s.*, round(((visitstarttime % 86400 + 86400) % 86400 // 60) / 0.6) AS clock_hundredths
    FROM web_sessions s JOIN {{visitor_rollup}} USING (clientid)
    WHERE visitid BETWEEN visitid_threshold AND last_visitid
)
SELECT
    clientid,
    min(visitnumber) AS earliest_visit_number,
    max(visitnumber) AS latest_visit_number,
    min(visitdate) AS date_earliest_visit,
    max(visitdate) AS date_latest_visit,
    min(visitid) AS earliest_visit_id,
    max(visitid) AS latest_visit_id,
    strptime(date_latest_visit, '%Y%m%d')::DATE - strptime(date_earliest_visit, '%Y%m%d')::DATE
        AS days_since_first_visit,
    count(*) / (days_since_first_visit + 1) AS visits_per_day,
    arg_min(clock_hundredths, visitstarttime) / 100 AS time_earliest_visit,
    arg_max(clock_hundredths, visitstarttime) / 100 AS time_latest_visit,
    round(sum(clock_hundredths) / (100 * count(*))) AS avg_visit_time,
    count(totals.bounces) AS bounces,
    round(100 * bounces / count(DISTINCT visitid)) / 100 AS bounce_rate
FROM journey_rows
GROUP BY clientid
