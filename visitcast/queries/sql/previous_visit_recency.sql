SELECT
    clientid,
    max(visitnumber) AS last_visit_number,
    max(visitstarttime) AS time_last_visit,
    max(visitdate) AS date_last_visit,
    max(visitid) AS last_visit_id,
    1 + min(strptime(date_latest_visit, '%Y%m%d')::DATE - strptime(visitdate, '%Y%m%d')::DATE) AS days_since_last_visit
FROM web_sessions JOIN {{visit_frequency}} USING (clientid)
WHERE visitnumber < latest_visit_number
GROUP BY clientid
