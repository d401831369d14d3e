SELECT
    clientid,
    list(visitid ORDER BY visitid) AS hits_visitid,
    list(session_time_span ORDER BY visitid) AS session_time_rec,
    list(COLUMNS('^(trafficsource_keyword|hits_)') ORDER BY visitid)
FROM {{counted_visits}} JOIN {{session_hit_traces}} USING (clientid, visitid)
GROUP BY clientid
