WITH totals AS (
    SELECT
        clientid,
        count(*) AS visits,
        sum(COLUMNS(['count_hit', 'session_time_span', 'session_time_span_page', 'youtube', 'single_page', 'bounce']))
            ::BIGINT
    FROM {{counted_visits}}
    GROUP BY clientid
)
SELECT
    clientid,
    visits AS count_session,
    totals.count_hit,
    last_visitid,
    last_visitid - 2592000 AS visitid_threshold,
    channelgrouping,
    totals_newvisits,
    trafficsource_medium,
    trafficsource_source,
    (trafficsource_istruedirect IS NOT NULL)::BIGINT AS has_true_direct,
    COLUMNS('^(device|geonetwork)_'),
    totals.session_time_span AS historic_session,
    totals.session_time_span_page AS historic_session_page,
    latest.session_time_span AS current_session,
    historic_session / visits AS avg_session_time,
    historic_session_page / visits AS avg_session_time_page,
    least(totals.youtube, 1) AS youtube,
    totals.single_page / visits AS single_page_rate,
    totals.bounce / visits AS zero_span_rate,
    sessionqualitydim
FROM totals JOIN {{counted_visits}} latest USING (clientid)
WHERE visitid = last_visitid
