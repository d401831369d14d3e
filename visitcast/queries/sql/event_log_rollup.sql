WITH before_purchase AS (
    FROM (SELECT clientid, visitnumber, visitid, unnest(hits, recursive := true) FROM {{sessionize_events}})
    QUALIFY 0 = sum(if(eventcategory = 'purchase', 1, 0)) OVER (PARTITION BY clientid ORDER BY visitid, hitnumber)
), visits AS (
    SELECT clientid, visitnumber, visitid, count(*) AS hit_count, (max(time) - min(time)) // 1000 AS seconds
    FROM before_purchase
    WHERE isinteraction
    GROUP BY clientid, visitnumber, visitid
    QUALIFY visitid > max(visitid) OVER (PARTITION BY clientid) - 2592000
)
SELECT
    clientid,
    count(*) AS count_session,
    sum(hit_count)::BIGINT AS count_hit,
    max(visitid) AS last_visitid,
    (max(visitnumber) = 1)::BIGINT AS totals_newvisits,
    sum(seconds)::BIGINT AS historic_session
FROM visits
GROUP BY clientid
