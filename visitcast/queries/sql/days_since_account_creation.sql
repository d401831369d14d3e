WITH visitors AS (
    SELECT
        clientid,
        max(visitid) AS last_visitid,
        min(visitid) FILTER (hit.eventinfo.eventcategory = 'account' AND hit.eventinfo.eventaction = 'create')
            AS created_visitid
    FROM {{kept_hits}}
    GROUP BY clientid
)
SELECT
    *,
    coalesce(epoch_ms(1000 * last_visitid)::DATE - epoch_ms(1000 * created_visitid)::DATE + 1, 0) AS days_since_account
FROM visitors
