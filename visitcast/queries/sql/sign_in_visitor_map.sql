WITH pairs AS (
    SELECT
        clientid,
        entry.value::BIGINT AS crm_id,
        strptime(min(visitdate), '%Y%m%d')::DATE AS first_seen,
        strptime(max(visitdate), '%Y%m%d')::DATE AS last_seen,
        count(DISTINCT visitid) AS visits
    FROM (SELECT *, unnest(customdimensions) AS entry FROM {{known_sessions}})
    WHERE entry.index = 11 AND regexp_full_match(entry.value, '[0-9]{1,18}')
    GROUP BY ALL
)
SELECT
    *,
    count(*) OVER (PARTITION BY crm_id) AS associated_clientids,
    crm_id IN (SELECT crm_id FROM crm_users) AS in_crm
FROM pairs
