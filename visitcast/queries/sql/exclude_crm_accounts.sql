WITH visitors AS (
    SELECT
        clientid,
        count(*) FILTER (in_crm) AS known_accounts,
        CASE
            WHEN clientid IN (SELECT clientid FROM crm_users) THEN 'cookie'
            WHEN count(*) FILTER (in_crm) > 0 THEN 'account'
        END AS excluded_by
    FROM (SELECT DISTINCT clientid FROM {{known_sessions}})
    LEFT JOIN {{sign_in_visitor_map}} USING (clientid)
    GROUP BY clientid
)
SELECT visitors.*, score, score_bin
FROM visitors
LEFT JOIN {{serve_daily_audience}} served ON served.clientid = visitors.clientid AND excluded_by IS NULL
