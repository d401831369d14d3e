WITH touches AS (
    FROM web_sessions
    QUALIFY 1 = row_number() OVER (
        PARTITION BY clientid, visitid
        ORDER BY visitstarttime, trafficsource.source NULLS FIRST, trafficsource.medium NULLS FIRST,
            trafficsource.keyword NULLS FIRST, trafficsource.istruedirect NULLS FIRST
    )
)
FROM {{touch_pairs}}
