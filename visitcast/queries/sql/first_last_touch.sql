WITH touches AS (FROM web_sessions)
FROM {{touch_pairs}}
