-- The pre-conversion visits of each visitor's last 30 days.
SELECT *, max(visitid) OVER (PARTITION BY clientid) AS last_visitid
FROM {{preconversion_sessions}}
QUALIFY visitid > last_visitid - 2592000
