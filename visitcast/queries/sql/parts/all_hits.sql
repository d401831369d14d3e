-- One row per hit, with its session row and its moment in epoch milliseconds.
SELECT *, visitstarttime * 1000 + hit.time AS moment
FROM (SELECT * EXCLUDE (hits), unnest(hits) AS hit FROM {{known_sessions}})
