WITH early_shards AS (FROM web_sessions WHERE table_suffix <= '20210630'),
was AS (
    WITH web_sessions AS (FROM early_shards)
    SELECT clientid, count_session, count_hit, last_visitid, historic_session, channelgrouping FROM {{visitor_rollup}}
), is_now AS (
    SELECT clientid, count_session, count_hit, last_visitid, historic_session, channelgrouping FROM {{visitor_rollup}}
)
SELECT
    *,
    CASE
        WHEN clientid NOT IN (SELECT clientid FROM was) THEN 'inserted'
        WHEN clientid IN (SELECT clientid FROM (FROM was INTERSECT FROM is_now)) THEN 'unchanged'
        ELSE 'updated'
    END AS change_kind
FROM is_now
