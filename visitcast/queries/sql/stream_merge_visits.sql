WITH from_rows AS (
    SELECT
        clientid,
        visitid,
        count(DISTINCT visitstarttime) AS pieces,
        min(table_suffix) AS first_shard,
        max(table_suffix) AS last_shard
    FROM {{known_sessions}}
    GROUP BY ALL
)
SELECT
    from_rows.*,
    count(DISTINCT [visitstarttime, hit.hitnumber]) FILTER (moment IS NOT NULL) AS hit_count,
    epoch_ms(min(moment)) AS first_hit_time,
    epoch_ms(max(moment)) AS last_hit_time,
    count(DISTINCT hit.transaction.transactionid) AS transactions
FROM from_rows LEFT JOIN {{all_hits}} USING (clientid, visitid)
GROUP BY ALL
