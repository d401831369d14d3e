SELECT
    strptime(visitdate, '%Y%m%d')::DATE AS visit_day,
    count(*) AS session_rows,
    count(*) FILTER (table_suffix > visitdate) AS late_rows,
    count(DISTINCT clientid) AS visitors,
    count(DISTINCT (clientid, visitid)) AS visits,
    count(DISTINCT clientid) FILTER (list_count([hit.transaction.transactionid FOR hit IN hits]) > 0) AS converters
FROM {{known_sessions}}
GROUP BY visitdate
