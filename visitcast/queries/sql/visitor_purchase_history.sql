WITH bought AS (
    SELECT clientid, visitid, hit.hitnumber, generate_subscripts(hit.product, 1) AS place, unnest(hit.product) AS item
    FROM {{all_hits}}
    WHERE hit.transaction.transactionid IS NOT NULL
), tags AS (
    SELECT clientid, visitid, string_agg(tag, '---' ORDER BY hitnumber, place, tag) AS tag_text
    FROM (SELECT *, item.v2productcategory AS tag FROM bought)
    GROUP BY ALL
), seconds AS (
    SELECT clientid, visitid, sum(totals.timeonsite) AS on_site FROM web_sessions GROUP BY ALL
), payments AS (
    SELECT clientid, visitid, sum(hit.transaction.transactionrevenue) AS paid FROM {{all_hits}} GROUP BY ALL
)
SELECT
    clientid,
    coalesce(sum(on_site), 0)::BIGINT AS time_on_site,
    coalesce(sum(paid), 0) / 1e6 AS transactionrevenue,
    string_agg(coalesce(tag_text, '(not set)'), '////' ORDER BY visitid) AS products_array
FROM {{counted_visits}}
JOIN seconds USING (clientid, visitid)
JOIN payments USING (clientid, visitid)
LEFT JOIN tags USING (clientid, visitid)
GROUP BY clientid
