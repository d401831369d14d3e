SELECT DISTINCT ON (clientid) clientid, visitid, hit.hitnumber
FROM {{all_hits}}
WHERE contains(hit.page.pagepath, '/buy/processPayU')
ORDER BY ALL
