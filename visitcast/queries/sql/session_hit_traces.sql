WITH items AS (
    SELECT
        clientid,
        visitid,
        hit.page.pagepath AS hits_pagepath,
        strftime(epoch_ms(moment), '%Y-%m-%d %H:%M:%S.%g') AS hits_time,
        hit.eventinfo.eventcategory AS hits_eventcategory,
        hit.eventinfo.eventaction AS hits_eventaction,
        hit.type AS hits_type,
        row_number() OVER (
            ORDER BY hit.hitnumber, moment, hits_pagepath NULLS FIRST, hits_type NULLS FIRST,
                hits_eventcategory NULLS FIRST, hits_eventaction NULLS FIRST
        ) AS place
    FROM {{kept_hits}}
), written AS (
    SELECT
        clientid,
        visitid,
        place,
        coalesce('"' || regexp_replace(COLUMNS('^hits_'), '(["\\])', '\\\1', 'g') || '"', 'NULL')
    FROM items
)
SELECT clientid, visitid, '[' || string_agg(COLUMNS('^hits_'), ', ' ORDER BY place) || ']'
FROM written
GROUP BY clientid, visitid
