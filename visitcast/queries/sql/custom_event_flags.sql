SELECT
    clientid,
    max(if(hit.eventinfo.eventcategory = 'account' AND hit.eventinfo.eventaction = 'create', 1, 0))::BIGINT
        AS create_account,
    max(if(hit.eventinfo.eventcategory = 'cta' AND hit.eventinfo.eventaction = 'join', 1, 0))::BIGINT AS clicks_join,
    max(if(hit.eventinfo.eventcategory = 'scroll', 1, 0))::BIGINT AS scroll_track,
    max(if(hit.eventinfo.eventcategory = 'video', 1, 0))::BIGINT AS video,
    max(if(contains(lower(hit.page.pagepath), '/buy/success/'), 1, 0))::BIGINT AS reached_success,
    (reached_success = 1 OR count(hit.transaction.transactionid) > 0)::BIGINT AS any_conversion
FROM {{all_hits}}
GROUP BY clientid
