WITH rules (event_name, category, action) AS (
    VALUES
        ('create_account', 'account', 'create'),
        ('clicks_join', 'cta', 'join'),
        ('scroll_track', 'scroll', NULL),
        ('video', 'video', NULL)
), firsts AS (
    SELECT event_name, clientid, epoch_ms(min(moment)) AS happened
    FROM {{all_hits}}
    JOIN rules ON hit.eventinfo.eventcategory = category AND (action IS NULL OR hit.eventinfo.eventaction = action)
    GROUP BY ALL
), conversions AS (
    SELECT clientid, epoch_ms(min(moment)) AS converted
    FROM {{all_hits}}
    WHERE hit.transaction.transactionid IS NOT NULL
    GROUP BY ALL
)
SELECT
    event_name,
    count(happened) AS visitors,
    count(converted) AS converters,
    count(*) FILTER (happened::DATE < converted::DATE) AS earlier_day,
    count(*) FILTER (happened::DATE = converted::DATE AND happened < converted) AS same_day,
    count(*) FILTER (happened >= converted) AS not_before,
    (same_day + not_before) / nullif(converters, 0) AS tandem_share
FROM rules
LEFT JOIN firsts USING (event_name)
LEFT JOIN conversions USING (clientid)
GROUP BY event_name
