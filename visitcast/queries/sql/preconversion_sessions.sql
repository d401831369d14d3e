SELECT
    clientid,
    visitid,
    count(*) AS count_hit,
    -- The session attributes, each named after its struct and field in the export.
    min(trafficsource.keyword) AS trafficsource_keyword,
    min(channelgrouping) AS channelgrouping,
    coalesce(min(totals.newvisits), 0) AS totals_newvisits,
    min(trafficsource.medium) AS trafficsource_medium,
    min(trafficsource.source) AS trafficsource_source,
    min(trafficsource.istruedirect) AS trafficsource_istruedirect,
    min(device.browser) AS device_browser,
    min(device.operatingsystem) AS device_operatingsystem,
    min(device.ismobile) AS device_ismobile,
    min(device.devicecategory) AS device_devicecategory,
    min(geonetwork.region) AS geonetwork_region,
    min(geonetwork.latitude) AS geonetwork_latitude,
    min(geonetwork.longitude) AS geonetwork_longitude,
    (max(moment) - min(moment)) // 1000 AS session_time_span,
    if(count(DISTINCT hit.page.pagepath) < 2, 0, session_time_span) AS session_time_span_page,
    max(if(hit.eventinfo.eventcategory = 'youtube', 1, 0))::BIGINT AS youtube,
    (count(DISTINCT hit.page.pagepath) < 2)::BIGINT AS single_page,
    (session_time_span = 0)::BIGINT AS bounce,
    max(totals.sessionqualitydim) AS sessionqualitydim
FROM {{kept_hits}}
GROUP BY clientid, visitid
