SELECT
    clientid,
    visitid,
    hit.hitnumber,
    epoch_ms(moment) AS hits_time,
    hit.page.pagepath,
    hit.type AS hits_type,
    hit.eventinfo.eventcategory,
    hit.eventinfo.eventaction,
    epoch_ms(visitstarttime * 1000) AS visit_start_time,
    -- The session attributes, each named after its struct and field in the export.
    channelgrouping,
    totals.newvisits AS totals_newvisits,
    trafficsource.medium AS trafficsource_medium,
    trafficsource.source AS trafficsource_source,
    trafficsource.istruedirect AS trafficsource_istruedirect,
    trafficsource.keyword AS trafficsource_keyword,
    device.browser AS device_browser,
    device.operatingsystem AS device_operatingsystem,
    device.ismobile AS device_ismobile,
    device.devicecategory AS device_devicecategory,
    geonetwork.region AS geonetwork_region,
    geonetwork.latitude AS geonetwork_latitude,
    geonetwork.longitude AS geonetwork_longitude,
    totals.sessionqualitydim,
    epoch_ms((visitid - 2592000) * 1000) AS visit_id_minus_30_days
FROM {{all_hits}}
WHERE hit.isinteraction
