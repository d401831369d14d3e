-- The training rows' keys, label and categories, the categories as text with '(not set)' as null.
SELECT clientid, target_date, has_converted, nullif(COLUMNS([
    'channelgrouping', 'device_browser', 'device_operatingsystem', 'device_devicecategory', 'geonetwork_region',
    'earliest_source', 'latest_source', 'earliest_medium', 'latest_medium', 'earliest_keyword', 'latest_keyword',
    'device_ismobile', 'earliest_istruedirect', 'latest_istruedirect'
])::VARCHAR, '(not set)')
FROM training_rows
