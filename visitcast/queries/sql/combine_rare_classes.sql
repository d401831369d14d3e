WITH combined AS (
    SELECT row_id, clientid, target_date, c.column_name, if(frequency_rank <= 3, x, 'Other') AS combined
    FROM {{category_cells}} c
    LEFT JOIN {{category_conversion_rates}} r ON r.column_name = c.column_name AND r.category_value = c.x
)
SELECT * EXCLUDE (row_id)
FROM combined PIVOT (max(combined) FOR column_name IN (
    'channelgrouping', 'device_browser', 'device_operatingsystem', 'device_devicecategory', 'geonetwork_region',
    'earliest_source', 'latest_source', 'earliest_medium', 'latest_medium', 'earliest_keyword', 'latest_keyword',
    'device_ismobile', 'earliest_istruedirect', 'latest_istruedirect'
))
