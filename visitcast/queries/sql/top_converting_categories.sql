SELECT
    column_name,
    category_value,
    row_count,
    converters,
    rate AS proportion,
    row_number() OVER (
        PARTITION BY column_name ORDER BY if(column_name = 'channelgrouping', rate, converters) DESC, category_value
    )::INTEGER AS value_rank
FROM {{category_conversion_rates}}
WHERE column_name IN ('channelgrouping', 'device_operatingsystem') AND converters > 0
QUALIFY column_name = 'channelgrouping' OR value_rank <= 20
