SELECT
    column_name,
    x AS category_value,
    count(*) AS row_count,
    sum(has_converted)::BIGINT AS converters,
    converters / row_count AS rate,
    1.96 * stddev_samp(has_converted) / sqrt(row_count) AS margin,
    row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, x)::INTEGER AS frequency_rank
FROM {{category_cells}}
WHERE x IS NOT NULL
GROUP BY column_name, x
