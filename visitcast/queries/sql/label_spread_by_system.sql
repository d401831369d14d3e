SELECT
    device_operatingsystem,
    count(*) AS row_count,
    avg(has_converted) AS mean,
    stddev_samp(has_converted) AS std_sample,
    quantile_cont(has_converted, 0.25) AS p25,
    quantile_cont(has_converted, 0.5) AS median,
    quantile_cont(has_converted, 0.75) AS p75
FROM training_rows
WHERE device_operatingsystem IN ('Windows', 'Android', 'Macintosh', 'iOS')
GROUP BY ALL
