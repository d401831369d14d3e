SELECT
    column_name,
    count(x) AS value_count,
    avg(x) AS mean,
    stddev_samp(x) AS std_sample,
    stddev_pop(x) AS std_population,
    min(x) AS min_value,
    quantile_cont(x, 0.25) AS p25,
    quantile_cont(x, 0.5) AS median,
    quantile_cont(x, 0.75) AS p75,
    max(x) AS max_value,
    if(min_value < max_value, avg(d ** 3) / avg(d ** 2) ** 1.5, NULL) AS skewness,
    if(min_value < max_value, avg(d ** 4) / avg(d ** 2) ** 2 - 3, NULL) AS kurtosis
FROM (SELECT *, x - avg(x) OVER (PARTITION BY column_name) AS d FROM {{measure_cells}})
GROUP BY column_name
