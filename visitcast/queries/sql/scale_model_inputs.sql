WITH frozen AS (
    SELECT column_name, avg(x) AS mean, stddev_samp(x) AS deviation, min(x) AS low, max(x) AS high
    FROM {{measure_cells}}
    WHERE target_date = DATE '2021-02-01'
    GROUP BY ALL
), scaled AS (
    SELECT
        row_id,
        clientid,
        target_date,
        column_name,
        CASE
            WHEN (low < high) IS NOT TRUE THEN 0
            WHEN column_name IN ('sessionqualitydim', 'time_earliest_visit', 'time_latest_visit', 'avg_visit_time')
                THEN least(greatest((coalesce(x, mean) - low) / (high - low), 0), 1)
            ELSE (coalesce(x, mean) - mean) / deviation
        END AS scaled
    FROM (WITH training_rows AS (FROM prediction_rows) FROM {{measure_cells}})
    LEFT JOIN frozen USING (column_name)
)
SELECT * EXCLUDE (row_id)
FROM scaled PIVOT (max(scaled) FOR column_name IN (
    'count_session', 'count_hit', 'totals_newvisits', 'time_on_site', 'bounce_rate', 'num_interactions',
    'historic_session', 'historic_session_page', 'avg_session_time', 'avg_session_time_page', 'visits_per_day',
    'sessionqualitydim', 'time_earliest_visit', 'time_latest_visit', 'avg_visit_time'
))
