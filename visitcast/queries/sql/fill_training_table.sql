WITH run AS (SELECT DATE '2021-02-01' AS target_date, 90 AS target_days)
FROM {{plain_window_features}}
