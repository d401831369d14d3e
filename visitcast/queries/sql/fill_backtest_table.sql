WITH run AS (SELECT DATE '2021-05-03' AS target_date, 60 AS target_days)
FROM {{plain_window_features}}
