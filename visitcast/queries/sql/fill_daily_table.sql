WITH run AS (SELECT DATE '2021-07-09' AS target_date, 1 AS target_days)
FROM {{window_features}}
