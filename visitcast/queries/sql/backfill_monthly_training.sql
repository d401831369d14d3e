FROM (WITH run AS (SELECT DATE '2021-02-01' AS target_date, 30 AS target_days) FROM {{plain_window_features}})
UNION ALL
FROM (WITH run AS (SELECT DATE '2021-03-01' AS target_date, 30 AS target_days) FROM {{plain_window_features}})
UNION ALL
FROM (WITH run AS (SELECT DATE '2021-04-01' AS target_date, 30 AS target_days) FROM {{plain_window_features}})
UNION ALL
FROM (WITH run AS (SELECT DATE '2021-05-01' AS target_date, 30 AS target_days) FROM {{plain_window_features}})
UNION ALL
FROM (WITH run AS (SELECT DATE '2021-06-01' AS target_date, 30 AS target_days) FROM {{plain_window_features}})
