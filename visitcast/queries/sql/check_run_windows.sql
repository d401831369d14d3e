WITH requests(request, first_day, days) AS (
    VALUES ('training', DATE '2021-02-01', 90), ('backtest', DATE '2021-05-03', 60), ('daily', DATE '2021-07-09', 1),
        ('overrun', DATE '2021-06-20', 60), ('future', DATE '2021-07-10', 30)
), windows AS (
    SELECT
        request,
        if(first_day + days > DATE '2021-07-10', 'clamped', 'ok') AS status,
        strftime(first_day - 30, '%Y%m%d') AS scan_start,
        strftime(first_day, '%Y%m%d') AS target_start,
        strftime(least(first_day + days, DATE '2021-07-10'), '%Y%m%d') AS window_end,
        least(days, DATE '2021-07-10' - first_day) + 31 AS scanned_days
    FROM requests
    WHERE first_day < DATE '2021-07-10'
)
SELECT
    * EXCLUDE (scanned_days),
    scanned_days - (
        SELECT count(DISTINCT table_suffix) FROM web_sessions WHERE table_suffix BETWEEN scan_start AND window_end
    ) AS missing_shards,
    (SELECT count(*) FROM {{known_sessions}} WHERE table_suffix BETWEEN scan_start AND window_end) AS scanned_rows,
    (SELECT count(DISTINCT clientid) FROM {{known_sessions}} WHERE table_suffix BETWEEN target_start AND window_end)
        AS cohort_size
FROM windows
UNION ALL BY NAME
SELECT request, 'rejected' AS status FROM requests WHERE first_day >= DATE '2021-07-10'
