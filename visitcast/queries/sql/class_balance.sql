SELECT
    target_date,
    has_converted,
    count(*) AS class_rows,
    sum(count(*)) OVER fill::BIGINT AS total_rows,
    100 * class_rows / total_rows AS class_percent,
    total_rows / (count(*) OVER fill * class_rows) AS balanced_weight
FROM training_rows
GROUP BY target_date, has_converted
WINDOW fill AS (PARTITION BY target_date)
