WITH counts AS (
    SELECT column_name, true AS is_measure, count(*) AS n, n - count(x) AS nulls, count(DISTINCT [x]) AS distinct_values
    FROM {{measure_cells}}
    GROUP BY column_name
    UNION ALL
    SELECT column_name, false, count(*), count(*) - count(x), count(DISTINCT [x])
    FROM {{category_cells}}
    GROUP BY column_name
)
SELECT
    column_name,
    100 * nulls / n AS percent_missing,
    distinct_values,
    CASE
        WHEN 10 * nulls > 3 * n THEN 'drop_sparse'
        WHEN NOT is_measure AND distinct_values >= 50 THEN 'drop_wide'
        WHEN is_measure AND nulls > 0 AND 10 * nulls < 3 * n THEN 'impute'
        ELSE 'keep'
    END AS verdict
FROM counts
