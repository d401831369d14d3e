WITH value_counts AS (
    SELECT column_name, x IS NULL AS is_missing, count(*) AS n FROM {{measure_cells}} GROUP BY column_name, x
    UNION ALL
    SELECT column_name, x IS NULL, count(*) FROM {{category_cells}} GROUP BY column_name, x
), common AS (
    SELECT
        column_name,
        sum(n)::DOUBLE AS "rows",
        sum(if(is_missing, n, 0)) AS missing,
        count_if(NOT is_missing) AS "distinct",
        max(if(is_missing, 0, n)) AS top_count
    FROM value_counts
    GROUP BY ALL
), measured AS (
    SELECT
        column_name,
        count(*) FILTER (x = 0) AS zeros,
        avg(x) AS mean,
        stddev_samp(x) AS std,
        min(x) AS "min",
        median(x) AS "median",
        max(x) AS "max",
        nullif(corr(x, has_converted), 'NaN') AS label_correlation
    FROM {{measure_cells}}
    GROUP BY ALL
)
FROM common UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (COLUMNS(* EXCLUDE (column_name))))
UNION ALL
FROM measured UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (COLUMNS(* EXCLUDE (column_name))))
