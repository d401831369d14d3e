WITH cells AS MATERIALIZED (
    FROM (SELECT row_number() OVER () AS row_id, * EXCLUDE (clientid, target_date) FROM {{measure_rows}})
    UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
)
SELECT
    a.column_name AS column_a,
    b.column_name AS column_b,
    count(a.x + b.x) AS pair_rows,
    nullif(corr(a.x, b.x), 'NaN') AS correlation
FROM cells a JOIN cells b USING (row_id)
GROUP BY ALL
