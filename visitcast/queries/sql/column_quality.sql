WITH kinds AS (
    SELECT
        column_name,
        CASE column_type
            WHEN 'VARCHAR' THEN 'text' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DATE' THEN 'date' ELSE 'number'
        END AS kind
    FROM (DESCRIBE training_rows)
), cells AS (
    FROM (SELECT nullif(COLUMNS(*)::VARCHAR, '(not set)') FROM training_rows)
    UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(*)))
)
SELECT
    column_name,
    kind,
    count(x) AS non_null,
    count(*) - count(x) AS missing,
    100 * missing / count(*) AS percent_missing,
    count(DISTINCT x) AS distinct_values,
    count(*) - count(DISTINCT [x]) AS repeated_values,
    count(*) FILTER (kind IN ('number', 'boolean') AND x IN ('0', '0.0', 'false')) AS zeros,
    row_number() OVER (ORDER BY missing DESC, column_name)::INTEGER AS missing_rank
FROM kinds JOIN cells USING (column_name)
GROUP BY column_name, kind
