WITH numbered AS (
    SELECT row_number() OVER () AS row_id, has_converted, string_split(products_array, '////') AS texts
    FROM training_rows
), by_visit AS (
    SELECT row_id, has_converted, generate_subscripts(texts, 1) AS visit, unnest(texts) AS visit_text FROM numbered
)
SELECT
    tag,
    count(*) AS mentions,
    count(DISTINCT [row_id, visit]) AS visits,
    count(DISTINCT row_id) AS row_count,
    count(DISTINCT row_id) FILTER (has_converted = 1) AS converters,
    converters / row_count AS rate
FROM (SELECT *, unnest(string_split(visit_text, '---')) AS tag FROM by_visit)
WHERE tag NOT IN ('', '(not set)')
GROUP BY tag
