WITH ranged AS (
    SELECT column_name, x, min(x) OVER whole AS low, max(x) OVER whole AS high
    FROM {{measure_cells}}
    WHERE x IS NOT NULL
    WINDOW whole AS (PARTITION BY column_name)
), counted AS (
    SELECT column_name, if(low = high, 0, least(floor(10 * (x - low) / (high - low)), 9)) AS bin_index, count(*) AS n
    FROM ranged
    GROUP BY ALL
)
SELECT
    column_name,
    bins.bin_index,
    low + bins.bin_index * (high - low) / 10 AS lower_edge,
    low + (bins.bin_index + 1) * (high - low) / 10 AS upper_edge,
    coalesce(n, 0) AS row_count
FROM (SELECT *, unnest(range(10))::INTEGER AS bin_index FROM (SELECT DISTINCT column_name, low, high FROM ranged)) bins
LEFT JOIN counted USING (column_name, bin_index)
