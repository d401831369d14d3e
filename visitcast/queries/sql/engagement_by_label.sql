WITH engaged AS (
    SELECT has_converted, historic_session AS x, min(x) OVER () AS low, max(x) OVER () AS high
    FROM training_rows
    WHERE historic_session > 1
)
SELECT
    has_converted,
    bin_index,
    count(*) FILTER (bin_index = if(low = high, 0, least(10 * (x - low) // (high - low), 9))) AS row_count,
    count(*) AS label_rows,
    row_count / label_rows AS share,
    avg(x) AS label_mean
FROM (SELECT *, unnest(range(10))::INTEGER AS bin_index FROM engaged)
GROUP BY has_converted, bin_index
