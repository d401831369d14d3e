WITH calls AS (
    SELECT model_name, has_converted, threshold_percent, prob > threshold_percent / 100 AS is_called
    FROM (SELECT *, unnest(range(101))::INTEGER AS threshold_percent FROM holdout_scores WHERE prob IS NOT NULL)
), counts AS (
    SELECT
        model_name,
        threshold_percent,
        count(*) FILTER (is_called AND has_converted = 1) AS tp,
        count(*) FILTER (is_called AND has_converted = 0) AS fp,
        count(*) FILTER (NOT is_called AND has_converted = 1) AS fn,
        count(*) FILTER (NOT is_called AND has_converted = 0) AS tn
    FROM calls
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY f1_score DESC, threshold_percent) = 1 AS is_best
FROM {{confusion_metrics}}
