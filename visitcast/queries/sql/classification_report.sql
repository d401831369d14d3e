WITH classes AS (
    SELECT
        model_name,
        unnest(['0', '1']) AS report_line,
        unnest([tn, tp]) AS correct,
        unnest([tn + fn, tp + fp]) AS predicted,
        unnest([tn + fp, tp + fn]) AS support
    FROM {{threshold_sweep}}
    WHERE threshold_percent = 58
), scored AS (
    SELECT
        model_name,
        report_line,
        coalesce(correct / nullif(predicted, 0), 0) AS precision_score,
        coalesce(correct / nullif(support, 0), 0) AS recall_score,
        coalesce(2 * correct / nullif(predicted + support, 0), 0) AS f1_score,
        support
    FROM classes
)
FROM scored
UNION ALL
SELECT model_name, 'macro avg', avg(COLUMNS('_score$')), sum(support)::BIGINT FROM scored GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted avg', sum(COLUMNS('_score$') * support) / sum(support), sum(support)::BIGINT
FROM scored
GROUP BY model_name
UNION ALL
SELECT model_name, 'accuracy', NULL, NULL, sum(correct) / sum(support), sum(support)::BIGINT
FROM classes
GROUP BY model_name
