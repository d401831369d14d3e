-- The ROC area is the Mann-Whitney statistic, from mid-ranks.
WITH ranked AS (
    SELECT
        model_name,
        has_converted,
        rank() OVER (PARTITION BY model_name ORDER BY prob) + (count(*) OVER (PARTITION BY model_name, prob) - 1) / 2
            AS mid_rank
    FROM holdout_scores
    WHERE prob IS NOT NULL
)
SELECT
    model_name,
    tp + fp + fn + tn AS records,
    f1_score,
    precision_score,
    recall_score,
    (tp + tn) / records AS accuracy,
    (rank_sum - (tp + fn) * (tp + fn + 1) / 2) / nullif((tp + fn) * (fp + tn), 0) AS roc_auc
FROM {{threshold_sweep}}
JOIN (SELECT model_name, sum(has_converted * mid_rank) AS rank_sum FROM ranked GROUP BY ALL) USING (model_name)
WHERE threshold_percent = 50
