SELECT
    model_name,
    tp + fp + fn + tn AS records,
    round(1000 * tp / greatest(tp + fp, 1)) / 1000 AS precision_score,
    round(1000 * tp / greatest(tp + fn, 1)) / 1000 AS recall_score,
    round(1000 * tp / greatest(tp + fn, 1)) / 1000 AS tpr,
    round(1000 * fp / greatest(fp + tn, 1)) / 1000 AS fpr
FROM {{threshold_sweep}}
WHERE threshold_percent = 58
