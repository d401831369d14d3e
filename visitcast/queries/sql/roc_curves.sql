SELECT DISTINCT
    model_name,
    dense_rank() OVER falling AS point_number,
    prob AS threshold,
    sum(has_converted) OVER falling::BIGINT AS tp,
    sum(1 - has_converted) OVER falling::BIGINT AS fp,
    tp / nullif(sum(has_converted) OVER whole, 0) AS tpr,
    fp / nullif(sum(1 - has_converted) OVER whole, 0) AS fpr
FROM holdout_scores
WHERE prob IS NOT NULL
WINDOW whole AS (PARTITION BY model_name), falling AS (PARTITION BY model_name ORDER BY prob DESC)
