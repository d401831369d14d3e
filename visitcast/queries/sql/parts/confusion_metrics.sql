-- The ratios of the relation counts(tp, fp, fn, tn).
SELECT
    *,
    coalesce(tp / nullif(tp + fp, 0), 0) AS precision_score,
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall_score,
    coalesce(fp / nullif(fp + tn, 0), 0) AS fpr,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_score,
    coalesce((tp * tn - fp * fn) / nullif(sqrt((tp + fp)::HUGEINT * (tp + fn) * (tn + fp) * (tn + fn)), 0), 0) AS mcc
FROM counts
