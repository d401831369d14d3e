WITH feature_rows AS (FROM prediction_rows WHERE target_date = DATE '2021-05-03'),
counts AS (
    SELECT
        model_name,
        count(prob) AS records,
        count(*) FILTER (prob > 0.5 AND has_converted = 1) AS tp,
        count(*) FILTER (prob > 0.5 AND has_converted = 0) AS fp,
        count(*) FILTER (prob <= 0.5 AND has_converted = 1) AS fn,
        count(*) FILTER (prob <= 0.5 AND has_converted = 0) AS tn
    FROM (SELECT DISTINCT model_name FROM model_terms) LEFT JOIN {{model_scores}} USING (model_name)
    GROUP BY ALL
)
SELECT * EXCLUDE (fpr, mcc), fpr, mcc FROM {{confusion_metrics}}
