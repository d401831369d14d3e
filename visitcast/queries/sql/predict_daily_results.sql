SELECT
    clientid,
    (prob > 0.5)::INTEGER AS predicted_has_converted,
    prob,
    [{label: 1, prob: prob}, {label: 0, prob: 1 - prob}] AS predicted_has_converted_probs,
    prediction_date
FROM {{production_scores}}
WHERE prediction_date = DATE '2021-07-09'
