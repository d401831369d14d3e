SELECT
    clientid,
    max(if(len([e FOR e IN predicted_has_converted_probs IF e.label = 1 AND e.prob > 0.21]) > 0, 1, 0))
        AS predicted_has_converted
FROM daily_results
WHERE prediction_date = DATE '2021-07-09'
GROUP BY clientid
