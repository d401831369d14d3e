WITH scores AS (FROM {{production_scores}} WHERE prediction_date >= DATE '2021-07-03')
SELECT prediction_date, clientid, score, score_bin FROM {{binned_scores}}
