SELECT clientid, prediction_date, count(*) OVER visitor AS days_scored, score, score_bin
FROM {{binned_results}}
WINDOW visitor AS (PARTITION BY clientid)
QUALIFY prediction_date = max(prediction_date) OVER visitor
