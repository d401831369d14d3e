WITH feature_rows AS (FROM {{fill_daily_table}} ANTI JOIN crm_users USING (clientid)),
scores AS (SELECT *, target_date AS prediction_date FROM {{model_scores}} WHERE model_name = 'm2020_all_features')
SELECT clientid, prediction_date, score, score_bin, (prob > 0.21)::INTEGER AS predicted_has_converted
FROM {{binned_scores}}
