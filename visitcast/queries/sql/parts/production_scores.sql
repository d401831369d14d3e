-- The prediction rows' probabilities under the production model.
WITH feature_rows AS (FROM prediction_rows)
SELECT clientid, target_date AS prediction_date, prob FROM {{model_scores}} WHERE model_name = 'm2020_all_features'
