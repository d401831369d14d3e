SELECT clientid, prediction_date, unnest(predicted_has_converted_probs, recursive := true) FROM daily_results
