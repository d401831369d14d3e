SELECT clientid, score_bin AS predicted_has_converted FROM {{binned_results}} WHERE prediction_date = DATE '2021-07-09'
