-- The binned scores of the stored daily results.
WITH scores AS (FROM {{daily_class_probabilities}} WHERE label = 1)
FROM {{binned_scores}}
