-- Per day and visitor of the relation scores(prediction_date, clientid, prob): the best prob, its score and bin.
SELECT
    *,
    round(prob::VARCHAR::DECIMAL(38, 30), 3)::DOUBLE AS score,
    CASE WHEN score < 0.25 THEN 'low' WHEN score < 0.5 THEN 'medium' WHEN score < 0.755 THEN 'high' ELSE 'top' END
        AS score_bin
FROM (SELECT prediction_date, clientid, max(prob) AS prob FROM scores GROUP BY ALL)
