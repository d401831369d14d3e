SELECT clientid, count(hit.isinteraction) AS num_interactions FROM {{all_hits}} GROUP BY ALL HAVING num_interactions > 0
