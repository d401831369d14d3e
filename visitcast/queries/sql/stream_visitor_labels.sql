SELECT
    clientid,
    has_converted,
    coalesce(num_interactions, 0) AS num_interactions,
    visitid AS conversion_visitid,
    hitnumber AS conversion_hitnumber
FROM {{label_converters}}
LEFT JOIN {{interaction_counts}} USING (clientid)
LEFT JOIN {{first_conversion_point}} USING (clientid)
