SELECT
    min(clientid) AS first_clientid,
    min(target_date) AS first_target_date,
    count(*) AS copies,
    count(DISTINCT clientid) AS visitors,
    sum(has_converted)::BIGINT AS converters
FROM (
    SELECT clientid, target_date, has_converted, list_value(UNPACK(nullif(COLUMNS(* EXCLUDE (
        clientid, target_date, has_converted, last_visitid, latest_visit_id, visitid_threshold, earliest_visit_id,
        youtube, products_array
    ))::VARCHAR, '(not set)'))) AS features
    FROM training_rows
)
GROUP BY features
HAVING copies > 1
