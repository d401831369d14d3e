-- Every earliest with every latest touch among the session rows of the relation touches.
SELECT
    f.clientid,
    a.trafficsource.source AS earliest_source,
    b.trafficsource.source AS latest_source,
    a.trafficsource.medium AS earliest_medium,
    b.trafficsource.medium AS latest_medium,
    a.trafficsource.keyword AS earliest_keyword,
    b.trafficsource.keyword AS latest_keyword,
    a.trafficsource.istruedirect IS TRUE AS earliest_istruedirect,
    b.trafficsource.istruedirect IS TRUE AS latest_istruedirect
FROM {{visit_frequency}} f
JOIN touches a ON a.clientid = f.clientid AND a.visitid = earliest_visit_id
JOIN touches b ON b.clientid = f.clientid AND b.visitid = latest_visit_id
