WITH run AS (SELECT DATE '2021-02-01' AS target_date, 90 AS target_days),
branded AS (
    FROM web_sessions
    WHERE len(list_filter(
        flatten(list_transform(hits, lambda hit: hit.product)),
        lambda item: item.isimpression AND item.productbrand = 'Velmoraq'
    )) > 0
)
FROM (WITH web_sessions AS (FROM branded) FROM {{window_features}})
